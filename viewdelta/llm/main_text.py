"""Extracts the main text of web pages with boosted trees over the nodes of the page.

Each block element is described by its tag, attribute words, depth, place among its siblings, and
the text and link density of its subtree. Boosted trees say how likely a node belongs to the main
text. Decoding then picks the likeliest choice for the whole page in which nothing is kept below a
dropped node.

The trees learn, on a sample of the pages, from elements whose role the markup states. Each such page is also
learned with its tags and names hidden and some of its boxes taken away, so that the trees know menus and
notices by their links, lengths and neighbours where a page is all plain boxes.
"""

from __future__ import annotations

import html as entities
import random
import re
from dataclasses import dataclass, replace
from zlib import crc32

import numpy as np
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewdelta.llm.common import read_table, share, with_columns_from

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*)>""", re.S)
NAMED = re.compile(r"""\b(?:class|id|role|aria-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose content is never text of the page. Without an end tag, code runs on to the end of the page;
#: of the others only the text up to the next tag goes.
CODE = frozenset(["script", "style"])
RAW = CODE | frozenset("noscript template svg iframe textarea select button object canvas title".split())
NESTED = frozenset("svg object template".split())
INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small
span strike strong sub sup time tt u var wbr br img input""".split())
#: An open element that ends when one of these begins.
ENDS = {"p": frozenset("""address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6
header hr main menu nav ol p pre section table ul""".split()), "li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]),
        "dd": frozenset(["dt", "dd"]), "tr": frozenset(["tr"]), "td": frozenset(["td", "th", "tr"]),
        "th": frozenset(["td", "th", "tr"]), "option": frozenset(["option"]), "head": frozenset(["body"])}
HOLDERS = frozenset("ul ol dl table tbody thead tfoot div section article aside nav main".split())
MAIN_TAGS, SIDE_TAGS = frozenset(["article", "main"]), frozenset("nav header footer aside form menu dialog head".split())
TEXT_TAGS = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre figcaption td li dd dt".split())
SIDE_WORDS = frozenset("""ad ads adv advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie
cookies disqus footer header menu modal nav navbar navigation newsletter notice pager pagination popup promo related
replies reply share sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split())
MAIN_WORDS = frozenset("article body content entry main post story text".split())
#: Questions that a tree asks at most.
DEPTH = 5


def is_side(names: list[list[str]]) -> bool:
    """Whether a name, given as its words, says that an element is beside the main text.

    In a name that speaks of the main text too, only the first or last word counts: ``main-nav`` is a menu,
    ``story-share-price`` is not.
    """
    return any(SIDE_WORDS & ({n[0], n[-1]} if MAIN_WORDS & set(n) else set(n)) for n in names)


@dataclass
class Node:
    tag: str
    parent: int
    depth: int
    at: int
    side: bool = False
    main: bool = False
    chars: int = 0
    linked: int = 0
    children: int = 0
    blocks: int = 0


def raw_ends(page: str, name: str) -> dict[int, int]:
    """Where the content of each ``name`` element with an end tag ends, by where it begins."""
    ends, begun = {}, []
    for tag in re.finditer(rf"<(/?){re.escape(name)}(?:\s[^>]*)?>", page, re.I):
        if not tag[1]:
            if name in CODE and begun:
                continue
            if name not in NESTED:
                begun.clear()
            begun.append(tag.end())
        elif begun:
            ends[begun.pop()] = tag.end()
    return ends


def parse(page: str) -> tuple[list[Node], list[tuple[int, str]]]:
    """The block elements of a page, parents first, and its runs of text with the block each is in.

    Text beside other blocks, as in ``<div>text<p>more</div>``, gets a block of its own.
    """
    nodes, runs, text, raw = [Node("#page", -1, 0, 0)], [], [], {}
    stack, links, linked, at, end = [0], 0, 0, 0, len(page)

    def close_run():
        nonlocal linked
        run = " ".join(entities.unescape("".join(text)).split())
        if run:
            runs.append((stack[-1], run, min(linked, len(run)), nodes[stack[-1]].children))
        text.clear()
        linked = 0

    while at < end:
        tag = TAG.search(page, at)
        piece = page[at:tag.start() if tag else end]
        if piece:
            text.append(piece)
            linked += len(piece) if links else 0
        if not tag:
            break
        at, name = tag.end(), (tag[2] or "").lower()
        if not name:
            continue
        if name in RAW and not tag[1]:
            if not tag[3].rstrip().endswith("/"):
                if name not in raw:
                    raw[name] = raw_ends(page, name)
                rest = end if name in CODE else page.find("<", at)
                at = raw[name].get(at, rest if rest >= 0 else end)
            continue
        if name in INLINE:
            links = max(0, links + (-1 if tag[1] else 1)) if name == "a" else links
            if name == "br":
                text.append(" ")
            continue
        close_run()
        if tag[1]:
            for k in range(len(stack) - 1, 0, -1):
                if nodes[stack[k]].tag == name:
                    del stack[k:]
                    break
                if nodes[stack[k]].tag in HOLDERS and name not in HOLDERS:
                    break
            links = 0
            continue
        while len(stack) > 1 and name in ENDS.get(nodes[stack[-1]].tag, ()):
            stack.pop()
        parent = nodes[stack[-1]]
        given = " ".join(next(filter(None, m.groups()), "") for m in NAMED.finditer(tag[3])).lower().split()
        names = [words for words in (re.findall("[a-z]+", n) for n in given) if words]
        nodes.append(Node(name, stack[-1], parent.depth + 1, parent.children, is_side(names), any(MAIN_WORDS & set(n) for n in names)))
        parent.children += 1
        if name not in VOID:
            stack.append(len(nodes) - 1)
    close_run()
    placed = []
    for block, run, linked, place in runs:
        if nodes[block].children:
            nodes.append(Node("#text", block, nodes[block].depth + 1, place))
            block = len(nodes) - 1
        nodes[block].chars += len(run)
        nodes[block].linked += linked
        placed.append((block, run))
    return nodes, placed


def sides(nodes: list[Node]) -> list[bool]:
    """Whether each element says by its tag or name that it is beside the main text.

    A form around the main text and the header of an article don't.
    """
    around, within = [False] * len(nodes), [False] * len(nodes)
    for i in range(len(nodes) - 1, 0, -1):
        around[nodes[i].parent] |= around[i] or nodes[i].tag in MAIN_TAGS
    for i, n in enumerate(nodes):
        within[i] = n.tag == "article" or (i > 0 and within[n.parent])
    return [n.side or (n.tag in SIDE_TAGS and not (n.tag == "form" and around[i]) and not (n.tag == "header" and within[i]))
            for i, n in enumerate(nodes)]


def describe(nodes: list[Node], order: list[int]) -> list[list[float]]:
    """The features of each node; ``order`` has the blocks with text as they follow each other."""
    chars, linked, blocks = ([getattr(n, a) for n in nodes] for a in ("chars", "linked", "blocks"))
    for i in range(len(nodes) - 1, 0, -1):
        for total in (chars, linked):
            total[nodes[i].parent] += total[i]
        blocks[nodes[i].parent] += blocks[i] + 1
    beside = {}
    for k, i in enumerate(order):
        near = [nodes[order[j]] if 0 <= j < len(order) else None for j in (k - 1, k + 1)]
        beside[i] = [x for n in near for x in ((np.log1p(n.chars), n.linked / max(n.chars, 1)) if n else (0.0, 0.0))]
    own_side, side, main, out = sides(nodes), [False] * len(nodes), [False] * len(nodes), []
    for i, n in enumerate(nodes):
        up = n.parent
        side[i] = own_side[i] or (i > 0 and side[up])
        main[i] = n.tag in MAIN_TAGS or n.main or (i > 0 and main[up])
        siblings = nodes[up].children if i else 1
        out.append([float(x) for x in (
            own_side[i], n.tag in MAIN_TAGS, n.tag in TEXT_TAGS, n.main, side[i], main[i], n.depth, n.at, siblings,
            n.at / max(siblings, 1), np.log1p(chars[i]), np.log1p(n.chars), linked[i] / max(chars[i], 1),
            chars[i] / (blocks[i] + 1), chars[i] / max(chars[0], 1), blocks[i], *beside.get(i, (0.0,) * 4))])
    return out


def stated_roles(nodes: list[Node]) -> list[int | None]:
    """1 for main text and 0 for the rest, where the markup says so; None elsewhere."""
    roles: list[int | None] = []
    for n, side in zip(nodes, sides(nodes)):
        above = roles[n.parent] if n.parent >= 0 else None
        roles.append(0 if above == 0 or side else 1 if above == 1 or n.tag in MAIN_TAGS else None)
    return roles


def altered(nodes: list[Node], roles: list[int | None], pick: random.Random, plain: bool) -> tuple[list[Node], list[int | None]]:
    """The page as it might have been made, and where each of its nodes is now (None if gone).

    Half of what stands beside the main text is left out. With ``plain``, elements also lose their tags and
    names, half of the boxes that only hold others go, links have marks between them, and the page lies deeper.
    Otherwise the lengths of texts and links change places, so that stated names outweigh looks.
    """
    out, place, shift = [replace(nodes[0], children=0)], [0], pick.randrange(6)
    for i, n in enumerate(nodes[1:], 1):
        above = place[n.parent]
        if above is None or (roles[i] == 0 and roles[n.parent] != 0 and pick.random() < 0.5):
            place.append(None)
        elif plain and n.children and not n.chars and pick.random() < 0.5:
            place.append(above)
        else:
            up = out[above]
            new = replace(n, parent=above, depth=up.depth + 1, at=up.children, children=0)
            if plain:
                new = replace(new, tag="div", side=False, main=False, depth=new.depth + (0 if above else shift),
                              linked=int(n.linked * pick.uniform(0.6, 1)))
            out.append(new)
            up.children += 1
            place.append(len(out) - 1)
    if not plain:
        texts = [n for n in out if n.chars]
        for n, (chars, linked) in zip(texts, pick.sample([(n.chars, n.linked) for n in texts], len(texts))):
            n.chars, n.linked = chars, linked
    return out, place


def examples_of(page: str) -> list[tuple[list[float], float]]:
    """Features and role of each element whose role is stated, on the page and on three altered copies."""
    nodes, runs = parse(page)
    roles, order = stated_roles(nodes), list(dict.fromkeys(i for i, _ in runs))
    pick, copies = random.Random(crc32(page.encode("utf-8", "replace"))), [(nodes, list(range(len(nodes))))]
    copies += [altered(nodes, roles, pick, plain) for plain in (False, False, True)]
    found = []
    for copy, place in copies:
        features = describe(copy, [place[i] for i in order if place[i] is not None])
        stands = {new: old for old, new in reversed(list(enumerate(place)))}
        found += [(x, float(roles[stands[i]])) for i, x in enumerate(features) if roles[stands[i]] is not None]
    return found


@dataclass
class BoostedTrees:
    """Trees as arrays: ``feature`` is -1 at leaves, whose ``value`` counts."""

    feature: np.ndarray
    value: np.ndarray
    left: np.ndarray
    right: np.ndarray
    roots: list[tuple[int, float]]
    depth: int

    def odds(self, x: np.ndarray) -> np.ndarray:
        """Log-odds of the main text for each row of features."""
        total, rows = np.zeros(len(x)), np.arange(len(x))
        for root, weight in self.roots:
            at = np.full(len(x), root)
            for _ in range(self.depth):
                f = self.feature[at]
                on = np.where(x[rows, f] <= self.value[at], self.left[at], self.right[at])
                at = np.where(f >= 0, on, at)
            total += weight * self.value[at]
        return 2 * total


def fit_trees(pages: DataFrame, html: str = "html", max_pages: int = 1_000) -> BoostedTrees | None:
    """Learn from a stable sample of at most about ``max_pages`` pages; None if no page states a role."""
    pages = pages.where(F.col(html).isNotNull()).select(html)
    sample = pages.where(share(F.col(html), max_pages / max(pages.count(), 1)))

    def examples(batches):
        import pyarrow as pa
        for batch in batches:
            rows = [example for page in batch.column(0).to_pylist() for example in examples_of(page)]
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.list_(pa.float64())),
                                              pa.array([r[1] for r in rows], pa.float64())], names=["x", "label"])

    rows = sample.mapInArrow(examples, "x array<double>, label double").select(array_to_vector("x").alias("features"), "label") \
        .cache()
    try:
        if rows.select("label").distinct().count() < 2:
            return None
        model = GBTClassifier(maxIter=10, maxDepth=DEPTH, stepSize=0.3, seed=7).fit(rows)
    finally:
        rows.unpersist()
    table, roots = [], []

    def add(node) -> int:
        i = len(table)
        table.append(None)
        if node.subtreeDepth() == 0:
            table[i] = (-1, node.prediction(), 0, 0)
        else:
            split = node.split()
            table[i] = (split.featureIndex(), split.threshold(), add(node.leftChild()), add(node.rightChild()))
        return i

    for tree, weight in zip(model.trees, model.treeWeights):
        roots.append((add(tree._call_java("rootNode")), weight))
    feature, value, left, right = map(np.array, zip(*table))
    return BoostedTrees(feature, value, left, right, roots, DEPTH)


def decode(nodes: list[Node], odds: np.ndarray) -> list[bool]:
    """The likeliest choice of nodes in which every kept node's parent is kept.

    Dropping a node costs the log-odds of all kept below it, so a subtree stays when what it holds
    gains more than the path to it loses.
    """
    gain = odds.tolist()
    for i in range(len(nodes) - 1, 0, -1):
        gain[nodes[i].parent] += max(gain[i], 0.0)
    kept = [True]
    for i in range(1, len(nodes)):
        kept.append(kept[nodes[i].parent] and gain[i] > 0)
    return kept


def extract_main_text(pages: DataFrame, trees: BoostedTrees | None, html: str = "html", output: str = "text") -> DataFrame:
    """``pages`` with the main text: blocks in page order, parted by an empty line.

    White space within a block becomes one space, and character references are decoded. Repeated rows each
    get their text. A null or
    empty page has an empty text, and so has every page if there are no trees. A column of
    ``pages`` that has the name of the output is replaced.
    """
    shared = pages.sparkSession.sparkContext.broadcast(trees)

    def extract(batches):
        for batch in batches:
            texts = []
            for page in batch.column(batch.schema.get_field_index(html)):
                page = page.as_py()
                if not page or shared.value is None:
                    texts.append("")
                    continue
                nodes, runs = parse(page)
                features = describe(nodes, list(dict.fromkeys(i for i, _ in runs)))
                kept = decode(nodes, shared.value.odds(np.array(features)))
                texts.append("\n\n".join(run for node, run in runs if kept[node]))
            yield [texts]

    return with_columns_from(pages, T.StructType([T.StructField(output, T.StringType())]), extract)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return extract_main_text(pages, fit_trees(pages)).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
