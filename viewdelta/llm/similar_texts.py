"""Groups documents whose sets of word shingles overlap, by T-occurrence search (DivideSkip).

1. Documents with equal sets stand for one another. Of each set, the shingles with the lowest
   hashes are counted over the corpus: a set with a partner shares a known number of them, which
   leaves few sets to compare.
2. Each remaining set is dealt into so many parts that two similar sets agree on one whole part at
   least. Sets that share a part form candidate groups. This loses no pair.
3. Groups are searched in units of bounded size: short inverted lists are merged, long ones probed,
   and sets that reach the required overlap are linked. A set isn't compared with those it is
   already connected to, so a group of copies costs a link each, not one for each pair.
4. Groups too large for a unit are searched in blocks, and a few sets of each block link its bulk to
   that of the first. What isn't connected to the bulk of its group then visits the other blocks in
   which a set shares a part with it, in rounds of bounded size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewdelta.llm.common import WordPrints, mix, ngram_prints, read_table, sent_whole, slices, texts_of, written
from viewdelta.operators.components import connected_components

#: Shingles that one task compares at a time.
UNIT = 3_000_000
#: Sets of a block's largest component that look for a link to the first block.
FEW = 8
#: Similar sets agree on more than this many parts, plus a tenth of those they may differ in. Parts with
#: fewer than ``SLIGHT`` shingles often agree by chance and are left out where that can't hide a pair.
SPARE, SLIGHT = 3, 2
#: Low hashes that two similar sets have in common at least, in percent of a set. More of them need more
#: room to count, but leave fewer sets to compare.
SHARED = 5


def shingle_set(words: list[bytes], size: int, prints: WordPrints) -> np.ndarray:
    """Sorted fingerprints of the distinct shingles; a shorter text is one shingle."""
    n = min(size, len(words))
    return np.unique(ngram_prints(prints.of(words), n, seed=n)) if n else np.empty(0, np.uint64)


def low_hashes(shingles: np.ndarray, percent: int) -> np.ndarray:
    """The shingles that come first by hash: so many that similar sets share ``SHARED`` % of
    the smaller one or more."""
    n = len(shingles)
    return shingles[:n - -(-percent * n // 100) + -(-SHARED * n // 100)]


def size_classes(percent: int, largest: int) -> np.ndarray:
    """Least sizes of classes such that similar sets lie in the same or neighbouring ones."""
    bounds = [1]
    while bounds[-1] <= largest:
        bounds.append(bounds[-1] * 100 // percent + 1)
    return np.array([*bounds, bounds[-1] * 100 // percent + 1])


def part_prints(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Fingerprints of the set's parts, in its own size class and in the next."""
    bounds, out = size_classes(percent, len(shingles)), []
    own = int(np.searchsorted(bounds, len(shingles), side="right")) - 1
    for c in (own, own + 1):
        largest = (bounds[c + 1] if c + 1 < len(bounds) else bounds[c] * 100 // percent + 1) - 1
        differ = (100 - percent) * 2 * int(largest) // (100 + percent)
        spare = SPARE + differ // 10
        parts = differ + 1 + spare
        at = (mix(shingles + np.uint64(c)) % np.uint64(parts)).astype(np.int64)
        total = np.zeros(parts, np.uint64)
        np.add.at(total, at, mix(shingles ^ np.uint64(0x5BD1E995)))
        held = np.bincount(at, minlength=parts)
        filled = held >= (SLIGHT if (held < SLIGHT).sum() <= spare else 1)
        label = np.arange(parts, dtype=np.uint64) + np.uint64(c << 40)
        out.append(mix(total + mix(label))[filled])
        if (held == 0).sum() > spare:
            out.append(mix(np.array([c << 40 | 1 << 39], np.uint64)))
    return np.concatenate(out)


def list_numbers(shingles: np.ndarray) -> np.ndarray:
    """The place of each shingle among the distinct ones, in few bytes: units are large."""
    by = np.argsort(shingles)
    ordered = shingles[by]
    number = np.zeros(len(shingles), np.int32)
    np.cumsum(ordered[1:] != ordered[:-1], out=number[1:], dtype=np.int32)
    del ordered
    out = np.empty_like(number)
    out[by] = number
    return out


class InvertedLists:
    """Which sets of a unit hold each shingle, as one array sorted by shingle and then by set."""

    def __init__(self, sets: list[np.ndarray]):
        self.sets, n = sets, len(sets)
        number = list_numbers(np.concatenate(sets))
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(number))])
        self.order = number.astype(np.int64)  # list number and set in one value
        self.order *= n
        self.order += np.repeat(np.arange(n, dtype=np.int32), [len(s) for s in sets])
        self.order.sort()
        self.lists = np.split(number, np.cumsum([len(s) for s in sets])[:-1])

    def search(self, q: int, percent: int, wanted) -> np.ndarray:
        """Sets that share enough with set ``q``, of those that ``wanted`` lets through."""
        n, lists = len(self.sets), self.lists[q].astype(np.int64)
        least = -(-percent * len(lists) // 100)
        lengths = self.starts[lists + 1] - self.starts[lists]
        lists = lists[np.argsort(lengths, kind="stable")]
        longest = int(lengths.max())
        if longest < 2:
            return np.empty(0, np.int64)
        n_long = min(int(least / (0.0085 * np.log2(longest) + 1)), least - 1)
        short, long = lists[:len(lists) - n_long], lists[len(lists) - n_long:]
        sizes = self.starts[short + 1] - self.starts[short]
        at = np.repeat(self.starts[short] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        count = np.bincount(self.order[at] % n, minlength=n)
        found = wanted(np.flatnonzero(count >= least - n_long))
        if not len(found):
            return found
        shared = count[found]
        for block in range(0, len(found), 1_000):  # binary search for each candidate in each long list
            some = found[block:block + 1_000]
            probe = long[:, None] * n + some
            place = np.minimum(np.searchsorted(self.order, probe), len(self.order) - 1)
            shared[block:block + 1_000] += (self.order[place] == probe).sum(0)
        union = len(lists) + np.array([len(self.sets[i]) for i in found]) - shared
        return found[100 * shared >= percent * union]


def link_similar(sets: list[np.ndarray], percent: int, asked: np.ndarray, whole: np.ndarray | None = None):
    """Links that connect what is similar: a pair is left out only if others connect it already.

    ``asked`` marks the sets to search with. ``whole`` names what is connected from the start.
    """
    index, label = InvertedLists(sets), np.arange(len(sets))
    if whole is not None:
        label = np.unique(whole, return_inverse=True)[1]
    for q in np.flatnonzero(asked).tolist():
        for other in index.search(q, percent, lambda found: found[label[found] != label[q]]).tolist():
            if label[other] != label[q]:
                yield q, other
                label[label == label[other]] = label[q]


def _search_units(units: DataFrame, percent: int) -> DataFrame:
    """Links ``u, v`` within each ``unit`` of rows ``unit, print, shingles, asked, whole``."""

    def search(table: pa.Table) -> pa.Table:
        prints, own, pairs = table["print"].to_numpy(), table["whole"].to_numpy(), []
        if len(prints) > 1:
            sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in table["shingles"]]  # views, not copies
            pairs = list(link_similar(sets, percent, np.array(table["asked"].to_pylist()), own))
        return pa.table({"u": pa.array([prints[a] for a, _ in pairs], pa.int64()),
                         "v": pa.array([prints[b] for _, b in pairs], pa.int64())})

    return units.select("unit", "print", "shingles", "asked", "whole").groupBy("unit").applyInArrow(search, "u long, v long")


def _visit_blocks(split: DataFrame, visits: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between the sets of ``visits`` (``print, group, block``) and those that lie in the block.

    A block's visitors come in rounds of about ``UNIT`` shingles, so that no task grows with the group.
    """
    visits = written(visits.join(split.select("print", "n", "whole"), "print"), "block-visits")
    rounds = visits.groupBy("group", "block").agg((F.floor(F.sum("n") / UNIT) + 1).alias("rounds"))
    guests = visits.join(rounds, ["group", "block"]).withColumn("round", F.pmod(F.xxhash64("print"), "rounds"))
    hosts = split.join(rounds, ["group", "block"]) \
        .withColumn("round", F.explode(F.sequence(F.lit(0).cast("long"), F.col("rounds") - 1)))
    unit = F.xxhash64("group", "block", "round").alias("unit")
    meet = guests.select(unit, "print", "whole", F.lit(True).alias("asked")).unionByName(
        hosts.select(unit, "print", "whole", F.lit(False).alias("asked")))
    return written(_search_units(meet.join(sets, "print"), percent), "similar-links")


def _components(edges: DataFrame) -> DataFrame:
    """``print, component`` of every set on an edge."""
    if edges.isEmpty():
        return edges.select(F.col("u").alias("print"), F.col("v").alias("component"))
    return connected_components(edges).select(F.col("node").alias("print"), "component")


def similar_texts(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """``key``, ``n_shingles`` and ``component``: the smallest key that links lead to, one row per row.

    Two texts link when their sets of ``size``-word shingles (A-Z in lower case) have a Jaccard
    similarity of ``percent`` or more. A text of fewer words is one shingle; null and empty texts,
    or those of white space, have none and link with nothing. Rows with equal sets are linked, also
    if their keys are equal. A null key is in a component but never names one, unless it is alone.
    """
    labelled = _labelled(docs, key, text, size, percent)
    first = labelled.where(F.col("print").isNotNull()).groupBy("component").agg(F.min("_key").alias("first"))
    return labelled.join(first, "component", "left").select(
        F.col("_key").alias(key), F.col("n").alias("n_shingles"), F.coalesce("first", "_key").alias("component"))


def without_near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group: that with the smallest key, then the smallest hash.

    Null keys come last. Texts without words all stay, and rows that repeat key and text count once.
    Only the rows to leave out and the repeated ones are looked up, so that most texts stay where they are.
    """
    labelled = _labelled(docs, key, text, size, percent)
    rank = F.struct(F.col("_key").isNull().alias("none"), "_key", "body")
    best = labelled.where("component IS NOT NULL").groupBy("component").agg(F.min(rank).alias("best"))
    is_best = F.col("best").isNull() | (F.col("_key").eqNullSafe(F.col("best._key")) & (F.col("body") == F.col("best.body")))
    verdicts = labelled.join(best, "component", "left").groupBy("_key", "body").agg(
        F.max(is_best).alias("_kept"), F.count("*").alias("_rows")).where("_rows > 1 OR NOT _kept")
    same = F.col("_key").eqNullSafe(F.col("_id")) & (F.col("body") == F.col("_hash"))
    marked = docs.withColumns({"_id": F.col(key), "_hash": F.xxhash64(text)}) \
        .join(sent_whole(written(verdicts, "near-copy-verdicts")), same, "left")
    repeated = marked.where("_kept").dropDuplicates(["_id", "_hash"])
    return marked.where("_kept IS NULL").unionByName(repeated).select(*docs.columns)


def _labelled(docs: DataFrame, key: str, text: str, size: int, percent: int) -> DataFrame:
    """``_key, body, n, print, component`` of every row; null components have no shingles."""
    kind = docs.schema[key].dataType.simpleString()

    def outline(batches):
        prints = WordPrints()
        for batch in slices(batches):
            sets = [shingle_set(t.lower().split(), size, prints) for t in texts_of(batch, "_text")]
            whole = [int(mix(s * np.uint64(0xD6E8FEB86659FD93)).sum(dtype=np.uint64)) if len(s) else None for s in sets]
            low = [low_hashes(s, percent) for s in sets]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(2), pa.array([len(s) for s in sets], pa.int64()),
                pa.array(np.array([w or 0 for w in whole], np.uint64).view(np.int64), mask=np.array([w is None for w in whole], bool)),
                pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, low)]).astype(np.int32)),
                                         pa.array(np.concatenate([*low, np.empty(0, np.uint64)]).view(np.int64)))],
                names=["_key", "body", "n", "print", "low"])

    rows = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"), F.xxhash64(text).alias("body"))
    rows = written(rows.mapInArrow(outline, f"_key {kind}, body long, n long, print long, low array<long>"), "shingle-outlines")
    groups = written(_linked_sets(docs, rows, key, text, size, percent), "similar-texts")
    return rows.select("_key", "body", "n", "print").join(groups, "print", "left") \
        .withColumn("component", F.coalesce("component", "print"))


def _linked_sets(docs: DataFrame, rows: DataFrame, key: str, text: str, size: int, percent: int) -> DataFrame:
    """``print, component`` for every set that is linked with a different one."""
    # Dealt out by shingle once, for both counting and looking up.
    low = rows.where(F.col("print").isNotNull()).select("print", F.explode("low").alias("shingle")).repartition("shingle")
    counts = low.groupBy("shingle").agg(F.count("print").alias("n_rows")).where("n_rows > 1")
    hits = low.join(counts, "shingle").groupBy("print", "n_rows").agg(F.count("*").alias("hits"))
    sets = rows.where(F.col("print").isNotNull()).groupBy("print").agg(
        F.max("n").alias("n"), F.count("*").alias("copies"), F.min(F.struct(F.col("_key").isNull(), "_key", "body")).alias("first"))
    # A shingle is shared if more rows have it than the set has copies; each copy has counted it.
    left = hits.join(sets, "print").where("n_rows > copies").groupBy("print", "first").agg(
        F.sum(F.col("hits") / F.col("copies")).alias("shared"), F.max("n").alias("n")) \
        .where(F.col("shared") >= F.ceil(F.col("n") * SHARED * percent / 10_000 - 1e-9) - 1e-6)
    left = written(left.select("print", "first.body", F.col("first._key").alias("_first")), "sets-to-compare")

    def deal(batches):
        prints = WordPrints()
        for batch in slices(batches):
            own = [shingle_set(t.lower().split(), size, prints) for t in texts_of(batch, "_text")]
            parts = [part_prints(s, percent) for s in own]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([s.tobytes() for s in own], pa.binary()), pa.array([len(s) for s in own], pa.int64()),
                pa.array([p.view(np.int64) for p in parts], pa.list_(pa.int64()))], names=["print", "shingles", "n", "parts"])

    bodies = docs.select(F.xxhash64(text).alias("body"), F.col(text).alias("_text"), F.col(key).alias("_key"))
    sets = written(bodies.join(sent_whole(left), "body").where(F.col("_key").eqNullSafe(F.col("_first")))
                   .select("print", "_text").mapInArrow(deal, "print long, shingles binary, n long, parts array<long>"), "shingle-sets")
    parts = sets.select("print", F.explode("parts").alias("part"))
    hubs = parts.groupBy("part").agg(F.min("print").alias("v"))
    groups = _components(written(parts.join(hubs, "part").select(F.col("print").alias("u"), "v").where("u <> v").distinct(),
                                 "candidate-links"))
    members = written(sets.select("print", "n").join(groups.withColumnRenamed("component", "group"), "print"), "candidate-groups")
    totals = members.groupBy("group").agg((F.floor(F.sum("n") / UNIT) + 1).alias("blocks"))
    units = 1 + (members.agg(F.sum("n")).first()[0] or 0) // UNIT
    members = written(members.join(totals, "group").withColumn("block", F.pmod("print", "blocks")), "candidate-blocks")
    unit = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("group"), F.lit(units))).otherwise(F.xxhash64("group", "block"))
    sets = sets.select("print", "shingles")
    search = sets.join(sent_whole(members), "print").select(
        unit.alias("unit"), "print", "shingles", F.lit(True).alias("asked"), F.col("print").alias("whole"))
    links = written(_search_units(search, percent), "similar-links")
    components = _components(links)
    split = members.where("blocks > 1")
    if split.isEmpty():
        return components
    # Each block's largest component is mostly part of one: a few of its sets find the link to the first block.
    split = written(split.join(components, "print", "left").withColumn("whole", F.coalesce("component", "print"))
                    .drop("component"), "split-groups")
    bulk = split.groupBy("group", "block", "whole").agg(F.sort_array(F.collect_list("print")).alias("prints")) \
        .groupBy("group", "block").agg(F.max_by("prints", F.struct(F.size("prints"), "whole")).alias("prints"))
    few = bulk.where("block > 0").select(F.explode(F.slice("prints", 1, FEW)).alias("print"), "group", F.lit(0).cast("long").alias("block"))
    links = links.unionByName(_visit_blocks(split, few, sets, percent))
    components = written(_components(links), "similar-components")
    # What isn't in the largest component of its group may have links to other blocks.
    split = split.drop("whole").join(components, "print", "left").withColumn("whole", F.coalesce("component", "print"))
    largest = split.groupBy("group", "whole").agg(F.count("*").alias("n_sets")).groupBy("group") \
        .agg(F.max_by("whole", F.struct("n_sets", "whole")).alias("largest"))
    split = written(split.join(largest, "group").withColumn("asked", F.col("whole") != F.col("largest")), "split-groups")
    if split.where("asked").isEmpty():
        return components
    # They need to meet only those blocks in which another set has one of their parts.
    held = parts.join(split.select("print", "group", "block", "asked"), "print")
    visits = held.where("asked").select("part", "print", F.col("block").alias("own")).join(
        held.select("part", "group", "block").distinct(), "part").where("block <> own").select("print", "group", "block").distinct()
    more = _visit_blocks(split, visits, sets, percent)
    return components if more.isEmpty() else _components(links.unionByName(more))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to: four-word shingles, 85 % alike."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return similar_texts(docs, size=4, percent=85).withColumnRenamed("component", "component_id")
