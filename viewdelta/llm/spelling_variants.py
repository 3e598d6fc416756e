"""Groups spelling variants: words that differ by one inserted, deleted or replaced character.

Two words differ by one such edit exactly if their common prefix and suffix together reach the longer
word's length less one. Half of the longer word is then untouched, so only words that share such a half
are compared: they lie together as padded matrices of code points, and blocks of rows are compared with
each other. A half that too many words share is halved again, until one open position is left; no
set of words compared with each other therefore grows with the corpus.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewdelta.llm.common import text_pieces, written

LETTERS = r"[A-Za-zÀ-ÿ]"
#: Distinct words that a task counts before it hands them on.
COUNTED_WORDS = 200_000
#: Words that may share a half before it is halved again, and rows of one task's matrices.
MOST_TOGETHER, ROWS = 1_000, 50_000
#: Characters that a comparison of two blocks touches at most, unless two words alone have more.
BLOCK_CHARACTERS = 1_000_000

PART = "word string, n long, size int, head int, tail int, below int"


def count_words(docs: DataFrame, text: str = "text", least_length: int = 7, least_count: int = 2) -> DataFrame:
    """``word, n`` of every run of letters, A-Z in lower case, that is long and frequent enough."""
    runs = re.compile(LETTERS + "{%d,}" % least_length)

    def count(batches):
        found = Counter()

        def rows():
            out = pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())],
                                             names=["word", "n"])
            found.clear()
            return out

        for batch in batches:
            for texts in text_pieces(batch, text):
                found.update(runs.findall(b"\n".join(texts).lower().decode()))
                if len(found) > COUNTED_WORDS:
                    yield rows()
        yield rows()

    return docs.select(text).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")) \
        .where(F.col("n") >= least_count)


def _halves(parts: DataFrame) -> DataFrame:
    """Each row twice: with the first and with the second half of its open positions fixed.

    ``size`` is the longer word's length; ``head`` and ``tail`` characters are fixed. Pairs that agree
    in the first half belong there, so the other row takes only those whose prefix ends ``below`` it.
    """
    half = F.expr("(size - head - tail) div 2")
    first = F.struct((F.col("head") + half).alias("head"), F.col("tail").alias("tail"), F.col("below").alias("below"))
    second = F.struct(F.col("head").alias("head"), (F.col("size") - F.col("head") - half).alias("tail"),
                      (F.col("head") + half).alias("below"))
    halved = parts.select("word", "n", "size", F.explode(F.array(first, second)).alias("_p"))
    return halved.select("word", "n", "size", "_p.*").withColumn(
        "half", F.concat_ws("\n", "size", "head", "tail", F.expr("left(word, head)"), F.expr("right(word, tail)")))


def _matrix(words: list[str]) -> np.ndarray:
    width = max(map(len, words))
    return np.array(words, f"U{width}").view(np.uint32).reshape(len(words), width)


def _near_pairs(words: list[str], size: np.ndarray, below: np.ndarray, half: np.ndarray) -> np.ndarray:
    """Row pairs of near words. Rows are sorted by ``half``; only blocks that share one are compared."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.append(np.flatnonzero(half[1:] != half[:-1]) + 1, len(half))  # where each half's rows end
    end_of = ends[np.searchsorted(ends, np.arange(len(half)), side="right")]
    pairs, at = [np.empty((2, 0), np.int64)], 0
    while at < len(words):
        rows = max(1, min(64, int((BLOCK_CHARACTERS / lengths[at:at + 64].max()) ** 0.5)))
        stop = min(at + rows, len(words))
        for other in range(at, end_of[stop - 1], rows):
            last = min(other + rows, end_of[stop - 1])
            near = _compare(words[at:stop], words[other:last])
            same = (half[at:stop, None] == half[None, other:last]) & (np.arange(at, stop)[:, None] < np.arange(other, last))
            a, b = lengths[at:stop, None], lengths[None, other:last]
            prefix, suffix = near
            longer = np.maximum(a, b)
            hit = same & (longer == size[at:stop, None]) & (np.abs(a - b) <= 1) & (prefix + suffix >= longer - 1) \
                & (prefix < below[at:stop, None])
            pairs.append(np.stack(np.nonzero(hit)) + [[at], [other]])
        at = stop
    return np.concatenate(pairs, axis=1)


def _compare(a: list[str], b: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Lengths of the common prefix and the common suffix of every word of ``a`` and of ``b``."""
    out = []
    for one, other in ((a, b), ([w[::-1] for w in a], [w[::-1] for w in b])):
        both = _matrix([*one, *other])
        differ = both[:len(a), None] != both[None, len(a):]
        out.append(np.where(differ.any(axis=2), differ.argmax(axis=2), both.shape[1]))
    return out[0], out[1]


def _compare_rows(rows: pa.Table) -> pa.Table:
    """For each word of one task's rows that has near ones: how many, and the most frequent of them."""
    rows = rows.sort_by("half")
    words, n = rows["word"].to_pylist(), rows["n"].to_numpy()
    half = rows["half"].combine_chunks().dictionary_encode().indices.to_numpy()
    a, b = _near_pairs(words, rows["size"].to_numpy(), rows["below"].to_numpy(), half)
    best: dict[str, list] = {}
    for word, near, count in zip(np.append(a, b).tolist(), np.append(b, a).tolist(), n[np.append(b, a)].tolist()):
        rank, known = (-count, words[near]), best.get(words[word])
        if known is None:
            best[words[word]] = [1, rank]
        else:
            known[:] = known[0] + 1, min(known[1], rank)
    return pa.table({"word": pa.array(best, pa.string()), "n_near": pa.array([x[0] for x in best.values()], pa.int64()),
                     "minus_n": pa.array([x[1][0] for x in best.values()], pa.int64()),
                     "near": pa.array([x[1][1] for x in best.values()], pa.string())})


def near_words(words: DataFrame) -> DataFrame:
    """``word, n_near, near, near_n`` of each word that has near ones: their number, and the most
    frequent of them (of equally frequent ones the first by code point). ``words`` are distinct."""
    size = F.length("word")
    parts = words.select("word", "n", F.explode(F.array(size, size + 1)).alias("size")).select(
        "*", F.lit(0).alias("head"), F.lit(0).alias("tail"), (F.col("size") + 1).alias("below"))
    found = None
    while True:
        parts = written(_halves(parts), "word-halves")
        crowded = written(parts.where("size - head - tail > 1").groupBy("half").count()
                          .where(F.col("count") > MOST_TOGETHER).select("half"), "crowded-halves")
        more = not crowded.isEmpty()
        fitting = parts.join(crowded, "half", "left_anti") if more else parts
        units = max(1, -(-parts.count() // ROWS))
        near = fitting.withColumn("unit", F.pmod(F.xxhash64("half"), F.lit(units))).groupBy("unit").applyInArrow(
            _compare_rows, "word string, n_near long, minus_n long, near string")
        found = near if found is None else found.unionByName(near)
        if not more:
            break
        parts = parts.join(crowded, "half", "left_semi").drop("half")
    best = F.min(F.struct("minus_n", "near"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("_b")).select(
        "word", "n_near", F.col("_b.near").alias("near"), (-F.col("_b.minus_n")).alias("near_n"))


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word, root`` from ``word, form``: the last word that its forms lead to.

    Each step doubles the distance followed. Forms must not lead in a circle.
    """
    ends = forms.select("word", F.col("form").alias("root"))
    while True:
        further = ends.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        ends = written(ends.join(further, "root", "left").select(
            "word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("moved")), "word-roots")
        if ends.where("moved").isEmpty():
            return ends.select("word", "root")
        ends = ends.drop("moved")


def group_variants(docs: DataFrame, text: str = "text", least_length: int = 7, least_count: int = 2,
                   times: int = 10) -> DataFrame:
    """Every word of the texts with the word it is probably a misspelling of.

    Gives ``word, form, root, n, n_near, form_n``: ``form`` is the most frequent word one edit away, if it
    stands at least ``times`` as often; ``root`` is where forms lead in the end, the word itself if it
    has none. Words are runs of letters of ``least_length`` or more that occur ``least_count`` times.
    Null and empty texts have none, and an empty table gives no rows; repeated rows count each time.
    """
    words = written(count_words(docs, text, least_length, least_count), "word-counts")
    usual = F.col("near_n") >= times * F.col("n")
    result = written(words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("near")).alias("form"),
        F.when(usual, F.col("near_n")).alias("form_n")), "word-forms")
    roots = follow_forms(result.where("form IS NOT NULL"))
    return result.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
