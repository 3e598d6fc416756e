"""Removes passages that stand earlier in the corpus, with prefix-partitioned suffix trees.

Only suffixes that can lie below a deep branch are worth a place in a tree. In every window of
``window`` words one six-word run has the lowest hash, and it is the same in every copy of the
window. Runs that occur once in the corpus are dropped. The others are the prefixes by which
suffixes are dealt out; a prefix with very many suffixes is lengthened to the whole window. Each task
sorts its suffixes and joins those that agree on ``window`` words: an inner node of the suffix tree
at that depth or deeper, whose earliest leaf stays.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewdelta.llm.common import (ANY_WORD, SPANS, WordPrints, ngram_prints, read_table, sent_whole, slices, spans_of,
                                  texts_of, with_columns_from, without_spans, written)

PREFIX = 6
#: Suffixes of one prefix beyond which the prefix is lengthened, and stretches dealt to a task.
MANY, UNIT = 100_000, 100_000


def _slide(values: np.ndarray, size: int, choose) -> np.ndarray:
    """The chosen value of each run of ``size`` neighbours."""
    out, have = values, 1
    while have < size:
        step = min(have, size - have)
        out, have = choose(out[:-step], out[step:]), have + step
    return out


def window_prefixes(prints: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The prefix of each window, and every place in the text where such a prefix stands."""
    runs = ngram_prints(prints, PREFIX)
    size = window - PREFIX + 1
    if len(runs) < size:
        return runs[:0], runs[:0]
    lowest = _slide(runs, size, np.minimum)
    around = _slide(np.concatenate([np.zeros(size - 1, np.uint64), lowest, np.zeros(size - 1, np.uint64)]), size, np.maximum)
    return lowest, runs[around == runs]


def later_suffixes(stretches: list[np.ndarray], order: np.ndarray, starts: np.ndarray, window: int) -> list[np.ndarray]:
    """For each stretch of words, which of its suffixes stand earlier in another place.

    ``order`` ranks the stretches' documents, ``starts`` are their places in them. Suffixes are
    sorted by prefixes of doubling length, up to the depth of ``window`` words.
    """
    text = np.concatenate(stretches)
    edges = np.cumsum([0, *map(len, stretches)])
    rank, have = np.unique(text, return_inverse=True)[1].astype(np.int64), 1
    while have < window:
        step = min(have, window - have)
        key = rank[:len(rank) - step] * (int(rank.max()) + 1) + rank[step:]
        rank, have = np.unique(key, return_inverse=True)[1].astype(np.int64), have + step
    lengths = np.diff(edges) - window + 1
    owner = np.repeat(np.arange(len(stretches)), lengths)
    within = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    node = rank[edges[owner] + within]
    place = starts[owner] + within
    sorted_ = np.lexsort((place, order[owner], node))
    first = np.concatenate([[True], node[sorted_][1:] != node[sorted_][:-1]])
    earliest = sorted_[first][np.cumsum(first) - 1]  # the earliest leaf below each suffix's node
    later = np.empty(len(node), bool)
    later[sorted_] = (order[owner][earliest] != order[owner][sorted_]) | (place[earliest] != place[sorted_])
    return np.split(later, np.cumsum(lengths)[:-1])


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = 20) -> DataFrame:
    """``docs`` without the words of any window that starts earlier elsewhere; adds ``n_words`` and ``n_removed``.

    Earlier means a smaller key, or the same document and an earlier start; null keys come last.
    Windows are judged on the input. White space around what is left stays as it is. Rows with the
    same key and text are one document, which doesn't repeat itself; among rows with the same key
    and other texts, a hash of the text decides. Null texts stay null and empty ones empty. Words
    are compared by 32 bits of their fingerprints, and the prefix they share by 64.
    """
    kind = docs.schema[key].dataType.simpleString()
    bodies = docs.withColumn("_body", F.xxhash64(text))

    def outline(batches):
        prints = WordPrints()
        for batch in slices(batches):
            places = [window_prefixes(prints.of(t.split()), window)[1] for t in texts_of(batch, "_text")]
            lists = []
            for p in places:  # twice is enough to know a prefix as repeated
                own, n = np.unique(p, return_counts=True)
                lists.append(np.concatenate([own, own[n > 1]]))
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(1),
                pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, lists)]).astype(np.int32)),
                                         pa.array(np.concatenate([*lists, np.empty(0, np.uint64)]).view(np.int64)))],
                names=["_key", "_body", "prefixes"])

    rows = written(bodies.select(F.col(key).alias("_key"), "_body", F.col(text).alias("_text"))
                   .mapInArrow(outline, f"_key {kind}, _body long, prefixes array<long>"), "text-prefixes")
    rows = rows.where(F.size("prefixes") > 0)
    # Copies of a whole text go whole; only the first one takes part.
    firsts = written(rows.groupBy("_body").agg(F.min("_key").alias("_first"), F.count("*").alias("copies")), "first-copies")
    copied = firsts.where("copies > 1")
    prefixes = rows.join(sent_whole(copied), "_body", "left").where(F.col("copies").isNull() | F.col("_key").eqNullSafe(F.col("_first"))) \
        .select("_body", F.explode("prefixes").alias("prefix"))
    often = prefixes.groupBy("prefix").agg(F.count("*").alias("n")).where("n > 1")
    shared = prefixes.join(often, "prefix").groupBy("_body").agg(
        F.collect_set("prefix").alias("shared"), F.collect_set(F.when(F.col("n") > MANY, F.col("prefix"))).alias("many"))
    shared = written(shared.join(firsts, "_body"), "shared-prefixes")
    units = 1 + (shared.agg(F.sum(F.size("shared"))).first()[0] or 0) // UNIT
    fields = T.StructType([T.StructField("unit", T.LongType()), T.StructField("_body", T.LongType()),
                           T.StructField("_first", docs.schema[key].dataType), T.StructField("start", T.IntegerType()),
                           T.StructField("n", T.IntegerType()), T.StructField("words", T.BinaryType())])

    def deal(batches):
        prints = WordPrints()
        for batch in batches:
            out, seen = [], set()
            columns = [batch.column(i).to_pylist() for i in (0, 1, 3, 4)]
            each = sorted(zip(*columns, texts_of(batch, "_text")), key=lambda r: (r[1] is None, r[1], r[0]))
            for (body, first, shared_, many, whole), before in zip(each, [None, *each]):
                if before and before[0] == body:  # a repeated row
                    continue
                own = prints.of(whole.split())
                prefix = window_prefixes(own, window)[0]
                long = np.isin(prefix, np.array(many, np.int64).view(np.uint64))
                change = np.flatnonzero(np.concatenate([[True], (prefix[1:] != prefix[:-1]) | long[1:]]))
                ends = np.append(change[1:], len(prefix))
                taken = np.isin(prefix[change], np.array(shared_, np.int64).view(np.uint64))
                deeper = ngram_prints(own, window) if long.any() else prefix
                words = own.astype(np.uint32)
                for a, b in zip(change[taken].tolist(), ends[taken].tolist()):
                    stretch = words[a:b + window - 1].tobytes()
                    if stretch in seen:  # an equal stretch of this batch stands earlier: no need to send the words
                        out.append((None, body, first, a, b - a, None))
                        continue
                    seen.add(stretch)
                    out.append((int((deeper if long[a] else prefix)[a] % np.uint64(units)), body, first, a, b - a, stretch))
            for at in range(0, len(out), 100_000):
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out[at:at + 100_000]), (
                    pa.int64(), pa.int64(), batch.schema.field(1).type, pa.int32(), pa.int32(), pa.binary()))],
                    names=fields.names)

    def grow(table: pa.Table) -> pa.Table:
        starts, bodies_, keys = table["start"].to_numpy(), table["_body"].to_numpy(), table["_first"].to_pylist()
        ranked = sorted(range(len(keys)), key=lambda i: (keys[i] is None, keys[i], bodies_[i]))
        order, number = np.empty(len(keys), np.int64), -1
        for i, j in zip(ranked, [None, *ranked]):
            number += j is None or (keys[i], bodies_[i]) != (keys[j], bodies_[j])
            order[i] = number
        later = later_suffixes([np.frombuffer(w, np.uint32) for w in table["words"].to_pylist()], order, starts, window)
        found = [(b, s + r["start"], r["stop"] - r["start"]) for b, s, l in zip(bodies_.tolist(), starts.tolist(), later)
                 if l.any() for r in spans_of(l)]
        return pa.table([pa.array([f[i] for f in found], k) for i, k in enumerate((pa.int64(), pa.int32(), pa.int32()))],
                        names=["_body", "start", "n"])

    texts = bodies.select("_body", F.col(key).alias("_key"), F.col(text).alias("_text"))
    # Which equal stretches meet in a batch is up to chance, so what was sent is settled by writing it.
    stretches = written(sent_whole(shared).join(texts, "_body").where(F.col("_key").eqNullSafe(F.col("_first"))) \
        .select("_body", "_first", "_text", "shared", "many").mapInArrow(deal, fields), "suffix-stretches")
    spans = stretches.where("words IS NOT NULL").groupBy("unit").applyInArrow(grow, "_body long, start int, n int") \
        .unionByName(stretches.where("words IS NULL").select("_body", "start", "n")).groupBy("_body").agg(
        F.collect_list(F.struct("start", (F.col("start") + F.col("n") + window - 1).alias("stop"))).alias("_spans"))
    verdicts = firsts.join(written(spans, "repeated-spans"), "_body", "left") \
        .where(F.col("_spans").isNotNull() | (F.col("copies") > 1)).select("_body", "_first", "_spans")
    verdicts = sent_whole(written(verdicts, "repeat-verdicts"))
    found = bodies.join(verdicts, "_body", "left").withColumn(
        "_copy", F.col("_first").isNotNull() & ~F.col("_first").eqNullSafe(F.col(key)))
    added = T.StructType([T.StructField(text, T.StringType()), T.StructField("n_words", T.LongType()),
                          T.StructField("n_removed", T.LongType())])

    def cut(batches):
        for batch in batches:
            column = lambda name: batch.column(batch.schema.get_field_index(name))
            out = []
            for body, spans_, copy in zip(column(text).cast(pa.binary()).to_pylist(), column("_spans").to_pylist(),
                                          column("_copy").to_pylist()):
                n = len((body or b"").split())
                if copy:
                    spans_ = [{"start": 0, "stop": n}]
                if not spans_:
                    out.append((None if body is None else body.decode(), n, 0))
                    continue
                gone = np.zeros(n + 1, np.int64)
                np.add.at(gone, [s["start"] for s in spans_], 1)
                np.add.at(gone, [s["stop"] for s in spans_], -1)
                gone = np.cumsum(gone)[:-1] > 0
                out.append((without_spans(body, spans_of(gone), ANY_WORD), n, int(gone.sum())))
            yield [list(c) for c in zip(*out)] or [[], [], []]

    order = [c for c in docs.columns if c.lower() not in ("n_words", "n_removed")]
    return with_columns_from(found, added, cut).select(*order, "n_words", "n_removed")


def unrepeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document stand earlier in the corpus, and a digest of the rest."""
    docs = remove_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return docs.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))
