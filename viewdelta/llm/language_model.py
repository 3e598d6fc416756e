"""Scores texts with a context-tree-weighting model over bytes, beside a smoothed word model.

Each byte is eight binary decisions. Every decision mixes Krichevsky-Trofimov estimates from the
contexts of 0 to ``DEPTH`` bytes before it, weighted by how well each depth coded the training
texts. The corpus is counted in full and every context that occurs is kept, as a row of a table. The
most frequent byte runs go to all tasks with their probabilities; the rest meet theirs in a join.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewdelta.llm.common import WordPrints, fold, mix, read_table, texts_of, written
from viewdelta.session import discard_run_dir

DEPTH = 5
#: Fingerprint of the end of a text, which counts as a token.
END = 0x0A0A0A0A
#: Positions handled at once, whatever the length of a text, and texts split into words at once.
CHUNK, TEXTS = 1_000_000, 2_000


def tokens_of(text: bytes) -> list[bytes]:
    """The words of a text, A-Z in lower case."""
    return text.lower().split()


def pieces(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
    return [batch.slice(at, TEXTS) for at in range(0, batch.num_rows, TEXTS)]


def byte_stream(documents: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """The documents' words joined by spaces, each document after ``DEPTH`` line ends and before
    one, and where each begins. A last entry closes the list."""
    bodies = [b"\n" * DEPTH + b" ".join(words) + b"\n" for words in documents]
    return np.frombuffer(b"".join(bodies), np.uint8), np.concatenate([[0], np.cumsum([len(b) for b in bodies])])


def chunks(stream: np.ndarray, starts: np.ndarray):
    """Positions to predict, a bounded number at a time; the padding before a text isn't predicted."""
    pads = (starts[:-1, None] + np.arange(DEPTH)).ravel()
    for low in range(0, len(stream), CHUNK):
        high = min(low + CHUNK, len(stream))
        real = np.ones(high - low, bool)
        real[pads[np.searchsorted(pads, low):np.searchsorted(pads, high)] - low] = False
        yield np.flatnonzero(real) + low


def byte_runs(stream: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The byte at each position and the ``DEPTH`` before it as one number, the latest byte last."""
    key = np.zeros(len(at), np.uint64)
    for back in range(DEPTH, -1, -1):
        key = key << np.uint64(8) | stream[at - back]
    return key


def _summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    unique, place = np.unique(np.concatenate(keys), return_inverse=True)
    return unique, np.bincount(place, np.concatenate(counts), len(unique)).astype(np.int64)


def count_corpus(docs: DataFrame, text: str) -> DataFrame:
    """``kind, key, n`` over all texts: words by fingerprint, and runs of ``DEPTH + 1`` bytes."""

    def count(batches):
        prints = WordPrints()
        for batch in (piece for whole in batches for piece in pieces(whole)):
            documents = [tokens_of(t) for t in texts_of(batch, text)]
            words = np.concatenate([*(prints.of(d) for d in documents), np.full(len(documents), END, np.uint64)])
            stream, starts = byte_stream(documents)
            grams = []
            for at in chunks(stream, starts):
                grams.append(np.unique(byte_runs(stream, at), return_counts=True))
            for kind, (keys, n) in (("word", np.unique(words, return_counts=True)), ("bytes", _summed(*zip(*grams)))):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([kind]).take(pa.array(np.zeros(len(keys), np.int8))), pa.array(keys.view(np.int64)),
                     pa.array(n.astype(np.int64))], names=["kind", "key", "n"])

    return docs.mapInArrow(count, "kind string, key long, n long").groupBy("kind", "key").agg(F.sum("n").alias("n"))


def most_frequent(counts: DataFrame, n: str, at_most: int, weight: str = "1") -> DataFrame:
    """The rows with the highest ``n``: all at or above the least power of two that ``at_most``
    (summing ``weight``) reach."""
    levels = counts.groupBy(F.floor(F.log2(n)).alias("level")).agg(F.sum(F.expr(weight)).alias("rows")) \
        .orderBy(F.desc("level")).collect()
    least, rows = 62, 0
    for r in levels:
        rows += r.rows
        if rows > at_most:
            break
        least = int(r.level)
    return counts.where(F.col(n) >= (1 << least))


def _log_gamma(x: np.ndarray) -> np.ndarray:
    product = x.copy()
    for i in range(1, 6):
        product *= x + i
    y = x + 6
    return (y - 0.5) * np.log(y) - y + 0.9189385332046727 + 1 / (12 * y) - 1 / (360 * y * y * y) - np.log(product)


def _coded(level: DataFrame) -> DataFrame:
    """``node, zeros, ones, code, stop`` from ``node, zeros, ones, split``: how well each context codes what
    followed it, and the share of that which it has by itself. Without a ``split``, it has all."""

    def run(batches):
        for batch in batches:
            zeros, ones, split = (batch.column(i).to_numpy(zero_copy_only=False).astype(float) for i in (1, 2, 3))
            own = _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1) - np.log(np.pi)
            longest = np.isnan(split)
            code = np.where(longest, own, np.logaddexp(own, np.where(longest, own, split)) - np.log(2))
            stop = np.where(longest, 1.0, np.exp(own - code) / 2)
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(code), pa.array(stop)],
                                             names=["node", "zeros", "ones", "code", "stop"])

    return level.select("node", "zeros", "ones", "split").mapInArrow(
        run, "node long, zeros long, ones long, code double, stop double")


def _decisions(runs: DataFrame) -> DataFrame:
    """``runs`` once for each binary decision of their last byte. ``node`` names the context, as the
    run does, and in its last byte the decision; ``bit`` is the outcome."""
    return runs.withColumn("_b", F.explode(F.array(*map(F.lit, range(8))))).withColumns({
        "node": F.expr("key - (key & 255) + shiftleft(1L, _b) + shiftright(key & 255, 8 - _b)"),
        "bit": F.expr("shiftright(key & 255, 7 - _b) & 1")}).drop("_b")


def fit_contexts(runs: DataFrame) -> list[DataFrame]:
    """For each depth, ``node``, ``one`` and ``left`` of every decision met in the counted ``runs``.

    ``one`` is the probability of a 1 from contexts up to this depth; ``left`` is the weight that
    longer ones have. All contexts stay rows: each depth is grouped from the next longer one, and
    the weights then pass down by joins.
    """
    level = _decisions(runs).groupBy("node").agg(
        F.sum(F.col("n") * (1 - F.col("bit"))).alias("zeros"), F.sum(F.col("n") * F.col("bit")).alias("ones"),
        F.lit(None).cast("double").alias("split"))
    levels, codes = [], []
    for depth in range(DEPTH, -1, -1):  # from the longest contexts: how well each subtree codes
        level = written(_coded(level), "context-codes", codes)
        levels.insert(0, level)
        level = level.groupBy(F.col("node").bitwiseAND((1 << 8 * depth) - 1).alias("node")).agg(
            F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"), F.sum("code").alias("split"))
    above = None
    for depth, level in enumerate(levels):  # down again: mix the depths on each path
        own = (F.col("ones") + 0.5) / (F.col("zeros") + F.col("ones") + 1)
        if depth:
            level = level.withColumn("parent", F.col("node").bitwiseAND((1 << 8 * depth) - 1)).join(
                above.select(F.col("node").alias("parent"), "mixed", "left"), "parent")
        else:
            level = level.withColumns({"mixed": F.lit(0.0), "left": F.lit(1.0)})
        above = levels[depth] = written(level.select(
            "node", (F.col("mixed") + F.col("left") * F.col("stop") * own).alias("mixed"),
            (F.col("left") * (1 - F.col("stop"))).alias("left")), "context-weights")
        discard_run_dir(runs.sparkSession, codes.pop())
    # Contexts that were never met leave a decision open.
    return [level.select("node", (F.col("mixed") + F.col("left") / 2).alias("one")) for level in levels]


def code_runs(runs: DataFrame, levels: dict[int, DataFrame]) -> DataFrame:
    """``key, log10`` of each run: its last byte's probability after the others, each decision by
    the longest of the ``levels`` that has met it."""
    rows, one = _decisions(runs.select("key")), []
    for depth in sorted(levels, reverse=True):
        met = levels[depth].select(F.col("node").alias(f"_n{depth}"), F.col("one").alias(f"_p{depth}"))
        rows = rows.join(F.broadcast(met) if depth < 2 else met,  # at most 256 contexts
                         F.col("node").bitwiseAND((1 << 8 * (depth + 1)) - 1) == F.col(f"_n{depth}"), "left")
        one.append(F.col(f"_p{depth}"))
    one = F.coalesce(*one, F.lit(0.5))
    return rows.groupBy("key").agg(F.sum(F.log10(F.when(F.col("bit") == 1, one).otherwise(1 - one))).alias("log10"))


def look_up(keys: np.ndarray, known: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys are among the sorted ``known`` ones, and their values; 0 for the others."""
    if not len(known):
        return np.zeros(len(keys), bool), np.zeros(len(keys))
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    hit = known[at] == keys
    return hit, np.where(hit, value[at], 0.0)


def score_texts(docs: DataFrame, training: DataFrame, key: str = "doc_id", text: str = "text",
                max_runs: int = 250_000, max_words: int = 500_000) -> DataFrame:
    """Token counts and log10 probabilities of every text under models of the ``training`` texts.

    Gives ``key``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` (words, additive
    smoothing), ``score`` (context tree) and ``bits_per_byte``, one row for each row of ``docs``.
    A text is its lower-cased words and one end; a null or empty text is only the end. About
    ``max_runs`` frequent byte runs and ``max_words`` frequent words go to all tasks, the rest meet
    their values in a join; the results don't depend on either.
    """
    spark = docs.sparkSession
    counts = written(count_corpus(training, text), "corpus-counts")
    words = counts.where("kind = 'word'").select(F.col("key").alias("word"), "n")
    sizes = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("distinct")).first()
    scale = float(np.log10(sizes.n + 0.1 * (sizes.distinct + 1)))
    frequent = most_frequent(words, "n", max_words).toPandas().sort_values("word")
    runs = counts.where("kind = 'bytes'").select("key", "n")
    levels = dict(enumerate(fit_contexts(runs)))
    usual = code_runs(most_frequent(runs, "n", max_runs), {DEPTH: levels[DEPTH]}).toPandas().sort_values("key")
    shared = spark.sparkContext.broadcast((
        frequent.word.to_numpy(np.int64), np.log10(frequent.n.to_numpy(float) + 0.1),
        usual.key.to_numpy(np.int64), usual.log10.to_numpy(float)))

    def score(batches):
        known, value, known_runs, run_value = shared.value
        prints = WordPrints()
        for batch in (piece for whole in batches for piece in pieces(whole)):
            documents = [tokens_of(t) for t in texts_of(batch, "_text")]
            own = [np.append(prints.of(d), np.uint64(END)) for d in documents]
            edges = np.concatenate([[0], np.cumsum([len(o) for o in own])])
            unique, place = np.unique(np.concatenate(own).view(np.int64), return_inverse=True)
            hit, gain = (found[place] for found in look_up(unique, known, value))
            rare = np.flatnonzero(~hit)
            stream, starts = byte_stream(documents)
            bits, rare_runs, owners = np.zeros(len(documents)), [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for positions in chunks(stream, starts):
                owner = np.searchsorted(starts, positions, side="right") - 1
                keys, spot = np.unique(byte_runs(stream, positions).view(np.int64), return_inverse=True)
                met, log10 = look_up(keys, known_runs, run_value)
                bits += np.bincount(owner, log10[spot], len(documents))
                open_ = np.flatnonzero(~met[spot])
                rare_runs.append(keys[spot[open_]])
                owners.append(owner[open_])
            run_edges = np.searchsorted(np.concatenate(owners), np.arange(len(documents) + 1))
            lengths = np.diff(edges)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(lengths), pa.array(np.add.reduceat(hit.astype(np.int64), edges[:-1])),
                pa.array(np.add.reduceat(gain, edges[:-1])), pa.array(bits), pa.array(np.diff(starts) - DEPTH),
                pa.ListArray.from_arrays(pa.array(np.searchsorted(rare, edges).astype(np.int32)),
                                         pa.array(unique[place[rare]])),
                pa.ListArray.from_arrays(pa.array(run_edges.astype(np.int32)), pa.array(np.concatenate(rare_runs)))],
                names=["_key", "n_tokens", "hits", "gain", "score", "n_bytes", "rare", "rare_runs"])

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"))
    scored = written(rows.mapInArrow(score, f"_key {kind}, n_tokens long, hits long, gain double, score double, "
                                            "n_bytes long, rare array<long>, rare_runs array<long>")
                     .withColumn("_row", F.monotonically_increasing_id()), "scored-texts")

    def left_over(column: str, name: str) -> DataFrame:
        return scored.select("_row", F.explode(column).alias(name))

    found = left_over("rare", "word").join(words, "word", "left").groupBy("_row").agg(
        F.count("n").alias("more_hits"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.1)).alias("more_gain"))
    rare_runs = left_over("rare_runs", "key")
    # The longest contexts have met every decision of a run that the training texts hold; only others need shorter ones.
    asked = written(rare_runs.select("key").distinct().join(runs.select("key", F.lit(True).alias("met")), "key", "left"), "rare-runs")
    codes = code_runs(asked.where("met"), {DEPTH: levels[DEPTH]}).unionByName(code_runs(asked.where("met IS NULL"), levels))
    coded = rare_runs.join(codes, "key").groupBy("_row").agg(F.sum("log10").alias("more_score"))
    whole = F.col("score") + F.coalesce("more_score", F.lit(0.0))
    return scored.join(found, "_row", "left").join(coded, "_row", "left").select(
        F.col("_key").alias(key), "n_tokens", (F.col("hits") + F.coalesce("more_hits", F.lit(0))).alias("n_known"),
        F.lit(int(sizes.n)).cast("long").alias("train_tokens"),
        (F.col("gain") + F.coalesce("more_gain", F.lit(0.0)) - F.col("n_tokens") * scale).alias("base_score"),
        whole.alias("score"), (-whole / F.col("n_bytes") * float(np.log2(10))).alias("bits_per_byte"))


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """How predictable each document is; a tenth of them is held out of the training."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = fold(F.col("doc_id"), 10) == 0
    return score_texts(docs, docs.where(~held_out)).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")
