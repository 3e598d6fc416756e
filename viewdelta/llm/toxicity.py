"""Scores documents for toxicity by the passages whose words stand out most.

Word weights are log-odds between toxic and clean documents under a Dirichlet prior. Insults take
endings in many languages, so the first letters of a word count as a term of their own.
A single linear scan over a text's weights finds every maximal-scoring segment; extreme-value
statistics say how surprising a segment of that score is in a clean text of that length, and a
logistic curve over the summed surprise gives the probability that a document is toxic.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewdelta.llm.common import PLAIN_WORDS, REMEMBERED_WORDS, fold, read_table, share, slices, texts_of, with_columns_from

PASSAGES = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("stop", T.IntegerType()),
                                     T.StructField("surprise", T.DoubleType())]))


class WordWeights(dict):
    """Weights of words: that of the most telling of the word's terms, remembered once found."""

    def __init__(self, terms: dict[bytes, float], neutral: float):
        super().__init__()
        self.terms, self.neutral = terms, neutral

    def __missing__(self, word: bytes) -> float:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        known = [self.terms[t] for t in terms_of(word) if t in self.terms]
        value = self[word] = max(known, key=abs, default=self.neutral)
        return value

    def score_all(self, words) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, map(bytes, words)), np.float64, len(words))

    def __reduce__(self):
        return WordWeights, (self.terms, self.neutral)


def terms_of(word: bytes) -> list[bytes]:
    """The word, and its first 4 to 6 bytes marked as a beginning."""
    return [word, *(word[:n] + b"-" for n in (4, 5, 6) if len(word) >= n)]


@dataclass
class ToxicityModel:
    """Word weights, the decay and rate of chance segments in clean text, and the logistic curve."""

    weights: WordWeights
    decay: float = 1.0
    rate: float = 1.0
    curve: tuple[float, ...] = (0.0, 0.0, 0.0)

    def passages(self, text: bytes) -> tuple[int, list[tuple[int, int, float]]]:
        words = text.translate(PLAIN_WORDS).split()
        scores = np.fromiter(map(self.weights.__getitem__, words), np.float64, len(words))
        return len(words), maximal_segments(scores)

    def surprise(self, n: int, score: float) -> float:
        """Minus the log of the chance that clean text of ``n`` words has such a segment."""
        expected = self.rate * max(n, 1) * np.exp(-self.decay * score)
        return float(-np.log(max(-np.expm1(-expected), 1e-300)))

    def features(self, text: bytes) -> tuple[float, float, list[tuple[int, int, float]]]:
        n, found = self.passages(text)
        found = [(a, b, self.surprise(n, s)) for a, b, s in found]
        return float(np.log1p(sum(s for *_, s in found))), float(np.log1p(max((s for *_, s in found), default=0))), found

    def probability(self, total: float, most: float) -> float:
        a, b, c = self.curve
        return float(1 / (1 + np.exp(-np.clip(a + b * total + c * most, -30, 30))))


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments as (start, stop, score), in linear time (Ruzzo and Tompa, 1999)."""
    total = np.concatenate([[0.0], np.cumsum(scores)])
    segments: list[tuple[float, float, int, int, int]] = []  # sum before, sum after, start, stop, nearest with less before
    for i in np.flatnonzero(scores > 0).tolist():
        before, after, start = total[i], total[i + 1], i
        j = len(segments) - 1
        while True:
            while j >= 0 and segments[j][0] >= before:
                j = segments[j][4]
            if j < 0 or segments[j][1] >= after:
                segments.append((before, after, start, i + 1, j))
                break
            before, start, nearest = segments[j][0], segments[j][2], segments[j][4]
            del segments[j:]
            j = nearest
    return [(a, b, float(after - before)) for before, after, a, b, _ in segments]


def fit_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
                 max_labelled: int = 30_000, prior: float = 2.0, certainty: float = 5.0, gap: float = 0.1) -> ToxicityModel:
    """Learn from a stable sample of at most about ``max_labelled`` labelled documents.

    A key that is labelled twice is toxic if either row says so; rows without key or label are
    left out, and a text that repeats counts once, toxic if any of its rows is. A term's counts are documents, each class with
    ``prior`` documents more in proportion to its size. ``gap`` is what a word without weight
    costs a passage. Without any labelled text the model scores every text alike.
    """
    labels = labels.where(F.col(key).isNotNull() & F.col(label).isNotNull())
    fraction = max_labelled / max(labels.count(), 1)
    sample = labels.where(share(F.col(key), fraction)).groupBy(key).agg(F.max(label).cast("int").alias("_toxic"))
    texts = docs.select(key, F.col(text).alias("_text")).join(F.broadcast(sample), key)\
        .groupBy("_text").agg(F.max("_toxic").alias("_toxic"))

    def count(batches):
        import pyarrow as pa
        for batch in batches:
            counts: tuple[dict, dict] = ({None: 0}, {None: 0})  # None: the documents themselves
            for body, toxic in zip(texts_of(batch, "_text"), batch.column(1).to_pylist()):
                own = counts[toxic > 0]
                own[None] += 1
                for term in {t for w in set(body.translate(PLAIN_WORDS).split()) for t in terms_of(w)}:
                    own[term] = own.get(term, 0) + 1
            words = list({**counts[0], **counts[1]})
            yield pa.RecordBatch.from_arrays(
                [pa.array(words, pa.binary()), *(pa.array([c.get(w, 0) for w in words], pa.int64()) for c in counts)],
                names=["term", "clean", "toxic"])

    counts = texts.mapInArrow(count, "term binary, clean long, toxic long") \
        .groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    counts = counts.where("term IS NULL OR clean + toxic >= 10").toPandas()
    total = counts[counts.term.isna()].iloc[0] if len(counts) else None
    if total is None or not total.clean or not total.toxic:
        return ToxicityModel(WordWeights({}, -gap))
    counts = counts[counts.term.notna()]
    parts, spread = [], 0.0
    for kind in ("toxic", "clean"):
        seen = counts[kind].to_numpy(float) + prior * total[kind] / (total.clean + total.toxic)
        parts.append(np.log(seen / (total[kind] + prior)))
        spread = spread + 1 / seen
    spread = np.sqrt(spread)
    difference = parts[0] - parts[1]
    telling = np.abs(difference) > certainty * spread
    sure = difference - np.sign(difference) * 2 * spread  # the end of the interval that is nearer to none
    model = ToxicityModel(WordWeights(dict(zip(counts.term[telling].map(bytes), sure[telling].tolist())), -gap))

    # The decay solves sum(p * exp(decay * score)) = 1 over the words of clean documents.
    whole = np.array([not t.endswith(b"-") for t in map(bytes, counts.term)], bool)
    often = counts.clean.to_numpy(float)[whole]
    scores = model.weights.score_all(counts.term[whole])
    often /= max(often.sum(), 1)
    low, high = 0.0, 50.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if (often * np.exp(np.minimum(middle * scores, 500))).sum() < 1 else (low, middle)
    model.decay = max(low, 1e-3)

    def measured(rows_of):
        def run(batches):
            import pyarrow as pa
            for batch in slices(batches):
                rows = [rows_of(x) for x in texts_of(batch, "_text")]
                yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.float64()) for c in zip(*rows)), batch.column(1)]
                                                 if rows else [pa.array([], pa.float64())] * 2 + [batch.column(1)],
                                                 names=["a", "b", "toxic"])
        return texts.mapInArrow(run, "a double, b double, toxic int").toPandas()

    def highest(body):
        n, found = model.passages(body)
        return float(n), max((s for *_, s in found), default=0.0)

    best = measured(highest)
    ordinary = best[(best.toxic == 0) & (best.a > 0)]
    if len(ordinary):  # as many segments above a level as clean texts show, per word
        level = max(float(ordinary.b.quantile(0.9)), 1e-9)
        exceeded = max((ordinary.b >= level).sum(), 1)
        model.rate = float(exceeded / ordinary.a.sum() * np.exp(min(model.decay * level, 500)))
    found = measured(lambda body: model.features(body)[:2])
    model.curve = _logistic(found[["a", "b"]].to_numpy(), found.toxic.to_numpy())
    return model


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2) -> tuple[float, ...]:
    x = np.column_stack([np.ones(len(x)), x])
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), x.T @ (y - p) - ridge * w)
        w += np.clip(step, -5, 5)
    return tuple(w.tolist())


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1) and ``toxic_passages`` (word spans and their surprise).

    Null and empty texts have no passages and get the score of a text without any. A column of
    ``docs`` that has the name of an added one is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        for batch in batches:
            rows = [shared.value.features(x) for x in texts_of(batch, text)]
            yield [[shared.value.probability(a, b) for a, b, _ in rows],
                   [[{"start": i, "stop": j, "surprise": s} for i, j, s in found] for *_, found in rows]]

    return with_columns_from(docs, T.StructType([T.StructField("toxicity", T.DoubleType()),
                                                 T.StructField("toxic_passages", PASSAGES)]), score)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document; a fifth of the labels is held out of the training."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").where(fold(F.col("doc_id"), 5) != 0)
    scored = score_toxicity(docs, fit_toxicity(docs, labels))
    return scored.select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), "toxic_passages")
