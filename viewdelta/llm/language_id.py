"""Tells the language of web pages by weighing several kinds of evidence together.

The text's byte trigrams, the language that the markup declares, and what the page's host, domain
and address suffix usually hold each shift the odds (Bayes' rule). Host habits are counted over all
pages and smoothed towards the wider level: host to domain to suffix to everything.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewdelta.llm.common import read_table, sample_of_each, texts_of, with_columns_from, written

BUCKETS = 1 << 16
HIDDEN = re.compile(rb"(?is)<(script|style|head)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>")
HOST = r"(?i)^\s*(?:[a-z][a-z0-9+.-]*:)?(?://)?(?:[^/?#@]*@)?([^/?#:]+)"


def trigrams(text: bytes) -> np.ndarray:
    """Buckets of the text's byte trigrams, A-Z in lower case and white space as one space."""
    b = np.frombuffer(b" " + b" ".join(text.lower().split()) + b" ", np.uint8).astype(np.uint32)
    return ((b[:-2] * 0x9E5 ^ b[1:-1] * 0x2F1B ^ b[2:] * 0x6A3D) & (BUCKETS - 1)).astype(np.int64)


def fit_profiles(docs: DataFrame, text: str = "text", language: str = "lang",
                 max_documents: int = 5_000) -> tuple[list[str], np.ndarray]:
    """Languages and the log probabilities of trigram buckets in each, from a stable sample of about
    ``max_documents`` rows of each language, so that rare ones have a profile too."""
    docs = docs.where(F.col(language).isNotNull() & F.col(text).isNotNull()).select(text, language)
    sample = sample_of_each(docs, language, text, max_documents)

    def count(batches):
        for batch in batches:
            own: dict[str, np.ndarray] = {}
            for body, name in zip(texts_of(batch, text), batch.column(1).to_pylist()):
                own.setdefault(name, np.zeros(BUCKETS, np.int64))
                own[name] += np.bincount(trigrams(body), minlength=BUCKETS) if len(body) > 20_000 else 0
                if len(body) <= 20_000:
                    np.add.at(own[name], trigrams(body), 1)
            for name, counts in own.items():
                at = np.flatnonzero(counts)
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(at), pa.string()), pa.array(at), pa.array(counts[at])],
                                                 names=["language", "bucket", "n"])

    rows = sample.mapInArrow(count, "language string, bucket long, n long") \
        .groupBy("language", "bucket").agg(F.sum("n").alias("n")).toPandas()
    names = sorted(rows.language.unique())
    counts = np.full((len(names), BUCKETS), 0.5)
    for i, name in enumerate(names):
        own = rows[rows.language == name]
        counts[i, own.bucket] += own.n
    return names, np.log(counts / counts.sum(1, keepdims=True)).astype(np.float32)


def _normal(values: list[Column]) -> Column:
    total = sum(values[1:], values[0])
    return F.array(*(v / total for v in values))


def identify_languages(pages: DataFrame, profiles: tuple[list[str], np.ndarray], url: str = "url", html: str = "html",
                       keys: tuple[str, ...] = ("page_id", "url"), text_weight: float = 0.1,
                       pseudo_pages: float = 5.0) -> DataFrame:
    """``keys``, ``language``, ``confidence``, ``text_language``, ``declared`` and ``host``.

    Neighbouring trigrams repeat each other's evidence, so ``text_weight`` scales theirs. Each level
    of the address, and each declared language, starts with ``pseudo_pages`` pages of the level
    above; a page never counts as evidence on itself. A page without text, address and declaration
    gets the most common language. Without any profile, languages are null.
    """
    names, weights = profiles
    if not names:
        nothing = F.lit(None).cast("string")
        return pages.select(*keys, nothing.alias("language"), F.lit(0.0).alias("confidence"), nothing.alias("text_language"),
                            nothing.alias("declared"), nothing.alias("host"))
    shared = pages.sparkSession.sparkContext.broadcast(weights)
    n = len(names)

    def weigh(batches):
        for batch in batches:
            out = []
            for page in texts_of(batch, "_html"):
                score = shared.value[:, trigrams(HIDDEN.sub(b" ", page))].sum(1, dtype=np.float64) * text_weight
                odds = np.exp(score - score.max())
                out.append((odds / odds.sum() * (1 - 1e-6) + 1e-6 / n).tolist())
            yield [out]

    host = F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), HOST, 1))
    declared = F.lower(F.regexp_extract(F.coalesce(F.col(html), F.lit("")), r"""(?i)<html\b[^>]*?\blang\s*=\s*["']?([a-z]+)""", 1))
    rows = pages.select(*(F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)), F.col(html).alias("_html"),
                        host.alias("host"), declared.alias("declared"))
    own = T.StructType([T.StructField("own", T.ArrayType(T.DoubleType()))])
    rows = written(with_columns_from(rows, own, weigh).drop("_html")
                   .withColumn("domain", F.substring_index("host", ".", -2))
                   .withColumn("suffix", F.substring_index("host", ".", -1)), "language-evidence")
    sums = [F.sum(F.col("own")[i]) for i in range(n)]
    everything = [v or 0.0 for v in rows.agg(*sums).first()]
    prior = [F.lit((v + 1) / (sum(everything) + n)) for v in everything]
    for level in ("suffix", "domain", "host", "declared"):
        counts = rows.groupBy(level).agg(F.array(*sums).alias(f"_{level}"))
        rows = rows.join(counts, level)
    others = lambda level, i: F.greatest(F.col(f"_{level}")[i] - F.col("own")[i], F.lit(0.0))
    for level in ("suffix", "domain", "host"):
        rows = rows.withColumn("_prior", _normal([others(level, i) + pseudo_pages * p for i, p in enumerate(prior)]))
        rows = rows.withColumnRenamed("_prior", f"_prior_{level}")
        prior = [F.col(f"_prior_{level}")[i] for i in range(n)]
    # How much likelier this declaration is on pages of each language than on all pages.
    said = [(others("declared", i) + pseudo_pages * (v + 1) / (sum(everything) + n)) / (v + 1) for i, v in enumerate(everything)]
    rows = rows.withColumn("_all", _normal([F.col("own")[i] * prior[i] * said[i] for i in range(n)]))
    best = lambda values: F.get(F.array(*map(F.lit, names)), (F.array_position(values, F.array_max(values)) - 1).cast("int"))
    return rows.select(*(F.col(f"_k{i}").alias(k) for i, k in enumerate(keys)), best(F.col("_all")).alias("language"),
                       F.array_max("_all").alias("confidence"), best(F.col("own")).alias("text_language"), "declared", "host")


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every web page, with text profiles learned from the documents."""
    profiles = fit_profiles(read_table(spark, folder, "documents"))
    return identify_languages(read_table(spark, folder, "pages"), profiles)
