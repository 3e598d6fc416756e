"""Gives each document a rate, so that the mix holds the wanted share of each domain's tokens.

A classifier learned from labelled rows says how far each document belongs to each domain.
Non-negative rates then solve a least-squares problem by projected gradient steps. A step needs
only one total per domain from the whole corpus, so each pass is a plain aggregation over one small
row per document, and the rates stay where the documents are.
"""

from __future__ import annotations

import warnings

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, Normalizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewdelta.llm.common import read_table, sample_of_each, written
from viewdelta.session import discard_run_dir, new_run_dir


def _without_summary(spark: SparkSession, model: LogisticRegressionModel) -> LogisticRegressionModel:
    """The model as saved and loaded. A fitted one holds on to its training data and with that to the
    session, which can't be sent to tasks once the session has observed metrics."""
    path = new_run_dir(spark, "domain-model")
    model.write().save(path)
    loaded = LogisticRegressionModel.load(path)
    discard_run_dir(spark, path)
    return loaded


def domain_members(docs: DataFrame, labelled: DataFrame, domain: str, text: str = "text",
                   max_labelled: int = 2_500) -> tuple[DataFrame, list[str]]:
    """``docs`` with ``_tokens`` and one membership column ``_p0, _p1, ...`` for each domain named.

    The classifier learns from a stable sample of about ``max_labelled`` rows of each domain, so that
    rare ones are learned too. The memberships are then weighed by the domains' real sizes.
    """
    words = F.filter(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    labelled = labelled.where(F.col(domain).isNotNull() & F.col(text).isNotNull()) \
        .select(F.col(domain).cast("string").alias(domain), text)
    sizes = labelled.groupBy(domain).count().orderBy(domain).collect()
    names = [r[0] for r in sizes]
    if len(names) < 2:  # nothing to tell apart
        return docs.withColumn("_tokens", F.size(words)).withColumn("_p0", F.lit(1.0)), names or [""]
    sample = written(sample_of_each(labelled, domain, text, max_labelled)
                     .select(words.alias("_w"), F.col(domain).alias("_d")), "labelled-sample")
    drawn = {r[0]: r["count"] for r in sample.groupBy("_d").count().collect()}
    stands_for = {r[0]: r["count"] / drawn[r[0]] for r in sizes}
    model = Pipeline(stages=[
        HashingTF(inputCol="_w", outputCol="_f", numFeatures=1 << 12), Normalizer(inputCol="_f", outputCol="_x"),
        StringIndexer(inputCol="_d", outputCol="_y", stringOrderType="alphabetAsc"),
        LogisticRegression(featuresCol="_x", labelCol="_y", probabilityCol="_p", rawPredictionCol="_raw",
                           predictionCol="_best", maxIter=20, regParam=1e-3)]).fit(sample)
    names = model.stages[2].labels
    out = docs.withColumn("_w", words)
    for stage in (model.stages[0], model.stages[1], _without_summary(docs.sparkSession, model.stages[3])):
        out = stage.transform(out)
    out = out.withColumn("_tokens", F.size("_w")).withColumn(
        "_p", F.zip_with(vector_to_array("_p"), F.array(*(F.lit(stands_for[n]) for n in names)), lambda p, n: p * n))
    out = out.withColumn("_all", F.aggregate("_p", F.lit(0.0), lambda a, b: a + b))
    out = out.withColumns({f"_p{k}": F.col("_p")[k] / F.col("_all") for k in range(len(names))})
    return out.drop("_w", "_f", "_x", "_p", "_all", "_raw", "_best"), names


def fit_rates(members: DataFrame, targets: list[float], rounds: int = 60, tolerance: float = 1e-4) -> Column:
    """How often each document enters the mix, from its membership columns.

    The rates minimise the squared gaps between the domains' expected tokens and ``targets``, each
    weighted by the domain's size, starting from 1 for every document.
    """
    k = len(targets)
    sums = lambda weight: [F.sum(F.col("_tokens") * F.col(f"_p{i}") * weight) for i in range(k)]
    size = [v or 0.0 for v in members.agg(*sums(F.lit(1.0))).first()]
    rate = F.lit(1.0)
    for _ in range(rounds):
        total = [v or 0.0 for v in members.agg(*sums(rate)).first()]
        gap = [(t - w) / max(s, 1e-9) for t, w, s in zip(total, targets, size)]
        if max(abs(g) * s / max(w, 1.0) for g, s, w in zip(gap, size, targets)) < tolerance:
            break
        rate = F.greatest(F.lit(0.0), rate - sum((F.col(f"_p{i}") * float(g) for i, g in enumerate(gap)), F.lit(0.0)))
    return rate


def mix_domains(docs: DataFrame, labelled: DataFrame, carry: list[str] | None = None, domain: str = "lang",
                text: str = "text", weights: dict[str, float] | None = None, flatten: float = 0.7,
                tokens: int | None = None) -> DataFrame:
    """``docs`` with ``n_tokens``, ``memberships`` (domain to share) and ``rate``, one row per document.

    ``weights`` gives the wanted share of tokens of each domain; without them, the domains' own
    sizes to the power ``flatten`` do, which favours the small ones. The mix has ``tokens`` tokens,
    or just so many that no domain gets thinner. ``carry`` names the columns to keep, all if None.
    Documents without words have no tokens and no say, but get a rate. Columns of ``docs`` that
    have the name of an added column are replaced.
    """
    members, names = domain_members(docs, labelled, domain, text)
    missing = sorted(n for n, w in (weights or {}).items() if w and n not in names)
    if missing:
        warnings.warn(f"No labelled text for these domains, so the mix can't aim at them: {', '.join(missing)}")
    columns = [f"_p{k}" for k in range(len(names))]
    kept = [c for c in carry or docs.columns if c.lower() not in ("n_tokens", "memberships", "rate")]
    light = text not in kept
    counted = written(members.select(*(kept if light else []), "_tokens", *columns), "domain-members")
    size = [v or 0.0 for v in counted.agg(*(F.sum(F.col("_tokens") * F.col(c)) for c in columns)).first()]
    wanted = [weights.get(n, 0.0) for n in names] if weights else [s ** flatten for s in size]
    wanted = [w / max(sum(wanted), 1e-9) for w in wanted]
    tokens = tokens or max((s / w for s, w in zip(size, wanted) if w), default=0)
    rate = fit_rates(counted, [w * tokens for w in wanted])
    shares = F.map_from_arrays(F.array(*map(F.lit, names)), F.array(*columns))
    return (counted if light else members).select(
        *kept, F.col("_tokens").cast("long").alias("n_tokens"), shares.alias("memberships"), rate.alias("rate"))


def document_rates(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document enters a mix that evens out the languages."""
    docs = read_table(spark, folder, "documents")
    return mix_domains(docs, docs, ["doc_id", "source"])
