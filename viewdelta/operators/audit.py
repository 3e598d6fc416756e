"""Audits that catch data problems before they corrupt an incremental refresh."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _multi_keys(df: DataFrame, pk: str) -> tuple[DataFrame, DataFrame]:
    per_key = df.groupBy(pk).agg(F.count(F.lit(1)).alias("n_rows"))
    multi = per_key.where((F.col("n_rows") >= 2) | F.col(pk).isNull()).select(F.col(pk).alias("_k"), "n_rows")
    return per_key, multi


def key_profile(df: DataFrame, pk: str) -> DataFrame:
    """One row: ``row_count, distinct_keys`` (null counted as one value), ``null_keys``,
    ``repeated_keys`` (non-null keys on two or more rows) and ``exact_repeats`` (rows minus
    distinct rows over all columns).

    Only rows whose key is repeated or null can be exact copies of another row, so the full-row
    distinct runs on those rows alone instead of shuffling whole rows of the table.
    """
    per_key, multi = _multi_keys(df, pk)
    counts = ("row_count", "distinct_keys", "null_keys", "repeated_keys", "_multi_rows", "_multi_distinct")
    stats = per_key.agg(
        F.sum("n_rows").alias("row_count"), F.count(F.lit(1)).alias("distinct_keys"),
        F.sum(F.when(F.col(pk).isNull(), F.col("n_rows")).otherwise(0)).alias("null_keys"),
        F.count_if(F.col(pk).isNotNull() & (F.col("n_rows") >= 2)).alias("repeated_keys"),
        F.sum(F.when((F.col("n_rows") >= 2) | F.col(pk).isNull(), F.col("n_rows")).otherwise(0)).alias("_multi_rows"),
        F.lit(0).alias("_multi_distinct"))
    suspects = df.join(multi, df[pk].eqNullSafe(multi["_k"]), "left_semi")
    distinct = suspects.distinct().agg(*[F.lit(0).alias(c) for c in counts[:-1]],
                                       F.count(F.lit(1)).alias("_multi_distinct"))
    out = stats.unionByName(distinct).agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in counts])
    return out.select(*counts[:4], (F.col("_multi_rows") - F.col("_multi_distinct")).alias("exact_repeats"))


def duplicate_keys(df: DataFrame, pk: str) -> DataFrame:
    """Non-null keys held by two or more rows: ``key, n_rows, n_distinct_rows`` (null equals null)."""
    per_key, _ = _multi_keys(df, pk)
    repeated = per_key.where(F.col(pk).isNotNull() & (F.col("n_rows") >= 2))
    rows = df.join(repeated.select(pk), pk, "left_semi").distinct()
    distinct = rows.groupBy(pk).agg(F.count(F.lit(1)).alias("n_distinct_rows"))
    return repeated.join(distinct, pk).select(F.col(pk).cast("string").alias("key"),
                                              F.col("n_rows").cast("bigint"),
                                              F.col("n_distinct_rows").cast("bigint"))


def orphans(df: DataFrame, key_col: str, ref_col: str, target: DataFrame, target_col: str) -> DataFrame:
    """Rows whose non-null reference matches no target value: ``key, value`` (exact text)."""
    t = target.select(F.col(target_col).alias("_t")).where(F.col("_t").isNotNull())
    refs = df.where(F.col(ref_col).isNotNull()).select(F.col(key_col).alias("key"), F.col(ref_col).alias("value"))
    return refs.join(t, refs["value"] == t["_t"], "left_anti")


def snapshot_diff(old: DataFrame, new: DataFrame, pk: str, cols: Sequence[str]) -> DataFrame:
    """Label each key ``insert``, ``delete``, ``conflict``, ``update`` or ``unchanged``.

    Each side is reduced to its distinct rows per key; a key with two or more different rows
    on a side is a conflict. Compared columns use null-safe equality and exact text.
    """
    def side(df, tag):
        d = df.select(pk, *cols).distinct()
        return d.groupBy(pk).agg(F.count(F.lit(1)).alias(f"n_{tag}"),
                                 F.min(F.struct(*cols)).alias(f"r_{tag}"))

    o, n = side(old.where(F.col(pk).isNotNull()), "old"), side(new.where(F.col(pk).isNotNull()), "new")
    both = o.join(n, pk, "full")
    same = None
    for c in cols:
        term = F.col(f"r_old.{c}").eqNullSafe(F.col(f"r_new.{c}"))
        same = term if same is None else same & term
    change = (F.when(F.col("n_new").isNull(), "delete").when(F.col("n_old").isNull(), "insert")
              .when((F.col("n_old") >= 2) | (F.col("n_new") >= 2), "conflict")
              .when(~same, "update").otherwise("unchanged"))
    return both.select(pk, change.alias("change"))


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Rows per distinct non-null value (partial counts per task before the shuffle)."""
    return df.where(F.col(col).isNotNull()).groupBy(F.col(col).cast("string").alias("join_value")) \
        .agg(F.count(F.lit(1)).alias("n"))


def fanout(left: DataFrame, left_col: str, right: DataFrame, right_col: str) -> DataFrame:
    """Per join value on either side: ``n_left``, ``n_right`` and ``n_pairs`` (their product)."""
    lc = value_counts(left, left_col).withColumnRenamed("n", "n_left")
    rc = value_counts(right, right_col).withColumnRenamed("n", "n_right")
    both = lc.join(rc, "join_value", "full").select(
        "join_value", F.coalesce(F.col("n_left"), F.lit(0)).cast("bigint").alias("n_left"),
        F.coalesce(F.col("n_right"), F.lit(0)).cast("bigint").alias("n_right"))
    return both.withColumn("n_pairs", F.col("n_left") * F.col("n_right"))
