"""Cutting change logs to a window and reducing them to seed keys.

A log row says "this key changed at UpdateTimestamp". Windows are half-open,
``since <= UpdateTimestamp < until``, so consecutive windows tile the log; a null timestamp
belongs to no window. The comparisons are bare column-versus-literal predicates, so they are
pushed into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewdelta.functions.keys import ts_literal
from viewdelta.sources.changes import LOAD_TS, UPDATE_TS

KEY_SET_COLUMNS = ["table_name", "key"]


def window_filter(ts_col: str, since=None, until=None):
    """Predicate for ``since <= ts < until`` (either bound optional); null timestamps fail it."""
    cond = F.col(ts_col).isNotNull()
    if since is not None:
        cond = cond & (F.col(ts_col) >= ts_literal(since))
    if until is not None:
        cond = cond & (F.col(ts_col) < ts_literal(until))
    return cond


def changes_since(log: DataFrame, key_col: str, since, until=None, ts_col: str = UPDATE_TS) -> DataFrame:
    """Log rows in the window, reduced to the key column; repeats and odd keys stay as they are."""
    return log.where(window_filter(ts_col, since, until)).select(key_col)


def stacked(logs: Mapping[str, tuple[DataFrame, str]], select) -> DataFrame:
    """Apply ``select(df, key_col)`` to every ``table_name -> (log, key_col)`` and stack the results."""
    parts = [select(df, key_col).withColumn("table_name", F.lit(table)) for table, (df, key_col) in logs.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def collect_changes(logs: Mapping[str, tuple[DataFrame, str]], since, until=None) -> DataFrame:
    """Bag of ``(table_name, key)`` for every log row in the window; null keys kept."""
    return stacked(logs, lambda df, k: changes_since(df, k, since, until).select(
        F.col(k).cast("string").alias("key"))).select(*KEY_SET_COLUMNS)


def changed_keys(logs: Mapping[str, tuple[DataFrame, str]], since, until=None) -> DataFrame:
    """Distinct non-null ``(table_name, key)`` seeds of the window, compared as exact text.

    Null keys are dropped here rather than carried as a value, so a null can never hide a real
    key in a later growth test.
    """
    return (collect_changes(logs, since, until).where(F.col("key").isNotNull()).distinct())


def late_keys(logs: Mapping[str, tuple[DataFrame, str]], cutoff) -> DataFrame:
    """Distinct non-null keys that changed before ``cutoff`` but landed at or after it."""
    def pick(df, k):
        return (df.where((F.col(UPDATE_TS) < ts_literal(cutoff)) & (F.col(LOAD_TS) >= ts_literal(cutoff))
                         & F.col(k).isNotNull())
                .select(F.col(k).cast("string").alias("key")))
    return stacked(logs, pick).select(*KEY_SET_COLUMNS).distinct()


def recent_changes(logs: Mapping[str, tuple[DataFrame, str]], cutoff) -> DataFrame:
    """``table_name, key, load_ts`` of every log row that changed or landed at or after ``cutoff``.

    Rows without a change time count by when they landed; null keys are kept.
    """
    recent = (F.col(UPDATE_TS) >= ts_literal(cutoff)) | (F.col(LOAD_TS) >= ts_literal(cutoff))
    return stacked(logs, lambda df, k: df.where(recent).select(F.col(k).cast("string").alias("key"), LOAD_TS)) \
        .select(*KEY_SET_COLUMNS, LOAD_TS)


def readable_keys(changes: DataFrame, *more) -> DataFrame:
    """Distinct non-null keys, each as written and also without outer spaces and with A-Z in lower case.

    ``more`` names further columns of the result, such as the day of the change.
    """
    plain = F.translate(F.trim("key"), ascii_uppercase, ascii_lowercase)
    return changes.where(F.col("key").isNotNull()).select(
        "table_name", F.explode(F.array("key", plain)).alias("key"), *more).distinct()


def accumulate_keys(old: DataFrame, new: DataFrame) -> DataFrame:
    """Set union of two ``(table_name, key)`` sets."""
    return old.select(*KEY_SET_COLUMNS).unionByName(new.select(*KEY_SET_COLUMNS)).distinct()
