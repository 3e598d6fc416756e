"""Which columns can link which tables, found from the values they hold."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from viewdelta.plans.procurement import BASE_KEYS, Procurement

#: Longer values travel as their SHA-256.
LONGEST = 64


def containing_columns(tables: dict[str, DataFrame], keys: dict[str, str]) -> DataFrame:
    """For each string column and each key that has some of its values: how many values and rows match.

    All values are grouped once, with the columns that hold them; no pair of columns is joined. A value's
    list of columns is no longer than the tables are wide.
    """
    values = []
    for table, df in tables.items():
        names = [f.name for f in df.schema if isinstance(f.dataType, StringType)]
        held = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"`{c}`").alias("value")) for c in names]))
        values.append(df.select(F.lit(table).alias("table"), held.alias("_v")).select("table", "_v.*"))
    short = F.when(F.octet_length("value") > LONGEST, F.concat(F.lit("#"), F.sha2("value", 256))).otherwise(
        F.concat(F.lit("="), "value"))
    counts = reduce(DataFrame.unionByName, values).where("value IS NOT NULL").withColumn("value", short) \
        .groupBy("table", "column", "value").agg(F.count(F.lit(1)).alias("n"))
    holders = counts.groupBy("value").agg(F.collect_list(F.struct("table", "column", "n")).alias("held"))
    is_key = lambda h: reduce(lambda a, b: a | b, [(h["table"] == t) & (h["column"] == c) for t, c in keys.items()])
    each = holders.select(F.transform(F.filter("held", is_key), lambda h: h["table"]).alias("_keys"),
                          F.explode("held").alias("h")).select("_keys", "h.*")
    matched = [x for t in keys for x in (
        F.count_if(F.array_contains("_keys", t)).alias(f"values_{t}"),
        F.sum(F.when(F.array_contains("_keys", t), F.col("n")).otherwise(0)).alias(f"rows_{t}"))]
    totals = each.groupBy("table", "column").agg(F.count(F.lit(1)).alias("distinct_values"), *matched)
    pairs = F.explode(F.array(*[F.struct(
        F.lit(t).alias("to_table"), F.lit(c).alias("to_column"), F.col(f"values_{t}").alias("matched_values"),
        F.col(f"rows_{t}").alias("matched_rows")) for t, c in keys.items()]))
    return totals.select(F.col("table").alias("from_table"), F.col("column").alias("from_column"), "distinct_values", pairs.alias("_p")) \
        .select("from_table", "from_column", "distinct_values", "_p.*") \
        .where("matched_values > 0 AND NOT (from_table = to_table AND from_column = to_column)") \
        .select("from_table", "from_column", "to_table", "to_column", "distinct_values", "matched_values",
                (F.col("matched_values") / F.col("distinct_values")).alias("matched_share"), "matched_rows")


def join_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of the module tables and the commodity codes that hold values of another one's key."""
    src = Procurement(spark, data_dir)
    return containing_columns({t: src.table(t) for t in BASE_KEYS}, BASE_KEYS)
