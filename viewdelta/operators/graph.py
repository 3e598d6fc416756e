"""Links between tables and the incidence relation change propagation walks.

A :class:`Link` is one equi-join step between two base tables. Rows of the two tables are
*adjacent* when all of the link's column pairs are equal and non-null.

Instead of materialising adjacent row pairs (quadratic for a hot join value), propagation
walks an *incidence* relation: one row per (table row, link side) holding the row's node
``(table_name, key)`` and its join ``value`` on that side. A value reached from one side of a
link leads to every row holding the same value on the other side. Its size is linear in the
linked rows, whatever the skew of the join values.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from viewdelta.functions.keys import encode_values, value_token
from viewdelta.session import new_run_dir

INCIDENCE_COLUMNS = ["table_name", "key", "link_id", "side", "value"]
NODE_COLUMNS = ["table_name", "key"]


@dataclass(frozen=True)
class Link:
    """One equi-join step: ``left.left_cols[i] = right.right_cols[i]`` for every ``i``."""

    left: str
    left_cols: tuple[str, ...]
    right: str
    right_cols: tuple[str, ...]
    how: str = "left"
    target: str | None = None

    def __post_init__(self):
        object.__setattr__(self, "left_cols", tuple(self.left_cols))
        object.__setattr__(self, "right_cols", tuple(self.right_cols))
        if len(self.left_cols) != len(self.right_cols):
            raise ValueError(f"link {self.left}->{self.right}: column lists differ in length "
                             f"({len(self.left_cols)} vs {len(self.right_cols)})")
        if not self.left_cols:
            raise ValueError(f"link {self.left}->{self.right}: empty column lists")

    @property
    def pairs(self) -> list[tuple[str, str]]:
        return list(zip(self.left_cols, self.right_cols))


def common_type(spark: SparkSession, a: DataType, b: DataType) -> DataType:
    """The type Spark compares two join columns in (its own coercion rules decide)."""
    if a == b:
        return a
    probe = spark.range(1).select(F.coalesce(F.lit(None).cast(a), F.lit(None).cast(b)).alias("t"))
    return probe.schema["t"].dataType


def _side_values(spark: SparkSession, left: DataFrame, right: DataFrame, link: Link) -> tuple[list[Column], list[Column]]:
    lv, rv = [], []
    for lc, rc in link.pairs:
        t = common_type(spark, left.schema[lc].dataType, right.schema[rc].dataType)
        lv.append(F.col(lc).cast(t))
        rv.append(F.col(rc).cast(t))
    return lv, rv


def link_incidence(tables: Mapping[str, DataFrame], keys: Mapping[str, Sequence[str]],
                   links: Sequence[Link], scope: str | None = None, first_id: int = 0) -> DataFrame:
    """Incidence rows ``(table_name, key, link_id, side, value)`` for the given links.

    Side 0 is the link's left table, side 1 its right. Rows with a null primary key or a null
    join column are left out: they can never be adjacent to anything. With ``scope`` the rows
    carry a ``scope`` column so several graphs can be walked in one pass.
    """
    parts: list[DataFrame] = []
    for offset, link in enumerate(links):
        left, right = tables[link.left], tables[link.right]
        spark = left.sparkSession
        lvals, rvals = _side_values(spark, left, right, link)
        for side, (name, df, vals) in enumerate(((link.left, left, lvals), (link.right, right, rvals))):
            pk = list(keys[name])
            ok = None
            for c in [F.col(k) for k in pk] + vals:
                ok = c.isNotNull() if ok is None else ok & c.isNotNull()
            parts.append(df.where(ok).select(
                F.lit(name).alias("table_name"),
                encode_values(pk).alias("key"),
                F.lit(first_id + offset).cast("int").alias("link_id"),
                F.lit(side).cast("int").alias("side"),
                encode_values(vals).alias("value")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    if scope is not None:
        out = out.withColumn("scope", F.lit(scope))
    return out


GROUP_SIDE = 2


def toward(side):
    """The side a walk continues on after crossing a value held on ``side``.

    Link sides 0 and 1 lead to each other; a group value (side 2) leads to the other members of
    the same group.
    """
    return F.when(side == GROUP_SIDE, F.lit(GROUP_SIDE)).otherwise(F.lit(1) - side).cast("int")


def stored_incidence(stored: DataFrame, key_cols: Mapping[str, str] | Sequence[tuple[str, str]], link_id: int) -> DataFrame:
    """Incidence making all keys that share one row of a stored result mutually adjacent.

    A stored joined row records who was joined with whom at the last refresh; following it
    finds former partners of rows deleted or re-pointed since. The group value is the row's own
    key tuple (null-safe tokens); each non-null member is listed once, on the group side, and a
    walk from any member reaches all the others. ``key_cols`` may list a table more than once.
    """
    key_cols = list(key_cols.items()) if isinstance(key_cols, Mapping) else key_cols
    hub = F.concat(*[value_token(c) for _, c in key_cols])
    parts = []
    for table, col in key_cols:
        parts.append(stored.where(F.col(col).isNotNull()).select(
            F.lit(table).alias("table_name"), F.col(col).cast("string").alias("key"),
            F.lit(link_id).cast("int").alias("link_id"), F.lit(GROUP_SIDE).cast("int").alias("side"),
            hub.alias("value")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def prepare_incidence(inc: DataFrame, path: str | None = None) -> DataFrame:
    """Write the incidence once per run and read it back, cutting its lineage.

    Every round of a walk joins the incidence twice. Reading it from a written, columnar table
    (below the shared checkpoint folder, so it survives executor loss) keeps each round's plan
    to two scans of three or four narrow columns instead of re-deriving it from the base tables.
    Small frontiers are broadcast against the scans; large ones shuffle both sides, with skewed
    values split by adaptive execution.
    """
    spark = inc.sparkSession
    path = path or f"{new_run_dir(spark, 'incidence')}/incidence"
    inc.write.parquet(path)
    return spark.read.parquet(path)
