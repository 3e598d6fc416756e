"""From parsed workflow documents to join steps, column lineage and links.

Documents are configuration: a handful of rows. Flattening, validation and lineage are
DataFrame operations so they run over any number of documents; only the steps of the one
workflow being refreshed are brought to the driver, to build its join plan.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewdelta.operators.graph import Link

STEP_COLUMNS = ["doc_id", "action_pos", "step_pos", "target_name", "left_table", "left_columns",
                "right_table", "right_columns", "join_type"]


def join_steps(parsed: DataFrame) -> DataFrame:
    """One row per step of every ``Join`` action (exact case), keeping action and step order.

    Positions are 0-based. Null or empty ``Steps`` give no rows; steps with unequal or empty
    column lists are kept, for validation to report.
    """
    actions = parsed.where("parse_ok").select("doc_id", F.posexplode("attributes").alias("action_pos", "a"))
    joins = actions.where(F.col("a.Action") == "Join")
    steps = joins.select("doc_id", "action_pos", F.col("a.TargetName").alias("target_name"),
                         F.posexplode("a.Steps").alias("step_pos", "s"))
    return steps.select(
        "doc_id", F.col("action_pos").cast("int"), F.col("step_pos").cast("int"), "target_name",
        F.col("s.LeftTable").alias("left_table"), F.col("s.LeftColumnName").alias("left_columns"),
        F.col("s.RightTable").alias("right_table"), F.col("s.RightColumnName").alias("right_columns"),
        F.col("s.JoinType").alias("join_type"))


def _size(c: str):
    """Length of a list column, 0 for a null list (independent of the ANSI setting)."""
    return F.when(F.col(c).isNull(), F.lit(0)).otherwise(F.size(F.col(c)))


def join_edges(steps: DataFrame) -> DataFrame:
    """Column-level lineage: each paired column of a step, once per direction.

    Only steps whose two lists have the same non-zero length contribute.
    """
    ok = steps.where((_size("left_columns") == _size("right_columns")) & (_size("left_columns") > 0))
    pairs = ok.select("doc_id", "action_pos", "step_pos", "left_table", "right_table",
                      F.posexplode(F.arrays_zip(F.col("left_columns").alias("l"),
                                                F.col("right_columns").alias("r"))).alias("pair_pos", "p"))
    both = pairs.select(
        "doc_id", "action_pos", "step_pos", F.col("pair_pos").cast("int"),
        F.explode(F.array(
            F.struct(F.lit("forward").alias("direction"), F.col("left_table").alias("from_table"),
                     F.col("p.l").alias("from_column"), F.col("right_table").alias("to_table"),
                     F.col("p.r").alias("to_column")),
            F.struct(F.lit("backward").alias("direction"), F.col("right_table").alias("from_table"),
                     F.col("p.r").alias("from_column"), F.col("left_table").alias("to_table"),
                     F.col("p.l").alias("to_column")))).alias("e"))
    return both.select("doc_id", "action_pos", "step_pos", "pair_pos", "e.*")


def validate_documents(parsed: DataFrame, docs: DataFrame, known_tables: Sequence[str]) -> DataFrame:
    """Per document: ``status`` ('valid'/'invalid'), first failing ``reason``, ``n_steps``, ``latest``.

    Reasons, in order: 'unparseable', 'no_join_steps', 'unequal_columns', 'empty_columns',
    'unknown_table' (neither a known table nor a target made by an earlier step of the same
    document). ``latest`` marks the highest version of each workflow name.
    """
    steps = join_steps(parsed)
    order = Window.partitionBy("doc_id").orderBy("action_pos", "step_pos").rowsBetween(
        Window.unboundedPreceding, -1)
    known = F.array(*[F.lit(t) for t in known_tables])

    def unknown(c):
        return F.col(c).isNull() | ~F.array_contains(known, F.col(c)) & ~F.coalesce(
            F.array_contains(F.col("made_before"), F.col(c)), F.lit(False))

    flagged = steps.withColumn("made_before", F.collect_set("target_name").over(order)).select(
        "doc_id",
        (_size("left_columns") != _size("right_columns")).alias("unequal"),
        ((_size("left_columns") == 0) | (_size("right_columns") == 0)).alias("empty"),
        (unknown("left_table") | unknown("right_table")).alias("unknown"))
    per_doc = flagged.groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("n"), F.max(F.col("unequal").cast("int")).alias("unequal"),
        F.max(F.col("empty").cast("int")).alias("empty"), F.max(F.col("unknown").cast("int")).alias("unknown"))
    d = docs.select("doc_id", "workflow_name", "version").join(parsed.select("doc_id", "parse_ok"), "doc_id") \
        .join(per_doc, "doc_id", "left")
    reason = (F.when(~F.col("parse_ok"), "unparseable")
              .when(F.coalesce(F.col("n"), F.lit(0)) == 0, "no_join_steps")
              .when(F.col("unequal") == 1, "unequal_columns")
              .when(F.col("empty") == 1, "empty_columns")
              .when(F.col("unknown") == 1, "unknown_table"))
    latest = F.col("version") == F.max("version").over(Window.partitionBy("workflow_name"))
    return d.select(
        "doc_id", "workflow_name", F.col("version").cast("int"),
        F.when(reason.isNull(), "valid").otherwise("invalid").alias("status"),
        reason.alias("reason"),
        F.when(F.col("parse_ok"), F.coalesce(F.col("n"), F.lit(0))).cast("int").alias("n_steps"),
        latest.alias("latest"))


@dataclass(frozen=True)
class WorkflowStep:
    """One join step as written: tables may be base tables or targets of earlier steps."""

    target: str
    left_table: str
    left_cols: tuple[str, ...]
    right_table: str
    right_cols: tuple[str, ...]
    how: str

    @classmethod
    def from_row(cls, row) -> "WorkflowStep":
        return cls(row["target_name"], row["left_table"], tuple(row["left_columns"] or ()),
                   row["right_table"], tuple(row["right_columns"] or ()), (row["join_type"] or "inner").lower())


def resolve_links(steps: Sequence[WorkflowStep], table_columns: Mapping[str, Sequence[str]]) -> list[Link]:
    """Rewrite steps as links between base tables.

    A column of a derived target belongs to the one base table it was made from that has that
    column; steps that share a target add to it. Unequal or empty column lists, unknown tables, ambiguous columns and composite keys
    spread over two base tables are rejected with an error.
    """
    made_from: dict[str, list[str]] = {}

    def bases(table: str) -> list[str]:
        if table in table_columns:
            return [table]
        if table in made_from:
            return made_from[table]
        raise ValueError(f"unknown table {table!r}")

    def owner(table: str, cols: Sequence[str]) -> str:
        owners = set()
        for c in cols:
            found = [b for b in bases(table) if c in table_columns[b]]
            if len(found) != 1:
                raise ValueError(f"column {c!r} of {table!r} belongs to {len(found)} base tables")
            owners.add(found[0])
        if len(owners) != 1:
            raise ValueError(f"columns {list(cols)} of {table!r} span several base tables")
        return owners.pop()

    links = []
    for st in steps:
        if len(st.left_cols) != len(st.right_cols):
            raise ValueError(f"step {st.target!r}: column lists differ in length")
        if not st.left_cols:
            raise ValueError(f"step {st.target!r}: empty column lists")
        links.append(Link(owner(st.left_table, st.left_cols), st.left_cols,
                          owner(st.right_table, st.right_cols), st.right_cols, st.how, st.target))
        made = list(made_from.get(st.target, []))
        for b in bases(st.left_table) + bases(st.right_table):
            if b not in made:
                made.append(b)
        made_from[st.target] = made
    return links


def use_column(column: str, use: int) -> str:
    """Name of a column in a joined table: as it is for a table's first use, then numbered."""
    return column if use == 1 else f"{column}__{use}"


@dataclass(frozen=True)
class Joined:
    """A joined table, and which use of which base table it is made of, in join order."""

    rows: DataFrame
    uses: tuple[tuple[str, int], ...]

    def key_columns(self, keys: Mapping[str, str]) -> list[tuple[str, str]]:
        """Base table and key column of each use."""
        return [(table, use_column(keys[table], use)) for table, use in self.uses]


def _beside(right: Joined, left: Joined, tables: Mapping[str, DataFrame]) -> Joined:
    """``right`` with columns that ``left`` doesn't have: uses of the same table get new numbers."""
    taken, uses, names = set(left.uses), [], {}
    for table, use in right.uses:
        number = next(n for n in count(1) if (table, n) not in taken)
        taken.add((table, number))
        uses.append((table, number))
        if number != use:
            names |= {use_column(c, use): use_column(c, number) for c in tables[table].columns}
    rows = right.rows.select(*[F.col(f"`{c}`").alias(names.get(c, c)) for c in right.rows.columns]) if names else right.rows
    return Joined(rows, tuple(uses))


def join_all(tables: Mapping[str, DataFrame], steps: Sequence[WorkflowStep], how: str | None = None) -> list[Joined]:
    """The result of every step, in order, with the declared join types or all with ``how``.

    A step that names a target reads what that target's latest step gave. A table may be joined any number
    of times, also with itself; a column that several uses have is that of the first.
    """
    made: dict[str, Joined] = {}
    results = []

    def named(name: str, step: WorkflowStep) -> Joined:
        if name in made:
            return made[name]
        if name not in tables:
            raise ValueError(f"step {step.target!r} names an unknown table")
        return Joined(tables[name], ((name, 1),))

    def column(joined: Joined, name: str) -> str:
        return next((use_column(name, use) for table, use in joined.uses if name in tables[table].columns), name)

    for step in steps:
        left, right = named(step.left_table, step), named(step.right_table, step)
        right = _beside(right, left, tables)
        cond = None
        for lc, rc in zip(step.left_cols, step.right_cols):
            term = F.col(f"_l.`{column(left, lc)}`") == F.col(f"_r.`{column(right, rc)}`")
            cond = term if cond is None else cond & term
        rows = left.rows.alias("_l").join(right.rows.alias("_r"), cond, how or step.how)
        made[step.target] = Joined(rows, left.uses + right.uses)
        results.append(made[step.target])
    return results


def evaluate_steps(tables: Mapping[str, DataFrame], steps: Sequence[WorkflowStep]) -> DataFrame:
    """Evaluate the steps as written (declared join types) and return the last target."""
    return join_all(tables, steps)[-1].rows
