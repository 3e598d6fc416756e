"""Key projections and the one-sided joins a delta refresh is made of.

All joins are equi-joins with plain ``=``: a null key never matches. Conditions are built
from column references of the two inputs, so the same column name on both sides (a self
join) is resolved per side through aliases rather than by bare name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_projection(df: DataFrame, pk: Sequence[str], join_keys: Sequence[str]) -> DataFrame:
    """Primary key columns, then each join column once; rows are neither filtered nor deduplicated."""
    cols: list[str] = []
    for c in list(pk) + list(join_keys):
        if c not in cols:
            cols.append(c)
    return df.select(*cols)


def _pairs(key_pairs: Sequence[tuple[str, str]]) -> list[tuple[str, str]]:
    pairs = [tuple(p) for p in key_pairs]
    if not pairs:
        raise ValueError("a join needs at least one key pair")
    return pairs


def _condition(key_pairs: Sequence[tuple[str, str]], left_alias: str, right_alias: str) -> Column:
    cond = None
    for lc, rc in _pairs(key_pairs):
        term = F.col(f"{left_alias}.`{lc}`") == F.col(f"{right_alias}.`{rc}`")
        cond = term if cond is None else cond & term
    return cond


def prefilter(keys: DataFrame, table: DataFrame, on: tuple[str, str]) -> DataFrame:
    """Left-join changed keys to a table: one row per matching table row, or one null-padded row.

    ``on`` is ``(key_column_in_keys, column_in_table)``. The output keeps the key side's column
    under the table's column name, followed by the table's other columns. A key absent from
    the table survives with nulls: it still seeds the refresh.
    """
    key_col, table_col = on
    k = keys.select(F.col(key_col).alias("_k")).alias("k")
    t = table.alias("t")
    others = [c for c in table.columns if c != table_col]
    joined = k.join(t, F.col("k._k") == F.col(f"t.`{table_col}`"), "left")
    return joined.select(F.col("k._k").alias(table_col), *[F.col(f"t.`{c}`") for c in others]) \
        .select(*table.columns)


def delta_join(changed: DataFrame, full: DataFrame, key_pairs: Sequence[tuple[str, str]],
               how: str = "left") -> DataFrame:
    """Join changed rows to a whole table on ANDed key pairs, keeping all columns of both.

    With the default left join a changed row without a partner is kept once with nulls.
    """
    return changed.alias("_dl").join(full.alias("_dr"), _condition(key_pairs, "_dl", "_dr"), how)


def union_aligned(*dfs: DataFrame) -> DataFrame:
    """Bag union by column name: the first input's columns, then unseen ones, missing ones null."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def merge_distinct(*dfs: DataFrame) -> DataFrame:
    """:func:`union_aligned` without duplicate rows (nulls compare equal for this purpose)."""
    return union_aligned(*dfs).distinct()


def bidirectional_join(left_changed: DataFrame, left_full: DataFrame, right_changed: DataFrame,
                       right_full: DataFrame, key_pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Changed-left joined to all-right, stacked with changed-right joined to all-left.

    A pair changed on both sides appears twice; use :func:`merge_distinct` to collapse it.
    """
    pairs = _pairs(key_pairs)
    forward = delta_join(left_changed, right_full, pairs)
    backward = delta_join(right_changed, left_full, [(r, l) for l, r in pairs])
    return union_aligned(forward, backward)


def matching(table: DataFrame, rows: DataFrame, key_pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Rows of ``table`` with a partner in ``rows``; pairs are ``(column of rows, column of table)``."""
    pairs = [(t, r) for r, t in _pairs(key_pairs)]
    return table.alias("_dl").join(rows.alias("_dr"), _condition(pairs, "_dl", "_dr"), "left_semi")


def chained_join(steps, affected, projections, stored=None) -> dict:
    """One propagation round over join steps in order, each result feeding later steps.

    ``steps`` are :class:`~viewdelta.operators.workflow.WorkflowStep` objects; ``affected`` maps
    each base table to its changed rows (see :func:`prefilter`), ``projections`` to its key
    projection, and ``stored`` optionally maps a derived target to its stored copy. For every
    step: the changed rows of the left input join the whole right input, the changed rows of the
    right input join the whole left input, and the two are stacked. A derived input's changed
    rows are the merged output of its own step. Its whole form is the stored copy when given, else
    the key-level join of current projections, of which only the part that the changed rows can
    meet is built: their partners in one base table first, then those rows' partners in the next.
    Returns ``target -> merged rows``.
    """
    merged: dict = {}
    made_by: dict = {}
    columns = {t: list(df.columns) for t, df in projections.items()}

    def whole(table, rows, pairs):
        """``table`` as far as ``rows`` can meet it; pairs are ``(column of rows, column of table)``."""
        if stored and table in stored:
            return stored[table]
        if table not in made_by:
            return projections[table]
        st = made_by[table]
        links = list(zip(st.left_cols, st.right_cols))
        on_left = [(r, c) for r, c in pairs if c in columns[st.left_table]]
        if on_left:
            left = matching(whole(st.left_table, rows, on_left), rows, on_left)
            right = whole(st.right_table, left, links)
        else:
            right = matching(whole(st.right_table, rows, pairs), rows, pairs)
            left = whole(st.left_table, right, [(r, l) for l, r in links])
        return delta_join(left, right, links, how=st.how)

    for st in steps:
        left, right = (merged[t] if t in merged else affected[t] for t in (st.left_table, st.right_table))
        pairs = list(zip(st.left_cols, st.right_cols))
        back = [(r, l) for l, r in pairs]
        merged[st.target] = union_aligned(delta_join(left, whole(st.right_table, left, pairs), pairs),
                                          delta_join(right, whole(st.left_table, right, back), back))
        made_by[st.target] = st
        columns[st.target] = list(stored[st.target].columns) if stored and st.target in stored else (
            columns[st.left_table] + columns[st.right_table])
    return merged
