"""Null-safe row fingerprints for comparing snapshots without shipping whole rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from viewdelta.functions.keys import value_token


def row_fingerprint(cols: Sequence[str | Column]) -> Column:
    """Lower-case hex SHA-256 over the null-safe tokens of ``cols`` in order.

    Each value becomes ``N`` (null) or ``V<utf8 length>:<text>``, so ``('a', null)`` and
    ``(null, 'a')`` differ and a separator inside a value cannot collide with a boundary.
    Decimals hash their plain text with their declared scale (``1234.50``).
    """
    return F.sha2(F.concat(*[value_token(c) for c in cols]), 256)
