"""Key and value encodings.

Closure work stacks keys of different tables into one ``(table_name, key)`` relation, so every
key must become text. A single column is cast as it is; a composite key is turned into an
injective string by length-prefixing each part (``V<len>:<text>``, ``N`` for null), so no
separator inside a value can make two different tuples collide.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Canonical lower-case UUID text: 8-4-4-4-12 hexadecimal digits, nothing else.
CANONICAL_UUID = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def value_token(c: str | Column) -> Column:
    """Null-safe token of one value: ``N`` for null, else ``V`` + UTF-8 byte length + ``:`` + text."""
    text = _col(c).cast("string")
    return F.when(text.isNull(), F.lit("N")).otherwise(
        F.concat(F.lit("V"), F.octet_length(text).cast("string"), F.lit(":"), text))


def encode_values(cols: Sequence[str | Column]) -> Column:
    """Text form of one or more key columns; injective for composite keys."""
    if len(cols) == 1:
        return _col(cols[0]).cast("string")
    return F.concat(*[value_token(c) for c in cols])


def is_canonical_uuid(c: str | Column) -> Column:
    """True when the value is exactly a lower-case canonical UUID."""
    return _col(c).rlike(CANONICAL_UUID)


def packed(text: Column) -> Column:
    """A text as bytes that give it back (:func:`unpacked`): a canonical UUID takes 17 of them instead of 36."""
    return F.when(is_canonical_uuid(text), F.concat(F.lit(b"\x01"), F.unhex(F.replace(text, F.lit("-"), F.lit(""))))) \
        .when(text.isNotNull(), F.concat(F.lit(b"\x00"), text.cast("binary")))


def unpacked(c: str | Column) -> Column:
    """The text that :func:`packed` was given."""
    digits = F.lower(F.hex(_col(c)))
    groups = F.concat_ws("-", *[F.substring(digits, start, n) for start, n in ((3, 8), (11, 4), (15, 4), (19, 4), (23, 12))])
    return F.when(F.substring(_col(c), 1, 1) == F.lit(b"\x01"), groups) \
        .when(_col(c).isNotNull(), F.substring(_col(c), 2, 2**31 - 1).cast("string"))


def ts_literal(value: str | _dt.datetime) -> Column:
    """A zone-less timestamp literal, independent of the session time zone.

    Built from text so the comparison with a ``timestamp_ntz`` column stays a plain literal
    predicate that Parquet can push down.
    """
    if isinstance(value, _dt.datetime):
        value = value.isoformat(sep=" ")
    return F.lit(str(value)).cast("timestamp_ntz")


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in seconds as a double, fractions kept, for zone-less timestamps."""
    s, e = _col(start), _col(end)
    return F.timestamp_diff("MICROSECOND", s, e).cast("double") / F.lit(1_000_000.0)
