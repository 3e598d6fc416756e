"""Column expressions used across operators; all are built-in Spark functions (no UDFs)."""

from viewdelta.functions.keys import encode_values, is_canonical_uuid, ts_literal, value_token
from viewdelta.functions.fingerprint import row_fingerprint

__all__ = ["encode_values", "is_canonical_uuid", "row_fingerprint", "ts_literal", "value_token"]
