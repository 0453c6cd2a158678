"""Column-level functions: text cleaning and report arithmetic."""

from clinlake.functions.cleaning import (
    NULL_TOKENS,
    bool_text,
    format_date,
    late_flag,
    normalize_status,
    null_tokens_to_null,
    parse_date,
    safe_int,
    strip_whitespace,
)
from clinlake.functions.metrics import pct, pct_half_even, ratio_pct, risk_score, zero_if_null

__all__ = [
    "NULL_TOKENS",
    "bool_text",
    "format_date",
    "late_flag",
    "normalize_status",
    "null_tokens_to_null",
    "parse_date",
    "pct",
    "pct_half_even",
    "ratio_pct",
    "risk_score",
    "safe_int",
    "strip_whitespace",
    "zero_if_null",
]
