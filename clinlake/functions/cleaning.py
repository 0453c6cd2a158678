"""Column expressions that clean raw clinical text.

Every function here takes and returns a ``Column`` built only from Spark's
own SQL functions, so the work stays inside whole-stage code generation and
never crosses into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that a CSV export writes for a missing value. A field equal to one of
# these, exactly (case and spaces count), is treated as null when landed.
NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Characters counted as white space when trimming: the ASCII controls
# tab, newline, vertical tab, form feed, carriage return and the file,
# group, record and unit separators, then space, next line, no-break space,
# the Unicode space separators, and the line and paragraph separators.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# An ISO calendar date with one- or two-digit month and day, optionally
# followed by a time of day that is dropped.
_DATE_PATTERN = (
    "^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})"
    "(?:[T ](?:[01][0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9])?)?$"
)

# The usual form of a date, which needs no trimming or padding.
_FULL_DATE = "^[0-9]{4}-[0-9]{2}-[0-9]{2}\\z"

# A plain decimal number: optional sign, digits, optional fraction and
# optional signed exponent.
_NUMBER_PATTERN = "^[+-]?[0-9]+(?:\\.[0-9]+)?(?:[eE][+-]?[0-9]+)?$"

_INT_MIN = -2147483648
_INT_MAX = 2147483647


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def null_tokens_to_null(c: Column | str, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """Null for a value equal to one of ``tokens``; the value otherwise.

    For a column given by name the test is built as one SQL expression, which
    is the same hash-set lookup at run time but far cheaper to construct than
    one literal per token.
    """
    if isinstance(c, str):
        name = "`" + c.replace("`", "``") + "`"
        listed = ", ".join(_sql_text(t) for t in tokens)
        return F.expr(f"CASE WHEN {name} IN ({listed}) THEN CAST(NULL AS STRING) ELSE {name} END")
    return F.when(c.isin(*tokens), F.lit(None).cast("string")).otherwise(c)


def strip_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; null stays null.

    A character-set trim, not a regular expression, so it costs one pass
    over the ends of the text.
    """
    return F.btrim(_col(c), F.lit(WHITESPACE_CHARS))


def normalize_status(c: Column | str) -> Column:
    """Trim all outer Unicode white space and lower-case; null stays null.

    Inner spaces and underscores are kept, so ``screen failed`` and
    ``screen_failed`` stay different values.
    """
    return F.lower(strip_whitespace(null_tokens_to_null(c)))


def parse_date(c: Column | str) -> Column:
    """Lenient ISO date parsing: anything that is not a real date is null.

    Accepts ``yyyy-m-d`` (one or two digits for month and day) after outer
    white space is trimmed, optionally followed by ``T`` or one space and a
    time of day, which is dropped. Other layouts, impossible dates such as
    ``2025-02-30`` and free text give null instead of an error.

    Dates in the usual form are cast as they are, at about a tenth of the cost.
    """
    raw = _col(c)
    text = strip_whitespace(null_tokens_to_null(c))
    ok = text.rlike(_DATE_PATTERN)
    # Once the pattern matched, the date is the text before any 'T' or
    # space, and its three parts are split on '-'.
    parts = F.split(F.substring_index(F.substring_index(text, "T", 1), " ", 1), "-")
    iso = F.concat_ws(
        "-", parts[0], F.lpad(parts[1], 2, "0"), F.lpad(parts[2], 2, "0")
    )
    return F.when(raw.rlike(_FULL_DATE), raw.try_cast("date")).when(ok, iso.try_cast("date"))


def late_flag(c: Column | str | None) -> Column:
    """True exactly when the text, lower-cased but not trimmed, is ``true``.

    Never null. ``None`` (a dataset without the column) means all false.
    """
    if c is None:
        return F.lit(False)
    return F.lower(_col(c)).eqNullSafe(F.lit("true"))


def safe_int(c: Column | str) -> Column:
    """Read a decimal number as a 32-bit integer, rounding halves away from zero.

    Text that is not a plain decimal number (``tbd``, ``1,200``, empty) and
    values outside the signed 32-bit range give null.
    """
    text = strip_whitespace(null_tokens_to_null(c))
    rounded = F.round(text.try_cast("double"))
    in_range = rounded.between(F.lit(_INT_MIN), F.lit(_INT_MAX))
    return F.when(text.rlike(_NUMBER_PATTERN) & in_range, rounded.cast("int"))


def format_date(c: Column | str) -> Column:
    """ISO ``yyyy-MM-dd`` text of a date; null stays null."""
    return F.date_format(_col(c), "yyyy-MM-dd")


def bool_text(c: Column | str) -> Column:
    """``True`` / ``False`` text of a boolean; null stays null."""
    c = _col(c)
    return F.when(c, F.lit("True")).when(~c, F.lit("False"))
