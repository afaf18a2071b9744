"""Text expressions: null tokens, white space, email flag, region and status."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values a CSV reader reads as missing.  Compared exactly: untrimmed and
# case-sensitive, so ' NA' and 'none' are ordinary text.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Status spellings (after strip and lower-case) and the status they mean.
# Any other status passes through as its stripped, lower-cased text.
STATUS_SYNONYMS = {
    "done": "completed",
    "complete": "completed",
    "completed": "completed",
    "pending": "pending",
    "in progress": "pending",
    "canceled": "cancelled",
    "cancelled": "cancelled",
    "refund": "refunded",
    "refunded": "refunded",
}

# Outer white space: every Unicode White_Space character (spaces, tabs, line
# breaks, no-break and other wide spaces) plus the ASCII separators 0x1C-0x1F.
_OUTER_SPACE = r"^[\p{IsWhite_Space}\x{1C}-\x{1F}]+|[\p{IsWhite_Space}\x{1C}-\x{1F}]+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_token(c, tokens=NULL_TOKENS) -> Column:
    """Null where the text equals one of ``tokens``; otherwise unchanged."""
    c = _col(c)
    return F.when(~c.isin(list(tokens)), c)


def strip_ws(c) -> Column:
    """Remove leading and trailing Unicode white space; null stays null."""
    return F.regexp_replace(_col(c), _OUTER_SPACE, "")


def empty_to_null(c) -> Column:
    """Null for the empty string, as a CSV round trip would give."""
    return F.nullif(_col(c), F.lit(""))


def email_is_valid(c) -> Column:
    """True when the text holds both '@' and '.', anywhere; false for null."""
    c = _col(c)
    return F.coalesce(c.contains("@") & c.contains("."), F.lit(False))


def region_or_unknown(c, default: str = "Unknown") -> Column:
    """Stripped region; 'Unknown' when null or empty after stripping."""
    return F.coalesce(empty_to_null(strip_ws(c)), F.lit(default))


def status_map_expr(synonyms=None) -> Column:
    """A literal map column of status synonyms (folded into the plan)."""
    synonyms = STATUS_SYNONYMS if synonyms is None else synonyms
    pairs = []
    for k, v in synonyms.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.create_map(*pairs)


def normalize_status(c, synonyms=None) -> Column:
    """Strip, lower-case, then map synonyms; unknown statuses pass through."""
    known = status_map_expr(synonyms)
    s = F.lower(strip_ws(c))
    # Most statuses have nothing to strip, which costs more than the rest.
    found = F.try_element_at(known, F.lower(_col(c)))
    return F.when(found.isNotNull(), found).otherwise(F.coalesce(F.try_element_at(known, s), s))
