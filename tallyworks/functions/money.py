"""Money expressions: text coercion, exact sums, ratios and display text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyworks.functions.text import strip_ws
from tallyworks.schemas import MONEY

# A plain decimal number: optional sign, digits with an optional fraction,
# optional exponent.  Grouping commas and currency signs are not numbers.
_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def coerce_amount(c, money_type=MONEY) -> Column:
    """Exact decimal of an amount text, rounded half-up to the type's scale.

    Null for anything that is not a plain number and for magnitudes the type
    cannot hold (10^14 and more for ``decimal(18,4)``).  Negatives are kept.
    """
    c = _col(c)
    s = strip_ws(c)
    # Most amounts have nothing to strip, which costs more than the rest.
    clean = c.rlike(_NUMBER.removesuffix("$") + r"\z")
    return F.when(clean, c.try_cast(money_type)).when(s.rlike(_NUMBER), s.try_cast(money_type))


def money_sum(c) -> Column:
    """Exact decimal sum, returned as a double (0.0 never replaces null)."""
    return F.sum(_col(c)).cast("double")


def money_mean(c) -> Column:
    """Mean of the non-null values: exact sum as a double over the count."""
    c = _col(c)
    return F.try_divide(F.sum(c).cast("double"), F.count(c).cast("double"))


def ratio_or_null(numerator, denominator) -> Column:
    """numerator / denominator as a double, null when the denominator is 0."""
    d = _col(denominator)
    return F.when(d != 0, _col(numerator).cast("double") / d.cast("double"))


def money_text(c) -> Column:
    """Two decimals, rounded half-up, '.' point, no grouping: '1234567.80'."""
    return _col(c).cast("decimal(38,2)").cast("string")
