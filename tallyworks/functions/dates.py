"""Date expressions: order and signup date parsing, month keys and labels.

Every parser pairs a regular expression (which fixes the digit counts of each
field) with ``try_to_date`` (which checks that the day exists), so a value is
parsed only by the first form it really has and impossible days give null.
Nothing throws under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyworks.functions.text import strip_ws

# Order date forms, tried in order: (whole-text pattern, Spark date format).
# Slashes mean day first; dashes with the year last mean month first.
ORDER_DATE_FORMS = (
    (r"^\d{4}-\d{1,2}-\d{1,2}$", "yyyy-M-d"),
    (r"^\d{1,2}/\d{1,2}/\d{4}$", "d/M/yyyy"),
    (r"^\d{1,2}-\d{1,2}-\d{4}$", "M-d-yyyy"),
)

# Signup date forms after the ISO ones, tried in order.  Month first is tried
# before day first, so '01/02/2024' is 2 January 2024.
SIGNUP_DATE_FORMS = (
    (r"^\d{4}/\d{1,2}/\d{1,2}$", "yyyy/M/d"),
    (r"^\d{1,2}/\d{1,2}/\d{4}$", "M/d/yyyy"),
    (r"^\d{1,2}/\d{1,2}/\d{4}$", "d/M/yyyy"),
    (r"^\d{1,2}-\d{1,2}-\d{4}$", "M-d-yyyy"),
    (r"^\d{1,2}-\d{1,2}-\d{4}$", "d-M-yyyy"),
    (r"^\d{8}$", "yyyyMMdd"),
    (r"^[A-Za-z]{3} \d{1,2}, \d{4}$", "MMM d, yyyy"),
    (r"^[A-Za-z]{4,9} \d{1,2}, \d{4}$", "MMMM d, yyyy"),
    (r"^\d{1,2} [A-Za-z]{3} \d{4}$", "d MMM yyyy"),
    (r"^\d{1,2} [A-Za-z]{4,9} \d{4}$", "d MMMM yyyy"),
)

_ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"
# ISO date-time: ' ' or 'T', seconds required, optional fraction and offset.
_ISO_DATETIME = r"^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2}(\.\d{1,9})?)(Z|[+-]\d{2}(:?\d{2})?)?$"

# English three-letter month names, January to December.
MONTH_ABBREVIATIONS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _by_forms(c: Column, forms) -> Column:
    return F.coalesce(*[F.when(c.rlike(rx), F.try_to_date(c, fmt)) for rx, fmt in forms])


def parse_order_date(c, forms=ORDER_DATE_FORMS) -> Column:
    """Date of the first fixed form the unstripped text matches; else null."""
    return _by_forms(_col(c), forms)


def parse_signup_date(c, forms=SIGNUP_DATE_FORMS) -> Column:
    """Timestamp (no zone) of a signup date text in any supported form.

    The text is stripped first.  ISO dates and ISO date-times come first; a
    zone offset is dropped, keeping the wall-clock time.  Dates without a time
    are at midnight.  Anything else is null.
    """
    s = strip_ws(_col(c))
    iso_date = F.when(s.rlike(_ISO_DATE), s.try_cast("date")).cast("timestamp_ntz")
    wall_clock = F.concat_ws(
        " ", F.regexp_extract(s, _ISO_DATETIME, 1), F.regexp_extract(s, _ISO_DATETIME, 2)
    )
    iso_time = F.when(s.rlike(_ISO_DATETIME), wall_clock.try_cast("timestamp_ntz"))
    other = _by_forms(s, forms).cast("timestamp_ntz")
    return F.coalesce(iso_date, iso_time, other)


# Further signup forms for free-form text, after normalization: no weekday, no
# ordinal endings, single spaces.  Two-digit years are 2000 to 2099.
_FREE_DATE_FORMS = (
    (r"^\d{4}-\d{1,2}-\d{1,2}$", "yyyy-M-d"),
    (r"^\d{4}\.\d{1,2}\.\d{1,2}$", "yyyy.M.d"),
    (r"^\d{1,2}\.\d{1,2}\.\d{4}$", "M.d.yyyy"),
    (r"^\d{1,2}\.\d{1,2}\.\d{4}$", "d.M.yyyy"),
    (r"^\d{1,2}/\d{1,2}/\d{2}$", "M/d/yy"),
    (r"^\d{1,2}/\d{1,2}/\d{2}$", "d/M/yy"),
    (r"^\d{1,2}-\d{1,2}-\d{2}$", "M-d-yy"),
    (r"^\d{1,2}-\d{1,2}-\d{2}$", "d-M-yy"),
    (r"^[A-Za-z]{3} \d{1,2} \d{4}$", "MMM d yyyy"),
    (r"^[A-Za-z]{4,9} \d{1,2} \d{4}$", "MMMM d yyyy"),
    (r"^\d{1,2}-[A-Za-z]{3}-\d{4}$", "d-MMM-yyyy"),
    (r"^\d{1,2}-[A-Za-z]{3}-\d{2}$", "d-MMM-yy"),
    (r"^[A-Za-z]{3} \d{4}$", "MMM yyyy"),
    (r"^[A-Za-z]{4,9} \d{4}$", "MMMM yyyy"),
    (r"^\d{4}-\d{2}$", "yyyy-MM"),
    (r"^\d{4}$", "yyyy"),
)
_WEEKDAY = r"(?i)^(mon|tue|tues|wed|wednes|thu|thur|thurs|fri|sat|satur|sun)(day)?[,.]? +"
_CLOCK = r"(?i)^(.*?\d)[T,]? ?(\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d+)?)? ?([ap]m)?(?: ?(?:Z|UTC|GMT|[+-]\d{2}:?\d{2}))?$"


def guess_signup_date(c) -> Column:
    """``parse_signup_date``, and for other text a guess at what was meant.

    Weekdays, ordinal endings ('5th') and repeated spaces are passed over, a time of
    day may follow the date, and two-digit years, dots and bare months or years
    are read.  Relative words such as 'today' give null, so a rerun gives the same result.
    """
    s = strip_ws(_col(c))
    plain = F.regexp_replace(F.regexp_replace(F.regexp_replace(s, _WEEKDAY, ""), r"(?i)(\d)(st|nd|rd|th)\b", "$1"), r"\s+", " ")
    timed = plain.rlike(_CLOCK)
    day = _by_forms(F.when(timed, F.rtrim(F.regexp_extract(plain, _CLOCK, 1))).otherwise(plain), SIGNUP_DATE_FORMS + _FREE_DATE_FORMS)
    hour, minute, second = (F.coalesce(F.regexp_extract(plain, _CLOCK, i).try_cast("int"), F.lit(0)) for i in (2, 3, 4))
    half = F.lower(F.regexp_extract(plain, _CLOCK, 5))
    hour = F.when(half == "", hour).otherwise(hour % 12 + F.when(half == "pm", 12).otherwise(0))
    valid = (hour < 24) & (minute < 60) & (second < 60)
    moment = F.when(valid, day.cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), hour, minute, second.cast("decimal(18,6)")))
    return F.coalesce(parse_signup_date(s), F.when(timed, moment).otherwise(day.cast("timestamp_ntz")))


def year_month(d) -> Column:
    """'yyyy-MM' text of a date; null stays null."""
    return F.date_format(_col(d), "yyyy-MM")


def year_part(ym) -> Column:
    """Text before the first '-' of a 'yyyy-MM' key."""
    return F.substring_index(_col(ym), "-", 1)


def month_part(ym) -> Column:
    """Text after the first '-' of a 'yyyy-MM' key."""
    ym = _col(ym)
    return F.when(F.instr(ym, "-") > 0, F.substr(ym, F.instr(ym, "-") + 1)).otherwise(F.lit(""))


def month_label(year, month) -> Column:
    """'Jan 2024' style label; a month outside 1-12 keeps its zero-padded text."""
    month = _col(month)
    number = month.try_cast("int")
    names = F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS])
    name = F.when(number.between(1, 12), F.element_at(names, number)).otherwise(F.lpad(month, 2, "0"))
    return F.concat_ws(" ", name, _col(year))
