"""Date and time-of-day column expressions.

Dates are parsed with a shape check before ``try_to_date`` so that ANSI mode never throws and
no input depends on the session time zone. Times of day stay strings (``HH:MM`` as written).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from screenline.functions.util import col_of

# ASCII Polish weekday names, Monday first (Spark's ``weekday`` numbers Monday 0).
DAY_NAMES = ["poniedzialek", "wtorek", "sroda", "czwartek", "piatek", "sobota", "niedziela"]


def iso_date(text) -> Column:
    """A strict ``YYYY-MM-DD`` date; anything else (including ``2026-3-7``) is null."""
    t = col_of(text)
    return F.when(t.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(t, "yyyy-MM-dd"))


def loose_date(text) -> Column:
    """A year-month-day date whose month and day may have one digit; else null."""
    t = col_of(text)
    return F.when(t.rlike(r"^\d{4}-\d{1,2}-\d{1,2}$"), F.try_to_date(t, "yyyy-M-d"))


def day_name_of(date) -> Column:
    """ASCII Polish weekday name of a date."""
    return F.get(F.array(*[F.lit(n) for n in DAY_NAMES]), F.weekday(col_of(date)))


def day_name(token) -> Column:
    """Weekday name of a date token; a token that is not a date passes through unchanged."""
    return F.coalesce(day_name_of(loose_date(token)), col_of(token))


def weekday_index(name) -> Column:
    """0 (Monday) to 6 for an ASCII Polish weekday name, else null."""
    return F.array_position(F.array(*[F.lit(n) for n in DAY_NAMES]), col_of(name)).cast("int") - 1


def resolve_day_name(token, as_of) -> Column:
    """A weekday-name token as the first date on or after ``as_of`` with that weekday.

    Date tokens give their date; other tokens give null. The same day counts as a match.
    """
    target = weekday_index(token)
    as_of = col_of(as_of)
    by_name = F.when(target >= 0, F.date_add(as_of, F.pmod(target - F.weekday(as_of), F.lit(7))))
    return F.coalesce(loose_date(token), by_name)


def is_weekend(date) -> Column:
    """Saturday or Sunday."""
    return F.weekday(col_of(date)) >= 5


def parse_timestamp(text) -> Column:
    """ISO timestamp text to TIMESTAMP_NTZ; a trailing Z is ignored, unparseable is null."""
    t = F.regexp_replace(col_of(text), "Z$", "")
    shaped = t.rlike(r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$")
    return F.when(shaped, t.try_cast("timestamp_ntz"))


_ISO_EXT = (r"^(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2})(?::?(\d{2})(?::?(\d{2})(?:[.,]\d{1,6})?)?)?)?"
            r"(?:Z|[+-]\d{2}(?::?\d{2}(?::?\d{2})?)?)?$")
_ISO_BASIC = (r"^(\d{4})(\d{2})(\d{2})(?:T(\d{2})(?:(\d{2})(?:(\d{2})(?:[.,]\d{1,6})?)?)?)?"
              r"(?:Z|[+-]\d{2}(?::?\d{2})?)?$")


def wall_clock_time(text) -> Column:
    """``HH:MM`` as written in an ISO date or date-time, ignoring any offset.

    A bare date gives ``00:00``. Text that is not a valid ISO value gives characters 12-16
    when it is longer than 16 characters, else null. Nothing is shifted between time zones.
    """
    e = col_of(text)

    def parts(pattern):
        g = [F.regexp_extract(e, pattern, i) for i in range(1, 6)]
        matched = e.rlike(pattern)
        y, mo, d, h, mi = g
        valid_date = F.try_to_date(F.concat_ws("-", y, mo, d), "yyyy-MM-dd").isNotNull()
        hh = F.when(h == "", F.lit("00")).otherwise(h)
        mm = F.when(mi == "", F.lit("00")).otherwise(mi)
        valid_time = (hh.cast("int") <= 23) & (mm.cast("int") <= 59)
        return matched & valid_date & valid_time, F.concat(hh, F.lit(":"), mm)

    ok_ext, t_ext = parts(_ISO_EXT)
    ok_basic, t_basic = parts(_ISO_BASIC)
    fallback = F.when(F.length(e) > 16, F.substring(e, 12, 5))
    return (F.when(e.isNull() | (e == ""), F.lit(None).cast("string"))
            .when(ok_ext, t_ext)
            .when(ok_basic, t_basic)
            .otherwise(fallback))


def date_sequence(start, n: int) -> Column:
    """Array of ``n`` consecutive dates from ``start``."""
    s = col_of(start)
    return F.sequence(s, F.date_add(s, n - 1))
