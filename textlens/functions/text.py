"""Column expressions shared by the text operators.

Everything here builds a Spark ``Column`` from built-in functions, so it runs
inside the JVM and whole-stage code generation; no Python runs per row.
The regular expressions are Java regex, as Spark evaluates them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.isspace() accepts: tab, LF, VT, FF, CR, U+001C-001F,
# space, U+0085, U+00A0, U+1680, U+2000-200A, U+2028, U+2029, U+202F, U+205F,
# U+3000. "Strip" and "white space" below always mean this set, which is wider
# than Java's \s and Spark's trim(). The wide ones stand within one range, which
# other characters fail at once.
_WS_BODY = r"\t\n\x0B\f\r\x1C\x1D\x1E\x1F \x85\xA0[\u1680-\u3000&&[\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]]"
WS = "[" + _WS_BODY + "]"
NON_WS = "[^" + _WS_BODY + "]"

# Line breaks of Python's str.splitlines() other than a single LF: CRLF, CR, VT, FF,
# U+001C-001E, U+0085, U+2028, U+2029.
OTHER_BREAK = r"\r\n?|[\x0B\f\x1C-\x1E\x85\u2028\u2029]"

# White space that can remain inside one line once lines are split.
INLINE_WS = r"[\t\x1F \xA0\u1680\u2000-\u200A\u202F\u205F\u3000]"


def strip_ws(col: Column) -> Column:
    """Remove white space (``WS``) from both ends, like Python's ``str.strip()``."""
    return F.regexp_replace(col, rf"\A{WS}+|{WS}+\z", "")


def is_blank(col: Column) -> Column:
    """True when the text is empty or only white space; null stays null."""
    return ~col.rlike(NON_WS)


def word_count(col: Column) -> Column:
    """Number of white-space-separated pieces, like ``len(s.split())``."""
    return F.regexp_count(col, F.lit(NON_WS + "+"))


def literal_pattern(text: Column) -> Column:
    """A regular expression that matches ``text`` as it is."""
    return F.concat(F.lit(r"\Q"), F.replace(text, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))


def normalize_line_breaks(col: Column) -> Column:
    """Turn every line break into a single LF."""
    return F.regexp_replace(col, OTHER_BREAK, "\n")


def round_half_up(col: Column, places: int) -> Column:
    """Round a double half up at ``places`` decimals: floor(x * 10^n + 0.5) / 10^n.

    Written out so that the result does not depend on an engine's rounding
    mode; it agrees with DuckDB's ``floor`` arithmetic on the same doubles.
    """
    scale = float(10**places)
    return F.floor(col * F.lit(scale) + F.lit(0.5)) / F.lit(scale)


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_month(ts: Column) -> Column:
    """First day of the UTC month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def utc_week_monday(ts: Column) -> Column:
    """Monday of the UTC week holding a timestamp."""
    day = utc_date(ts)
    return F.date_sub(day, ((F.dayofweek(day) + F.lit(5)) % F.lit(7)).cast("int"))


def utc_hour_start(ts: Column) -> Column:
    """Start of the UTC hour holding a timestamp."""
    hour = F.lit(3_600_000_000)
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / hour) * hour)
