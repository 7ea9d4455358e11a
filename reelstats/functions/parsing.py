"""Column expressions that read the raw text of the ratings data.

Every value in the landed tables is kept as the files held it, so the jobs
decide what a valid rating or id is.  The rules live here once, as built-in
Spark expressions, so they run inside whole-stage code generation and every
job applies exactly the same definition.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field separator of the delivered text layouts.
FIELD_SEP = "::"

# A whole number as written: optional minus sign, then ASCII digits only.
# `\z` anchors at the very end, so a trailing line break never passes.
INTEGER_PATTERN = r"^-?[0-9]+\z"
# An id as delivered: one or more ASCII digits, nothing else.
DIGITS_PATTERN = r"^[0-9]+\z"
# The profile age buckets a clean users row may hold.
AGE_BUCKETS = ["1", "18", "25", "35", "45", "50", "56"]
# The gender values a clean users row may hold.
GENDERS = ["F", "M"]
# First field of the header line some users files start with.
USERS_HEADER_FIELD = "UserID"
# Fields each layout needs before a line can be read.
MIN_FIELDS = {"ratings": 3, "users": 3, "movies": 2}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: Column | str) -> Column:
    """Remove leading and trailing space characters (only ' ')."""
    return F.btrim(_col(c), F.lit(" "))


def parse_int(c: Column | str) -> Column:
    """The integer a text holds, or null.

    Valid text, after removing surrounding spaces, is an optional '-' followed
    by ASCII digits whose value fits in 32 bits.  Anything else (null, empty,
    '3.5', 'x', 'NaN', full-width digits, overflow) gives null.
    """
    t = strip_spaces(c)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("int"))


def parse_rating(c: Column | str = "rating") -> Column:
    """The rating value of a raw rating text, or null when it is not valid."""
    return parse_int(c)


def is_digits(c: Column | str) -> Column:
    """True when the text is one or more ASCII digits; false for null."""
    return F.coalesce(_col(c).rlike(DIGITS_PATTERN), F.lit(False))


def clean_line(c: Column | str = "line") -> Column:
    """Drop one leading byte-order mark and one trailing carriage return."""
    no_bom = F.regexp_replace(_col(c), "^\ufeff", "")
    return F.regexp_replace(no_bom, "\r\\z", "")


def split_fields(c: Column | str) -> Column:
    """Split a cleaned line on '::', keeping empty trailing fields."""
    return F.split(_col(c), FIELD_SEP, -1)


def field(fields: Column | str, position: int) -> Column:
    """The 1-based field of a split line as text; null when absent."""
    return F.get(_col(fields), position - 1)


def field_or_null(fields: Column | str, position: int) -> Column:
    """The 1-based field, null when absent or empty."""
    return F.nullif(field(fields, position), F.lit(""))


def is_blank(c: Column | str) -> Column:
    """True for an empty line or one made only of spaces."""
    return strip_spaces(c) == F.lit("")


def line_key() -> list[str]:
    """Columns that name one loaded line: repeated copies share them."""
    return ["src_file", "line_no"]


# Days since 1970-01-01 of 0001-01-01 and 9999-12-31.
_FIRST_DAY, _LAST_DAY = -719162, 2932896


def utc_day(ts: str = "ts") -> F.Column:
    """UTC date of epoch seconds; null beyond the years 1 to 9999, as for microseconds."""
    day = F.floor(F.col(ts) / F.lit(86400))
    return F.date_from_unix_date(F.when(day.between(_FIRST_DAY, _LAST_DAY), day).cast("int"))
