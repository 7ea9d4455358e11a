"""Column expressions shared by every job: parsing, validation, cleaning."""

from reelstats.functions.parsing import (
    AGE_BUCKETS,
    DIGITS_PATTERN,
    FIELD_SEP,
    GENDERS,
    INTEGER_PATTERN,
    MIN_FIELDS,
    USERS_HEADER_FIELD,
    clean_line,
    field,
    field_or_null,
    is_blank,
    is_digits,
    line_key,
    parse_int,
    parse_rating,
    split_fields,
    strip_spaces,
    utc_day,
)

__all__ = [
    "AGE_BUCKETS",
    "DIGITS_PATTERN",
    "FIELD_SEP",
    "GENDERS",
    "INTEGER_PATTERN",
    "MIN_FIELDS",
    "USERS_HEADER_FIELD",
    "clean_line",
    "field",
    "field_or_null",
    "is_blank",
    "is_digits",
    "line_key",
    "parse_int",
    "parse_rating",
    "split_fields",
    "strip_spaces",
    "utc_day",
]
