"""Lenient parsing of text fields into typed values.

Unreadable values become null instead of failing the job (ANSI casts would
raise). Numbers must be plain decimal text; thousands separators, unit
suffixes and words are rejected rather than guessed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskfold.schema import MISSING_TOKENS

# Sign, digits with an optional fraction, and an optional exponent.
PLAIN_NUMBER = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"
DATE_ONLY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
DATE_SPACE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
DATE_T_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$"


def is_missing_text(c: Column) -> Column:
    """Null, empty, or one of the missing-value tokens after trimming."""
    trimmed = F.trim(c)
    return c.isNull() | (trimmed == "") | trimmed.isin(*MISSING_TOKENS)


def null_if_missing(c: Column) -> Column:
    return F.when(~is_missing_text(c), c)


def is_plain_number(c: Column) -> Column:
    return F.regexp_like(F.trim(c), F.lit(PLAIN_NUMBER))


def parse_number(c: Column) -> Column:
    """Trimmed plain decimal text as a double, else null."""
    return F.when(is_plain_number(c), F.trim(c).try_cast("double"))


def parse_timestamp(c: Column, allow_t: bool = False) -> Column:
    """yyyy-MM-dd, optionally with a time, as a timestamp of a real date.

    The time may follow a space, or also a ``T`` when ``allow_t`` is set.
    Anything else, including impossible dates, gives null.
    """
    text = F.trim(c) if allow_t else c
    with_time = F.regexp_like(text, F.lit(DATE_SPACE_TIME))
    if allow_t:
        with_time = with_time | F.regexp_like(text, F.lit(DATE_T_TIME))
    # Cast straight to the zoneless type, so the session's time zone has no part in it.
    return F.when(F.regexp_like(text, F.lit(DATE_ONLY)) | with_time, text.try_cast("timestamp_ntz"))


def parse_bool(c: Column) -> Column:
    """true / false ignoring case and surrounding space, else null."""
    low = F.lower(F.trim(c))
    return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))
