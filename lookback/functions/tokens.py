"""Column expressions that turn raw weather text into values.

Every measure in a raw weather report is text. Missing values are written as
``M``, variable wind as ``VR``, a trace of precipitation as ``T``; padded,
suffixed and junk tokens also occur. Tokens are matched exactly (case-sensitive,
untrimmed); numbers are read with surrounding ASCII white space ignored. Other
spaces, such as the no-break space, are part of the text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number, optionally signed, with an optional exponent.
# Java-style suffixes such as "1d" and words such as "NaN" are not numbers.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"

# The run of letters that ends the last cloud layer, ignoring trailing digits:
# "FEW018 BKN040 OVC100" -> OVC, "VV002" -> VV, "BKN020CB" -> CB.
SKY_CODE_PATTERN = r"([A-Za-z]+)[0-9]*\z"
SKY_CODE_FALLBACK = "OTHER"

MISSING_TOKEN = "M"
VARIABLE_WIND_TOKEN = "VR"
VARIABLE_WIND_VALUE = -1
# Hourly precipitation written as a trace or a single blank counts as zero.
ZERO_PRECIP_TOKENS = ("T", " ")


# Leading or trailing ASCII white space.
SURROUNDING_SPACE = r"^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: Column | str) -> Column:
    """The text without surrounding ASCII white space."""
    return F.regexp_replace(_col(c), SURROUNDING_SPACE, "")


def parse_number(c: Column | str) -> Column:
    """The text as a double with surrounding spaces ignored; null otherwise."""
    text = strip_spaces(c)
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def sky_code(c: Column | str) -> Column:
    """Code of the last cloud layer; ``OTHER`` for null, blank, all-digit or
    layers without a letter run ending in digits only."""
    code = F.regexp_extract(strip_spaces(c), SKY_CODE_PATTERN, 1)
    return F.coalesce(F.nullif(code, F.lit("")), F.lit(SKY_CODE_FALLBACK))


def wind_speed_value(c: Column | str) -> Column:
    """-1 for exactly ``VR``; otherwise the number truncated toward zero."""
    c = _col(c)
    return F.when(c == VARIABLE_WIND_TOKEN, F.lit(VARIABLE_WIND_VALUE)).otherwise(
        parse_number(c).try_cast("int")
    )


def precip_value(c: Column | str) -> Column:
    """0 for exactly ``T`` or one blank; otherwise the number; otherwise null."""
    c = _col(c)
    return F.when(c.isin(*ZERO_PRECIP_TOKENS), F.lit(0.0)).otherwise(parse_number(c))


def weather_type_clean(c: Column | str) -> Column:
    """Empty string for exactly ``M``; anything else, null included, unchanged."""
    c = _col(c)
    return F.when(c == MISSING_TOKEN, F.lit("")).otherwise(c)
