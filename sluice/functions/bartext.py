"""Column builders for price-bar text: trimming, headers, times and numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's notion of white space, as used when bar lines are stripped.
_WS = r"\p{javaWhitespace}"

HEADER_PREFIX = "Bar period:\t"
# Bar periods a header may name, in seconds.
PERIOD_SECONDS = {"1sec": 1, "1min": 60, "15min": 900}

START_TIME_PATTERN = (r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?)"
                      r"(Z|[+-]\d{2}:\d{2})(?:\[([^\[\]]+)\])?$")
START_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm[:ss[.SSSSSSSSS]]XXX"
REGION_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm[:ss[.SSSSSSSSS]]VV"
NUMBER_PATTERN = r"^[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?$"


def strip_ws(c: Column) -> Column:
    """Remove surrounding white space (spaces, tabs, carriage returns...)."""
    return F.regexp_replace(c, f"^{_WS}+|{_WS}+$", "")


def is_blank(c: Column) -> Column:
    return c.rlike(f"^{_WS}*$")


def drop_trailing_cr(c: Column) -> Column:
    return F.regexp_replace(c, r"\r\z", "")


def header_period(line: Column) -> Column:
    """Period in seconds named by a trimmed header line; NULL when invalid."""
    rest = strip_ws(F.substring(line, len(HEADER_PREFIX) + 1, 1 << 30))
    period = F.lit(None).cast("int")
    for name, seconds in PERIOD_SECONDS.items():
        period = F.when(rest == name, F.lit(seconds)).otherwise(period)
    return F.when(line.startswith(HEADER_PREFIX), period)


def start_time(line: Column) -> Column:
    """Struct (ts, zone) of a trimmed start-time line; ts is NULL when invalid.

    A region that does not exist makes the line invalid.
    The offset gives the instant.  The zone is the bracketed region when one
    is given, else the offset, with a zero offset written ``Z``.
    """
    local = F.regexp_extract(line, START_TIME_PATTERN, 1)
    offset = F.regexp_extract(line, START_TIME_PATTERN, 2)
    region = F.regexp_extract(line, START_TIME_PATTERN, 3)
    matched = line.rlike(START_TIME_PATTERN)
    known = (region == "") | F.try_to_timestamp(F.concat(local, region),
                                                F.lit(REGION_TIME_FORMAT)).isNotNull()
    ts = F.when(matched & known, F.try_to_timestamp(F.concat(local, offset), F.lit(START_TIME_FORMAT)))
    zone = (F.when(region != "", region)
            .when(offset.isin("Z", "+00:00", "-00:00"), F.lit("Z"))
            .otherwise(offset))
    return F.struct(ts.alias("ts"), F.when(ts.isNotNull(), zone).alias("zone"))


def is_number(c: Column) -> Column:
    return F.coalesce(c.rlike(NUMBER_PATTERN), F.lit(False))
