"""Column builders for access-log lines.

A line is valid when all of it matches ten space-separated fields::

    address identity user [dd/MMM/yyyy:HH:mm:ss +hhmm] "request" status bytes seconds "referrer" "agent"

Address, identity and user are runs of characters other than space, tab, CR,
LF, VT and FF.  The request is quoted and non-empty, the status has three
digits, bytes is a decimal integer that fits 32 signed bits, seconds is a
decimal number.  Nothing may follow the agent, and no CR or LF may appear
anywhere.  Identity and user are read but not kept.

The whole line is matched once by ``regexp_replace`` into the captured groups
joined by line feeds (no field can hold one), then split; a match always
changes the line, so the same pass tells whether the line is valid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TOKEN = r"([^ \t\n\x0B\f\r]+)"
_MONTHS = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"
_QUOTED_ANY = r'"([^"\r\n]*)"'

LOG_LINE_PATTERN = (
    r"\A" + _TOKEN + " " + _TOKEN + " " + _TOKEN + " "
    + r"\[(\d{2}/(?:" + _MONTHS + r")/\d{4}:\d{2}:\d{2}:\d{2}) ([+-]\d{4})\] "
    + r'"([^"\r\n]+)" '
    + r"(\d{3}) "
    + r"(-?\d+) "
    + r"([+-]?(?:\d+(?:\.\d*)?|\.\d+)) "
    + _QUOTED_ANY + " " + _QUOTED_ANY + r"\z"
)

LOG_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"

_GROUPS = ["ip_address", "identity", "user", "time", "zone", "request_line",
           "status", "bytes", "seconds", "referrer", "user_agent"]

PARSED_FIELDS = ["ip_address", "ts", "request_line", "status_code", "bytes_sent",
                 "request_time", "referrer", "user_agent"]


def with_log_fields(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Add the parsed fields and ``reason``, which is NULL for a valid line.

    Fields of an invalid line are NULL.  ``request_time`` is in milliseconds
    and ``referrer`` is NULL when written as ``-``.  The work is staged so
    the line is matched once: one ``regexp_replace`` both tests the whole
    line (a match always changes it) and captures the groups, and each later
    step reads the previous step's columns.
    """
    value = F.col(value_col)
    joined = F.regexp_replace(value, LOG_LINE_PATTERN,
                              "\n".join(f"${i + 1}" for i in range(len(_GROUPS))))
    # The match runs inside a generator: a later filter on the parsed fields
    # cannot be pushed below it, so the pattern is evaluated once per line.
    once = df.select("*", F.inline(F.array(F.struct(joined.alias("_j")))))
    matched = once.select(*df.columns, F.when(F.col("_j") != value, F.split("_j", "\n"))
                          .alias("_g"))

    def part(name: str) -> Column:
        return F.col("_g").getItem(_GROUPS.index(name))

    typed = matched.select(
        "*",
        F.try_to_timestamp(F.concat_ws(" ", part("time"), part("zone")),
                           F.lit(LOG_TIME_FORMAT)).alias("_ts"),
        part("bytes").try_cast("int").alias("_bytes"),
        part("seconds").try_cast("double").alias("_secs"))
    reason = (
        F.when(value.isNull(), F.lit("null value"))
        .when(value == "", F.lit("empty line"))
        .when(value.contains("\n") | value.contains("\r"), F.lit("line break inside the line"))
        .when(F.col("_g").isNull(), F.lit("line does not match the access-log format"))
        .when(F.col("_ts").isNull(), F.lit("invalid time or calendar date"))
        .when(F.col("_bytes").isNull(), F.lit("bytes not a 32-bit integer"))
        .when(F.col("_secs").isNull(), F.lit("latency not a number")))
    checked = typed.select("*", reason.alias("reason"))
    ok = F.col("reason").isNull()
    return checked.select(
        *df.columns,
        F.when(ok, part("ip_address")).alias("ip_address"),
        F.when(ok, F.col("_ts")).alias("ts"),
        F.when(ok, part("request_line")).alias("request_line"),
        F.when(ok, part("status").cast("int")).alias("status_code"),
        F.when(ok, F.col("_bytes")).alias("bytes_sent"),
        F.when(ok, F.col("_secs") * 1000.0).alias("request_time"),
        F.when(ok, F.nullif(part("referrer"), F.lit("-"))).alias("referrer"),
        F.when(ok, part("user_agent")).alias("user_agent"),
        "reason")
