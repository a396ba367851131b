"""Rendering of trading signals as report text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def zoned_time_text(ts: Column, zone: Column) -> Column:
    """ISO-8601 text of instant ``ts`` in ``zone`` (a region, an offset or ``Z``).

    ``yyyy-MM-ddTHH:mm``, then ``:ss`` only when seconds or fraction are not
    zero, then the fraction in 3 or 6 digits when not zero, then the offset
    (``Z`` for zero), then ``[Region]`` for a region zone.
    """
    is_offset = zone.rlike(r"^(Z|[+-]\d{2}:\d{2})$")
    zone_id = F.when(zone == "Z", F.lit("UTC")).otherwise(zone)
    local = F.from_utc_timestamp(ts, zone_id)
    offset_secs = F.floor((F.unix_micros(local) - F.unix_micros(ts)) / 1_000_000).cast("long")
    abs_secs = F.abs(offset_secs)
    offset = F.when(offset_secs == 0, F.lit("Z")).otherwise(F.concat(
        F.when(offset_secs < 0, F.lit("-")).otherwise(F.lit("+")),
        F.lpad(F.floor(abs_secs / 3600).cast("string"), 2, "0"), F.lit(":"),
        F.lpad(F.floor(F.pmod(abs_secs, F.lit(3600)) / 60).cast("string"), 2, "0")))
    micros = F.pmod(F.unix_micros(local), F.lit(1_000_000))
    seconds = F.second(local)
    fraction = (F.when(micros == 0, F.lit(""))
                .when(F.pmod(micros, F.lit(1000)) == 0,
                      F.concat(F.lit("."), F.lpad((micros / 1000).cast("long").cast("string"), 3, "0")))
                .otherwise(F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))))
    secs_part = F.when((seconds == 0) & (micros == 0), F.lit("")).otherwise(
        F.concat(F.lit(":"), F.date_format(local, "ss"), fraction))
    region = F.when(is_offset, F.lit("")).otherwise(F.concat(F.lit("["), zone, F.lit("]")))
    return F.concat(F.date_format(local, "yyyy-MM-dd'T'HH:mm"), secs_part, offset, region)


def signal_report(time: Column, zone: Column, subject: Column, position: Column) -> Column:
    """Five-line report: opening line, time, subject and position, closing brace."""
    return F.concat_ws(
        "\n", F.lit("Trading signal{"),
        F.concat(F.lit("  Time: "), zoned_time_text(time, zone)),
        F.concat(F.lit("  Subject matter: "), subject),
        F.concat(F.lit("  Position: "), position),
        F.lit("}"))
