"""Local wall-clock rendering of instants in an explicit zone.

Jobs take the zone as a parameter (default Asia/Shanghai) instead of relying on
the session or JVM zone.  The instant's microseconds are counted from 1970 in
UTC and then shown in the requested zone, so hours that a session zone repeats
or skips change nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

DEFAULT_ZONE = "Asia/Shanghai"


def local_time(spark: SparkSession, ts: Column, zone: str = DEFAULT_ZONE) -> Column:
    """``ts`` (an instant) as a zone-less wall-clock timestamp in ``zone``."""
    since_1970 = F.make_dt_interval(secs=(F.unix_micros(ts) / F.lit(1_000_000).cast("decimal(10,0)")).cast("decimal(18,6)"))
    utc = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + since_1970
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)


def local_text(spark: SparkSession, ts: Column, pattern: str, zone: str = DEFAULT_ZONE) -> Column:
    """``ts`` formatted with ``pattern`` as seen in ``zone``."""
    return F.date_format(local_time(spark, ts, zone), pattern)


def minute_text(spark: SparkSession, ts: Column, zone: str = DEFAULT_ZONE) -> Column:
    """yyyyMMddHHmm of ``ts`` in ``zone``."""
    return local_text(spark, ts, "yyyyMMddHHmm", zone)
