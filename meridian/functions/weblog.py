"""Column expressions for access-log fields: times, buckets, keys and labels.

Time arithmetic is done on epoch microseconds, so results do not depend on
the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meridian.functions.exact import DECIMAL_PATTERN
from meridian.functions.text import strip_space

# Request times as logged, e.g. 2016-12-06T08:58:30.000+0000, and with the offset written +00:00 or Z.
ISO_TIME_PATTERNS = ("yyyy-MM-dd'T'HH:mm:ss.SSSZ", "yyyy-MM-dd'T'HH:mm:ss.SSSXXX")
# Fixed-point scale used to sum execution times exactly: nanoseconds.
EXEC_TIME_SCALE = 1_000_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_time(text: Column | str) -> Column:
    """ISO 8601 time with milliseconds and offset as a UTC timestamp; null if unparsable."""
    return F.coalesce(*[F.try_to_timestamp(_col(text), F.lit(p)) for p in ISO_TIME_PATTERNS])


def parse_decimal(text: Column | str) -> Column:
    """A decimal number after trimming white space, as a double; null if not a number."""
    t = strip_space(_col(text))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def tumble(ts: Column | str, seconds: int = 10) -> Column:
    """Start of the epoch-aligned tumbling event-time window ``[t, t + seconds)``.

    Uses Spark's ``window``, so the same expression serves batch and streaming
    aggregations; rows with a null time fall in no window.
    """
    return F.window(_col(ts), f"{seconds} seconds").start


def time_bucket(ts: Column | str, seconds: int = 10) -> Column:
    """Time cut down to a multiple of ``seconds`` since the epoch; null stays null."""
    micros = F.unix_micros(_col(ts))
    step = seconds * 1_000_000
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def prefix_bucket(text: Column | str, length: int = 18) -> Column:
    """First ``length`` characters of the time text; for ISO times, up to the tens of seconds."""
    return F.substring(_col(text), 1, length)


def index_key(bucket: Column | str, url: Column | str) -> Column:
    """Text key ``bucket-url`` of the raw inverted index."""
    return F.concat(_col(bucket), F.lit("-"), _col(url))


def fixed_point(value: Column | str, scale: int = EXEC_TIME_SCALE) -> Column:
    """A double rounded to whole ``1 / scale`` units and kept as a double.

    Sums of such values do not depend on their order up to 2**53 units; larger
    numbers, infinities and NaN are summed as doubles are.
    """
    return F.round(_col(value) * F.lit(float(scale)))


def mean_from_fixed_point(total: Column, count: Column, scale: int = EXEC_TIME_SCALE) -> Column:
    """Mean from a fixed-point sum and a count; null when the count is zero."""
    return F.when(count > 0, total.cast("double") / F.lit(float(scale)) / count)


def stats_label(count: Column, low: Column, high: Column, mean: Column) -> Column:
    """Text ``count: N, min: X, max: Y, avg: Z``; null when there are no values."""
    return F.concat(
        F.lit("count: "), count.cast("string"),
        F.lit(", min: "), low, F.lit(", max: "), high, F.lit(", avg: "), mean,
    )
