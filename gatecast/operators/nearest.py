"""Nearest-timestamp (as-of) join between events and readings at the same location."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_max,
    array_min,
    array_position,
    col,
    explode,
    explode_outer,
    get,
    lit,
    make_dt_interval,
    struct,
    to_date,
    transform,
    when,
)

from gatecast.operators.lookups import join_lookup

# Broadcast the event hours for up to this many events to avoid shuffling the time series.
MAX_BROADCAST_EVENTS = 100_000


def in_same_hour(a: Column, b: Column) -> Column:
    """Return whether two timestamps have the same date and hour."""
    return (to_date(a) == to_date(b)) & (F.hour(a) == F.hour(b))


def proximity_sort_key(event_time: Column, reading_time: Column) -> Column:
    """Build a sort key that orders readings by time difference from an event.

    Readings in the event's clock hour count as exact matches, even if one outside that hour is
    closer. Ties are broken by the earliest reading time.
    """
    zero_if_same_hour = when(in_same_hour(event_time, reading_time), make_dt_interval())
    gap = zero_if_same_hour.otherwise(F.abs(reading_time - event_time))
    return struct(gap.alias("gap"), reading_time.alias("time"))


def with_nearest_reading(
    events: DataFrame,
    series: DataFrame,
    location_key: Sequence[str],
    version_columns: Sequence[str],
    event_time: str,
    reading_time: str,
    search_radius: timedelta,
) -> DataFrame:
    """Add a ``reading`` struct with each event's nearest reading and its version, or null.

    Each ``series`` row has a location, a version and a ``readings`` array. Duplicate readings for a
    location and time resolve to the first one in the highest-version series. Candidates are the
    readings at the event's location on the one or two calendar days that overlap the event time
    plus or minus ``search_radius``.

    Only the readings on either side of the start of an event's hour can be the best match. The
    series are split by day, and days that no event needs are pruned. Each remaining day emits those
    two readings per event hour, or only the later one if it falls within that hour. Versions are
    resolved among these candidates only, with partial aggregation before the shuffle. Daily arrays
    are streamed through a hash join against the event hours, so they are never sorted. ``events``
    is evaluated more than once.
    """
    if not timedelta(0) <= search_radius <= timedelta(hours=12):
        raise ValueError("The reach must be from 0 through 12 hours.")
    event_ts = col(event_time)
    radius = make_dt_interval(secs=lit(int(search_radius.total_seconds())))
    hour = to_date(event_ts).cast("timestamp_ntz") + make_dt_interval(
        hours=F.hour(event_ts)
    )
    time_bucket = {
        "_hour": hour,
        "_from": to_date(event_ts - radius),
        "_to": to_date(event_ts + radius),
    }
    bucketed = events.withColumns(time_bucket)
    join_key = [*location_key, *time_bucket]
    event_hours = bucketed.select(*join_key).distinct()
    event_hours = event_hours.withColumn(
        "_day", explode(array_distinct(array("_from", "_to")))
    )
    event_hours = event_hours.hint(
        "broadcast" if events.count() <= MAX_BROADCAST_EVENTS else "shuffle_hash"
    )

    readings = col("readings")
    days = array_distinct(readings[reading_time].cast("array<date>"))
    day_readings = F.filter(readings, lambda r: to_date(r[reading_time]) == col("_day"))
    daily = (
        series.select(
            *location_key, *version_columns, readings, explode_outer(days).alias("_day")
        )
        .withColumn("readings", day_readings)
        .join(event_hours, [*location_key, "_day"])
    )

    candidate_columns = ["_before", "_since"]
    # The aggregation sorts its input, so extract the two candidate readings beforehand.
    candidates = (
        _with_adjacent_readings(daily, version_columns, reading_time)
        .select(*join_key, *candidate_columns)
        .groupBy(*join_key)
        .agg(array_compact(array(*map(F.max, candidate_columns))).alias("_sides"))
    )

    def with_sort_key(candidate: Column) -> Column:
        reading = candidate["reading"]
        for name in version_columns:
            reading = reading.withField(name, candidate[name])
        return struct(
            proximity_sort_key(event_ts, reading[reading_time]),
            reading.alias("reading"),
        )

    nearest = array_min(transform("_sides", with_sort_key))["reading"]
    return join_lookup(bucketed, candidates, join_key).select(
        *events.columns, nearest.alias("reading")
    )


def _with_adjacent_readings(
    daily: DataFrame, version_columns: Sequence[str], reading_time: str
) -> DataFrame:
    """Add ``_before`` and ``_since``, the day's candidate readings on either side of ``_hour``."""
    readings, hour = col("readings"), col("_hour")
    timestamps = readings[reading_time]

    def build_candidate(ts: Column) -> Column:
        """Wrap the day's first reading at ``ts`` in a struct that sorts the best match highest."""
        reading = get(readings, (array_position(timestamps, ts) - 1).cast("int"))
        closeness = (-F.abs(ts - hour)).alias("_closeness")
        return when(
            ts.isNotNull(),
            struct(closeness, *version_columns, reading.alias("reading")),
        )

    prev_ts = col("_before")
    next_ts = col("_since")
    # A reading within the hour takes precedence over all earlier readings, regardless of version.
    hour_is_empty = next_ts.isNull() | ~in_same_hour(hour, next_ts)
    last_before = array_max(F.filter(timestamps, lambda ts: ts < hour))
    return (
        daily.withColumn(
            "_since", array_min(F.filter(timestamps, lambda ts: ts >= hour))
        )
        .withColumn("_before", when(hour_is_empty, last_before))
        .withColumns(
            {"_before": build_candidate(prev_ts), "_since": build_candidate(next_ts)}
        )
    )
