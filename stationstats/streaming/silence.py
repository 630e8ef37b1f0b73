"""Alerts for stations that fall silent.

The clock of the stream is the latest arrival time seen so far. Each station
keeps one small state, its last sign of life, with a timer that goes off once the
clock is too far past it. So the alert comes while the station is silent, even if
it never reports again. State and timers are part of the checkpoint.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from stationstats.functions.fields import trim_text
from stationstats.streaming.jobs import start_batches
from stationstats.streaming.sources import stream_deliveries
from stationstats.streaming.upsert import UpsertLog

_SECOND = 1_000_000
_DAY = 86_400 * _SECOND
_EPOCH = "TIMESTAMP_NTZ'1970-01-01'"
_ALERT_KEY = ("station_id", "last_seen")
_ALERTS = "station_id string, last_seen timestamp_ntz, last_obs_date date"


def _combined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first and last arrival of each station in each stretch of time, which no silence can fit into."""
    for batch in batches:
        groups = pa.Table.from_batches([batch]).group_by(["station_id", "stretch"])
        found = groups.aggregate([("arrived", "min"), ("arrived", "max"), ("obs_day", "max")])
        found = found.select(["station_id", "arrived_min", "arrived_max", "obs_day_max"]).rename_columns(["station_id", "first", "last", "obs_day"])
        yield from found.to_batches()


def silences(signs: DataFrame, after_days: int = 30, late_days: int = 1) -> DataFrame:
    """A row for each time a station falls silent, from a stream with ``station_id, obs_date, received_at``.

    A station is silent once the clock is more than ``after_days`` past its last
    row, to the millisecond; every row with a station id is a sign of life, and
    repeated rows change nothing. Rows may arrive up to ``late_days`` out of
    order between micro-batches. Output: ``station_id, last_seen`` (microseconds)
    and ``last_obs_day``, the latest observed day until then.
    """
    limit, late = after_days * _DAY, late_days * _DAY
    arrived = F.expr(f"timestampdiff(MICROSECOND, {_EPOCH}, received_at)")
    rows = signs.select(trim_text("station_id").alias("station_id"), arrived.alias("arrived"), F.unix_date("obs_date").cast("bigint").alias("obs_day"))
    # Rows without station id stay until here, because they move the clock too.
    few = rows.withColumn("stretch", F.expr(f"arrived div {limit}")).mapInArrow(
        _combined, "station_id string, first bigint, last bigint, obs_day bigint"
    )
    timed = few.withColumn("clock", F.timestamp_micros("last")).withWatermark("clock", f"{late_days} days")

    def follow(key: tuple[Any, ...], frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if key[0] is None:
            return
        seen, day, alerted = state.get if state.exists else (None, None, False)
        if state.hasTimedOut:
            state.update((seen, day, True))
            yield pd.DataFrame({"station_id": [key[0]], "last_seen": [seen], "last_obs_day": [day]})
            return
        found = []
        for row in pd.concat(list(frames)).sort_values("first").itertuples():
            if seen is not None and row.first - seen > limit and not alerted:
                found.append((key[0], seen, day))
            if seen is None or row.last > seen:
                seen, alerted = row.last, False
            day = row.obs_day if day is None else max(day, row.obs_day)
        state.update((int(seen), int(day), bool(alerted)))
        if not alerted:
            state.setTimeoutTimestamp((seen + limit - late) // 1000)
        if found:
            yield pd.DataFrame(found, columns=["station_id", "last_seen", "last_obs_day"])

    return timed.groupBy("station_id").applyInPandasWithState(
        follow, "station_id string, last_seen bigint, last_obs_day bigint",
        "seen bigint, day bigint, alerted boolean", "append", GroupStateTimeout.EventTimeTimeout,
    )


def silence_alerts_stream(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    after_days: int = 30,
    available_now: bool = True,
    processing_time: str = "1 minute",
    max_files_per_trigger: int | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Raise one alert in ``sink`` each time a station of the typed feed falls silent.

    Read the alerts with :func:`current_silence_alerts`. A batch that is
    replayed after a stop writes the same alerts again in the same place.
    """
    found = silences(stream_deliveries(spark, source, max_files_per_trigger), after_days)
    alerts = found.select(
        "station_id", F.expr(f"timestampadd(MICROSECOND, last_seen, {_EPOCH})").alias("last_seen"),
        F.date_from_unix_date(F.col("last_obs_day").cast("int")).alias("last_obs_date"),
    )
    log = UpsertLog(sink, _ALERT_KEY)
    return start_batches(alerts, log.write_batch, checkpoint, available_now, processing_time, "append", state_partitions)


def current_silence_alerts(spark: SparkSession, sink: str) -> DataFrame:
    """``station_id, last_seen, last_obs_date`` of every silence so far, ended or not."""
    return UpsertLog(sink, _ALERT_KEY).current(spark, _ALERTS)
