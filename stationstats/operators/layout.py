"""Physical layouts: co-located station rows and totally ordered reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def cluster_sorted(
    df: DataFrame,
    by: Sequence[str] = ("station_id",),
    order: Sequence[str] = ("year",),
    partitions: int | None = None,
    whole_keys: bool = True,
) -> DataFrame:
    """Put all rows of a key together, contiguous and ascending by ``order``.

    This is the secondary sort of the series job as a layout: a hash exchange
    on ``by`` and a sort inside each partition, with no further shuffle. With
    ``partitions=None`` the shuffle partition setting applies and adaptive
    execution may merge small partitions, which keeps every key whole.
    Rows are not changed.

    With ``whole_keys=True`` (the default) each key lies in exactly one
    partition, so a key holding a large share of all rows makes one partition
    that large. ``whole_keys=False`` range-partitions on ``by`` and ``order``
    instead: every partition is sorted, partitions follow each other in key
    order, and a busy key may continue into the next partition, which keeps
    partition sizes even down to the rows of one key and ``order`` value.
    """
    if whole_keys:
        exchanged = df.repartition(partitions, *by) if partitions else df.repartition(*by)
    else:
        keys = [*by, *order]
        exchanged = df.repartitionByRange(partitions, *keys) if partitions else df.repartitionByRange(*keys)
    return exchanged.sortWithinPartitions(*by, *order)


def order_report(df: DataFrame, key: str = "station_id", partitions: int | None = 1) -> DataFrame:
    """Range-partition by ``key`` and sort each partition.

    Each partition holds a contiguous key range, sorted, and ranges ascend with
    the partition number; with one partition the whole report is in order.
    With ``partitions=None`` the shuffle partition setting applies and adaptive
    execution merges small neighbouring ranges.
    Keys compare as bytes. Use it on aggregated reports, one row per station.
    """
    ranges = df.repartitionByRange(partitions, key) if partitions else df.repartitionByRange(key)
    return ranges.sortWithinPartitions(key)
