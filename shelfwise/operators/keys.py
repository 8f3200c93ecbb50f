"""Dense surrogate keys 1..n in a stated order, computed in parallel."""

from __future__ import annotations

from itertools import accumulate

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.session import checkpoint_dir

_POSITION_BITS = 33


def _sort_columns(order_by: list[str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in order_by]


def assign_surrogate_keys(df: DataFrame, name: str, order_by: list[str]) -> DataFrame:
    """Add a column ``name`` numbering the rows 1..n ascending by ``order_by``
    (NULLs last); equal rows take their numbers in either order.

    The rows are range-partitioned on the order columns and sorted within
    each partition, so no single task sees all rows.  Each row's position in
    its partition comes from ``monotonically_increasing_id``; a partition's
    offset is the row count of the partitions before it.  The tagged rows are
    checkpointed first so that the sampled ranges, and therefore the
    positions, stay fixed between the counting job and the numbering; the
    input is persisted only while the ranges are sampled and checkpointed,
    so it is computed once.  The offsets, one for each partition, are a
    literal: a join would hide from Spark how small a numbered dimension is.
    """
    checkpoint_dir(df.sparkSession)
    sort_cols = _sort_columns(order_by)
    source = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        tagged = (
            source.repartitionByRange(*sort_cols)
            .sortWithinPartitions(*sort_cols)
            .withColumn("_part", F.spark_partition_id())
            .withColumn("_row", F.monotonically_increasing_id())
            .checkpoint(eager=True)
        )
    finally:
        source.unpersist()
    counts = tagged.groupBy("_part").count().collect()
    sizes = {row["_part"]: row["count"] for row in counts}
    offsets = [0, *accumulate(sizes.get(part, 0) for part in range(max(sizes, default=0)))]
    local_position = F.col("_row") - F.shiftleft(F.col("_part").cast("long"), _POSITION_BITS)
    return (
        tagged.withColumn(name, F.lit(offsets or [0])[F.col("_part")] + local_position + F.lit(1))
        .drop("_part", "_row")
    )
