"""Ranks, dense ids and running totals that never sort a whole table or group in one task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    spark_partition_id,
)

from topicmill.operators.bounded import create_local_df
from topicmill.sources.scratch import materialize

Order = Sequence[Column | str]

_SALTS = 256
# monotonically_increasing_id() keeps a row's position within its partition in the low 33 bits.
_POSITION_MASK = (1 << 33) - 1


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based ``rank``.

    For a small ``n``, Spark limits each group before the shuffle. At or above the threshold for
    that optimization, groups are salted and limited per bucket first.
    """
    if n >= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        salt = pmod(F.hash(*df.columns), lit(_SALTS))
        df = _rank_and_limit(df, [*group_cols, salt], order_by, n).drop("rank")
    return _rank_and_limit(df, group_cols, order_by, n)


def _rank_and_limit(
    df: DataFrame, group_cols: Order, order_by: Order, n: int
) -> DataFrame:
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("rank", rank).where(col("rank") <= n)


def assign_dense_ids(df: DataFrame, order_by: Order, id_col: str) -> DataFrame:
    """Assign consecutive ids from 0. The ids are deterministic if ``order_by`` has no ties."""
    partitioned = _range_partition(df, order_by)
    with_offsets = _with_offsets(partitioned, lit(1), "_rows")
    return with_offsets.select(
        (col("_rows_before") + col("_position")).alias(id_col), *df.columns
    )


def assign_ids_and_coverage(
    df: DataFrame, order_by: Order, id_col: str, weight: str
) -> DataFrame:
    """Assign ids like ``assign_dense_ids`` and add ``coverage``, the cumulative ``weight`` share."""
    partitioned = _range_partition(df, order_by)
    with_offsets = _with_offsets(
        _with_offsets(partitioned, lit(1), "_rows"), col(weight), "_weight"
    )
    window = Window.partitionBy("_range").orderBy("_position")
    running_total = col("_weight_before") + F.sum(weight).over(window)
    return with_offsets.select(
        (col("_rows_before") + col("_position")).alias(id_col),
        *df.columns,
        (running_total / col("_weight_total")).alias("coverage"),
    )


def assign_offsets(
    df: DataFrame, order_by: Order, offset_col: str, weight: str
) -> DataFrame:
    """Add each row's start offset: the exclusive prefix sum of ``weight``."""
    with_offsets = _with_offsets(_range_partition(df, order_by), col(weight), "_weight")
    running_total = F.sum(weight).over(
        Window.partitionBy("_range").orderBy("_position")
    )
    offset = col("_weight_before") + running_total - col(weight)
    return with_offsets.select(*df.columns, offset.alias(offset_col))


def _range_partition(df: DataFrame, order_by: Order) -> DataFrame:
    """Range-partition and sort rows. Materialize them, as the boundaries are randomly sampled."""
    partitioned = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    position = monotonically_increasing_id().bitwiseAND(_POSITION_MASK)
    indexed = partitioned.withColumns(
        {"_range": spark_partition_id(), "_position": position}
    )
    return materialize(indexed, "ranges")


def _with_offsets(partitioned: DataFrame, value: Column, prefix: str) -> DataFrame:
    """Add the sum of ``value`` over all preceding ranges, and its grand total.

    There is one range per shuffle partition, which bounds what is collected and broadcast.
    """
    range_sums = sorted(partitioned.groupBy("_range").agg(F.sum(value)).collect())
    *start_offsets, total = accumulate(
        (subtotal for _, subtotal in range_sums), initial=0
    )
    offset_rows = [
        {"_range": range_id, f"{prefix}_before": offset, f"{prefix}_total": total}
        for (range_id, _), offset in zip(range_sums, start_offsets)
    ]
    schema = f"_range INT, {prefix}_before BIGINT, {prefix}_total BIGINT"
    return partitioned.join(
        broadcast(create_local_df(partitioned.sparkSession, offset_rows, schema)),
        "_range",
    )
