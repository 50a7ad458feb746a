"""1-based positions within a group that stay parallel when one group holds most of the rows.

A plain ``row_number()`` over ``partitionBy(group)`` sorts a whole group in one task, and a bulk
batch may hold a third of all rows. Here rows are cut into chunks, each chunk is numbered locally,
and chunk offsets come from a prefix sum over the small table of chunk sizes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pixledger.session import materialize

_CHUNK = "_ord_chunk"
_LOCAL = "_ord_local"
_FIRST = "_ord_first"
_OFFSET = "_ord_offset"


def number_within(
    df: DataFrame,
    group: list[str],
    order: str,
    out: str,
    chunk: Column | None = None,
    drop_copies: bool = False,
) -> DataFrame:
    """Add ``out``: the position of each row in its group by ascending ``order``, from 1.

    ``chunk`` must be deterministic and non-decreasing in ``order`` within a group (for example
    ``line_no div 10^6``, or a prefix of a uniformly distributed hash). Without it, rows are
    range-partitioned on ``group + order`` and the partition index serves as the chunk. Range
    bounds are sampled anew on every execution, so those chunk ids are written once before the
    local numbers and the chunk sizes are computed from them.
    With ``drop_copies`` rows that tie on ``order`` are kept once and numbered once.
    """
    if chunk is None:
        parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        chunked = materialize(df.repartitionByRange(parts, *group, order).withColumn(_CHUNK, F.spark_partition_id()))
    else:
        chunked = df.withColumn(_CHUNK, chunk)
    w = Window.partitionBy(*group, _CHUNK).orderBy(order)
    if drop_copies:
        local = (
            chunked.withColumn(_FIRST, F.row_number().over(w) == F.rank().over(w))
            .withColumn(_LOCAL, F.dense_rank().over(w))
            .filter(F.col(_FIRST))
            .drop(_FIRST)
        )
    else:
        local = chunked.withColumn(_LOCAL, F.row_number().over(w))
    sizes = local.groupBy(*group, _CHUNK).agg(F.max(_LOCAL).alias("_ord_size"))
    before = Window.partitionBy(*group).orderBy(_CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*group, _CHUNK, F.coalesce(F.sum("_ord_size").over(before), F.lit(0)).alias(_OFFSET))
    return (
        local.join(offsets, [*group, _CHUNK])
        .withColumn(out, (F.col(_OFFSET) + F.col(_LOCAL)).cast("bigint"))
        .drop(_CHUNK, _LOCAL, _OFFSET)
    )
