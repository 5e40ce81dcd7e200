"""A Bloom filter over a table's keys, built and probed in Spark SQL.

The filter is blocked: each block is one row holding a bitmap, and all bits of a key fall in the
same block. A probe is thus a broadcast join on the block index, so rejected rows are never shuffled.
"""

from __future__ import annotations

import math
import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitmap_construct_agg,
    broadcast,
    conv,
    explode,
    getbit,
    lit,
    pmod,
    shiftright,
    substring,
    xxhash64,
)

from topicmill.sources.scratch import materialize

# The bitmap size used by Spark's bitmap aggregate functions.
_BLOCK_BITS = 1 << 15
# Caps the broadcast size at 64 MB.
MAX_BLOCKS = 1 << 14
# These give a 3% false positive rate, which rises to about 50% for a filter at capacity.
_BITS_PER_KEY, _PROBES = 8, 3
CAPACITY = MAX_BLOCKS * _BLOCK_BITS // 2


def _block_index(keys: list[Column], n_blocks: int) -> Column:
    return pmod(xxhash64(*keys), lit(n_blocks))


def _bit_positions(keys: list[Column]) -> list[Column]:
    return [
        pmod(xxhash64(*keys, lit(seed)), lit(_BLOCK_BITS)) for seed in range(_PROBES)
    ]


def _is_bit_set(bitmap: Column, bit: Column) -> Column:
    byte = substring(bitmap, shiftright(bit, 3).cast("int") + 1, 1)
    return getbit(conv(F.hex(byte), 16, 10).cast("int"), (bit % 8).cast("int")) == 1


def split_by_bloom_filter(
    df: DataFrame, table: DataFrame, on: list[str], n_keys: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match a distinct key of ``table`` and rows that cannot.

    Both outputs keep the input columns, and neither is shuffled. Join keys are cast to the types
    in ``table`` before hashing.
    """
    n_blocks = min(max(math.ceil(n_keys * _BITS_PER_KEY / _BLOCK_BITS), 1), MAX_BLOCKS)
    build_keys = [table[name] for name in on]
    hashed_keys = table.select(
        _block_index(build_keys, n_blocks), array(*_bit_positions(build_keys))
    ).toDF("block", "bits")
    # Repartition first: blocks fill evenly, and a task's keys are smaller than a bitmap per block.
    bits = hashed_keys.repartition("block").select(
        "block", explode("bits").alias("bit")
    )
    blocks = bits.groupBy("block").agg(bitmap_construct_agg("bit").alias("bitmap"))
    bloom_filter = broadcast(materialize(blocks, "sieve"))

    probe_keys = [df[name].cast(table.schema[name].dataType) for name in on]
    probes = [
        _is_bit_set(bloom_filter["bitmap"], bit) for bit in _bit_positions(probe_keys)
    ]
    might_contain = reduce(
        operator.and_,
        probes,
        bloom_filter["block"] == _block_index(probe_keys, n_blocks),
    )
    return df.join(bloom_filter, might_contain, "left_semi"), df.join(
        bloom_filter, might_contain, "left_anti"
    )
