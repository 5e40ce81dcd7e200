"""Document-level term co-occurrence counts: the term-document matrix times its transpose.

The product is partitioned into a grid. Each task handles one stripe of terms for one shard of
documents and counts into a fixed-size dense array, so per-document pairs are never exploded to rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    explode,
    lit,
    pmod,
    size,
    transform,
)

from topicmill.operators.arrow import flatten_lists, list_lengths
from topicmill.operators.corpus import Corpus

CELLS_PER_TASK = 1 << 24
PAIRS_PER_TASK = 1 << 30
# Below this many pairs, a task is not worth its startup overhead, even if a core is idle.
_MIN_PAIRS_PER_TASK = 1 << 20
_MIN_STRIPES = 8
_PAIRS_PER_BATCH = 1 << 15
_ROWS_PER_BATCH = 1 << 20


def choose_partition_grid(
    n_terms: int, n_pairs: float, n_cores: int
) -> tuple[int, int]:
    """Return stripe and shard counts that bound the size of each task and use every core."""
    n_stripes = max(_MIN_STRIPES, math.ceil(n_terms * n_terms / CELLS_PER_TASK))
    n_tasks = max(n_pairs / PAIRS_PER_TASK, min(n_cores, n_pairs / _MIN_PAIRS_PER_TASK))
    return n_stripes, math.ceil(n_tasks / n_stripes)


def count_term_pairs(corpus: Corpus, min_count: int) -> DataFrame:
    """Return ``term_id, partner_id, n_both`` once per pair in at least ``min_count`` documents."""
    n_terms = max(corpus.vocabulary.size, 1)
    length = size("term_ids").cast("double")
    n_pairs = corpus.vectors.agg(F.sum(length * (length - 1) / 2)).first()[0] or 1
    n_cores = corpus.vectors.sparkSession.sparkContext.defaultParallelism
    n_stripes, n_shards = choose_partition_grid(n_terms, n_pairs, n_cores)
    # With a single shard each task's counts are final, so rare pairs can be filtered in the task.
    task_min_count = min_count if n_shards == 1 else 1

    def count_stripe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair_counts = np.zeros(math.ceil(n_terms / n_stripes) * n_terms, np.int64)
        stripe = 0
        for batch in batches:
            stripe = batch["stripe"][0].as_py()
            for stripe_rows, partner_ids in _iter_stripe_pairs(
                batch["term_ids"], stripe, n_stripes
            ):
                np.add.at(pair_counts, stripe_rows * n_terms + partner_ids, 1)
        frequent_idx = np.flatnonzero(pair_counts >= task_min_count)
        for chunk in np.array_split(
            frequent_idx, len(frequent_idx) // _ROWS_PER_BATCH + 1
        ):
            stripe_rows, partner_ids = np.divmod(chunk, n_terms)
            columns = [
                (stripe_rows * n_stripes + stripe).astype(np.int32),
                partner_ids.astype(np.int32),
            ]
            yield pa.record_batch(
                [*columns, pair_counts[chunk]], ["term_id", "partner_id", "n_both"]
            )

    stripes = array_distinct(transform("term_ids", lambda term_id: term_id % n_stripes))
    shard = pmod(F.hash(*corpus.keys), lit(n_shards))
    counts = (
        corpus.vectors.select(
            *corpus.keys, "term_ids", explode(stripes).alias("stripe")
        )
        .repartitionById(n_stripes * n_shards, shard * n_stripes + col("stripe"))
        .select("stripe", "term_ids")
        .mapInArrow(count_stripe, "term_id INT, partner_id INT, n_both BIGINT")
    )
    if n_shards == 1:
        return counts
    totals = counts.groupBy("term_id", "partner_id").agg(
        F.sum("n_both").alias("n_both")
    )
    return totals.where(col("n_both") >= min_count)


def _iter_stripe_pairs(
    term_ids: pa.Array, stripe: int, n_stripes: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches pairing each term's row in the stripe with every later term in its document."""
    terms = flatten_lists(term_ids).astype(np.intp)
    lengths = list_lengths(term_ids)
    stripe_positions = np.flatnonzero(terms % n_stripes == stripe)
    # Process the count matrix in row order for CPU cache locality.
    stripe_positions = stripe_positions[np.argsort(terms[stripe_positions])]
    n_partners = (
        np.repeat(np.cumsum(lengths), lengths)[stripe_positions] - stripe_positions - 1
    )
    boundaries = np.flatnonzero(np.diff(np.cumsum(n_partners) // _PAIRS_PER_BATCH)) + 1
    for positions, sizes in zip(
        np.split(stripe_positions, boundaries), np.split(n_partners, boundaries)
    ):
        partner_idx = np.arange(sizes.sum()) + np.repeat(
            positions + 1 - (np.cumsum(sizes) - sizes), sizes
        )
        yield np.repeat(terms[positions] // n_stripes, sizes), terms[partner_idx]
