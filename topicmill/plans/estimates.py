"""Fast approximate statistics that use sketches and histograms to avoid shuffling a row per term."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode_outer,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    posexplode_outer,
    size,
    spark_partition_id,
    try_divide,
    when,
    year,
)

from topicmill.operators.terms import with_terms
from topicmill.plans import inputs
from topicmill.session import default_options
from topicmill.sources.scratch import materialize

# 2 ** 14 HyperLogLog registers have a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14
# By default, a task with more than 128 groups falls back to sort-based aggregation of its input.
_SKETCH_AGG_CONF = {"spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048"}

# Minimum share of all occurrences for a term to be a heavy hitter. A sketch tracking 40,000 terms
# overcounts by less than 0.00006 of all occurrences.
HEAVY_HITTER_SHARE = 0.0005
TRACKED_TERMS = 40_000
# Pre-aggregate the per-task sketches into this many groups to bound the size of the final merge.
SKETCH_MERGE_GROUPS = 512

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def _build_term_sketches(documents: DataFrame, group_col: str) -> DataFrame:
    """Return ``n_docs``, ``n_terms`` and a HyperLogLog ``sketch`` of the terms for each group."""
    occurrences = with_terms(documents).select(
        group_col, posexplode_outer("terms").alias("position", "term")
    )
    return occurrences.groupBy(group_col).agg(
        count_if(coalesce("position", lit(0)) == 0).alias("n_docs"),
        count("term").alias("n_terms"),
        hll_sketch_agg("term", DISTINCT_SKETCH_BITS).alias("sketch"),
    )


def _sum_or_zero(col_name: str) -> Column:
    return coalesce(F.sum(col_name), lit(0)).alias(col_name)


def approx_distinct_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct term count per journal and overall (null ``journal``)."""
    articles = inputs.read_articles(spark, data_dir)
    with default_options(spark, _SKETCH_AGG_CONF):
        journal_sketches = materialize(
            _build_term_sketches(articles, "journal"), "sketches"
        )
    total = journal_sketches.agg(
        _sum_or_zero("n_docs"),
        _sum_or_zero("n_terms"),
        hll_union_agg("sketch").alias("sketch"),
    )
    return journal_sketches.unionByName(total, allowMissingColumns=True).select(
        "journal",
        "n_docs",
        "n_terms",
        hll_sketch_estimate("sketch").alias("distinct_terms"),
    )


def approx_vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the yearly and cumulative distinct term counts of the abstracts."""
    abstracts = inputs.read_abstracts(spark, data_dir, "published")
    dated_abstracts = abstracts.select(
        year("published").alias("pub_year"), "text"
    ).dropna()
    # An unpartitioned window is safe here: there is only one sketch per calendar year.
    cumulative_window = Window.orderBy("pub_year")
    return _build_term_sketches(dated_abstracts, "pub_year").select(
        "pub_year",
        F.sum("n_docs").over(cumulative_window).alias("docs_so_far"),
        hll_sketch_estimate("sketch").alias("year_terms"),
        hll_sketch_estimate(hll_union_agg("sketch").over(cumulative_window)).alias(
            "terms_so_far"
        ),
    )


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the terms that make up at least 0.05% of article tokens, with estimated counts."""
    articles = with_terms(inputs.read_articles(spark, data_dir))
    top_k = 2 * int(1 / HEAVY_HITTER_SHARE)
    occurrences = articles.select(explode_outer("terms").alias("term")).dropna()
    combine_expr = f"approx_top_k_combine(sketch, {TRACKED_TERMS})"
    top_terms = (
        occurrences.withColumn("merger", spark_partition_id() % SKETCH_MERGE_GROUPS)
        .groupBy("merger")
        .agg(
            expr(f"approx_top_k_accumulate(term, {TRACKED_TERMS})").alias("sketch"),
            count("*").alias("total"),
        )
        # Without a grouping key, empty partitions emit empty sketches, which Spark cannot serialize.
        .groupBy(col("merger") >= 0)
        .agg(
            expr(f"approx_top_k_estimate({combine_expr}, {top_k}) AS top"),
            _sum_or_zero("total"),
        )
    )
    estimates = top_terms.select(inline("top").alias("term", "estimated_tf"), "total")
    return estimates.where(col("estimated_tf") >= HEAVY_HITTER_SHARE * col("total"))


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quantiles and the maximum of article length in terms, per journal and overall.

    The overall row has a null ``journal`` and is present even if the input is empty.
    """
    articles = with_terms(inputs.read_articles(spark, data_dir))
    lengths = articles.groupBy(
        "journal", size("terms").cast("bigint").alias("length")
    ).count()
    # Roll up counts per length so no single task processes every document in a journal or corpus.
    grouped = lengths.groupingSets(
        [["journal", "length"], ["length"]], "journal", "length"
    )
    placeholder_row = spark.sql("SELECT NULL, NULL, 0")
    histogram = grouped.agg(F.sum("count").alias("n")).union(placeholder_row)
    window = Window.partitionBy("journal")
    cumulative_share = try_divide(
        F.sum("n").over(window.orderBy("length")), F.sum("n").over(window)
    )
    quantile_cols = [
        F.min(when(col("share") >= quantile, col("length"))).alias(name)
        for name, quantile in QUANTILES.items()
    ]
    by_journal = histogram.withColumn("share", cumulative_share).groupBy("journal")
    return by_journal.agg(
        F.sum("n").alias("n_docs"), *quantile_cols, F.max("length").alias("max_length")
    )
