"""Tests for physical plan properties that query results alone cannot verify."""

import math

import pytest

from tests.support import physical_plan, collect_sorted
from topicmill.operators import vectors as vector_operators
from topicmill.operators.cooccurrence import choose_partition_grid
from topicmill.operators.deliveries import delivered_documents
from topicmill.operators.terms import term_stats, with_terms
from topicmill.operators.vectors import count_vectors
from topicmill.plans import associations, classification, estimates, features, inputs
from topicmill.sources.scratch import cached

CLEANING_PATTERN = r"\G("


@pytest.mark.parametrize(
    "job",
    [
        features.term_stats,
        estimates.approx_frequent_terms,
        classification.naive_bayes_codes,
    ],
)
def test_text_is_cleaned_once_and_in_the_jvm(spark, tiny_dir, job):
    plan = physical_plan(job(spark, tiny_dir))
    assert plan.count(CLEANING_PATTERN) == 1
    assert not any(
        node in plan for node in ("Python", "InArrow", "Cartesian", "NestedLoop")
    )


def test_filters_do_not_duplicate_parsing_expressions(spark, tiny_dir):
    records_df = inputs.read_coded_texts(spark, tiny_dir).where("code IS NOT NULL")
    assert physical_plan(records_df).count("regexp_extract_all(") == 1
    assert physical_plan(inputs.read_articles(spark, tiny_dir)).count("split(") == 1
    documents_df = delivered_documents(inputs.read_deliveries(spark, tiny_dir))
    assert physical_plan(documents_df).count("regexp_extract_all(") == 1


def test_scan_uses_column_pruning_and_predicate_pushdown(spark, tiny_dir):
    plan = physical_plan(features.term_stats(spark, tiny_dir))
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan
    assert "PushedFilters: [IsNotNull(text)]" in plan


def test_term_stats_shuffle_once_and_count_vectors_do_not_shuffle(spark, tiny_dir):
    tokenized_df = with_terms(spark.read.parquet(f"{tiny_dir}/abstracts.parquet"))
    assert physical_plan(term_stats(tokenized_df)).count("hashpartitioning(") == 1
    vectors_df = count_vectors(
        tokenized_df, inputs.build_article_vocabulary(spark, tiny_dir)
    )
    assert "Exchange" not in physical_plan(vectors_df)


def test_large_file_is_cached_in_small_partitions_unless_size_is_configured(
    spark, tmp_path
):
    path = str(tmp_path / "wide")
    split_size_key = "spark.sql.files.maxPartitionBytes"
    texts_df = spark.range(70_000, numPartitions=1).selectExpr(
        "rpad(string(id), 1000, 'x') AS text"
    )
    texts_df.write.option("parquet.block.size", 4 << 20).parquet(
        path, compression="none"
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "1")

    def get_max_partition_rows():
        with cached(session.read.parquet(path)) as cached_df:
            sizes_df = (
                cached_df.selectExpr("spark_partition_id() AS part")
                .groupBy("part")
                .count()
            )
            return max(size for _, size in sizes_df.collect())

    assert (
        get_max_partition_rows() < 40_000
        and session.conf.get(split_size_key, None) is None
    )
    session.conf.set(split_size_key, "1g")
    assert get_max_partition_rows() == 70_000


def test_top_n_limit_is_applied_before_shuffle(spark, tiny_dir):
    assert "10, Partial" in physical_plan(
        associations.article_keywords(spark, tiny_dir)
    )


def test_sketches_are_merged_in_groups_before_final_aggregation(spark, tiny_dir):
    plan = physical_plan(estimates.approx_frequent_terms(spark, tiny_dir))
    assert plan.index("hashpartitioning(merger") < plan.index(
        "partial_approx_top_k_combine"
    )
    quantiles_df = estimates.approx_length_quantiles(spark, tiny_dir)
    assert "percentile" not in physical_plan(quantiles_df)


def test_pair_count_partition_grid_scales_with_cores():
    for cores in (8, 800, 8000):
        assert math.prod(choose_partition_grid(10_000, 8.5e9, cores)) == cores
    assert math.prod(choose_partition_grid(10_000, 1000, 8000)) == 8


def test_terms_are_deduplicated_per_document_before_vocabulary_join(spark, monkeypatch):
    join_inputs = []
    real_join = vector_operators.lookup_join
    monkeypatch.setattr(
        vector_operators,
        "lookup_join",
        lambda df, *args: join_inputs.append(df) or real_join(df, *args),
    )
    documents_df = spark.sql(
        "SELECT 1 AS doc_id, split(repeat('b a b ', 100) || 'c', ' ') AS terms"
    )
    term_ids_df = spark.sql(
        "SELECT * FROM VALUES ('a', 1), ('b', 0) AS ids (term, term_id)"
    )
    vectors_df = vector_operators.count_vectors_by_join(documents_df, term_ids_df)
    assert (
        collect_sorted(vectors_df) == [(1, [0, 1], [200, 100], 300, 1)]
        and join_inputs[0].count() == 3
    )
