"""Tests for persisted tables across reruns and failures, and for session state cleanup."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests import samples
from tests.support import assert_same_table, run_sql, collect_sorted
from topicmill.errors import InvalidInput, InvalidSettings
from topicmill.operators.collection import collection_table, statistics_table
from topicmill.plans import ingest, maintenance, maintenance_sql
from topicmill.session import default_options
from topicmill.sources.keyed_table import KeyedTable
from topicmill.sources.scratch import (
    cached,
    materialize,
    set_default_checkpoint_dir,
    get_checkpoint_dir,
)


def make_counter_table(spark, path):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    return KeyedTable(
        spark, str(path), "key BIGINT, n BIGINT", ("key",), sum_by_key, compact_after=3
    )


def make_unit_counts(spark, start, end):
    return spark.range(start, end).selectExpr("id AS key", "1L AS n")


def test_upserts_are_versioned_idempotent_and_compacted(spark, tmp_path):
    table = make_counter_table(spark, tmp_path)
    assert table.version() is None and table.read().isEmpty()
    table.create(make_unit_counts(spark, 0, 2))
    assert [
        table.upsert(make_unit_counts(spark, 1, 3), v) for v in (1, 2, 2, 3, 4)
    ].count(False) == 1
    assert collect_sorted(table.read()) == [(0, 1), (1, 5), (2, 4)]
    assert collect_sorted(table.read(1)) == [(0, 1), (1, 2), (2, 1)]
    assert (tmp_path / "snapshot-00000003").exists()


def test_partial_write_preserves_previous_version(spark, tmp_path):
    table = make_counter_table(spark, tmp_path)
    table.create(make_unit_counts(spark, 0, 2))
    make_unit_counts(spark, 0, 9).write.parquet(str(tmp_path / "changes-00000001"))
    (tmp_path / "changes-00000001" / "_manifest.json").write_text('{"vers')
    assert collect_sorted(table.read()) == [(0, 1), (1, 1)]
    table.upsert(make_unit_counts(spark, 0, 1), 1)
    assert collect_sorted(table.read()) == [(0, 2), (1, 1)]


@pytest.mark.parametrize(
    "job, sql",
    [
        (maintenance.merge_deliveries, maintenance_sql.MERGE_DELIVERIES),
        (maintenance.refresh_term_stats, maintenance_sql.REFRESH_TERM_STATS),
    ],
    ids=["collection", "statistics"],
)
def test_incremental_loads_are_idempotent(spark, tmp_path, job, sql):
    tables = samples.make_edge_case_tables()
    output = str(tmp_path / "output")
    deliveries = tables["article_deliveries"]
    data_dir = samples.write_collection(
        tmp_path, tables | {"article_deliveries": deliveries[:4]}
    )
    job(spark, data_dir, output)
    samples.append_deliveries(data_dir, deliveries[4:])
    for _ in range(2):
        assert_same_table(job(spark, data_dir, output), run_sql(sql, data_dir))
        assert collection_table(spark, output).version() == 2
        assert statistics_table(spark, output).version() in (None, 2)


def test_audits_persist_findings(spark, awkward_dir, tmp_path):
    audit_df = ingest.article_layout_audit(spark, awkward_dir, str(tmp_path))
    faulty_files = collect_sorted(spark.read.parquet(f"{tmp_path}/faulty_files"))
    assert ("Bits", "cut.txt", "cut_short") in faulty_files
    assert (
        len(faulty_files)
        == audit_df.where("status != 'ok'").agg(F.sum("n_files")).first()[0]
    )

    ingest.coded_file_audit(spark, awkward_dir, str(tmp_path))
    reasons = dict(
        spark.read.parquet(f"{tmp_path}/quarantine").select("line", "reason").collect()
    )
    assert reasons["row code text"] == "rejected_file" and "code text" not in reasons
    assert (reasons["SEA"], reasons['SEA "extra" field']) == ("no_text", "cut")


def test_unmanaged_directory_is_not_overwritten(spark, awkward_dir, tmp_path):
    (tmp_path / "bodies").mkdir()
    (tmp_path / "bodies" / "notes.txt").write_text("someone's own")
    with pytest.raises(InvalidInput, match="not the table of an earlier run"):
        ingest.article_bodies(spark, awkward_dir, str(tmp_path))
    assert (tmp_path / "bodies" / "notes.txt").exists()


def test_load_corpus_rejects_unknown_route(spark, awkward_dir):
    with pytest.raises(InvalidSettings, match="route"):
        ingest.load_corpus(spark, awkward_dir, routes=["xml"])


def test_materialize_writes_to_checkpoint_dir(spark):
    df = materialize(spark.range(3), "numbers")
    assert all(
        get_checkpoint_dir(spark).removeprefix("file:") in path
        for path in df.inputFiles()
    )


def test_cached_unpersists_on_error(spark):
    df = spark.range(3)
    with pytest.raises(RuntimeError), cached(df):
        raise RuntimeError
    assert not df.storageLevel.useMemory


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_explicit_checkpoint_dir(master):
    dirs = [None]
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: dirs[-1], setCheckpointDir=dirs.append
    )
    session = SimpleNamespace(conf={}, sparkContext=context)
    with pytest.raises(InvalidSettings, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session)
    for checkpoint_dir in ("hdfs:///first", "hdfs:///second"):
        set_default_checkpoint_dir(session, checkpoint_dir)
        assert get_checkpoint_dir(session) == "hdfs:///first"


def test_default_options_preserve_existing_config_and_reset_on_exit(spark):
    existing_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with default_options(spark, {existing_key: "3", unset_key: "5"}):
        assert (spark.conf.get(existing_key), spark.conf.get(unset_key)) == ("8", "5")
    assert (spark.conf.get(existing_key), spark.conf.get(unset_key, None)) == (
        "8",
        None,
    )
