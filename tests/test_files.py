"""Tests for readers and jobs that take plain files as input. All file contents are synthetic."""

import random
from dataclasses import replace

import pytest

from tests import samples
from tests.support import (
    assert_same_table,
    evaluate_column_function,
    physical_plan,
    session_options,
    collect_sorted,
)
from topicmill.cli import main
from topicmill.errors import InvalidInput
from topicmill.functions.paths import matches_glob
from topicmill.operators.articles import select_files
from topicmill.plans import ingest, inputs, stoplists
from topicmill.settings import LdaSettings
from topicmill.sources.tables import read_table

FAST_LDA_SETTINGS = LdaSettings(k=3, max_iterations=2)

BODY_CASES = {
    "normal": (
        "==== Front\nT\n==== Body\nGene study.\n==== Refs\nSmith\n",
        " Body Gene study. ",
    ),
    "open end": ("==== Front\nT\n==== Body\nGene study.\n", " Body Gene study."),
    "no body": ("==== Front\nT\n", None),
    "no markers": ("plain text\n", None),
    "wrong (one)": ("==== Front\nT\n==== Refs\nSmith\n", " Refs Smith"),
    "a+b %20 é": ("==== Front\n==== Body\nleft ==== right\n", " Body left "),
    "crlf": ("\ufeff==== Front\r\n==== Body\r\none\r\n\r\ntwo\r\n", " Body one  two"),
    "empty section": ("========", ""),
    "empty": ("", None),
    "_hidden": ("==== a ==== b", None),
}


def write(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    return str(path)


@pytest.fixture(scope="module")
def library(tmp_path_factory):
    root = tmp_path_factory.mktemp("library")
    rng = random.Random(3)
    for journal, code in zip(("Alpha", "Beta", "gamma"), samples.TOPIC_WORDS):
        for i in range(8):
            lines = samples.make_article(samples.make_topic_text(rng, code))
            write(root / "articles" / journal / f"{i}.txt", "\n".join(lines))
    records = [
        f'{code} "{samples.make_topic_text(rng, code)}"'
        for code in list(samples.TOPIC_WORDS) * 10
    ]
    write(
        root / "coded" / "export.csv",
        "\n".join(["label body", *records, '"" "wave tide"']),
    )
    write(root / "stop.txt", "WAVE\n")
    return root


def test_article_files_are_read_whole_and_without_a_shuffle(spark, tmp_path):
    for name, (content, _) in BODY_CASES.items():
        write(tmp_path / "J (B)" / name, content)
    articles_df = inputs.read_file_documents(spark, str(tmp_path), "articles").rows
    expected = {
        ("J (B)", name, body)
        for name, (_, body) in BODY_CASES.items()
        if body is not None
    }
    assert (
        set(collect_sorted(articles_df.select("journal", "file_name", "text")))
        == expected
    )
    assert "Exchange" not in physical_plan(articles_df)


def test_lines_are_numbered_across_file_splits(spark, tmp_path):
    lines = [f"line {i}" * (i % 4) for i in range(3001)] + ["last"]
    paths = [
        write(tmp_path / "big.txt", "\r\n".join(lines)),
        write(tmp_path / "b c.txt", "x\ry\n"),
    ]
    with session_options(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        actual = sorted(inputs.scan_text_lines(spark, paths).collect())
    expected = [(f"file:{paths[1]}", 1, "x"), (f"file:{paths[1]}", 2, "y")]
    expected += [
        (f"file:{paths[0]}", line_no, line) for line_no, line in enumerate(lines, 1)
    ]
    assert actual == expected


def test_delimited_file_parsing_matches_csv_reader(spark, tmp_path):
    text = 'code text\nA "one two"\nB three four five\nC\n\nD ""\n"E" "say \\"hi\\" \\\\ now"\n'
    path = write(tmp_path / "export.csv", text)
    expected_df = spark.read.csv(path, sep=" ", header=True)
    assert_same_table(
        inputs.scan_coded_files(spark, path).select("code", "text"), expected_df
    )


def test_file_with_extra_header_columns_is_rejected(spark, tmp_path, caplog):
    invalid_path = write(tmp_path / "wide.csv", 'row code text\n1 A "x"\n')
    with pytest.raises(InvalidInput, match="wide.csv"):
        inputs.scan_coded_files(spark, invalid_path)
    write(tmp_path / "good.csv", 'code text\nA "y"\n')
    assert collect_sorted(
        inputs.scan_coded_files(spark, str(tmp_path)).select("text")
    ) == [("y",)]
    assert "wide.csv" in caplog.text


def test_stopword_file_parsing(spark, tmp_path):
    path = write(tmp_path / "stop.txt", "figure table\n   |Shown\n\nthe\n||c")
    assert inputs.scan_stopwords(spark, path) == {
        "figure",
        "table",
        "shown",
        "the",
        "|c",
    }
    assert inputs.scan_stopwords(spark, None) == set()


def test_stopword_candidates_load_as_stopword_list(spark, awkward_dir, tmp_path):
    candidates_df = stoplists.stopword_candidates(spark, awkward_dir, str(tmp_path))
    stopwords = inputs.scan_stopwords(spark, str(tmp_path / "stopwords"))
    assert stopwords == {row.term for row in candidates_df.collect()}


@pytest.mark.parametrize(
    "glob, matching",
    [
        ("[A-J]*", ["Acta", "J", "Jöurnal.txt"]),
        ("[!A-J]*", ["acta", "Kappa.TXT", "a*b"]),
        ("*.txt", ["Jöurnal.txt"]),
        ("{a,A}ct?", ["Acta", "acta"]),
        ("a\\*b", ["a*b"]),
        ("*[a-b]", ["Acta", "acta", "a*b"]),
    ],
)
def test_glob_matching(spark, glob, matching):
    names = ["Acta", "acta", "J", "Jöurnal.txt", "Kappa.TXT", "a*b"]
    matches = evaluate_column_function(
        spark, lambda name: matches_glob(name, glob), names
    )
    assert [name for name, match in zip(names, matches) if match] == matching


def test_path_pattern_is_pushed_down_to_table_scan(spark, tiny_dir):
    lines_df = select_files(
        read_table(spark, tiny_dir, "article_lines"), "[A-J]*/*.txt"
    )
    assert "GreaterThanOrEqual(journal,A), LessThan(journal,K)" in physical_plan(
        lines_df
    )


def test_imported_tables_match_source_files(spark, library, tmp_path):
    data_dir = str(tmp_path)
    articles_dir = str(library / "articles")
    assert main(["import", articles_dir, "--output", data_dir]) == 0
    expected_df = inputs.read_file_documents(spark, articles_dir, "articles").rows.drop(
        "path"
    )
    assert_same_table(inputs.read_articles(spark, data_dir), expected_df)

    assert main(["import", f"{articles_dir}/Beta", "--output", data_dir]) == 1
    assert inputs.read_articles(spark, data_dir).count() == 24
    with pytest.raises(InvalidInput, match="3 files would share"):
        ingest.import_files(spark, articles_dir, data_dir, "coded_lines")
    ingest.import_files(spark, str(library / "coded"), data_dir, "coded_lines")
    assert inputs.read_coded_texts(spark, data_dir).count() == 31


def test_command_line(spark, library, tmp_path, capsys):
    articles_dir = str(library / "articles")
    output_args = ["--output", str(tmp_path)]
    assert (
        main(
            ["topics", articles_dir, *output_args, "--k", "2", "--max-iterations", "1"]
        )
        == 0
    )
    assert {"n_docs: 24", "topic 0", "topic 1"} <= set(
        capsys.readouterr().out.splitlines()
    )
    assert (
        main(
            [
                "score",
                f"{articles_dir}/Beta",
                *output_args,
                "--model",
                f"{tmp_path}/model",
            ]
        )
        == 0
    )
    assert "n_docs: 8" in capsys.readouterr().out
    assert (
        main(
            ["classify", str(library / "coded"), *output_args, "--scholarly-stopwords"]
        )
        == 0
    )
    assert "accuracy: 1.0" in capsys.readouterr().out
    names_path = write(tmp_path / "names.csv", "entity,label\ncoral reef,place\n")
    assert main(["names", names_path, "--output", f"{tmp_path}/entities"]) == 0
    assert "n_names: 1" in capsys.readouterr().out
    assert main(["topics", articles_dir, *output_args, "--algorithm", "gibbs"]) == 1
    assert "algorithm must be" in capsys.readouterr().err
