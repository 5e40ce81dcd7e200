"""Tests that compare sketch-based estimates with exact counts."""

import pytest

from tests.support import to_pandas, run_sql
from topicmill.plans import estimates, inputs_sql


@pytest.fixture(params=["small_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_term_lists(table, group_expr, data_dir):
    sql = f"""
        WITH {inputs_sql.ENGLISH}, {inputs_sql.ARTICLES}
        SELECT {group_expr} AS name,
            list_filter({inputs_sql.tokenize_sql("text")}, lambda t: NOT list_contains(stop, t)) AS terms
        FROM (SELECT *, (SELECT list(word) FROM english) AS stop FROM {table})
        WHERE text IS NOT NULL AND name IS NOT NULL"""
    return run_sql(sql, data_dir).to_pandas()


def get_journal_terms(articles, journal):
    return (
        articles.terms if journal is None else articles.terms[articles.name == journal]
    )


def approx_distinct_terms(terms):
    return pytest.approx(terms.explode().nunique(), rel=0.05, abs=2)


def test_distinct_terms(spark, data_dir):
    articles = query_term_lists("articles", "journal", data_dir)
    rows = estimates.approx_distinct_terms(spark, data_dir).collect()
    assert {row.journal for row in rows} == {None, *articles.name}
    for row in rows:
        terms = get_journal_terms(articles, row.journal)
        assert (row.n_docs, row.n_terms) == (len(terms), terms.map(len).sum())
        assert row.distinct_terms == approx_distinct_terms(terms)


def test_vocabulary_growth(spark, data_dir):
    abstracts = query_term_lists("abstracts", "year(published)", data_dir)
    rows = estimates.approx_vocabulary_growth(spark, data_dir).collect()
    assert {row.pub_year for row in rows} == set(abstracts.name)
    for row in rows:
        cumulative = abstracts.terms[abstracts.name <= row.pub_year]
        assert (row.docs_so_far, row.terms_so_far) == (
            len(cumulative),
            approx_distinct_terms(cumulative),
        )
        assert row.year_terms == approx_distinct_terms(
            abstracts.terms[abstracts.name == row.pub_year]
        )


def test_frequent_terms(spark, data_dir, no_coalescing):
    counts = (
        query_term_lists("articles", "journal", data_dir).terms.explode().value_counts()
    )
    rows = to_pandas(estimates.approx_frequent_terms(spark, data_dir))
    total = counts.sum()
    assert set(rows.total) == {total}
    required, allowed = (
        set(counts.index[counts >= share * total]) for share in (0.0005, 0.0004)
    )
    assert required <= set(rows.term) <= allowed
    assert (
        abs(rows.estimated_tf.values - counts[rows.term].values).max() <= 0.0001 * total
    )


def test_length_quantiles(spark, data_dir):
    articles = query_term_lists("articles", "journal", data_dir)
    rows = estimates.approx_length_quantiles(spark, data_dir).collect()
    assert {row.journal for row in rows} == {None, *articles.name}
    for row in rows:
        terms = get_journal_terms(articles, row.journal)
        lengths, n = sorted(terms.map(len)), len(terms)
        assert (row.n_docs, row.max_length) == (n, lengths[-1])
        for name, q in estimates.QUANTILES.items():
            allowed = [
                size
                for rank, size in enumerate(lengths, 1)
                if abs(rank - q * n) <= 0.005 * n + 1
            ]
            assert row[name] in allowed


def test_empty_tables(spark, empty_dir):
    assert estimates.approx_distinct_terms(spark, empty_dir).collect() == [
        (None, 0, 0, 0)
    ]
    assert estimates.approx_frequent_terms(spark, empty_dir).isEmpty()
    assert estimates.approx_vocabulary_growth(spark, empty_dir).isEmpty()
    assert estimates.approx_length_quantiles(spark, empty_dir).collect() == [
        (None, 0, *[None] * 4)
    ]
