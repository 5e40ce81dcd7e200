"""Small synthetic corpora and helpers for testing the training-data operators."""

from __future__ import annotations

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from topicmill.llm.queries import SCHEMAS
from topicmill.operators.bounded import create_local_df

# Column names that the operators use internally.
CLASHING_COLUMNS = "score rank count bucket digest shard start offset kept host spans kind ids file".split()


def random_words(seed: object, n_words: int) -> list[str]:
    """Generate words from random syllables. Duplicates are rare."""
    rng = random.Random(str(seed))
    syllables = [consonant + vowel for consonant in "bdklmnprst" for vowel in "aeiou"]
    return [
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    ]


def random_text(seed: object, n_words: int) -> str:
    """Generate a text of space-separated random words."""
    return " ".join(random_words(seed, n_words))


# Nulls, blanks, duplicate texts, rows and ids, and texts longer than any chunk or window.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "Two words"),
    (4, "Two words"),
    (5, "Two \n words"),
    (6, "an earlier text"),
    (6, "the greater text"),
    (None, "a text without an id"),
    (None, None),
    (-7, "Ünïcödé 中文 \U0001f642 <|endoftext|> it's\u00a0e\u0301\x00"),
    (2**62, random_text("long", 40_000)),
    (9, "x" * 30_000),
]
# The same rows as seen by operators keyed on doc_id: null ids dropped, deduplicated by id.
EDGE_CASE_DOCUMENTS = {
    doc_id: text for doc_id, text in EDGE_CASE_ROWS if doc_id is not None
}


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a multi-partition DataFrame from tuples."""
    names = [column.split()[0] for column in schema.split(",")]
    return create_local_df(
        spark, [dict(zip(names, row)) for row in rows], schema
    ).repartition(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return df.withColumns({name: lit("extra") for name in CLASHING_COLUMNS})


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a ``doc_id, text`` DataFrame that also has the clashing columns."""
    return with_clashing_columns(table(spark, rows, "doc_id BIGINT, text STRING"))


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    """Collect rows into a dict by ``key``, asserting that the key is unique."""
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def read_column_by_id(
    data_dir: str, table_name: str = "documents", column: str = "text"
) -> dict:
    """Read a column into a dict keyed by the table's first column, without using Spark."""
    arrow_table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(arrow_table[0].to_pylist(), arrow_table[column].to_pylist()))


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def reference_token_ids(
    definition: str, texts: Iterable[str | None]
) -> list[list[int]]:
    """Return token ids from encoding each text, unchunked, with the tokenizers library."""
    tokenizer = tokenizers.Tokenizer.from_str(definition)
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]
