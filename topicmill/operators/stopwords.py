"""Stop-word lists."""

from __future__ import annotations

from collections import defaultdict
from functools import cache

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    count_if,
    explode,
    explode_outer,
    lit,
    lower,
    when,
)

from topicmill.functions.text import is_in_list, strip_margin, words
from topicmill.operators.bounded import collect_bounded, create_local_df

# Every task holds the stop-word list in a hash set, so it has to stay small.
MAX_STOPWORDS = 100_000

# Optional extra stop words for scholarly prose: citation filler and single digits.
SCHOLARLY_STOPWORDS = frozenset("et al also many one 1 2 3 4 5 6 7 8 9 0".split())


@cache
def english_stopwords() -> frozenset[str]:
    """Return Spark's default English stop words. Requires an active SparkSession."""
    return frozenset(StopWordsRemover.loadDefaultStopWords("english"))


def is_english(col_name: str) -> Column:
    """Return whether the named column's value is an English stop word."""
    return is_in_list(col_name, english_stopwords())


def format_stopword_line(word: Column) -> Column:
    """Format a word as a stop-word file line, adding a ``|`` margin if it could be misparsed."""
    return when(word.rlike(r"\A[\x00-\x20|\uFEFF]"), concat(lit("|"), word)).otherwise(
        word
    )


def parse_stopwords(lines: DataFrame) -> DataFrame:
    """Parse stop-word file lines into ``file_name, word`` rows, preserving case and duplicates."""
    return lines.select("file_name", explode(words(strip_margin("line"))).alias("word"))


def normalize_stopwords(lines: DataFrame) -> DataFrame:
    """Return distinct ``file_name, word`` pairs, with words lower-cased to match tokens."""
    return (
        parse_stopwords(lines)
        .select("file_name", lower("word").alias("word"))
        .distinct()
    )


def stopwords_by_file(lines: DataFrame) -> dict[str, frozenset[str]]:
    """Collect lower-cased stop words by file name, including files whose lines have no words."""
    file_words = lines.select(
        "file_name", explode_outer(words(strip_margin("line"))).alias("word")
    )
    pairs = file_words.withColumn("word", lower("word")).distinct()
    words_by_file = defaultdict(set)
    for file_name, word in collect_bounded(pairs, MAX_STOPWORDS, "stop words"):
        words_by_file[file_name].add(word)
    return {
        file_name: frozenset(stopwords - {None})
        for file_name, stopwords in words_by_file.items()
    }


def collect_stopwords(lines: DataFrame) -> frozenset[str]:
    """Collect the lower-cased words from all given stop-word files into one set."""
    return frozenset().union(*stopwords_by_file(lines).values())


def merge_stopwords(lines: DataFrame) -> DataFrame:
    """Merge the English stop words with those from the files into ``word, in_english, n_files``."""
    english_rows = [
        {"word": word, "in_english": True} for word in sorted(english_stopwords())
    ]
    custom_stopwords = normalize_stopwords(lines).select(
        "word", lit(False).alias("in_english")
    )
    return (
        create_local_df(
            lines.sparkSession, english_rows, "word STRING, in_english BOOLEAN"
        )
        .unionByName(custom_stopwords)
        .groupBy("word")
        .agg(
            bool_or("in_english").alias("in_english"),
            count_if(~col("in_english")).alias("n_files"),
        )
    )
