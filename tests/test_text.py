"""Tests for text cleaning, tokenization and stop-word removal. Edge-case strings are synthetic."""

import re
import unicodedata

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.feature import RegexTokenizer, StopWordsRemover
from pyspark.sql.functions import size

from tests.support import evaluate_column_function
from topicmill.functions.text import clean_text, remove_stopwords, tokenize
from topicmill.operators.terms import with_terms
from topicmill.plans import inputs

CASES = [
    ("Cells grow, fast.", "Cells grow fast ", ["cells", "grow", "fast"]),
    ("IL-6 and p53", " -6 and p53", ["-6", "and", "p53"]),
    ("year 2019 dose 12345", "year  dose  5", ["year", "dose", "5"]),
    ("rs1234567", "rs 567", ["rs", "567"]),
    ("0.05% [12]", "0 05% [12]", ["0", "05%", "[12]"]),
    ("isn't", "isn' ", ["isn'"]),
    ("left\\right", "left right", ["left", "right"]),
    ("Señor él über", "Señor  über", ["señor", "über"]),
    ("a_b gene", "a_b gene", ["a_b", "gene"]),
    ("𝔞bc 𝔞𝔟", "𝔞bc  ", ["𝔞bc"]),
    ("e\u0301t \u0301ab", "e\u0301t \u0301 ", ["e\u0301t", "\u0301"]),
    ("of a", "  ", []),
    ("", "", []),
    (None, None, None),
]
CHARACTERS = "abcXé𝔞İ_19٣𝟏.(\\-' \t\n\v\xa0\u0301\u0323\U0001d167"


def reference_clean_text(text):
    def is_word_character(position):
        if not 0 <= position < len(text):
            return False
        character = text[position]
        if unicodedata.category(character) == "Mn":
            return is_word_character(position - 1) and text[position - 1] != "_"
        return (
            character.isalpha()
            or character == "_"
            or unicodedata.category(character) == "Nd"
        )

    def get_noise_length(start):
        if text[start] in "?.,;!:\\()":
            return 1
        if len(text[start : start + 4]) == 4 and text[start : start + 4].isdecimal():
            return 4
        for length in (1, 2):
            is_whole_word = not (
                is_word_character(start - 1) or is_word_character(start + length)
            )
            if is_whole_word and text[start : start + length].isalpha():
                return length
        return 0

    cleaned, position = "", 0
    while position < len(text):
        if length := get_noise_length(position):
            cleaned += " "
            position = len(text) - len(text[position + length :].lstrip(" \t\n\v\f\r"))
        else:
            cleaned, position = cleaned + text[position], position + 1
    return cleaned


def test_cleans_and_tokenizes_known_cases(spark):
    texts, cleaned, tokens = map(list, zip(*CASES))
    assert evaluate_column_function(spark, clean_text, texts) == cleaned
    assert evaluate_column_function(spark, tokenize, texts) == tokens


@settings(max_examples=15, deadline=None)
@given(st.lists(st.text(CHARACTERS, max_size=14), min_size=100, max_size=100))
def test_random_texts_match_reference_implementation(spark, texts):
    cleaned = [reference_clean_text(text) for text in texts]
    assert evaluate_column_function(spark, clean_text, texts) == cleaned
    tokens = [re.findall(r"\S+", text.lower(), re.ASCII) for text in cleaned]
    assert evaluate_column_function(spark, tokenize, texts) == tokens


def test_tokenizes_large_text_without_truncation(spark):
    texts = ["word-" * 400_000 + "end", "word " * 400_000 + "of end"]
    assert evaluate_column_function(
        spark, lambda text: size(tokenize(text)), texts
    ) == [1, 400_001]


def test_remove_stopwords_handles_special_characters_and_keeps_duplicates(spark):
    stopwords = ["it's", "back\\slash", "${x}", "αβγ"]
    tokens_df = spark.createDataFrame(
        [(["gene", *stopwords, "gene"],)], "tokens ARRAY<STRING>"
    )
    assert tokens_df.select(remove_stopwords("tokens", stopwords)).first()[0] == [
        "gene",
        "gene",
    ]


def test_terms_match_mllib(spark, small_dir):
    df = inputs.read_abstracts(spark, small_dir).withColumn(
        "cleaned", clean_text("text")
    )
    df = RegexTokenizer(inputCol="cleaned", outputCol="tokens").transform(df)
    df = StopWordsRemover(inputCol="tokens", outputCol="expected").transform(df)
    assert with_terms(df).where("terms != expected").isEmpty()
