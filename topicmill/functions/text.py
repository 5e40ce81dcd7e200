"""Text cleaning, tokenization and stop-word removal.

In this module, whitespace means space, tab, LF, VT, FF and CR; a no-break space is part of a word.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    expr,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    size,
    split,
)

_WORD_CHARACTER = r"[\p{L}\p{Nd}_]"

# Cleaning removes nine punctuation marks, four consecutive digits, and words of one or two
# letters. The lookbehind spans two UTF-16 code units so that it matches supplementary characters.
_PUNCTUATION = r"[?.,;!:\\()]"
_FOUR_DIGITS = r"\p{Nd}{4}"
_SHORT_WORD = (
    rf"(?<!{_WORD_CHARACTER}{{1,2}})\p{{L}}{{1,2}}(?!{_WORD_CHARACTER}|\p{{Mn}})"
)
_NOISE = f"{_PUNCTUATION}|{_FOUR_DIGITS}|{_SHORT_WORD}"
# Combining marks after a letter or digit, and any letters that follow, are part of the same word.
_REST_OF_MARKED_WORD = r"(?=\p{Mn})(?<=[\p{L}\p{Nd}]{1,2})\p{Mn}+\p{L}*"


def _replace_noise(text: Column | str, noise_pattern: str) -> Column:
    """Replace each match of ``noise_pattern`` and its trailing whitespace with a single space.

    The regex consumes ordinary words whole instead of trying ``noise_pattern`` at every letter,
    which halves the runtime of the most expensive step in most jobs.
    """
    keep_pattern = (
        rf"(?:\p{{Alpha}}{{3,}} *|{_REST_OF_MARKED_WORD}|(?!{noise_pattern})(?s:.))*+"
    )
    return regexp_replace(text, rf"\G({keep_pattern})(?:{noise_pattern})\s*", "$1 ")


def clean_text(text: Column | str) -> Column:
    """Replace punctuation, four-digit runs and short words with spaces in one left-to-right pass.

    This is not idempotent, so apply it to raw text only: ``vq1234567`` becomes ``vq 567``, and a
    second pass would also remove ``vq``.
    """
    return _replace_noise(text, _NOISE)


def split_raw_tokens(text: Column | str) -> Column:
    """Tokenize raw text without dropping empty strings, for callers that filter them anyway."""
    cleaned = _replace_noise(text, rf"{_NOISE}|[\t-\r]")
    return split(lower(cleaned), " ")


def tokenize(text: Column | str) -> Column:
    """Clean raw text, lowercase it and split it on whitespace."""
    return array_remove(split_raw_tokens(text), "")


def remove_stopwords(tokens_col: str, stopwords: Iterable[str]) -> Column:
    """Remove stop words and empty strings from ``tokens_col``, preserving order and duplicates."""
    return expr(
        f"filter(`{tokens_col}`, token -> NOT {_in_list_sql('token', {'', *stopwords})})"
    )


def mask_stopwords(tokens_col: str, stopwords: Iterable[str]) -> Column:
    """Replace each stop word in ``tokens_col`` with null."""
    is_stopword_sql = _in_list_sql("token", stopwords)
    return expr(
        f"transform(`{tokens_col}`, token -> if({is_stopword_sql}, NULL, token))"
    )


def keep_words(tokens_col: str, allowed_words: Iterable[str]) -> Column:
    """Filter ``tokens_col`` to ``allowed_words``, preserving order and duplicates."""
    return expr(
        f"filter(`{tokens_col}`, token -> {_in_list_sql('token', allowed_words)})"
    )


def is_in_list(col_name: str, values: Iterable[str]) -> Column:
    """Check whether the string column ``col_name`` equals one of ``values``."""
    return expr(_in_list_sql(f"`{col_name}`", values))


def _in_list_sql(operand: str, values: Iterable[str]) -> str:
    """Build an ``IN`` predicate as SQL, because ``Column.isin`` makes one JVM call per value."""
    literals = [
        f"'{word}'" if word.isalnum() else f"CAST(X'{word.encode().hex()}' AS STRING)"
        for word in sorted(values)
    ]
    return f"({operand} IN ({', '.join(literals)}))" if literals else "false"


def words(text: Column | str) -> Column:
    """Split text into whitespace-delimited words without normalizing them."""
    return regexp_extract_all(text, lit(r"\S+"), 0)


def word_count(text: Column | str) -> Column:
    """Count the whitespace-delimited words in ``text``."""
    return size(words(text)).cast("bigint")


def first_word(text: Column | str) -> Column:
    """Return the first whitespace-delimited word in ``text``, or null if there is none."""
    return regexp_substr(text, lit(r"\S+"))


def strip_margin(line: Column | str) -> Column:
    """Strip a leading margin: any spaces or control characters followed by a single ``|``."""
    return regexp_replace(line, r"\A[\x00-\x20]*\|", "")
