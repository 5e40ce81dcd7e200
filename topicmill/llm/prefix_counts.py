"""Exact token counts for every prefix of a text, and column expressions that query them.

Truncating a text can change its last tokens, so a prefix's count is not an offset into the full
text's token ids, and it can even decrease as the prefix grows.
"""

from __future__ import annotations

import operator
import unicodedata
from functools import lru_cache
from itertools import accumulate
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    get,
    least,
    left,
    lit,
    size,
    transform,
    when,
)

from topicmill.errors import InvalidSettings
from topicmill.llm.frames import WorkerSingleton, map_text_batches
from topicmill.llm.texts import as_lists, lengths_to_bounds
from topicmill.llm.tokenizer import PROBE_TEXT, PieceCache, Tokenizer

_CHUNK_BYTES = 1 << 20
_MAX_CACHE_ENTRIES = 1 << 17
# Appending a character affects pre-tokenization of at most this many preceding characters.
_CONTEXT = 8
# Word separator. A literal space is not in the alphabet of a byte-level model.
_GAP = " "

Candidates = list[tuple[str, int]]


class PrefixCounter:
    """Counts the tokens in every prefix of a text by dynamic programming over its symbols.

    A token sequence is a valid BPE encoding if and only if every adjacent pair is the encoding of
    its own symbols. A prefix's last token is therefore the unique token that ends there and can
    follow the last token of the prefix preceding it, and the count is that prefix's count plus one.
    """

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer(definition)
        self._word_end = self.tokenizer.model.end_of_word_suffix or ""
        self._tokens = set(self.tokenizer.library.get_vocab(with_added_tokens=False))
        stripped_tokens = {token.removesuffix(self._word_end) for token in self._tokens}
        self._stems = {stem for token in stripped_tokens for stem in accumulate(token)}
        # One DP entry per prefix: its longest suffix that starts a token, its last token and count
        # if the word continues, and its count if the text ends here.
        self._table = [("", "", 0, 0)]
        self._last_word = ""
        self._memo = PieceCache()
        self._candidates = lru_cache(_MAX_CACHE_ENTRIES)(self._candidates)
        self._may_follow = lru_cache(_MAX_CACHE_ENTRIES)(self._may_follow)
        self._edit = lru_cache(_MAX_CACHE_ENTRIES)(self._edit)

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Return, for each text, the token counts of its first 1, 2, 3, ... characters."""
        deltas, bounds = self.tokenizer.map_pieces(texts, self._memo, self._steps)
        cumulative = lengths_to_bounds(deltas)
        counts = cumulative[1:] - np.repeat(cumulative[bounds[:-1]], np.diff(bounds))
        return as_lists(counts.astype(np.int32), bounds)

    def _steps(self, piece: str) -> list[int]:
        word = self.tokenizer.plain_word(piece)
        counts = self._count_word(piece, word) if word else self._count_any(piece)
        return list(map(operator.sub, counts, [0, *counts]))

    def _count_word(self, piece: str, word: str) -> list[int]:
        """Return a word's prefix counts. Words arrive sorted, so most of the DP table is reused."""
        n_common = len(commonprefix((word, self._last_word)))
        self._rewrite(n_common, word[n_common:])
        self._last_word = word
        symbols = self.tokenizer.symbols
        table = self._table
        return [
            table[end][3] for end in accumulate([len(symbols[ord(c)]) for c in piece])
        ]

    def _count_any(self, piece: str) -> list[int]:
        counts, segment_start, self._last_word = [0], 0, ""
        self._rewrite(0, "")
        for end in range(1, len(piece) + 1):
            special_tokens = [
                s
                for s in self.tokenizer.specials
                if piece.endswith(s, segment_start, end)
            ]
            if special_tokens:
                counts.append(counts[end - max(map(len, special_tokens))] + 1)
                segment_start = end
                self._rewrite(0, "")
                continue
            base_pos = end - 1
            while base_pos > segment_start and unicodedata.combining(piece[base_pos]):
                base_pos -= 1
            n_removed, appended = self._edit(
                piece[max(segment_start, base_pos - _CONTEXT) : end]
            )
            self._rewrite(len(self._table) - 1 - n_removed, appended)
            counts.append(counts[segment_start] + self._table[-1][3])
        return counts[1:]

    def _edit(self, context: str) -> tuple[int, str]:
        """Return how many trailing symbols the last character removes, and their replacement."""
        old, new = (
            _GAP.join(["", *self.tokenizer.words(t)]) for t in (context[:-1], context)
        )
        n_common = len(commonprefix((old, new)))
        return len(old) - n_common, new[n_common:]

    def _rewrite(self, prefix_length: int, symbols: str) -> None:
        """Truncate the DP table to ``prefix_length`` symbols, then add an entry per new symbol."""
        table = self._table
        del table[prefix_length + 1 :]
        for symbol in symbols:
            stem, _, _, total = table[-1]
            if symbol == _GAP:
                table.append(("", "", total, total))
                continue
            stem, word_internal, word_final = self._candidates(stem + symbol)
            token, count = self._choose(word_internal)
            table.append(
                (
                    stem,
                    token,
                    count,
                    self._choose(word_final)[1] if self._word_end else count,
                )
            )

    def _choose(self, candidates: Candidates) -> tuple[str, int]:
        for token, length in candidates:
            _, previous, count, _ = self._table[-length]
            if self._may_follow(previous, token, length):
                return token, count + 1
        raise InvalidSettings("the tokenizer is not a plain byte-level BPE model")

    def _candidates(self, symbols: str) -> tuple[str, Candidates, Candidates]:
        """Find the tokens that match a suffix of ``symbols``.

        Returns the longest suffix that starts a token, then the word-internal and word-final
        matches, each ordered longest first.
        """
        suffixes = [
            symbols[n:] for n in range(len(symbols)) if symbols[n:] in self._stems
        ]
        word_internal, word_final = (
            [
                (suffix + marker, len(suffix))
                for suffix in suffixes
                if suffix + marker in self._tokens
            ]
            for marker in ("", self._word_end)
        )
        return next(iter(suffixes), ""), word_internal, word_final

    def _may_follow(self, previous: str, token: str, length: int) -> bool:
        # A trailing separator, which the model skips, stops the last symbol being treated as word-final.
        symbols = previous + token[:length] + _GAP * (length == len(token))
        merged = [
            bpe_token.value for bpe_token in self.tokenizer.model.tokenize(symbols)
        ]
        return merged == ([previous, token] if previous else [token])


def with_prefix_counts(docs: DataFrame, definition: str) -> DataFrame:
    """Add ``prefix_counts``, whose n-th element is the token count of the first n characters.

    ``definition`` is the content of a byte-level BPE file; see ``read_tokenizer_definition``. The
    column can be persisted and later queried with the functions below, without a tokenizer. No
    shuffle is required, and the cost is linear in text length.

    All rows are preserved, including those with null or duplicate ids. A null or empty text has no
    prefixes and 0 tokens. An existing ``prefix_counts`` column is replaced; others are unchanged.
    """
    counter = PrefixCounter(definition)
    expected = [
        len(counter.tokenizer.encode_whole(prefix)) for prefix in accumulate(PROBE_TEXT)
    ]
    if counter(pa.array([PROBE_TEXT]))[0].as_py() != expected:
        raise InvalidSettings(
            "the tokenizer forms words from more context than is followed here"
        )
    worker_counter = WorkerSingleton(
        docs.sparkSession, lambda: PrefixCounter(definition)
    )
    counts = map_text_batches(
        col("text"), lambda: worker_counter.value, "ARRAY<INT>", _CHUNK_BYTES
    )
    return docs.withColumn("prefix_counts", counts)


def total_tokens(counts: Column) -> Column:
    """Return the token count of the full text."""
    return tokens_in_prefix(counts, size(counts))


def tokens_in_prefix(counts: Column, n_chars: Column | int) -> Column:
    """Return the token count of the first ``n_chars`` characters, or of the full text if shorter."""
    last_index = least(lit(n_chars), size(counts)).cast("int") - 1
    return coalesce(get(counts, last_index), lit(0)).cast("bigint")


def longest_prefix(counts: Column, max_tokens: Column | int) -> Column:
    """Return the character length of the longest prefix with at most ``max_tokens`` tokens."""
    valid_lengths = transform(counts, lambda count, i: when(count <= max_tokens, i + 1))
    max_length = coalesce(array_max(valid_lengths), lit(0))
    return when(total_tokens(counts) <= max_tokens, size(counts)).otherwise(max_length)


def truncate(text: Column, counts: Column, max_tokens: Column | int) -> Column:
    """Truncate the text to its longest prefix that encodes to at most ``max_tokens`` tokens."""
    return left(text, longest_prefix(counts, max_tokens))
