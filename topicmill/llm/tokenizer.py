"""BPE tokenization with a ``tokenizers`` file, encoding each distinct piece of text only once."""

from __future__ import annotations

import os
import sys
from array import array
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers

from topicmill.errors import InvalidSettings
from topicmill.llm.texts import (
    as_binaries,
    lengths_to_bounds,
    code_points,
    flatten_bytes,
    chunk_slices,
)

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
MAX_MEMO_BYTES = 48 << 20
_MEMO_CHUNK_ROWS, _NEW_AT_ONCE = 1 << 15, 1 << 13
# Splitting needs over 20 bytes of memory per character, so it runs on chunks of this size.
_SPLIT_CHUNK_BYTES = 128 << 10

# Sample text covering every kind of split point, used to validate a tokenizer file.
PROBE_TEXT = (
    "Don't stop,  12345678901 times!!'s\n\nÉcole.\nWe'll\tsee é (a+b)   中文。 "
)

_UNSEEN, _LETTER, _SIGN, _OTHER, _SPACE, _BREAK, _RARE_BLANK = range(7)
# Letters that Unicode normalization may compose with the preceding letter.
_HANGUL_JAMO = range(0x1100, 0x1200)


def read_tokenizer_definition(file_name: str, folder: str | None = None) -> str:
    """Read and validate a tokenizer file from ``folder``, which defaults to ``TOKENIZER_DIR``.

    The returned content is shipped with the tasks, so executors need no copy of the file.
    """
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise InvalidSettings(
            f"name the folder of {file_name}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    definition = Path(folder, file_name).read_text(encoding="utf-8")
    tokenizer = Tokenizer(definition)
    probe = PROBE_TEXT.join(["", *tokenizer.specials, ""])
    if tokenizer.encode(pa.array([probe]))[0].tolist() != tokenizer.encode_whole(probe):
        raise InvalidSettings(
            f"{file_name} does not encode words independently of each other"
        )
    return definition


class PieceCache:
    """Caches 32-bit integers for each piece of text, and evicts all entries when full.

    Entries are stored in chunks so that neither lookups nor inserts copy the whole cache.
    """

    def __init__(self) -> None:
        self._forget()

    def look_up(
        self, pieces: pa.Array, compute: Callable[[str], list[int]]
    ) -> pa.Array:
        """Return the values of distinct pieces as bytes, computing cache misses in sorted order."""
        if self._pieces.nbytes + self._numbers.nbytes > MAX_MEMO_BYTES:
            self._forget()
        pieces = pieces.cast(pa.binary())
        positions = pc.index_in(self._pieces, pieces)
        hits = self._numbers.filter(positions.is_valid())
        indices = np.full(len(pieces), -1)
        indices[positions.drop_null().to_numpy()] = np.arange(len(hits))
        misses = np.flatnonzero(indices < 0)
        misses = misses[pc.sort_indices(pieces.take(misses))]
        indices[misses] = len(hits) + np.arange(len(misses))
        batches = (
            misses[offset : offset + _NEW_AT_ONCE]
            for offset in range(0, len(misses), _NEW_AT_ONCE)
        )
        chunks = [
            *hits.chunks,
            *(self._learn(pieces.take(batch), compute) for batch in batches),
        ]
        pa.default_memory_pool().release_unused()
        values = pa.chunked_array(chunks, pa.binary()).combine_chunks()
        return values.cast(pa.large_binary()).take(indices)

    def _learn(self, pieces: pa.Array, compute: Callable[[str], list[int]]) -> pa.Array:
        texts = pieces.cast(pa.large_string()).to_numpy(zero_copy_only=False)
        values = pa.array(
            [array("i", compute(text)).tobytes() for text in texts], pa.binary()
        )
        self._pieces = _append_chunked(self._pieces, pieces)
        self._numbers = _append_chunked(self._numbers, values)
        return values

    def _forget(self) -> None:
        self._pieces = self._numbers = pa.chunked_array([[]], pa.binary())


def _append_chunked(values: pa.ChunkedArray, new_values: pa.Array) -> pa.ChunkedArray:
    """Extend the last chunk or add one, in the system pool to avoid pinning default pool pages."""
    chunks = values.chunks
    parts = (
        [chunks.pop(), new_values]
        if len(chunks[-1]) < _MEMO_CHUNK_ROWS
        else [new_values]
    )
    return pa.chunked_array([*chunks, pa.concat_arrays(parts, pa.system_memory_pool())])


class Tokenizer:
    """Produces the same ids as the ``tokenizers`` library, but caches them per distinct piece.

    Texts are split at boundaries that no token can span: before ASCII whitespace, after a single
    line break, and between a letter and a non-letter ASCII character.
    """

    def __init__(self, definition: str) -> None:
        self.library = tokenizers.Tokenizer.from_str(definition)
        self.library.no_truncation()
        self.library.no_padding()
        self.model = self.library.model
        self.specials = [
            t.content for t in self.library.get_added_tokens_decoder().values()
        ]
        self.symbols = {ord(" "): self.words("a a")[-1][:-1]}
        self._letters: set[str] = set()
        self._kinds = np.zeros(sys.maxunicode + 1, np.uint8)
        self._ids = PieceCache()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's bounds. Nulls are treated as empty."""
        return self.map_pieces(texts, self._ids, self._encode_piece)

    def encode_documents(
        self, texts: pa.Array, end_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Like ``encode``, but append ``end_id`` to each text and use little-endian uint32 ids."""
        ids, bounds = self.encode(texts)
        return np.insert(ids, bounds[1:], end_id).astype("<u4"), bounds + np.arange(
            len(bounds)
        )

    def encode_whole(self, text: str) -> list[int]:
        """Encode a text directly with the library, without splitting or caching."""
        return self.library.encode(text, add_special_tokens=False).ids

    def words(self, text: str) -> list[str]:
        """Normalize and pre-tokenize a text into words in the BPE model's alphabet."""
        if self.library.normalizer:
            text = self.library.normalizer.normalize_str(text)
        return [word for word, _ in self.library.pre_tokenizer.pre_tokenize_str(text)]

    def plain_word(self, piece: str) -> str | None:
        """Return a piece's BPE symbols if it is all letters after an optional space, else None."""
        letters = piece.removeprefix(" ")
        is_plain = letters and self._letters.issuperset(letters)
        return piece.translate(self.symbols) if is_plain else None

    def map_pieces(
        self, texts: pa.Array, cache: PieceCache, compute: Callable[[str], list[int]]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated results of ``compute`` for all pieces, and each text's bounds."""
        pieces, bounds = self._numbered_pieces(texts)
        results = cache.look_up(pieces.dictionary, compute).take(pieces.indices)
        values, offsets = flatten_bytes(results)
        return np.frombuffer(values, np.int32), offsets[bounds] // 4

    def _numbered_pieces(
        self, texts: pa.Array
    ) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return the dictionary-encoded pieces of all texts, and each text's bounds."""
        pieces, counts = zip(
            *(
                self._pieces(texts[chunk])
                for chunk in chunk_slices(texts, _SPLIT_CHUNK_BYTES)
            )
        )
        chunks = pa.chunked_array(pieces).dictionary_encode().chunks
        encoded = pa.concat_arrays(chunks) if chunks else pieces[0].dictionary_encode()
        return encoded, lengths_to_bounds(np.concatenate(counts))

    def _pieces(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into pieces and return them with the piece count of each text."""
        (data, _), (points, bounds) = flatten_bytes(texts), code_points(texts)
        splits = self._cuts(points, bounds)
        byte_offsets = np.flatnonzero(
            np.frombuffer(data + b" ", np.uint8) & 0xC0 != 0x80
        )
        return as_binaries(data, byte_offsets[splits]), np.diff(
            np.searchsorted(splits, bounds)
        )

    def _encode_piece(self, piece: str) -> list[int]:
        if word := self.plain_word(piece):
            return [token.id for token in self.model.tokenize(word)]
        return self.encode_whole(piece)

    def _cuts(self, points: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        kinds = self._kinds.take(points)
        if not kinds.all():
            for point in np.unique(points[kinds == _UNSEEN]).tolist():
                self._kinds[point] = self._learn(chr(point))
            kinds = self._kinds.take(points)
        before, after = kinds[:-1], kinds[1:]
        is_split = np.zeros(len(points) + 1, bool)
        is_split[1:-1] = (before < _SPACE) & ((after == _SPACE) | (after == _BREAK))
        is_split[1:-1] |= is_split[:-2] & (before == _BREAK) & (after == _LETTER)
        is_split[1:-1] |= (before == _LETTER) & (after == _SIGN)
        is_split[bounds] = True
        return np.flatnonzero(is_split)

    def _learn(self, char: str) -> int:
        """Classify a character. It is a letter only if the pre-tokenizer keeps it inside a word."""
        if char in " \t\n\v\f\r":
            return _SPACE if char == " " else _BREAK
        if not char.isprintable():
            return _RARE_BLANK
        if char.isalpha() and ord(char) not in _HANGUL_JAMO:
            word, *rest = self.words(f"a{char}a")
            if not rest:
                self._letters.add(char)
                self.symbols[ord(char)] = word[1:-1]
                return _LETTER
        in_special_token = any(char in token for token in self.specials)
        return _SIGN if char.isascii() and not in_special_token else _OTHER
