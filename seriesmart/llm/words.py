"""Vectorised tokenisation of batches of texts into arrays of word hashes.

Each task processes its texts in chunks of about a megabyte, so memory usage scales with the longest
text rather than the partition size. Null texts are treated as empty.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHUNK_BYTES = 2**20

_CODE_POINTS = 0x110000
_HASH_BASE = 0x9E3779B97F4A7C15

# Builds a lookup table from code point to symbol; symbol 0 is the word separator.
Alphabet = Callable[[], np.ndarray]


def non_blanks() -> np.ndarray:
    """Build an alphabet that splits only on ASCII whitespace and lower-cases only A-Z."""
    symbols = np.arange(1, _CODE_POINTS + 1, dtype=np.uint32)
    symbols[ord("A") : ord("Z") + 1] += ord("a") - ord("A")
    symbols[list(b" \t\n\v\f\r")] = 0
    return symbols


def letters() -> np.ndarray:
    """Build an alphabet whose words are lower-cased runs of Unicode letters."""
    return _build_lowercase_table(np.strings.isalpha)


def letters_and_digits() -> np.ndarray:
    """Build an alphabet whose words are lower-cased runs of Unicode letters and digits."""
    return _build_lowercase_table(np.strings.isalnum)


def _build_lowercase_table(
    is_word_char: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    code_points = np.arange(_CODE_POINTS, dtype=np.uint32)
    characters = code_points.view("U1")
    symbols = code_points.copy()
    uppercase_idx = np.flatnonzero(np.strings.isupper(characters))
    symbols[uppercase_idx] = [
        ord(chr(code_point).lower()[0]) for code_point in uppercase_idx
    ]
    return symbols * is_word_char(characters)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit values with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def combine_hashes(*hashes: np.ndarray) -> np.ndarray:
    """Combine hash columns into one hash per row. The result depends on column order."""
    combined = hashes[0].copy()
    for column in hashes[1:]:
        combined *= np.uint64(_HASH_BASE)
        combined += column
    return mix64(combined)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start .. start + length - 1`` into one array."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def factorise(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of one occurrence of each distinct value, and the inverse indices."""
    encoded = pa.array(values).dictionary_encode()
    inverse_idx = encoded.indices.to_numpy()
    unique_idx = np.empty(len(encoded.dictionary), dtype=np.int64)
    unique_idx[inverse_idx] = np.arange(len(values))
    return unique_idx, inverse_idx


def decode_texts(texts: pa.Array) -> list[str]:
    """Decode to Python strings, treating null as empty and replacing invalid UTF-8 with U+FFFD."""
    as_bytes = texts.cast(pa.large_binary()).to_pylist()
    return [(text or b"").decode(errors="replace") for text in as_bytes]


@dataclass
class Words:
    """A tokenised batch of texts. Offsets index ``symbols``, which has one item per code point."""

    symbols: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    _sums: np.ndarray
    _inverse_powers: np.ndarray

    def __post_init__(self):
        # The words of text i are those from bounds[i] to bounds[i + 1].
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)
        self.owners = np.repeat(np.arange(len(self.counts)), self.counts)
        self.hashes = self.hash_between(self.starts, self.ends)

    def hash_between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return position-independent hashes of the symbols between pairs of offsets."""
        return mix64(
            (self._sums[ends] - self._sums[starts]) * self._inverse_powers[starts]
        )

    def strings(self, word_idx: np.ndarray) -> pa.Array:
        """Return the selected words as lower-case strings. Symbols must be code points."""
        text = self.symbols.tobytes().decode("utf-32-le")
        spans = zip(
            self.starts[word_idx].tolist(), self.ends[word_idx].tolist(), strict=True
        )
        return pa.array([text[start:end] for start, end in spans], pa.string())

    def spelled(
        self, word_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Flatten the selected words into characters, including each word's trailing separator.

        Returns each character's offset, the offset of the separator before that character's word,
        and each word's start index in the flattened array.
        """
        starts = self.starts[word_idx]
        lengths = self.ends[word_idx] - starts + 1
        return (
            concat_ranges(starts, lengths),
            np.repeat(starts - 1, lengths),
            np.cumsum(lengths) - lengths,
        )


class Tokeniser:
    """Splits texts into :class:`Words`. Caches lookup tables, so reuse one instance per task."""

    def __init__(self, alphabet: Alphabet):
        self._symbols = alphabet()
        self._powers = self._inverse_powers = np.empty(0, dtype=np.uint64)

    def split(self, texts: pa.Array) -> Words:
        """Tokenise all the texts in a single batch."""
        strings = decode_texts(texts)
        joined = "\n".join(["", *strings, ""])
        symbols = self._symbols.take(
            np.frombuffer(joined.encode("utf-32-le"), dtype=np.uint32)
        )
        boundaries = np.flatnonzero(np.diff(symbols != 0)) + 1

        size = len(symbols)
        if size > len(self._powers):
            self._powers, self._inverse_powers = (
                np.cumprod(np.full(size + size // 4, base, dtype=np.uint64))
                for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
            )
        prefix_sums = np.zeros(size + 1, dtype=np.uint64)
        np.multiply(symbols + 1, self._powers[:size], out=prefix_sums[1:])
        np.cumsum(prefix_sums, out=prefix_sums)
        text_starts = np.cumsum([1, *(len(string) + 1 for string in strings)])
        return Words(
            symbols,
            text_starts,
            boundaries[0::2],
            boundaries[1::2],
            prefix_sums,
            self._inverse_powers,
        )

    def chunks(
        self, texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
    ) -> Iterator[tuple[slice, Words]]:
        """Yield consecutive slices of whole texts, about ``chunk_bytes`` each, with their words."""
        lengths = pc.binary_length(texts).fill_null(0).to_numpy()
        chunk_ids = np.cumsum(lengths, dtype=np.int64) // chunk_bytes
        chunk_starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
        for start, end in pairwise([*chunk_starts, len(texts)]):
            yield slice(start, end), self.split(texts[start:end])


def tokenise_batches(
    batches: Iterator[pa.RecordBatch],
    alphabet: Alphabet,
    chunk_bytes: int = CHUNK_BYTES,
) -> Iterator[tuple[pa.RecordBatch, Words]]:
    """Yield a task's rows in chunks, each with its tokenised ``text`` column."""
    tokeniser = Tokeniser(alphabet)
    for batch in batches:
        for row_slice, words in tokeniser.chunks(batch["text"], chunk_bytes):
            yield batch[row_slice], words


def map_words(
    df: DataFrame,
    alphabet: Alphabet,
    func: Callable[[pa.RecordBatch, Words], dict],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each chunk and its words; it returns a column dict with any row count."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, words in tokenise_batches(batches, alphabet, chunk_bytes):
            yield pa.record_batch(func(chunk, words))

    return df.mapInArrow(run, schema)


def apply_text_udf(
    text: Column,
    alphabet: Alphabet,
    func: Callable[[Words], pa.Array],
    data_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Compute a column from the words of each text. Only the text column is sent to Python."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokeniser = Tokeniser(alphabet)
        for texts in batches:
            for _, words in tokeniser.chunks(texts, chunk_bytes):
                yield func(words)

    return F.arrow_udf(run, data_type)(text)
