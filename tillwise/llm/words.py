"""Vectorised tokenisation and hashing, run inside tasks on the UTF-8 bytes of an Arrow column."""

import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Approximate chunk size, which bounds the memory used by intermediate arrays. A longer text is never split.
CHUNK_BYTES = 2**19

WHITESPACE = " \t\n\v\f\r"
# Unicode name prefixes of characters whose scripts are written without spaces.
_UNSPACED_SCRIPTS = ("CJK", "HIRAGANA", "KATAKANA")
_HASH_BASE = 0x9E3779B97F4A7C15


def chunk_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty slices that each hold about ``CHUNK_BYTES`` of ``column``."""
    # Freeing one large block makes glibc reuse the intermediate arrays' memory instead of remapping it for each slice.
    np.empty(2**25 - 2**13, np.uint8)
    for batch in batches:
        byte_offsets = lengths_to_offsets(
            pc.binary_length(batch[column]).fill_null(0).to_numpy()
        )[:-1]
        chunk_starts = np.flatnonzero(mark_run_starts(byte_offsets // CHUNK_BYTES))
        yield from (
            batch.slice(start, stop - start)
            for start, stop in pairwise([*chunk_starts, len(batch)])
        )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one in any column."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes of all texts as one array, plus each text's offset into it. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of ``flatten_bytes``."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def to_list_array(
    values: np.ndarray | pa.Array, row_idx: np.ndarray, num_rows: int
) -> pa.Array:
    """Group ``values`` into one list per row. The values must be sorted by ``row_idx``."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_idx, np.arange(num_rows + 1)), values
    )


def slice_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
    """Return the given spans of ``data`` as bytes. Spans may overlap."""
    raw_bytes = data.tobytes()
    return [raw_bytes[start:end] for start, end in zip(starts.tolist(), ends.tolist())]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_spans(
    values: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice
) -> np.ndarray:
    """Return a 64-bit polynomial hash of each span of bytes or word hashes. Cost is independent of span length."""
    powers = np.full(len(values) + 1, _HASH_BASE, np.uint64)
    powers.cumprod(out=powers)
    prefix_sums = np.ones(len(values) + 1, np.uint64)
    prefix_sums[1:] += values
    np.cumsum(np.multiply(prefix_sums, powers, out=prefix_sums), out=prefix_sums)
    return mix64(
        (prefix_sums[ends] - prefix_sums[starts])
        * powers[::-1][starts]
        * np.uint64(pow(_HASH_BASE, -len(values), 2**64))
    )


def windows(
    offsets: np.ndarray, width: int, keep_short: bool = False
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the run index, start and end of every sliding window of ``width`` items within a run.

    With ``keep_short``, a non-empty run shorter than ``width`` produces a single window.
    """
    lengths = np.diff(offsets)
    counts = np.maximum(lengths - width + 1, (lengths > 0) & keep_short)
    starts = concat_ranges(offsets[:-1], counts)
    return (
        np.repeat(np.arange(len(counts)), counts),
        starts,
        starts + np.repeat(np.minimum(lengths, width), counts),
    )


class HashIndex:
    """Looks up hashes in sorted, distinct ``keys`` by scanning only the bucket with the same leading bits."""

    def __init__(self, keys: np.ndarray):
        self._shift = 64 - (len(keys).bit_length() + 2)
        self._keys = np.append(keys, np.iinfo(np.uint64).max)
        prefixes = np.arange(2 ** (64 - self._shift), dtype=np.uint64)
        self._first = np.searchsorted(keys, prefixes << self._shift).astype(np.int32)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the position of each hash in the keys, or -1 if it is missing."""
        positions = self._first[(hashes >> self._shift).view(np.int64)]
        pending_idx = np.flatnonzero(self._keys[positions] < hashes)
        while len(pending_idx):
            positions[pending_idx] += 1
            pending_idx = pending_idx[
                self._keys[positions[pending_idx]] < hashes[pending_idx]
            ]
        return np.where(
            (self._keys[positions] == hashes) & (positions < len(self._keys) - 1),
            positions,
            -1,
        )


@dataclass(frozen=True)
class Words:
    """Word spans in ``data``. The words of text ``i`` are indexed from ``offsets[i]`` to ``offsets[i + 1]``, exclusive."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace, without normalising them."""
        data, text_offsets = flatten_bytes(texts)
        return cls._runs(
            data, text_offsets, (data != 32) & ((data < 9) | (data > 13)), text_offsets
        )

    @classmethod
    def terms(cls, texts: pa.Array) -> "Words":
        """Tokenise texts into lower-cased runs of letters and digits. Each Chinese or Japanese character is one term."""
        data, text_offsets = flatten_bytes(pc.utf8_lower(texts))
        non_ascii_idx = np.flatnonzero(data >= 0x80)
        char_offsets = np.append(
            np.flatnonzero(data[non_ascii_idx] >= 0xC0), len(non_ascii_idx)
        )
        encoded = to_binary_array(data[non_ascii_idx], char_offsets).dictionary_encode()
        alphabet = [character.decode() for character in encoded.dictionary.to_pylist()]
        codes = encoded.indices.to_numpy()
        is_word_char = np.array(
            [unicodedata.category(character)[0] in "LMN" for character in alphabet],
            bool,
        )[codes]
        is_unspaced = np.array(
            [
                unicodedata.name(character, "").startswith(_UNSPACED_SCRIPTS)
                for character in alphabet
            ],
            bool,
        )[codes]
        is_word_byte = ((data >= ord("a")) & (data <= ord("z"))) | (
            (data >= ord("0")) & (data <= ord("9"))
        )
        is_word_byte[non_ascii_idx] = np.repeat(is_word_char, np.diff(char_offsets))
        breaks = np.concatenate(
            [
                text_offsets,
                non_ascii_idx[char_offsets[:-1][is_unspaced]],
                non_ascii_idx[char_offsets[1:][is_unspaced] - 1] + 1,
            ]
        )
        return cls._runs(data, text_offsets, is_word_byte, breaks)

    @classmethod
    def _runs(
        cls,
        data: np.ndarray,
        text_offsets: np.ndarray,
        is_word_byte: np.ndarray,
        breaks: np.ndarray,
    ) -> "Words":
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[breaks] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        return cls(
            data,
            starts,
            np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1,
            np.searchsorted(starts, text_offsets),
        )

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def hashes(self) -> np.ndarray:
        """Return an unsigned 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.ends)

    def character_spans(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's start and end offsets in its source text, in code points."""
        continuation_idx = np.flatnonzero((self.data & 0xC0) == 0x80)
        text_starts = lengths_to_offsets(pc.utf8_length(texts).fill_null(0).to_numpy())[
            self.owners()
        ]
        starts, ends = (
            byte_offsets - np.searchsorted(continuation_idx, byte_offsets)
            for byte_offsets in (self.starts, self.ends)
        )
        return starts - text_starts, ends - text_starts

    def spaced(self) -> "Words":
        """Return the same words in a new buffer, with exactly one space after each."""
        lengths = self.ends - self.starts + 1
        word_offsets = lengths_to_offsets(lengths)
        data = self.data.take(concat_ranges(self.starts, lengths), mode="clip")
        data[word_offsets[1:] - 1] = ord(" ")
        return Words(data, word_offsets[:-1], word_offsets[1:] - 1, self.offsets)
