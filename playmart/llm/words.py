"""Vectorized tokenization that stores words as buffer offsets instead of Python strings."""

import string
import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playmart.llm.arrays import (
    list_sums,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    mix64,
)
from playmart.llm.batches import to_binary_array

WHITE_SPACE = b" \t\n\v\f\r"

_GAP, _LETTER, _MARK = 0, 1, 2
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_NON_WHITESPACE_MASK = bytes(byte not in WHITE_SPACE for byte in range(256))
_BYTE_CLASSES = bytes(
    _GAP if byte <= ord(" ") else _MARK if chr(byte) in string.punctuation else _LETTER
    for byte in range(256)
)


@dataclass(frozen=True)
class TextBytes:
    """A buffer of concatenated, newline-terminated UTF-8 texts. Nulls are treated as empty."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "TextBytes":
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", "\n"
        )
        _, offset_buffer, data = terminated.buffers()
        offsets = np.frombuffer(offset_buffer, np.int32, len(terminated) + 1).astype(
            np.int64
        )
        return cls(data[: offsets[-1]].to_pybytes(), offsets)

    def translated(self, table: bytes | None = None) -> np.ndarray:
        """Return the bytes as an array, optionally mapped through a 256-entry lookup table."""
        return np.frombuffer(self.data.translate(table), np.uint8)

    def count(self, byte_set: bytes) -> np.ndarray:
        """Count the bytes of each text that are in ``byte_set``."""
        matches = self.translated(bytes(byte in byte_set for byte in range(256)))
        return list_sums(matches, self.offsets, np.int32).astype(np.int64) - (
            b"\n" in byte_set
        )


@dataclass(frozen=True)
class Words:
    """Tokenized texts. Word ``n`` is ``data[starts[n]:ends[n]]``; ``counts`` is words per text."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> "Words":
        """Tokenize on ASCII whitespace."""
        source = TextBytes.of(texts)
        return cls._where(source, source.translated(_NON_WHITESPACE_MASK).view(bool))

    @classmethod
    def folded(cls, texts: pa.Array) -> "Words":
        """Tokenize into case-folded alphanumeric runs."""
        source = TextBytes.of(pc.replace_substring(pc.utf8_lower(texts), "ß", "ss"))
        return cls._where(source, _classify_bytes(source) == _LETTER)

    @classmethod
    def and_marks(cls, texts: pa.Array) -> "Words":
        """Tokenize into alphanumeric runs and runs of punctuation and symbols."""
        source = TextBytes.of(texts)
        classes = _classify_bytes(source)
        boundaries = np.flatnonzero(np.diff(classes, prepend=np.uint8(_GAP)) != 0)
        token_runs = np.flatnonzero(classes[boundaries] != _GAP)
        return cls._at(source, boundaries[token_runs], boundaries[token_runs + 1])

    @classmethod
    def _where(cls, source: TextBytes, in_word: np.ndarray) -> "Words":
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        return cls._at(source, boundaries[0::2].copy(), boundaries[1::2].copy())

    @classmethod
    def _at(cls, source: TextBytes, starts: np.ndarray, ends: np.ndarray) -> "Words":
        return cls(
            source.data, starts, ends, np.diff(np.searchsorted(starts, source.offsets))
        )

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def offsets(self) -> np.ndarray:
        """The index of each text's first word, followed by the total word count."""
        return sizes_to_offsets(self.counts)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return parent_indices(self.counts)

    def only(self, text_mask: np.ndarray) -> "Words":
        """Return the words of the texts selected by a boolean mask."""
        word_mask = np.repeat(text_mask, self.counts)
        return Words(
            self.data,
            self.starts[word_mask],
            self.ends[word_mask],
            self.counts[text_mask],
        )

    def cut_between(self, before: bytes, after: bytes) -> "Words":
        """Split words wherever a byte in ``before`` is followed by a byte in ``after``."""
        table = bytes((byte in before) + 2 * (byte in after) for byte in range(256))
        classes = np.frombuffer(self.data.translate(table), np.uint8)
        splits = np.flatnonzero((classes[:-1] == 1) & (classes[1:] == 2)) + 1
        starts, ends = (
            np.sort(np.append(bounds, splits)) for bounds in (self.starts, self.ends)
        )
        text_starts = np.append(self.starts, len(self.data))[self.offsets]
        return Words(
            self.data, starts, ends, np.diff(np.searchsorted(starts, text_starts))
        )

    def strings(self) -> pa.StringArray:
        """Return the words as an Arrow string array."""
        bounds = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        words_and_gaps = to_binary_array(np.frombuffer(self.data, np.uint8), bounds)
        return words_and_gaps.take(np.arange(0, 2 * len(self), 2)).view(pa.string())

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash over all the bytes of each word, eight bytes at a time."""
        uint64_view = np.ndarray(len(self.data), "<u8", self.data + bytes(8), strides=1)

        def read_chunks(positions: np.ndarray, ends: np.ndarray) -> np.ndarray:
            excess_bytes = np.maximum(positions + 8 - ends, 0)
            return uint64_view[positions] << (8 * excess_bytes).view(np.uint64)

        lengths = self.ends - self.starts
        hashes = (
            read_chunks(self.starts, self.ends)
            + lengths.view(np.uint64) * _HASH_MULTIPLIER
        )
        long_idx = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_idx] - 1) // 8
        word_idx = np.repeat(long_idx, tail_counts)
        chunk_idx = concat_ranges(np.ones_like(tail_counts), tail_counts)
        tail_chunks = read_chunks(
            self.starts[word_idx] + 8 * chunk_idx, self.ends[word_idx]
        )
        tail_chunks = mix64(tail_chunks + chunk_idx.view(np.uint64) * _HASH_MULTIPLIER)
        hashes[long_idx] += list_sums(
            tail_chunks, sizes_to_offsets(tail_counts), np.uint64
        )
        return mix64(hashes)

    def shingles(self, width: int, hashes: np.ndarray | None = None) -> np.ndarray:
        """Hash the ``width``-word shingle starting at each word, truncated at its text's end."""
        hashes = self.hashes() if hashes is None else hashes
        shifted, shingles = hashes.copy(), hashes.copy()
        last_word_idx = self.offsets[1:][self.counts > 0] - 1
        for _ in range(width - 1):
            shifted[:-1] = shifted[1:]
            shifted[last_word_idx] = 0
            shingles *= _HASH_MULTIPLIER
            shingles += shifted
        return mix64(shingles)

    def window_counts(self, width: int) -> np.ndarray:
        """Count the sliding windows of ``width`` words in each text."""
        return np.maximum(self.counts - width + 1, 0)

    def first(self, counts: np.ndarray) -> np.ndarray:
        """Return the indices of the first ``counts[i]`` words of each text ``i``."""
        return concat_ranges(self.offsets[:-1], counts)


def _classify_bytes(source: TextBytes) -> np.ndarray:
    """Classify each byte by its character: whitespace, alphanumeric, or punctuation/symbol."""
    data = source.translated()
    classes = source.translated(_BYTE_CLASSES).copy()
    lead_idx = np.flatnonzero(data >= 0xC2)
    sizes = 2 + (data[lead_idx] >= 0xE0) + (data[lead_idx] >= 0xF0)
    uint32_view = np.ndarray(len(data), "<u4", source.data + bytes(4), strides=1)
    encoded = uint32_view[lead_idx] & ((1 << 8 * sizes) - 1)
    chars_by_class = {_GAP: [], _MARK: [], _LETTER: []}
    for value in pc.unique(pa.array(encoded)).to_pylist():
        category = unicodedata.category(
            value.to_bytes(4, "little").decode(errors="replace")[0]
        )
        char_class = (
            _GAP if category[0] in "ZC" else _MARK if category[0] in "PS" else _LETTER
        )
        chars_by_class[char_class].append(value)
    for char_class in (_GAP, _MARK):
        in_class = np.isin(encoded, chars_by_class[char_class])
        classes[concat_ranges(lead_idx[in_class], sizes[in_class])] = char_class
    return classes
