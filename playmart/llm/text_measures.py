"""Lazily computed text metrics used by the quality rules."""

import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playmart.llm.arrays import list_sums, parent_indices, run_offsets, mix64
from playmart.llm.words import WHITE_SPACE, TextBytes, Words

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8

_CAPITALS = string.ascii_uppercase.encode()
# UTF-8 lead bytes of non-ASCII characters, excluding the symbol and emoji blocks.
_LETTER_LEAD_BYTES = bytes(set(range(0xC3, 0xF0)) - {0xE2})


class TextMeasures:
    """Cached ``MEASURES`` for a batch of texts. ``measures[name]`` returns one count per text."""

    def __init__(
        self, texts: pa.Array, words: Words | None = None, cache: dict | None = None
    ):
        self.texts = texts.fill_null("")
        self.words = Words.between_spaces(texts) if words is None else words
        self._known = cache or {}

    def __getitem__(self, name: str) -> np.ndarray:
        if name not in self._known:
            self._known.update(MEASURES[name](self))
        return self._known[name]

    def only(self, texts: np.ndarray) -> "TextMeasures":
        """Filter the batch by the boolean mask ``texts``, preserving cached metrics."""
        cache = {name: counts[texts] for name, counts in self._known.items()}
        return TextMeasures(self.texts.filter(texts), self.words.only(texts), cache)


def _words(of: TextMeasures) -> dict:
    return {"n_words": of.words.counts}


def _count_word_chars(of: TextMeasures) -> dict:
    n_chars = pc.utf8_length(of.texts).to_numpy()
    return {"word_chars": n_chars - TextBytes.of(of.texts).count(WHITE_SPACE)}


def _count_symbols(of: TextMeasures) -> dict:
    return {"n_symbols": TextBytes.of(of.texts).count(SYMBOLS)}


def _count_letters(of: TextMeasures) -> dict:
    letters = string.ascii_letters.encode() + _LETTER_LEAD_BYTES
    return {"n_letters": TextBytes.of(of.texts).count(letters)}


def _count_capitals(of: TextMeasures) -> dict:
    return {"n_capitals": TextBytes.of(of.texts).count(_CAPITALS)}


def _count_lines(of: TextMeasures) -> dict:
    """Count non-blank lines, and those that duplicate an earlier line in the same text."""
    line_lists = pc.split_pattern(of.texts, "\n")
    non_blank = pc.not_equal(
        pc.ascii_ltrim(line_lists.flatten(), WHITE_SPACE.decode()), ""
    )
    text_idx = pc.list_parent_indices(line_lists).filter(non_blank).to_numpy()
    line_ids = (
        line_lists.flatten().filter(non_blank).dictionary_encode().indices.to_numpy()
    )
    order = np.lexsort((line_ids, text_idx))
    run_text_idx = text_idx[run_offsets(text_idx, line_ids[order])[:-1]]
    n_lines = np.bincount(text_idx, minlength=len(of.texts))
    n_distinct = np.bincount(run_text_idx, minlength=len(of.texts))
    return {"n_lines": n_lines, "n_dup_lines": n_lines - n_distinct}


def _count_consecutive_repeats(of: TextMeasures) -> dict:
    """Count words that are identical to the preceding word."""
    text_idx = of.words.owners
    run_text_idx = text_idx[run_offsets(text_idx, of.words.hashes())[:-1]]
    return {
        "n_echo_words": of.words.counts
        - np.bincount(run_text_idx, minlength=len(of.texts))
    }


def _count_repeated_ngram_words(of: TextMeasures) -> dict:
    """Count words covered by an n-gram that occurs more than once in the same text."""
    words = of.words
    counts = words.window_counts(REPEAT_WINDOW)
    starts = words.first(counts)
    ngram_hashes = words.shingles(REPEAT_WINDOW)[starts] ^ mix64(parent_indices(counts))
    order = np.argsort(ngram_hashes)
    run_lengths = np.diff(run_offsets(ngram_hashes[order]))
    repeat_starts = starts[order[np.repeat(run_lengths > 1, run_lengths)]]
    deltas = np.zeros(len(words) + 1, np.int8)
    deltas[repeat_starts] += 1
    deltas[repeat_starts + REPEAT_WINDOW] -= 1
    return {
        "n_repeat_words": list_sums(np.cumsum(deltas, dtype=np.int8) > 0, words.offsets)
    }


MEASURES: dict[str, Callable[[TextMeasures], dict]] = {
    "n_words": _words,
    "word_chars": _count_word_chars,
    "n_symbols": _count_symbols,
    "n_letters": _count_letters,
    "n_capitals": _count_capitals,
    "n_lines": _count_lines,
    "n_dup_lines": _count_lines,
    "n_echo_words": _count_consecutive_repeats,
    "n_repeat_words": _count_repeated_ngram_words,
}
