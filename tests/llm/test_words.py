"""Tests for the NumPy helpers against pure Python reference implementations."""

import re
import unicodedata
from itertools import groupby

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from playmart.llm import varints
from playmart.llm.arrays import sizes_to_offsets
from playmart.llm.batches import slice_batches
from playmart.llm.words import Words
from tests.llm.support import words_of

fast_settings = settings(
    max_examples=60, deadline=None, database=None, derandomize=True
)
text_lists = st.lists(
    st.none() | st.text("ab \n\t,é’\xa0🎵\x00") | st.text(), max_size=6
)


def to_word_lists(words: Words) -> list[list[str]]:
    strings = words.strings().to_pylist()
    offsets = words.offsets
    return [strings[start:end] for start, end in zip(offsets, offsets[1:])]


def kind_of(character: str) -> str:
    category = "L" if character == "\x7f" else unicodedata.category(character)[0]
    return "gap" if category in "ZC" else "mark" if category in "PS" else "letter"


@fast_settings
@given(text_lists)
def test_splits_words_on_whitespace_or_character_class_boundaries(texts):
    column = pa.array(["skipped", *texts], pa.string())[1:]
    assert to_word_lists(Words.between_spaces(column)) == list(map(words_of, texts))
    runs = [
        [(kind, "".join(run)) for kind, run in groupby(text or "", kind_of)]
        for text in texts
    ]
    assert to_word_lists(Words.and_marks(column)) == [
        [w for k, w in r if k != "gap"] for r in runs
    ]


def test_normalized_words_ignore_case_and_punctuation():
    texts = pa.array(["“STRASSE”, Él—42!", "straße él 42"])
    assert to_word_lists(Words.folded(texts)) == [["strasse", "él", "42"]] * 2


def test_hashes_distinguish_words_by_any_byte_or_length():
    words = ["a" * n for n in range(1, 40)] + ["\x00" * n for n in range(1, 20)]
    words += ["a" * n + "b" + "a" * (30 - n) for n in range(31)] + ["1234567812345679"]
    hashes = Words.between_spaces(pa.array([" ".join(words), " ".join(words)])).hashes()
    assert len(set(hashes)) == len(words)
    assert (hashes[: len(words)] == hashes[len(words) :]).all()


def test_shingles_are_order_sensitive_and_stop_at_text_boundaries():
    shingles = Words.between_spaces(pa.array(["a b", "b a b", "", "c"])).shingles(3)
    assert shingles[0] == shingles[3] and shingles[1] == shingles[4]
    assert len(set(shingles)) == 4


def test_slice_batches_keeps_rows_intact():
    texts = [None, "a" * 25, "", "bb", "c" * 9, "d" * 9, None]
    batch = pa.record_batch({"text": texts})
    chunks = [chunk["text"].to_pylist() for chunk in slice_batches([batch], size=10)]
    assert sum(chunks, []) == texts and len(chunks) > 2
    assert all(
        len(re.sub("a", "", "".join(filter(None, chunk)))) < 20 for chunk in chunks
    )


@fast_settings
@given(st.lists(st.lists(st.integers(0, 2**63 - 1), min_size=1).map(sorted)))
def test_varints_round_trip(lists):
    values = np.array(sum(lists, []), np.int64)
    offsets = sizes_to_offsets(list(map(len, lists)))
    codecs = (varints.encode, varints.decode), (
        varints.encode_ascending,
        varints.decode_ascending,
    )
    for encode, decode in codecs:
        decoded = decode(encode(values, offsets))
        assert [array.tolist() for array in decoded] == [
            values.tolist(),
            offsets.tolist(),
        ]
