"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from itertools import batched
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from playmart.llm.arrays import (
    list_sums,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
)
from playmart.llm.batches import (
    arrow_schema,
    to_binary_array,
    to_list_array,
    flatten_lists,
    select_id_and_text,
    list_sizes,
    record_batch,
    broadcast_with_code,
    slice_batches,
)
from playmart.llm.words import WHITE_SPACE, Words

REMEMBERED_WORDS = 1_000_000

_PIECES = "doc_id {}, piece int, start bigint, length bigint, ids binary"
_SLICE_BYTES = 2 * 2**20
_WORDS_PER_CALL = 1_000
_MARKS = ".,;:!?#$%&*)"
_TRIAL_WORDS = [
    "It's",
    "a",
    "Trial",
    "of",
    "unsplittablenesses",
    "...",
    "12",
    "3.4",
    "'s",
    "end",
]
_TRIAL_WORDS += [
    "naïve",
    "ΟΔΟΣ",
    "\u0301",
    *(f"to{mark}B{mark}{mark}" for mark in _MARKS),
]


class TextEncoder:
    """Encode texts as token ids, without adding special tokens.

    If a check on sample text shows that the tokenizer drops whitespace and splits on it and before
    punctuation, a word's ids are independent of context and can be cached. Only cache misses are
    then encoded, and plain lowercase words go directly to the tokenizer's model, which is many
    times faster. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        separators = [*WHITE_SPACE.decode(), "  \n\n"]
        self.works_by_word = all(
            self._encode_by_word(pa.array([sample]))[0].tolist()
            == self._encode_whole(sample)
            for sample in (
                sep + sep.join(_TRIAL_WORDS + added_tokens) + sep for sep in separators
            )
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if self.works_by_word:
            return self._encode_by_word(texts)
        ids_per_text = (self._encode_whole(text or "") for text in texts.to_pylist())
        ids = pa.array(ids_per_text, self._ids.type)
        return flatten_lists(ids), list_sizes(ids)

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Words.between_spaces(texts).cut_between(
            ascii_letters.encode(), _MARKS.encode()
        )
        encoded = words.strings().dictionary_encode()
        ids = self._ids_of(encoded.dictionary).take(encoded.indices)
        return flatten_lists(ids), list_sums(list_sizes(ids), words.offsets)

    def _ids_of(self, distinct_words: pa.Array) -> pa.ListArray:
        if (
            len(self._words) > REMEMBERED_WORDS
            or self._words.nbytes > 32 * REMEMBERED_WORDS
        ):
            # Evict the newer half of the cache, since frequent words tend to be cached first.
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        hits = pc.index_in(self._words, value_set=distinct_words)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[hits.drop_null().to_numpy()] = pc.indices_nonzero(
            hits.is_valid()
        ).to_numpy()
        is_plain = pc.and_(
            pc.ascii_is_alpha(distinct_words), pc.ascii_is_lower(distinct_words)
        )
        is_plain = is_plain.to_numpy(zero_copy_only=False)
        is_new = cache_indices < 0
        words, ids = [self._words], [self._ids]
        for mask, encode in (
            (is_plain, self._encode_plain),
            (~is_plain, self._encode_words),
        ):
            new_words = distinct_words.filter(is_new & mask)
            cache_indices[is_new & mask] = sum(map(len, words)) + np.arange(
                len(new_words)
            )
            words.append(new_words)
            ids += [
                encode(list(batch))
                for batch in batched(new_words.to_pylist(), _WORDS_PER_CALL)
            ]
        self._words, self._ids = pa.concat_arrays(words), pa.concat_arrays(ids)
        return self._ids.take(cache_indices)

    def _encode_plain(self, words: list[str]) -> pa.ListArray:
        tokenize = self._tokenizer.model.tokenize
        return pa.array(
            [[token.id for token in tokenize(word)] for word in words], self._ids.type
        )

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        sizes = np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(words))
        return to_list_array(np.array(encoding.ids, np.uint32), sizes_to_offsets(sizes))

    def _encode_whole(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    capacity: int,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split into pieces of up to ``capacity`` tokens.

    The output columns are ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the
    document), ``length`` and ``ids`` (little-endian uint32). A null or empty text yields one piece
    containing only ``end_id``. Duplicate rows are processed separately; other columns are ignored.
    ``tokenizer_file`` is a ``tokenizers`` JSON file and only needs to exist on the driver.
    """
    texts = select_id_and_text(docs, id_column, text_column)
    ddl = _PIECES.format(texts.schema["doc_id"].dataType.simpleString())
    schema = arrow_schema(ddl)
    # Each worker deserializes a broadcast once, so its word cache is reused across tasks.
    encoder = broadcast_with_code(
        docs.sparkSession, TextEncoder(Tokenizer.from_file(tokenizer_file))
    )

    def tokenize_partition(batches):
        for batch in slice_batches(batches, size=_SLICE_BYTES):
            ids, sizes = encoder.value.encode(batch["text"])
            ids = np.insert(ids, np.cumsum(sizes), end_id).astype("<u4")
            sizes = sizes + 1
            n_pieces = -(-sizes // capacity)
            doc_indices = parent_indices(n_pieces)
            piece_indices = concat_ranges(np.zeros_like(n_pieces), n_pieces)
            lengths = np.minimum(
                sizes[doc_indices] - piece_indices * capacity, capacity
            )
            columns = {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": piece_indices,
                "start": piece_indices * capacity,
                "length": lengths,
                "ids": to_binary_array(ids, sizes_to_offsets(lengths)),
            }
            yield record_batch(schema, columns)

    return texts.mapInArrow(tokenize_partition, ddl)
