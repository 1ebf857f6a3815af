"""Build the vocabulary shared by two language models and encode texts as token IDs.

The vocabulary is a distributed table of any size and is never collected. Each block of documents
looks up the IDs of its own words through a ``CountExchange``, keyed by 63-bit word hashes.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, monotonically_increasing_id

from playmart.llm import varints
from playmart.llm.arrays import sizes_to_offsets
from playmart.llm.batches import (
    arrow_schema,
    to_list_array,
    flatten_lists,
    named,
    record_batch,
    slice_batches,
)
from playmart.llm.count_exchange import CountExchange
from playmart.llm.steps import working_space
from playmart.llm.words import Words
from playmart.operators.frames import aggregate_by
from playmart.operators.ids import add_global_row_number
from playmart.warehouse.scratch import Scratch

# IDs are nonzero, so packing an n-gram's IDs as the digits of an integer also encodes its order.
UNKNOWN, END_OF_TEXT, FIRST_WORD = 1, 2, 3

_COUNT_SLICE_BYTES = 8 * 2**20
_BYTES_PER_TOKEN = 5
_WORDS_PER_SENDER = 100_000


@dataclass(frozen=True)
class Vocabulary:
    """A table of ``size`` tokens (words and punctuation runs) with columns ``word`` and ``id``.

    The most frequent tokens get the lowest IDs, which take the fewest bytes to store and shuffle.
    """

    words: DataFrame
    size: int

    @property
    def id_limit(self) -> int:
        return FIRST_WORD + self.size

    def encode(
        self, texts: DataFrame, scratch: Scratch, block_tokens: int, fan_out: int
    ) -> DataFrame:
        """Materialize one row per ``block`` of texts, with ``doc_ids``, concatenated varint ``ids``
        and per-text ID counts in ``sizes``. Each text that has tokens ends with ``END_OF_TEXT``.
        """
        with Scratch(texts.sparkSession) as temp_scratch:
            blocks = temp_scratch.keep(_tokenize_into_blocks(texts, block_tokens))
            n_shards = -(-self.size // _WORDS_PER_SENDER)
            exchange = CountExchange(["id"], blocks.count() + n_shards, fan_out)
            ddl = f"block bigint, {_documents_ddl(texts)}, ids binary"
            schema = arrow_schema(ddl)

            def encode_block(block, replies):
                keys, inverse = np.unique(
                    _decode_keys(block["keys"][0]), return_inverse=True
                )
                (word_ids,) = exchange.totals(keys, replies)
                ids = np.maximum(word_ids, UNKNOWN)[inverse][
                    varints.decode(block["places"])[0]
                ]
                counts = flatten_lists(block["sizes"])
                ids = np.insert(
                    ids, sizes_to_offsets(counts)[1:][counts > 0], END_OF_TEXT
                )
                columns = {
                    **block.select(["block", "doc_ids"]).to_pydict(),
                    "sizes": to_list_array(counts + (counts > 0), [0, len(counts)]),
                    "ids": varints.encode(ids, np.array([0, len(ids)])),
                }
                return pa.table(record_batch(schema, columns))

            replies = _look_up_word_ids(blocks, self.words, n_shards, exchange)
            cogrouped = blocks.groupBy("block").cogroup(replies.groupBy("sender"))
            return scratch.keep(cogrouped.applyInArrow(encode_block, ddl))


def learn_vocabulary(
    docs: DataFrame, *, min_count: int = 2, text_column: str = "text"
) -> Vocabulary:
    """Build a vocabulary of tokens seen at least ``min_count`` times. Others map to ``UNKNOWN``.

    IDs are assigned by descending frequency, with ties broken alphabetically.
    """
    ddl = "word string, uses bigint"
    schema = arrow_schema(ddl)

    def count_words(batches):
        for batch in slice_batches(batches, size=_COUNT_SLICE_BYTES):
            tokens = (
                Words.and_marks(chunk["text"]).strings()
                for chunk in slice_batches([batch])
            )
            words, counts = pc.value_counts(pa.chunked_array(tokens)).flatten()
            yield record_batch(schema, {"word": words, "uses": counts})

    texts = docs.select(named(text_column).cast("string").alias("text"))
    word_counts = aggregate_by(
        texts.mapInArrow(count_words, ddl), ["word"], uses="sum(uses)"
    )
    with working_space(docs.sparkSession) as scratch:
        frequent = scratch.keep(word_counts.filter(f"uses >= {min_count}"))
        ranked = add_global_row_number(
            frequent, [desc("uses"), "word"], Scratch(docs.sparkSession)
        )
    words = ranked.selectExpr("word", f"position + {FIRST_WORD} AS id")
    return Vocabulary(words, words.count())


def _hash_words(words: Words) -> np.ndarray:
    return (words.hashes() >> np.uint64(1)).view(np.int64)


def _decode_keys(keys: pa.BinaryScalar) -> np.ndarray:
    return np.frombuffer(keys.as_py(), np.int64)


def _documents_ddl(texts: DataFrame) -> str:
    return f"doc_ids array<{dict(texts.dtypes)['doc_id']}>, sizes array<bigint>"


def _tokenize_into_blocks(texts: DataFrame, block_tokens: int) -> DataFrame:
    """Tokenize documents into one dictionary-encoded row per ``block``, without a shuffle.
    ``keys`` holds the distinct word hashes and ``places`` each token's index into them.
    """
    ddl = f"{_documents_ddl(texts)}, keys binary, places binary"
    schema = arrow_schema(ddl)

    def tokenize(batches):
        for batch in slice_batches(batches, size=block_tokens * _BYTES_PER_TOKEN):
            tokens = (
                Words.and_marks(chunk["text"]) for chunk in slice_batches([batch])
            )
            keys, sizes = map(
                np.concatenate,
                zip(*((_hash_words(words), words.counts) for words in tokens)),
            )
            encoded = pa.array(keys).dictionary_encode()
            block_offsets = [0, len(batch)]
            columns = {
                "doc_ids": to_list_array(batch["doc_id"], block_offsets),
                "sizes": to_list_array(sizes, block_offsets),
                "keys": [encoded.dictionary.to_numpy().tobytes()],
                "places": varints.encode(
                    encoded.indices.to_numpy(), np.array([0, len(keys)])
                ),
            }
            yield record_batch(schema, columns)

    return texts.mapInArrow(tokenize, ddl).withColumn(
        "block", monotonically_increasing_id()
    )


def _look_up_word_ids(
    blocks: DataFrame, words: DataFrame, n_shards: int, exchange: CountExchange
) -> DataFrame:
    """Return exchange replies with each block's word IDs, using zero for out-of-vocabulary words.

    Blocks send zeros and the vocabulary shards send IDs, so the sum for each key is its ID.
    """

    def build_block_requests(batches):
        for batch in batches:
            for block_id, encoded_keys in zip(
                batch["block"].to_pylist(), batch["keys"]
            ):
                keys = np.sort(_decode_keys(encoded_keys))
                yield from exchange.requests(
                    block_id, keys, [np.zeros_like(keys)]
                ).to_batches()

    def build_vocab_requests(shard):
        shard_words = Words.between_spaces(shard["word"].combine_chunks())
        keys, first_idx = np.unique(_hash_words(shard_words), return_index=True)
        return exchange.requests(
            shard["part"][0].as_py(), keys, [shard["id"].to_numpy()[first_idx]]
        )

    block_requests = blocks.select("block", "keys").mapInArrow(
        build_block_requests, exchange.request_ddl
    )
    shards = words.selectExpr("*", f"-1 - id % {max(n_shards, 1)} AS part").groupBy(
        "part"
    )
    vocab_requests = shards.applyInArrow(build_vocab_requests, exchange.request_ddl)
    return exchange.replies(block_requests.union(vocab_requests)).filter("sender >= 0")
