"""Score documents by cross-entropy difference (Moore and Lewis, ACL 2010).

A target model is trained on selected documents and a background model on the whole corpus. Both
use the same vocabulary, order and smoothing, with the background counts scaled to the target's
size. A document's score is its mean per-token loss under the target model minus that under the
background model, so a lower score means the document is closer to the target.

Counts are exact and are never collected in one place. Each block of documents counts its own
n-grams and retrieves their corpus totals through a ``CountExchange``.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from playmart.llm import varints
from playmart.llm.arrays import list_sums, sizes_to_offsets, parent_indices, run_offsets
from playmart.llm.batches import (
    arrow_schema,
    flatten_lists,
    select_id_and_text,
    named,
    record_batch,
)
from playmart.llm.count_exchange import FAN_OUT, CountExchange
from playmart.llm.steps import working_space
from playmart.llm.vocabulary import Vocabulary
from playmart.operators.frames import aggregate_by
from playmart.warehouse.scratch import materialize

BLOCK_TOKENS = 1_000_000


@dataclass(frozen=True)
class NgramModel:
    """N-gram model settings. Each order is smoothed towards the next lower one with ``strength``
    pseudo-counts (a Dirichlet prior). Unigrams use add-one smoothing."""

    order: int = 2
    strength: float = 500.0


def cross_entropy_difference(
    docs: DataFrame,
    target_ids: DataFrame,
    vocabulary: Vocabulary,
    model: NgramModel = NgramModel(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_tokens: int = BLOCK_TOKENS,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Score each row, returning ``doc_id``, ``in_target``, ``n_tokens``, ``target_loss``,
    ``background_loss`` and their difference ``score``. Losses are in bits per token.

    ``target_ids`` lists the target documents in ``id_column``. Scoring is leave-one-out: a
    document's own counts are excluded, so being in the target gives no advantage. Texts are scored
    in full, including an end-of-text token. A null or blank text has no tokens and null losses. An
    empty target yields a uniform target model. Null ids are never in the target, duplicate rows are
    counted and scored each time, and other columns are ignored. ``block_tokens`` and ``fan_out``
    bound per-task memory and do not affect the result.
    """
    base = vocabulary.id_limit
    if model.order < 1 or base**model.order >= 2**63:
        raise ValueError(
            f"{base} ids allow no n-grams of order {model.order} in 63 bits"
        )

    with working_space(docs.sparkSession) as scratch:
        texts = select_id_and_text(docs, id_column, text_column)
        target = target_ids.select(named(id_column).alias("doc_id"))
        blocks = vocabulary.encode(texts, scratch, block_tokens, fan_out)
        target_flags = scratch.keep(_flag_target_documents(blocks, target))
        corpus_stats = target_flags.selectExpr(
            "count(*)", "sum(target_tokens)", "sum(all_tokens)"
        )
        n_blocks, *token_totals = corpus_stats.fillna(0).first()
        exchange = CountExchange(["in_target", "in_all"], n_blocks, fan_out)
        scores_ddl = (
            f"doc_id {dict(texts.dtypes)['doc_id']}, in_target boolean, n_tokens bigint,"
            " target_loss double, background_loss double"
        )
        scores_schema = arrow_schema(scores_ddl)

        def build_requests(batches):
            for batch in batches:
                for row, block_id in enumerate(batch["block"].to_pylist()):
                    block = _NgramBlock(batch.slice(row, 1), base, model)
                    yield from exchange.requests(
                        block_id, block.ngrams, block.counts()
                    ).to_batches()

        def score_block(stored, replies):
            block = _NgramBlock(stored, base, model)
            losses = block.losses(exchange.totals(block.ngrams, replies), *token_totals)
            return pa.table(record_batch(scores_schema, losses))

        blocks = blocks.join(target_flags.select("block", "in_target"), "block")
        replies = exchange.replies(
            blocks.mapInArrow(build_requests, exchange.request_ddl)
        )
        cogrouped = blocks.groupBy("block").cogroup(replies.groupBy("sender"))
        losses = cogrouped.applyInArrow(score_block, scores_ddl)
        return materialize(
            losses.selectExpr("*", "target_loss - background_loss AS score")
        )


def _flag_target_documents(blocks: DataFrame, target: DataFrame) -> DataFrame:
    """Return ``in_target`` flags and token counts per block. Token data stays out of the join."""
    exploded = blocks.selectExpr(
        "block", "posexplode(arrays_zip(doc_ids, sizes)) AS (place, doc)"
    )
    docs = exploded.selectExpr(
        "block", "place", "doc.doc_ids AS doc_id", "doc.sizes AS size"
    )
    flagged = docs.join(
        target.distinct().selectExpr("doc_id", "true AS chosen"), "doc_id", "left"
    )
    return aggregate_by(
        flagged.fillna({"chosen": False}),
        ["block"],
        in_target="sort_array(collect_list(struct(place, chosen))).chosen",
        target_tokens="sum(if(chosen, size, 0))",
        all_tokens="sum(size)",
    )


class _NgramBlock:
    """The n-grams of a stored block, each encoded as an integer with its token ids as digits."""

    def __init__(self, stored, base: int, model: NgramModel):
        self._stored = stored
        self._base = base
        self._model = model
        self._sizes = flatten_lists(stored["sizes"])
        self._in_target = flatten_lists(stored["in_target"])
        self._owners = parent_indices(self._sizes)
        token_ids = varints.decode(stored["ids"])[0].astype(np.min_scalar_type(base))
        token_indices = np.arange(len(token_ids))
        positions = token_indices - sizes_to_offsets(self._sizes)[self._owners]
        # The end-of-text token also serves as the context for the text's first token.
        self._previous = (
            token_indices - 1 + np.where(positions == 0, self._sizes[self._owners], 0)
        )

        # Per order: n-gram end indices sorted by n-gram, and the offsets of runs of equal n-grams.
        self._orders = []
        distinct_ngrams = []
        ngrams = token_ids
        for context_length in range(model.order):
            if context_length:
                ngrams = ngrams[self._previous].astype(np.int64) * base + token_ids
            ends = token_indices[positions + 1 >= context_length]
            ends = ends[np.argsort(ngrams[ends], kind="stable")]
            runs = run_offsets(ngrams[ends])
            self._orders.append((ends, runs))
            distinct_ngrams.append(ngrams[ends[runs[:-1]]])
        self.ngrams = np.concatenate(distinct_ngrams, dtype=np.int64)

    def counts(self) -> list[np.ndarray]:
        """Count each of the block's ``ngrams`` in its target documents and in all its documents."""
        target_mask = self._in_target[self._owners]
        in_target = [list_sums(target_mask[ends], runs) for ends, runs in self._orders]
        in_all = [np.diff(runs) for _, runs in self._orders]
        return [np.concatenate(in_target), np.concatenate(in_all)]

    def losses(
        self, corpus_counts: list[np.ndarray], target_tokens: int, all_tokens: int
    ) -> dict:
        """Compute each document's mean loss under both models from corpus-wide n-gram counts."""
        in_target, in_all = corpus_counts
        per_doc_counts = []
        for ends, runs in self._orders:
            run_lengths = np.diff(
                run_offsets(parent_indices(np.diff(runs)), self._owners[ends])
            )
            per_doc_counts.append(np.repeat(run_lengths, run_lengths))

        def compute_mean_loss(
            totals: np.ndarray, train_mask: np.ndarray, n_tokens: int
        ) -> pa.Array:
            scale = target_tokens / n_tokens if target_tokens else 1.0
            bits = -np.log2(
                self._probabilities(totals, per_doc_counts, train_mask, n_tokens, scale)
            )
            loss_sums = list_sums(bits, sizes_to_offsets(self._sizes), np.float64)
            return pa.array(
                loss_sums / np.maximum(self._sizes, 1), mask=self._sizes == 0
            )

        target_mask = self._in_target[self._owners]
        return {
            "doc_id": pc.list_flatten(self._stored["doc_ids"]).to_pylist(),
            "in_target": self._in_target,
            "n_tokens": self._sizes,
            "target_loss": compute_mean_loss(in_target, target_mask, target_tokens),
            "background_loss": compute_mean_loss(
                in_all, np.ones_like(target_mask), all_tokens
            ),
        }

    def _probabilities(
        self,
        totals: np.ndarray,
        per_doc_counts: list,
        train_mask: np.ndarray,
        n_tokens: int,
        scale: float,
    ) -> np.ndarray:
        """Return leave-one-out token probabilities under a model trained on ``n_tokens`` tokens.

        ``train_mask`` flags the tokens of this block that are part of the training data.
        """
        probabilities = np.full(len(train_mask), 1 / (self._base - 1))
        strength = self._base - 1
        context_counts = n_tokens - self._sizes[self._owners] * train_mask
        for (ends, runs), counts_in_doc in zip(self._orders, per_doc_counts):
            order_totals, totals = np.split(totals, [len(runs) - 1])
            counts = np.zeros(len(train_mask), np.int64)
            has_context = np.zeros(len(train_mask), bool)
            counts[ends] = (
                np.repeat(order_totals, np.diff(runs))
                - counts_in_doc * train_mask[ends]
            )
            has_context[ends] = True
            probabilities = scale * counts + strength * probabilities
            probabilities /= scale * context_counts * has_context + strength
            context_counts = counts[self._previous]
            strength = self._model.strength
        return probabilities
