"""Test cross-entropy losses against leave-one-out reference models refit for each document."""

import math
import random
from collections import Counter

import pyarrow as pa
import pytest

from playmart.llm.cross_entropy import NgramModel, cross_entropy_difference
from playmart.llm.vocabulary import FIRST_WORD, learn_vocabulary
from playmart.llm.words import Words
from tests.llm.support import create_documents_df, generate_words, with_edge_case_rows
from tests.support import to_multiset


def reference_tokenize(text: str | None, vocabulary: set[str]) -> list[str]:
    words = Words.and_marks(pa.array([text], pa.string())).strings().to_pylist()
    tokens = [word if word in vocabulary else "<unk>" for word in words]
    return ["</s>", *tokens, "</s>"] if words else []


def events(tokens: list[str], order: int):
    """Yield each predicted token with its n-gram contexts, shortest first."""
    for n in range(1, len(tokens)):
        yield tokens[n], [
            tuple(tokens[n - size : n]) for size in range(min(order, n + 1))
        ]


def reference_cross_entropy(
    tokens, training_docs, model: NgramModel, vocab_size: int, scale: float
) -> float | None:
    training_events = (
        event for doc in training_docs for event in events(doc, model.order)
    )
    ngrams = [
        (context, token) for token, contexts in training_events for context in contexts
    ]
    ngram_counts = Counter(ngrams)
    context_counts = Counter(context for context, _ in ngrams)
    losses = []
    for token, contexts in events(tokens, model.order):
        probability = 1 / vocab_size
        for context in contexts:
            prior = model.strength if context else vocab_size
            probability = scale * ngram_counts[context, token] + prior * probability
            probability /= scale * context_counts[context] + prior
        losses.append(-math.log2(probability))
    return sum(losses) / len(losses) if losses else None


@pytest.mark.parametrize(("order", "block_tokens"), [(1, 10**6), (2, 10**6), (3, 20)])
def test_losses_match_leave_one_out_reference(awkward_spark, order, block_tokens):
    rng = random.Random(order)
    model = NgramModel(order, strength=3.0)
    rows = with_edge_case_rows(
        ", ".join(generate_words(rng, rng.randrange(25), longest=1)) for _ in range(30)
    )
    vocabulary = {"ba", "de", "fi", "go", "ku", "la", "me", ",", "one"}
    target_ids = {0, 1, 2, 3, 5, 8, 13, 21, 30, 999}
    tokenized_docs = [reference_tokenize(text, vocabulary) for _, text in rows]
    token_counts = [max(len(tokens) - 1, 0) for tokens in tokenized_docs]
    scale = sum(
        count for count, (n, _) in zip(token_counts, rows) if n in target_ids
    ) / sum(token_counts)
    expected = []
    for index, (doc_id, _) in enumerate(rows):
        other_docs = [
            (rows[n][0], tokens)
            for n, tokens in enumerate(tokenized_docs)
            if n != index
        ]
        target_docs, background_docs = [t for n, t in other_docs if n in target_ids], [
            t for _, t in other_docs
        ]
        losses = (
            reference_cross_entropy(
                tokenized_docs[index], training_docs, model, len(vocabulary) + 2, factor
            )
            for training_docs, factor in ((target_docs, 1), (background_docs, scale))
        )
        expected.append((doc_id, doc_id in target_ids, token_counts[index], *losses))

    scores_df = cross_entropy_difference(
        create_documents_df(awkward_spark, rows),
        create_documents_df(awkward_spark, [(n, None) for n in (*target_ids, 1, None)]),
        learn_vocabulary(
            create_documents_df(awkward_spark, enumerate(vocabulary)), min_count=1
        ),
        model,
        block_tokens=block_tokens,
        fan_out=3,
    )
    assert to_multiset(scores_df.drop("score")) == to_multiset(expected)


def test_held_out_in_domain_documents_score_lowest(spark):
    rng = random.Random(4)

    def generate_text(doc_id: int, n_words: int) -> str:
        """Generate text from one of two domains that differ in word order but not frequency."""
        start = rng.randrange(50)
        step = 7 if doc_id % 2 else 11
        return " ".join(f"w{(start + k * step) % 50}" for k in range(n_words))

    docs_df = create_documents_df(
        spark, [(n, generate_text(n, 200_000 if n > 97 else 300)) for n in range(100)]
    )
    target_df = docs_df.filter("doc_id % 4 = 0")
    scores = cross_entropy_difference(
        docs_df, target_df, learn_vocabulary(docs_df)
    ).collect()
    in_domain, out_of_domain = (
        [row.score for row in scores if row.doc_id % 2 == n] for n in (0, 1)
    )
    assert max(in_domain) < 0 < min(out_of_domain)
    assert max(row.n_tokens for row in scores) == 200_001


def test_vocabulary_assigns_ids_by_frequency_then_lexicographic_order(spark):
    docs_df = create_documents_df(
        spark, enumerate(["b, a, c, once", "c b a d d", None])
    )
    expected = [
        (word, n) for n, word in enumerate([",", "a", "b", "c", "d"], FIRST_WORD)
    ]
    assert to_multiset(learn_vocabulary(docs_df).words) == to_multiset(expected)


def test_large_vocabulary_counts_each_repeated_word_separately(spark):
    words = [f"w{n}" for n in range(110_000)]
    model = NgramModel()
    texts = [" ".join(words), " ".join([*words, "once"]), "w99998 w99999 w99997 w5"]
    docs_df = create_documents_df(spark, enumerate(texts))
    scores_df = cross_entropy_difference(
        docs_df, docs_df.filter("doc_id = 0"), learn_vocabulary(docs_df)
    )
    actual = scores_df.filter("doc_id = 2").first()

    tokenized_docs = [reference_tokenize(text, set(words)) for text in texts]
    vocab_size = len(words) + 2
    scale = (len(tokenized_docs[0]) - 1) / sum(
        len(tokens) - 1 for tokens in tokenized_docs
    )
    target_loss = reference_cross_entropy(
        tokenized_docs[2], tokenized_docs[:1], model, vocab_size, 1
    )
    background_loss = reference_cross_entropy(
        tokenized_docs[2], tokenized_docs[:2], model, vocab_size, scale
    )
    assert actual.target_loss == pytest.approx(target_loss)
    assert actual.background_loss == pytest.approx(background_loss)


def test_handles_empty_inputs_and_rejects_oversized_ngram_order(spark):
    empty_df = create_documents_df(spark, [])
    docs_df = create_documents_df(spark, [(1, "a a"), (2, "a b")])
    vocabulary = learn_vocabulary(empty_df)
    assert cross_entropy_difference(empty_df, docs_df, vocabulary).collect() == []
    scores = cross_entropy_difference(docs_df, empty_df, vocabulary).collect()
    assert [row.target_loss for row in scores] == [1, 1]
    with pytest.raises(ValueError, match="63 bits"):
        cross_entropy_difference(docs_df, docs_df, vocabulary, NgramModel(order=40))
