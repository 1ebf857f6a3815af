"""Tests for quality metrics against a reference implementation, and for cascade rule ordering."""

import random
from collections import Counter

import numpy as np

from playmart.llm.quality import (
    PROSE_RULES,
    Rule,
    CascadeStep,
    evaluate_quality,
    filter_by_quality,
    plan_cascade,
)
from tests.llm.support import (
    create_documents_df,
    generate_words,
    with_edge_case_rows,
    words_of,
)
from tests.support import to_multiset

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
DEFAULT_ORDER_STEPS = [CascadeStep(rule, 0, 0) for rule in PROSE_RULES]

GOOD_WORDS = generate_words(random.Random(1), 100)
# Deliberately degraded prose, keyed by the rule that should reject it.
LOW_QUALITY_TEXTS = {
    "too_few_words": " ".join(GOOD_WORDS[:19]),
    "repetitive": " ".join(GOOD_WORDS + GOOD_WORDS[:18]),
    "echoing": " ".join(f"{word} {word}" for word in GOOD_WORDS),
    "symbol_heavy": " | ".join(GOOD_WORDS),
    "mostly_capitals": " ".join(GOOD_WORDS).upper(),
    "few_letters": " ".join(f"{n}.{n}a" for n in range(100)),
    "short_words": " ".join("abcdefghijklmnopqrstuvwxyz"),
    "long_words": " ".join(word * 9 for word in GOOD_WORDS),
    "duplicate_lines": "".join(
        f"{word}{n}\nRead\nmore\nhere\n" for n, word in enumerate(GOOD_WORDS)
    ),
}


def reference_quality_counts(text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(2)
    fragments = ["a", "b", "é#", "a ", " ", "\n", "\n", "\r\n", "\t", "b a b a "]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(200)]
    long_doc_words = generate_words(rng, 200_000)
    rows = with_edge_case_rows(
        [*texts, "a " * 8, "a " * 9, " ".join(long_doc_words + long_doc_words[:500])]
    )
    result_df = evaluate_quality(
        create_documents_df(spark, rows), DEFAULT_ORDER_STEPS, report=COUNT_COLUMNS
    )
    assert to_multiset(result_df.select("doc_id", *COUNT_COLUMNS)) == to_multiset(
        (doc_id, *reference_quality_counts(text)) for doc_id, text in rows
    )


def test_rules_reject_low_quality_text_and_keep_boundary_cases(spark):
    boundary_cases = [GOOD_WORDS, GOOD_WORDS[:20], GOOD_WORDS[:85] + GOOD_WORDS[:15]]
    texts = [*LOW_QUALITY_TEXTS.values(), None, *map(" ".join, boundary_cases)]
    results = sorted(
        evaluate_quality(
            create_documents_df(spark, enumerate(texts)), DEFAULT_ORDER_STEPS
        ).collect()
    )
    assert [row.rejected_by for row in results] == [
        *LOW_QUALITY_TEXTS,
        "too_few_words",
        None,
        None,
        None,
    ]
    assert all(row.kept == (row.rejected_by is None) for row in results)


def test_filter_result_is_independent_of_rule_order(spark):
    docs_df = create_documents_df(
        spark, with_edge_case_rows([" ".join(GOOD_WORDS), *LOW_QUALITY_TEXTS.values()])
    )
    for cascade in (DEFAULT_ORDER_STEPS[::-1], plan_cascade(docs_df)):
        filtered_df = filter_by_quality(docs_df, cascade)
        assert filtered_df.columns == docs_df.columns
        assert to_multiset(filtered_df) == to_multiset(docs_df.filter("doc_id = 0"))


def test_rules_are_ordered_by_marginal_rejections_per_cost(spark):
    def make_rule(name: str, cost: int, low: int, high: int) -> Rule:
        def rejects(metrics):
            sum(range(cost * 200_000))
            return (low <= metrics["n_words"]) & (metrics["n_words"] < high)

        return Rule(name, rejects)

    rules = [
        make_rule("dear", 60, 40, 100),
        make_rule("covered", 4, 0, 15),
        make_rule("rare", 2, 30, 40),
        make_rule("cheap", 1, 0, 30),
    ]
    steps = plan_cascade(
        create_documents_df(spark, ((n, "a " * n) for n in range(100))), rules
    )
    assert [step.rule.name for step in steps] == ["cheap", "rare", "dear", "covered"]
    assert [step.selectivity for step in steps] == [30 / 100, 10 / 70, 1, 0]


def test_cascade_short_circuits_on_rejected_rows(spark):
    def fail_on_short_text(metrics):
        if metrics["n_words"].min() < 20:
            raise ValueError("a short text got through")
        return np.zeros(len(metrics.texts), bool)

    cascade = [
        DEFAULT_ORDER_STEPS[0],
        CascadeStep(Rule("watchful", fail_on_short_text), 0, 0),
    ]
    docs_df = create_documents_df(spark, with_edge_case_rows([" ".join(GOOD_WORDS)]))
    assert filter_by_quality(docs_df, cascade).count() == 2


def test_empty_input_keeps_default_rule_order(spark):
    docs_df = create_documents_df(spark, [])
    assert plan_cascade(docs_df) == DEFAULT_ORDER_STEPS
    assert evaluate_quality(docs_df, DEFAULT_ORDER_STEPS).collect() == []
