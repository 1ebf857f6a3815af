"""Quality rules as a short-circuit cascade.

A document is kept if no rule rejects it, so rule order affects the cost but not the result. Each
rule's cost and selectivity are measured on a sample; the rules then run in order of rejections per
second, each only on the documents that passed all earlier rules.
"""

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from playmart.llm.batches import (
    map_text_batches,
    filter_by_text,
    select_id_and_text,
    named,
)
from playmart.llm.text_measures import TextMeasures
from playmart.operators.frames import aggregate_by

SAMPLE_DOCUMENTS = 2_000


@dataclass(frozen=True)
class Rule:
    """A named quality rule. ``rejects`` returns a boolean mask of the texts that fail it."""

    name: str
    rejects: Callable[[TextMeasures], np.ndarray]


@dataclass(frozen=True)
class CascadeStep:
    """A rule with its cost (seconds per document) and rejection rate on documents that reach it."""

    rule: Rule
    cost: float
    selectivity: float


MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

PROSE_RULES = (
    Rule("too_few_words", lambda m: m["n_words"] < MIN_WORDS),
    Rule(
        "repetitive",
        lambda m: 100 * m["n_repeat_words"] > MAX_REPEAT_PERCENT * m["n_words"],
    ),
    Rule("echoing", lambda m: 3 * m["n_echo_words"] > m["n_words"]),
    Rule("symbol_heavy", lambda m: 4 * m["n_symbols"] > m["n_words"]),
    Rule("mostly_capitals", lambda m: 2 * m["n_capitals"] > m["n_letters"]),
    Rule("few_letters", lambda m: 2 * m["n_letters"] < m["word_chars"]),
    Rule("short_words", lambda m: m["word_chars"] < 2 * m["n_words"]),
    Rule("long_words", lambda m: m["word_chars"] > 15 * m["n_words"]),
    Rule("duplicate_lines", lambda m: 3 * m["n_dup_lines"] > 2 * m["n_lines"]),
)


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[Rule] = PROSE_RULES,
    *,
    text_column: str = "text",
    sample_documents: int = SAMPLE_DOCUMENTS,
) -> list[CascadeStep]:
    """Order the rules by cost and selectivity, profiled on about ``sample_documents`` documents.

    Rules overlap, so they are chosen greedily by the rejections they add to those of earlier rules.
    Rules that add none come last, cheapest first. If there are no documents, the given order is
    preserved.
    """

    def profile_rules(texts):
        words = TextMeasures(texts).words
        masks, seconds = [], []
        for rule in rules:
            measures = TextMeasures(texts, words)
            start_time = time.thread_time()
            masks.append(rule.rejects(measures))
            seconds.append((time.thread_time() - start_time) / len(texts))
        rejected = np.reshape(masks, (len(rules), len(texts))).T
        return {"rejected": rejected.tolist(), "seconds": [seconds] * len(texts)}

    texts = docs.select(named(text_column).cast("string"))
    sample = texts.sample(min(1.0, sample_documents / max(texts.count(), 1)), seed=1)
    ddl = "rejected array<boolean>, seconds array<double>"
    profiled = map_text_batches(sample, lambda: profile_rules, ddl)
    total_seconds_expr = (
        f"array({', '.join(f'sum(seconds[{i}])' for i in range(len(rules)))})"
    )
    passing = aggregate_by(
        profiled, ["rejected"], size="count(*)", seconds=total_seconds_expr
    ).collect()

    n_sampled = max(sum(row.size for row in passing), 1)
    costs = {
        i: sum(row.seconds[i] for row in passing) / n_sampled for i in range(len(rules))
    }
    steps = []
    while costs:
        n_passing = max(sum(row.size for row in passing), 1)
        selectivities = {
            i: sum(row.size for row in passing if row.rejected[i]) / n_passing
            for i in costs
        }
        best = max(
            costs, key=lambda i: (selectivities[i] / max(costs[i], 1e-12), -costs[i])
        )
        steps.append(CascadeStep(rules[best], costs.pop(best), selectivities[best]))
        passing = [row for row in passing if not row.rejected[best]]
    return steps


def evaluate_quality(
    docs: DataFrame,
    cascade: Sequence[CascadeStep],
    *,
    report: Sequence[str] = (),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, the measures in ``report``, ``kept`` and ``rejected_by`` for each row.

    ``rejected_by`` is the first rule in the cascade that the text fails. Reported measures are
    computed for all documents, the others only when the cascade needs them. A null text has no
    words, long texts are not truncated, duplicate rows are evaluated separately, and other columns
    are ignored.
    """
    rule_names = np.array([step.rule.name for step in cascade] + [None])

    def evaluate_batch(texts):
        measures = TextMeasures(texts)
        reported = {name: measures[name] for name in report}
        n_passed = _count_steps_passed(measures, cascade)
        return {
            **reported,
            "kept": n_passed == len(cascade),
            "rejected_by": rule_names[n_passed],
        }

    ddl = (
        "".join(f"{name} bigint, " for name in report)
        + "kept boolean, rejected_by string"
    )
    return map_text_batches(
        select_id_and_text(docs, id_column, text_column), lambda: evaluate_batch, ddl
    )


def filter_by_quality(
    docs: DataFrame, cascade: Sequence[CascadeStep], *, text_column: str = "text"
) -> DataFrame:
    """Return the rows that pass every rule, with all columns unchanged."""
    return filter_by_text(
        docs,
        text_column,
        lambda texts: _count_steps_passed(TextMeasures(texts), cascade) == len(cascade),
    )


def _count_steps_passed(
    measures: TextMeasures, cascade: Sequence[CascadeStep]
) -> np.ndarray:
    n_passed = np.zeros(len(measures.texts), np.int64)
    active_indices = np.arange(len(n_passed))
    for step in cascade:
        rejected = step.rule.rejects(measures)
        if rejected.all():
            break
        if rejected.any():
            active_indices = active_indices[~rejected]
            measures = measures.only(~rejected)
        n_passed[active_indices] += 1
    return n_passed
