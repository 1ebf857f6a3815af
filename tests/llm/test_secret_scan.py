"""Tests for secret spans and masking against Python regexes, and the models on held-out strings.

All keys, tokens and passwords in this file are dummy test values.
"""

import base64
import random
import re
import string

import pytest
from pyspark.sql.functions import col

from playmart.llm.randomness import (
    RandomnessModel,
    generate_labelled_samples,
    train_randomness_model,
)
from playmart.llm.secret_scan import (
    MASK,
    MIN_BITS_PER_CHARACTER,
    find_secrets,
    mask_secrets,
)
from playmart.operators.frames import create_small_df
from tests.llm.support import create_documents_df, generate_words, with_edge_case_rows
from tests.support import to_multiset, get_executed_plan

ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
SECRET_PATTERNS = (
    ("assign", re.compile(ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII), 2, 6),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile("[0-9a-f]+"), 0, 24),
)
UNTRAINED_MODEL = RandomnessModel({})
IDENTIFIERS = """
getElementsByClassName AbstractSingletonProxyFactoryBean MAX_CONCURRENT_DOWNLOADS_PER_HOST
internationalization_settings usr/local/share/documentation shuffle-partitions-advisory-size
NullPointerExceptionHandler electroencephalographically release_candidate_notes_2019
""".split()


def reference_secret_spans(text: str | None) -> list[tuple]:
    spans = [
        (match.start(), pattern_index, kind, match.end(), match.start(group))
        for pattern_index, (kind, pattern, group, min_length) in enumerate(
            SECRET_PATTERNS
        )
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return [
        (kind, start, end, value_start)
        for start, _, kind, end, value_start in sorted(spans)
    ]


def reference_mask_secrets(text: str | None) -> str | None:
    parts, cursor = [], 0
    for start, end in sorted(
        (value_start, end) for _, _, end, value_start in reference_secret_spans(text)
    ):
        parts += [text[cursor:start], MASK] if start >= cursor else []
        cursor = max(cursor, end)
    return text and "".join(parts) + text[cursor:]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(1)
    fragments = [
        "token",
        "PassWd",
        "api_key",
        "APIKEY",
        "toKen",
        "secret=",
        "token = '",
        '"',
        ":",
    ]
    fragments += [
        "AKIA",
        "AKIA" + "Z" * 15,
        "0123456789ab",
        "f" * 23,
        "Q7",
        " ",
        " ",
        "\n",
        "é",
        "🎵",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(300)]
    long_text = (
        "🎵 token=abcdef " * 3_000
        + " ".join(generate_words(rng, 100_000))
        + " "
        + "a" * 24
    )
    return with_edge_case_rows(
        [*texts, "token=token: abcdefgh", "secret=abcde", long_text]
    )


@pytest.fixture(scope="module")
def model(spark) -> RandomnessModel:
    docs_df = create_documents_df(
        spark, with_edge_case_rows([" ".join(generate_words(random.Random(2), 3_000))])
    )
    return train_randomness_model(generate_labelled_samples(docs_df, max_samples=9_000))


def test_finds_known_patterns_at_correct_code_point_offsets(spark, rows):
    secrets_df = find_secrets(create_documents_df(spark, rows), UNTRAINED_MODEL)
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(secrets_df))
    spans = [(row.doc_id, *map(tuple, row.spans)) for row in secrets_df.collect()]
    assert to_multiset(spans) == to_multiset(
        (doc_id, *reference_secret_spans(text)) for doc_id, text in rows
    )


def test_masks_only_secret_values(spark, rows):
    docs_df = create_documents_df(spark, rows)
    masked_df = mask_secrets(docs_df, UNTRAINED_MODEL)
    assert masked_df.columns == docs_df.columns
    assert to_multiset(masked_df.select("doc_id", "text")) == to_multiset(
        (doc_id, reference_mask_secrets(text)) for doc_id, text in rows
    )


def test_model_distinguishes_held_out_keys_from_identifiers(spark, model):
    rng = random.Random(3)
    alphabets = [
        string.ascii_letters + string.digits,
        "0123456789ABCDEF",
        string.ascii_letters,
    ]
    keys = [
        "".join(rng.choices(alphabet, k=32))
        for alphabet in alphabets
        for _ in range(100)
    ]
    keys += [base64.urlsafe_b64encode(rng.randbytes(24)).decode() for _ in range(100)]
    identifiers = IDENTIFIERS + ["_".join(generate_words(rng, 6)) for _ in range(100)]
    values_df = create_small_df(
        spark, {"value": "string"}, [(value,) for value in keys + identifiers]
    )
    bits_per_char = dict(
        values_df.select("value", model.bits_per_character(col("value"))).collect()
    )
    assert sum(
        bits_per_char[key] >= MIN_BITS_PER_CHARACTER for key in keys
    ) >= 0.97 * len(keys)
    assert [
        name for name in identifiers if bits_per_char[name] >= MIN_BITS_PER_CHARACTER
    ] == []
    bigram_scores = [model.bits[keys[0][i : i + 2]] for i in range(31)]
    assert bits_per_char[keys[0]] == pytest.approx(sum(bigram_scores) / 31, abs=0.01)


def test_model_detects_secrets_missed_by_patterns(spark, model):
    key = "q7ZkP2xW9vLr4TbN8mYc3HdF"
    docs_df = create_documents_df(spark, [(1, f"é {key} {IDENTIFIERS[0]} token={key}")])
    (row,) = find_secrets(docs_df, model).collect()
    assert [tuple(span) for span in row.spans] == [
        ("random", 2, 26, 2),
        ("assign", 50, 80, 56),
    ]
    assert (
        mask_secrets(docs_df, model).first().text
        == f"é {MASK} {IDENTIFIERS[0]} token={MASK}"
    )


def test_handles_empty_input_and_single_class_training_data(spark):
    schema = {"value": "string", "is_random": "boolean"}
    samples_df = create_small_df(
        spark, schema, [("plain", False), (None, True), ("x1Y", None)]
    )
    assert train_randomness_model(samples_df) == UNTRAINED_MODEL
    assert find_secrets(create_documents_df(spark, []), UNTRAINED_MODEL).collect() == []
