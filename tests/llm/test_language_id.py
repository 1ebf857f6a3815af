"""Tests for how each signal affects language identification, using three synthetic languages."""

import random

import pytest
from pyspark.sql.functions import col

from playmart.llm.addresses import (
    extract_registered_domain,
    extract_host,
    normalize_host,
    extract_tld,
)
from playmart.llm.language_id import declared_language, identify_languages
from playmart.llm.trigram_model import UNDETERMINED, train_trigram_model
from playmart.operators.frames import create_small_df
from tests.llm.support import EDGE_CASE_TEXTS, create_df_with_extra_columns

SYLLABLES = {
    "de": "sch ung ein keit ü",
    "en": "th ing wh ea ly",
    "fr": "eau é oi que ç",
}
LABELLED_SCHEMA = {"lang": "string", "text": "string"}
INPUT_SCHEMA = {
    "name": "string",
    "text": "string",
    "host": "string",
    "declared": "string",
}
RNG = random.Random(1)


def generate_text(language: str, n_words: int = 30) -> str:
    return " ".join(
        "".join(RNG.choices(SYLLABLES[language].split(), k=3)) for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (language, generate_text(language)) for language in SYLLABLES for _ in range(40)
    ]
    rows += [(None, "unlabelled"), ("", "unlabelled"), ("it", None), ("it", "12 34")]
    return train_trigram_model(
        create_df_with_extra_columns(spark, LABELLED_SCHEMA, rows),
        documents_per_language=20,
    )


def run_language_id(spark, model, rows: list[tuple]) -> list:
    df = create_df_with_extra_columns(spark, INPUT_SCHEMA, rows)
    column_kwargs = {"host_column": "host", "declared_column": "declared"}
    return identify_languages(df, model, keep=["name"], **column_kwargs).collect()


@pytest.fixture(scope="module")
def verdicts(awkward_spark, model) -> dict:
    rows = [("english", generate_text("en"), f"site{n}.com", "en") for n in range(60)]
    rows += [
        ("german", generate_text("de"), "www.zeitung.com", "en") for _ in range(30)
    ]
    rows += [
        ("french", generate_text("fr"), "paris.zeitung.com", "fr") for _ in range(12)
    ]
    rows += [
        ("long text", generate_text("fr", 100_000), "www.zeitung.com", "de"),
        ("host", "12:30", "PARIS.zeitung.com:8080", None),
        ("domain", None, "new.zeitung.com", None),
        ("suffix", "", "new.example.fr", None),
        ("corpus", "", "new.example.org", "xx"),
        ("declared", "", None, "FR"),
        ("template", "", "www.zeitung.com", "en"),
        ("nothing", " ", None, None),
    ]
    return {row.name: row for row in run_language_id(awkward_spark, model, rows)}


def test_falls_back_to_weaker_signals_when_stronger_ones_are_missing(verdicts):
    assert {name: row.language for name, row in verdicts.items()} == {
        "english": "en",
        "german": "de",
        "french": "fr",
        "long text": "fr",
        "host": "fr",
        "domain": "de",
        "suffix": "fr",
        "corpus": "en",
        "declared": "fr",
        "template": "de",
        "nothing": UNDETERMINED,
    }
    assert verdicts["long text"][2:] == (1.0, "fr", "de", "de")
    assert verdicts["nothing"][2:] == (None, None, None, None)


def test_host_prior_uses_hierarchical_smoothing(verdicts):
    prior = (13 + 1) / (103 + 3)
    for french_count, other_count in ((0, 60), (1, 30), (12, 0)):
        prior = (french_count + 5 * prior) / (french_count + other_count + 5)
    assert verdicts["host"].confidence == pytest.approx(prior)


def test_handles_edge_case_rows_ties_and_empty_input(spark, model):
    assert model.languages == ("de", "en", "fr")
    rows = [(None, text, text, text) for text in EDGE_CASE_TEXTS] * 2
    assert len(run_language_id(spark, model, rows)) == len(rows)
    (tied_row,) = run_language_id(spark, model, [("tied", None, "example.org", None)])
    assert (tied_row.language, tied_row.confidence) == ("de", pytest.approx(1 / 3))
    assert run_language_id(spark, model, []) == []

    untrained_model = train_trigram_model(
        create_df_with_extra_columns(spark, LABELLED_SCHEMA, [])
    )
    single_row_df = create_df_with_extra_columns(spark, LABELLED_SCHEMA, [("en", "th")])
    (row,) = identify_languages(single_row_df, untrained_model, keep=[]).collect()
    assert row.language == UNDETERMINED


def test_extracts_declared_language_registered_domain_and_tld(spark):
    rows = [
        ("<HTML class=a LANG='de-AT'>", "https://u:p@News.BBC.co.uk.:443/a"),
        (
            '<html><meta content="fr" http-equiv="Content-Language">',
            "http://a.b.example.com?x",
        ),
        ('<html data-lang="es"><p lang="it">', "http://intranet/"),
        (None, None),
    ]
    host = normalize_host(extract_host(col("url")))
    parsed_df = create_small_df(
        spark, {"html": "string", "url": "string"}, rows
    ).select(
        declared_language(col("html")),
        extract_registered_domain(host),
        extract_tld(host),
    )
    assert list(map(tuple, parsed_df.collect())) == [
        ("de", "bbc.co.uk", "uk"),
        ("fr", "example.com", "com"),
        (None, "intranet", ""),
        (None, "", ""),
    ]


def test_duplicates_do_not_shrink_the_training_sample(spark):
    rows = [
        (language, generate_text(language)) for language in SYLLABLES for _ in range(40)
    ]
    baseline_model, model_with_duplicates = (
        train_trigram_model(
            create_df_with_extra_columns(spark, LABELLED_SCHEMA, train_rows),
            documents_per_language=20,
        )
        for train_rows in (rows, rows + rows[:1] * 4_000)
    )
    assert (
        model_with_duplicates.languages == baseline_model.languages == tuple(SYLLABLES)
    )
    assert (model_with_duplicates.log_chances == baseline_model.log_chances).all()
