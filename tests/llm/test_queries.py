"""Integration tests for the corpus queries and pipeline, using the supplied corpus's ground truth."""

import hashlib
import html
import random
import re
import zlib
from concurrent.futures import ThreadPoolExecutor
from statistics import mean

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from playmart.llm import queries
from playmart.llm.datasets import BENCHMARK, DOCUMENTS
from playmart.llm.secret_scan import MASK
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_df_with_extra_columns,
    generate_words,
    words_of,
)
from tests.llm.test_packing import validate_sequence_lengths
from tests.llm.test_quality import reference_quality_counts
from tests.llm.test_secret_scan import reference_secret_spans
from tests.made_up import write_parquet
from tests.support import to_multiset, connect_duckdb

QUERIES = [
    queries.languages,
    queries.near_duplicate_components,
    queries.document_secrets,
    queries.benchmark_contamination,
    queries.page_articles,
    queries.target_likeness,
    queries.url_verdicts,
    queries.document_token_counts,
    queries.document_quality,
    queries.packed_pieces,
]


@pytest.fixture(scope="module")
def folder(data_root):
    return data_root / "sf0.01"


@pytest.fixture(scope="module")
def table(folder):
    def load_rows_by_id(name: str) -> dict:
        rows = pq.read_table(folder / f"{name}.parquet").to_pylist()
        return {next(iter(row.values())): row for row in rows}

    return load_rows_by_id


@pytest.fixture(scope="module")
def result(spark, folder):
    with ThreadPoolExecutor(5) as pool:
        futures = {
            q: pool.submit(lambda q=q: q(spark, str(folder)).collect()) for q in QUERIES
        }
        yield lambda query: futures[query].result()


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(queries.tokenizer_file(queries.PACKING_TOKENIZER))
    return lambda text: np.array(
        [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
    )


def test_predicted_languages_match_labels_and_urls(result, table):
    rows = result(queries.languages)
    docs = table("documents")
    pages = table("pages")
    assert len(rows) == len(docs) + len(pages)
    assert (
        mean(r.language == docs[r.doc_id]["lang"] for r in rows if r.page_id is None)
        > 0.98
    )
    page_rows = [row for row in rows if row.doc_id is None]
    assert (
        mean(f"/{row.language}/" in pages[row.page_id]["url"] for row in page_rows)
        > 0.98
    )


def test_flags_exactly_the_documents_containing_benchmark_items(result, table):
    items = [item["text"].casefold() for item in table("benchmark").values()]
    texts = {
        doc_id: doc["text"].casefold() for doc_id, doc in table("documents").items()
    }
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    assert any(expected.values())
    assert {
        r.doc_id: r.contaminated for r in result(queries.benchmark_contamination)
    } == expected


def test_extracted_text_matches_article_element(result, table):
    def reference_article_text(page: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<br?>", "", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    expected = {
        page_id: reference_article_text(page["html"])
        for page_id, page in table("pages").items()
    }
    assert {row.page_id: row.text for row in result(queries.page_articles)} == expected


def test_unlabelled_prose_scores_closer_to_target_than_low_quality_text(result, table):
    labels = table("labels")
    scores = {row.doc_id: row.score for row in result(queries.target_likeness)}
    prose_ids = {row.doc_id for row in result(queries.document_quality) if row.kept}
    unlabelled_scores = np.array(
        [scores[doc_id] for doc_id in prose_ids - labels.keys()]
    )
    low_quality_scores = np.array(
        [scores[doc_id] for doc_id, label in labels.items() if not label["quality"]]
    )
    assert (unlabelled_scores[:, None] < low_quality_scores).mean() > 0.8


def test_site_rules_take_precedence_over_patterns(result):
    rows = result(queries.url_verdicts)
    verdicts = {host + path: verdict for verdict, host, path in queries.SITE_RULES}
    assert {(row.rule, row.verdict) for row in rows if row.rule} == set(
        verdicts.items()
    )
    find_blocked_keyword = re.compile("ads|adult|bets|casino|pills|spam").search
    assert all(
        (r.verdict == "block") == bool(find_blocked_keyword(r.host))
        for r in rows
        if not r.rule
    )


def test_token_count_is_at_least_word_count(result, table):
    rows = result(queries.document_token_counts)
    docs = table("documents")
    assert len(rows) == len(docs)
    assert all(
        len(words_of(docs[r.doc_id]["text"])) == r.n_pre_tokens <= r.n_tokens
        for r in rows
    )


def test_near_duplicate_components_match_reference_sql(result, folder):
    expected = (
        connect_duckdb(folder).sql(queries.NEAR_DUPLICATE_COMPONENTS_SQL).fetchall()
    )
    assert to_multiset(result(queries.near_duplicate_components)) == to_multiset(
        expected
    )


def test_detects_secrets_without_false_positives(result, table):
    def summarize_secrets(text: str) -> tuple:
        spans = reference_secret_spans(text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end, _ in spans
        )
        counts = [
            [span[0] for span in spans].count(kind)
            for kind in ("assign", "access", "hex")
        ]
        return (
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
            0,
        )

    expected = [
        (doc_id, *summarize_secrets(doc["text"]))
        for doc_id, doc in table("documents").items()
    ]
    assert to_multiset(result(queries.document_secrets)) == to_multiset(expected)


def test_quality_counts_match_reference_and_verdicts_match_labels(result, table):
    rows = result(queries.document_quality)
    docs = table("documents")
    labels = table("labels")
    assert to_multiset(row[:6] for row in rows) == to_multiset(
        (doc_id, *reference_quality_counts(docs[doc_id]["text"])) for doc_id in docs
    )
    assert not any(row.base_failed and row.kept for row in rows)
    labelled_rows = [
        row for row in rows if row.doc_id in labels and not row.base_failed
    ]
    assert (
        mean(row.kept == labels[row.doc_id]["quality"] for row in labelled_rows) > 0.99
    )


def test_packing_has_correct_checksums_and_high_utilization(result, table, ids_of):
    expected = []
    for doc_id, doc in table("documents").items():
        ids = ids_of(doc["text"])
        for i, piece in enumerate(np.split(ids, range(2048, len(ids), 2048))):
            expected.append((doc_id, i, 2048 * i, len(piece), zlib.crc32(piece)))
    rows = result(queries.packed_pieces)
    assert to_multiset(row[:5] for row in rows) == to_multiset(expected)
    assert mean(validate_sequence_lengths(rows, 2048)) > 0.99 * 2048


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path, ids_of):
    first, second, third, benchmark_text = (
        " ".join(generate_words(random.Random(seed), 300)) for seed in range(4)
    )
    # The password is a dummy test value.
    texts = [
        first,
        first,
        f"{first} more",
        f"{second} {benchmark_text}",
        f"{third} password: made-up-1",
    ]
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in enumerate([*texts, *EDGE_CASE_TEXTS])
    ]
    write_parquet(
        tmp_path / "benchmark.parquet",
        BENCHMARK,
        [{"item_id": 1, "text": benchmark_text}],
    )

    docs_df, doc_ids_by_stage = (
        create_df_with_extra_columns(spark, DOCUMENTS.types, rows + rows[:1]),
        [],
    )
    columns = docs_df.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        stage(spark, docs_df, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        doc_ids_by_stage.append(sorted(row.doc_id for row in docs_df.collect()))
    assert doc_ids_by_stage == [[0, 0, 1, 2, 3, 4], [0, 3, 4], [0, 4], [0, 4], [0, 4]]
    expected = {
        0: ids_of(first).tobytes(),
        4: ids_of(f"{third} password: {MASK}").tobytes(),
    }
    assert {row.doc_id: row.ids for row in docs_df.collect()} == expected


def test_pipeline_handles_empty_datasets(spark, tmp_path):
    for dataset in (DOCUMENTS, BENCHMARK):
        write_parquet(tmp_path / f"{dataset.name}.parquet", dataset, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
