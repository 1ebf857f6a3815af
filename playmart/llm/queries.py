"""The corpus operators with production settings, as functions of ``(spark, data_dir)``."""

import os
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from playmart.llm.addresses import extract_host
from playmart.llm.cross_entropy import cross_entropy_difference
from playmart.llm.datasets import BENCHMARK, DOCUMENTS, LABELS, PAGES
from playmart.llm.decontamination import contamination_report, find_benchmark_items
from playmart.llm.jaccard_join import SimilarityConfig, jaccard_join
from playmart.llm.language_id import declared_language, identify_languages
from playmart.llm.main_text import extract_main_text
from playmart.llm.packing import pack_pieces
from playmart.llm.pieces import tokenize_and_split
from playmart.llm.quality import (
    MAX_REPEAT_PERCENT,
    MIN_WORDS,
    evaluate_quality,
    plan_cascade,
)
from playmart.llm.randomness import generate_labelled_samples, train_randomness_model
from playmart.llm.secret_scan import KNOWN_PATTERNS, RANDOM_STRING_PATTERN, find_secrets
from playmart.llm.token_counts import count_tokens, read_unigram_model
from playmart.llm.trigram_model import train_trigram_model
from playmart.llm.url_filters import (
    ALLOW,
    BLOCK,
    UNWANTED_PATTERNS,
    apply_url_rules,
    compile_pattern_rules,
    create_rules_df,
    compile_site_rules,
)
from playmart.llm.vocabulary import learn_vocabulary
from playmart.operators.frames import union_all
from playmart.sources.datasets import read_dataset

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT_ID = 0
PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "piece_bpe_32k.model"

SITE_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each web page (by ``page_id``) and document (by ``doc_id``).

    Pages are classified by main text, declared language and URL host. Documents use only their
    text, with their source in place of a host. The text model is trained on labelled documents.
    """
    docs = read_dataset(spark, data_dir, DOCUMENTS)
    pages = read_dataset(spark, data_dir, PAGES)
    enriched_pages = pages.withColumns(
        {"host": extract_host(col("url")), "declared": declared_language(col("html"))}
    )
    articles = extract_main_text(enriched_pages, keep=["page_id", "host", "declared"])
    return identify_languages(
        union_all([docs.selectExpr("doc_id", "source AS host", "text"), articles]),
        train_trigram_model(docs),
        keep=["doc_id", "page_id"],
        host_column="host",
        declared_column="declared",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, along with its best match."""
    docs = read_dataset(spark, data_dir, DOCUMENTS)
    matches = find_benchmark_items(docs, read_dataset(spark, data_dir, BENCHMARK))
    return contamination_report(docs, matches)


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_dataset(spark, data_dir, PAGES))


def target_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by cross-entropy difference against a high-quality, non-toxic target set."""
    docs = read_dataset(spark, data_dir, DOCUMENTS)
    target = read_dataset(spark, data_dir, LABELS).filter("quality = 1 AND toxic = 0")
    return cross_entropy_difference(docs, target, learn_vocabulary(docs))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using ``SITE_RULES``, falling back to the default patterns."""
    site_rules = compile_site_rules(
        create_rules_df(spark, ["verdict", "host", "path"], SITE_RULES)
    )
    pattern_rules = compile_pattern_rules(
        create_rules_df(spark, ["verdict", "pattern"], UNWANTED_PATTERNS)
    )
    return apply_url_rules(
        read_dataset(spark, data_dir, PAGES), site_rules.union(pattern_rules)
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens using a unigram model with a 32,000-piece vocabulary."""
    model = read_unigram_model(tokenizer_file(COUNTING_TOKENIZER))
    return count_tokens(read_dataset(spark, data_dir, DOCUMENTS), model)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and number of near-duplicate links.

    Two documents are linked if their word trigrams have a Jaccard similarity of at least 90%.
    """
    docs = read_dataset(spark, data_dir, DOCUMENTS)
    return jaccard_join(docs, SimilarityConfig(shingle_words=3, percent=90))


_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

NEAR_DUPLICATE_COMPONENTS_SQL = f"""
WITH RECURSIVE lowered AS (
    SELECT doc_id, translate(text, '{ascii_uppercase}', '{ascii_lowercase}') AS text
    FROM documents),
split AS (SELECT doc_id, {_WORDS} AS words FROM lowered),
shingles AS (
    SELECT DISTINCT doc_id, unnest([array_to_string(words[n:n + 2], ' ')
                                    FOR n IN range(1, greatest(len(words) - 1, 2))]) AS shingle
    FROM split WHERE len(words) > 0),
sizes AS (
    SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id),
links AS (
    SELECT a, b FROM (
        SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
        FROM shingles x JOIN shingles y USING (shingle) WHERE a != b GROUP BY a, b)
    JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared >= 90 * (x.size + y.size - shared)),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT doc_id, b FROM reached JOIN links ON a = other)
SELECT doc_id, size AS n_shingles, min(other) AS component_id,
       (SELECT count(*) FROM links WHERE a = doc_id) AS n_links
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, size"""


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by kind, and its ``spans`` as ``kind:start:end``.

    ``base_sha256`` is a digest of the spans from known patterns, which don't depend on the model.
    """
    docs = read_dataset(spark, data_dir, DOCUMENTS)
    secrets = find_secrets(
        docs, train_randomness_model(generate_labelled_samples(docs))
    )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")

    known_kinds = [secret_pattern.kind for secret_pattern in KNOWN_PATTERNS]
    return secrets.select(
        "doc_id",
        *map(count_spans, known_kinds),
        sha2(format_spans(filter_spans(*known_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        count_spans(RANDOM_STRING_PATTERN.kind),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, a too-short-or-repetitive flag and the filter result."""
    docs = read_dataset(spark, data_dir, DOCUMENTS)
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    failed_expr = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    evaluated = evaluate_quality(docs, plan_cascade(docs), report=count_columns)
    return evaluated.selectExpr(
        "doc_id", *count_columns, f"{failed_expr} AS base_failed", "kept"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each piece's position in the training sequences and a checksum of its token ids."""
    pieces = training_pieces(read_dataset(spark, data_dir, DOCUMENTS))
    checksummed = pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return pack_pieces(checksummed, SEQUENCE_TOKENS).pieces


def training_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize and split documents using the production tokenizer and sequence length."""
    tokenizer_path = tokenizer_file(PACKING_TOKENIZER)
    return tokenize_and_split(
        docs, tokenizer_path, capacity=SEQUENCE_TOKENS, end_id=END_OF_DOCUMENT_ID
    )
