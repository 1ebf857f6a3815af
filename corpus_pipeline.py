"""Pipeline that converts raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the directory containing the corpus datasets. All stages except the last preserve the
``documents`` schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from playmart.llm.datasets import BENCHMARK, DOCUMENTS
from playmart.llm.decontamination import drop_contaminated, find_benchmark_items
from playmart.llm.jaccard_join import (
    SimilarityConfig,
    jaccard_join,
    deduplicate_by_component,
)
from playmart.llm.packing import pack_pieces
from playmart.llm.quality import filter_by_quality, plan_cascade
from playmart.llm.queries import SEQUENCE_TOKENS, training_pieces
from playmart.llm.randomness import generate_labelled_samples, train_randomness_model
from playmart.llm.secret_scan import mask_secrets
from playmart.sources.datasets import read_dataset
from playmart.warehouse.scratch import Scratch


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail any quality rule."""
    return filter_by_quality(docs, plan_cascade(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster (Jaccard >= 0.8 on five-word shingles)."""
    clusters = jaccard_join(
        docs, SimilarityConfig(shingle_words=5, percent=80), count_links=False
    )
    return deduplicate_by_component(docs, clusters)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    benchmark = read_dataset(spark, sf_dir, BENCHMARK)
    return drop_contaminated(docs, find_benchmark_items(docs, benchmark))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask detected secrets and recompute ``n_chars``."""
    masked = mask_secrets(docs, train_randomness_model(generate_labelled_samples(docs)))
    return masked.withColumn("n_chars", length("text").cast("bigint"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a packed sequence."""
    return pack_pieces(training_pieces(docs), SEQUENCE_TOKENS).pieces


STAGES = [
    ("quality_rules", remove_low_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secret_scan", remove_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in shared scratch storage."""
    docs = read_dataset(spark, sf_dir, DOCUMENTS)
    input_scratch = None
    for _, stage in STAGES:
        output_scratch = Scratch(spark)
        docs = output_scratch.keep(stage(spark, docs, sf_dir))
        if input_scratch:
            input_scratch.discard()
        input_scratch = output_scratch
    return docs
