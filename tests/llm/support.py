"""Helpers for generating synthetic text and DataFrames with edge-case rows."""

import random
import re
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from playmart.operators.frames import create_small_df

_SYLLABLES = "ba de fi go ku la me ni po ru sa te vi wo zu".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One  two",
    "non\xa0breaking space and a \x00 byte",
    "ÄÖÜ straße İstanbul ΟΔΟΣ 你好 🎵🎵 é",
    "x" * 5_000,
]

# Column names that operators use internally, plus one that needs quoting.
COLLIDING_COLUMN_NAMES = """
_0 address block bucket cluster component_id found_in host ids in_target kept leader length lot
n_words offset own partition path rule sequence_id serial site size spans token version with.dot
""".split()


def generate_words(rng: random.Random, n_words: int, longest: int = 4) -> list[str]:
    """Generate random words of up to ``longest`` syllables. Lower values yield more duplicates."""
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, longest)))
        for _ in range(n_words)
    ]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    """Return a copy with up to ``n_edits`` random word substitutions, deletions or insertions."""
    words = list(words)
    for _ in range(n_edits):
        index = rng.randrange(len(words) + 1)
        words[index : index + rng.randint(0, 1)] = generate_words(
            rng, rng.randint(0, 1)
        )
    return words


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def ascii_lower(text: str) -> str:
    return text.encode().lower().decode()


def create_df_with_extra_columns(
    spark: SparkSession, schema: Mapping[str, str], rows: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame of up to two partitions, with extra columns to expose name collisions."""
    extra_columns = {
        name: lit("extra") for name in COLLIDING_COLUMN_NAMES if name not in schema
    }
    return (
        create_small_df(spark, schema, list(rows))
        .coalesce(2)
        .withColumns(extra_columns)
    )


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_df_with_extra_columns(
        spark, {"doc_id": "bigint", "text": "string"}, rows
    )


def with_edge_case_rows(texts: Iterable[str]) -> list[tuple]:
    """Assign IDs to ``texts`` and the edge cases; add a duplicate first row and a null-ID row."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [*rows, rows[0], (None, "a text that has no id")]
