"""Row deduplication by fingerprint, and row replication from a count column."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from playmart.functions.sql import fingerprint, quoted
from playmart.session import get_parallelism

FINGERPRINT = ("fingerprint_a", "fingerprint_b")
COPIES_PER_BLOCK = 100_000


def with_fingerprint(
    df: DataFrame, keep: Sequence[str], identity_cols: Sequence[str]
) -> DataFrame:
    """Select the ``keep`` columns and a 128-bit fingerprint of ``identity_cols``."""
    hash_exprs = [
        f"{expr} AS {name}"
        for expr, name in zip(fingerprint(identity_cols), FINGERPRINT)
    ]
    return df.selectExpr(*map(quoted, keep), *hash_exprs)


def deduplicate_by_fingerprint(
    df: DataFrame, identity_cols: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``identity_cols`` and ``keep``, returning only the ``keep`` columns.

    Columns needed only for deduplication are shuffled as a 128-bit fingerprint instead of as
    text, which makes the shuffle several times smaller. Two different rows would merge only if
    they matched on every ``keep`` column and their fingerprints collided.
    """
    fingerprint_cols = [name for name in identity_cols if name not in keep]
    if not fingerprint_cols:
        return df.select(*keep).distinct()
    return with_fingerprint(df, keep, fingerprint_cols).distinct().drop(*FINGERPRINT)


def explode_numbered_copies(
    df: DataFrame, copies: str, spread: bool = False
) -> DataFrame:
    """Repeat each row by the count in column ``copies``, adding a zero-based ``copy_no``.

    Counts must be positive. Copies are generated in blocks to limit array sizes. With ``spread``,
    a row's blocks are repartitioned across tasks at the cost of a shuffle.
    """
    block_starts = f"sequence(0L, {copies} - 1, {COPIES_PER_BLOCK}L)"
    blocks = df.selectExpr("*", f"explode({block_starts}) AS block_start")
    if spread:
        blocks = blocks.repartition(get_parallelism(df.sparkSession), *blocks.columns)
    copy_numbers = (
        f"sequence(block_start, least({copies}, block_start + {COPIES_PER_BLOCK}) - 1)"
    )
    return blocks.selectExpr(
        "* EXCEPT (block_start)", f"explode({copy_numbers}) AS copy_no"
    )


def repeat_rows(df: DataFrame, copies: str, spread: bool = False) -> DataFrame:
    """Repeat each row by the count in column ``copies``, then drop that column."""
    return explode_numbered_copies(df, copies, spread).drop(copies, "copy_no")
