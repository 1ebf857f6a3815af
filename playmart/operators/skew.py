"""Salted joins for a left side skewed by hot keys, such as a hit track or a shared account.

Adaptive query execution (AQE) splits a skewed partition only when both join inputs come directly
from a shuffle, which isn't the case once the right side has been aggregated by the join key. These
joins salt the hot keys explicitly and replicate the matching right rows to every salt bucket.
The salt is a hash of the row's own values, so it is deterministic across task retries.
Duplicate rows therefore share a salt bucket; since a salted join does read directly from two
shuffles, AQE can still split those.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from playmart.functions.sql import is_in, quoted
from playmart.operators.sizes import estimated_bytes, fits_in_broadcast
from playmart.session import get_parallelism

MAX_LANES = 2_000
ROWS_PER_LANE = 20_000

# Target sample size for hot key detection, and the minimum and maximum sampling fractions.
PROBE_BYTES = 2**30
PROBE_FRACTIONS = (0.0005, 0.02)


def get_salt_bucket_count(spark: SparkSession) -> int:
    """Return the number of salt buckets needed to distribute a hot key across all tasks."""
    return min(4 * get_parallelism(spark), MAX_LANES)


def hash_of(columns: Sequence[str]) -> str:
    """Return the SQL hash expression that ``find_hot_key_hashes`` uses to identify a key value."""
    return f"xxhash64({', '.join(map(quoted, columns))})"


def find_hot_key_hashes(df: DataFrame, *keys: Sequence[str]) -> list[list[int]]:
    """Return the hashes of the hot values for each list of key columns.

    A value is hot if it exceeds one salt bucket's share of the rows, so there are fewer hot values
    than buckets. Frequencies come from a sample, which only affects how work is distributed and
    never the join result.
    """
    salt_count = get_salt_bucket_count(df.sparkSession)
    min_fraction, max_fraction = PROBE_FRACTIONS
    fraction = max(
        min_fraction, min(max_fraction, PROBE_BYTES / (estimated_bytes(df) + 1))
    )
    hashes = df.sample(fraction, seed=1).selectExpr(
        f"posexplode(array({', '.join(map(hash_of, keys))})) AS (key_no, key_hash)"
    )
    counts = hashes.rollup("key_no", "key_hash").count().filter("key_no IS NOT NULL")
    top_counts = (
        counts.orderBy(desc("count")).limit((salt_count + 1) * len(keys)).collect()
    )
    sample_size = max((count for _, _, count in top_counts), default=0)
    hot_keys = [
        row
        for row in top_counts
        if row.key_hash is not None and row["count"] * salt_count > sample_size
    ]
    return [
        [row.key_hash for row in hot_keys if row.key_no == i] for i in range(len(keys))
    ]


def spread_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    probe: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join that handles skewed keys in ``left``.

    If the right side is small enough, a plain join lets Spark broadcast it. Otherwise hot keys are
    detected and their rows are salted by a hash of the ``spread_by`` columns. ``probe`` is a
    DataFrame that has the same hot keys as ``left`` and is cheaper to scan.
    """
    if not fits_in_broadcast(right):
        (hot_hashes,) = find_hot_key_hashes(left if probe is None else probe, keys)
        if hot_hashes:
            salt_count = _salt_count_expr(left.sparkSession, keys, hot_hashes)
            return _join_on_salt(
                _add_salt(left, spread_by, salt_count), right, keys, how, salt_count
            )
    return left.join(right, list(keys), how)


def deduplicate_and_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    *,
    merge: Callable[[DataFrame], DataFrame],
    spread_by: Sequence[str],
    probe: DataFrame,
) -> DataFrame:
    """Join ``merge(left)`` as ``spread_join`` would, shuffling ``left`` once instead of twice.

    ``merge`` deduplicates rows, like ``distinct``, and must treat any extra column as part of the
    row. Duplicates share their join key and salt, so they can be merged after the join's own
    shuffle. Map-side deduplication is used only if ``probe``, which holds the keys and some other
    columns of ``left``, contains a heavily duplicated row.
    """
    if fits_in_broadcast(right):
        return merge(left).join(right, list(keys), how)
    hot_key_hashes, hot_row_hashes = find_hot_key_hashes(probe, keys, probe.columns)
    salt_count = _salt_count_expr(left.sparkSession, keys, hot_key_hashes)
    salted = _add_salt(left, spread_by, salt_count)
    deduplicated = merge(
        salted if hot_row_hashes else salted.repartition(*keys, "join_lane")
    )
    return _join_on_salt(deduplicated, right, keys, how, salt_count)


def salted_join_by_degree(
    links: DataFrame,
    nodes: DataFrame,
    key: str,
    degree_col: str,
    *,
    spread_by: Sequence[str],
) -> DataFrame:
    """Join a graph's edges to one row per node. Both inputs hold the node degree in ``degree_col``.

    Iterative algorithms already know the degrees, so they needn't sample for hot keys in each
    iteration. A shuffle hash join built on the nodes avoids repeatedly sorting the edges.
    """
    if fits_in_broadcast(nodes):
        return links.join(nodes.drop(degree_col), key)
    salt_count = f"least({degree_col} div {ROWS_PER_LANE} + 1, {MAX_LANES})"
    salted = _add_salt(links, spread_by, salt_count)
    return _join_on_salt(
        salted, nodes, [key, degree_col], "inner", salt_count, hint="shuffle_hash"
    )


def _salt_count_expr(
    spark: SparkSession, keys: Sequence[str], hot: Sequence[int]
) -> str:
    return f"if({is_in(hash_of(keys), hot)}, {get_salt_bucket_count(spark)}, 1)"


def _add_salt(df: DataFrame, spread_by: Sequence[str], salt_count: str) -> DataFrame:
    # Without the coalesce, an inner join would re-evaluate the hashes in a null filter.
    return df.selectExpr(
        "*", f"coalesce(pmod({hash_of(spread_by)}, {salt_count}), 0) AS join_lane"
    )


def _join_on_salt(
    salted: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    salt_count: str,
    hint: str = "",
) -> DataFrame:
    replicated = right.selectExpr(
        "*", f"explode(sequence(0L, {salt_count} - 1)) AS join_lane"
    )
    joined = salted.join(
        replicated.hint(hint) if hint else replicated, [*keys, "join_lane"], how
    )
    return joined.drop("join_lane")
