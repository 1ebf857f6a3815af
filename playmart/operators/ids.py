"""Integer surrogate ids for wide keys, so that iterative jobs shuffle numbers instead of text."""

from dataclasses import dataclass
from itertools import accumulate, count

from pyspark.sql import DataFrame

from playmart.functions.sql import quoted
from playmart.operators.frames import aggregate_by
from playmart.warehouse.scratch import Scratch

# Number of low bits that ``monotonically_increasing_id`` uses for the row number in a partition.
_ROW_BITS = 33


@dataclass(frozen=True)
class HashedKeys:
    """Distinct keys and their hashed ids.

    ``rows`` holds each key with its ``id``, ``id_of`` is the SQL expression that computes the id
    from the key columns, and ``size`` is the number of keys.
    """

    rows: DataFrame
    id_of: str
    size: int


def hash_keys(keys: DataFrame, scratch: Scratch) -> HashedKeys:
    """Assign each distinct row of non-null ``keys`` a 64-bit hash id, verified to be unique.

    Large tables can then compute their ids without a join. Retries with a new seed on collision.
    """
    distinct_keys = scratch.keep(keys.distinct())
    for seed in count():
        id_expr = f"xxhash64({seed}, {', '.join(map(quoted, keys.columns))})"
        key_count, id_count = distinct_keys.selectExpr(
            "count(*)", f"count(DISTINCT {id_expr})"
        ).first()
        if id_count == key_count:
            return HashedKeys(
                distinct_keys.selectExpr("*", f"{id_expr} AS id"), id_expr, key_count
            )


def add_global_row_number(df: DataFrame, order_by: list, scratch: Scratch) -> DataFrame:
    """Add ``position``, a zero-based row number by ``order_by``, without a single-partition window.

    The rows are range-sorted and materialized; only one count per partition is collected.
    """
    sorted_df = df.orderBy(*order_by).selectExpr(
        "*", "monotonically_increasing_id() AS serial"
    )
    materialized_df = scratch.keep(sorted_df)
    partition_id = f"cast(shiftright(serial, {_ROW_BITS}) AS int)"
    row_counts = dict(
        aggregate_by(materialized_df, [partition_id], size="count(*)").collect()
    )
    offsets = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=0
    )
    offset_expr = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_id}]"
    )
    return materialized_df.selectExpr(
        "* EXCEPT (serial)", f"{offset_expr} + serial % {2**_ROW_BITS} AS position"
    )
