"""Self-joins within candidate groups, tiled to distribute large groups across tasks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from playmart.session import get_parallelism

TILE_ROWS = 256


def pairs_in_tiles(
    df: DataFrame,
    group_col: str,
    size_col: str,
    columns: Sequence[str],
    leading: str = "true",
) -> DataFrame:
    """Return pairs of rows within each group, with ``columns`` suffixed ``_a`` and ``_b``.

    Row ``_a`` satisfies the ``leading`` predicate and has the smaller value in the first column.
    This is the last step of a similarity search, which has already made its groups as small as
    possible without losing matches. ``size_col`` holds the number of rows in the group that satisfy
    ``leading``; if there are many, they are split into tiles.
    """
    tile_count = f"({size_col} div {TILE_ROWS} + 1)"
    tile_expr = f"pmod(xxhash64({columns[0]}), {tile_count}) AS tile"
    all_tiles_expr = f"explode(sequence(0L, {tile_count} - 1)) AS tile"
    left = df.filter(leading).selectExpr(
        group_col, tile_expr, *suffix_columns(columns, "a")
    )
    right = df.selectExpr(group_col, all_tiles_expr, *suffix_columns(columns, "b"))
    # Spark would coalesce partitions based on input size, but this join's output is far larger.
    left, right = (
        side.repartition(get_parallelism(df.sparkSession), group_col, "tile")
        for side in (left, right)
    )
    return (
        left.join(right, [group_col, "tile"])
        .filter(f"{columns[0]}_a < {columns[0]}_b")
        .drop(group_col, "tile")
    )


def suffix_columns(columns: Sequence[str], suffix: str) -> list[str]:
    """Return select expressions that alias each column as ``<column>_<suffix>``."""
    return [f"{column} AS {column}_{suffix}" for column in columns]
