"""Exact column profiles, used to choose quality rules and column widths."""

from pyspark.sql import DataFrame

from playmart.functions.sql import literal, quoted
from playmart.operators.frames import aggregate_by, union_all


def profile_columns(table_name: str, df: DataFrame) -> DataFrame:
    """Compute null and distinct counts, min/max and string widths for all columns in one scan.

    Columns are unpivoted and partially aggregated by value, so each task shuffles a frequent value
    only once. Each data type has its own value column, which preserves numeric ordering.
    """
    dtypes = dict.fromkeys(["string", *(dtype for _, dtype in df.dtypes)])
    value_cols = {dtype: f"slot_{i}" for i, dtype in enumerate(dtypes)}
    string_col = value_cols["string"]
    stack_rows = [
        ", ".join(
            [
                str(i),
                *(quoted(name) if t == dtype else f"NULL::{t}" for t in value_cols),
            ]
        )
        for i, (name, dtype) in enumerate(df.dtypes)
    ]
    stack_cols = ["column_no", *value_cols.values()]
    unpivoted_df = df.selectExpr(
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS ({', '.join(stack_cols)})"
    )
    # Ensure every column appears in the profile, even if the table is empty.
    placeholder_df = df.sparkSession.range(len(stack_rows), numPartitions=1).selectExpr(
        "cast(id AS int) AS column_no", "0L AS copies"
    )
    value_counts = union_all(
        [aggregate_by(unpivoted_df, stack_cols, copies="count(*)"), placeholder_df]
    )

    def agg_as_string(func: str) -> str:
        return f"coalesce({', '.join(f'string({func}({col}))' for col in value_cols.values())})"

    is_null = " AND ".join(f"{col} IS NULL" for col in value_cols.values())
    is_string = f"array({', '.join(literal(dtype == 'string') for _, dtype in df.dtypes)})[column_no]"
    profile = aggregate_by(
        value_counts,
        ["column_no"],
        row_count="sum(copies)",
        null_count=f"sum(if({is_null}, copies, 0))",
        distinct_count=f"count_if(NOT ({is_null}))",
        min_value=agg_as_string("min"),
        max_value=agg_as_string("max"),
        empty_count=f"if({is_string}, sum(if({string_col} = '', copies, 0)), NULL)",
        max_bytes=f"max(octet_length({string_col}))",
    )
    return profile.selectExpr(
        f"{literal(table_name)} AS table_name",
        f"array({', '.join(map(literal, df.columns))})[column_no] AS column_name",
        "* EXCEPT (column_no)",
    )
