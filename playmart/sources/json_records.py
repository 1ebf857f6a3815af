"""Distributed splitting of multiline or concatenated JSON into records.

A JSON string can't contain a line break, so each line can be scanned for braces independently.
Lines are split into fragments after every closing brace, and the running nesting depth identifies
the fragments that end a record. Running sums are computed within blocks of lines; the per-file
window sees only one aggregate row per block, so no single task has to read a whole file.
"""

from pyspark.sql import DataFrame

from playmart.operators.frames import aggregate_by

BLOCK_LINES = 20_000

_STRING_PATTERN = r'"(?:[^"\\]++|\\.?)*+"?'
_UP_TO_CLOSING_BRACE_PATTERN = rf'(?s)(?:[^"}}]++|{_STRING_PATTERN})*+\}}?'
_NON_BRACE_PATTERN = rf'(?s)(?:[^"{{}}]++|{_STRING_PATTERN})++'


def assemble_multiline_records(
    lines: DataFrame, block_lines: int = BLOCK_LINES
) -> DataFrame:
    """Assemble rows of ``file_key``, ``line_no`` and ``line`` into one row per JSON record.

    Returns ``file_key``, a 1-based ``record_no`` and the record text as ``line``. Only whitespace
    is dropped. Any other content between records is prepended to the next one, and a truncated
    final record is emitted as ``{``, so strict parsing rejects both.
    """
    fragments = lines.selectExpr(
        "file_key",
        f"line_no div {block_lines} AS block",
        "line_no",
        f"posexplode(regexp_extract_all(line, r'{_UP_TO_CLOSING_BRACE_PATTERN}', 0)) AS (cut_no, text)",
    ).filter(r"text RLIKE r'[^ \t\r\n]'")
    braces = fragments.selectExpr(
        "*", f"regexp_replace(text, r'{_NON_BRACE_PATTERN}', '') AS braces"
    )
    depth_deltas = braces.selectExpr(
        "* EXCEPT (braces)",
        "endswith(braces, '}') AS closes",
        "length(braces) - 2 * int(endswith(braces, '}')) AS step",
    )
    with_boundaries = _with_running_sum(depth_deltas, "step").selectExpr(
        "file_key",
        "block",
        "line_no",
        "cut_no",
        "text",
        "int(closes AND so_far <= 0) AS ends",
    )
    numbered = _with_running_sum(with_boundaries, "ends").selectExpr(
        "*", "so_far - ends + 1 AS record_no"
    )
    collect_expr = "collect_list(struct(line_no, cut_no, text)) FILTER (WHERE record_no <= in_file)"
    records = aggregate_by(
        numbered, ["file_key", "record_no"], cuts=f"sort_array({collect_expr})"
    )
    line_expr = r"if(size(cuts) = 0, '{', array_join(cuts.text, '\n')) AS line"
    return records.selectExpr("file_key", "record_no", line_expr)


def _with_running_sum(fragments: DataFrame, column: str) -> DataFrame:
    """Add the per-file running sum (``so_far``) and total (``in_file``) of ``column``."""
    block_offsets = aggregate_by(
        fragments, ["file_key", "block"], in_block=f"sum({column})"
    ).selectExpr(
        "file_key",
        "block",
        "sum(in_block) OVER (PARTITION BY file_key ORDER BY block) - in_block AS before_block",
        "sum(in_block) OVER (PARTITION BY file_key) AS in_file",
    )
    block_running_sum = (
        f"sum({column}) OVER (PARTITION BY file_key, block ORDER BY line_no, cut_no)"
    )
    joined = fragments.join(block_offsets, ["file_key", "block"])
    return joined.selectExpr("*", f"before_block + {block_running_sum} AS so_far")
