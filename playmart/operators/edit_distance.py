"""An exact edit-distance join that avoids all-pairs comparison within a blocking key.

If two strings are within k edits and one is split into k + 1 segments, at least one segment occurs
unchanged in the other, near its original position. Segments therefore serve as equi-join keys
(Li, Deng, Wang and Feng, "Pass-Join", VLDB 2012).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from playmart.operators.skew import spread_join


def edit_distance_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_col: str,
    right_col: str,
    max_edits: int,
) -> DataFrame:
    """Join rows with equal ``keys`` whose text columns are within ``max_edits`` edits.

    Adds ``edits``, the Levenshtein distance in code points. A pair is returned once per matching
    segment, so the result can contain duplicates.
    """
    num_segments = max_edits + 1
    indexed = right.selectExpr("*", f"explode(sequence(0, {max_edits})) AS segment_no")
    segment_key = _segment_key(right_col, f"length({right_col})", "0", num_segments)
    indexed = indexed.selectExpr("* EXCEPT (segment_no)", f"{segment_key} AS segment")

    probes = left.selectExpr("*", f"inline({_alignments(max_edits)})")
    segment_key = _segment_key(
        left_col, f"(length({left_col}) - surplus)", "shift", num_segments
    )
    probes = probes.selectExpr(
        "* EXCEPT (segment_no, surplus, shift)", f"{segment_key} AS segment"
    )

    pairs = spread_join(probes, indexed, [*keys, "segment"], spread_by=[left_col]).drop(
        "segment"
    )
    with_distance = pairs.selectExpr(
        "*", f"levenshtein({left_col}, {right_col}) AS edits"
    )
    return with_distance.filter(f"edits <= {max_edits}")


def _segment_key(text_col: str, length: str, shift: str, num_segments: int) -> str:
    """Build a SQL expression that hashes one segment of ``text_col`` into a join key.

    Segment boundaries are computed for a string of ``length`` and then offset by ``shift``.
    """
    start = f"(segment_no * {length} div {num_segments})"
    size = f"((segment_no + 1) * {length} div {num_segments} - {start})"
    segment = f"substring({text_col}, cast({start} + {shift} + 1 AS int), cast({size} AS int))"
    return f"xxhash64({length}, segment_no, {segment})"


def _alignments(max_edits: int) -> str:
    """Build a SQL array of the shifts to probe for each segment and length difference.

    ``surplus`` is the probe string's length minus the indexed string's. It is enough to match a
    segment with at most ``segment_no`` edits before it and the remaining edits after it, which
    bounds its shift from both sides.
    """
    offsets = range(-max_edits, max_edits + 1)
    structs = [
        f"named_struct('segment_no', {segment_no}, 'surplus', {length_diff}, 'shift', {shift})"
        for segment_no in range(max_edits + 1)
        for length_diff in offsets
        for shift in offsets
        if abs(shift) <= segment_no
        and abs(length_diff - shift) <= max_edits - segment_no
    ]
    return f"array({', '.join(structs)})"
