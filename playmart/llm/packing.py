"""Bin packing of document pieces into training sequences, with repacking guided by lower bounds.

Pieces are hashed into partitions of bounded size, and each is packed with best-fit decreasing. A
partition whose sequence count equals its lower bound is optimal and is never repacked. Partitions
with an optimality gap are paired, and the pieces in their underfilled sequences are repacked
together. Packing uses only keys and lengths; token ids are joined back once, at the end.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, monotonically_increasing_id, xxhash64

from playmart.llm.arrays import run_offsets
from playmart.llm.batches import named
from playmart.llm.bins import best_fit_decreasing, bin_count_lower_bound
from playmart.operators.frames import (
    distinct_values,
    create_small_df,
    aggregate_by,
    union_all,
)
from playmart.session import default_settings
from playmart.warehouse.scratch import Scratch

PARTITION_PIECES = 50_000

# Keep Arrow batches small: the workers that produce the pieces need their memory for the tokenizer.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "8MB"}
_SEQUENCE_BITS = 32
_KEYS = ["serial", "lot", "length"]
_PLACEMENT_SCHEMA = (
    "serial bigint, lot bigint, length bigint, partition bigint, sequence_id bigint,"
    " offset bigint, n_sequences bigint, lower_bound bigint"
)


@dataclass(frozen=True)
class PackingResult:
    """Packed ``pieces`` with their placements, and per-partition optimality ``certificates``.

    Each certificate has ``partition``, ``n_pieces``, ``n_tokens``, ``n_sequences``, ``lower_bound``
    and ``gap`` (``n_sequences - lower_bound``).
    """

    pieces: DataFrame
    certificates: DataFrame


def pack_pieces(
    pieces: DataFrame, capacity: int, *, partition_pieces: int = PARTITION_PIECES
) -> PackingResult:
    """Assign a ``sequence_id`` and ``offset`` to each (``doc_id``, ``piece``, ``length``) row.

    A sequence holds at most ``capacity`` tokens, contiguous from offset 0. Existing ``sequence_id``
    and ``offset`` columns are replaced, and other columns pass through. Duplicate rows and rows
    with null ids are packed normally, and a hash of the ids breaks ties on length. Raises
    ``ValueError`` if any length is null or not between 1 and ``capacity``.

    Repacking runs for at most log2(partition count) rounds. Each round ranks the partitions that
    still have a gap and pairs those whose ranks differ only in that round's bit. A pair's new
    packing is accepted only if it uses fewer sequences. Repacking stops early only when fewer than
    two partitions have a gap, or when every rank bit has been tried without improvement.
    """
    scratch = Scratch(pieces.sparkSession)
    input_columns = pieces.drop("sequence_id", "offset").columns
    keyed = pieces.select(
        monotonically_increasing_id().alias("serial"),
        xxhash64("doc_id", "piece").alias("lot"),
        col("length").cast("bigint").alias("length"),
        *(named(name).alias(f"_{i}") for i, name in enumerate(input_columns)),
    )
    with default_settings(pieces.sparkSession, _SMALL_BATCH_CONF):
        materialized = scratch.keep(keyed)
    n_pieces, n_valid = materialized.selectExpr(
        "count(*)", f"count_if(length BETWEEN 1 AND {capacity})"
    ).first()
    if n_valid < n_pieces:
        raise ValueError(
            f"{n_pieces - n_valid} pieces have no length between 1 and {capacity}"
        )

    partition_bits = (max(n_pieces - 1, 0) // partition_pieces).bit_length()
    partitioned = materialized.selectExpr(
        *_KEYS, f"pmod(xxhash64(serial), {2**partition_bits}) AS partition"
    )
    pack = partial(_pack_partition, capacity)
    repack = partial(_repack_partition_pair, capacity)
    placements = scratch.keep(
        partitioned.groupBy("partition").applyInArrow(
            lambda t: pack(t), _PLACEMENT_SCHEMA
        )
    )
    optimal_placements, stalled_rounds = [], 0
    for round_index in range(partition_bits):
        with_gaps = placements.filter("n_sequences > lower_bound")
        previous_count, partitions = _sequence_count(with_gaps), distinct_values(
            with_gaps, "partition"
        )
        rank_bits = (len(partitions) - 1).bit_length()
        if not previous_count or stalled_rounds >= rank_bits:
            break
        optimal_placements.append(placements.filter("n_sequences = lower_bound"))
        pair_rows = [
            (partition, rank | 1 << round_index % rank_bits)
            for rank, partition in enumerate(partitions)
        ]
        pair_lookup = create_small_df(
            scratch.spark, {"partition": "bigint", "pair": "bigint"}, pair_rows
        )
        pairs = with_gaps.join(broadcast(pair_lookup), "partition").select(
            *placements.columns, "pair"
        )
        placements = scratch.keep(
            pairs.groupBy("pair").applyInArrow(lambda t: repack(t), _PLACEMENT_SCHEMA)
        )
        stalled_rounds = (
            stalled_rounds + 1 if _sequence_count(placements) == previous_count else 0
        )

    placements = union_all([*optimal_placements, placements])
    joined = materialized.join(
        placements.select("serial", "sequence_id", "offset"), "serial"
    )
    certificates = aggregate_by(
        placements,
        ["partition"],
        n_pieces="count(*)",
        n_tokens="sum(length)",
        n_sequences="max(n_sequences)",
        lower_bound="max(lower_bound)",
        gap="max(n_sequences - lower_bound)",
    )
    return PackingResult(
        joined.drop(*_KEYS).toDF(*input_columns, "sequence_id", "offset"), certificates
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return the ``length``, concatenated ``ids`` and piece start ``offsets`` per ``sequence_id``."""
    sorted_pieces_expr = "array_sort(collect_list(struct(offset, ids)))"
    sequences = aggregate_by(
        packed, ["sequence_id"], length="sum(length)", pieces=sorted_pieces_expr
    )
    ids_expr = (
        "aggregate(pieces.ids, X'', (so_far, next) -> concat(so_far, next)) AS ids"
    )
    return sequences.selectExpr(
        "sequence_id", "length", ids_expr, "pieces.offset AS offsets"
    )


def _sequence_count(placements: DataFrame) -> int:
    return placements.filter("offset = 0").count()


def _pack_partition(capacity: int, pieces: pa.Table) -> pa.Table:
    pieces = pieces.sort_by([("lot", "ascending"), ("serial", "ascending")])
    bins = best_fit_decreasing(pieces["length"].to_numpy(), capacity)
    return _build_layout_with_bounds(
        pieces, bins, pieces["partition"][0].as_py(), capacity
    )


def _repack_partition_pair(capacity: int, pair: pa.Table) -> pa.Table:
    """Repack two partitions' underfilled sequences and redistribute all sequences round-robin.

    Keep the existing placements unless repacking reduces the sequence count.
    """
    pair = pair.drop_columns("pair").sort_by(
        [("lot", "ascending"), ("serial", "ascending")]
    )
    partitions = np.unique(pair["partition"].to_numpy())
    lengths = pair["length"].to_numpy()
    old_bin_ids, bins = np.unique(pair["sequence_id"].to_numpy(), return_inverse=True)
    is_underfilled = np.bincount(bins, lengths)[bins] < capacity
    bins[is_underfilled] = len(old_bin_ids) + best_fit_decreasing(
        lengths[is_underfilled], capacity
    )
    new_bin_ids, bins = np.unique(bins, return_inverse=True)
    if len(new_bin_ids) >= len(old_bin_ids):
        return pair
    bins, targets = np.divmod(bins, len(partitions))
    return pa.concat_tables(
        _build_layout_with_bounds(
            pair.filter(targets == target),
            bins[targets == target],
            partitions[target],
            capacity,
        )
        for target in np.unique(targets)
    )


def _build_layout_with_bounds(
    pieces: pa.Table, bins: np.ndarray, partition: int, capacity: int
) -> pa.Table:
    """Add each piece's sequence id and offset, plus the partition's bin count and lower bound."""
    order = np.argsort(bins, kind="stable")
    pieces = pieces.select(_KEYS).take(order)
    bins = bins[order]
    lengths = pieces["length"].to_numpy()
    bin_offsets = run_offsets(bins)
    starts = np.cumsum(lengths) - lengths
    new_columns = {
        "partition": partition,
        "sequence_id": (partition << _SEQUENCE_BITS) + bins,
        "offset": starts - np.repeat(starts[bin_offsets[:-1]], np.diff(bin_offsets)),
        "n_sequences": len(bin_offsets) - 1,
        "lower_bound": bin_count_lower_bound(lengths, capacity),
    }
    for name, values in new_columns.items():
        pieces = pieces.append_column(
            name, pa.array(np.full(len(bins), values, np.int64))
        )
    return pieces
