"""Corpus-wide counts of the signatures that are exclusive to each holder.

Signatures are shuffled in packets to buckets of bounded size. Each sender first pre-aggregates to
one entry per signature, recording its only holder or marking it as shared. With more than
``fan_out`` buckets, the same aggregation runs over several levels of increasingly fine buckets.
This keeps every group small under skew, even if a third of the corpus has the same signature.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from playmart.llm.arrays import list_sums, run_offsets
from playmart.llm.batches import flatten_lists, group_into_packets, slice_batches
from playmart.llm.count_exchange import FAN_OUT

BUCKET_ENTRIES = 2_000_000

_SHARED = 0
_PACKET_SCHEMA = "address bigint, signatures array<{}>, holders array<bigint>"


def count_exclusive_signatures(
    texts: DataFrame,
    signature_fn: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]],
    expected_entries: int,
    *,
    bucket_entries: int = BUCKET_ENTRIES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Return each ``holder`` that has exclusive signatures, with their count in ``own``.

    ``signature_fn`` returns the 64-bit signatures of a batch of texts and the holder of each. The
    last level identifies a signature by its bucket and 32 bits, so collisions may cause a few
    exclusive signatures to be treated as shared.
    """
    levels = [max(-(-expected_entries // bucket_entries), 1)]
    while levels[0] > fan_out:
        top_buckets = -(-levels[0] // fan_out)
        levels = [top_buckets * fan_out**n for n in range(len(levels) + 1)]
    leaf_buckets = levels[-1]

    def build_packets(
        buckets: int, sender: int, signatures: np.ndarray, holders: np.ndarray
    ) -> pa.Table:
        signatures, holders = _find_exclusive_holders(signatures, holders)
        # Sort by holder so that the holder IDs compress to a few bytes each.
        order = np.argsort(holders)
        signatures = signatures[order].view(np.int64)
        holders = holders[order]
        address = (signatures >> 32) % buckets + buckets * (
            sender % (leaf_buckets // buckets)
        )
        payload = signatures.astype(np.int32) if buckets == leaf_buckets else signatures
        return pa.table(
            group_into_packets(address, signatures=payload, holders=holders)
        )

    def emit_packets(batches):
        for sender, batch in enumerate(
            slice_batches(batches), TaskContext.get().partitionId()
        ):
            yield from build_packets(
                levels[0], sender, *signature_fn(batch["text"])
            ).to_batches()

    def forward_packets(buckets: int, packets: pa.Table) -> pa.Table:
        sender_group = packets["address"][0].as_py() // (buckets // fan_out)
        return build_packets(
            buckets,
            sender_group,
            flatten_lists(packets["signatures"]),
            flatten_lists(packets["holders"]),
        )

    def count_by_holder(packets):
        _, holders = _find_exclusive_holders(
            flatten_lists(packets["signatures"]), flatten_lists(packets["holders"])
        )
        holders, counts = np.unique(holders[holders != _SHARED], return_counts=True)
        return pa.table(
            group_into_packets(
                holders % leaf_buckets, holders=holders, counts=counts.astype(np.int32)
            )
        )

    def sum_counts(packets):
        holders = flatten_lists(packets["holders"])
        counts = flatten_lists(packets["counts"])
        order = np.argsort(holders)
        holders, counts = holders[order], counts[order]
        offsets = run_offsets(holders)
        return pa.table(
            {"holder": holders[offsets[:-1]], "own": list_sums(counts, offsets)}
        )

    ddl = {
        buckets: _PACKET_SCHEMA.format("int" if buckets == leaf_buckets else "bigint")
        for buckets in levels
    }
    packets_df = texts.select("text").mapInArrow(emit_packets, ddl[levels[0]])
    for buckets in levels[1:]:
        packets_df = _apply_per_address(
            packets_df, partial(forward_packets, buckets), ddl[buckets]
        )
    partial_counts = _apply_per_address(
        packets_df,
        count_by_holder,
        "address bigint, holders array<bigint>, counts array<int>",
    )
    return _apply_per_address(partial_counts, sum_counts, "holder bigint, own bigint")


def _apply_per_address(
    packets_df: DataFrame, func: Callable[[pa.Table], pa.Table], ddl: str
) -> DataFrame:
    return packets_df.groupBy("address").applyInArrow(
        lambda packets: func(packets), ddl
    )


def _find_exclusive_holders(
    signatures: np.ndarray, holders: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(signatures)
    signatures = signatures[order]
    holders = holders[order]
    starts = run_offsets(signatures)[:-1]
    is_exclusive = np.minimum.reduceat(holders, starts) == np.maximum.reduceat(
        holders, starts
    )
    return signatures[starts], np.where(is_exclusive, holders[starts], _SHARED)
