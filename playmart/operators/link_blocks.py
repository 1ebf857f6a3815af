"""A graph partitioned into cached blocks for iterative message passing.

A join and an aggregation would shuffle a keyed row for nearly every edge in every iteration.
Instead, the order of the values exchanged between two blocks is fixed up front, so each iteration
shuffles one *message* of packed doubles per pair of blocks.

An edge is stored in its source's block, which pre-aggregates values by target. A *hub*, a node
with more out-edges than there are blocks, instead sends its value once to each block, and its
edges are stored in their targets' blocks. This prevents high in-degree or out-degree nodes from
skewing block sizes.
"""

import sys
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, GroupedData

from playmart.warehouse.scratch import Scratch

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LINKS_PER_BLOCK = 1_000_000
MESSAGE_SCHEMA = "block int, sender int, numbers binary"

_STATE_SENDER = -1
_LAYOUT_SCHEMA = "block int, size int, peers binary, starts binary, " + ", ".join(
    f"{direction}_{field} binary"
    for direction in ("out", "in")
    for field in ("node", "slot", "share")
)


class Block:
    """A task-local view of one graph block. Node values are arrays ordered by node id."""

    def __init__(self, layout: pa.Table):
        self._layout = layout
        self.number = layout["block"][0].as_py()
        self.size = layout["size"][0].as_py()

    def send(self, values: np.ndarray) -> pa.Table:
        """Build the messages that propagate node ``values`` along outgoing edges."""
        node_idx, slot_idx, weights = self._links("out")
        slot_values = np.bincount(slot_idx, weights * values[node_idx])
        payloads = np.split(slot_values, self._array("starts"))[1:]
        return _encode_messages(self._array("peers"), self.number, payloads)

    def receive(self, messages: pa.Table) -> np.ndarray:
        """Return each node's weighted sum of source values over its incoming edges."""
        node_idx, slot_idx, weights = self._links("in")
        slot_values = _decode_messages(
            messages.filter(pc.not_equal(messages["sender"], _STATE_SENDER))
        )
        return np.bincount(node_idx, weights * slot_values[slot_idx], self.size)[
            : self.size
        ].astype(np.float64)

    def hold(self, values: np.ndarray) -> pa.Table:
        """Encode ``values`` as a state message addressed to this block."""
        return _encode_messages([self.number], _STATE_SENDER, [values])

    @staticmethod
    def held(messages: pa.Table) -> np.ndarray:
        """Decode the node values from the block's state message."""
        return _decode_messages(
            messages.filter(pc.equal(messages["sender"], _STATE_SENDER))
        )

    def _links(self, direction: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        weights = self._array(f"{direction}_share", np.float64)
        return (
            self._array(f"{direction}_node"),
            self._array(f"{direction}_slot"),
            weights,
        )

    def _array(self, name: str, dtype: type = np.int32) -> np.ndarray:
        return np.frombuffer(self._layout[name][0].as_buffer(), dtype)


class LinkBlocks:
    """Context manager that caches distinct ``nodes`` (``id``) and their ``links`` in blocks.

    Each edge has a ``source``, the source's out-degree ``fan_out``, a ``target`` and a weight
    ``share``. ``size``, the total number of nodes and edges, determines the number of blocks.
    """

    def __init__(self, nodes: DataFrame, links: DataFrame, size: int, scratch: Scratch):
        parallelism = nodes.sparkSession.sparkContext.defaultParallelism
        self._count = max(parallelism, size // LINKS_PER_BLOCK + 1)
        self._nodes = nodes.selectExpr(f"{self._block_of('id')} AS block", "id")
        cogrouped = self._by_block(self._nodes).cogroup(
            self._by_block(self._link_ends(links))
        )
        layouts = scratch.keep(
            cogrouped.applyInArrow(_build_block_layout, _LAYOUT_SCHEMA)
        )
        self._layouts = layouts.repartitionById(self._count, "block")

    def __enter__(self) -> "LinkBlocks":
        self._layouts.persist().count()
        return self

    def __exit__(self, *exc_info) -> None:
        self._layouts.unpersist()

    def pack(self, node_values: DataFrame) -> DataFrame:
        """Pack (``id``, ``number``) rows into one state message per block."""

        def pack_block(block_nodes: pa.Table) -> pa.Table:
            values = block_nodes.sort_by("id")["number"].to_numpy()
            return _encode_messages(
                [block_nodes["block"][0].as_py()], _STATE_SENDER, [values]
            )

        with_block = node_values.selectExpr(
            f"{self._block_of('id')} AS block", "id", "number"
        )
        return self._by_block(with_block).applyInArrow(pack_block, MESSAGE_SCHEMA)

    def unpack(self, messages: DataFrame) -> DataFrame:
        """Unpack state messages into one (``id``, ``number``) row per node."""

        def unpack_block(block_nodes: pa.Table, inbox: pa.Table) -> pa.Table:
            return pa.table(
                {"id": block_nodes.sort_by("id")["id"], "number": Block.held(inbox)}
            )

        cogrouped = self._by_block(self._nodes).cogroup(self._by_block(messages))
        id_type = dict(self._nodes.dtypes)["id"]
        return cogrouped.applyInArrow(unpack_block, f"id {id_type}, number double")

    def deliver(
        self,
        messages: DataFrame,
        func: Callable[[Block, pa.Table], pa.Table],
        schema: str = MESSAGE_SCHEMA,
    ) -> DataFrame:
        """Apply ``func`` to each block and its incoming messages, returning rows of ``schema``."""
        cogrouped = self._layouts.groupBy("block").cogroup(self._by_block(messages))
        return cogrouped.applyInArrow(
            lambda layout, inbox: func(Block(layout), inbox), schema
        )

    def _block_of(self, node_expr: str) -> str:
        return f"int(pmod(xxhash64({node_expr}), {self._count}))"

    def _by_block(self, df: DataFrame) -> GroupedData:
        return df.repartitionById(self._count, "block").groupBy("block")

    def _link_ends(self, links: DataFrame) -> DataFrame:
        """Assign each edge to a block, and add routing rows for its remote endpoint (``far``).

        A remote endpoint gets one routing row per peer block, stored in the endpoint's own block.
        """
        from_hub = f"fan_out > {self._count}"
        local_node = f"if({from_hub}, target, source)"
        remote_node = f"if({from_hub}, source, target)"
        local_endpoints = links.selectExpr(
            f"{self._block_of(local_node)} AS block",
            f"{self._block_of(remote_node)} AS peer",
            f"{from_hub} AS from_hub",
            f"{remote_node} AS far",
            f"NOT {from_hub} AS outward",
            f"{local_node} AS node",
            "share",
        )
        remote_endpoints = local_endpoints.select(
            "peer", "block", "from_hub", "far"
        ).distinct()
        return local_endpoints.union(
            remote_endpoints.selectExpr("*", "from_hub AS outward", "far AS node", "1D")
        )


def _build_block_layout(
    key: tuple[pa.Scalar], nodes: pa.Table, ends: pa.Table
) -> pa.Table:
    """Map each edge endpoint to its local node index and its *slot* in the concatenated messages.

    Sender and receiver sort the same remote endpoints, so they derive matching slots independently.
    """
    node_ids = nodes.sort_by("id")["id"].combine_chunks()
    arrays = {}
    for direction, is_outgoing in (("out", True), ("in", False)):
        endpoints = ends.filter(pc.equal(ends["outward"], is_outgoing))
        group_key = (
            endpoints["peer"].to_numpy().astype(np.int64) * 2
            + endpoints["from_hub"].to_numpy()
        )
        remote_rank = (
            pc.rank(endpoints["far"].combine_chunks(), tiebreaker="dense")
            .to_numpy()
            .astype(np.int64)
        )
        slot_keys, slot_idx = np.unique(
            group_key << 32 | remote_rank, return_inverse=True
        )
        if is_outgoing:
            peers, offsets = np.unique(slot_keys >> 33, return_index=True)
            arrays |= {
                "peers": peers.astype(np.int32),
                "starts": offsets.astype(np.int32),
            }
        # Targets missing from ``nodes`` map to a sentinel index past the end, which is never read.
        arrays[f"{direction}_node"] = (
            pc.index_in(endpoints["node"], node_ids).fill_null(len(node_ids)).to_numpy()
        )
        arrays[f"{direction}_slot"] = slot_idx.astype(np.int32)
        arrays[f"{direction}_share"] = endpoints["share"].to_numpy()
    scalars = {"block": key[0].as_py(), "size": len(node_ids)}
    columns = {name: pa.array([value], pa.int32()) for name, value in scalars.items()}
    return pa.table(
        columns | {name: [array.tobytes()] for name, array in arrays.items()}
    )


def _encode_messages(
    recipients: np.ndarray | list[int], sender: int, payloads: list[np.ndarray]
) -> pa.Table:
    return pa.table(
        {
            "block": pa.array(recipients, pa.int32()),
            "sender": pa.array([sender] * len(recipients), pa.int32()),
            "numbers": pa.array(
                [payload.tobytes() for payload in payloads], pa.binary()
            ),
        }
    )


def _decode_messages(messages: pa.Table) -> np.ndarray:
    return np.frombuffer(
        b"".join(messages.sort_by("sender")["numbers"].to_pylist()), np.float64
    )
