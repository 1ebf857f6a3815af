"""Tree aggregation that returns corpus totals for each sender's keys, with bounded group sizes.

A sender hash-partitions its distinct keys and their counts across at most ``fan_out`` nodes, with
one compact request per node. Each node receives requests from about as many senders. If that is
only a subset of the senders, the node sums their counts and acts as a sender to the next level.
The totals return along the same path. This avoids tiny requests and large groups, even for a hot
key that every sender has. One level supports ``fan_out`` senders, and three levels a billion.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from playmart.llm import varints
from playmart.llm.arrays import run_offsets, mix64

FAN_OUT = 1024


@dataclass(frozen=True)
class CountExchange:
    """One aggregation level for ``senders`` senders, with the per-key counts named in ``counters``.

    Senders are partitioned into regions, and each region has one node per key bucket.
    ``earlier_buckets`` is the number of buckets the previous levels partitioned the keys into.
    """

    counters: Sequence[str]
    senders: int
    fan_out: int = FAN_OUT
    earlier_buckets: int = 1

    @property
    def request_ddl(self) -> str:
        return f"{self._reply_ddl}, keys binary"

    @property
    def _reply_ddl(self) -> str:
        return ", ".join(
            ["node bigint", "sender bigint", *(f"{c} binary" for c in self.counters)]
        )

    @property
    def _regions(self) -> int:
        return max(-(-self.senders // self.fan_out), 1)

    @property
    def _buckets(self) -> int:
        return self.earlier_buckets * (min(self.senders, self.fan_out) // 2 + 1)

    def requests(
        self, sender: int, keys: np.ndarray, counts: Sequence[np.ndarray]
    ) -> pa.Table:
        """Build a sender's requests. ``keys`` must be non-negative and in ascending order."""
        order, buckets = self._dealt(keys)
        offsets = run_offsets(buckets)
        region = int(mix64(np.array([sender]))[0]) % self._regions
        columns = {
            "node": region * self._buckets + buckets[offsets[:-1]].astype(np.int64),
            "sender": np.full(len(offsets) - 1, sender),
            **{
                c: varints.encode(values[order], offsets)
                for c, values in zip(self.counters, counts)
            },
            "keys": varints.encode_ascending(keys[order], offsets),
        }
        return pa.table(columns)

    def replies(self, requests: DataFrame) -> DataFrame:
        """Aggregate the counts and return one reply per request, keyed by its ``sender``."""
        by_node = requests.groupBy("node")

        def build_replies(node_requests):
            _, key_indices, offsets, sums = self._merged(node_requests)
            return self._answers(node_requests, key_indices, offsets, sums)

        if self._regions == 1:
            return by_node.applyInArrow(build_replies, self._reply_ddl)
        parent = CountExchange(
            self.counters, self._regions, self.fan_out, self._buckets
        )

        def forward_partial_sums(node_requests):
            keys, _, _, sums = self._merged(node_requests)
            return parent.requests(node_requests["node"][0].as_py(), keys, sums)

        def propagate_totals(node_requests, node_replies):
            keys, key_indices, offsets, _ = self._merged(node_requests)
            return self._answers(
                node_requests, key_indices, offsets, parent.totals(keys, node_replies)
            )

        parent_replies = parent.replies(
            by_node.applyInArrow(forward_partial_sums, self.request_ddl)
        )
        cogrouped = by_node.cogroup(parent_replies.groupBy("sender"))
        return cogrouped.applyInArrow(propagate_totals, self._reply_ddl)

    def totals(self, keys: np.ndarray, replies: pa.Table) -> list[np.ndarray]:
        """Decode all replies to one sender into per-counter totals aligned with ``keys``."""
        replies = replies.sort_by("node")
        totals = np.empty((len(self.counters), len(keys)), np.int64)
        totals[:, self._dealt(keys)[0]] = [
            varints.decode(replies[c])[0] for c in self.counters
        ]
        return list(totals)

    def _dealt(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        buckets = (mix64(keys) % self._buckets).astype(
            np.min_scalar_type(self._buckets)
        )
        order = np.argsort(buckets, kind="stable")
        return order, buckets[order]

    def _merged(self, requests: pa.Table) -> tuple:
        """Return a node's distinct keys, inverse indices, request offsets and summed counts."""
        request_keys, offsets = varints.decode_ascending(requests["keys"])
        keys, key_indices = np.unique(request_keys, return_inverse=True)
        sums = [
            np.bincount(key_indices, varints.decode(requests[c])[0])
            for c in self.counters
        ]
        return keys, key_indices, offsets, [values.astype(np.int64) for values in sums]

    def _answers(
        self, requests: pa.Table, key_indices, offsets, totals: list[np.ndarray]
    ) -> pa.Table:
        replies = requests.select(["node", "sender"])
        for counter, values in zip(self.counters, totals):
            replies = replies.append_column(
                counter, varints.encode(values[key_indices], offsets)
            )
        return replies
