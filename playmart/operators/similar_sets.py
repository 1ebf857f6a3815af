"""Find pairs of owners with similar item sets, measured by Jaccard similarity.

MinHash LSH generates candidate pairs, and every candidate is verified exactly. With 72 bands of
four hashes, recall is 99% for pairs with similarity 0.5, and higher for more similar pairs.

Popular items make many dissimilar owners collide in one LSH bucket. Oversized buckets are split by
prefix filtering: owners must also share one of their rarer items, which never rejects a qualifying
pair.
"""

import math

from pyspark.sql import DataFrame

from playmart.operators.frames import aggregate_by
from playmart.operators.sizes import ensure_min_partitions
from playmart.operators.skew import spread_join
from playmart.operators.tiles import pairs_in_tiles
from playmart.warehouse.scratch import Scratch

HASHES_PER_BAND = 4
RECALL_AT_THRESHOLD = 0.99
CROWDED_BUCKET = 50


def find_similar_sets(
    owner_items: DataFrame, scratch: Scratch, threshold: float = 0.5, min_items: int = 1
) -> DataFrame:
    """Return pairs ``owner_a`` < ``owner_b`` with their ``shared`` item count and ``similarity``.

    ``owner_items`` has the columns ``owner`` and ``item``. Only owners with at least ``min_items``
    distinct items are compared; there is no upper limit. The result reads from ``scratch``.
    """
    # Rebalancing co-locates an owner's items, so signatures are mostly aggregated before their
    # shuffle, but still splits a very large owner across tasks.
    owner_items = scratch.keep(owner_items.distinct().hint("rebalance", "owner"))
    buckets = scratch.keep(
        _compute_lsh_buckets(owner_items, threshold).filter(f"size >= {min_items}")
    )
    if not _find_shared_buckets(buckets, more_than=CROWDED_BUCKET).isEmpty():
        buckets = scratch.keep(
            _split_oversized_buckets(buckets, owner_items, threshold, scratch)
        )

    members = spread_join(
        buckets, _find_shared_buckets(buckets), ["bucket"], spread_by=["owner"]
    )
    with_sort_key = members.selectExpr("*", "struct(size, owner) AS one")
    pairs = pairs_in_tiles(with_sort_key, "bucket", "leaders", ["one"], leading="leads")
    candidates = pairs.filter(f"one_a.size / one_b.size >= {threshold}D").selectExpr(
        "least(one_a.owner, one_b.owner) AS owner_a",
        "greatest(one_a.owner, one_b.owner) AS owner_b",
        "one_a.size + one_b.size AS sizes",
    )
    return _verify_distinct_sets(candidates.distinct(), owner_items, threshold, scratch)


def _compute_lsh_buckets(owner_items: DataFrame, threshold: float) -> DataFrame:
    band_miss_prob = 1 - min(threshold, 0.99) ** HASHES_PER_BAND
    num_bands = math.ceil(math.log(1 - RECALL_AT_THRESHOLD) / math.log(band_miss_prob))
    minhash_exprs = ", ".join(
        f"min(xxhash64(item, band, {i}))" for i in range(HASHES_PER_BAND)
    )
    return aggregate_by(
        ensure_min_partitions(owner_items, "owner").selectExpr(
            "*", f"explode(sequence(1, {num_bands})) AS band"
        ),
        ["owner", "band"],
        size="count(*)",
        bucket=f"xxhash64(band, {minhash_exprs})",
    ).selectExpr("* EXCEPT (band)", "true AS leads")


def _find_shared_buckets(buckets: DataFrame, more_than: int = 1) -> DataFrame:
    bucket_sizes = aggregate_by(
        buckets, ["bucket"], owners="count(*)", leaders="count_if(leads)"
    )
    return bucket_sizes.filter(f"owners > {more_than} AND leaders > 0")


def _split_oversized_buckets(
    buckets: DataFrame, owner_items: DataFrame, threshold: float, scratch: Scratch
) -> DataFrame:
    """Split each oversized bucket into one bucket per prefix item, if that yields fewer pairs.

    Splitting doesn't help a cluster of truly similar owners, since they share prefix items too.
    """
    oversized = _find_shared_buckets(buckets, more_than=CROWDED_BUCKET)
    members = spread_join(buckets, oversized, ["bucket"], spread_by=["owner"]).drop(
        "leads"
    )
    prefix_items = _get_prefix_filter_items(owner_items, threshold)
    member_items = scratch.keep(
        spread_join(
            prefix_items, members, ["owner"], spread_by=["item"], probe=owner_items
        )
    )
    sub_buckets = aggregate_by(
        member_items,
        ["bucket", "owners", "item"],
        pairs="count_if(leads) * (count(*) - 1)",
    )
    split_costs = aggregate_by(
        sub_buckets, ["bucket", "owners"], pairs="sum(double(pairs))"
    )
    to_split = scratch.keep(
        split_costs.filter("pairs < pow(owners, 2) - owners").select("bucket")
    )

    split = spread_join(
        member_items, to_split, ["bucket"], "left_semi", spread_by=["owner"]
    )
    unsplit = spread_join(
        buckets, to_split, ["bucket"], "left_anti", spread_by=["owner"]
    )
    split = split.selectExpr(
        "owner", "size", "xxhash64(bucket, item) AS bucket", "leads"
    )
    return unsplit.unionByName(split)


def _get_prefix_filter_items(owner_items: DataFrame, threshold: float) -> DataFrame:
    """Return each owner's prefix: enough of its rarest items that any qualifying pair shares one.

    The smaller set in a pair must share a larger fraction of its items, so a shorter prefix is
    sufficient for it. Items in that shorter prefix are flagged with ``leads``.

    Items are ordered by log-scale frequency tier, so an owner's window partition holds a few dozen
    counts instead of one row per item.
    """
    item_tiers = aggregate_by(owner_items, ["item"], tier="floor(2 * log2(count(*)))")
    tiered_items = spread_join(owner_items, item_tiers, ["item"], spread_by=["owner"])
    tier_counts = aggregate_by(tiered_items, ["owner", "tier"], items="count(*)")
    suffix_size_expr = "sum(items) OVER (PARTITION BY owner ORDER BY tier DESC)"
    suffix_share_expr = f"{suffix_size_expr} / sum(items) OVER (PARTITION BY owner) AS share_from_here_on"
    prefix_tiers = tier_counts.selectExpr("owner", "tier", suffix_share_expr).filter(
        f"share_from_here_on >= {threshold}D"
    )
    in_short_prefix = (
        f"share_from_here_on > {2 * threshold / (1 + threshold) - 1e-9}D AS leads"
    )
    prefix_items = spread_join(
        tiered_items, prefix_tiers, ["owner", "tier"], spread_by=["item"]
    )
    return prefix_items.selectExpr("owner", "item", in_short_prefix)


def _verify_distinct_sets(
    candidates: DataFrame, owner_items: DataFrame, threshold: float, scratch: Scratch
) -> DataFrame:
    """Verify candidates using one representative per distinct set to avoid repeat comparisons."""
    candidates = scratch.keep(candidates)
    digest_cols = ["digest_1", "digest_2"]
    digest_exprs = {name: f"bit_xor(xxhash64('{name}', item))" for name in digest_cols}
    set_digests = aggregate_by(owner_items, ["owner"], **digest_exprs)
    representatives = aggregate_by(set_digests, digest_cols, first="min(owner)")
    owner_to_rep = spread_join(
        set_digests, representatives, digest_cols, spread_by=["owner"]
    )
    with_reps = candidates
    for side, other_side in ("ab", "ba"):
        rep_lookup = owner_to_rep.selectExpr(
            f"owner AS owner_{side}", f"first AS first_{side}"
        )
        salt_options = {"spread_by": [f"owner_{other_side}"], "probe": candidates}
        with_reps = spread_join(
            with_reps, rep_lookup, [f"owner_{side}"], **salt_options
        )
    with_reps = scratch.keep(with_reps)
    rep_cols = ["first_a", "first_b"]
    distinct_pairs = (
        with_reps.select(*rep_cols, "sizes").distinct().toDF(*candidates.columns)
    )
    verified = _verify_candidates(scratch.keep(distinct_pairs), owner_items, threshold)
    similar_reps = verified.toDF(*rep_cols, "shared", "similarity")
    similar_owners = spread_join(
        with_reps, similar_reps, rep_cols, spread_by=["owner_a", "owner_b"]
    )
    return similar_owners.select(verified.columns)


def _verify_candidates(
    candidates: DataFrame, owner_items: DataFrame, threshold: float
) -> DataFrame:
    items_a, items_b = (
        owner_items.selectExpr(f"owner AS owner_{side}", "item") for side in "ab"
    )
    owners_b = candidates.select("owner_b").distinct()
    items_b = spread_join(
        items_b, owners_b, ["owner_b"], "left_semi", spread_by=["item"]
    )
    candidate_items = spread_join(items_a, candidates, ["owner_a"], spread_by=["item"])
    return aggregate_by(
        candidate_items.join(items_b, ["owner_b", "item"]),
        ["owner_a", "owner_b"],
        shared="count(*)",
        similarity="count(*) / (max(sizes) - count(*))",
    ).filter(f"similarity >= {threshold}D")
