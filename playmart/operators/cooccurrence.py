"""Exact top-k item similarity by basket co-occurrence, for baskets of any size.

Pair generation is quadratic in basket size, so items are first paired only within groups of
bounded size. A small basket forms one group. A *large* basket is split into groups by item hash,
which undercounts pairs that fall in different groups. Each item's k-th best similarity from this
pass is therefore a lower bound for its true top k, and is used to prune the remaining search:

* A pair seen in the first pass is recounted only if large baskets could raise it to the bound.
* An unseen pair can share only large baskets. An item probes a basket for such pairs only if it
  has enough large baskets remaining (a prefix filter, with the largest baskets last). Candidates
  are kept only if their basket counts and remaining baskets allow them to reach the bound.
* Items with identical sets of large baskets are represented by the k + 1 with the fewest baskets.

In the worst case (many large baskets with random overlap), the items of a basket are still
compared pairwise in tiles, but the join emits only the candidates that pass the filters.
"""

from pyspark.sql import DataFrame

from playmart.operators.frames import aggregate_by, union_all
from playmart.operators.ids import add_global_row_number
from playmart.operators.ranking import top_n_per_group
from playmart.operators.skew import spread_join
from playmart.operators.tiles import TILE_ROWS, pairs_in_tiles, suffix_columns
from playmart.session import get_parallelism
from playmart.warehouse.scratch import Scratch

GROUP_ITEMS = 256


def find_top_cooccurring_items(
    basket_items: DataFrame, scratch: Scratch, size: int = 5, min_shared: int = 2
) -> DataFrame:
    """Find each item's ``size`` most similar items, given distinct (``basket``, ``item``) rows.

    Returns ``item``, ``place`` (the rank), ``other``, the number of ``shared`` baskets (at least
    ``min_shared``) and the Jaccard ``similarity``. Ties are broken by ascending ``other``. The
    result reads from ``scratch``.
    """

    def select_top_pairs(pairs: DataFrame) -> DataFrame:
        scored = pairs.filter(f"shared >= {min_shared}").selectExpr(
            "item_a AS item",
            "item_b AS other",
            "shared",
            f"{_similarity('shared')} AS similarity",
        )
        return top_n_per_group(
            scored, "similarity DESC, other", per=["item"], size=size
        )

    basket_items = scratch.keep(basket_items)
    basket_sizes = aggregate_by(basket_items, ["basket"], items="count(*)")
    large_baskets = add_global_row_number(
        basket_sizes.filter(f"items > {GROUP_ITEMS}"), ["items", "basket"], scratch
    )
    basket_items = spread_join(
        basket_items, large_baskets, ["basket"], "left", spread_by=["item"]
    )
    item_stats = scratch.keep(
        _compute_item_stats(basket_items).filter(f"baskets >= {min_shared}")
    )
    enriched_items = spread_join(
        basket_items, item_stats, ["item"], spread_by=["basket"]
    )
    seen_pairs = _count_cooccurrences(enriched_items)
    if large_baskets.isEmpty():
        return select_top_pairs(seen_pairs)

    seen_pairs = scratch.keep(
        seen_pairs.filter(f"in_small + least(large_a, large_b) >= {min_shared}")
    )
    kth_best = (
        select_top_pairs(seen_pairs)
        .filter(f"place = {size}")
        .select("item", "similarity")
    )
    bounds = (
        item_stats.select("item")
        .join(kth_best.toDF("item", "bound"), "item", "left")
        .fillna(0)
    )
    bounds = scratch.keep(bounds)
    masks = scratch.keep(_build_basket_bitmasks(enriched_items))

    recount_pairs = spread_join(
        seen_pairs, bounds.toDF("item_a", "bound"), ["item_a"], spread_by=["item_b"]
    )
    recount_pairs = recount_pairs.filter(
        f"{_similarity('in_small + least(large_a, large_b)')} >= bound"
    )
    representatives = top_n_per_group(
        item_stats.filter("large > 0"), "baskets, item", ["twins"], size + 1
    )
    candidates = aggregate_by(
        union_all(
            [
                recount_pairs,
                unmet_candidates(
                    masks, bounds, representatives, large_baskets, min_shared
                ),
            ]
        ),
        ["item_a", "item_b", "baskets_a", "baskets_b"],
        in_small="coalesce(max(in_small), 0)",
    )
    return select_top_pairs(_count_shared_baskets(scratch.keep(candidates), masks))


def unmet_candidates(
    masks: DataFrame,
    bounds: DataFrame,
    representatives: DataFrame,
    large: DataFrame,
    min_shared: int,
) -> DataFrame:
    """Return pairs that could reach the similarity bound of ``item_a`` on large baskets alone."""
    tile_counts = large.selectExpr("position", f"items div {TILE_ROWS} + 1 AS tiles")
    columns = ["item", "baskets", "mask", "later"]

    def explode_baskets(df: DataFrame) -> DataFrame:
        bits = df.selectExpr("*", "explode(sequence(0, 63)) AS bit")
        set_bits = bits.filter("bit_get(mask, bit) = 1")
        with_position = set_bits.selectExpr("*", "64 * chunk + bit AS position")
        return spread_join(with_position, tile_counts, ["position"], spread_by=["item"])

    remaining = "(bit_count(shiftrightunsigned(mask, bit)) + later)"
    probes = explode_baskets(masks.join(bounds, "item"))
    probes = probes.filter(
        f"{remaining} >= {min_shared} AND {remaining} / baskets >= bound"
    ).selectExpr(
        "position",
        "pmod(xxhash64(item), tiles) AS tile",
        "bit",
        "bound",
        *suffix_columns(columns, "a"),
    )
    indexed = explode_baskets(masks.join(representatives, "item", "semi")).selectExpr(
        "position",
        "explode(sequence(0L, tiles - 1)) AS tile",
        *suffix_columns(columns, "b"),
    )
    num_partitions = get_parallelism(masks.sparkSession)
    join_keys = ["position", "tile"]
    pairs = probes.repartition(num_partitions, *join_keys).join(
        indexed.repartition(num_partitions, *join_keys), join_keys
    )
    is_first_in_chunk = "mask_a & mask_b & ~shiftleft(-1L, bit) = 0"
    max_shared = "bit_count(mask_a & mask_b) + least(later_a, later_b)"
    return pairs.filter(
        f"{is_first_in_chunk} AND item_a != item_b"
        f" AND {max_shared} >= {min_shared} AND {_similarity(max_shared)} >= bound"
    )


def _similarity(shared: str) -> str:
    return f"({shared}) / (baskets_a + baskets_b - ({shared}))"


def _compute_item_stats(basket_items: DataFrame) -> DataFrame:
    """Return each item's total and large basket counts, and a 128-bit hash of its large baskets."""
    hashes = [
        f"bit_xor(xxhash64({seed}, position)) FILTER (WHERE position >= 0)"
        for seed in (1, 2)
    ]
    signature = f"concat_ws(' ', {', '.join(hashes)})"
    return aggregate_by(
        basket_items,
        ["item"],
        baskets="count(*)",
        large="count(position)",
        twins=signature,
    )


def _count_cooccurrences(held: DataFrame) -> DataFrame:
    """Count the groups ``shared`` by each item pair, returning the pair in both directions.

    ``in_small`` counts the shared groups that are small baskets.
    """
    # Group counts are powers of two, so items grouped together in one large basket are also
    # grouped together in every smaller basket they share.
    num_groups = f"shiftleft(1L, cast(ceil(log2(items / {GROUP_ITEMS})) AS int))"
    grouped = held.selectExpr(
        "*",
        f"struct(basket, coalesce(pmod(xxhash64(item), {num_groups}), 0)) AS part",
        "position IS NULL AS small",
    )
    item_cols = ["item", "baskets", "large"]
    cols_a, cols_b = ([f"{name}_{side}" for name in item_cols] for side in "ab")
    cooccurrences = pairs_in_tiles(grouped, "part", "0", [*item_cols, "small"])
    pairs = aggregate_by(
        cooccurrences, cols_a + cols_b, shared="count(*)", in_small="count_if(small_a)"
    )
    bidirectional_expr = f"stack(2, {', '.join(cols_a + cols_b + cols_b + cols_a)}) AS ({', '.join(cols_a + cols_b)})"
    return pairs.selectExpr(bidirectional_expr, "shared", "in_small")


def _build_basket_bitmasks(held: DataFrame) -> DataFrame:
    """Encode each item's large baskets as one 64-bit ``mask`` per ``chunk``.

    ``later`` counts the item's large baskets in subsequent chunks.
    """
    masks = aggregate_by(
        held.filter("position IS NOT NULL"),
        ["item", "baskets", "position div 64 AS chunk"],
        mask="bit_or(shiftleft(1L, cast(position % 64 AS int)))",
    )
    suffix_sum = "sum(bit_count(mask)) OVER (PARTITION BY item ORDER BY chunk DESC)"
    return masks.selectExpr("*", f"{suffix_sum} - bit_count(mask) AS later")


def _count_shared_baskets(candidates: DataFrame, masks: DataFrame) -> DataFrame:
    """Add the exact number of ``shared`` baskets to each candidate pair."""
    masks_a, masks_b = (
        masks.selectExpr("chunk", *suffix_columns(["item", "mask"], side))
        for side in "ab"
    )
    with_mask_a = spread_join(
        candidates, masks_a, ["item_a"], "left", spread_by=["item_b"]
    )
    with_masks = spread_join(
        with_mask_a, masks_b, ["item_b", "chunk"], "left", spread_by=["item_a"]
    )
    shared_expr = "in_small + coalesce(sum(bit_count(mask_a & mask_b)), 0)"
    return aggregate_by(with_masks, candidates.columns, shared=shared_expr)
