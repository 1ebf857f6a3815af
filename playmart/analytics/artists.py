"""Entity resolution for artist ids and community detection based on shared listeners."""

from pyspark.sql import DataFrame

from playmart.functions.text import normalize_name
from playmart.operators.communities import detect_item_communities
from playmart.operators.components import connected_components
from playmart.operators.frames import aggregate_by
from playmart.operators.ids import hash_keys
from playmart.operators.skew import spread_join
from playmart.star.events import filter_not_null, filter_play_events
from playmart.warehouse.scratch import Scratch


def cluster_artist_ids(catalog: DataFrame) -> DataFrame:
    """Cluster ids by shared name, returning each ``artistid`` with its cluster's minimum id and size.

    Ids that share a normalized name are linked to their minimum id rather than pairwise, so the
    edge count stays linear for common names such as "various artists".
    """
    valid_catalog = filter_not_null(catalog, "artist_id")
    names = valid_catalog.selectExpr(
        "artist_id AS a", f"{normalize_name('artist_name')} AS name"
    )
    names = names.filter("name != ''")
    min_id_by_name = aggregate_by(names, ["name"], b="min(a)")
    edges = spread_join(
        names.distinct(), min_id_by_name, ["name"], spread_by=["a"], probe=names
    )
    components = connected_components(edges.select("a", "b"))
    clusters = aggregate_by(
        components, ["component"], cluster_id="min(node)", cluster_size="count(*)"
    )
    members = spread_join(components, clusters, ["component"], spread_by=["node"])
    artist_ids = valid_catalog.selectExpr("artist_id AS node").distinct()
    return artist_ids.join(members, "node", "left").selectExpr(
        "node AS artistid",
        "coalesce(cluster_id, node) AS cluster_id",
        "coalesce(cluster_size, 1) AS cluster_size",
    )


def assign_artist_scenes(plays: DataFrame, scratch: Scratch) -> DataFrame:
    """Return each ``artist`` with its ``scene_id``, ``listeners`` and their ``loyalty`` to the scene.

    ``plays`` must have non-null ``userid`` and ``artist``. The result is materialized in ``scratch``.
    """
    with Scratch(plays.sparkSession) as temp_scratch:
        artists = hash_keys(plays.select("artist"), temp_scratch)
        edges = plays.selectExpr(
            "userid AS member", f"{artists.id_of} AS item"
        ).distinct()
        communities = detect_item_communities(edges, temp_scratch).selectExpr(
            "item AS id",
            "community AS scene_id",
            "item_degree AS listeners",
            "inside / item_degree AS loyalty",
        )
        return scratch.keep(artists.rows.join(communities, "id").drop("id"))


def detect_artist_scenes(events: DataFrame) -> DataFrame:
    """Return each played artist with its ``scene``, a community of artists with shared listeners.

    A scene is named after its artist with the most listeners. ``loyalty`` is the fraction of the
    artist's listeners who belong to that scene: near 1 for its core artists, and low for artists
    who are popular across scenes.
    """
    members = assign_artist_scenes(
        filter_play_events(events, "userid", "artist"), Scratch(events.sparkSession)
    )
    top_artist_sql = "min(struct(-listeners, artist)).artist"
    scenes = aggregate_by(
        members, ["scene_id"], scene=top_artist_sql, scene_artists="count(*)"
    )
    return spread_join(members, scenes, ["scene_id"], spread_by=["artist"]).select(
        "artist", "scene", "scene_artists", "listeners", "loyalty"
    )
