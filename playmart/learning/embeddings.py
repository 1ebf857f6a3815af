"""Track embeddings, where tracks played in similar contexts have high cosine similarity."""

from pyspark.sql import DataFrame

from playmart.analytics.sessions import get_session_plays, track_transitions
from playmart.operators.ids import hash_keys
from playmart.operators.node_vectors import propagate_vectors, random_vectors
from playmart.star.events import TRACK_KEY
from playmart.warehouse.scratch import Scratch

_ARTIST_ID = "xxhash64(artist)"


def train_track_embeddings(
    events: DataFrame, dimensions: int = 32, artist_hops: int = 3
) -> DataFrame:
    """Return ``artist``, ``song`` and a unit ``vector``; dot products are cosine similarities.

    Most tracks have too few plays to be embedded directly, so artist embeddings are first learned
    from artist-to-artist transitions. Each track is initialized with its artist's embedding, which
    is then updated by propagation from the tracks played immediately before and after it.
    """
    scratch = Scratch(events.sparkSession)
    plays = get_session_plays(events)
    tracks = hash_keys(plays.select(*TRACK_KEY), scratch)
    id_struct = f"struct({tracks.id_of} AS track, {_ARTIST_ID} AS artist)"
    transitions = scratch.keep(track_transitions(plays, id_struct))
    artist_edges, track_edges = (
        transitions.selectExpr(
            f"source.{level} AS source", f"target.{level} AS target", "weight"
        )
        for level in ("artist", "track")
    )

    vector_columns = [f"x{i}" for i in range(dimensions)]
    artists = tracks.rows.selectExpr(f"{_ARTIST_ID} AS id").distinct()
    initial_vectors = random_vectors(artists, vector_columns)
    artist_vectors = propagate_vectors(
        artists, artist_edges, initial_vectors, scratch, artist_hops
    )
    track_vectors = propagate_vectors(
        tracks.rows, track_edges, artist_vectors, scratch, source_id=_ARTIST_ID
    )
    embeddings = track_vectors.selectExpr(
        "id", f"array({', '.join(vector_columns)}) AS vector"
    )
    return tracks.rows.join(embeddings.hint("merge"), "id").select(*TRACK_KEY, "vector")
