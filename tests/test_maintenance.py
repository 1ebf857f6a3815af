"""Tests that merges and repairs are idempotent and leave unaffected data unchanged."""

from playmart.queries.maintenance import fuzzy_catalog_match
from playmart.sources.datasets import (
    LISTEN_EVENTS,
    PRIOR_PLAYS,
    SONG_CATALOG,
    read_dataset,
)
from playmart.star import merges, repairs
from playmart.star.facts import songplays_per_date
from playmart.warehouse.keyed import KeyedTable
from playmart.warehouse.schema import SONGPLAYS
from tests.support import (
    to_multiset,
    connect_duckdb,
    edits_between,
    get_file_mtimes,
    create_table_df,
    november,
    make_play_event,
    song,
)


def test_upsert_keeps_latest_record_after_late_or_replayed_batch(warehouse):
    newer_batch = [make_play_event(ts=9, level="paid")]
    older_batch = [make_play_event(ts=5), make_play_event(ts=5, userid=2)]
    for batch in (newer_batch, older_batch, older_batch):
        merges.upsert_users(
            warehouse, create_table_df(warehouse.spark, LISTEN_EVENTS, batch)
        )
    users_df = (
        KeyedTable(warehouse, merges.CURRENT_USERS)
        .read()
        .select("userid", "level", "last_ts")
    )
    assert to_multiset(users_df) == to_multiset([(1, "paid", 9), (2, "free", 5)])


def test_merge_songs_is_idempotent(warehouse):
    for _ in range(2):
        songs_df = merges.merge_songs(
            warehouse, create_table_df(warehouse.spark, SONG_CATALOG, [song()])
        )
    assert to_multiset(songs_df.select("songid", "year", "action")) == to_multiset(
        [("s1", None, "unchanged")]
    )


def test_single_row_merge_does_not_rewrite_existing_files(warehouse):
    def merge_batch(ids: range) -> None:
        plays = [make_play_event(userid=n) for n in ids]
        songs = [song(song_id=str(n)) for n in ids]
        merges.upsert_users(
            warehouse, create_table_df(warehouse.spark, LISTEN_EVENTS, plays)
        )
        merges.merge_songs(
            warehouse, create_table_df(warehouse.spark, SONG_CATALOG, songs)
        )

    merge_batch(range(200))
    mtimes_before = get_file_mtimes(warehouse.location)
    merge_batch(range(1))
    assert mtimes_before.items() <= get_file_mtimes(warehouse.location).items()
    for name in warehouse.table_names():
        assert warehouse.read(warehouse.as_stored(name)).count() == 201
        assert warehouse.rows_of(name).count() == 200


def test_rematch_is_idempotent_and_rewrites_only_partitions_with_new_matches(warehouse):
    spark = warehouse.spark
    plays = [make_play_event(song=title) for title in ("Alpha", "Beta", "Gamma")]
    events_df = create_table_df(
        spark, LISTEN_EVENTS, [*plays, make_play_event(song="Gamma", ds=november(2))]
    )
    catalog_df = create_table_df(spark, SONG_CATALOG, [song(song_id=None)])
    warehouse.replace(SONGPLAYS, songplays_per_date(events_df, catalog_df))
    second_day_mtimes = get_file_mtimes(
        warehouse.partition_path(SONGPLAYS, november(2))
    )
    beta_song = song(title="Beta", song_id="s2")
    updated_catalog_df = create_table_df(
        spark, SONG_CATALOG, [song(), beta_song, beta_song]
    )
    for expected_dates in ([november(1)], []):
        assert (
            repairs.rematch_unmatched_plays(warehouse, updated_catalog_df)
            == expected_dates
        )
        stored_df = warehouse.read(SONGPLAYS.revealed).selectExpr(
            "songid", "_rematched IS TRUE"
        )
        assert to_multiset(stored_df) == {(None, False): 3, ("s2", True): 2}
    assert (
        get_file_mtimes(warehouse.partition_path(SONGPLAYS, november(2)))
        == second_day_mtimes
        != {}
    )


def test_remove_duplicate_loads_is_idempotent_and_rewrites_only_affected_partitions(
    warehouse, odd_dir
):
    warehouse.replace(SONGPLAYS, read_dataset(warehouse.spark, odd_dir, PRIOR_PLAYS))
    mtimes_before = get_file_mtimes(warehouse.path(SONGPLAYS))
    assert repairs.remove_duplicate_loads(warehouse) == {
        november(-1): 2,
        november(0): 6,
    }
    mtimes_after = get_file_mtimes(warehouse.path(SONGPLAYS))
    changed_partitions = {
        name.split("/")[0] for name, _ in mtimes_before.items() ^ mtimes_after.items()
    }
    assert changed_partitions == {"ds=2018-10-30", "ds=2018-10-31"}
    assert repairs.remove_duplicate_loads(warehouse) == {}
    assert get_file_mtimes(warehouse.path(SONGPLAYS)) == mtimes_after


def test_fuzzy_catalog_match_agrees_with_brute_force(awkward_spark, odd_dir):
    similar_duration_pairs = connect_duckdb(odd_dir).sql("""
        SELECT DISTINCT artist, song, length, title, song_id, abs(length - duration)
        FROM (FROM listen_events e ANTI JOIN song_catalog
              ON title = song AND artist_name = artist AND duration = length)
        JOIN song_catalog ON lower(trim(artist_name, ' ')) = lower(trim(artist, ' '))
        WHERE page = 'NextSong' AND abs(length - duration) <= 2
          AND song IS NOT NULL AND title IS NOT NULL AND song_id IS NOT NULL""")
    candidates = {}
    for (
        artist,
        song,
        length,
        title,
        song_id,
        duration_diff,
    ) in similar_duration_pairs.fetchall():
        distance = edits_between(song.strip(" ").lower(), title.strip(" ").lower())
        if distance <= 2:
            candidates.setdefault((artist, song, length), []).append(
                (distance, duration_diff, song_id)
            )
    best_matches = {track: min(matches) for track, matches in candidates.items()}
    assert {distance for distance, _, _ in best_matches.values()} == {0, 1, 2}
    expected = [
        (*track, song_id, distance, diff)
        for track, (distance, diff, song_id) in best_matches.items()
    ]
    assert to_multiset(fuzzy_catalog_match(awkward_spark, odd_dir)) == to_multiset(
        expected
    )
