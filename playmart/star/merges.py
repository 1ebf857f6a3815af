"""Batch upserts into dimensions that hold one current row per key (SCD Type 1).

Read these tables through ``KeyedTable``.
"""

from dataclasses import replace

from pyspark.sql import DataFrame

from playmart.operators.frames import max_by_key, union_all
from playmart.star.dimensions import SONG_COLUMNS, USER_COLUMNS
from playmart.star.events import filter_not_null, filter_play_events
from playmart.warehouse.keyed import KeyedTable
from playmart.warehouse.schema import SONGS, USERS
from playmart.warehouse.storage import Warehouse

CURRENT_USERS = replace(USERS, name="current_users").with_columns(last_ts="bigint")
CURRENT_SONGS = replace(SONGS, name="current_songs").with_columns(action="string")

# For duplicate keys, keep the row that sorts highest by these columns. Nulls sort lowest.
USER_PRECEDENCE = ("last_ts", "level", "last_name", "first_name", "gender")
SONG_PRECEDENCE = ("year", "duration", "title", "artistid")


def seed_current_users(warehouse: Warehouse, users: DataFrame) -> None:
    """Merge a users dimension into ``current_users``. Profiles from plays take precedence."""
    _merge_users(warehouse, filter_not_null(users, "userid"))


def upsert_users(warehouse: Warehouse, events: DataFrame) -> None:
    """Upsert the profile from each user's latest play into ``current_users``.

    The merge keeps the maximum per key, so late, duplicate and out-of-order batches all produce
    the same result.
    """
    plays = filter_play_events(events, "userid", "ts")
    _merge_users(warehouse, plays.selectExpr(*USER_COLUMNS, "ts AS last_ts"))


def deduplicate_songs(catalog: DataFrame) -> DataFrame:
    """Return the songs dimension with one row per non-null song id."""
    songs = filter_not_null(catalog, "song_id").selectExpr(*SONG_COLUMNS)
    return max_by_key(songs, ["songid"], SONG_PRECEDENCE)


def merge_songs(warehouse: Warehouse, delivery: DataFrame) -> DataFrame:
    """Upsert staged catalog rows into ``current_songs`` and return all songs. Nothing is deleted.

    ``action`` reports this merge's outcome for each song: ``inserted``, ``updated``, ``unchanged``
    (in the batch with identical values) or ``kept`` (not in the batch).
    """
    target = KeyedTable(warehouse, CURRENT_SONGS)
    attributes = f"struct({', '.join(SONG_PRECEDENCE)})"
    existing = target.read().selectExpr("songid", f"{attributes} AS stored")
    action_expr = f"""
        CASE WHEN stored IS NULL THEN 'inserted'
             WHEN stored <=> {attributes} THEN 'unchanged'
             ELSE 'updated' END AS action"""
    joined = deduplicate_songs(delivery).join(existing, "songid", "left")
    revision = target.upsert(joined.selectExpr("* EXCEPT (stored)", action_expr))
    return target.read(with_revision=True).selectExpr(
        *SONGS.columns, f"if(revision = {revision}, action, 'kept') AS action"
    )


def _merge_users(warehouse: Warehouse, profiles: DataFrame) -> None:
    target = KeyedTable(warehouse, CURRENT_USERS)
    candidates = union_all([target.rows_of(profiles), profiles])
    target.upsert(max_by_key(candidates, ["userid"], USER_PRECEDENCE))
