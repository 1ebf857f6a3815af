"""Current state per listener, built from events that may arrive out of order."""

from pyspark.sql import DataFrame

from playmart.operators.frames import aggregate_by
from playmart.star.events import IS_PLAY, filter_not_null
from playmart.streaming.job import StreamJob
from playmart.warehouse.keyed import KeyedTable
from playmart.warehouse.table import Table

# ``level_ts`` and ``track_ts`` are the event times of the plan and track, used to merge late events.
LISTENER_STATE = Table(
    "listener_state",
    {
        "userid": "bigint",
        "first_ts": "bigint",
        "last_ts": "bigint",
        "level": "string",
        "last_artist": "string",
        "last_song": "string",
        "cancelled": "boolean",
        "level_ts": "bigint",
        "track_ts": "bigint",
    },
    key="userid",
)


class ListenerStateJob(StreamJob):
    """Upserts each listener's current plan, last track and cancellation into ``listener_state``.

    Each event becomes a partial state record, and records are merged with min and max aggregates.
    Duplicates, ordering and batching therefore don't affect the result, and the stream is stateless.
    """

    def changes(self, source: DataFrame) -> DataFrame:
        is_track = f"{IS_PLAY} AND artist IS NOT NULL AND song IS NOT NULL"
        return filter_not_null(source, "userid", "ts").selectExpr(
            "userid",
            "ts",
            "level",
            f"if({is_track}, artist, NULL) AS last_artist",
            f"if({is_track}, song, NULL) AS last_song",
            "page <=> 'CancelDone' AS cancelled",
        )

    def apply(self, changes: DataFrame) -> None:
        updates = changes.selectExpr(
            "* EXCEPT (ts, pass_no)",
            "ts AS first_ts",
            "ts AS last_ts",
            "if(level IS NULL, NULL, ts) AS level_ts",
            "if(last_song IS NULL, NULL, ts) AS track_ts",
        )
        state_table = KeyedTable(self.warehouse, LISTENER_STATE)
        state_table.upsert(
            _merge_listener_state(state_table.rows_of(updates).unionByName(updates))
        )


def _merge_listener_state(records: DataFrame) -> DataFrame:
    return aggregate_by(
        records,
        ["userid"],
        first_ts="min(first_ts)",
        last_ts="max(last_ts)",
        cancelled="any(cancelled)",
        plan="max(struct(level_ts, level))",
        track="max(struct(track_ts, last_artist, last_song))",
    ).selectExpr("* EXCEPT (plan, track)", "plan.*", "track.*")
