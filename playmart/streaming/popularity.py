"""The cumulative top ten titles, updated incrementally without rescanning history."""

from pyspark.sql import DataFrame

from playmart.operators.copies import with_fingerprint
from playmart.operators.frames import aggregate_by
from playmart.star.events import EVENT_COLUMNS, RECORDING_KEY, filter_play_events
from playmart.star.popularity import title_totals_from_plays, top_titles
from playmart.streaming.job import StreamJob, day_slot, get_day_partitions_around
from playmart.warehouse.schema import SONG_POPULARITY, TOTAL
from playmart.warehouse.storage import Warehouse
from playmart.warehouse.table import Table

TITLE_TOTALS = Table("title_totals", {"title": "string", "total_duration": TOTAL})


class SongPopularityJob(StreamJob):
    """Adds each new play to ``title_totals`` and refreshes ``songpopularity`` from the totals."""

    journal_partitions = ("day_slot",)

    def __init__(
        self,
        source: DataFrame,
        warehouse: Warehouse,
        checkpoint: str,
        catalog: DataFrame,
    ):
        super().__init__(source, warehouse, checkpoint)
        self.catalog = catalog

    def changes(self, source: DataFrame) -> DataFrame:
        plays = filter_play_events(source, *RECORDING_KEY)
        fingerprinted_df = with_fingerprint(
            plays, [*RECORDING_KEY, "ts"], EVENT_COLUMNS
        )
        return fingerprinted_df.selectExpr(
            "* EXCEPT (ts)", f"coalesce({day_slot('ts')}, 0) AS day_slot"
        )

    def apply(self, changes: DataFrame) -> None:
        plays = self.first_arrivals(changes, get_day_partitions_around(changes))
        new_totals = title_totals_from_plays(plays, self.catalog)
        totals = self.warehouse.read_or_empty(TITLE_TOTALS).unionByName(new_totals)
        self.replace_once(
            TITLE_TOTALS,
            aggregate_by(totals, ["title"], total_duration="sum(total_duration)"),
        )
        self.warehouse.replace(
            SONG_POPULARITY, top_titles(self.warehouse.read(TITLE_TOTALS))
        )
