"""Backfill a streaming job's tables from scratch by replaying historical data in batches.

The job is restarted from its checkpoint for every batch, with no in-memory state carried over,
just as a scheduler would run it.
"""

import math
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from playmart.functions.sql import literal
from playmart.operators.frames import distinct_values
from playmart.session import run_concurrently
from playmart.sources.archive import WrittenFiles, assign_chunks
from playmart.sources.store import ObjectStore
from playmart.streaming.events import read_event_stream
from playmart.streaming.job import StreamJob
from playmart.warehouse.scratch import Scratch
from playmart.warehouse.storage import Warehouse

NUM_REPLAY_BATCHES = 3

JobFactory = Callable[[DataFrame, Warehouse, str], StreamJob]


def split_by_date(df: DataFrame, parts: int = NUM_REPLAY_BATCHES) -> list[DataFrame]:
    """Split ``df`` into at most ``parts`` DataFrames of consecutive load dates, in date order."""
    date_batches = _split_into_batches(distinct_values(df, "ds"), parts)
    return [
        df.filter(f"ds BETWEEN {literal(dates[0])} AND {literal(dates[-1])}")
        for dates in date_batches
    ]


def replay_events(
    events: DataFrame,
    warehouse: Warehouse,
    job_factory: JobFactory,
    num_batches: int = NUM_REPLAY_BATCHES,
) -> None:
    """Replay staged events in ``ds`` order, running the job after each batch."""
    spark = warehouse.spark
    # Spark may still upload state snapshots after a query has stopped, so the checkpoint is kept.
    checkpoint = Scratch(spark).new_path("checkpoint")
    with Scratch(spark) as scratch:
        landing_dir = scratch.new_path("landing")
        scratch.make_folder(landing_dir)
        batches = {
            scratch.new_path(): batch for batch in split_by_date(events, num_batches)
        }
        run_concurrently(
            spark,
            [partial(batch.write.parquet, path) for path, batch in batches.items()],
        )
        for batch_id, path in enumerate(batches):
            scratch.move(path, f"{landing_dir}/instalment-{batch_id}")
            job_factory(
                read_event_stream(spark, landing_dir), warehouse, checkpoint
            ).catch_up()


def replay_files(
    archive: DataFrame,
    warehouse: Warehouse,
    job_factory: JobFactory,
    num_batches: int = NUM_REPLAY_BATCHES,
) -> None:
    """Replay archived files in arbitrary order, running the job after each batch."""
    with Scratch(warehouse.spark) as scratch:
        landing_store = ObjectStore(warehouse.spark, scratch.new_path("landing"))
        checkpoint = scratch.new_path("checkpoint")
        scratch.make_folder(landing_store.root)
        files = WrittenFiles(assign_chunks(archive), scratch)
        for batch_id in range(num_batches):
            files.deliver(
                landing_store, f"pmod(xxhash64(file_key), {num_batches}) = {batch_id}"
            )
            job_factory(
                landing_store.arriving_lines(), warehouse, checkpoint
            ).catch_up()


def _split_into_batches(values: Sequence, parts: int) -> list[Sequence]:
    batch_size = max(1, math.ceil(len(values) / parts))
    return [
        values[start : start + batch_size]
        for start in range(0, len(values), batch_size)
    ]
