"""Tables derived from the fact table, partitioned by load date for incremental refreshes.

``time`` has one row per fact, and ``play_counts`` has the fact count per song and event date. Those
counts are sufficient for the quality gate's song and date rules, and for the ranking.

Each derived partition has a marker file with the version of its source facts, which is a hash of
their file names. Any job may therefore modify any fact partition, and the next refresh detects
the change from a file listing alone.
"""

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame

from playmart.operators.frames import aggregate_by
from playmart.session import run_concurrently
from playmart.star import dimensions
from playmart.warehouse.files import escape_glob, list_input_files
from playmart.warehouse.schema import SONGPLAYS, TEXT, TIME
from playmart.warehouse.storage import NULL_PARTITION, Warehouse, partition_predicate
from playmart.warehouse.table import Table

# ``start_time`` is truncated to midnight of the event date.
PLAY_COUNTS = Table(
    "play_counts",
    {"songid": TEXT, "start_time": "timestamp_ntz", "plays": "bigint", "ds": "date"},
    partition_by="ds",
)

_VERSION_MARKER_PREFIX = "_from_facts_"
_NO_FACTS_VERSION = "none"


def refresh_summaries(warehouse: Warehouse, up_to: dt.date = dt.date.max) -> list[str]:
    """Refresh ``time`` and ``play_counts`` to reflect the facts with load dates through ``up_to``.

    Only partitions whose facts have changed are read and rewritten. Returns those partitions.
    """
    versions = {
        partition: version
        for partition, version in _get_fact_versions(warehouse).items()
        if partition == NULL_PARTITION or partition <= str(up_to)
    }
    builders = (TIME, lambda facts: dimensions.time(facts, "ds")), (
        PLAY_COUNTS,
        _build_play_counts,
    )
    steps = [
        partial(_refresh_stale_partitions, warehouse, table, build, versions)
        for table, build in builders
    ]
    return sorted(set().union(*run_concurrently(warehouse.spark, steps)))


def _refresh_stale_partitions(
    warehouse: Warehouse, table: Table, build, versions: dict[str, str]
) -> list[str]:
    markers = warehouse.files.matching(
        f"{escape_glob(warehouse.path(table))}/ds=*/{_VERSION_MARKER_PREFIX}*"
    )
    stored_versions = dict(
        path.rpartition("ds=")[2].split(f"/{_VERSION_MARKER_PREFIX}")
        for path in markers
    )
    target_versions = (
        dict.fromkeys(warehouse.partitions(table), _NO_FACTS_VERSION) | versions
    )
    stale = [
        partition
        for partition in target_versions
        if stored_versions.get(partition) != target_versions[partition]
    ]
    facts = warehouse.read(SONGPLAYS).filter(
        partition_predicate(SONGPLAYS, versions.keys() & stale)
    )
    if not warehouse.partitions(table):
        warehouse.replace(table, build(facts))
    elif stale:
        warehouse.replace_partitions(table, build(facts), stale)
    for partition in stale:
        marker = f"{warehouse.partition_path(table, partition)}/{_VERSION_MARKER_PREFIX}{target_versions[partition]}"
        warehouse.files.write_text(marker, "", overwrite=True)
    return stale


def _get_fact_versions(warehouse: Warehouse) -> dict[str, str]:
    files = list_input_files(warehouse.read(SONGPLAYS))
    partition_expr = "substring_index(substring_index(uri, '/ds=', -1), '/', 1)"
    version_expr = "hex(bit_xor(xxhash64(substring_index(uri, '/', -1))))"
    return dict(
        aggregate_by(
            files.coalesce(1), [partition_expr], version=version_expr
        ).collect()
    )


def _build_play_counts(facts: DataFrame) -> DataFrame:
    day_start_expr = "cast(cast(start_time AS date) AS timestamp_ntz) AS start_time"
    return aggregate_by(facts, ["ds", "songid", day_start_expr], plays="count(*)")
