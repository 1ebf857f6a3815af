"""Tests for creating, loading, overwriting and exporting tables, and for scratch storage."""

import datetime as dt
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from playmart.errors import LoadRejectedError, TableNotFoundError
from playmart.operators.frames import create_small_df
from playmart.warehouse import keyed
from playmart.warehouse.export import build_export_path, export_text, read_export
from playmart.warehouse.loading import load, get_rejects_table
from playmart.warehouse.schema import CORE_TABLES, SONGPLAYS, USERS
from playmart.warehouse.scratch import Scratch, get_checkpoint_dir
from playmart.warehouse.table import Table
from tests.support import to_multiset, get_file_mtimes, create_table_df, november

NOTES = Table(
    "notes", {"id": "int", "text": "varchar(3)", "spare": "date"}, required=("id",)
)
DAYS = Table("days", {"id": "int", "ds": "date"}, partition_by="ds")


def test_create_tables_skips_existing_tables(warehouse):
    warehouse.replace(USERS, create_table_df(warehouse.spark, USERS, [{"userid": 1}]))
    assert set(warehouse.create_tables()) == {table.name for table in CORE_TABLES} - {
        "users"
    }
    mtimes_before = get_file_mtimes(warehouse.location)
    assert warehouse.create_tables() == []
    assert get_file_mtimes(warehouse.location) == mtimes_before
    assert (warehouse.read(USERS).count(), warehouse.read(SONGPLAYS).count()) == (1, 0)


def test_load_maps_columns_by_position_and_appends_or_overwrites(warehouse):
    load(warehouse, NOTES, "SELECT 123 AS id, 2.5 AS text", "text, id")
    load(warehouse, NOTES, "SELECT 3", ["id"], append=True)
    assert to_multiset(warehouse.read(NOTES)) == to_multiset(
        [(3, "123", None), (3, None, None)]
    )

    warehouse.register_views([NOTES])
    load(warehouse, NOTES, "SELECT sum(id), 'sum', NULL FROM notes")
    assert to_multiset(warehouse.read(NOTES)) == to_multiset([(6, "sum", None)])


@pytest.mark.parametrize(
    ("sql", "columns", "reason"),
    [
        ("SELECT 1, 'éé'", "id, text", "notes.text exceeds 3 bytes in 1 rows"),
        ("VALUES (1), (NULL)", "id", "notes.id is null"),
        ("SELECT 'a'", "text", "notes.id is null"),
        ("SELECT 1, 'soon'", "id, spare", "no date"),
        ("SELECT 1, 2", "id", "1 columns of notes are listed, 2 supplied"),
        ("SELECT 1, 2", "id, id", "twice"),
        ("SELECT 1", "key", "no column 'key'"),
    ],
)
def test_rejected_load_preserves_existing_rows(warehouse, sql, columns, reason):
    warehouse.replace(NOTES, create_table_df(warehouse.spark, NOTES, [{"id": 7}]))
    mtimes_before = get_file_mtimes(warehouse.location)
    with pytest.raises(LoadRejectedError, match=reason):
        load(warehouse, NOTES, sql, columns)
    assert get_file_mtimes(warehouse.location) == mtimes_before


def test_only_specified_partitions_are_overwritten_or_cleared(warehouse):
    def create_days_df(row_id: int, *days: int):
        return create_table_df(
            warehouse.spark, DAYS, [{"id": row_id, "ds": november(n)} for n in days]
        )

    warehouse.replace(DAYS, create_days_df(1, 1, 2, 3))
    warehouse.replace_partitions(
        DAYS, create_days_df(2, 2, 4), covering=[november(n) for n in range(2, 6)]
    )
    assert to_multiset(warehouse.read(DAYS)) == to_multiset(
        create_days_df(1, 1)
    ) + to_multiset(create_days_df(2, 2, 4))
    warehouse.replace(DAYS, create_days_df(3, 9))
    assert to_multiset(warehouse.read(DAYS)) == to_multiset(create_days_df(3, 9))


@pytest.mark.parametrize("table", [NOTES, DAYS])
def test_replace_preserves_rows_on_failure_and_can_read_from_target(warehouse, table):
    warehouse.replace(
        table, create_table_df(warehouse.spark, table, [{"id": 7, "ds": november(1)}])
    )
    mtimes_before = get_file_mtimes(warehouse.location)
    df = warehouse.read(table)
    with pytest.raises(PySparkException):
        warehouse.replace(table, df.filter("assert_true(id != 7) IS NULL"))
    assert get_file_mtimes(warehouse.location) == mtimes_before
    warehouse.replace(table, df.withColumn("id", df.id + 1))
    assert [row.id for row in warehouse.read(table).collect()] == [8]
    warehouse.replace(table, create_table_df(warehouse.spark, table, []))
    assert warehouse.read(table).count() == 0


def test_reading_missing_table_raises_error_with_table_name(warehouse):
    failing_df = warehouse.spark.sql("SELECT 1 / id AS id, NULL AS ds FROM range(1)")
    with pytest.raises(PySparkException):
        warehouse.replace(DAYS, failing_df)
    for read_table in (lambda: warehouse.read(DAYS), lambda: warehouse.rows_of("days")):
        with pytest.raises(TableNotFoundError, match="days"):
            read_table()
    assert warehouse.read_or_empty(DAYS).count() == 0


def test_plain_parquet_directory_supports_read_by_name_and_append(warehouse):
    warehouse.spark.range(2).write.parquet(f"{warehouse.location}/plain")
    load(warehouse, warehouse.table("plain"), "SELECT 5", append=True)
    assert warehouse.table_names() == ["plain"]
    assert to_multiset(warehouse.rows_of("plain")) == to_multiset([(0,), (1,), (5,)])


def test_all_invalid_rows_are_written_to_rejects_table(warehouse):
    source_sql = "VALUES (1, 'ok'), (NULL, 'a'), (3, 'long')"
    load(warehouse, NOTES, source_sql, "id, text", set_aside=True)
    assert to_multiset(warehouse.read(NOTES)) == to_multiset([(1, "ok", None)])
    assert to_multiset(
        warehouse.read(get_rejects_table(NOTES)).drop("spare")
    ) == to_multiset(
        [(None, "a", "notes.id is null"), (3, "long", "notes.text exceeds 3 bytes")]
    )


def test_upsert_does_not_rewrite_existing_files_until_compaction(
    warehouse, monkeypatch
):
    monkeypatch.setattr(keyed, "REVISIONS_PER_COMPACTION", 3)
    notes = keyed.KeyedTable(warehouse, NOTES)

    def upsert(**ids_by_text: int) -> None:
        rows = [{"id": row_id, "text": text} for text, row_id in ids_by_text.items()]
        notes.upsert(create_table_df(warehouse.spark, NOTES, rows))

    upsert(a=1, b=2)
    mtimes_before = get_file_mtimes(warehouse.location)
    upsert(z=2, c=3)
    upsert(d=2)
    assert mtimes_before.items() <= get_file_mtimes(warehouse.location).items()
    assert to_multiset(warehouse.rows_of("notes").drop("spare")) == to_multiset(
        [(1, "a"), (2, "d"), (3, "c")]
    )
    upsert(e=3)
    assert warehouse.read(warehouse.as_stored("notes")).count() == 3
    assert to_multiset(notes.read().drop("spare")) == to_multiset(
        [(1, "a"), (2, "d"), (3, "e")]
    )


def test_export_writes_unquoted_text_and_requires_explicit_overwrite(
    awkward_spark, tmp_path
):
    column_types = {"text": "string", "n": "bigint", "at": "timestamp_ntz"}
    timestamp = dt.datetime(2018, 3, 11, 2, 30, 0, 999)
    rows = [(' a|"b"\\ ', 3, timestamp), (None, 1, None), ("", 2, None)]
    df = create_small_df(awkward_spark, column_types, rows)
    export_path = build_export_path(str(tmp_path), "rows_{date}", november(1))
    expected_lines = ["|1|", "|2|", ' a|"b"\\ |3|2018-03-11 02:30:00']

    export_text(df, export_path)
    assert to_multiset(read_export(awkward_spark, export_path)) == to_multiset(
        (line,) for line in expected_lines
    )
    with pytest.raises(FileExistsError):
        export_text(df, export_path)

    single_file_path = tmp_path / "single/rows"
    export_text(df.limit(0), str(single_file_path), single_file=True)
    assert single_file_path.read_text() == ""
    repartitioned_df = df.repartition(3)
    export_text(
        repartitioned_df,
        str(single_file_path),
        order_by=["n"],
        single_file=True,
        overwrite=True,
    )
    assert single_file_path.read_text().splitlines() == expected_lines
    assert read_export(awkward_spark, str(single_file_path)).count() == 3
    assert [path.name for path in single_file_path.parent.glob("[!.]*")] == ["rows"]


def test_scratch_uses_checkpoint_dir_and_cleans_up_only_its_own_files(spark):
    checkpoint_dir = Path(urlparse(get_checkpoint_dir(spark)).path)
    other_scratch_df = Scratch(spark).keep(spark.range(2))
    with Scratch(spark) as scratch:
        scratch_file = Path(urlparse(scratch.keep(spark.range(3)).inputFiles()[0]).path)
        assert scratch_file.exists() and scratch_file.is_relative_to(checkpoint_dir)
    assert not scratch_file.exists()
    assert other_scratch_df.count() == 2
