"""Data quality checks and audits for the staged data and the star schema."""

from pyspark.sql import DataFrame, SparkSession

from playmart.operators.frames import union_all
from playmart.quality.gate import gate_report, find_violating_rows
from playmart.quality.keys import audit_primary_key, find_orphan_keys
from playmart.quality.profile import profile_columns
from playmart.quality.reconciliation import summarize_event_lateness, reconcile_loads
from playmart.quality.rules import Expectations
from playmart.quality.sql_checks import run_sql_checks
from playmart.queries.sql_parts import (
    EVENT_COLUMNS,
    STAR_CTES,
    recording_join_condition,
)
from playmart.queries.workspace import read_staged_catalog, read_staged_events
from playmart.sources.datasets import (
    LISTEN_EVENTS,
    PRIOR_PLAYS,
    PRIOR_USERS,
    SONG_CATALOG,
    read_dataset,
)
from playmart.star.dimensions import build_all_dimensions
from playmart.star.facts import songplays, start_times
from playmart.warehouse.schema import SONGPLAYS, STAR_TABLES

SQL_CHECKS = {
    "plays_outside_2018": "SELECT count(*) FROM prior_plays WHERE year(start_time) != 2018",
    "nameless_artists": "SELECT count(*) FROM song_catalog WHERE artist_name IS NULL",
    "odd_profiles": """
        SELECT count(*) FROM listen_events
        WHERE level NOT IN ('free', 'paid') OR gender NOT IN ('F', 'M')""",
    "negative_seconds": "SELECT sum(length) FROM listen_events WHERE length < 0",
    "server_errors": "SELECT count(*) FROM listen_events WHERE status = 500 HAVING count(*) > 0",
}

_VIOLATIONS = f"""
{STAR_CTES},
violations AS (
    SELECT 'artists' AS table_name, artistid AS row_id, NULL::VARCHAR AS bad_value
    FROM artists WHERE name IS NULL
    UNION ALL
    SELECT 'songplays', songplay_id, start_time::VARCHAR
    FROM songplays WHERE year(start_time) != 2018
    UNION ALL
    SELECT 'songs', songid, duration::VARCHAR FROM songs WHERE duration < 1 OR duration > 3000
    UNION ALL
    SELECT 'time', start_time::VARCHAR, week::VARCHAR FROM time WHERE year = 2018 AND week < 44
    UNION ALL
    SELECT 'users', userid::VARCHAR, level || '|' || gender
    FROM users WHERE level NOT IN ('free', 'paid') AND gender NOT IN ('F', 'M'))"""


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each star schema table has rows and how many violate its quality rule."""
    # These rules only need ``start_time`` from the fact table.
    return gate_report(
        _build_star_tables(spark, data_dir, start_times), Expectations().star_rules()
    )


_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{t.name}', count(*) FROM {t.name}" for t in STAR_TABLES
)

QUALITY_GATE_SQL = f"""
WITH {_VIOLATIONS}, sizes(table_name, row_count) AS ({_ROW_COUNTS})
SELECT table_name, 'has_rows' AS check_name, row_count AS observed, row_count > 0 AS passed
FROM sizes
UNION ALL
SELECT table_name, 'rule', count(v.table_name), count(v.table_name) = 0
FROM sizes LEFT JOIN violations v USING (table_name) GROUP BY table_name"""


def quality_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every star schema row that violates its table's quality rule."""
    return find_violating_rows(
        _build_star_tables(spark, data_dir), Expectations().star_rules()
    )


QUALITY_VIOLATIONS_SQL = f"WITH {_VIOLATIONS} SELECT * FROM violations"


def custom_sql_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the checks in ``SQL_CHECKS`` and return their outcomes."""
    for dataset in (LISTEN_EVENTS, SONG_CATALOG, PRIOR_PLAYS):
        read_dataset(spark, data_dir, dataset).createOrReplaceTempView(dataset.name)
    return run_sql_checks(spark, SQL_CHECKS)


_FIRST_CELLS = " UNION ALL ".join(
    f"SELECT '{name}', ({sql})::BIGINT, EXISTS ({sql})"
    for name, sql in SQL_CHECKS.items()
)

CUSTOM_SQL_CHECKS_SQL = f"""
SELECT check_name, observed,
       CASE WHEN NOT has_row THEN 'no_rows' WHEN observed IS NULL THEN 'null_cell'
            WHEN observed = 0 THEN 'passed' ELSE 'nonzero' END AS outcome
FROM ({_FIRST_CELLS}) t(check_name, observed, has_row)"""


def declared_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, duplicate and conflicting primary keys in each star schema table."""
    star_dfs = _build_star_tables(spark, data_dir)
    return union_all(
        audit_primary_key(table, star_dfs[table.name]) for table in STAR_TABLES
    )


DECLARED_KEY_AUDIT_SQL = f"WITH {STAR_CTES} " + " UNION ALL ".join(
    f"""
SELECT '{table.name}' AS table_name, (SELECT count(*) FROM {table.name}) AS row_count,
       (SELECT count(*) FROM {table.name} WHERE {table.key} IS NULL) AS null_keys,
       count(*) AS distinct_keys, count(*) FILTER (copies > 1) AS repeated_keys,
       count(*) FILTER (versions > 1) AS conflicting_keys,
       coalesce(max(copies), 0) AS max_rows_per_key
FROM (SELECT count(*) AS copies, count(DISTINCT t) AS versions
      FROM {table.name} t WHERE {table.key} IS NOT NULL GROUP BY {table.key})"""
    for table in STAR_TABLES
)


def orphan_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find song, artist and user foreign keys in stored plays that have no dimension row."""
    catalog = read_staged_catalog(spark, data_dir)
    dimension_keys = {
        "songs": catalog.selectExpr("song_id AS songid"),
        "artists": catalog.selectExpr("artist_id AS artistid"),
        "users": read_dataset(spark, data_dir, PRIOR_USERS).select("userid"),
    }
    return find_orphan_keys(read_dataset(spark, data_dir, PRIOR_PLAYS), dimension_keys)


ORPHAN_AUDIT_SQL = """
SELECT dimension, missing_id, count(*) AS fact_rows,
       min(start_time) AS first_seen, max(start_time) AS last_seen
FROM (SELECT 'songs' AS dimension, songid AS missing_id, start_time
      FROM prior_plays ANTI JOIN song_catalog ON songid = song_id
      UNION ALL
      SELECT 'artists', artistid, start_time
      FROM prior_plays ANTI JOIN song_catalog ON artistid = artist_id
      UNION ALL
      SELECT 'users', userid::VARCHAR, start_time
      FROM prior_plays ANTI JOIN prior_users USING (userid))
WHERE missing_id IS NOT NULL GROUP BY dimension, missing_id"""


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts between staging and the fact table for each load date."""
    return reconcile_loads(
        read_staged_events(spark, data_dir), read_staged_catalog(spark, data_dir)
    )


LOAD_RECONCILIATION_SQL = f"""
WITH plays AS (SELECT DISTINCT * FROM listen_events WHERE page = 'NextSong'),
judged AS (
    SELECT ds, ds > min(ds) OVER (PARTITION BY {EVENT_COLUMNS}) AS is_old,
           (SELECT count(*) FROM song_catalog c WHERE {recording_join_condition()}) AS matches
    FROM plays p),
staged AS (
    SELECT ds, count(*) AS staged_rows,
           count(*) FILTER (page IS DISTINCT FROM 'NextSong') AS non_plays
    FROM listen_events GROUP BY ds)
SELECT ds, staged_rows, non_plays, staged_rows - non_plays - count(matches) AS repeats,
       count(matches) AS plays, count(*) FILTER (is_old) AS seen_earlier,
       count(*) FILTER (matches = 0) AS unmatched, count(*) FILTER (matches > 1) AS multi_matched,
       (coalesce(sum(matches), 0) + unmatched)::BIGINT AS fact_rows,
       avg((matches > 0)::INT) AS match_rate
FROM staged LEFT JOIN judged USING (ds) GROUP BY ds, staged_rows, non_plays"""


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of event lateness, in days, for each load date."""
    return summarize_event_lateness(read_staged_events(spark, data_dir))


LATE_ARRIVAL_PROFILE_SQL = """
SELECT ds, (ds - epoch_ms(ts)::DATE)::INT AS days_late, count(*) AS events,
       count(DISTINCT sessionid) AS sessions,
       count(*) / sum(count(*)) OVER (PARTITION BY ds) AS share
FROM listen_events GROUP BY ds, days_late"""


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact statistics for every column of the staged events and catalog."""
    return union_all(
        profile_columns(dataset.name, read_dataset(spark, data_dir, dataset))
        for dataset in (LISTEN_EVENTS, SONG_CATALOG)
    )


COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""
SELECT '{table.name}' AS table_name, '{name}' AS column_name, count(*) AS row_count,
       count(*) - count({name}) AS null_count, count(DISTINCT {name}) AS distinct_count,
       min({name})::VARCHAR AS min_value, max({name})::VARCHAR AS max_value,
       if({dtype == "string"}, count(*) FILTER ({name}::VARCHAR = ''), NULL) AS empty_count,
       if({dtype == "string"}, max(strlen({name}::VARCHAR))::INT, NULL) AS max_bytes
FROM {table.name}"""
    for table in (LISTEN_EVENTS, SONG_CATALOG)
    for name, dtype in table.types.items()
)


def _build_star_tables(
    spark: SparkSession, data_dir: str, build_facts=songplays
) -> dict[str, DataFrame]:
    events = read_staged_events(spark, data_dir)
    catalog = read_staged_catalog(spark, data_dir)
    facts = build_facts(events, catalog)
    table_dfs = [(SONGPLAYS, facts), *build_all_dimensions(events, catalog, facts)]
    return {table.name: df for table, df in table_dfs}
