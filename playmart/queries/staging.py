"""Queries that stage raw JSON and audit it before loading."""

from pyspark.sql import DataFrame, SparkSession

from playmart.functions.sql import literal, is_in
from playmart.operators.frames import distinct_values, union_all
from playmart.operators.sizes import ensure_min_partitions
from playmart.plans import staging
from playmart.plans.settings import DAILY_EVENTS_KEY, EVENTS_PREFIX, RESENT_PREFIX
from playmart.plans.staging import RawSource
from playmart.plans.steps import REJECTION_REASON_EXPR
from playmart.quality.raw_files import (
    delivery_report,
    detect_schema_drift,
    count_staging_losses,
)
from playmart.quality.reconciliation import compare_deliveries
from playmart.queries.sql_parts import (
    BLOCKS_LOAD,
    EVENT_COLUMNS,
    MONTH_DATES_CTE,
    RAW_EVENTS_CTES,
    RAW_SONGS_CTES,
)
from playmart.queries.workspace import (
    MONTH,
    Workspace,
    read_event_json_paths,
    noting_refusal,
)
from playmart.sources.datasets import LOG_LINES, SONG_LINES, read_dataset
from playmart.sources.json_lines import parse_lines
from playmart.sources.store import file_date_expr
from playmart.warehouse.schema import STAGING_EVENTS, STAGING_SONGS


def stage_events_by_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``staging_events`` after a strict load of all log files using the mapping file."""
    workspace = Workspace(spark, data_dir)
    workspace.prepare(files=[workspace.archived(LOG_LINES, EVENTS_PREFIX)])
    workspace.add_mapping()
    with noting_refusal():
        workspace.steps.stage_events(EVENTS_PREFIX)
    return workspace.warehouse.read_or_empty(STAGING_EVENTS)


STAGE_EVENTS_BY_PATHS_SQL = f"WITH {RAW_EVENTS_CTES} SELECT * FROM staged_events"


def stage_songs_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``staging_songs`` after a strict load of the song prefix, matching keys by name."""
    return Workspace(spark, data_dir).stage_delivered_songs()


STAGE_SONGS_BY_NAME_SQL = f"WITH {RAW_SONGS_CTES} SELECT * FROM staged_songs"


def list_and_stage_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a manifest of the log files in the store, with each file's staged row count."""
    workspace = Workspace(spark, data_dir)
    workspace.prepare(files=[workspace.read(LOG_LINES), workspace.read(SONG_LINES)])
    workspace.add_mapping()
    manifest = workspace.store.manifest(EVENTS_PREFIX)
    staged = None
    with noting_refusal():
        staged = workspace.steps.stage_events(EVENTS_PREFIX)
    return staging.manifest_with_counts(manifest, staged)


LIST_AND_STAGE_LOGS_SQL = rf"""
WITH {RAW_EVENTS_CTES}
SELECT file_key, sum(strlen(line) + 1)::BIGINT AS size_bytes,
       TRY_CAST(regexp_extract(file_key, '(?:^|/)(\d{{4}}-\d\d-\d\d)[^/]*$', 1) AS DATE) AS ds,
       count(*) FILTER (trim(line, ' ' || chr(9)) != '' AND EXISTS (FROM staged_events))
           AS staged_rows
FROM log_lines WHERE starts_with(file_key, 'log_data') GROUP BY file_key"""


def stage_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the valid lines of both sources and return the quarantined lines."""
    warehouse = Workspace(spark, data_dir).warehouse
    return staging.stage_with_quarantine(warehouse, _raw_sources(spark, data_dir))


STAGE_WITH_QUARANTINE_SQL = f"""
WITH {RAW_EVENTS_CTES}, {RAW_SONGS_CTES}
SELECT source, file_key, line_no, if(is_object, 'bad_number', 'not_one_object') AS reason,
       bad_column AS column_name, line
FROM (SELECT 'events' AS source, * FROM event_rows JOIN log_lines USING (file_key, line_no)
      UNION ALL BY NAME
      SELECT 'songs' AS source, * FROM song_rows JOIN song_lines USING (file_key, line_no))
WHERE is_bad"""


def stage_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values missing, nulled, truncated or rounded in staging, per source and column."""
    return union_all(
        count_staging_losses(source.lines, source.table, source.paths).selectExpr(
            f"{literal(name)} AS source", "*"
        )
        for name, source in _raw_sources(spark, data_dir).items()
    )


STAGE_LOSS_AUDIT_SQL = f"""
WITH {RAW_EVENTS_CTES}, {RAW_SONGS_CTES},
cells AS (
    SELECT 'events' AS source, c.*, is_bad
    FROM event_cells c JOIN event_rows USING (file_key, line_no)
    UNION ALL
    SELECT 'songs', c.*, is_bad FROM song_cells c JOIN song_rows USING (file_key, line_no))
SELECT source, column_name, count(*) AS records, count(*) FILTER (raw IS NULL) AS missing,
       count(*) FILTER (is_number AND raw = '') AS emptied,
       count(*) FILTER (NOT is_number AND strlen(raw) > 256) AS truncated,
       count(*) FILTER (exact != whole) AS rounded
FROM cells WHERE NOT is_bad GROUP BY source, column_name"""


def log_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift in the raw logs: keys, value types, mapping status and dates seen."""
    lines = ensure_min_partitions(read_dataset(spark, data_dir, LOG_LINES))
    return detect_schema_drift(lines, read_event_json_paths(spark, data_dir))


LOG_KEY_DRIFT_SQL = rf"""
WITH {RAW_EVENTS_CTES},
keys AS (
    SELECT file_key, line, unnest(json_keys(if(is_object, line, NULL))) AS json_key,
           TRY_CAST(regexp_extract(file_key, '(?:^|/)(\d{{4}}-\d\d-\d\d)[^/]*$', 1) AS DATE) AS ds
    FROM event_objects),
typed AS (SELECT *, lower(json_type(line, '$."' || json_key || '"')) AS kind FROM keys)
SELECT json_key,
       CASE WHEN kind = 'varchar' THEN 'string'
            WHEN kind IN ('bigint', 'ubigint', 'double') THEN 'number' ELSE kind END AS json_type,
       bool_or('$[''' || json_key || ''']' IN (SELECT json_path FROM log_paths)) AS mapped,
       count(*) AS records, count(DISTINCT file_key) AS files,
       min(ds) AS first_ds, max(ds) AS last_ds
FROM typed GROUP BY 1, 2"""


def log_delivery_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each date of the month for missing log files or anomalous record counts."""
    prefixes = {day: DAILY_EVENTS_KEY.format(date=day) for day in MONTH.dates}
    return delivery_report(read_dataset(spark, data_dir, LOG_LINES), prefixes)


LOG_DELIVERY_MONITOR_SQL = f"""
WITH {MONTH_DATES_CTE},
delivered AS (
    SELECT day AS ds, count(DISTINCT file_key) AS files,
           count(*) FILTER (trim(line, ' ' || chr(9)) != '') AS records
    FROM month_dates
    LEFT JOIN log_lines ON starts_with(file_key, 'log_data/2018/11/' || day || '-events.json')
    GROUP BY day),
compared AS (
    SELECT *, (SELECT median(b.records) FROM delivered b
               WHERE b.files > 0 AND d.ds - b.ds BETWEEN 1 AND 7) AS usual_records
    FROM delivered d)
SELECT *, CASE WHEN files = 0 THEN 'missing' WHEN records < usual_records * 2 / 3 THEN 'low'
               WHEN records > usual_records * 1.5 THEN 'high' ELSE 'ok' END AS status
FROM compared"""


def resent_day_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether a reload would accept each re-sent date and how its plays would change."""
    lines = read_dataset(spark, data_dir, LOG_LINES).selectExpr(
        "*",
        f"{file_date_expr('file_key')} AS ds",
        f"startswith(file_key, '{RESENT_PREFIX}/') AS resent",
    )
    is_resent_date = is_in("ds", distinct_values(lines.filter("resent"), "ds"))
    delivery_lines = lines.filter(is_resent_date).filter(
        f"resent OR startswith(file_key, '{EVENTS_PREFIX}/')"
    )
    events = parse_lines(
        ensure_min_partitions(delivery_lines),
        STAGING_EVENTS,
        read_event_json_paths(spark, data_dir),
    )
    return compare_deliveries(
        events.selectExpr("*", f"{REJECTION_REASON_EXPR} AS refusal")
    )


RESENT_DAY_CHANGES_SQL = f"""
WITH {RAW_EVENTS_CTES},
sent AS (SELECT split_part(file_key, '/', 1) AS folder, * FROM event_rows),
verdicts AS (
    SELECT ds, folder,
           min(CASE WHEN NOT is_object THEN 'not_one_object'
                    WHEN is_bad THEN 'bad_number for ' || bad_column
                    WHEN {BLOCKS_LOAD} THEN 'incomplete_play' END || ' in ' || file_key) AS reason
    FROM sent WHERE ds IS NOT NULL GROUP BY ds, folder),
loadable AS (
    SELECT DISTINCT folder, ds, {EVENT_COLUMNS} FROM sent JOIN verdicts USING (ds, folder)
    WHERE reason IS NULL AND page = 'NextSong'),
resends AS (FROM verdicts WHERE folder = 'log_resent'),
old AS (SELECT * EXCLUDE (folder) FROM loadable WHERE folder = 'log_data'),
new AS (
    SELECT * EXCLUDE (folder) FROM loadable WHERE folder = 'log_resent'
    UNION ALL FROM old WHERE ds IN (SELECT ds FROM resends WHERE reason IS NOT NULL))
SELECT ds, reason IS NULL AS accepted, reason,
       (SELECT count(*) FROM (FROM old INTERSECT FROM new) t WHERE t.ds = d.ds) AS kept_plays,
       (SELECT count(*) FROM (FROM old EXCEPT FROM new) t WHERE t.ds = d.ds) AS dropped_plays,
       (SELECT count(*) FROM (FROM new EXCEPT FROM old) t WHERE t.ds = d.ds) AS added_plays
FROM resends d"""


def _raw_sources(spark: SparkSession, data_dir: str) -> dict[str, RawSource]:
    logs, songs = (
        read_dataset(spark, data_dir, dataset) for dataset in (LOG_LINES, SONG_LINES)
    )
    return {
        "events": RawSource(
            ensure_min_partitions(logs),
            STAGING_EVENTS,
            read_event_json_paths(spark, data_dir),
        ),
        "songs": RawSource(ensure_min_partitions(songs), STAGING_SONGS),
    }
