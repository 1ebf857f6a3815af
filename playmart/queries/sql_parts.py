"""DuckDB SQL common table expressions (CTEs) shared by the queries' SQL statements."""

from playmart.warehouse.schema import STAGING_EVENTS, STAGING_SONGS
from playmart.warehouse.table import Table

MONTH_DATES_CTE = (
    "month_dates AS (SELECT DATE '2018-11-01' + n::INT AS day FROM range(30) t(n))"
)

PLAYS_CTE = "plays AS (SELECT DISTINCT * EXCLUDE (ds) FROM listen_events WHERE page = 'NextSong')"

TITLE_ORDER = "total_duration DESC NULLS FIRST, title NULLS LAST"

HAS_MISSING_REQUIRED = "(songplay_id IS NULL OR start_time IS NULL OR userid IS NULL)"


def recording_join_condition(play_alias: str = "p", song_alias: str = "c") -> str:
    """Return the condition that joins a play to a catalog row on title, artist and duration."""
    return (
        f"{song_alias}.title = {play_alias}.song AND {song_alias}.artist_name = {play_alias}.artist"
        f" AND {song_alias}.duration = {play_alias}.length"
    )


def build_facts_sql(plays: str, catalog: str, extra_columns: str = "") -> str:
    """Build the fact table query, left joining distinct plays ``p`` to a catalog ``c``."""
    start_time = "make_timestamp(p.ts // 1000 * 1000000)"
    return f"""
    SELECT md5(p.sessionid::VARCHAR || strftime({start_time}, '%Y-%m-%d %H:%M:%S')) AS songplay_id,
           {start_time} AS start_time, p.userid, p.level, c.song_id AS songid,
           c.artist_id AS artistid, p.sessionid, p.location, p.useragent AS user_agent
           {extra_columns}
    FROM {plays} p LEFT JOIN {catalog} c ON {recording_join_condition()}"""


def build_songs_sql(catalog: str) -> str:
    """Build the query that derives the songs dimension from a catalog."""
    return f"""
    SELECT DISTINCT song_id AS songid, title, artist_id AS artistid, year, duration
    FROM {catalog}"""


STAR_CTES = f"""
{PLAYS_CTE},
songplays AS ({build_facts_sql("plays", "song_catalog")}),
users AS (
    SELECT DISTINCT userid, firstname AS first_name, lastname AS last_name, gender, level
    FROM plays),
songs AS ({build_songs_sql("song_catalog")}),
artists AS (
    SELECT DISTINCT artist_id AS artistid, artist_name AS name, artist_location AS location,
           artist_latitude AS lattitude, artist_longitude AS longitude
    FROM song_catalog),
time AS (
    SELECT start_time, hour(start_time)::INT AS hour, day(start_time)::INT AS day,
           week(start_time)::INT AS week, month(start_time)::VARCHAR AS month,
           year(start_time)::INT AS year, dayofweek(start_time)::VARCHAR AS weekday
    FROM songplays)"""


def build_staging_ctes(name: str, archive: str, table: Table, json_path: str) -> str:
    """Build an archive's CTEs, including ``<name>_objects`` (non-blank lines), ``<name>_cells``
    and ``<name>_rows``."""
    limits = {
        "string": "NULL",
        "int": 2**31 - 1,
        "bigint": 2**63 - 1,
        "decimal(18,0)": 10**18 - 1,
    }
    columns = ", ".join(
        f"({position}, '{column}', {limits[dtype]})"
        for position, (column, dtype) in enumerate(table.types.items(), start=1)
    )
    pivot_exprs = ", ".join(
        f"TRY_CAST(max({'cut' if dtype == 'string' else 'whole'})"
        f" FILTER (column_name = '{column}') AS {dtype}) AS {column}"
        for column, dtype in table.types.items()
    )
    return rf"""
{name}_objects AS (
    SELECT *, CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END AS is_object
    FROM {archive} WHERE trim(line, ' ' || chr(9)) != ''),
{name}_columns AS (
    SELECT *, {json_path} AS path FROM (VALUES {columns}) t(column_no, column_name, largest)),
{name}_cells AS (
    SELECT file_key, line_no, is_object, column_no, column_name, largest IS NOT NULL AS is_number,
           json_extract_string(if(is_object, line, NULL), path) AS raw,
           if(is_number AND regexp_full_match(raw, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?'),
              TRY_CAST(raw AS DECIMAL(38,16)), NULL) AS exact,
           if(abs(round(exact)) <= largest, round(exact), NULL) AS whole,
           CASE WHEN strlen(raw) > 256
                THEN left(raw, len(list_filter(range(1, 257),
                                               lambda n: strlen(left(raw, n)) <= 256)))
                ELSE raw END AS cut
    FROM {name}_objects, {name}_columns),
{name}_rows AS (
    SELECT file_key, line_no, is_object, {pivot_exprs},
           TRY_CAST(regexp_extract(file_key, '(?:^|/)(\d{{4}}-\d\d-\d\d)[^/]*$', 1) AS DATE) AS ds,
           arg_min(column_name, column_no)
               FILTER (is_number AND raw != '' AND whole IS NULL) AS bad_column,
           NOT is_object OR bad_column IS NOT NULL AS is_bad
    FROM {name}_cells GROUP BY file_key, line_no, is_object)"""


def build_strict_staging_cte(name: str, table: Table, prefix: str) -> str:
    return f"""
staged_{name}s AS (
    SELECT {", ".join(table.columns)} FROM {name}_rows WHERE starts_with(file_key, '{prefix}')
    QUALIFY NOT bool_or(is_bad) OVER ())"""


EVENT_COLUMNS = ", ".join(STAGING_EVENTS.columns)

_PATH_BY_NAME_EXPR = """'$."' || column_name || '"' """
_MAPPED_PATH_EXPR = """'$."' || (SELECT json_path[4:-3] FROM log_paths WHERE path_no = column_no) || '"' """

RAW_EVENTS_CTES = f"""
{build_staging_ctes("event", "log_lines", STAGING_EVENTS, _MAPPED_PATH_EXPR)},
{build_strict_staging_cte("event", STAGING_EVENTS, "log_data")}"""

RAW_SONGS_CTES = f"""
{build_staging_ctes("song", "song_lines", STAGING_SONGS, _PATH_BY_NAME_EXPR)},
{build_strict_staging_cte("song", STAGING_SONGS, "song_data")}"""

# Matches a raw event that blocks its whole date or file from loading into the fact table.
BLOCKS_LOAD = """(is_bad OR (page IS NOT DISTINCT FROM 'NextSong'
                 AND (ts IS NULL OR sessionid IS NULL OR userid IS NULL)))"""
