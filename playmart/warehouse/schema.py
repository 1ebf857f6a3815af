"""Definitions of the two staging tables and the five star schema tables."""

from playmart.warehouse.table import Table

TEXT = "varchar(256)"
WHOLE_NUMBER = "decimal(18,0)"
TOTAL = "decimal(38,0)"

STAGING_EVENTS = Table(
    "staging_events",
    {
        "artist": TEXT,
        "auth": TEXT,
        "firstname": TEXT,
        "gender": TEXT,
        "iteminsession": "int",
        "lastname": TEXT,
        "length": WHOLE_NUMBER,
        "level": TEXT,
        "location": TEXT,
        "method": TEXT,
        "page": TEXT,
        "registration": WHOLE_NUMBER,
        "sessionid": "bigint",
        "song": TEXT,
        "status": "int",
        "ts": "bigint",
        "useragent": TEXT,
        "userid": "bigint",
    },
)

STAGING_SONGS = Table(
    "staging_songs",
    {
        "num_songs": "int",
        "artist_id": TEXT,
        "artist_name": TEXT,
        "artist_latitude": WHOLE_NUMBER,
        "artist_longitude": WHOLE_NUMBER,
        "artist_location": TEXT,
        "song_id": TEXT,
        "title": TEXT,
        "duration": WHOLE_NUMBER,
        "year": "int",
    },
)

# ``ds`` is the load date: the date of the source log file, regardless of the event timestamp.
# Plays with no catalog match store their join keys in ``_missed`` to match against a later catalog.
SONGPLAYS = Table(
    "songplays",
    {
        "songplay_id": "varchar(32)",
        "start_time": "timestamp_ntz",
        "userid": "bigint",
        "level": TEXT,
        "songid": TEXT,
        "artistid": TEXT,
        "sessionid": "bigint",
        "location": TEXT,
        "user_agent": TEXT,
        "ds": "date",
    },
    required=("songplay_id", "start_time", "userid"),
    key="songplay_id",
    partition_by="ds",
    hidden={
        "_missed": f"struct<artist: string, song: string, length: {WHOLE_NUMBER}>",
        "_rematched": "boolean",
        "_streamed": "boolean",
    },
)

USERS = Table(
    "users",
    {
        "userid": "bigint",
        "first_name": TEXT,
        "last_name": TEXT,
        "gender": TEXT,
        "level": TEXT,
    },
    required=("userid",),
    key="userid",
)

SONGS = Table(
    "songs",
    {
        "songid": TEXT,
        "title": TEXT,
        "artistid": TEXT,
        "year": "int",
        "duration": WHOLE_NUMBER,
    },
    required=("songid",),
    key="songid",
)

# Existing reports depend on the spelling ``lattitude``.
ARTISTS = Table(
    "artists",
    {
        "artistid": TEXT,
        "name": TEXT,
        "location": TEXT,
        "lattitude": WHOLE_NUMBER,
        "longitude": WHOLE_NUMBER,
    },
    required=("artistid",),
    key="artistid",
)

TIME = Table(
    "time",
    {
        "start_time": "timestamp_ntz",
        "hour": "int",
        "day": "int",
        "week": "int",
        "month": TEXT,
        "year": "int",
        "weekday": TEXT,
        "ds": "date",
    },
    required=("start_time",),
    key="start_time",
    partition_by="ds",
)

SONG_POPULARITY = Table(
    "songpopularity", {"place": "int", "title": TEXT, "total_duration": TOTAL}
)

DIMENSION_TABLES = (USERS, SONGS, ARTISTS, TIME)
STAR_TABLES = (SONGPLAYS, *DIMENSION_TABLES)
CORE_TABLES = (STAGING_EVENTS, STAGING_SONGS, *STAR_TABLES)
TABLES = {table.name: table for table in (*CORE_TABLES, SONG_POPULARITY)}
