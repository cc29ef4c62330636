"""Declared schemas of the seven warehouse tables and the raw feeds.

In the warehouse, text is a Spark string, float an 8-byte double (it is a join key), bare numeric a decimal(18,0), timestamps are
zone-free and the fact's start_time is a time of day kept as 'HH:mm:ss.SSS'
text.  The fact's identity column is widened to bigint.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


_TYPES = {
    "string": T.StringType(), "int": T.IntegerType(), "bigint": T.LongType(),
    "double": T.DoubleType(), "timestamp_ntz": T.TimestampNTZType(),
    "decimal(18,0)": T.DecimalType(18, 0), "date": T.DateType(), "boolean": T.BooleanType(),
}


def _schema(ddl: str) -> T.StructType:
    """StructType from 'name type, ...' text (all fields nullable); parsed here
    so the schemas exist before any SparkSession does."""
    fields = []
    for item in ddl.replace("decimal(18,0)", "decimal(18;0)").split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _TYPES[type_name.replace(";", ",")], True))
    return T.StructType(fields)


STAGING_EVENTS = _schema(
    "artist string, auth string, firstName string, gender string, "
    "itemInSession string, lastName string, length double, level string, "
    "location string, method string, page string, registration string, "
    "sessionId int, song string, status string, ts timestamp_ntz, "
    "userAgent string, userID int")

STAGING_SONGS = _schema(
    "num_songs string, artist_id string, latitude decimal(18,0), "
    "longitude decimal(18,0), location string, name string, song_id string, "
    "title string, duration double, year int")

SONGPLAYS = _schema(
    "songplay_id bigint, start_time string, user_id int, level string, "
    "song_id string, artist_id string, session_id int, location string, "
    "user_agent string")

# The fact with the play's full timestamp kept beside the time of day.
SONGPLAYS_WITH_TIMESTAMP = _schema(
    "songplay_id bigint, start_time string, start_ts timestamp_ntz, user_id int, level string, "
    "song_id string, artist_id string, session_id int, location string, "
    "user_agent string")

USERS = _schema(
    "user_id int, first_name string, last_name string, gender string, level string")

SONGS = _schema(
    "song_id string, title string, artist_id string, year int, duration double")

ARTISTS = _schema(
    "artist_id string, name string, location string, latitude decimal(18,0), "
    "longitude decimal(18,0)")

TIME = _schema(
    "start_time timestamp_ntz, hour int, day int, week int, month int, year int, "
    "weekday int")

# Text columns of staging_events that the event load cleans (blanks to null,
# byte-limited); the numeric-looking ones among them arrive as numbers.
EVENT_TEXT_COLUMNS = [f.name for f in STAGING_EVENTS.fields
                      if isinstance(f.dataType, T.StringType)]
SONG_TEXT_COLUMNS = [f.name for f in STAGING_SONGS.fields
                     if isinstance(f.dataType, T.StringType)]

# Raw feed layouts as the load jobs receive them.
LOG_EVENTS = _schema(
    "artist string, auth string, firstName string, gender string, "
    "itemInSession bigint, lastName string, length double, level string, "
    "location string, method string, page string, registration bigint, "
    "sessionId bigint, song string, status bigint, ts bigint, userAgent string, "
    "userId string, batch_file string")

SONG_RECORDS = _schema(
    "song_id string, num_songs bigint, artist_id string, latitude double, "
    "longitude double, location string, name string, title string, "
    "duration double, year bigint, batch_file string")

LOG_LINES = _schema("batch_file string, line_no bigint, line string")
SONG_FILES = _schema("file_path string, body string")
JSON_PATHS = _schema("position bigint, path string")

# Width of text columns without a declared length, in UTF-8 bytes.
TEXT_MAX_BYTES = 256


@dataclass(frozen=True)
class TableSpec:
    """A warehouse table: its schema and storage layout.

    ``bucket_by`` co-locates rows by key so joins on it need no shuffle,
    ``sort_by`` orders rows inside each bucket so parquet min/max statistics
    skip data on lookups, and ``replicated`` marks a small table that joins
    should broadcast instead of moving the other side.
    """

    name: str
    schema: T.StructType
    bucket_by: str | None = None
    sort_by: str | None = None
    replicated: bool = False

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def ddl_columns(self) -> str:
        return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in self.schema.fields)


TABLES: dict[str, TableSpec] = {
    "staging_events": TableSpec("staging_events", STAGING_EVENTS),
    "staging_songs": TableSpec("staging_songs", STAGING_SONGS),
    "songplays": TableSpec("songplays", SONGPLAYS, bucket_by="user_id", sort_by="artist_id"),
    "users": TableSpec("users", USERS, bucket_by="user_id", sort_by="user_id"),
    "songs": TableSpec("songs", SONGS, replicated=True),
    "artists": TableSpec("artists", ARTISTS, replicated=True),
    "time": TableSpec("time", TIME, bucket_by="start_time"),
}

# songplays laid out like the fact, with start_ts; written only when asked for.
SONGPLAYS_WITH_TIMESTAMP_SPEC = TableSpec("songplays", SONGPLAYS_WITH_TIMESTAMP, bucket_by="user_id",
                                          sort_by="artist_id")

# The order in which the whole job writes its tables.
LOAD_ORDER = ["staging_events", "staging_songs", "songs", "artists", "time", "users", "songplays"]
