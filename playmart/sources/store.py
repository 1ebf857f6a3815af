"""Object-store-style access to raw files, by key or by arbitrary key prefix.

A file's name is its key, unless Hadoop would hide or reject that name. Hadoop treats names that
start with ``_`` or ``.``, or end in ``._COPYING_``, as marker files and incomplete uploads, and
disallows colons. Such keys are escaped according to ``_ESCAPES``. A large file may continue in
chunks named ``<name>%piece<n>``, which are read as part of the same file.
"""

import datetime as dt
import re
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from playmart.functions.sql import literal
from playmart.operators.frames import create_empty_df, aggregate_by
from playmart.warehouse.files import FileSystem, escape_glob, list_input_files

LINE_COLUMNS = {"file_key": "string", "line": "string"}
SIZE_COLUMNS = {"file_key": "string", "size_bytes": "bigint"}

# Approximate micro-batch size when processing a backlog.
BYTES_PER_TRIGGER = 64 * 2**30

_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_CHUNK_URI_MARKER = "%25piece"
# Escaping inserts ``%`` between each pair of patterns, then replaces colons with ``%3A``.
_ESCAPES = (
    ("(?:^|/)%*", "[_.]"),
    (r"\._COPYING%*", "_"),
    ("%3%*", "A"),
    ("%piec%*", "e"),
)


def file_date_expr(key_expr: str) -> str:
    """Return a SQL expression for a file name's leading ``yyyy-MM-dd`` date; null if absent."""
    name_prefix = f"left(substring_index({key_expr}, '/', -1), 10)"
    return f"if({name_prefix} RLIKE '{_DATE_PATTERN}', try_cast({name_prefix} AS date), NULL)"


def prefix_date_expr(key_expr: str, prefixes: Mapping[dt.date, str]) -> str:
    """Return a SQL expression for the date of a key's longest matching prefix; null if none."""
    entries = ", ".join(
        f"{literal(prefix)}, {literal(day)}" for day, prefix in prefixes.items()
    )
    lengths = sorted({len(prefix) for prefix in prefixes.values()}, reverse=True)
    lookups = [
        f"try_element_at(map({entries}), left({key_expr}, {length}))"
        for length in lengths
    ]
    return f"coalesce({', '.join(lookups)})"


class ObjectStore:
    """Recursive access to the files under ``root``, keyed by their path relative to it."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.files = FileSystem(spark, root)
        self.root = self.files.qualified(root).rstrip("/")
        self._root_in_uris = self.files.encoded(self.root).rstrip("/") + "/"

    def path(self, key: str, chunk_index: int = 0) -> str:
        return f"{self.root}/{_escape_key(key)}" + (
            f"%piece{chunk_index}" if chunk_index else ""
        )

    def lines(self, *prefixes: str, whole_files: bool = False) -> DataFrame:
        """Read ``file_key`` and ``line`` from the files whose keys start with any of ``prefixes``.

        The result is empty if no file matches. Large files are split across tasks. With
        ``whole_files``, each file is read as a single ``line`` and must be small.
        """
        text_df = self._scan("text", prefixes, wholetext=whole_files)
        if text_df is None:
            return create_empty_df(self.spark, LINE_COLUMNS)
        return text_df.selectExpr(self._file_key(), "value AS line")

    def keys_behind(self, df: DataFrame) -> DataFrame:
        """Return the ``file_key`` of each input file or chunk of ``df``, including empty ones."""
        return list_input_files(df).selectExpr(self._file_key("uri"))

    def arriving_lines(self, bytes_per_trigger: int = BYTES_PER_TRIGGER) -> DataFrame:
        """Stream ``file_key`` and ``line`` from files as they arrive, reading each file once."""
        # A redelivered file may keep its old modification time and must not be skipped as too old.
        reader = self.spark.readStream.options(
            recursiveFileLookup=True,
            maxFileAge="36500d",
            maxBytesPerTrigger=bytes_per_trigger,
        )
        return reader.text(escape_glob(self.root)).selectExpr(
            self._file_key(), "value AS line"
        )

    def numbered_lines(self, *prefixes: str) -> DataFrame:
        """Read ``file_key``, a 1-based ``line_no`` and ``line`` from the files under ``prefixes``.

        Each task numbers the lines in its own split, then the line counts of the file's preceding
        splits are added as an offset. This avoids processing a whole file in one task.
        """
        text_df = self._scan("text", prefixes)
        if text_df is None:
            columns = {"file_key": "string", "line_no": "bigint", "line": "string"}
            return create_empty_df(self.spark, columns)
        chunk_expr = f"'0' || split_part(_metadata.file_name, '{_CHUNK_URI_MARKER}', 2)"
        lines = text_df.selectExpr(
            self._file_key(),
            f"cast({chunk_expr} AS bigint) AS piece",
            "_metadata.file_block_start AS split",
            "monotonically_increasing_id() AS position",
            "value AS line",
        )
        split_keys = ["file_key", "piece", "split"]
        splits = aggregate_by(
            lines, split_keys, first_position="min(position)", size="count(*)"
        )
        preceding_count = (
            "sum(size) OVER (PARTITION BY file_key ORDER BY piece, split) - size"
        )
        offsets = splits.selectExpr(
            *split_keys, f"{preceding_count} - first_position + 1 AS shift"
        )
        numbered = lines.join(offsets, split_keys)
        return numbered.selectExpr("file_key", "position + shift AS line_no", "line")

    def manifest(self, prefix: str) -> DataFrame:
        """List ``file_key``, ``size_bytes`` and ``ds`` under a prefix without opening any file."""
        sizes = create_empty_df(self.spark, SIZE_COLUMNS)
        if (listing := self._scan("binaryFile", [prefix])) is not None:
            # Spark schedules no task for an empty file, so seed every listed key with size 0.
            sizes = sizes.union(self.keys_behind(listing).selectExpr("file_key", "0"))
            sizes = sizes.union(listing.selectExpr(self._file_key(), "length"))
        files = aggregate_by(sizes, ["file_key"], size_bytes="sum(size_bytes)")
        return files.selectExpr("*", f"{file_date_expr('file_key')} AS ds")

    def _scan(self, file_format: str, prefixes, **options) -> DataFrame | None:
        patterns = [
            escape_glob(_escape_key(prefix)).replace(",", "\\,") for prefix in prefixes
        ]
        alternatives = ",".join(f"{pattern}*" for pattern in patterns)
        reader = self.spark.read.format(file_format).options(
            recursiveFileLookup=True, **options
        )
        try:
            return reader.load(f"{escape_glob(self.root)}/{{{alternatives}}}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def _file_key(self, uri: str = "_metadata.file_path") -> str:
        """Build the ``file_key`` expression. It runs per line, so plain keys skip decoding."""
        root = self._root_in_uris
        relative_path = f"substring({uri}, instr({uri}, {literal(root)}) + {len(root)})"
        base_path = f"substring_index({relative_path}, '{_CHUNK_URI_MARKER}', 1)"
        key_expr = f"replace(url_decode(replace({base_path}, '+', '%2B')), '%3A', ':')"
        for before, after in reversed(_ESCAPES):
            key_expr = f"regexp_replace({key_expr}, r'({before})%({after})', '$1$2')"
        return (
            f"CASE WHEN NOT contains({uri}, '%') THEN {relative_path}"
            f" WHEN NOT contains({base_path}, '%') THEN {base_path} ELSE {key_expr} END AS file_key"
        )


def _escape_key(key: str) -> str:
    for before, after in _ESCAPES:
        key = re.sub(f"({before})({after})", r"\1%\2", key)
    return key.replace(":", "%3A")
