"""Restore raw files from a line archive: a table of ``file_key``, ``line_no`` and ``line``."""

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Row

from playmart.session import get_parallelism
from playmart.sources.store import ObjectStore
from playmart.warehouse.files import escape_glob, count_input_files, list_input_files
from playmart.warehouse.scratch import Scratch

LINES_PER_CHUNK = 100_000
CONCURRENT_MOVES = 16
FILES_PER_FETCH = 100_000


def assign_chunks(
    archive: DataFrame, lines_per_piece: int = LINES_PER_CHUNK
) -> DataFrame:
    """Add a chunk number, ``piece``, to each line so that large files are written in parallel.

    The store reads a file's chunks as a single file under the original key.
    """
    return archive.selectExpr(
        "*", f"greatest(line_no - 1, 0) div {lines_per_piece} AS piece"
    )


class WrittenFiles:
    """Archived files staged in scratch space, with every line terminated by a line feed.

    The executors write all files in one job under Spark's commit protocol, sorting on disk.
    """

    def __init__(self, archive: DataFrame, scratch: Scratch):
        spark = archive.sparkSession
        self._folder = scratch.new_path("files")
        chunk_expr = "coalesce(piece, 0)" if "piece" in archive.columns else "0"
        lines = archive.selectExpr(
            "file_key", "line_no", "line", f"{chunk_expr} AS piece"
        )
        lines = lines.selectExpr("*", "md5(piece || '/' || file_key) AS file")
        partitioned_lines = lines.repartition(get_parallelism(spark), "file")
        sorted_lines = partitioned_lines.sortWithinPartitions("file", "line_no")
        writer = sorted_lines.select("file", "line").write.partitionBy("file")
        writer.option("maxRecordsPerFile", 0).text(self._folder)

        written_lines = spark.read.option("recursiveFileLookup", True).text(
            escape_glob(self._folder)
        )
        paths = list_input_files(written_lines).selectExpr(
            "substring_index(uri, '/', -2) AS path"
        )
        path_lookup = paths.selectExpr(
            "path", "substring(path, length('file=') + 1, 32) AS file"
        )
        self._files = (
            lines.select("file", "file_key", "piece")
            .distinct()
            .join(path_lookup, "file")
        )
        self._fetches = count_input_files(written_lines) // FILES_PER_FETCH + 1

    def deliver(self, store: ObjectStore, predicate: str = "true") -> None:
        """Move files whose ``file_key`` matches ``predicate`` into the store, so readers never see
        a partially written file. As in a Spark job commit, the driver performs the renames.
        """

        def move_file(row: Row) -> None:
            store.files.move(
                f"{self._folder}/{row.path}", store.path(row.file_key, row.piece)
            )

        with ThreadPoolExecutor(CONCURRENT_MOVES) as pool:
            for batch_id in range(self._fetches):
                batch = self._files.filter(
                    f"pmod(hash(file), {self._fetches}) = {batch_id}"
                )
                list(pool.map(move_file, batch.filter(predicate).collect()))


def restore(archive: DataFrame, store: ObjectStore) -> None:
    """Restore the archived files into a store on the same file system as the shared directory."""
    with Scratch(archive.sparkSession) as scratch:
        WrittenFiles(archive, scratch).deliver(store)
