"""File utilities built on the Hadoop FileSystem API, to support any URI that Spark can read."""

import re

from pyspark.sql import DataFrame, SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the ``uri`` of each input file of ``df``, including empty files.

    This reuses the file listing from Spark's scan planning, which never leaves the JVM.
    """
    spark = df.sparkSession
    array_seq = getattr(spark._jvm, "scala.collection.immutable.ArraySeq")
    uris = array_seq.unsafeWrapArray(df._jdf.inputFiles())
    encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(uris, encoder).toDF(), spark
    ).toDF("uri")


def count_input_files(df: DataFrame) -> int:
    """Return the number of input files of ``df``."""
    return len(df._jdf.inputFiles())


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._hadoop = self._path(location).getFileSystem(self._settings)
        self._gateway = spark.sparkContext._gateway

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._hadoop.makeQualified(self._path(path)).toString()

    def encoded(self, path: str) -> str:
        """Return the URI-encoded authority and path."""
        uri = self._path(path).toUri()
        return (uri.getRawAuthority() or "") + uri.getRawPath()

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def size(self, path: str) -> int:
        return self._hadoop.getFileStatus(self._path(path)).getLen()

    def names_in(self, folder: str) -> list[str]:
        """Return the entry names in ``folder``, or an empty list if it doesn't exist."""
        if not self.exists(folder):
            return []
        return [
            status.getPath().getName()
            for status in self._hadoop.listStatus(self._path(folder))
        ]

    def matching(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern. Use only when there are few matches."""
        statuses = self._hadoop.globStatus(self._path(pattern))
        return [status.getPath().toString() for status in statuses or []]

    def any_data_file(self, folder: str) -> str | None:
        """Return the path of one entry in ``folder`` that Spark would read, or ``None``."""
        statuses = self._hadoop.globStatus(self._path(f"{escape_glob(folder)}/[!_.]*"))
        return statuses[0].getPath().toString() if statuses else None

    def make_folder(self, path: str) -> None:
        self._hadoop.mkdirs(self._path(path))

    def move(self, source: str, target: str, *, overwrite: bool = False) -> None:
        """Move a file. Fails if ``target`` exists, unless ``overwrite`` is set."""
        source_path = self._path(source)
        target_path = self._path(target)
        if not self._hadoop.exists(target_path):
            self._hadoop.mkdirs(target_path.getParent())
            if not self._hadoop.rename(source_path, target_path):
                raise OSError(f"could not move {source} to {target}")
        elif overwrite:
            fs_package = self._gateway.jvm.org.apache.hadoop.fs
            options = self._gateway.new_array(fs_package.Options.Rename, 1)
            options[0] = fs_package.Options.Rename.OVERWRITE
            context = fs_package.FileContext.getFileContext(
                self._hadoop.getUri(), self._settings
            )
            context.rename(
                *map(self._hadoop.makeQualified, (source_path, target_path)), options
            )
        else:
            raise FileExistsError(target)

    def read_text(self, path: str) -> str:
        """Read a small text file, such as a mapping or a progress marker."""
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str, *, overwrite: bool = False) -> None:
        """Write a small text file. Fails if ``path`` exists, unless ``overwrite`` is set."""
        stream = self._hadoop.create(self._path(path), overwrite)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
