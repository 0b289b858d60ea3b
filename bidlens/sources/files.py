"""File utilities built on the Hadoop FileSystem API, so they work with any path Spark can read."""

import re
import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class Files:
    """A wrapper around the Hadoop FileSystem for a path, using the session's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = self._class("org.apache.hadoop.fs.Path")
        self._system = self._path(path).getFileSystem(self._settings)

    def _class(self, name: str):
        return getattr(self._jvm, name)

    def uri(self, path: str) -> str:
        """Return the fully qualified URI of a path, which resolves the same way on every node."""
        return self._system.makeQualified(self._path(path)).toUri().toASCIIString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        """Return whether the path is a regular file."""
        return self._system.isFile(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, excluding those that Spark treats as hidden."""
        names = (
            entry.getPath().getName()
            for entry in self._system.listStatus(self._path(directory))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_text(self, path: str) -> str:
        """Read the entire contents of a small UTF-8 file."""
        with closing(self._system.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def publish_text(self, path: str, text: str) -> None:
        """Atomically create a small UTF-8 file using ``publish``."""
        self.publish(path, text.encode())

    def publish(self, path: str, content: bytes) -> None:
        """Atomically create a small file by renaming a temporary one. Raise ``FileExistsError`` if it exists."""
        target_path = self._path(path)
        temp_path = self._path(target_path.getParent(), f"_draft-{uuid.uuid4().hex}")
        with closing(self._system.create(temp_path, False)) as stream:
            stream.write(content)
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{path} was written by another job")

    def parquet_columns(self, file_uri: str) -> list[str]:
        """Return the column names in a Parquet file's footer, plus the partition columns in its path."""
        file_path = self._path(self._class("java.net.URI")(file_uri))
        input_file_class = self._class("org.apache.parquet.hadoop.util.HadoopInputFile")
        reader_class = self._class("org.apache.parquet.hadoop.ParquetFileReader")
        with closing(
            reader_class.open(input_file_class.fromPath(file_path, self._settings))
        ) as reader:
            schema = reader.getFileMetaData().getSchema()
            data_columns = [
                schema.getFieldName(index) for index in range(schema.getFieldCount())
            ]
        return data_columns + re.findall(r"/([^/=]+)=", file_uri)
