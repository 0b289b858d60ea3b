"""Distribute this package to the executors so that they do not need it installed."""

import io
import zipfile
from functools import cache
from importlib import resources

from pyspark import SparkContext
from pyspark.sql import SparkSession

from bidlens.sources.files import Files
from bidlens.sources.scratch import new_scratch_path


def _zip_library() -> bytes:
    package_name = __package__.partition(".")[0]
    buffer = io.BytesIO()
    queue = [(package_name, resources.files(package_name))]
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, entry in queue:
            if entry.is_dir():
                queue.extend(
                    (f"{name}/{child.name}", child) for child in entry.iterdir()
                )
            elif name.endswith(".py"):
                archive.writestr(name, entry.read_bytes())
    return buffer.getvalue()


@cache
def _add_library_to_context(context: SparkContext) -> None:
    spark = SparkSession.active()
    path = f"{new_scratch_path(spark, 'code')}.zip"
    files = Files(spark, path)
    files.publish(path, _zip_library())
    context.addPyFile(files.uri(path))


def ship_code() -> None:
    """Make the library importable in the active session's Python workers via a zip in the checkpoint directory."""
    _add_library_to_context(SparkSession.active().sparkContext)
