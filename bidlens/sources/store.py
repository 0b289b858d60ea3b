"""Parquet tables with atomic overwrites, incremental patches and snapshot reads.

Plain Parquet has no transactions: an interrupted overwrite destroys the table. Here every write goes
to a new directory and becomes visible through one small commit file, written last::

    <store>/data/00000001-<id>/<table>/part-*.parquet
    <store>/commits/00000001.json

Patches are merge-on-read: only the changed rows are written, and reads filter out the superseded rows.
Files are never deleted. A store supports only one writer at a time.
"""

import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import substring_index, xxhash64
from pyspark.sql.types import StructType

from bidlens.scaling.joins import join_skewed, estimate_size_bytes
from bidlens.session import run_concurrently, temporary_settings
from bidlens.sources.files import Files
from bidlens.sources.parquet import write_parquet
from bidlens.sources.scratch import new_scratch_path

REPLACED_KEYS = "replaced_keys"

# Patches up to this size are compacted automatically as they accumulate. Larger ones require ``compact``.
SMALL_LAYER_BYTES = 32 * 1024 * 1024

# A sorted table up to this size has too few files to benefit from range partitioning.
CLUSTER_FROM_BYTES = 128 * 1024 * 1024

# Parquet decompresses to many times its size on disk. A split of this size can be sorted in a task's memory.
SORTED_SPLIT_BYTES = 16 * 1024 * 1024
_SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"

# Spark has no size estimate for a database table. It is already read in key ranges, and sampling would read it twice.
_UNKNOWN_BYTES = 2**56


@dataclass(frozen=True)
class Layer:
    """One write of ``size`` bytes. ``replaces`` names the table in it whose keys supersede rows in earlier layers."""

    folder: str
    replaces: str | None = None
    size: int = 0


@dataclass(frozen=True)
class Commit:
    """A snapshot of a store. Jobs use ``label`` as an idempotency key to skip completed work after a restart."""

    number: int
    label: str | None
    schemas: dict[str, dict]
    layers: list[Layer]
    key: list[str] = field(default_factory=list)

    def schema(self, table: str) -> StructType:
        """Return the schema of a table in this commit."""
        return StructType.fromJson(self.schemas[table])


class TableStore:
    """A directory of one or more named tables that are committed together.

    Files are sorted by ``sort_by``, so filters on those columns skip most Parquet pages. With ``cluster``,
    large tables are range-partitioned on write to enable file skipping too; otherwise this is deferred to
    ``compact``. Once the last ``max_layers`` patches are all small, they are compacted into one layer, so a
    patch never triggers a full table rewrite.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        sort_by: Sequence[str] = (),
        cluster: bool = True,
        max_layers: int = 32,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self._sort_by = sort_by
        self._cluster = cluster
        self._max_layers = max_layers
        self._files = Files(spark, path)
        self._newest_seen = 0

    def head(self) -> Commit | None:
        """Return the latest commit, or None if nothing has been committed."""
        if not self._newest_seen and self._files.exists(f"{self.path}/commits"):
            commit_files = self._files.names(f"{self.path}/commits")
            self._newest_seen = max(
                (int(name.removesuffix(".json")) for name in commit_files), default=0
            )
        while self._files.exists(self._commit_path(self._newest_seen + 1)):
            self._newest_seen += 1
        if not self._newest_seen:
            return None
        metadata = json.loads(
            self._files.read_text(self._commit_path(self._newest_seen))
        )
        return Commit(
            **{**metadata, "layers": [Layer(**layer) for layer in metadata["layers"]]}
        )

    def is_empty(self) -> bool:
        """Return True if no table has been committed yet."""
        head = self.head()
        return head is None or not head.layers

    def has_label(self, label: str) -> bool:
        """Return True if the latest commit has this label."""
        head = self.head()
        return head is not None and head.label == label

    def read(self, table: str) -> DataFrame:
        """Read a table as of the latest commit. Later writes do not affect the returned DataFrame."""
        commit = self._require_head()
        return self._current_rows(commit, commit.layers, table)

    def folders(self, table: str) -> list[str]:
        """Return a table's data directories. After ``replace`` or ``compact`` they can be read as plain Parquet."""
        return [
            f"{self.path}/{layer.folder}/{table}"
            for layer in self._require_head().layers
        ]

    def unused_folders(self) -> list[str]:
        """Return the directories of superseded and aborted writes, safe to delete once no job reads an old commit."""
        head = self._require_head()
        active_dirs = {layer.folder for layer in head.layers}
        # Exclude in-progress writes, whose number is higher than the latest commit's.
        candidates = [
            name
            for name in self._files.names(f"{self.path}/data")
            if int(name.split("-")[0]) <= head.number
        ]
        return [
            f"{self.path}/data/{name}"
            for name in candidates
            if f"data/{name}" not in active_dirs
        ]

    def replace(
        self, tables: Mapping[str, DataFrame], label: str | None = None
    ) -> Commit:
        """Overwrite the entire store with the given tables."""
        return self._replace(tables, label, self._cluster)

    def save(self, table: str, df: DataFrame, label: str | None = None) -> DataFrame:
        """Overwrite the entire store with a single table and read it back."""
        self.replace({table: df}, label)
        return self.read(table)

    def merge(
        self, tables: Mapping[str, DataFrame], keys: DataFrame, label: str | None = None
    ) -> None:
        """Replace all rows matching ``keys`` with the given rows. Keys with no new rows are deleted."""
        self._require_head()
        self._patch(
            tables, key=keys.columns, replaces=REPLACED_KEYS, keys=keys, label=label
        )

    def put(
        self,
        tables: Mapping[str, DataFrame],
        keys: DataFrame | None,
        label: str | None = None,
    ) -> None:
        """``merge`` on the given keys, falling back to ``replace`` if ``keys`` is None or the store is empty."""
        if keys is None or self.is_empty():
            self.replace(tables, label)
        else:
            self.merge(tables, keys, label)

    def upsert(self, table: str, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Upsert rows by ``key`` into a single-table store and return the written rows."""
        commit = self._patch({table: df}, key=key, replaces=table)
        return self._scan(commit.schema(table), [f"{commit.layers[-1].folder}/{table}"])

    def append_once(self, table: str, df: DataFrame, label: str) -> None:
        """Append rows to a single-table store, unless the latest commit already has this label."""
        if not self.has_label(label):
            self._patch({table: df}, label=label)

    def mark(self, label: str) -> None:
        """Write a label-only commit to record work whose output is stored elsewhere."""
        head = self.head() or Commit(0, None, {}, [])
        self._publish(replace(head, number=head.number + 1, label=label))

    def compact(self) -> None:
        """Rewrite the tables with all patches applied, range-partitioning large sorted tables."""
        head = self._require_head()
        self._replace(
            {name: self.read(name) for name in head.schemas}, head.label, cluster=True
        )

    def _replace(
        self, tables: Mapping[str, DataFrame], label: str | None, cluster: bool
    ) -> Commit:
        head = self.head()
        number = head.number + 1 if head else 1
        schemas = {name: df.schema.jsonValue() for name, df in tables.items()}
        return self._publish(
            Commit(
                number, label, schemas, [Layer(self._write(number, tables, cluster))]
            )
        )

    def _patch(
        self,
        tables: Mapping[str, DataFrame],
        key: Sequence[str] = (),
        replaces: str | None = None,
        keys: DataFrame | None = None,
        label: str | None = None,
    ) -> Commit:
        head = self.head()
        if head is None:
            return self.replace(tables, label)
        if set(tables) != set(head.schemas):
            raise ValueError(
                f"a patch of {self.path} must cover exactly the tables {sorted(head.schemas)}"
            )
        if key and head.key and list(key) != head.key:
            raise ValueError(
                f"{self.path} is patched by {head.key}; compact it before using another key"
            )
        updates = {
            name: _align_to_stored_schema(df, head.schema(name), name)
            for name, df in tables.items()
        }
        if keys is not None:
            updates[REPLACED_KEYS] = keys
        commit = self._add_layer(
            replace(head, label=label or head.label, key=list(key) or head.key),
            updates,
            replaces,
        )
        self._fold_small_patches(commit)
        return commit

    def _add_layer(
        self, base: Commit, tables: Mapping[str, DataFrame], replaces: str | None
    ) -> Commit:
        layer_dir = self._write(base.number + 1, tables, self._cluster)
        layer = Layer(layer_dir, replaces, self._files.size(f"{self.path}/{layer_dir}"))
        return self._publish(
            replace(base, number=base.number + 1, layers=[*base.layers, layer])
        )

    def _fold_small_patches(self, commit: Commit) -> None:
        small_layers = list(
            takewhile(
                lambda layer: layer.size <= SMALL_LAYER_BYTES,
                reversed(commit.layers[1:]),
            )
        )
        if len(small_layers) >= self._max_layers:
            tables = {
                name: self._current_rows(commit, small_layers, name).hint("rebalance")
                for name in commit.schemas
            }
            if any(layer.replaces for layer in small_layers):
                tables[REPLACED_KEYS] = self._replaced_keys(
                    commit, small_layers
                ).select(commit.key)
            base = replace(commit, layers=commit.layers[: -len(small_layers)])
            self._add_layer(
                base, tables, REPLACED_KEYS if REPLACED_KEYS in tables else None
            )

    def _write(
        self, number: int, tables: Mapping[str, DataFrame], cluster: bool
    ) -> str:
        layer_dir = f"data/{number:08d}-{uuid.uuid4().hex}"

        def write_table(name: str, df: DataFrame) -> None:
            if self._sort_by:
                df = (
                    _range_partition_and_sort(df, self._sort_by) if cluster else df
                ).sortWithinPartitions(*self._sort_by)
            write_parquet(df, f"{self.path}/{layer_dir}/{name}")

        limit_split_size = (
            self._sort_by and self.spark.conf.get(_SPLIT_SETTING, None) is None
        )
        with temporary_settings(
            self.spark,
            {_SPLIT_SETTING: str(SORTED_SPLIT_BYTES)} if limit_split_size else {},
        ):
            run_concurrently(
                self.spark,
                [partial(write_table, name, df) for name, df in tables.items()],
            )
        return layer_dir

    def _scan(self, schema: StructType, directories: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *[f"{self.path}/{directory}" for directory in directories]
        )

    def _replaced_keys(self, commit: Commit, layers: Sequence[Layer]) -> DataFrame:
        """Return each key replaced by the given layers, with the number of the latest commit that replaced it."""
        schema = commit.schema(next(iter(commit.schemas)))
        key_dirs = [
            f"{layer.folder}/{layer.replaces}" for layer in layers if layer.replaces
        ]
        keys_df = self._scan(
            StructType([schema[name] for name in commit.key]), key_dirs
        )
        return keys_df.groupBy(commit.key).agg(
            F.max(_commit_number()).alias("_replaced_in")
        )

    def _current_rows(
        self, commit: Commit, layers: Sequence[Layer], table: str
    ) -> DataFrame:
        """Read a table from the given layers, excluding rows superseded by a later layer among them."""
        df = self._scan(
            commit.schema(table), [f"{layer.folder}/{table}" for layer in layers]
        )
        if not any(layer.replaces for layer in layers):
            return df
        joined_df = join_skewed(
            df.withColumn("_layer", _commit_number()),
            self._replaced_keys(commit, layers),
            commit.key,
        )
        return joined_df.where("_layer >= nvl(_replaced_in, 0)").drop(
            "_layer", "_replaced_in"
        )

    def _publish(self, commit: Commit) -> Commit:
        self._files.publish_text(
            self._commit_path(commit.number), json.dumps(asdict(commit))
        )
        return commit

    def _commit_path(self, number: int) -> str:
        return f"{self.path}/commits/{number:08d}.json"

    def _require_head(self) -> Commit:
        head = self.head()
        if head is None:
            raise FileNotFoundError(f"no table has been committed at {self.path}")
        return head


def _range_partition_and_sort(df: DataFrame, sort_by: Sequence[str]) -> DataFrame:
    """Range-partition a large table so each file covers a narrow key range. A row hash splits hot keys across files."""
    if CLUSTER_FROM_BYTES < estimate_size_bytes(df) < _UNKNOWN_BYTES:
        return df.repartitionByRange(*sort_by, xxhash64(*df.columns))
    return df


def _commit_number() -> Column:
    """Extract the number of the commit that wrote a row from its file path."""
    return substring_index(
        substring_index("_metadata.file_path", "/", -3), "-", 1
    ).cast("int")


def _align_to_stored_schema(
    df: DataFrame, stored_schema: StructType, table: str
) -> DataFrame:
    """Reorder a patch's columns to match the stored schema. Raise on a schema mismatch, which would break reads."""
    mismatched_fields = {(f.name, f.dataType) for f in df.schema} ^ {
        (f.name, f.dataType) for f in stored_schema
    }
    if mismatched_fields:
        names = sorted({name for name, _ in mismatched_fields})
        raise ValueError(
            f"the patch of {table} differs from the stored table in {', '.join(names)}"
        )
    return df if df.columns == stored_schema.names else df.select(*stored_schema.names)


def create_scratch_store(spark: SparkSession, purpose: str) -> TableStore:
    """Create an empty store in the shared scratch directory."""
    return TableStore(spark, new_scratch_path(spark, purpose))


class Warehouse:
    """A directory of independent tables, each in its own ``TableStore``."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path.rstrip("/")

    def replace_table(self, name: str, df: DataFrame) -> None:
        """Create the table, or replace it if it exists."""
        TableStore(self._spark, f"{self._path}/{name}").replace({name: df})

    def read_table(self, name: str) -> DataFrame:
        """Read the table as of its latest commit."""
        return TableStore(self._spark, f"{self._path}/{name}").read(name)
