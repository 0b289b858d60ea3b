"""A catalog of the source tables, independent of the storage backend."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nanvl

from bidlens.scaling.joins import join_skewed
from bidlens.sources.parquet import read_parquet
from bidlens.sources.schemas import BID, SCHEMAS, require_columns
from bidlens.sources.scratch import materialize

# A DataFrame with a bid number column, an iterable of bid numbers, or a single bid number.
BidList = DataFrame | Iterable[str] | str

# Lists up to this length are pushed down to the scan as an IN filter; longer ones use a semi join.
MAX_PUSHED_BIDS = 1000


class BidTables:
    """A catalog of source tables by name. Tables are loaded lazily, so a job opens only those it needs."""

    bids: DataFrame
    shippers: DataFrame
    service_groups: DataFrame
    shipper_services: DataFrame
    target_prices: DataFrame
    zone_weights: DataFrame
    ceiling_services: DataFrame
    incentive_cells: DataFrame
    accessorials: DataFrame
    model_responses: DataFrame
    service_products: DataFrame
    incentive_caps: DataFrame

    def __init__(self, spark: SparkSession, open_table: Callable[[str], DataFrame]):
        self.spark = spark
        self._open_table = open_table
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._open_table(name)
        return self._opened[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return self[name]

    def using(self, **overrides: DataFrame) -> "BidTables":
        """Return a copy with the given tables overridden, such as a lookup table read from CSV."""
        return BidTables(
            self.spark,
            lambda name: overrides[name] if name in overrides else self[name],
        )

    def for_bids(self, bids: BidList | None, column: str = BID) -> "BidTables":
        """Return the tables filtered to the given bids, or unfiltered if None. Lookup tables are never filtered."""
        if bids is None:
            return self
        filter_fn = _build_bid_filter(self.spark, bids, column)
        return BidTables(
            self.spark,
            lambda name: (
                filter_fn(self[name]) if column in self[name].columns else self[name]
            ),
        )

    def without_nan(self) -> "BidTables":
        """Return a copy with NaN replaced by null, for sources that encode missing numbers as NaN."""

        def nan_to_null(df: DataFrame) -> DataFrame:
            double_cols = [name for name, dtype in df.dtypes if dtype == "double"]
            return df.withColumns(
                {name: nanvl(name, lit(None)) for name in double_cols}
            )

        return BidTables(self.spark, lambda name: nan_to_null(self[name]))


def _normalize_bid_numbers(bids: Iterable[str] | str) -> list[str]:
    return [bids] if isinstance(bids, str) else sorted(set(bids))


def _create_bid_df(spark: SparkSession, bids: BidList) -> DataFrame:
    if isinstance(bids, DataFrame):
        require_columns(bids.columns, [BID], "the bid list")
        return bids.select(BID).dropna()
    return spark.createDataFrame(
        pa.table({BID: pa.array(_normalize_bid_numbers(bids), pa.string())})
    )


def bid_table(spark: SparkSession, bids: BidList) -> DataFrame:
    """Convert a bid list to a DataFrame of distinct bid numbers."""
    return _create_bid_df(spark, bids).distinct()


def iter_bid_numbers(spark: SparkSession, bids: BidList) -> Iterator[str]:
    """Iterate over the distinct bid numbers in sorted order. A DataFrame is fetched one partition at a time."""
    if isinstance(bids, DataFrame):
        return (
            row[BID] for row in bid_table(spark, bids).orderBy(BID).toLocalIterator()
        )
    return iter(_normalize_bid_numbers(bids))


def materialize_bid_list(spark: SparkSession, bids: BidList) -> BidList:
    """Evaluate a bid list once, so every table is filtered by the same bids even if the source changes."""
    if isinstance(bids, DataFrame):
        return materialize(bid_table(spark, bids), "bid-list")
    return _normalize_bid_numbers(bids)


def _build_bid_filter(
    spark: SparkSession, bids: BidList, column: str
) -> Callable[[DataFrame], DataFrame]:
    if not isinstance(bids, DataFrame):
        bids = _normalize_bid_numbers(bids)
        if len(bids) <= MAX_PUSHED_BIDS:
            predicate = col(column).isin(bids)
            return lambda df: df.where(predicate)
    bids_df = _create_bid_df(spark, bids).toDF(column)
    return lambda df: join_skewed(df, bids_df, [column], "left_semi")


def resolve_table_path(data_dir: str, table: str) -> str:
    """Return the path of a source table in ``data_dir``. It may be a single file or a directory."""
    return f"{data_dir}/{table}.parquet"


def read_parquet_tables(spark: SparkSession, data_dir: str) -> BidTables:
    """Return a catalog of the Parquet source tables in ``data_dir``."""
    return BidTables(
        spark,
        lambda name: read_parquet(
            spark, resolve_table_path(data_dir, name), SCHEMAS[name]
        ),
    )
