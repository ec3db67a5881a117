"""The input tables of a data folder, each stored as ``NAME.parquet`` (a file or a folder)."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gustline import schema
from gustline.sources import storage

TABLE_SCHEMAS = {
    "airports": schema.AIRPORTS_SCHEMA,
    "api_responses": schema.RESPONSES_SCHEMA,
    "landing_files": schema.RAW_FILES_SCHEMA,
    "weather_hours": schema.FORECAST_HOURS_SCHEMA,
    "curated_runs": schema.SNAPSHOTS_SCHEMA,
    "served_hours": schema.SERVING_SCHEMA,
}

ROW_ID = "row_id"

# Code, latitude and longitude of the airports used when no airports table is provided.
DEFAULT_AIRPORTS = (
    ("DUB", 53.4213, -6.2701),
    ("ORK", 51.8413, -8.4911),
    ("SNN", 52.6900, -8.9248),
    ("NOC", 53.9103, -8.8185),
)


def read_parquet(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read ``path`` with the declared schema of the table ``name``."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` from a data folder."""
    return read_parquet(spark, storage.join(data_dir, f"{name}.parquet"), name)


def read_folders(
    spark: SparkSession, folders: Sequence[str], table_schema: StructType | str
) -> DataFrame:
    """Read Parquet folders, or return an empty DataFrame if none are given."""
    return (
        spark.read.schema(table_schema).parquet(*folders)
        if folders
        else create_empty_df(spark, table_schema)
    )


def read_if_present(
    spark: SparkSession, folder: str, table_schema: StructType | str
) -> DataFrame:
    """Read a Parquet folder, or return an empty DataFrame if it does not exist yet."""
    return read_folders(
        spark, [folder] if storage.exists(spark, folder) else [], table_schema
    )


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple], table_schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame that has size statistics and needs no Python workers to read."""
    table_schema = (
        StructType.fromDDL(table_schema)
        if isinstance(table_schema, str)
        else table_schema
    )
    records = [dict(zip(table_schema.fieldNames(), row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(table_schema)), table_schema
    )


def create_empty_df(spark: SparkSession, table_schema: StructType | str) -> DataFrame:
    """Create a DataFrame the optimizer knows is empty, so it can prune joins and unions with it."""
    return spark.createDataFrame([], table_schema).limit(0)


def default_airports(spark: SparkSession) -> DataFrame:
    """Return ``DEFAULT_AIRPORTS`` as a DataFrame."""
    return create_local_df(spark, DEFAULT_AIRPORTS, schema.AIRPORTS_SCHEMA)


def with_row_id(scan: DataFrame) -> DataFrame:
    """Add ``row_id`` to a Parquet scan: a hash of the file path and row index.

    The ID distinguishes duplicate rows, needs no shuffle and is stable across task retries.
    """
    return scan.withColumn(
        ROW_ID, xxhash64("_metadata.file_path", "_metadata.row_index")
    )


def spread(scan: DataFrame) -> DataFrame:
    """Repartition a Parquet scan that would leave most cores idle; return larger scans unchanged.

    JSON compresses so well that even a small split can be expensive to parse. Rows are partitioned
    by their position in the file, so duplicate rows do not cause skew.
    """
    cores = scan.sparkSession.sparkContext.defaultParallelism
    if 2 * scan.rdd.getNumPartitions() > cores:
        return scan
    return with_row_id(scan).repartition(cores, ROW_ID).drop(ROW_ID)
