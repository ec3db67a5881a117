"""The landing zone: a folder of raw JSON files, one per weather API response."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    lower,
    octet_length,
    regexp_replace,
    replace,
    substr,
    translate,
    try_url_decode,
    url_encode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from gustline import schema
from gustline.session import SMALL_FILE_SETTINGS, session_with_settings
from gustline.sources import storage
from gustline.sources.named_files import read_named_files, write_named_files
from gustline.sources.tables import create_empty_df, read_table, spread

RAW_PREFIX = "raw/onecall/"
SELECTED = "selected"

# By default, a file stream ignores late files that are over a week older than the latest one.
NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}

_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
_FILE_OPTIONS = {
    "recursiveFileLookup": "true",
    "pathGlobFilter": "*{.,%2E}[jJ][sS][oO][nN]",
}

# File systems with fast metadata lookups. Object stores need an HTTP request per file.
_FAST_LOOKUP_SCHEMES = ("file:", "hdfs:", "viewfs:")

# Bounds on the number of files per task when reading files by name.
_MIN_FILES_PER_TASK = 500
_MAX_FILES_PER_TASK = 10_000

# A name is stored percent-encoded if it contains '%', ':' or anything but printable ASCII, which
# Hadoop paths or the JVM's locale may not support.
_NEEDS_ENCODING = r"[%:]|[^ -~]"

# These characters are encoded where their pattern matches: Spark ignores names starting with
# '.' or '_', and '..' or '//' would resolve to a different folder.
_ESCAPES = {".": r"(?<![^/])\.", "_": r"(?<![^/])_", "/": r"(?<![^/])/|/\z"}


def _encode_path(path: Column) -> Column:
    encoded = replace(translate(url_encode(path), "+", " "), lit("%2F"), lit("/"))
    name = when(path.rlike(_NEEDS_ENCODING), encoded).otherwise(path)
    for character, pattern in _ESCAPES.items():
        name = regexp_replace(name, pattern, f"%{ord(character):02X}")
    return name


def _decode_path(encoded: Column) -> Column:
    return coalesce(try_url_decode(replace(encoded, lit("+"), lit("%2B"))), encoded)


def _is_json_name(path: Column) -> Column:
    return lower(path).endswith(".json")


def file_status(path: Column, content: Column) -> Column:
    """Return 'selected' if curation reads the file, otherwise the first reason it is skipped."""
    return (
        when(~path.startswith(RAW_PREFIX), "outside_prefix")
        .when(~_is_json_name(path), "not_json")
        .when(octet_length(content) == 0, "empty")
        .otherwise(SELECTED)
    )


def _filter_raw_json_paths(files: DataFrame) -> DataFrame:
    path = col("path")
    return files.filter(path.startswith(RAW_PREFIX) & _is_json_name(path))


def _repartition_listing(listing: DataFrame) -> DataFrame:
    """Repartition by file count: a path is ~1% of its file's size, so Spark would under-partition."""
    num_files = listing.count()
    cores = listing.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        min(cores, num_files // _MIN_FILES_PER_TASK),
        num_files // _MAX_FILES_PER_TASK + 1,
    )
    return listing.repartition(num_partitions, "path")


def filter_selected_files(files: DataFrame) -> DataFrame:
    """Filter raw files to those selected for curation."""
    return _filter_raw_json_paths(files).filter("content != ''")


def read_selected_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the selected rows of a data folder's ``landing_files``, ready for parsing."""
    return filter_selected_files(spread(read_table(spark, data_dir, "landing_files")))


@dataclass(frozen=True)
class LandingZone:
    """Raw files under ``root``, as rows of ``path`` (relative), ``modified_at`` and ``content``."""

    spark: SparkSession
    root: str

    def write(self, files: DataFrame) -> int:
        """Write each row as a file, overwriting any at the same path. Return the file count."""
        named_files = files.select(_encode_path(col("path")).alias("name"), "content")
        return write_named_files(named_files, self.root)

    def read(self) -> DataFrame:
        """Recursively read the non-empty JSON files under the raw prefix."""
        if not storage.exists(self.spark, self._raw_folder):
            return create_empty_df(self.spark, schema.RAW_FILES_SCHEMA)
        return self._load(session_with_settings(self.spark, SMALL_FILE_SETTINGS).read)

    def open(self, listing: DataFrame) -> DataFrame:
        """Add ``content`` to the rows whose ``path`` is a file that ``read`` would return.

        No folders are listed and no other files are accessed, so this scales from a few new files
        to a storage inventory of billions. Rows for missing or unselected files are dropped.
        """
        repartitioned = _repartition_listing(_filter_raw_json_paths(listing))
        files = read_named_files(
            repartitioned.withColumn("name", _encode_path(col("path"))), self.root
        )
        return filter_selected_files(
            files.select(*listing.columns, col("content").cast("string"))
        )

    def read_stream(self, max_files_per_batch: int) -> DataFrame:
        """Stream the same files as ``read``, emitting each once as it arrives."""
        storage.make_folder(self.spark, self._raw_folder)
        session = session_with_settings(
            self.spark, SMALL_FILE_SETTINGS | self._lookups(max_files_per_batch)
        )
        reader = session.readStream.options(**NO_FILE_AGE_LIMIT_OPTIONS)
        return self._load(reader.option("maxFilesPerTrigger", max_files_per_batch))

    def _lookups(self, num_files: int) -> dict[str, str]:
        """Return metadata lookup settings for a micro-batch of ``num_files`` already listed files.

        Parallel discovery sends all results back to the driver, so it only helps if lookups are
        slow. In that case, run one task per core instead of Spark's default of one per file.
        """
        prefix = "spark.sql.sources.parallelPartitionDiscovery"
        if storage.qualify_path(self.spark, self.root).startswith(_FAST_LOOKUP_SCHEMES):
            return {f"{prefix}.threshold": str(num_files)}
        return {
            f"{prefix}.parallelism": str(self.spark.sparkContext.defaultParallelism)
        }

    @property
    def _raw_folder(self) -> str:
        return storage.join(self.root, RAW_PREFIX)

    def _load(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        scan = reader.load(
            self._raw_folder, "binaryFile", _FILE_SCHEMA, **_FILE_OPTIONS
        )
        root = storage.join(storage.qualify_path(self.spark, self.root), "")
        return scan.filter(col("length") > 0).select(
            _decode_path(substr("path", lit(len(root) + 1))).alias("path"),
            col("modificationTime").alias("modified_at"),
            col("content").cast("string").alias("content"),
        )
