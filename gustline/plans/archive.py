"""Compact small raw files into a lossless Parquet archive that curation can read instead."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    col,
    collect_list,
    count,
    isnull,
    octet_length,
    sha2,
    struct,
)

from gustline.functions.clock import utc_date
from gustline.operators.joins import lookup_join, shuffle_join
from gustline.plans.curate import build_curated_snapshot
from gustline.schema import RAW_FILES_SCHEMA
from gustline.sources.counting import append_parquet, has_rows
from gustline.sources.landing import filter_selected_files
from gustline.sources.tables import read_if_present, read_table
from gustline.sources.workspace import ScratchSpace, new_temp_path

log = logging.getLogger(__name__)

ARCHIVE_SCHEMA = (
    "path string, modified_at timestamp, content string, size_bytes long, "
    "content_sha256 string, arrival_date date"
)


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the archived files. Size and hash are stored so listings need not scan the content."""
    return read_if_present(spark, archive_dir, ARCHIVE_SCHEMA)


def _arrival_key() -> Column:
    return struct("modified_at", "content_sha256")


def _find_changed_paths(files: DataFrame, archive: DataFrame) -> DataFrame:
    """Return new or changed paths, skipping versions (timestamp and hash) already archived."""
    history = archive.groupBy("path").agg(
        collect_list(_arrival_key()).alias("arrivals")
    )
    is_current = array_max("arrivals")["content_sha256"] == col("content_sha256")
    is_archived = is_current | array_contains("arrivals", _arrival_key())
    joined = shuffle_join(files.drop("content"), history, ["path"], "left")
    return joined.filter(~is_archived.eqNullSafe(True)).select("path")


def archive_files(files: DataFrame, archive_dir: str) -> int:
    """Append new files to the archive, partitioned by arrival date, and return their count.

    A file is new if its content differs from the latest version of its path, even if it matches
    an older version. All versions are retained, and the raw files are left in place.
    """
    records = files.select(
        "path",
        "modified_at",
        "content",
        octet_length("content").cast("long").alias("size_bytes"),
        sha2("content", 256).alias("content_sha256"),
        utc_date("modified_at").alias("arrival_date"),
    )
    archive = read_archive(files.sparkSession, archive_dir)
    with ScratchSpace(files.sparkSession) as scratch:
        if has_rows(archive):
            changed_paths = scratch.write(
                _find_changed_paths(records, archive), "paths"
            )
            records = lookup_join(records, changed_paths, ["path"], "semi")
        added_count = append_parquet(
            records, archive_dir, "arrival_date", compression="zstd"
        )
    log.info("added %d files to %s", added_count, archive_dir)
    return added_count


def mark_duplicates(archive: DataFrame) -> DataFrame:
    """List archived files; a duplicate's ``copy_of`` is the earliest path with the same content."""
    originals = (
        archive.groupBy("content_sha256")
        .agg(
            F.min(struct("modified_at", "path")).alias("first"),
            count("*").alias("files"),
        )
        .filter("files > 1")
        .selectExpr("content_sha256", "first.path AS original")
    )
    return lookup_join(archive, originals, ["content_sha256"], "left").selectExpr(
        "path",
        "arrival_date",
        "size_bytes",
        "content_sha256",
        "nullif(original, path) AS copy_of",
    )


def get_current_files(archive: DataFrame) -> DataFrame:
    """Return the latest archived version of each path in the landing zone.

    Few paths have multiple versions, so the lookup is limited to those and no content is shuffled.
    """
    multi_version_paths = (
        archive.groupBy("path")
        .agg(F.max(_arrival_key()).alias("last"), count("*").alias("forms"))
        .filter("forms > 1")
    )
    joined = lookup_join(archive, multi_version_paths, ["path"], "left")
    is_current = isnull("last") | (_arrival_key() == col("last"))
    return joined.filter(is_current).select(*RAW_FILES_SCHEMA.fieldNames())


def _build_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    archive_dir = new_temp_path(spark, "archive")
    archive_files(
        filter_selected_files(read_table(spark, data_dir, "landing_files")), archive_dir
    )
    return read_archive(spark, archive_dir)


def compact_landing_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the raw files in ``data_dir`` and list the archive with duplicates marked."""
    return mark_duplicates(_build_archive(spark, data_dir))


def curate_from_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the raw files in ``data_dir``, curate all archived hours and return the snapshot."""
    files = get_current_files(_build_archive(spark, data_dir))
    return build_curated_snapshot(
        files, read_table(spark, data_dir, "airports"), target=None
    )
