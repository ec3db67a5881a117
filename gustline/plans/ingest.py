"""The ingest job: land each successful weather service response as a raw JSON file."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, format_string, struct, when

from gustline.functions.clock import utc_stamp
from gustline.operators import calls
from gustline.operators.documents import entry_count, is_document_array, parse_documents
from gustline.operators.joins import lookup_join
from gustline.sources.landing import RAW_PREFIX, LandingZone
from gustline.sources.tables import read_table
from gustline.sources.versions import VersionStore
from gustline.sources.workspace import new_temp_path

log = logging.getLogger(__name__)

_REJECTION_REASONS = (calls.NO_ANSWER, calls.HTTP_ERROR, calls.BAD_BODY)


@dataclass(frozen=True)
class IngestReport:
    """Metrics for an ingest run. ``rejected`` maps each rejection reason to its response count."""

    responses: int
    rejected: dict[str, int]
    files_landed: int


def landing_path() -> Column:
    """Build a response's file path from its airport code and UTC fetch time, to the second."""
    return format_string(
        f"{RAW_PREFIX}%s_%s.json", "airport_code", utc_stamp("fetched_at")
    )


def _latest_successful_fetch_id() -> Column:
    """Return an aggregate expression for the ``fetch_id`` of the latest successful call."""
    sort_key = when(calls.is_successful(), struct("fetched_at", "fetch_id"))
    return F.max(sort_key)["fetch_id"]


def list_landed_files(call_logs: VersionStore) -> DataFrame:
    """List the latest ingest's files with ``fetch_id`` and count of superseded successful calls."""
    successful_calls = call_logs.read_latest(calls.CALL_LOG_SCHEMA).filter(
        calls.is_successful()
    )
    return successful_calls.groupBy(landing_path().alias("path"), "airport_code").agg(
        _latest_successful_fetch_id().alias("fetch_id"),
        (count("*") - 1).alias("overwritten"),
    )


def _select_latest_bodies(responses: DataFrame, call_log: DataFrame) -> DataFrame:
    """Return the latest valid ``content`` per ``path``, shuffling bodies only on path conflicts."""
    paths_to_resolve = (
        call_log.filter(calls.has_ok_status())
        .groupBy(landing_path().alias("path"))
        .agg(
            _latest_successful_fetch_id().alias("winner"),
            F.sum("deliveries").alias("claims"),
        )
        .filter("claims > 1 OR winner IS NULL")
    )
    bodies = responses.filter(calls.has_ok_status()).withColumn("path", landing_path())
    joined = lookup_join(
        bodies, paths_to_resolve, ["path"], "left", bounded_by=call_log
    )
    deduplicated = joined.filter("fetch_id = winner").select("path", "body").distinct()
    non_conflicting = joined.filter("claims IS NULL").select("path", "body")
    return non_conflicting.union(deduplicated).withColumnRenamed("body", "content")


def ingest(
    responses: DataFrame, zone: LandingZone, call_logs: VersionStore
) -> IngestReport:
    """Write each call's outcome to a new call log version and land the successful responses.

    Each body is validated once, when building the log. If several responses map to the same path,
    the latest successful one is kept, so landing is idempotent.
    """
    call_outcomes = calls.call_log(calls.with_outcome(responses))
    call_log = call_outcomes.groupBy(*call_outcomes.columns).agg(
        count("*").alias("deliveries")
    )
    observation = Observation()
    rejection_counts = [
        count_if(col("outcome") == reason).alias(reason)
        for reason in _REJECTION_REASONS
    ]
    call_logs.write(
        call_log.observe(observation, count("*").alias("responses"), *rejection_counts)
    )
    files_landed = zone.write(
        _select_latest_bodies(responses, call_logs.read_latest(call_log.schema))
    )

    counts = observation.get
    report = IngestReport(counts.pop("responses"), counts, files_landed)
    log.info("ingested into %s: %s", zone.root, report)
    return report


def land_raw_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the responses from ``data_dir`` in a new zone, then read back and summarize each file.

    Returns each file's ``fetch_id``, the number of successful calls it superseded, and the number
    of hours in its top-level forecast.
    """
    zone = LandingZone(spark, new_temp_path(spark, "landing"))
    call_logs = VersionStore(spark, new_temp_path(spark, "calls"))
    ingest(read_table(spark, data_dir, "api_responses"), zone, call_logs)

    landed_files = list_landed_files(call_logs)
    hour_count = (
        when(is_document_array(), 0).otherwise(entry_count()).alias("hour_count")
    )
    return parse_documents(zone.open(landed_files)).select(
        *landed_files.columns, hour_count
    )
