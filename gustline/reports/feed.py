"""Reports on weather API call health and airports with stale or missing forecasts."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from gustline.functions.clock import utc_date
from gustline.functions.numeric import true_rate
from gustline.operators import calls
from gustline.sources.tables import read_table

MAX_FORECAST_AGE = timedelta(hours=6)
# Fixed as-of time for a data directory's stored calls, so freshness results are reproducible.
STORED_FEED_END = datetime(2025, 11, 5, tzinfo=UTC)


def _last_success_time() -> Column:
    return F.max(when(calls.is_successful(), col("fetched_at"))).alias("last_good_at")


def summarise_call_health(responses: DataFrame) -> DataFrame:
    """Count deduplicated calls by outcome for each airport and UTC day."""
    outcome = col("outcome")
    return (
        calls.with_outcome(responses)
        .select("fetch_id", "airport_code", "fetched_at", "outcome")
        .distinct()
        .groupBy("airport_code", utc_date("fetched_at").alias("fetch_date"))
        .agg(
            count("*").alias("call_count"),
            count_if(outcome == calls.NO_ANSWER).alias("no_answer"),
            count_if(outcome == calls.HTTP_ERROR).alias("http_errors"),
            count_if(outcome == calls.BAD_BODY).alias("bad_bodies"),
            count_if(calls.is_successful()).alias("good_calls"),
            true_rate(calls.is_successful()).alias("good_rate"),
            _last_success_time(),
        )
    )


def find_due_airports(
    airports: DataFrame,
    responses: DataFrame,
    max_age: timedelta = MAX_FORECAST_AGE,
    as_of: datetime | None = None,
) -> DataFrame:
    """Return airports with no successful call within ``max_age`` before ``as_of`` (default: now).

    Adds ``last_call_at`` and ``last_good_at``, each null if there was no such call. The result
    can be passed directly to the fetch job.
    """
    as_of = as_of or datetime.now(UTC)
    latest_calls_df = (
        calls.with_outcome(responses.filter(col("fetched_at") <= as_of))
        .groupBy("airport_code")
        .agg(F.max("fetched_at").alias("last_call_at"), _last_success_time())
    )
    is_fresh = col("last_good_at") >= as_of - max_age
    return airports.join(latest_calls_df, "airport_code", "left").filter(
        ~is_fresh.eqNullSafe(True)
    )


def fetch_health_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successful calls and failures by type for each airport and day."""
    return summarise_call_health(calls.read_responses(spark, data_dir))


def airports_due_for_fetch(
    spark: SparkSession,
    data_dir: str,
    max_age: timedelta = MAX_FORECAST_AGE,
    as_of: datetime | None = STORED_FEED_END,
) -> DataFrame:
    """List the airports whose forecast is stale or missing, so only those are refetched."""
    airports_df = read_table(spark, data_dir, "airports")
    return find_due_airports(
        airports_df, calls.read_responses(spark, data_dir), max_age, as_of
    )
