"""Dashboard metrics that are updated incrementally as forecast hours arrive."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, window
from pyspark.sql.streaming import StreamingQuery

from gustline.functions.numeric import finite_or_null, share_of_group_total
from gustline.operators.airports import to_airport_hours, with_airport
from gustline.operators.scoring import row_severity, with_scores
from gustline.sources.changes import ChangeTable
from gustline.sources.versions import VersionStore
from gustline.sources.workspace import new_temp_path
from gustline.streaming.repeats import deduplicate_stream
from gustline.streaming.replay import replay_table
from gustline.streaming.runtime import HourStreamJob

WINDOW_LENGTH = "6 hours"
WINDOW_STEP = "3 hours"

_DISTRIBUTION_SCHEMA = (
    "airport_code string, delay_bucket string, row_count long, total_delay long, "
    "share double, last_fetched_at timestamp"
)
_WINDOWS_SCHEMA = (
    "airport_code string, window_start timestamp, row_count long, total_severity long, "
    "max_severity int, max_wind double"
)
_ROW_KEY = ("forecast_id", "hour_pos")


class DelayDistribution(HourStreamJob):
    """Aggregates hours by airport and delay bucket. All rows are counted, as in batch curation."""

    def start(self, hours: DataFrame, airports: DataFrame) -> StreamingQuery:
        """Replace the stored summary, at most four rows per airport, after each batch."""
        totals = (
            with_scores(with_airport(hours, airports))
            .groupBy("airport_code", "delay_bucket")
            .agg(
                count("*").alias("row_count"),
                F.sum("delay_minutes").alias("total_delay"),
                F.max("fetched_at").alias("last_fetched_at"),
            )
        )
        writer = totals.writeStream.outputMode("complete").foreachBatch(self._store)
        return self._start_with_state(writer)

    def read(self) -> DataFrame:
        """Return the current summary."""
        return self._summary.read_latest(_DISTRIBUTION_SCHEMA)

    @property
    def _summary(self) -> VersionStore:
        return VersionStore(self.spark, self._path("summary"))

    def _store(self, totals: DataFrame, batch_id: int) -> None:
        distribution = totals.withColumn(
            "share", share_of_group_total("row_count", "airport_code")
        )
        self._summary.write(distribution, batch_id)


@dataclass(frozen=True)
class SlidingSeverity(HourStreamJob):
    """Aggregates severity per airport over six-hour windows that slide every three hours.

    Rows are deduplicated, and late rows update their windows. By default there is no watermark,
    so the on-disk state grows by one key per row. With ``max_lateness``, such as "30 days", hours
    further than that behind the latest event time are evicted from state and dropped on arrival.
    """

    max_lateness: str | None = None

    def start(self, hours: DataFrame, airports: DataFrame) -> StreamingQuery:
        """Merge the new rows of each batch into the stored window aggregates."""
        readings = to_airport_hours(hours, airports).select(
            *_ROW_KEY,
            "obs_time_utc",
            "airport_code",
            row_severity().alias("severity"),
            finite_or_null(col("wind_speed")).alias("wind"),
        )
        if self.max_lateness is not None:
            readings = readings.withWatermark("obs_time_utc", self.max_lateness)
        writer = deduplicate_stream(readings, [*_ROW_KEY, "obs_time_utc"]).writeStream
        return self._start_with_state(
            writer.outputMode("update").foreachBatch(self._store)
        )

    def read(self) -> DataFrame:
        """Return the current aggregates for all windows, including open ones."""
        return self._windows.read().selectExpr(
            "airport_code",
            "window_start",
            "row_count",
            "total_severity / row_count AS mean_severity",
            "max_severity",
            "max_wind",
        )

    @property
    def _windows(self) -> ChangeTable:
        return ChangeTable(
            self.spark,
            self._path("windows"),
            _WINDOWS_SCHEMA,
            "window_start",
            _merge_window_aggregates,
        )

    def _store(self, readings: DataFrame, batch_id: int) -> None:
        partial_aggregates = readings.select(
            "airport_code",
            window("obs_time_utc", WINDOW_LENGTH, WINDOW_STEP)["start"].alias(
                "window_start"
            ),
            lit(1).alias("row_count"),
            col("severity").alias("total_severity"),
            col("severity").alias("max_severity"),
            col("wind").alias("max_wind"),
        )
        self._windows.upsert(partial_aggregates, batch_id)


def _merge_window_aggregates(partial_aggregates: DataFrame) -> DataFrame:
    return partial_aggregates.groupBy("airport_code", "window_start").agg(
        *(F.sum(name).alias(name) for name in ("row_count", "total_severity")),
        *(F.max(name).alias(name) for name in ("max_severity", "max_wind")),
    )


def stream_delay_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay forecast hours from ``data_dir`` and return the delay distribution by airport."""
    job = DelayDistribution(spark, new_temp_path(spark, "distribution"))
    replay_table(job, data_dir, "weather_hours")
    return job.read()


def stream_sliding_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay forecast hours from ``data_dir`` and return the final severity per window."""
    job = SlidingSeverity(spark, new_temp_path(spark, "severity"))
    replay_table(job, data_dir, "weather_hours")
    return job.read()
