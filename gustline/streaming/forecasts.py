"""Maintain the current state of every airport hour from a stream of forecasts.

Both jobs merge using only min and max aggregates, so duplicates and arrival order do not affect
the result. A batch reads and writes only the data relevant to its own airport hours.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, max_by, struct, when
from pyspark.sql.streaming import StreamingQuery

from gustline.operators.airports import to_airport_hours
from gustline.operators.forecasts import (
    AIRPORT_HOUR_KEY,
    FORECAST_SUMMARY_COLUMNS,
    latest_struct,
    newest_rows,
)
from gustline.operators.scoring import with_scores
from gustline.sources.changes import ChangeTable
from gustline.sources.versions import VersionStore
from gustline.sources.workspace import cached, new_temp_path
from gustline.streaming.repeats import batch_timestamp_micros
from gustline.streaming.replay import replay_table
from gustline.streaming.runtime import HourStreamJob

DEFAULT_WARNING_MINUTES = 30

_HOUR_KEY_SCHEMA = "airport_code string, hour_utc timestamp"
_LINEAGE_SCHEMA = "forecast_id long, hour_pos int, fetched_at timestamp"
_FORECAST_SCHEMA = f"{_HOUR_KEY_SCHEMA}, {_LINEAGE_SCHEMA}, temp_c double, wind_speed double, clouds int, weather_main string"
_ALERT_SCHEMA = (
    "first_warned_at timestamp, peak_delay int, latest_delay int, status string"
)
_NOTICE_SCHEMA = f"{_HOUR_KEY_SCHEMA}, {_ALERT_SCHEMA}, latest_fetched_at timestamp, notice string, batch_id long"
_ALERT_COLUMNS = ("first_warned_at", "peak_delay", "latest_delay", "status")


class LatestForecasts(HourStreamJob):
    """Maintains the latest forecast per airport hour. Stale late arrivals never overwrite it."""

    def start(self, hours: DataFrame, airports: DataFrame) -> StreamingQuery:
        """Upsert each batch of ``hours``."""
        forecasts = to_airport_hours(hours, airports).select(
            *AIRPORT_HOUR_KEY, *FORECAST_SUMMARY_COLUMNS
        )
        return self._start(forecasts.writeStream.foreachBatch(self._table.upsert))

    def read(self) -> DataFrame:
        """Return the current forecasts."""
        return self._table.read()

    @property
    def _table(self) -> ChangeTable:
        return ChangeTable(
            self.spark,
            self._path("forecasts"),
            _FORECAST_SCHEMA,
            "hour_utc",
            newest_rows,
        )


@dataclass(frozen=True)
class DelayAlerts(HourStreamJob):
    """Raises one alert per airport hour with a forecast delay of at least ``warning_minutes``.

    The alert is 'active' while the latest forecast meets the threshold, and 'withdrawn' otherwise.
    Hours without alerts are also kept in state, so that a late-arriving warning can be compared
    with a newer forecast that is below the threshold.
    """

    warning_minutes: int = DEFAULT_WARNING_MINUTES

    def start(self, hours: DataFrame, airports: DataFrame) -> StreamingQuery:
        """After each batch, upsert the alerts and write notices for the new and changed ones."""
        forecasts = with_scores(to_airport_hours(hours, airports))
        writer = self._news(forecasts).writeStream.outputMode("update")
        return self._start_with_state(writer.foreachBatch(self._store))

    def read(self) -> DataFrame:
        """Return the current state of all alerts."""
        return self._alerts.read().select(*AIRPORT_HOUR_KEY, *_ALERT_COLUMNS)

    def notices(self) -> DataFrame:
        """Return subscriber notices: one 'raised' per alert and one 'changed' per update.

        A newer forecast, an earlier warning or a higher peak delay updates an alert.
        """
        return self._notices.read_all(_NOTICE_SCHEMA)

    @property
    def _alerts(self) -> ChangeTable:
        return ChangeTable(
            self.spark,
            self._path("alerts"),
            _NOTICE_SCHEMA,
            "hour_utc",
            _get_latest_notices,
        )

    @property
    def _notices(self) -> VersionStore:
        return VersionStore(self.spark, self._path("notices"))

    def _warns(self, delay_column: str) -> Column:
        return col(delay_column) >= self.warning_minutes

    def _news(self, forecasts: DataFrame) -> DataFrame:
        """Return the alerts raised or updated by the current batch.

        Each min and max in the state records the batch that first produced it, so duplicates do
        not trigger notices.
        """
        batch_ts = batch_timestamp_micros()
        is_warning = self._warns("delay_minutes")
        timestamped = forecasts.withColumns({"batch": batch_ts, "age": -batch_ts})
        state = timestamped.groupBy(*AIRPORT_HOUR_KEY).agg(
            F.min(when(is_warning, col("batch"))).alias("raised_in"),
            F.min(when(is_warning, struct("fetched_at", "batch"))).alias("first"),
            F.max(struct("delay_minutes", "age")).alias("peak"),
            latest_struct(["delay_minutes", "age"]).alias("latest"),
        )
        is_updated = batch_ts.isin(
            col("first.batch"), -col("peak.age"), -col("latest.age")
        )
        status = when(self._warns("latest.delay_minutes"), "active").otherwise(
            "withdrawn"
        )
        return state.filter(isnotnull("raised_in") & is_updated).select(
            *AIRPORT_HOUR_KEY,
            col("first.fetched_at").alias("first_warned_at"),
            col("peak.delay_minutes").alias("peak_delay"),
            col("latest.delay_minutes").alias("latest_delay"),
            status.alias("status"),
            col("latest.fetched_at").alias("latest_fetched_at"),
            when(col("raised_in") == batch_ts, "raised")
            .otherwise("changed")
            .alias("notice"),
        )

    def _store(self, alert_updates: DataFrame, batch_id: int) -> None:
        with cached(
            alert_updates.withColumn("batch_id", lit(batch_id).cast("long"))
        ) as notices:
            self._notices.write(notices, batch_id)
            self._alerts.upsert(notices, batch_id)


def _get_latest_notices(notices: DataFrame) -> DataFrame:
    latest_notice = max_by(struct("*"), "batch_id").alias("last")
    return notices.groupBy(*AIRPORT_HOUR_KEY).agg(latest_notice).select("last.*")


def stream_latest_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay forecast hours from ``data_dir`` and return the latest forecast per airport hour."""
    job = LatestForecasts(spark, new_temp_path(spark, "latest"))
    replay_table(job, data_dir, "weather_hours")
    return job.read()


def stream_delay_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay forecast hours from ``data_dir`` and return the final state of all delay alerts."""
    job = DelayAlerts(spark, new_temp_path(spark, "alerts"))
    replay_table(job, data_dir, "weather_hours")
    return job.read()
