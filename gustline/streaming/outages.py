"""Monitor the response stream for airports that go too long without a successful API call."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lead,
    lit,
    session_window,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from gustline.functions.clock import MICROS_PER_SECOND
from gustline.operators import calls
from gustline.schema import RESPONSES_SCHEMA
from gustline.sources.versions import VersionStore
from gustline.sources.workspace import cached, new_temp_path
from gustline.streaming.replay import replay_table
from gustline.streaming.runtime import StreamJob, read_parquet_stream

DEFAULT_MAX_SILENCE = timedelta(hours=12)

_OUTPUT_SCHEMA = "airport_code string, last_good_at timestamp, resumed_at timestamp, silent_seconds long"


@dataclass(frozen=True)
class FeedOutages(StreamJob):
    """Maintains a table of feed outages longer than ``max_silence``.

    Outages are the gaps between an airport's session windows of successful calls. The state
    therefore holds one row per airport plus one per outage, however long the stream runs, and a
    late call extends or merges sessions. Sessions depend on ``max_silence``, so changing it
    requires a new ``root``.
    """

    max_silence: timedelta = DEFAULT_MAX_SILENCE

    def start(self, responses: DataFrame) -> StreamingQuery:
        """Replace the stored outages after each batch of ``responses``."""
        # Failed calls only advance the feed's latest event time, so group them under a null key.
        airport_if_successful = when(calls.is_successful(), col("airport_code"))
        session = session_window("fetched_at", f"{self._max_micros} microseconds")
        fetched_at_micros = unix_micros("fetched_at")
        sessions = (
            calls.with_outcome(responses)
            .withColumn("airport_code", airport_if_successful)
            .groupBy("airport_code", session)
            .agg(
                F.min(fetched_at_micros).alias("first_call"),
                F.max(fetched_at_micros).alias("last_call"),
            )
        )
        writer = sessions.writeStream.outputMode("complete").foreachBatch(self._store)
        return self._start_with_state(writer)

    def watch(self, folder: str, airports: DataFrame) -> StreamingQuery:
        """Start the job on the Parquet response files that arrive in ``folder``.

        ``airports`` is unused because responses already include an airport code.
        """
        return self.start(read_parquet_stream(self.spark, folder, RESPONSES_SCHEMA))

    def read(self) -> DataFrame:
        """Return all outages.

        An ongoing outage has a null ``resumed_at`` and is measured up to the feed's latest call.
        """
        return self._outages.read_latest(_OUTPUT_SCHEMA)

    @property
    def _max_micros(self) -> int:
        return self.max_silence // timedelta(microseconds=1)

    @property
    def _outages(self) -> VersionStore:
        return VersionStore(self.spark, self._path("outages"))

    def _store(self, sessions: DataFrame, batch_id: int) -> None:
        with cached(sessions):
            latest_call = lit(sessions.agg(F.max("last_call")).first()[0])
            airport_window = Window.partitionBy("airport_code").orderBy("first_call")
            outages = (
                sessions.filter("airport_code IS NOT NULL")
                .withColumn("resumed", lead("first_call").over(airport_window))
                .withColumn(
                    "silent", coalesce("resumed", latest_call) - col("last_call")
                )
                .filter(col("silent") > self._max_micros)
                .selectExpr(
                    "airport_code",
                    "timestamp_micros(last_call) AS last_good_at",
                    "timestamp_micros(resumed) AS resumed_at",
                    f"silent div {MICROS_PER_SECOND} AS silent_seconds",
                )
            )
            self._outages.write(outages, batch_id)


def stream_feed_outages(
    spark: SparkSession, data_dir: str, max_silence: timedelta = DEFAULT_MAX_SILENCE
) -> DataFrame:
    """Replay API responses from ``data_dir`` and return the final table of outages."""
    job = FeedOutages(spark, new_temp_path(spark, "outages"), max_silence=max_silence)
    replay_table(job, data_dir, "api_responses")
    return job.read()
