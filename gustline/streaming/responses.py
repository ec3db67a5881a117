"""Convert a stream of API responses to serving rows exactly once, quarantining failed calls."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from gustline import schema
from gustline.operators import calls
from gustline.operators.scoring import score_documents
from gustline.sources.versions import VersionStore
from gustline.sources.workspace import new_temp_path
from gustline.streaming.repeats import SeenKeyStore
from gustline.streaming.replay import replay_table
from gustline.streaming.runtime import StreamJob, read_parquet_stream

_OUTPUT_SCHEMA = StructType(
    [schema.RESPONSES_SCHEMA["fetch_id"], *schema.SERVING_SCHEMA.fields]
)


class ResponseFeed(StreamJob):
    """Processes each ``fetch_id`` once, no matter how late it is redelivered."""

    def start(self, responses: DataFrame, airports: DataFrame) -> StreamingQuery:
        """Append the scored hours of successful responses and quarantine the rest."""

        def write_batch(classified: DataFrame, batch_id: int) -> None:
            self._table("quarantine").write(
                classified.filter(~calls.is_successful()), batch_id
            )
            successful = classified.filter(calls.is_successful()).withColumnRenamed(
                "body", "content"
            )
            hours = score_documents(successful, airports, "fetch_id")
            self._table("hours").write(
                schema.cast_to_serving_schema(hours, "fetch_id"), batch_id
            )
            self._table("accepted").write(
                successful.select("fetch_id", "outcome"), batch_id
            )

        key_store = SeenKeyStore(self._path("seen"), ["fetch_id"], "fetched_at")
        writer = calls.with_outcome(responses).writeStream
        return self._start(
            writer.foreachBatch(key_store.first_arrivals_to(write_batch))
        )

    def watch(self, folder: str, airports: DataFrame) -> StreamingQuery:
        """Start the job on the Parquet response files that arrive in ``folder``."""
        return self.start(
            read_parquet_stream(self.spark, folder, schema.RESPONSES_SCHEMA), airports
        )

    def hours(self) -> DataFrame:
        """Return the serving rows written so far, each with its source ``fetch_id``."""
        return self._table("hours").read_all(_OUTPUT_SCHEMA)

    def quarantine(self) -> DataFrame:
        """Return the full responses quarantined so far, each with its outcome."""
        return self._table("quarantine").read_all(calls.CALL_LOG_SCHEMA)

    def receipts(self) -> DataFrame:
        """Return one row per call with its outcome, stored hour counts and total delay."""
        accepted = self._table("accepted").read_all("fetch_id long, outcome string")
        processed = accepted.unionByName(
            self.quarantine().select("fetch_id", "outcome")
        )
        totals = (
            self.hours()
            .groupBy("fetch_id")
            .agg(
                count("*").alias("hour_count"),
                count_if("is_delayed").alias("delayed_count"),
                F.sum("delay_minutes").alias("total_delay"),
            )
        )
        return processed.join(totals, "fetch_id", "left").fillna(0)

    def _table(self, name: str) -> VersionStore:
        return VersionStore(self.spark, self._path(name))


def stream_responses_to_serving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay API responses from ``data_dir`` and return a summary of the output per call."""
    job = ResponseFeed(spark, new_temp_path(spark, "feed"))
    replay_table(job, data_dir, "api_responses")
    return job.receipts()
