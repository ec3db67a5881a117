"""Curate raw files incrementally as they arrive, instead of rereading the whole folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from gustline import schema
from gustline.operators.scoring import score_documents
from gustline.sources.landing import LandingZone
from gustline.sources.tables import read_if_present
from gustline.sources.workspace import new_temp_path
from gustline.streaming.replay import replay_files
from gustline.streaming.runtime import StreamJob

MAX_FILES_PER_BATCH = 200_000

_LINEAGE_SCHEMA = (
    StructType()
    .add("path", "string")
    .add("doc_pos", "integer")
    .add("hour_pos", "integer")
)
_OUTPUT_SCHEMA = StructType(_LINEAGE_SCHEMA.fields + schema.SERVING_SCHEMA.fields)


class LandingCuration(StreamJob):
    """Appends the scored hours of each new raw file to a Parquet table, exactly once."""

    def watch(self, folder: str, airports: DataFrame) -> StreamingQuery:
        """Watch the landing zone in ``folder``, skipping corrupt files without failing."""
        files = LandingZone(self.spark, folder).read_stream(MAX_FILES_PER_BATCH)
        hours = score_documents(files, airports, "path")
        serving_rows = schema.cast_to_serving_schema(
            hours, *_LINEAGE_SCHEMA.fieldNames()
        )
        return self._start(
            serving_rows.writeStream.format("parquet").option(
                "path", self._path("hours")
            )
        )

    def read(self) -> DataFrame:
        """Return the hours curated so far, each with its source file and position in that file."""
        return read_if_present(self.spark, self._path("hours"), _OUTPUT_SCHEMA)


def stream_curate_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate the raw files in ``data_dir`` in arrival order and return the output table."""
    job = LandingCuration(spark, new_temp_path(spark, "curation"))
    replay_files(job, data_dir)
    return job.read()
