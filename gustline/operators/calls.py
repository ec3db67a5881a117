"""Classify the outcome of each weather API call."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when
from pyspark.sql.types import StringType, StructField, StructType

from gustline.functions.strict_json import is_json
from gustline.schema import RESPONSES_SCHEMA
from gustline.sources.tables import read_table, spread

NO_ANSWER = "no_answer"
HTTP_ERROR = "http_error"
BAD_BODY = "bad_body"
SERVED = "served"

CALL_LOG_SCHEMA = StructType(
    [*RESPONSES_SCHEMA.fields, StructField("outcome", StringType())]
)

_MIN_ERROR_STATUS = 400


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``api_responses`` from ``data_dir``, partitioned for JSON validation."""
    return spread(read_table(spark, data_dir, "api_responses"))


def with_outcome(responses_df: DataFrame) -> DataFrame:
    """Add ``outcome``: the first failed check, or 'served' for a valid response."""
    status = col("http_status")
    outcome = (
        when(status.isNull(), NO_ANSWER)
        .when(status >= _MIN_ERROR_STATUS, HTTP_ERROR)
        .when(expr(is_json("body")), SERVED)
        .otherwise(BAD_BODY)
    )
    return responses_df.withColumn("outcome", outcome)


def has_ok_status() -> Column:
    """Return whether a call has a non-error HTTP status, so its outcome depends on its body."""
    return col("http_status") < _MIN_ERROR_STATUS


def is_successful() -> Column:
    """Return whether a row's ``outcome`` indicates a valid response."""
    return col("outcome") == SERVED


def call_log(calls_df: DataFrame) -> DataFrame:
    """Convert classified calls to log rows. Only failed calls keep their body, for debugging."""
    failed_body = when(~is_successful(), col("body"))
    return calls_df.withColumn("body", failed_body).select(
        *CALL_LOG_SCHEMA.fieldNames()
    )
