"""The fetch job: call the weather service once for every airport, from the executors."""

import logging
import urllib.request
from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from http.client import HTTPException
from urllib.error import HTTPError

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gustline.schema import RESPONSES_SCHEMA
from gustline.sources.counting import write_parquet

log = logging.getLogger(__name__)

DEFAULT_CONNECTIONS = 4
TIMEOUT_SECONDS = 30

# Takes an airport row and returns (HTTP status, body), or (None, None) if there is no response.
WeatherService = Callable[[dict], tuple[int | None, str | None]]

_FETCH_RESULT_SCHEMA = StructType(
    [field for field in RESPONSES_SCHEMA if field.name != "fetch_id"]
)


def http_service(url_template: str) -> WeatherService:
    """Create a client for a URL with ``{lat}``, ``{lon}`` and ``{airport_code}`` placeholders."""

    def fetch_weather(airport: dict) -> tuple[int | None, str | None]:
        url = url_template.format(**airport)
        try:
            with urllib.request.urlopen(url, timeout=TIMEOUT_SECONDS) as response:
                return response.status, response.read().decode(errors="replace")
        except HTTPError as error:
            return error.code, error.reason
        except (OSError, HTTPException):
            return None, None

    return fetch_weather


def fetch(
    airports: DataFrame,
    service: WeatherService,
    responses_dir: str,
    max_connections: int = DEFAULT_CONNECTIONS,
) -> int:
    """Write one response per airport to a new directory for ingestion and return the count.

    At most ``max_connections`` requests run concurrently. Failed requests are recorded and do not
    block the others. A retried task repeats its requests, and only the retry's results are kept.
    """
    arrow_schema = to_arrow_schema(_FETCH_RESULT_SCHEMA)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for airport in batch.to_pylist():
                record = {
                    "airport_code": airport["airport_code"],
                    "fetched_at": datetime.now(UTC),
                }
                record["http_status"], record["body"] = service(airport)
                yield pa.RecordBatch.from_pylist([record], arrow_schema)

    responses = (
        airports.repartition(max_connections, "airport_code")
        .mapInArrow(fetch_partition, _FETCH_RESULT_SCHEMA)
        .select(xxhash64("airport_code", "fetched_at").alias("fetch_id"), "*")
    )
    response_count = write_parquet(responses, responses_dir)
    log.info("stored %d responses in %s", response_count, responses_dir)
    return response_count
