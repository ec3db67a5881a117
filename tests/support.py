"""Test data builders and assertion helpers."""

import json
import math
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, raise_error, when
from pyspark.sql.pandas.types import to_arrow_schema

from gustline.sources.tables import TABLE_SCHEMAS

START = datetime(2025, 10, 25, tzinfo=UTC)
HOME = {"airport_code": "HOME", "lat": 53.4213, "lon": -6.2701}


def hours_after_start(hours: float) -> datetime:
    """Return ``START`` plus the given number of hours."""
    return START + timedelta(hours=hours)


def readings(**overrides) -> dict:
    """Build one hour of readings, defaulting to calm weather at the ``HOME`` airport."""
    return {
        "lat": HOME["lat"],
        "lon": HOME["lon"],
        "timezone": "Europe/Dublin",
        "temp_c": 10.0,
        "feels_like_c": 9.0,
        "humidity": 50,
        "wind_speed": 4.0,
        "clouds": 50,
        "weather_main": "Clear",
        "weather_description": "clear sky",
        "obs_time_utc": START,
    } | overrides


def forecast_hour(forecast_id: int, hour_pos: int = 0, **overrides) -> dict:
    """Build a ``weather_hours`` row."""
    return (
        readings(forecast_id=forecast_id, hour_pos=hour_pos, fetched_at=START)
        | overrides
    )


def served_hour(**overrides) -> dict:
    """Build a serving table row."""
    scores = {
        "data_source": "real_api",
        "airport_code": HOME["airport_code"],
        "severity_score": 5,
        "delay_minutes": 2,
        "is_delayed": False,
        "delay_bucket": "On-time",
        "delay_source": "simulated",
    }
    return readings() | scores | overrides


def document(hours: Iterable[int] = range(3), **overrides) -> str:
    """Build a JSON weather document for ``HOME`` with one rainy entry per offset in ``hours``."""
    hourly = [
        {
            "dt": int(hours_after_start(hour).timestamp()),
            "temp": 10,
            "feels_like": 9.5,
            "humidity": 80.0,
            "wind_speed": 8.5,
            "clouds": 75,
            "weather": [{"main": "Rain", "description": "showers"}],
        }
        for hour in hours
    ]
    return json.dumps(
        {"lat": HOME["lat"], "lon": HOME["lon"], "hourly": hourly} | overrides
    )


def raw_file(name: str, content: str, modified_at: datetime = START) -> dict:
    """Build a ``landing_files`` row with a path under the raw prefix."""
    return {
        "path": f"raw/onecall/{name}",
        "modified_at": modified_at,
        "content": content,
    }


def response(fetch_id: int, **overrides) -> dict:
    """Build a successful ``api_responses`` row, fetched ``fetch_id`` hours after ``START``."""
    return {
        "fetch_id": fetch_id,
        "airport_code": HOME["airport_code"],
        "fetched_at": hours_after_start(fetch_id),
        "http_status": 200,
        "body": document(),
    } | overrides


def arrow_table(table_name: str, rows: Sequence[dict]) -> pa.Table:
    """Create an Arrow table from ``rows`` using the schema of the given input table."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[table_name]))


def create_input_df(
    spark: SparkSession, table_name: str, rows: Sequence[dict]
) -> DataFrame:
    """Create a DataFrame from ``rows`` using the schema of the given input table."""
    return spark.createDataFrame(
        arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def write_data_folder(folder: Path, **tables: Sequence[dict]) -> str:
    """Write every input table to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def inject_write_failure(df: DataFrame, condition: str) -> DataFrame:
    """Return a serving DataFrame that fails the write job on any row matching ``condition``."""
    failure = when(expr(condition), raise_error("planned failure"))
    return df.withColumn("delay_source", coalesce(failure, "delay_source"))


def records(df: DataFrame) -> list[dict]:
    """Collect the rows as dicts, with timestamps as timezone-aware datetimes."""
    return df.toArrow().to_pylist()


def read_files_recursively(folder: Path) -> dict[str, bytes]:
    """Return the contents of every file under ``folder``, keyed by relative path."""
    return {
        str(p.relative_to(folder)): p.read_bytes()
        for p in folder.rglob("*")
        if p.is_file()
    }


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan that ``explain`` would print."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def work_done(spark: SparkSession, folder: Path) -> Iterator[Counter]:
    """Collect task input and shuffle metrics for the block, using an event log in ``folder``."""
    sc = spark._jsc.sc()
    jvm = spark._jvm
    log_name = uuid4().hex
    metrics = Counter()
    conf = sc.getConf()
    for option in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{option}", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        log_name, jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield metrics
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    for line in (folder / log_name).read_bytes().splitlines():
        if task := json.loads(line).get("Task Metrics"):
            metrics["rows_read"] += task["Input Metrics"]["Records Read"]
            metrics["rows_shuffled"] += task["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            metrics["bytes_shuffled"] += task["Shuffle Write Metrics"][
                "Shuffle Bytes Written"
            ]


def run_sql(statement: str, data_dir: str) -> list[dict]:
    """Run a DuckDB statement against the tables in ``data_dir`` and return the rows."""
    with duckdb.connect(config={"memory_limit": "4GB"}) as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table().to_pylist()


def _sort_key(row: dict, float_cols: set[str]) -> tuple:
    """Build a sort key with non-float columns first, so float rounding does not reorder rows."""

    def to_str(value: object) -> str:
        if isinstance(value, datetime):
            return str(value.timestamp())
        return f"{value + 0.0:.12g}" if isinstance(value, float) else repr(value)

    return tuple(
        to_str(row[col])
        for col in sorted(row, key=lambda col: (col in float_cols, col))
    )


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual: DataFrame | list[dict], expected: list[dict]) -> None:
    """Assert that rows match in any order, including duplicates, within float tolerance."""
    actual_rows = records(actual) if isinstance(actual, DataFrame) else actual
    assert len(actual_rows) == len(expected)
    float_cols = {
        col
        for row in actual_rows + expected
        for col in row
        if isinstance(row[col], float)
    }
    sorted_rows = (
        sorted(rows, key=lambda row: _sort_key(row, float_cols))
        for rows in (actual_rows, expected)
    )
    for got, want in zip(*sorted_rows, strict=True):
        assert got.keys() == want.keys()
        assert all(
            _values_match(got[col], want[col]) for col in want
        ), f"{got} != {want}"
