"""Export the serving table for BI tools as a star schema: one fact table and three dimensions.

Surrogate keys are hashes of the natural keys, so facts are written without a join or shuffle and
site keys are stable across exports. Dimensions are checked for hash collisions.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    date_from_unix_date,
    day,
    explode,
    isnull,
    lit,
    month,
    sequence,
    unix_date,
    weekday,
    xxhash64,
    year,
)

from gustline import schema
from gustline.functions.clock import utc_date
from gustline.operators.joins import lookup_join
from gustline.sources import storage
from gustline.sources.counting import has_rows, write_parquet
from gustline.sources.tables import read_table
from gustline.sources.versions import VersionStore
from gustline.sources.workspace import new_temp_path, staged

SITE_COLUMNS = ("airport_code", "lat", "lon", "timezone")
CONDITION_COLUMNS = ("weather_main", "weather_description")
DIMENSION_KEYS = {
    "sites": "site_key",
    "conditions": "condition_key",
    "calendar": "date_key",
}
NO_DATE_KEY = 0

_KEY_SEEDS = 16


@dataclass(frozen=True)
class ExportReport:
    """An export's output folder and the row counts of its four tables."""

    folder: str
    facts: int
    sites: int
    conditions: int
    calendar: int


def _hash_key(columns: Sequence[str], seed: int) -> Column:
    """Hash ``columns`` into a surrogate key, including null flags because xxhash64 skips nulls."""
    return xxhash64(lit(seed), *columns, *map(isnull, columns))


def _date_key(date_col: Column) -> Column:
    return coalesce(
        year(date_col) * 10_000 + month(date_col) * 100 + day(date_col),
        lit(NO_DATE_KEY),
    )


def _write_dimension(df: DataFrame, key_name: str, folder: str) -> tuple[Column, int]:
    """Write the distinct rows of ``df``; return a collision-free key expression and row count."""
    with staged(df.distinct(), "dimension") as dimension_df:
        for seed in range(_KEY_SEEDS):
            key = _hash_key(df.columns, seed).alias(key_name)
            if not has_rows(dimension_df.groupBy(key).count().filter("count > 1")):
                return key, write_parquet(dimension_df.select(key, "*"), folder)
    raise RuntimeError(
        f"none of {_KEY_SEEDS} seeds gives every member its own {key_name}"
    )


def _build_date_dimension(facts: DataFrame) -> DataFrame:
    """Return one row per UTC date in the facts' date range, plus a row for null timestamps."""
    epoch_day = unix_date(utc_date("obs_time_utc"))
    day_range = sequence(F.min(epoch_day), F.max(epoch_day))
    days_with_null = array_append(coalesce(day_range, array()), lit(None).cast("int"))
    days_df = facts.agg(days_with_null.alias("days")).select(
        explode("days").alias("day_number")
    )
    date_col = date_from_unix_date("day_number")
    return days_df.select(
        _date_key(date_col).alias("date_key"),
        date_col.alias("obs_date"),
        year(date_col).alias("year"),
        month(date_col).alias("month"),
        day(date_col).alias("day"),
        (weekday(date_col) + 1).alias("iso_weekday"),
    )


def export_model(served: DataFrame, exports: VersionStore) -> ExportReport:
    """Write ``facts``, ``sites``, ``conditions`` and ``calendar`` as the next version.

    Each row of ``served`` becomes one fact, including duplicates. Strings are compared exactly,
    and null and NaN are treated as ordinary values. The four tables replace the previous export
    atomically. ``served`` is read three times and must not change during the export.
    """
    spark = exports.spark
    served = schema.cast_to_serving_schema(served)
    folder = exports.unused_folder()
    site_key, site_count = _write_dimension(
        served.select(*SITE_COLUMNS), "site_key", storage.join(folder, "sites")
    )
    condition_key, condition_count = _write_dimension(
        served.select(*CONDITION_COLUMNS),
        "condition_key",
        storage.join(folder, "conditions"),
    )
    date_key = _date_key(utc_date("obs_time_utc")).alias("date_key")
    keyed_df = served.select(site_key, condition_key, date_key, "*")
    fact_folder = storage.join(folder, "facts")
    fact_count = write_parquet(
        keyed_df.drop(*SITE_COLUMNS, *CONDITION_COLUMNS), fact_folder
    )
    calendar_df = _build_date_dimension(spark.read.parquet(fact_folder))
    date_count = write_parquet(calendar_df, storage.join(folder, "calendar"))
    storage.mark_complete(spark, folder)
    return ExportReport(folder, fact_count, site_count, condition_count, date_count)


def read_model(exports: VersionStore) -> DataFrame:
    """Join the latest export's facts to its dimensions; return the keys and all serving columns."""
    folder = exports.latest()
    if folder is None:
        raise FileNotFoundError(f"no complete export in {exports.root}")
    df = exports.spark.read.parquet(storage.join(folder, "facts"))
    for name, key in DIMENSION_KEYS.items():
        df = lookup_join(
            df, exports.spark.read.parquet(storage.join(folder, name)), [key]
        )
    return df.select(*DIMENSION_KEYS.values(), *schema.SERVING_COLUMNS)


def export_dashboard_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the serving table as a star schema and return the denormalized export."""
    exports = VersionStore(spark, new_temp_path(spark, "model"))
    export_model(read_table(spark, data_dir, "served_hours"), exports)
    return read_model(exports)
