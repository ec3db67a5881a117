"""Approximate queries with known error, for tables where exact queries are too slow."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    map_from_arrays,
    percentile_approx,
    row_number,
    struct,
    xxhash64,
)

from gustline.functions.numeric import finite_or_null
from gustline.operators.served import filter_known_airports, with_hour
from gustline.schema import SERVING_COLUMNS
from gustline.sources.tables import ROW_ID, read_table, with_row_id

PERCENTILES = (50, 90, 99)

# An estimate's rank error is at most 1 / QUANTILE_ACCURACY of the group size.
QUANTILE_ACCURACY = 1000

# A sketch with 2 ** 15 registers has a standard error of about 0.6 %.
SKETCH_REGISTER_BITS = 15

ROWS_PER_STRATUM = 25

_STRATUM_COLUMNS = ["airport_code", "delay_bucket"]


def estimate_quantiles(served: DataFrame) -> DataFrame:
    """Estimate ``PERCENTILES`` of finite delay and wind, per airport and overall (null code)."""
    quantiles = [pct / 100 for pct in PERCENTILES]
    summaries = []
    for measure in ("delay_minutes", "wind_speed"):
        value = finite_or_null(col(measure).cast("double"))
        summaries.append(
            struct(
                lit(measure).alias("measure"),
                count(value).alias("value_count"),
                percentile_approx(value, quantiles, QUANTILE_ACCURACY).alias(
                    "estimates"
                ),
            )
        )
    percentile_map = map_from_arrays(lit(list(PERCENTILES)), "estimates")
    return (
        served.rollup("airport_code")
        .agg(array(*summaries).alias("summaries"))
        .select("airport_code", inline("summaries"))
        .select("*", explode(percentile_map).alias("pct", "estimate"))
        .select("airport_code", "measure", "pct", "value_count", "estimate")
    )


def estimate_coverage(runs: DataFrame) -> DataFrame:
    """Estimate distinct airport hours per condition, both per snapshot and cumulatively.

    Both counts are HyperLogLog estimates. The cumulative count merges the per-run sketches, so the
    table is scanned only once.
    """
    airport_hour_hash = xxhash64("airport_code", "hour")
    sketches_df = (
        with_hour(filter_known_airports(runs))
        .groupBy("run_ts", "weather_main")
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg(airport_hour_hash, SKETCH_REGISTER_BITS).alias("sketch"),
        )
    )
    cumulative_window = Window.partitionBy("weather_main").orderBy("run_ts")
    return sketches_df.select(
        "run_ts",
        "weather_main",
        "row_count",
        hll_sketch_estimate("sketch").alias("hours_in_run"),
        hll_sketch_estimate(hll_union_agg("sketch").over(cumulative_window)).alias(
            "hours_so_far"
        ),
    )


def stratified_sample(
    served: DataFrame, per_stratum: int = ROWS_PER_STRATUM, seed: int = 0
) -> DataFrame:
    """Uniformly sample up to ``per_stratum`` rows for each airport and delay bucket.

    Small airports and rare buckets are always represented. ``sample_weight`` is the number of
    source rows each sampled row represents. Each task keeps only its local top candidates before
    the shuffle. The input must have a ``row_id`` column, which is hashed to set the sampling order.
    """
    sample_window = Window.partitionBy(*_STRATUM_COLUMNS).orderBy(
        xxhash64(lit(seed), ROW_ID)
    )
    ranked_df = served.withColumn("place", row_number().over(sample_window))
    sampled_df = ranked_df.filter(col("place") <= per_stratum)
    stratum_size = count("*")
    weights_df = served.groupBy(*_STRATUM_COLUMNS).agg(
        (stratum_size / least(stratum_size, lit(per_stratum))).alias("sample_weight")
    )
    return sampled_df.join(weights_df, _STRATUM_COLUMNS).select(
        *SERVING_COLUMNS, "sample_weight"
    )


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of delay and wind, per airport and overall, in a single pass."""
    return estimate_quantiles(read_table(spark, data_dir, "served_hours"))


def approx_airport_hour_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct airport hours covered by the snapshots."""
    return estimate_coverage(read_table(spark, data_dir, "curated_runs"))


def stratified_dashboard_sample(
    spark: SparkSession, data_dir: str, per_stratum: int = ROWS_PER_STRATUM
) -> DataFrame:
    """Return a weighted sample of the serving table that covers small airports and rare buckets."""
    return stratified_sample(
        with_row_id(read_table(spark, data_dir, "served_hours")), per_stratum
    )
