"""Parse JSON weather documents into one typed row per forecast hour."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, get, lit, posexplode, posexplode_outer
from pyspark.sql.types import ArrayType, StructType

from gustline.functions import strict_json
from gustline.functions.clock import from_epoch_seconds
from gustline.schema import FORECAST_DOCUMENT_SCHEMA, REAL
from gustline.sources.landing import read_selected_files

# A file contains a single document or an array of documents; normalize both to a JSON array.
_IS_JSON_ARRAY = strict_json.is_json_list("content")
_AS_JSON_ARRAY = f"IF({_IS_JSON_ARRAY}, content, concat('[', content, ']'))"
_AS_VARIANT = f"try_parse_json({_AS_JSON_ARRAY})"


def _allow_duplicate_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON keys, keeping the last value. Variants need a session config for this."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_documents(
    files: DataFrame, schema: StructType = FORECAST_DOCUMENT_SCHEMA
) -> DataFrame:
    """Parse ``content`` with an explicit schema, adding ``documents`` and ``regular``.

    ``documents`` is the array of documents, or null if the file is corrupt: invalid JSON, or
    neither an object nor an array of objects. A value of the wrong JSON type becomes null without
    affecting other fields. ``regular`` indicates whether the content matched the schema as is.

    Files that match the schema are parsed once, directly into typed values. Only the others fall
    back to slower variant parsing, which can null out individual values.
    """
    _allow_duplicate_keys(files.sparkSession)
    array_type = ArrayType(schema)
    typed_docs = "get(_typed.values, 0)"
    matches_schema = f"{strict_json.is_single_valid_value('_typed')} AND ({_IS_JSON_ARRAY} OR size({typed_docs}) = 1)"
    values = f"""CASE WHEN {matches_schema} THEN {typed_docs}
                      WHEN {strict_json.is_json("content")}
                      THEN coalesce({strict_json.conform_to_type(_AS_VARIANT, array_type)}, {typed_docs}) END"""
    return (
        files.selectExpr(
            "*", f"{strict_json.parse_values(_AS_JSON_ARRAY, array_type)} AS _typed"
        )
        .selectExpr("*", f"{matches_schema} AS regular", f"{values} AS _values")
        .selectExpr(
            "*", "IF(forall(_values, v -> v IS NOT NULL), _values, NULL) AS documents"
        )
        .drop("_typed", "_values")
    )


def with_variant_documents(files: DataFrame) -> DataFrame:
    """Add ``documents`` as an array of schemaless variants, or null for a corrupt file."""
    _allow_duplicate_keys(files.sparkSession)
    is_json = strict_json.is_json("content")
    values = f"IF({is_json}, try_cast({_AS_VARIANT} AS array<variant>), NULL)"
    are_objects = "forall(_values, v -> try_cast(v AS struct<>) IS NOT NULL)"
    parsed = files.selectExpr("*", f"explode(array({values})) AS _values")
    return parsed.selectExpr(
        "*", f"IF({are_objects}, _values, NULL) AS documents"
    ).drop("_values")


def is_document_array() -> Column:
    """Check whether a file contains an array of documents rather than a single document."""
    return expr(_IS_JSON_ARRAY)


def has_type_mismatch() -> Column:
    """Check a parsed file for non-numeric values in numeric fields. False for ``regular`` files."""
    has_mistyped_number = strict_json.has_mistyped_number(
        _AS_VARIANT, ArrayType(FORECAST_DOCUMENT_SCHEMA)
    )
    return expr(f"NOT regular AND {has_mistyped_number}")


def entry_count() -> Column:
    """Return the number of hourly entries in a parsed file, or 0 if it is corrupt."""
    return expr(
        "coalesce(aggregate(documents, 0, (n, d) -> n + coalesce(array_size(d.hourly), 0)), 0)"
    )


def explode_documents(parsed: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode to one row per document, with ``doc_pos`` and the document's fields.

    A file without documents yields one row with null document fields. An inner explode would make
    Spark add a filter on ``documents`` that parses each file again.
    """
    exploded = posexplode_outer("documents").alias("doc_pos", "document")
    return parsed.select(*keep_cols, exploded).select(
        *keep_cols, "doc_pos", "document.*"
    )


def explode_hourly_entries(parsed: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode to one row per hourly ``entry``, with ``doc_pos``, ``hour_pos`` and location."""
    exploded = posexplode("hourly").alias("hour_pos", "entry")
    return explode_documents(parsed, *keep_cols).select(
        *keep_cols, "doc_pos", "lat", "lon", "timezone", exploded
    )


def flatten(parsed: DataFrame, *keep_cols: str) -> DataFrame:
    """Flatten each hourly entry into a row of readings labelled as real. Does not deduplicate."""
    condition = get("entry.weather", 0)
    return explode_hourly_entries(parsed, *keep_cols).select(
        *keep_cols,
        "doc_pos",
        "hour_pos",
        "lat",
        "lon",
        "timezone",
        col("entry.temp").alias("temp_c"),
        col("entry.feels_like").alias("feels_like_c"),
        col("entry.humidity").try_cast("int").alias("humidity"),
        "entry.wind_speed",
        col("entry.clouds").try_cast("int").alias("clouds"),
        condition["main"].alias("weather_main"),
        condition["description"].alias("weather_description"),
        from_epoch_seconds(col("entry.dt")).alias("obs_time_utc"),
        lit(REAL).alias("data_source"),
    )


def flatten_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw documents into one typed row per forecast hour, with its source file path."""
    return flatten(parse_documents(read_selected_files(spark, data_dir)), "path")
