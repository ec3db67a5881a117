"""Profile the fields and JSON types in the raw documents, regardless of the declared schema."""

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode_outer,
    inline_outer,
    is_variant_null,
    isnotnull,
    isnull,
    lit,
    schema_of_variant,
    struct,
    when,
)

from gustline.operators.documents import with_variant_documents
from gustline.sources.landing import read_selected_files
from gustline.sources.workspace import ScratchSpace, materialize

log = logging.getLogger(__name__)

# Nesting levels traversed per pass. Deeper nodes are written to scratch space for the next pass.
LEVELS_PER_PASS = 6

_FIELD_OCCURRENCES_TYPE = "array<struct<field_path string, json_type string>>"
_FILE_COLUMNS = ["path", "modified_at", "unread"]


def _json_type(value: Column) -> Column:
    """Return the JSON type. Casts to empty types detect containers without scanning them."""
    type_name = schema_of_variant(value)
    return (
        when(value.try_cast("struct<>").isNotNull(), "object")
        .when(value.try_cast("array<struct<>>").isNotNull(), "array")
        .when(is_variant_null(value), "null")
        .when(type_name == "STRING", "string")
        .when(type_name == "BOOLEAN", "boolean")
        .when(value.isNotNull(), "number")
    )


def _explode_children(nodes: DataFrame) -> DataFrame:
    """Explode each container ``node`` into its children. Other rows are kept with a null node.

    Only the first child inherits its parent's ``sightings``, so each value is counted once.
    """
    children = nodes.sparkSession.tvf.variant_explode_outer(col("node").outer())
    array_path = concat("field_path", lit("[]"))
    object_path = concat_ws(".", "field_path", "key")
    exploded = nodes.lateralJoin(children).withColumns(
        {
            "field_path": when(isnull("key"), array_path).otherwise(object_path),
            "json_type": _json_type(col("value")),
        }
    )
    child_occurrence = array(struct("field_path", "json_type"))
    occurrences = (
        when(isnull("pos"), col("sightings"))
        .when(col("pos") == 0, concat("sightings", child_occurrence))
        .otherwise(child_occurrence)
    )
    node = col("value").alias("node")
    return exploded.select(
        *_FILE_COLUMNS, "field_path", "json_type", node, occurrences.alias("sightings")
    )


def _count_fields_per_file(leaves: DataFrame) -> DataFrame:
    """Count each file's values by field path and type. A null type marks a file with no values."""
    return (
        leaves.select(*_FILE_COLUMNS, "unfinished", inline_outer("sightings"))
        .groupBy(*_FILE_COLUMNS, "field_path", "json_type")
        .agg(count("*").alias("value_count"), bool_or("unfinished").alias("unfinished"))
    )


def profile_fields(files: DataFrame) -> DataFrame:
    """Return value and file counts and first and last arrival times per field path and JSON type.

    Paths look like ``hourly[].weather[].main``. Traversal continues until all containers are
    expanded. Logs a warning with the number of files skipped for having no parseable documents.
    """
    nodes = with_variant_documents(files).select(
        "path",
        "modified_at",
        isnull("documents").alias("unread"),
        lit(None).cast("string").alias("field_path"),
        explode_outer("documents").alias("node"),
    )
    counts_by_pass = []
    with ScratchSpace(files.sparkSession) as scratch:
        while True:
            leaves = nodes.withColumn(
                "sightings", array().cast(_FIELD_OCCURRENCES_TYPE)
            )
            for _ in range(LEVELS_PER_PASS):
                leaves = _explode_children(leaves)
            leaves = leaves.withColumn(
                "unfinished", col("json_type").isin("object", "array")
            )
            counts_by_pass.append(materialize(_count_fields_per_file(leaves), "census"))
            unparsed_count, has_more = (
                counts_by_pass[-1]
                .agg(count_if("unread"), bool_or("unfinished"))
                .first()
            )
            if unparsed_count:
                log.warning(
                    "%d files are corrupt or nested too deeply, and not counted",
                    unparsed_count,
                )
            if not has_more:
                break
            nodes = scratch.write(leaves.filter("unfinished"), "containers")
            scratch.keep_only(nodes)
    field_counts = reduce(DataFrame.unionByName, counts_by_pass).filter(
        isnotnull("json_type")
    )
    return field_counts.groupBy("field_path", "json_type").agg(
        F.sum("value_count").alias("value_count"),
        count_distinct("path").alias("file_count"),
        F.min("modified_at").alias("first_seen"),
        F.max("modified_at").alias("last_seen"),
    )


def landing_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields of the raw files in ``data_dir`` to detect upstream schema drift."""
    return profile_fields(read_selected_files(spark, data_dir))
