"""Corpus loading, and the text, word and document key expressions shared by all operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    make_valid_utf8,
    regexp_replace,
    split,
    struct,
    transform,
    xxhash64,
)

from gustline.session import session_with_settings
from gustline.sources import storage

# Python tasks hold a few copies of each Arrow batch, so batch size determines their memory usage.
TEXT_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20)}

DOCUMENT_KEY = ["doc_key", "text_key"]
WORD_CHARACTER = r"[^\x20\x09-\x0D]"


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` in a session configured with ``TEXT_SETTINGS``."""
    path = storage.join(data_dir, f"{name}.parquet")
    return session_with_settings(spark, TEXT_SETTINGS).read.parquet(path)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def text_bytes() -> Column:
    """Return the text's UTF-8 bytes exactly as stored."""
    return text_or_empty().cast("binary")


def valid_text() -> Column:
    """Return the text with invalid UTF-8 sequences replaced by U+FFFD."""
    return make_valid_utf8(text_or_empty())


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace, dropping empty strings."""
    return array_remove(split(regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a loop."""
    return transform(array(value), lambda x: body(x))[0]


def with_optimizer_barrier(value: Column) -> Column:
    """Wrap ``value`` in a generator so the optimizer cannot inline it into downstream filters."""
    return explode(array(value))


def document_key() -> list[Column]:
    """Return the non-null ``DOCUMENT_KEY`` columns, equal for rows with the same id and text.

    They are safe to use as a join key even when ids are null or duplicated.
    """
    return [
        coalesce(col("doc_id").cast("long"), lit(2**63 - 1)).alias("doc_key"),
        xxhash64(text_bytes(), isnull("doc_id")).alias("text_key"),
    ]


def nest_with_document_key(docs: DataFrame) -> DataFrame:
    """Add ``DOCUMENT_KEY`` and nest input columns in a ``row`` struct to avoid name collisions."""
    return docs.select(*document_key(), struct("*").alias("row"))


def unnest_row(rows: DataFrame, **extra_cols: Column) -> DataFrame:
    """Flatten the ``row`` struct and append ``extra_cols``, replacing fields of the same name."""
    fields = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in extra_cols
    ]
    return rows.select(
        *(col("row")[name].alias(name) for name in fields),
        *(column.alias(name) for name, column in extra_cols.items()),
    )
