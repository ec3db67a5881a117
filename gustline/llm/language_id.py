"""Language identification by cross-parsing (Ziv and Merhav, 1993).

Each text is greedily split into the longest phrases found in a language's reference text. Encoding
a phrase costs log2(reference length) bits, so the phrase count times that cost, per byte of text,
estimates the cross entropy. The language with the lowest cross entropy is predicted. References
are built from a bounded sample; each input text is parsed in full by the task that reads it.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    collect_list,
    concat,
    crc32,
    floor,
    greatest,
    isnotnull,
    left,
    length,
    lit,
    lower,
    min_by,
    pmod,
    regexp_replace,
    sort_array,
    struct,
    substr,
    when,
    xxhash64,
)

from gustline.llm.arrays import lengths_to_offsets, row_ranges
from gustline.llm.corpus import (
    let,
    with_optimizer_barrier,
    read_corpus,
    unnest_row,
    valid_text,
)
from gustline.llm.cross_parsing import BLOCK_BYTES, compile_parser, count_phrases
from gustline.llm.workers import cache_per_worker

UNDETERMINED = "und"

_SLICE_BYTES = 4 << 20
# Adjacent phrases are not independent, so bit differences are scaled down when computing the score.
_EVIDENCE_PER_BIT = 0.2
_PREDICTION_SCHEMA = "lang_pred string, score double, cross_entropy double"


@dataclass(frozen=True)
class SampleBounds:
    """Limits on the labelled text sampled for the references, independent of corpus size.

    Each automaton uses at most 8 * (reference size in bytes) * (distinct byte values) bytes.
    """

    excerpts_per_language: int = 128
    excerpt_characters: int = 512
    total_bytes: int = 256 << 10
    languages: int = 256


def _normalize_text(text: Column) -> Column:
    """Lowercase the text and keep only runs of letters, with one space before and after each."""
    padded = concat(lit(" "), text, lit(" "))
    return lower(regexp_replace(padded, r"[^\p{L}\p{M}]+", " "))


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def sample_references(
    labelled_docs: DataFrame, bounds: SampleBounds = SampleBounds()
) -> dict[str, bytes]:
    """Build a reference text for each ``lang`` using excerpts from the middle of its documents.

    Excerpts are hashed into slots, and each slot keeps the one with the smallest hash, so the
    sample is independent of row order and duplicates count once. Rows with a null ``lang`` or no
    letters are ignored. Raises ``ValueError`` if there are more languages than ``bounds`` allows.
    """

    def extract_excerpt(text: Column) -> Column:
        size = bounds.excerpt_characters
        start = greatest(floor((length(text) - size) / 2), lit(0)) + 1
        middle = substr(text, start, lit(size))
        return when(_has_letter(middle), middle).otherwise(
            left(_normalize_text(text), lit(size))
        )

    valid_docs = labelled_docs.filter(isnotnull("lang") & _has_letter(col("text")))
    excerpts = valid_docs.select(
        col("lang").cast("string"), let(valid_text(), extract_excerpt).alias("text")
    )
    slot = pmod(xxhash64("text"), bounds.excerpts_per_language).alias("slot")
    sampled = excerpts.groupBy("lang", slot).agg(
        min_by("text", xxhash64("text")).alias("text")
    )
    sorted_excerpts = sort_array(collect_list(struct("slot", "text")))["text"]
    references_df = sampled.groupBy("lang").agg(
        _normalize_text(array_join(sorted_excerpts, " ")).alias("reference")
    )
    references = references_df.limit(bounds.languages + 1).collect()
    if len(references) > bounds.languages:
        raise ValueError(f"the labels name more than {bounds.languages} languages")
    bytes_per_language = bounds.total_bytes // max(len(references), 1)
    return {
        lang: reference.encode()[:bytes_per_language]
        for lang, reference in sorted(references)
    }


def _predict_language(
    spark: SparkSession, references: dict[str, bytes], normalized_text: Column
) -> Column:
    """Return a ``_PREDICTION_SCHEMA`` struct for a column produced by ``_normalize_text``."""
    languages = sorted(references)
    get_parsers = cache_per_worker(
        spark, lambda: [compile_parser(references[lang]) for lang in languages]
    )
    bits_per_phrase = np.log2([len(references[lang]) + 1 for lang in languages])

    @arrow_udf(_PREDICTION_SCHEMA)
    def predict_language(column: pa.Array) -> pa.Array:
        texts = column.to_pylist()
        lengths = np.array([len(text) for text in texts])
        slices = row_ranges(lengths_to_offsets(lengths + BLOCK_BYTES), _SLICE_BYTES)
        phrase_counts = np.concatenate(
            [count_phrases(texts[row_slice], get_parsers()) for row_slice in slices]
        )
        bits = phrase_counts * bits_per_phrase
        min_bits = bits.min(axis=1)
        odds = np.exp2(_EVIDENCE_PER_BIT * (min_bits[:, None] - bits))
        fields = {
            "lang_pred": pa.array(languages).take(bits.argmin(axis=1)),
            "score": 1 / odds.sum(axis=1),
            "cross_entropy": min_bits / lengths,
        }
        return pa.record_batch(fields).to_struct_array()

    return predict_language(normalized_text.cast("binary"))


def identify_language(docs: DataFrame, references: dict[str, bytes]) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``cross_entropy`` to each row, based only on its text.

    The score is the normalized confidence in the predicted language, from 0 to 1, and the entropy
    is in bits per byte. Ties are broken alphabetically. Null texts and texts with no letters get
    ``und`` with score 0, as do all texts if ``references`` is empty. Long texts are not truncated.
    Duplicate rows are preserved, empty input gives empty output, and existing columns with these
    three names are overwritten.
    """
    prediction = struct(lit(UNDETERMINED), lit(0.0), lit(None)).cast(
        f"struct<{_PREDICTION_SCHEMA}>"
    )
    if references:
        model_prediction = _predict_language(
            docs.sparkSession, references, _normalize_text(valid_text())
        )
        prediction = when(_has_letter(col("text")), model_prediction).otherwise(
            prediction
        )
    rows = docs.select(
        struct("*").alias("row"), with_optimizer_barrier(prediction).alias("guess")
    )
    fields = rows.schema["guess"].dataType.names
    return unnest_row(rows, **{name: col("guess")[name] for name in fields})


def held_out() -> Column:
    """Return whether a row is in the holdout split (a third of ids). Null ids are not held out."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, training on the labels outside the holdout split."""
    docs = read_corpus(spark, data_dir)
    predictions = identify_language(docs, sample_references(docs.filter(~held_out())))
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "cross_entropy"
    )
