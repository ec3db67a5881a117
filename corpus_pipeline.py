"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the output of the previous stage, and the data directory.
All stages but the last preserve the input columns. Null text is treated as empty, IDs may be
null or duplicated, and empty input produces empty output.
"""

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from gustline.llm.bpe import read_vocabulary
from gustline.llm.corpus import WORD_CHARACTER, with_optimizer_barrier, read_corpus
from gustline.llm.exact_dedup import mark_exact_duplicates
from gustline.llm.language_id import identify_language, sample_references
from gustline.llm.packing import pack_documents
from gustline.llm.simhash import drop_near_duplicates
from gustline.llm.substring_dedup import remove_repeats
from gustline.session import session_builder
from gustline.sources.workspace import ScratchSpace, materialize

# The top language must score higher than all other languages combined.
MIN_LANGUAGE_SCORE = 0.5


def _nest_extra_columns(docs: DataFrame) -> DataFrame:
    """Select the ID and text, nesting other columns in a struct so operators can't overwrite them."""
    return docs.select("doc_id", "text", struct("*").dropFields("text").alias("others"))


def _restore_columns(
    df: DataFrame, original_df: DataFrame, **overrides: Column
) -> DataFrame:
    overrides["text"] = col("text")
    return df.select(
        *(overrides.get(c, col("others")[c]).alias(c) for c in original_df.columns)
    )


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents with no letters or no confidently identified language.

    Languages are learned from the labels in ``docs``. If there are no labels, every document that
    contains a letter is kept.
    """
    references = sample_references(docs)
    if not references:
        return docs.filter(col("text").rlike(r"\p{L}"))
    scored_df = identify_language(_nest_extra_columns(docs), references)
    return _restore_columns(scored_df.filter(col("score") > MIN_LANGUAGE_SCORE), docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping one row with the highest ID per group."""
    return _restore_columns(
        mark_exact_duplicates(_nest_extra_columns(docs)).filter("kept"), docs
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the lowest ID per SimHash cluster (linked at Hamming distance <= 3)."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all repeated 200-byte substrings, then drop rows with no words left."""
    deduped_df = remove_repeats(_nest_extra_columns(docs)).select(
        "others", with_optimizer_barrier(col("kept_text")).alias("text")
    )
    filtered_df = deduped_df.filter(col("text").rlike(WORD_CHARACTER))
    return _restore_columns(filtered_df, docs, n_chars=length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning one row per document chunk."""
    return pack_documents(docs, read_vocabulary(spark))


STAGES = [
    ("language_id", keep_identified),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed sequences.

    Each stage writes Parquet to the shared directory for the next stage to read, so losing an
    executor only requires recomputing its partitions of the current stage.
    """
    docs = read_corpus(spark, sf_dir)
    *filters, (last_name, last_stage) = STAGES
    with ScratchSpace(spark) as scratch:
        for name, stage in filters:
            docs = scratch.write(stage(spark, docs, sf_dir), name)
            scratch.keep_only(docs)
        return materialize(last_stage(spark, docs, sf_dir), last_name)


def main() -> None:
    """Run the pipeline in its own Spark session and write the result as Parquet."""
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument("data", help="data folder with documents.parquet")
    parser.add_argument("out", help="new folder for the result")
    options = parser.parse_args()
    with session_builder().getOrCreate() as spark:
        run(spark, options.data).write.parquet(options.out)


if __name__ == "__main__":
    main()
