"""Byte-pair encoding (BPE) and decoding of columns. Both are narrow transformations."""

import hashlib
import os
from functools import partial
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, coalesce, col, sha2, size

from gustline.llm.arrays import byte_offsets, list_offsets, list_values, row_ranges
from gustline.llm.bpe_codec import Decoder, Encoder, Vocabulary, parse_vocabulary
from gustline.llm.corpus import with_optimizer_barrier, read_corpus, valid_text
from gustline.llm.workers import cache_per_worker
from gustline.sources import storage

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_ENCODE_BATCH_BYTES = 3 << 20
_DECODE_BATCH_TOKENS = 1 << 17


def read_vocabulary(spark: SparkSession, path: str | None = None) -> Vocabulary:
    """Read a tokenizer file from any URI.

    Defaults to ``DEFAULT_TOKENIZER`` in the local directory ``$TOKENIZER_DIR``.
    """
    if path is None:
        path = "file://" + os.path.abspath(
            f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_TOKENIZER}"
        )
    return parse_vocabulary(storage.read_text(spark, path))


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each document's text into a ``token_ids`` column, without truncation.

    No special tokens are added, but any that appear in the text are encoded as their ids. Null or
    empty text yields an empty array. Rows are encoded independently, so duplicates are preserved
    and empty input gives empty output. Other columns of any type pass through, and an existing
    ``token_ids`` column is replaced.
    """
    get_encoder = cache_per_worker(docs.sparkSession, partial(Encoder, vocabulary))

    @arrow_udf("array<int>")
    def encode_udf(texts: pa.Array) -> pa.Array:
        slices = row_ranges(byte_offsets(texts), _ENCODE_BATCH_BYTES)
        return pa.concat_arrays(
            [get_encoder().encode(texts[s].to_pylist()) for s in slices]
        )

    return docs.withColumn("token_ids", encode_udf(valid_text()))


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` text column, including special tokens.

    A null array yields an empty string, and null or unknown ids are skipped. Invalid UTF-8 is
    replaced with U+FFFD. An existing ``decoded`` column is replaced.
    """
    decoder = Decoder(vocabulary)

    @arrow_udf("string")
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        texts = []
        for batch in row_ranges(list_offsets(id_lists), _DECODE_BATCH_TOKENS):
            texts += decoder.decode(
                list_values(id_lists[batch]), list_offsets(id_lists[batch])
            )
        return pa.array(texts, pa.string())

    return df.withColumn("decoded", decode_udf(coalesce("token_ids", array())))


def _ids_sha256(ids_col: str) -> Column:
    """Return the SHA-256 of token ids serialized as little-endian unsigned 32-bit integers."""

    @arrow_udf("string")
    def sha256_udf(id_lists: pa.Array) -> pa.Array:
        values = list_values(id_lists).astype("<u4")
        bounds = pairwise(list_offsets(id_lists))
        return pa.array(
            [hashlib.sha256(values[a:b]).hexdigest() for a, b in bounds], pa.string()
        )

    return sha256_udf(ids_col)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    vocabulary = read_vocabulary(spark)
    encoded = encode(read_corpus(spark, data_dir), vocabulary)
    ids_df = encoded.select(
        "doc_id", with_optimizer_barrier(col("token_ids")).alias("token_ids")
    )
    return decode(ids_df, vocabulary).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        _ids_sha256("token_ids").alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
