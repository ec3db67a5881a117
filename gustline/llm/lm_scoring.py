"""Score documents with a stupid-backoff n-gram model of the full corpus (Brants et al., 2007).

The model is never collected to a single node. For each order, the n-grams of all documents are
hash-partitioned and aggregated into a count table, which is joined to the co-partitioned exploded
n-grams. The counts are then shuffled back to their documents, where the word scores are summed.

Documents are packed into blocks. Each block emits each distinct n-gram once, with its count, so
even the most frequent n-gram adds at most one row per block to a partition. A block's output for
one partition is shuffled as a single row of arrays, at about 10 bytes per n-gram.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    try_divide,
)

from gustline.llm.arrays import (
    byte_offsets,
    build_list_array,
    row_ranges,
    run_bounds,
    compress_array,
    decompress_array,
)
from gustline.llm.corpus import read_corpus, valid_text
from gustline.llm.ngram_blocks import Block, pack_block
from gustline.operators.joins import lookup_join
from gustline.session import session_settings, shuffle_partitions
from gustline.sources.workspace import ScratchSpace, materialize

ORDER = 3
BACKOFF = 0.4
BLOCK_BYTES = 9 << 20
WORDS_PER_PARTITION = 1_000_000

_SETTINGS = {
    # Both sides of the join are already partitioned by one join key, so avoid a second shuffle.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    # Rows are megabytes long, so a scan must not read thousands at once.
    "spark.sql.parquet.columnarReaderBatchSize": "1",
}
_BLOCK_SCHEMA = "doc_ids array<long>, lengths array<long>, n_words long, vocabulary binary, words binary"
_SCORE_SCHEMA = (
    "doc_id long, n_words long, n_unknown long, n_full_matches long, log10_score double"
)


def _pack_blocks(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in row_ranges(byte_offsets(batch["text"]), size):
            yield pa.record_batch(
                pack_block(batch["doc_id"][row_slice], batch["text"][row_slice])
            )


def _build_blocks(docs: DataFrame, size: int, counted: bool, scored: bool) -> DataFrame:
    texts = docs.select(col("doc_id").cast("long"), valid_text().alias("text"))
    blocks = texts.mapInArrow(partial(_pack_blocks, size=size), _BLOCK_SCHEMA)
    return blocks.withColumns({"counted": lit(counted), "scored": lit(scored)})


def _partition_ngram_counts(
    batches: Iterator[pa.RecordBatch], order: int, partitions: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per block and hash partition, holding its distinct n-grams and their counts."""
    for row in (batch.slice(i, 1) for batch in batches for i in range(batch.num_rows)):
        hashes, counts = np.unique(Block(row).hashes(order), return_counts=True)
        if not len(hashes):
            continue
        shards = ((hashes >> 32) * np.uint64(partitions) >> 32).astype(np.int32)
        bounds = run_bounds(shards)
        yield pa.record_batch(
            {
                "shard": shards[bounds[:-1]],
                "block": np.full(len(bounds) - 1, row["block"][0].as_py()),
                "first_rank": bounds[:-1].astype(np.int32),
                "grams": build_list_array(hashes.view(np.int64), bounds),
                "counts": build_list_array(
                    counts.astype(np.int32) * row["counted"][0].as_py(), bounds
                ),
            }
        )


def _pack_joined_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack each block's consecutive joined rows into one. Non-contiguous runs produce more rows."""
    for batch in batches:
        block_ids, ranks, totals = (column.to_numpy() for column in batch.columns)
        bounds = run_bounds(block_ids)
        rank_deltas = (
            np.diff(ranks[start:stop], prepend=np.int32(0))
            for start, stop in pairwise(bounds)
        )
        yield pa.record_batch(
            {
                "block": block_ids[bounds[:-1]],
                "rank_steps": [compress_array(deltas) for deltas in rank_deltas],
                "totals": [
                    compress_array(totals[start:stop])
                    for start, stop in pairwise(bounds)
                ],
            }
        )


def _decode_ranks_and_totals(
    packed_row: dict[str, bytes],
) -> tuple[np.ndarray, np.ndarray]:
    return decompress_array(
        packed_row["rank_steps"], np.int32
    ).cumsum(), decompress_array(packed_row["totals"], np.int64)


def _sum_counts(count_tables: list[pa.Table]) -> pa.Table:
    groups = pa.concat_tables(count_tables).group_by("gram", use_threads=False)
    sums = groups.aggregate([("total", "sum"), ("holders", "sum")])
    return sums.select(["gram", "total_sum", "holders_sum"]).rename_columns(
        count_tables[0].column_names
    )


def _aggregate_partition_counts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Sum one partition's n-gram counts. N-grams found in only one block need no entry."""
    count_tables: list[pa.Table] = []
    for batch in batches:
        ngrams = batch["grams"].flatten()
        totals = batch["counts"].flatten().cast(pa.int64())
        block_frequencies = np.ones(len(ngrams), np.int64)
        shard = batch["shard"][0]
        count_tables.append(
            pa.table({"gram": ngrams, "total": totals, "holders": block_frequencies})
        )
        if sum(map(len, count_tables[1:])) > WORDS_PER_PARTITION:
            count_tables = [_sum_counts(count_tables)]
    aggregated = _sum_counts(count_tables)
    shared_ngrams = aggregated.filter(
        pc.greater(aggregated["holders"], 1)
    ).drop_columns("holders")
    yield from shared_ngrams.add_column(
        0, "shard", pa.repeat(shard, len(shared_ngrams))
    ).to_batches()


def _corpus_counts(blocks: DataFrame, order: int, partitions: int) -> DataFrame:
    """Return, per block, the ranks and corpus totals of n-grams that also occur in other blocks."""
    partial_counts = blocks.mapInArrow(
        partial(_partition_ngram_counts, order=order, partitions=partitions),
        "shard int NOT NULL, block long, first_rank int, grams array<long>, counts array<int>",
    ).repartitionById(partitions, "shard")
    total_counts = partial_counts.groupBy("shard").applyInArrow(
        _aggregate_partition_counts, "shard int, gram long, total long"
    )
    total_counts = total_counts.repartitionById(partitions, "shard")
    # An inner explode would add a filter, preventing both join sides from reusing one shuffle.
    ngrams = partial_counts.select(
        "*", posexplode_outer("grams").alias("place", "gram")
    ).selectExpr(
        "shard", "gram", "block", "first_rank + place AS rank", "counts[place] AS count"
    )
    joined = ngrams.join(total_counts.hint("shuffle_hash"), ["shard", "gram"]).filter(
        "total > count"
    )
    packed_counts = joined.select("block", "rank", "total").mapInArrow(
        _pack_joined_counts, "block long, rank_steps binary, totals binary"
    )
    return packed_counts.withColumn("order", lit(order))


def _score_block(
    row: pa.Table,
    packed_counts: pa.Table,
    order: int,
    backoff: float,
    corpus_words: int,
) -> pa.Table:
    block = Block(row)
    in_corpus = row["counted"][0].as_py()

    def get_ngram_counts(n: int) -> np.ndarray:
        packed_rows = packed_counts.filter(
            pc.equal(packed_counts["order"], n)
        ).to_pylist()
        return block.counts_by_word(
            n, map(_decode_ranks_and_totals, packed_rows), in_corpus
        )

    other_word_counts = corpus_words - block.lengths * in_corpus
    scores, matched_orders = block.backoff_scores(
        map(get_ngram_counts, range(1, order + 1)), other_word_counts, backoff
    )
    return pa.table(
        {
            "doc_id": pc.list_flatten(row["doc_ids"]),
            "n_words": block.lengths,
            "n_unknown": block.sum_by_document(matched_orders == 0).astype(np.int64),
            "n_full_matches": block.sum_by_document(matched_orders == order).astype(
                np.int64
            ),
            "log10_score": block.sum_by_document(np.log10(scores)),
        }
    )


def score_documents(
    docs: DataFrame,
    corpus: DataFrame | None = None,
    order: int = ORDER,
    backoff: float = BACKOFF,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``log10_score`` and ``perplexity`` for each row of ``docs``.

    Text is split on ASCII whitespace and lowercased. A word's score is the count of the longest
    known n-gram ending in it, divided by the count of that n-gram's context, times ``backoff`` for
    each backoff step. ``n_full_matches`` counts words matched at the full order, and ``n_unknown``
    counts out-of-vocabulary words, which are scored as seen once. N-grams are keyed by 64-bit hash.

    Counts are computed over all of ``corpus``. If it is omitted, each row is scored against all
    *other* rows of ``docs`` (leave-one-out), so no text boosts its own score, though duplicate rows
    boost each other's. Null or empty text has no words, score 0 and null perplexity; long text is
    not truncated. Ids may be null or duplicated, empty input gives empty output, and other columns
    are ignored.
    """
    if order < 1:
        raise ValueError("the order must be at least 1")
    spark = docs.sparkSession
    packed_blocks = _build_blocks(
        docs, block_bytes, counted=corpus is None, scored=True
    )
    if corpus is not None:
        packed_blocks = packed_blocks.unionByName(
            _build_blocks(corpus, block_bytes, counted=True, scored=False)
        )
    with ScratchSpace(spark) as scratch:
        blocks_with_ids = packed_blocks.withColumn(
            "block", monotonically_increasing_id()
        )
        blocks = scratch.write(blocks_with_ids, "blocks")
        word_counts = dict(blocks.groupBy("counted").sum("n_words").collect())
        min_partitions = math.ceil(sum(word_counts.values()) / WORDS_PER_PARTITION)
        partitions = max(min_partitions, shuffle_partitions(spark))

        def score_group(row: pa.Table, packed_counts: pa.Table) -> pa.Table:
            return _score_block(
                row,
                packed_counts,
                order,
                backoff,
                corpus_words=word_counts.get(True, 0),
            )

        with session_settings(spark, _SETTINGS):
            count_dfs = [
                scratch.write(_corpus_counts(blocks, n, partitions), "counts")
                for n in range(order, 0, -1)
            ]
            blocks_to_score = blocks.filter("scored")
            packed_counts = reduce(DataFrame.unionByName, count_dfs)
            packed_counts = lookup_join(
                packed_counts, blocks_to_score.select("block"), ["block"], "semi"
            )
            cogrouped = blocks_to_score.groupBy("block").cogroup(
                packed_counts.groupBy("block")
            )
            scores = materialize(
                cogrouped.applyInArrow(score_group, _SCORE_SCHEMA), "scores"
            )
    return scores.withColumn(
        "perplexity", F.pow(10, -try_divide("log10_score", "n_words"))
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model built from all the other documents."""
    return score_documents(read_corpus(spark, data_dir))
