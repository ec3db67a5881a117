"""N-gram hashing, counting and stupid-backoff scoring for a block of documents."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from gustline.llm.arrays import (
    list_values,
    build_list_array,
    lengths_to_offsets,
    run_bounds,
    compress_array,
    decompress_array,
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def pack_block(doc_ids: pa.Array, texts: pa.Array) -> dict[str, pa.Array]:
    """Dictionary-encode documents into a single row with a block-local vocabulary of word hashes."""
    tokens = pc.ascii_split_whitespace(pc.utf8_lower(texts))
    is_word = pc.not_equal(tokens.flatten(), "")
    words = tokens.flatten().filter(is_word).dictionary_encode()
    doc_indices = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    vocabulary = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, vocabulary), np.uint64)
    return {
        "doc_ids": build_list_array(doc_ids, [0, len(texts)]),
        "lengths": build_list_array(
            np.bincount(doc_indices, minlength=len(texts)), [0, len(texts)]
        ),
        "n_words": pa.array([len(words)]),
        "vocabulary": pa.array([hashes.tobytes()]),
        "words": pa.array([compress_array(words.indices.to_numpy())]),
    }


class Block:
    """A block of documents deserialized from a ``pack_block`` row."""

    def __init__(self, row: pa.Table | pa.RecordBatch) -> None:
        self.lengths = list_values(row["lengths"])
        self._vocabulary = np.frombuffer(row["vocabulary"][0].as_py(), np.uint64)
        self._words = decompress_array(row["words"][0].as_py(), np.int32)
        self._owners = np.repeat(
            np.arange(len(self.lengths), dtype=np.int32), self.lengths
        )
        doc_offsets = lengths_to_offsets(self.lengths).astype(np.int32)
        self._places = (
            np.arange(len(self._words), dtype=np.int32) - doc_offsets[self._owners]
        )

    def hashes(self, order: int) -> np.ndarray:
        """Return the hash of every n-gram of length ``order``, ordered by position in the text."""
        hashes = np.zeros(len(self._words), np.uint64)
        for lag in reversed(range(order)):
            hashes ^= hashes >> np.uint64(29)
            hashes *= _HASH_MULTIPLIER
            hashes += self._vocabulary[np.roll(self._words, lag)]
        return hashes[self._places >= order - 1]

    def counts_by_word(
        self,
        order: int,
        shared_counts: Iterator[tuple[np.ndarray, np.ndarray]],
        in_corpus: bool,
    ) -> np.ndarray:
        """Count how often the n-gram ending at each word occurs in other documents of the corpus.

        ``shared_counts`` pairs n-grams, identified by their rank among the block's hashes, with
        their corpus counts. Any n-gram it omits occurs in no other block.
        """
        hashes = self.hashes(order)
        sort_indices = hashes.argsort()
        block_counts = np.diff(run_bounds(hashes[sort_indices]))
        corpus_counts = block_counts * in_corpus
        for ranks, totals in shared_counts:
            corpus_counts[ranks] = totals

        # Sort by n-gram and then position so that occurrences in the same document are adjacent.
        keys = np.repeat(np.arange(len(block_counts)) << 32, block_counts)
        keys += np.flatnonzero(self._places >= order - 1)[sort_indices]
        keys.sort()
        positions = keys.astype(np.int32)
        other_doc_counts = np.repeat(corpus_counts, block_counts)
        if in_corpus:
            same_doc_counts = np.diff(
                run_bounds(keys + (self._owners[positions] - positions))
            )
            other_doc_counts -= np.repeat(same_doc_counts, same_doc_counts)
        result = np.zeros(len(self._words), np.int64)
        result[positions] = other_doc_counts
        return result

    def sum_by_document(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word ``values`` for each document."""
        return np.bincount(self._owners, values, minlength=len(self.lengths)).astype(
            np.float64
        )

    def backoff_scores(
        self, counts: Iterator[np.ndarray], corpus_sizes: np.ndarray, backoff: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's score and highest matched n-gram order (0 if out of vocabulary).

        ``counts`` yields the ``counts_by_word`` results from order 1 up, and ``corpus_sizes`` is the
        effective corpus word count for each document. Out-of-vocabulary words get a count of 1.
        """
        context_counts = next(counts)
        scores = (
            np.maximum(context_counts, 1) / np.maximum(corpus_sizes, 1)[self._owners]
        )
        matched_orders = (context_counts > 0).astype(np.int8)
        for order, ngram_counts in enumerate(counts, start=2):
            scores[self._places >= order - 1] *= backoff
            hits = np.flatnonzero(ngram_counts)
            scores[hits] = ngram_counts[hits] / np.maximum(
                context_counts[hits - 1], ngram_counts[hits]
            )
            matched_orders[hits] = order
            context_counts = ngram_counts
        return scores, matched_orders
