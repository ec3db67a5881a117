"""Test best-fit bin packing with conflicts against a linear scan, plus end-to-end invariants."""

from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from gustline.llm.bpe import encode, read_vocabulary
from gustline.llm.packing import (
    MAX_SEQUENCE_TOKENS,
    best_fit,
    pack,
    pack_documents,
    packed_sequences,
)
from tests.llm.support import (
    create_documents_df,
    make_edge_case_docs,
    read_table_rows,
    with_colliding_columns,
)
from tests.support import records

ITEMS_SCHEMA = "doc_id long, source string, cluster_id long, n_tokens long"
LABELS = st.none() | st.integers(0, 5)


def assert_valid_packing(
    chunks: list[dict], doc_sizes: list[tuple], capacity: int
) -> int:
    """Assert each token is packed once, with no bin overflow or conflict. Return the bin count."""
    packed_tokens = Counter()
    expected_tokens = Counter()
    bins = defaultdict(list)
    for doc_id, size in doc_sizes:
        expected_tokens[doc_id] += size or 0
    for chunk in chunks:
        packed_tokens[chunk["doc_id"]] += chunk["n_tokens"]
        assert (chunk["bin_id"] is None) == (chunk["n_tokens"] == 0)
        bins[chunk["bin_id"]].append(chunk)
    assert dict(packed_tokens) == dict(expected_tokens)
    bins.pop(None, None)
    for bin_chunks in bins.values():
        offset = 0
        for chunk in sorted(bin_chunks, key=lambda chunk: chunk["bin_offset"]):
            assert chunk["bin_offset"] == offset
            offset += chunk["n_tokens"]
        assert offset <= capacity
        for column in ("source", "cluster_id"):
            labels = [
                chunk[column] for chunk in bin_chunks if chunk[column] is not None
            ]
            assert len(labels) == len(set(labels))
    return len(bins)


def token_counts(spark, rows: list[dict]) -> list[tuple]:
    encoded_df = encode(create_documents_df(spark, rows), read_vocabulary(spark))
    return encoded_df.selectExpr("doc_id", "size(token_ids)").collect()


def test_best_fit_skips_conflicting_bins():
    placements = best_fit(
        [8, 7, 6, 2, 2], ["a", "b", "c", "a", "d"], [1, 2, 3, 2, 4], capacity=10
    )
    assert placements == [(0, 0), (1, 0), (2, 0), (2, 6), (0, 8)]


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(1, 10), LABELS, LABELS), min_size=1, max_size=40))
def test_best_fit_matches_linear_scan(chunks):
    bins, expected = [], []
    for size, source, cluster in chunks:
        candidates = [
            (-sum(chunk[0] for chunk in bin_chunks), bin_id)
            for bin_id, bin_chunks in enumerate([*bins, []])
            if sum(chunk[0] for chunk in bin_chunks) + size <= 10
            and all(source is None or chunk[1] != source for chunk in bin_chunks)
            and all(cluster is None or chunk[2] != cluster for chunk in bin_chunks)
        ]
        negated_offset, bin_id = min(candidates)
        bins += [[]] * (bin_id == len(bins))
        bins[bin_id].append((size, source, cluster))
        expected.append((bin_id, -negated_offset))
    assert best_fit(*zip(*chunks, strict=True), capacity=10) == expected


def test_splits_oversized_items_and_keeps_empty_items(spark):
    items = [(1, "a", 1, 25), (2, "b", 2, 0), (3, None, None, None), (4, "c", 4, 10)]
    chunks_df = pack(spark.createDataFrame(items, ITEMS_SCHEMA), capacity=10)
    actual = sorted(chunks_df.select("doc_id", "token_start", "n_tokens").collect())
    assert actual == [
        (1, 0, 10),
        (1, 10, 10),
        (1, 20, 5),
        (2, 0, 0),
        (3, 0, 0),
        (4, 0, 10),
    ]


def test_skewed_sources_clusters_and_duplicates_are_spread_across_shards(spark):
    items = [
        (n, "hot" if n % 3 else f"s{n}", n * (n % 2), 1 + n % 70) for n in range(2000)
    ]
    items += [(7, "twin", -1, 30)] * 1000
    chunks = records(
        pack(spark.createDataFrame(items, ITEMS_SCHEMA), capacity=100, shard_pieces=200)
    )
    assert_valid_packing(chunks, [(item[0], item[3]) for item in items], 100)
    assert max(Counter(chunk["bin_id"] >> 32 for chunk in chunks).values()) < 400


def test_query_achieves_high_bin_utilisation(spark, sample_dir):
    doc_sizes = token_counts(spark, read_table_rows(sample_dir))
    num_bins = assert_valid_packing(
        records(packed_sequences(spark, sample_dir)), doc_sizes, MAX_SEQUENCE_TOKENS
    )
    assert sum(size for _, size in doc_sizes) > 0.98 * num_bins * MAX_SEQUENCE_TOKENS


def test_handles_edge_cases_and_column_collisions(spark):
    docs_df = with_colliding_columns(
        create_documents_df(spark, make_edge_case_docs()),
        "n_tokens",
        "cluster_id",
        "bin_id",
    )
    chunks = records(pack_documents(docs_df, read_vocabulary(spark)))
    assert_valid_packing(
        chunks, token_counts(spark, make_edge_case_docs()), MAX_SEQUENCE_TOKENS
    )


def test_empty_input_returns_no_rows(spark):
    assert pack(spark.createDataFrame([], ITEMS_SCHEMA)).collect() == []
