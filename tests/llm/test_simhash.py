"""Test SimHash groups against a brute-force pairwise comparison of fingerprints."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from gustline.llm.simhash import (
    drop_near_duplicates,
    near_duplicate_groups,
    near_duplicates,
)
from gustline.operators import joins
from tests.llm.support import (
    assert_colliding_columns_preserved,
    create_documents_df,
    connected_component_labels,
    make_numbered_docs,
    make_edge_case_docs,
    generate_text,
    read_table_rows,
    with_colliding_columns,
)
from tests.support import assert_same_rows, records


def reference_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    bits = (2 * column.count("1") > len(hashes) for column in zip(*hashes, strict=True))
    return sum(bit << (63 - position) for position, bit in enumerate(bits))


def brute_force(rows: list[dict], max_distance: int = 3) -> list[dict]:
    rows = sorted(rows, key=lambda row: (row["doc_id"] is None, row["doc_id"] or 0))
    hashes = [reference_fingerprint(row["text"]) for row in rows]
    pairs = combinations(range(len(rows)), 2)
    edges = (
        (a, b) for a, b in pairs if (hashes[a] ^ hashes[b]).bit_count() <= max_distance
    )
    labels = connected_component_labels(len(rows), edges)
    return [
        {
            "doc_id": row["doc_id"],
            "fingerprint": f"{fingerprint:016x}",
            "component_id": rows[label]["doc_id"],
            "group_size": labels.count(label),
        }
        for row, fingerprint, label in zip(rows, hashes, labels, strict=True)
    ]


def with_hex_fingerprints(groups_df) -> list[dict]:
    rows = records(
        groups_df.select("doc_id", "fingerprint", "component_id", "group_size")
    )
    return [row | {"fingerprint": f"{row['fingerprint'] % 2**64:016x}"} for row in rows]


def test_query_matches_brute_force(spark, sample_dir):
    assert_same_rows(
        near_duplicates(spark, sample_dir), brute_force(read_table_rows(sample_dir))
    )


@pytest.mark.parametrize(
    ("max_distance", "bucket_size", "broadcast"), [(3, 512, 999), (5, 4, 0)]
)
def test_groups_dense_clusters_and_chains(
    spark, monkeypatch, max_distance, bucket_size, broadcast
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast)
    rng = random.Random(1)
    chain_words = generate_text(2, 300).split()
    texts = []
    for n in range(150):
        words = generate_text(1, 300).split()
        words[rng.randrange(300)] = chain_words[rng.randrange(300)] = f"w{n}"
        texts += [" ".join(words), " ".join(chain_words)]
    rows = make_numbered_docs(texts)
    groups_df = near_duplicate_groups(
        create_documents_df(spark, rows), 3, max_distance, bucket_size
    )
    assert_same_rows(with_hex_fingerprints(groups_df), brute_force(rows, max_distance))


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        *make_edge_case_docs(),
        *make_numbered_docs(
            ["One", "oNE\t", "one two", "É", "é", generate_text(1, 70_000)]
        ),
    ]
    docs_df = with_colliding_columns(
        create_documents_df(spark, rows), "fingerprint", "leads"
    )
    assert_same_rows(
        with_hex_fingerprints(near_duplicate_groups(docs_df)), brute_force(rows)
    )

    deduplicated = records(drop_near_duplicates(docs_df))
    expected_ids = [-5, 0, 2, 3, 4, 5, 9001, 9004, 9005, 9006, 9007, 9007, None]
    assert sorted(str(row["doc_id"]) for row in deduplicated) == sorted(
        map(str, expected_ids)
    )
    assert_colliding_columns_preserved(deduplicated)


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(create_documents_df(spark, [])).collect() == []
