"""Test substring deduplication against a brute-force count of every sliding window."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gustline.llm import anchors
from gustline.llm.substring_dedup import (
    remove_repeats,
    repeat_groups,
    repeated_substrings,
)
from gustline.llm.suffix_array import maximal_repeats, lcp_intervals
from tests.llm.support import (
    assert_colliding_columns_preserved,
    make_doc,
    create_documents_df,
    make_numbered_docs,
    make_edge_case_docs,
    generate_text,
    read_table_rows,
    with_colliding_columns,
)
from tests.support import assert_same_rows, records


def data_of(row: dict) -> bytes:
    return (row["text"] or "").encode()


def brute_force(
    rows: list[dict], window: int
) -> dict[bytes, tuple[list[tuple], bytes]]:
    """Map each text to its removed spans and remaining bytes."""
    texts = [data_of(row) for row in rows]
    counts = Counter(
        text[i : i + window] for text in texts for i in range(len(text) - window + 1)
    )
    results = {}
    for text in set(texts):
        mask = bytearray(len(text))
        for i in range(len(text) - window + 1):
            if counts[text[i : i + window]] > 1:
                mask[i : i + window] = b"x" * window
        kept_bytes = bytes(
            byte for byte, removed in zip(text, mask, strict=True) if not removed
        )
        results[text] = [match.span() for match in re.finditer(b"x+", mask)], kept_bytes
    return results


def assert_matches_brute_force(
    actual: list[dict], rows: list[dict], window: int
) -> None:
    expected = brute_force(rows, window)
    assert Counter(map(data_of, actual)) == Counter(map(data_of, rows))
    for row in actual:
        spans = [(span["start"], span["stop"]) for span in row["removed_spans"]]
        assert (spans, row["kept_bytes"]) == expected[data_of(row)]


def make_overlapping_texts(window: int) -> list[str]:
    """Generate near-duplicates, texts sharing a passage, periodic texts and a random bit string."""
    rng = random.Random(window)
    base = generate_text(1, window)
    passage = generate_text(2, window)[: window + 30]
    offsets = rng.sample(range(len(base)), 40)
    return [
        *(base[:offset] + "#" + base[offset + 1 :] for offset in offsets),
        *(
            generate_text(10 + n, 9) + passage[n % 20 : len(passage) - n % 23] + f"{n}"
            for n in range(60)
        ),
        *(
            f"{n}:" + unit * (3 * window // len(unit))
            for n, unit in enumerate(["a", "né ", "xyz"])
        ),
        "b" * window,
        "c" * (window + 1),
        "".join(rng.choices("01", k=4000)),
    ]


def test_lcp_intervals_for_banana():
    suffixes = sorted(b"banana"[i:] for i in range(6))
    assert list(lcp_intervals(suffixes)) == [(3, 1, 3), (1, 0, 3), (2, 4, 6), (0, 0, 6)]


@settings(deadline=None, database=None)
@given(st.text("ab", max_size=24))
def test_maximal_repeats_match_definition_when_every_offset_is_an_anchor(text):
    data = text.encode()
    occurrences = defaultdict(list)
    for start in range(len(data)):
        for stop in range(start + 2, len(data) + 1):
            occurrences[data[start:stop]].append(start)
    expected = {
        (len(substring), tuple(starts))
        for substring, starts in occurrences.items()
        if len({data[max(offset - 1, 0) : offset] for offset in starts}) > 1
        and len({data[offset + len(substring) :][:1] for offset in starts}) > 1
    }
    repeats = maximal_repeats([(data, anchor) for anchor in range(len(data) + 1)], 2)
    groups = {
        (r.left + r.right, tuple(sorted(m - r.left for m in r.members)))
        for r in repeats
    }
    assert groups == expected


def test_segments_cover_each_window_once_and_compress_periodic_text(monkeypatch):
    monkeypatch.setattr(anchors, "_TILE_WINDOWS", 5000)
    data = (generate_text(1, 300) + "ha " * 3000 + generate_text(2, 300)).encode()
    segments = anchors.compute_segments(data, 200)
    stops = segments.start + segments.windows * segments.copies
    assert [0, *stops] == [*segments.start, len(data) - 199]
    assert len(segments.start) < 150


def test_query_matches_brute_force(spark, sample_dir):
    small_dir = sample_dir.replace("sf0.01", "sf0.001")
    rows = read_table_rows(small_dir)
    results = brute_force(rows, 200)
    expected = [
        {
            "doc_id": row["doc_id"],
            "n_bytes": len(data_of(row)),
            "n_removed": len(data_of(row)) - len(kept_bytes),
            "n_spans": len(spans),
            "kept_sha256": hashlib.sha256(kept_bytes).hexdigest(),
        }
        for row in rows
        for spans, kept_bytes in [results[data_of(row)]]
    ]
    assert_same_rows(repeated_substrings(spark, small_dir), expected)


@pytest.mark.parametrize(("window", "bucket_segments"), [(200, 512), (200, 2), (20, 4)])
def test_removes_overlapping_repeats_with_and_without_bucket_splits(
    spark, window, bucket_segments
):
    rows = make_numbered_docs(make_overlapping_texts(window))
    actual = records(
        remove_repeats(create_documents_df(spark, rows), window, bucket_segments)
    )
    assert_matches_brute_force(actual, rows, window)


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    tile_boundary_text = generate_text(9006, 45_000)[262_000:262_500]
    rows = [*make_edge_case_docs(), make_doc(1, tile_boundary_text)]
    actual = records(
        remove_repeats(
            with_colliding_columns(create_documents_df(spark, rows), "kept_text")
        )
    )
    assert_matches_brute_force(actual, rows, 200)
    assert_colliding_columns_preserved(actual)


def test_splitting_multibyte_character_leaves_valid_utf8_text(spark):
    passage = generate_text(3, 60)
    rows = make_numbered_docs([f"one é{passage}ä two", f"three ũ{passage}ö four"])
    actual = (
        remove_repeats(create_documents_df(spark, rows)).orderBy("doc_id").collect()
    )
    assert actual[0].kept_bytes == b"one \xc3\xa4 two"
    assert [row.kept_text for row in actual] == ["one  two", "three  four"]


def test_repeat_groups_list_all_occurrences_of_each_maximal_repeat(spark):
    long = generate_text(4, 400)
    short = generate_text(5, 50)
    rows = make_numbered_docs(
        [f"1{long}2", f"33{long}4{short}5{short}6", f"777{long}", generate_text(6, 99)]
    )
    groups = defaultdict(set)
    for row in repeat_groups(create_documents_df(spark, rows)).collect():
        groups[row.repeat_id, row.n_bytes, row.n_occurrences].add(
            (row.doc_id, row.start)
        )
    assert {key[1:]: occurrences for key, occurrences in groups.items()} == {
        (len(long), 3): {(0, 1), (1, 2), (2, 3)},
        (len(short), 2): {(1, len(long) + 3), (1, len(long) + len(short) + 4)},
    }


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(create_documents_df(spark, [])).collect() == []
