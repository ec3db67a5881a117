"""Test the edit-distance join against brute-force Levenshtein distance over all line pairs."""

import random
from bisect import bisect_right
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id

from gustline.llm import length_tiles, line_dedup, long_lines
from gustline.llm.edit_distance import (
    SKETCH_BITS_PER_EDIT,
    banded_distance,
    compute_sketches,
    trimmed_distance,
    trimmed_distances,
)
from gustline.llm.line_dedup import (
    EditTolerance,
    deduplicated_lines,
    distinct_lines,
    remove_repeated_lines,
    similar_lines,
)
from gustline.sources.workspace import materialize
from tests.llm.support import (
    assert_colliding_columns_preserved,
    make_doc,
    create_documents_df,
    connected_component_labels,
    make_numbered_docs,
    make_edge_case_docs,
    only,
    generate_text,
    read_table_rows,
    with_colliding_columns,
)
from tests.support import assert_same_rows, physical_plan, records

SHORT_TEXTS = st.text("ab😀", min_size=1, max_size=9)


def levenshtein(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, start=1):
        previous_row, row = row, [i]
        for j, b in enumerate(right):
            row.append(
                min(previous_row[j] + (a != b), previous_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


def add_typos(line: str, rng: random.Random) -> str:
    for _ in range(rng.randrange(4)):
        pos = rng.randrange(len(line) + 1)
        line = (
            line[:pos]
            + rng.choice(["", "a", "é", "😀"])
            + line[pos + rng.randrange(2) :]
        )
    return line


@settings(deadline=None, database=None, max_examples=500)
@given(SHORT_TEXTS, SHORT_TEXTS, st.integers(1, 4))
def test_bounded_distances_and_sketches_agree_with_levenshtein(left, right, limit):
    distance = levenshtein(left, right)
    assert banded_distance(*sorted([left, right], key=len), limit) == min(
        distance, limit + 1
    )
    assert trimmed_distance(*sorted([left, right], key=len), limit) == min(
        distance, limit + 1
    )
    left_sketch, right_sketch = compute_sketches([left, right]).view("uint64").tolist()
    assert (left_sketch ^ right_sketch).bit_count() <= SKETCH_BITS_PER_EDIT * distance


def test_batched_distances_match_levenshtein():
    # The lines and typos are synthetic.
    rng, comparisons = random.Random(6), []
    for _ in range(600):
        left = right = "".join(rng.choices("ab 😀", k=rng.randrange(90)))
        for _ in range(rng.randrange(12)):
            right = add_typos(right, rng)
        comparisons.append(
            (*sorted([left, right], key=len), rng.choice([0, 1, 3, 8, 13, 70]))
        )
    expected = [
        min(levenshtein(short, long), limit + 1) for short, long, limit in comparisons
    ]
    assert trimmed_distances(comparisons).tolist() == expected


def assert_matches_brute_force(
    spark, texts: list[str], tolerance: EditTolerance, bucket_lines: int
) -> None:
    distinct_df = distinct_lines(create_documents_df(spark, make_numbered_docs(texts)))
    lines_df = materialize(
        distinct_df.withColumn("line_id", monotonically_increasing_id()), "lines"
    )

    expected = []
    for (a, left), (b, right) in combinations(
        sorted(lines_df.select("line_id", "line").collect()), 2
    ):
        min_length = min(len(left), len(right))
        max_edits = min(
            tolerance.max_edits, min_length // tolerance.characters_per_edit
        )
        if (
            abs(len(left) - len(right)) <= max_edits
            and (distance := levenshtein(left, right)) <= max_edits
        ):
            expected.append({"a": a, "b": b, "distance": distance})
    assert len(expected) > 100
    assert_same_rows(similar_lines(lines_df, tolerance, bucket_lines), expected)


@pytest.mark.parametrize(
    ("tolerance", "bucket_lines"), [(EditTolerance(), 2048), (EditTolerance(3, 4), 3)]
)
def test_join_returns_exactly_the_pairs_within_threshold(
    spark, tolerance, bucket_lines
):
    rng = random.Random(1)
    base_lines = [
        generate_text(length, 12)[:length] for length in (6, 10, 11, 19, 21, 33)
    ]
    texts = [add_typos(base_line, rng) for base_line in base_lines for _ in range(25)]
    assert_matches_brute_force(spark, texts, tolerance, bucket_lines)


@pytest.mark.parametrize("index_characters", [long_lines.INDEX_CHARACTERS, 400])
def test_long_lines_match_within_one_edit_per_ten_characters(
    spark, monkeypatch, index_characters
):
    monkeypatch.setattr(long_lines, "INDEX_CHARACTERS", index_characters)
    # The lines and typos are synthetic.
    rng, texts = random.Random(3), []
    for base_line in [
        "ab" * 25,
        *(generate_text(length, 40)[:length] for length in (29, 31, 40, 63, 100)),
    ]:
        for _ in range(20):
            line = base_line
            for _ in range(rng.randint(1, len(base_line) // 18)):
                line = add_typos(line, rng)
            texts.append(line)
        padding = "#" * (len(base_line) // 10)
        texts += [
            base_line,
            padding + base_line,
            base_line + padding,
            f"#{padding}{base_line}",
        ]
    assert_matches_brute_force(spark, texts, EditTolerance(), 2048)


def test_lines_replicated_across_tiles_are_shuffled_one_copy_per_pass(
    spark, monkeypatch
):
    monkeypatch.setattr(long_lines, "INDEX_CHARACTERS", 600)
    monkeypatch.setattr(length_tiles, "PASS_CHARACTERS", 0)
    shuffled_chars = []
    dataframe_cls = type(spark.range(0))
    original_map_in_arrow = dataframe_cls.mapInArrow

    def spy_map_in_arrow(df, *args):
        shuffled_chars.append(df.agg(F.sum("length")).first()[0])
        return original_map_in_arrow(df, *args)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", spy_map_in_arrow)
    # The lines and typos are synthetic.
    rng = random.Random(7)
    texts = {
        add_typos(generate_text(seed, 20)[:50], rng)
        for seed in range(12)
        for _ in range(10)
    }
    assert_matches_brute_force(spark, sorted(texts), EditTolerance(), 2048)
    assert max(shuffled_chars) <= 1.1 * sum(map(len, texts)) < sum(shuffled_chars)


@pytest.mark.parametrize("length", [30, 79, 185, 400, 901])
def test_lines_match_at_edit_threshold_regardless_of_edit_position(spark, length):
    # The line and its edits are synthetic.
    line = generate_text(length, 400)[:length]
    max_edits = length // 10
    chunks = [line[start : start + 10] for start in range(0, 10 * max_edits, 10)]
    suffix = line[10 * max_edits :]
    at_threshold = [
        "#" * max_edits + line,
        line + "#" * max_edits,
        "".join(f"{chunk[:4]}#{chunk[5:]}" for chunk in chunks) + suffix,
        "".join(f"{chunk[:7]}😀{chunk[7:]}" for chunk in chunks) + suffix,
    ]
    texts = [line, *at_threshold, *(f"{text}#" for text in at_threshold)]
    distinct_df = distinct_lines(create_documents_df(spark, make_numbered_docs(texts)))
    lines_df = materialize(
        distinct_df.withColumn("line_id", col("first.doc_key")), "lines"
    )
    expected = [
        {"a": 0, "b": i + 1, "distance": max_edits} for i in range(len(at_threshold))
    ]
    assert_same_rows(similar_lines(lines_df).filter("a = 0"), expected)


def links_in_one_tile(
    texts: list[str], num_indexed: int, chars_per_edit: int
) -> list[tuple[int, int, int]]:
    """Return similarity edges from ``texts`` (sorted by length) to the first ``num_indexed``."""
    rows = [
        {
            "tile": 0,
            "indexed": n < num_indexed,
            "line_id": n,
            "line": text,
            "length": len(text),
        }
        for n, text in enumerate(texts)
    ]
    slices = long_lines._slice_batches([pa.RecordBatch.from_pylist(rows)])
    edge_batches = long_lines._find_tile_edges(slices, chars_per_edit, True)
    return sorted(
        tuple(edge.values()) for batch in edge_batches for edge in batch.to_pylist()
    )


def test_position_filter_prunes_segments_shifted_too_far(monkeypatch):
    recorded_comparisons = []

    def spy_trimmed_distances(comparisons):
        recorded_comparisons.extend(comparisons := list(comparisons))
        return trimmed_distances(comparisons)

    monkeypatch.setattr(long_lines, "trimmed_distances", spy_trimmed_distances)
    # The lines are synthetic.
    rng = random.Random(8)
    lines = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=330)) for _ in range(3000)
    ]
    line = lines[0]
    probes = ["#" * 8 + line[:30] + line[180:] + line[30:180], "#" * 33 + line]
    assert links_in_one_tile(lines + probes, len(lines), 10) == [(0, 3001, 33)]
    assert recorded_comparisons == [(line, probes[1], 33)]


@pytest.mark.parametrize(
    ("rate", "length"), [(2, 12), (4, 60), (10, 45), (10, 700), (25, 300)]
)
def test_tile_search_finds_all_edges_with_clustered_edits(monkeypatch, rate, length):
    monkeypatch.setattr(long_lines, "_SLICE_CHARACTERS", 7 * length)
    monkeypatch.setattr(long_lines, "_SLICE_HITS", 5 * length)
    # The line and its edits are synthetic.
    rng = random.Random(length)
    alphabet = "abcdefgh é\0😀"
    texts = {base_line := "".join(rng.choices(alphabet, k=length))}
    for _ in range(40):
        line = base_line
        remaining_edits = length // rate + rng.choice([-2, -1, 0, 0, 1])
        while remaining_edits:
            size = rng.randint(1, remaining_edits)
            pos = rng.choice(
                [0, len(line) // 2, len(line) - size, rng.randrange(len(line))]
            )
            added, removed = rng.choice([(size, 0), (0, size), (size, size)])
            line = (
                line[:pos]
                + "".join(rng.choices(alphabet, k=added))
                + line[pos + removed :]
            )
            remaining_edits -= size
        texts.add(line)
    texts = sorted((text for text in sorted(texts) if len(text) >= 3 * rate), key=len)
    num_indexed, expected = len(texts) - 8, []
    for (a, left), (b, right) in combinations(enumerate(texts), 2):
        max_edits = len(left) // rate
        if (
            a < num_indexed
            and (distance := banded_distance(left, right, max_edits)) <= max_edits
        ):
            expected.append((a, b, distance))
    assert len(expected) > 10
    assert links_in_one_tile(texts, num_indexed, rate) == expected


def test_distinct_lines_avoids_python_udfs_and_treats_only_ascii_whitespace_as_blank(
    spark,
):
    lines_df = distinct_lines(
        create_documents_df(
            spark, make_numbered_docs([" \t\v\f\r\n\xa0\n \x1c", "\t😀\n\xa0\n\0"])
        )
    )
    assert "EvalPython" not in physical_plan(lines_df)
    actual = sorted((row.line, row.length) for row in lines_df.collect())
    assert actual == [("\0", 1), ("\t😀", 2), (" \x1c", 2), ("\xa0", 1)]


@pytest.mark.parametrize(("copies", "split"), [(2, False), (300, True)])
def test_salts_only_when_doc_ids_are_skewed(spark, copies, split):
    rows = [make_doc(1, "one\ntwo")] + [make_doc(2, "two\nthree")] * copies
    result_df = remove_repeated_lines(create_documents_df(spark, rows))
    assert ("_salt" in physical_plan(result_df)) == split
    assert (
        sorted(row.kept_text for row in result_df.collect())
        == ["one\ntwo"] + ["three"] * copies
    )


def test_keeps_first_of_many_near_duplicate_long_lines(spark):
    # The lines and word substitutions are synthetic.
    words = generate_text(4, 60).split()
    texts = [" ".join([*words[:n], "replacement", *words[n + 1 :]]) for n in range(60)]
    actual = remove_repeated_lines(
        create_documents_df(spark, make_numbered_docs([*texts, generate_text(5, 60)]))
    ).collect()
    assert sorted(row.doc_id for row in actual if row.kept_text) == [0, 60]


def test_templated_lines_are_repartitioned_without_losing_matches(spark, monkeypatch):
    row_counts_by_level = []
    original_by_segment = line_dedup._by_segment

    def spy_by_segment(df):
        row_counts_by_level.append(df.count())
        return original_by_segment(df)

    monkeypatch.setattr(line_dedup, "_by_segment", spy_by_segment)
    rng = random.Random(2)
    order_ids = (
        "".join(rng.choices("0123\ufeff😀", k=rng.choice([4, 5, 5])))
        for _ in range(160)
    )
    texts = [f"Order {order_id} has been sent." for order_id in order_ids]
    assert_matches_brute_force(
        spark, [*texts, texts[0][:-1], texts[1] + "!!"], EditTolerance(), 8
    )
    assert row_counts_by_level[1] > 0


def test_keeps_first_line_per_cluster_and_blank_lines(spark):
    texts = [
        "All rights are reserved here.\n\nYes\nYes\n",
        "All right are reservd here.\n \nYet\nown words",
        "Yes\nAl right are reservd here!",
    ]
    actual = (
        remove_repeated_lines(create_documents_df(spark, make_numbered_docs(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.kept_text, row.removed_lines) for row in actual] == [
        ("All rights are reserved here.\n\nYes\n", [3]),
        (" \nYet\nown words", [0]),
        ("", [0, 1]),
    ]


def brute_force_representatives(lines: list[str]) -> set[str]:
    """Return the first line of each near-duplicate cluster.

    Checks all pairs of compatible length, pruning by character 5-gram overlap: one edit changes
    at most five 5-grams.
    """
    sorted_lines = sorted(set(lines), key=len)
    ngrams = [
        {line[start : start + 5] for start in range(len(line) - 4)}
        for line in sorted_lines
    ]
    edges = []
    for a, line in enumerate(sorted_lines):
        max_edits = len(line) // 10
        for b in range(
            a + 1, bisect_right(sorted_lines, len(line) + max_edits, key=len)
        ):
            if (
                max_edits
                and len(ngrams[a]) - len(ngrams[a] & ngrams[b]) <= 5 * max_edits
            ):
                if banded_distance(line, sorted_lines[b], max_edits) <= max_edits:
                    edges.append((a, b))
    cluster_by_line = dict(
        zip(
            sorted_lines,
            connected_component_labels(len(sorted_lines), edges),
            strict=True,
        )
    )
    return set({cluster_by_line[line]: line for line in reversed(lines)}.values())


def test_query_removes_duplicate_lines_and_preserves_the_rest(spark, sample_dir):
    texts_by_id = {
        row["doc_id"]: row["text"] or "" for row in read_table_rows(sample_dir)
    }
    actual = deduplicated_lines(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in actual) == sorted(texts_by_id)
    for row in actual:
        lines = enumerate(texts_by_id[row.doc_id].split("\n"))
        assert row.text == "\n".join(
            line for n, line in lines if n not in row.removed_lines
        )
    retained_lines = [
        line for row in actual for line in row.text.split("\n") if line.strip()
    ]
    lines = [
        line
        for _, text in sorted(texts_by_id.items())
        for line in text.split("\n")
        if line.strip()
    ]
    assert sorted(retained_lines) == sorted(brute_force_representatives(lines))


def test_two_edit_limit_retains_nearly_all_distinct_lines(spark, sample_dir):
    rows = read_table_rows(sample_dir)
    actual = remove_repeated_lines(
        create_documents_df(spark, rows), EditTolerance(max_edits=2)
    ).collect()
    retained_lines = [
        line for row in actual for line in row.kept_text.split("\n") if line.strip()
    ]
    unique_lines = {line for row in rows for line in (row["text"] or "").split("\n")}
    assert len(retained_lines) == len(set(retained_lines)) > 0.98 * len(unique_lines)


def test_handles_edge_cases_and_column_collisions(spark):
    rows = [
        *make_edge_case_docs(),
        make_doc(9999, generate_text(9006, 45_000)[:-1] + "!"),
    ]
    actual = records(
        remove_repeated_lines(
            with_colliding_columns(create_documents_df(spark, rows), "kept_text")
        )
    )
    emptied_rows = [rows[-1], make_doc(None, generate_text(9010, 70))]
    expected = [
        row | {"kept_text": "" if row in emptied_rows else row["text"] or ""}
        for row in rows
    ]
    assert_same_rows(only(actual, *expected[0]), expected)
    assert_colliding_columns_preserved(actual)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(create_documents_df(spark, [])).collect() == []
