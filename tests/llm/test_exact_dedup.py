"""Test Grace hash deduplication against SQL, using small hash tables to force bucket overflow."""

import pytest

from gustline.llm import exact_dedup, sql
from gustline.llm.exact_dedup import (
    HashTableLimits,
    exact_duplicates,
    find_first_occurrences,
    mark_exact_duplicates,
)
from gustline.operators import joins
from tests.llm.support import (
    assert_colliding_columns_preserved,
    make_doc,
    create_documents_df,
    make_numbered_docs,
    make_edge_case_docs,
    only,
    run_sql_on_documents,
    read_table_rows,
    with_colliding_columns,
)
from tests.support import assert_same_rows, records

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def assert_matches_sql(actual: list[dict], input_rows: list[dict]) -> None:
    assert_same_rows(
        only(actual, *RESULT_COLUMNS),
        only(run_sql_on_documents(sql.EXACT_DUPLICATES, input_rows), *RESULT_COLUMNS),
    )


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_sql_on_documents(sql.EXACT_DUPLICATES, read_table_rows(sample_dir))
    assert_same_rows(exact_duplicates(spark, sample_dir), expected)


def test_hash_collisions_are_resolved_by_byte_comparison():
    assert find_first_occurrences([b"a", b"b", b"a", b"", b"b"], [-7] * 5) == [
        0,
        1,
        0,
        3,
        1,
    ]


def test_text_is_not_normalised_and_null_equals_empty_string(spark):
    rows = make_numbered_docs(["a b", "a  b", "A b", "a b", None, "", "é", "e\u0301"])
    actual = {
        row.doc_id: row.keep_id
        for row in mark_exact_duplicates(create_documents_df(spark, rows)).collect()
    }
    assert actual == {0: 3, 1: 1, 2: 2, 3: 3, 4: 5, 5: 5, 6: 6, 7: 7}


def test_handles_edge_cases_and_column_collisions(spark):
    actual = records(
        mark_exact_duplicates(
            with_colliding_columns(
                create_documents_df(spark, make_edge_case_docs()), "kept", "KEEP_ID"
            )
        )
    )
    assert_matches_sql(actual, make_edge_case_docs())
    assert_colliding_columns_preserved(actual)


@pytest.mark.parametrize(
    ("table", "broadcast_rows"),
    [(HashTableLimits(records=32), 1000), (HashTableLimits(text_bytes=1), 0)],
)
def test_hot_key_is_repartitioned_until_buckets_fit(
    spark, monkeypatch, table, broadcast_rows
):
    spill_levels = []
    original_spill = exact_dedup._spill
    monkeypatch.setattr(
        exact_dedup,
        "_spill",
        lambda df, level: spill_levels.append(level) or original_spill(df, level),
    )
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    num_copies = 700 if broadcast_rows else 40
    rows = make_numbered_docs(
        ["hot"] * num_copies + [f"text {n % 20}" for n in range(30)]
    )
    rows += [make_doc(5000, "twin")] * 40
    assert_matches_sql(
        records(mark_exact_duplicates(create_documents_df(spark, rows), table)), rows
    )
    assert spill_levels[:2] == [0, 1]


def test_empty_input_returns_no_rows(spark):
    assert mark_exact_duplicates(create_documents_df(spark, [])).collect() == []
