"""Test quality metrics against a Python reference, and filter decisions against held-out labels."""

import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit

from gustline.llm.quality import (
    jensen_shannon,
    evaluate_quality,
    language_references,
    quality_verdicts,
)
from gustline.operators import joins
from tests.llm.support import (
    assert_colliding_columns_preserved,
    make_doc,
    create_documents_df,
    make_numbered_docs,
    make_edge_case_docs,
    only,
    generate_text,
    read_table_rows,
    with_colliding_columns,
)
from tests.support import assert_same_rows, physical_plan, records, work_done

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def base_counts(row: dict) -> dict:
    text = row["text"] or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    return {
        "doc_id": row["doc_id"],
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 20
        or 100 * len(repeated_positions) > 30 * len(words),
    }


def assert_base_counts(actual: list[dict], input_rows: list[dict]) -> None:
    expected = [base_counts(row) for row in input_rows]
    assert_same_rows(only(actual, *expected[0]), expected)
    assert all(row["kept"] is False for row in actual if row["base_failed"])


@pytest.mark.parametrize(
    ("counts", "reference", "distance"),
    [
        ([3, 1], [0.75, 0.25], 0),
        ([5, 0], [0.0, 1.0], 1),
        ([1, 0], [0.5, 0.5], 0.5579230),
    ],
)
def test_jensen_shannon_matches_known_distances(spark, counts, reference, distance):
    actual = (
        spark.range(1).select(jensen_shannon(lit(counts), lit(reference))).first()[0]
    )
    assert actual == pytest.approx(distance, abs=1e-6)


def test_query_computes_counts_and_rejects_low_quality_docs_without_python_udfs(
    spark, sample_dir
):
    result_df = quality_verdicts(spark, sample_dir)
    assert not re.search("Python|Arrow|Pandas", physical_plan(result_df))
    actual = records(result_df)
    assert_base_counts(actual, read_table_rows(sample_dir))

    labels_by_id = {
        row["doc_id"]: row["quality"] for row in read_table_rows(sample_dir, "labels")
    }
    outcomes = [
        (labels_by_id.get(row["doc_id"]), row["kept"])
        for row in actual
        if not row["base_failed"]
    ]
    assert outcomes.count((1, False)) < 0.02 * outcomes.count((1, True))
    assert outcomes.count((0, True)) < 0.15 * outcomes.count((0, False))


def test_histogram_filters_reject_outliers_and_exempt_short_texts(spark):
    rows = [
        *make_numbered_docs(generate_text(n, 300) for n in range(30)),
        make_doc(100, generate_text(100, 300).upper()),
        make_doc(101, generate_text(101, 300, "xb")),
        make_doc(102, generate_text(102, 30, "xb")),
        make_doc(103, generate_text(103, 300).upper(), lang="rare"),
        make_doc(104, generate_text(104, 300, "xb"), lang=None),
    ]
    actual = {
        row.doc_id: row
        for row in evaluate_quality(create_documents_df(spark, rows)).collect()
    }
    assert {doc_id for doc_id, row in actual.items() if not row.kept} == {100, 101}
    assert actual[101].char_distance < 0.15 < actual[100].char_distance
    assert actual[103].char_distance is actual[104].word_distance is None


def test_handles_edge_cases_and_column_collisions(spark):
    ngram = "a b c d e f g h"
    boundary_texts = ["x " * 8, "x " * 9, f"{ngram} 1 {ngram}", f"{ngram} {ngram[:-2]}"]
    rows = [
        *make_edge_case_docs(),
        *make_numbered_docs([*boundary_texts, "l\n \nl\nl\r\n \nl"]),
    ]
    actual = records(
        evaluate_quality(
            with_colliding_columns(
                create_documents_df(spark, rows), "kept", "common_words"
            )
        )
    )
    assert_base_counts(actual, rows)
    assert_colliding_columns_preserved(actual)


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(create_documents_df(spark, [])).collect() == []


def test_rare_words_are_not_shuffled(spark, tmp_path):
    # Synthetic corpus: 16 common words and 100,000 words that occur only once.
    common_text = " ".join(f"common{i}" for i in range(16))
    texts = (
        " ".join([common_text] * 9 + [f"rare{n}-{k}" for k in range(1000)])
        for n in range(100)
    )
    docs_df = create_documents_df(spark, make_numbered_docs(texts))
    with work_done(spark, tmp_path) as metrics:
        (reference,) = language_references(docs_df).collect()
    assert reference.common_words == sorted(common_text.split())
    assert 0 < metrics["rows_shuffled"] < 30_000


@pytest.mark.parametrize(
    ("slots", "broadcast_rows"), [(4096, 10_000), (64, 10_000), (64, 0)]
)
def test_common_words_are_exact_despite_hash_collisions(
    spark, monkeypatch, slots, broadcast_rows
):
    monkeypatch.setattr("gustline.llm.quality.WORD_SLOTS", slots)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    # Synthetic language with a uniform word distribution.
    uniform_rows = [
        make_doc(n, " ".join(f"w{k}-{n}" for k in range(900)), lang="flat")
        for n in range(6)
    ]
    rows = [
        *make_edge_case_docs(),
        *make_numbered_docs(generate_text(n, 40 + n) for n in range(30)),
        *uniform_rows,
    ]
    weights_by_lang = defaultdict(Counter)
    for row in rows:
        words = WORD.findall(row["text"] or "")
        for word in words if len(words) >= 20 else []:
            weights_by_lang[row["lang"]][word] += math.ceil(1_000_000 / len(words))

    references = language_references(create_documents_df(spark, rows)).collect()

    assert sorted(reference.lang for reference in references) == ["flat", "xa"]
    for reference in references:
        word_weights = weights_by_lang[reference.lang]
        top_words = [
            word
            for _, word in sorted(
                (-weight, word) for word, weight in word_weights.items()
            )[:16]
        ]
        shares = [word_weights[word] / word_weights.total() for word in top_words]
        assert reference.common_words == top_words
        assert reference.word_shares == pytest.approx(
            [*shares, 1 - sum(shares)], rel=1e-12
        )
