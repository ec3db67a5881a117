"""Test Stupid Backoff scoring against reference SQL and hand-computed scores."""

import math

import pytest

from gustline.llm import lm_scoring, sql
from gustline.llm.lm_scoring import language_model_scores, score_documents
from gustline.session import session_settings
from tests.llm.support import (
    create_documents_df,
    make_numbered_docs,
    make_edge_case_docs,
    generate_text,
    run_sql_on_documents,
    read_table_rows,
    with_colliding_columns,
)
from tests.support import assert_same_rows, physical_plan


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_sql_on_documents(
        sql.LANGUAGE_MODEL_SCORES, read_table_rows(sample_dir)
    )
    assert_same_rows(language_model_scores(spark, sample_dir), expected)


def test_scores_each_backoff_level_against_reference_corpus(spark):
    corpus_df = create_documents_df(
        spark, make_numbered_docs(["a b c", "A b d", "c d"])
    )
    actual = score_documents(
        create_documents_df(spark, make_numbered_docs(["a b c d a z"])), corpus_df
    ).first()
    expected_scores = [2 / 8, 2 / 2, 1 / 2, 0.4 * 1 / 2, 0.4**2 * 2 / 8, 0.4**2 * 1 / 8]
    assert (actual.n_words, actual.n_unknown, actual.n_full_matches) == (6, 1, 1)
    assert actual.log10_score == pytest.approx(math.log10(math.prod(expected_scores)))
    assert actual.perplexity == pytest.approx(math.prod(expected_scores) ** (-1 / 6))


def test_scoring_uses_leave_one_out_counts(spark):
    docs_df = create_documents_df(
        spark, make_numbered_docs(["spam " * 50, "a b a b", "a b"])
    )
    actual = score_documents(docs_df, order=2).orderBy("doc_id").collect()
    assert [(row.n_unknown, row.n_full_matches) for row in actual] == [
        (50, 0),
        (0, 2),
        (0, 1),
    ]


def test_handles_edge_cases_and_column_collisions_across_blocks(spark):
    rows = [
        *make_edge_case_docs(),
        *make_numbered_docs(generate_text(n % 30, 1 + n) for n in range(60)),
    ]
    docs_df = with_colliding_columns(create_documents_df(spark, rows), "n_words")
    expected = run_sql_on_documents(sql.LANGUAGE_MODEL_SCORES, rows)
    assert_same_rows(score_documents(docs_df, block_bytes=600), expected)


def test_aggregation_and_join_reuse_ngram_shuffle(spark):
    docs_df = create_documents_df(
        spark, make_numbered_docs(generate_text(n, 50) for n in range(6))
    )
    packed_df = lm_scoring._build_blocks(docs_df, 100, counted=True, scored=True)
    blocks_df = lm_scoring.materialize(
        packed_df.selectExpr("*", "doc_ids[0] AS block"), "blocks"
    )
    with session_settings(spark, lm_scoring._SETTINGS):
        counts_df = lm_scoring._corpus_counts(blocks_df, order=1, partitions=4)
        assert counts_df.collect()
    final_plan = physical_plan(counts_df).partition("Initial Plan")[0]
    assert final_plan.count("FileScan") == final_plan.count("ReusedExchange") == 1


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_handles_empty_input_and_blank_texts(spark, texts):
    actual = score_documents(
        create_documents_df(spark, make_numbered_docs(texts))
    ).collect()
    assert [row[1:] for row in actual] == [(0, 0, 0, 0.0, None)] * len(texts)
