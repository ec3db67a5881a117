"""Test cross-parsing against substring search, and language predictions on held-out documents."""

import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gustline.llm.cross_parsing import BLOCK_BYTES, compile_parser, count_phrases
from gustline.llm.language_id import (
    SampleBounds,
    identify_language,
    language_predictions,
    sample_references,
)
from tests.llm.support import (
    SYLLABLES,
    assert_colliding_columns_preserved,
    make_doc,
    create_documents_df,
    make_edge_case_docs,
    generate_text,
    read_table_rows,
    with_colliding_columns,
)
from tests.support import records

LABELLED_DOCS = [
    make_doc(n, generate_text(n, 90, lang), lang=lang)
    for n, lang in enumerate([*SYLLABLES] * 12)
]


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def brute_force_phrase_count(text: bytes, reference: bytes) -> int:
    num_phrases = start = 0
    while start < len(text):
        stop = start + 1
        while (
            stop < len(text)
            and stop % BLOCK_BYTES
            and text[start : stop + 1] in reference
        ):
            stop += 1
        num_phrases, start = num_phrases + 1, stop
    return num_phrases


@settings(deadline=None, database=None, max_examples=60)
@given(
    st.text("abé", max_size=60),
    st.lists(st.text("abcé", max_size=30), min_size=1, max_size=4),
)
def test_automaton_phrase_counts_match_brute_force(reference, samples):
    texts = [sample.encode() * repeats for sample in samples for repeats in (1, 40)]
    actual = count_phrases(texts, [compile_parser(reference.encode())])
    assert actual[:, 0].tolist() == [
        brute_force_phrase_count(t, reference.encode()) for t in texts
    ]


def test_held_out_accuracy(spark, sample_dir):
    docs_by_id = {row["doc_id"]: row for row in read_table_rows(sample_dir)}
    predictions = language_predictions(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(docs_by_id)
    assert all(
        row.held_out == is_held_out(row.doc_id) and 0 <= row.score <= 1
        for row in predictions
    )
    eval_rows = [
        r
        for r in predictions
        if r.held_out and docs_by_id[r.doc_id]["lang"] and docs_by_id[r.doc_id]["text"]
    ]
    assert sum(
        row.lang_pred == docs_by_id[row.doc_id]["lang"] for row in eval_rows
    ) > 0.98 * len(eval_rows)


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        row | {"lang": "leak"} if is_held_out(row["doc_id"]) else row
        for row in LABELLED_DOCS
    ]
    create_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    predictions = language_predictions(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [row.lang_pred for row in predictions] == [
        row["lang"] for row in LABELLED_DOCS
    ]


def test_reference_sampling_is_bounded_and_ignores_order_and_duplicates(spark):
    bounds = SampleBounds(total_bytes=3000)
    references = sample_references(create_documents_df(spark, LABELLED_DOCS), bounds)
    assert [len(text) for text in references.values()] == [1000] * 3
    duplicated_df = create_documents_df(
        spark, LABELLED_DOCS[::-1] + LABELLED_DOCS[:1] * 50
    )
    assert sample_references(duplicated_df, bounds) == references
    with pytest.raises(ValueError, match="more than 2 languages"):
        sample_references(duplicated_df, SampleBounds(languages=2))


def test_ties_are_broken_alphabetically(spark):
    identical_references = {"zz": b" ba ko ", "aa": b" ba ko "}
    prediction = identify_language(
        create_documents_df(spark, [make_doc(1, "bako")]), identical_references
    ).first()
    assert (prediction.lang_pred, prediction.score) == ("aa", 0.5)


def test_handles_edge_cases_and_column_collisions(spark):
    references = sample_references(
        with_colliding_columns(
            create_documents_df(spark, LABELLED_DOCS + make_edge_case_docs()), "slot"
        )
    )
    docs_df = with_colliding_columns(
        create_documents_df(spark, make_edge_case_docs()), "score"
    )
    predictions = records(identify_language(docs_df, references))
    assert len(predictions) == len(make_edge_case_docs())
    for row in predictions:
        if not any(map(str.isalpha, row["text"] or "")):
            assert (row["lang_pred"], row["score"]) == ("und", 0)
        else:
            assert row["lang_pred"] in ({row["lang"]} if row["lang"] else SYLLABLES)
    assert_colliding_columns_preserved(predictions)


def test_handles_empty_input_and_empty_references(spark):
    assert sample_references(create_documents_df(spark, [])) == {}
    assert (
        identify_language(create_documents_df(spark, []), {"xa": b" ba "}).collect()
        == []
    )
    assert (
        identify_language(create_documents_df(spark, LABELLED_DOCS[:1]), {})
        .first()
        .lang_pred
        == "und"
    )
