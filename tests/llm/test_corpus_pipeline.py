"""Test each corpus pipeline stage on the output of the previous stage."""

from collections import Counter

import corpus_pipeline
from gustline.sources.workspace import materialize
from tests.llm.support import (
    assert_colliding_columns_preserved,
    make_doc,
    create_documents_df,
    make_numbered_docs,
    make_edge_case_docs,
    generate_text,
    with_colliding_columns,
)
from tests.support import records


def count_doc_ids(rows: list[dict]) -> Counter:
    return Counter(row["doc_id"] for row in rows)


def test_each_stage_removes_only_expected_content(spark):
    passage = generate_text(50, 60)
    long_text = generate_text(51, 3000)
    clean_rows = make_numbered_docs(generate_text(n, 150) for n in range(10))
    rows = [
        *clean_rows,
        *make_edge_case_docs(),
        *make_numbered_docs([generate_text(52, 99)] * 3, first_id=20),
        *make_numbered_docs([long_text, long_text + " more"], first_id=30),
        *make_numbered_docs(
            [
                f"{generate_text(53, 200)}<{passage}>",
                f"[{passage}]{generate_text(54, 200)}",
            ],
            first_id=40,
        ),
        make_doc(42, passage),
    ]
    docs_df = with_colliding_columns(
        create_documents_df(spark, rows), "score", "kept", "kept_text", "fingerprint"
    )
    input_dtypes = docs_df.dtypes
    removed_by_stage = []
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        docs_df = materialize(stage(spark, docs_df, "unused"), name)
        assert docs_df.dtypes == input_dtypes
        previous_rows, rows = rows, records(docs_df)
        removed_by_stage.append(count_doc_ids(previous_rows) - count_doc_ids(rows))

    expected = [[9001, 9002, 9003, 9004, None], [20, 21, 9007, None], [31], [42]]
    assert removed_by_stage == [Counter(ids) for ids in expected]
    texts_by_id = {row["doc_id"]: row["text"] for row in rows}
    assert (texts_by_id[40], texts_by_id[41]) == (
        f"{generate_text(53, 200)}<>",
        f"[]{generate_text(54, 200)}",
    )
    assert all(texts_by_id[row["doc_id"]] == row["text"] for row in clean_rows)
    assert all(row["n_chars"] == len(row["text"]) for row in rows)
    assert_colliding_columns_preserved(rows)
    assert (
        count_doc_ids(records(pack(spark, docs_df, "unused"))).keys()
        == texts_by_id.keys()
    )


def test_language_filter_without_labels_keeps_docs_containing_letters(spark):
    docs_df = create_documents_df(
        spark, [make_doc(1, "word", lang=None), make_doc(2, "123", lang=None)]
    )
    assert [
        row.doc_id
        for row in corpus_pipeline.keep_identified(spark, docs_df, "").collect()
    ] == [1]


def test_empty_input_returns_no_rows(spark, tmp_path):
    create_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
