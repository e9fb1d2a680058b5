from collections import Counter

import pytest

import corpus_pipeline
from staysift.frames import create_local_dataframe
from staysift.sources.stored import StoredTable
from tests.llm.support import documents, create_edge_case_documents, prose
from tests.support import Stopped, stop_at_write


@pytest.fixture(autouse=True)
def trained_once(monkeypatch, tagger):
    monkeypatch.setattr(corpus_pipeline, "fit_tagger", lambda docs: tagger)


def write_documents(docs_df, path):
    docs_df.write.parquet(f"{path}/documents.parquet")
    benchmark_df = create_local_dataframe(
        docs_df.sparkSession, [(0, prose("item", 30))], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_pipeline_applies_all_stages_and_resumes_after_failure(spark, tmp_path):
    # The email address is synthetic test data.
    dirty_texts = [
        "这是一个虚构的句子",
        prose(0).upper(),
        f"{prose('host')} {prose('item', 30)}",
        f"{prose('letter')} jo@example.org",
    ]
    rows = [(i, prose(i), "en", "ab"[i % 2]) for i in range(60)]
    rows += [(100 + i, text, None, "b") for i, text in enumerate(dirty_texts)]
    docs_df = documents(spark, rows)
    input_dir = write_documents(docs_df, tmp_path)
    output_dir = str(tmp_path / "out")
    with stop_at_write("decontamination"), pytest.raises(Stopped):
        corpus_pipeline.run(spark, input_dir, output_dir)
    mixed_rows = corpus_pipeline.run(spark, input_dir, output_dir).collect()

    stage_tables = [
        StoredTable(spark, f"{output_dir}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    for table, remaining_ids in zip(
        stage_tables, ([101, 102, 103], [102, 103], [103], [103]), strict=True
    ):
        assert table.latest().number == 0 and table.read().dtypes == docs_df.dtypes
        assert sorted(row.doc_id for row in table.read().collect()) == [
            *range(60),
            *remaining_ids,
        ]
    redacted_row = next(row for row in mixed_rows if row.doc_id == 103)
    assert redacted_row.text.endswith(" <EMAIL>") and redacted_row.n_chars == len(
        redacted_row.text
    )
    assert Counter(row.source for row in mixed_rows) == {"a": 20, "b": 41}


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_preserves_columns(
    spark, tmp_path, name, stage
):
    docs_df = create_edge_case_documents(spark)
    result_df = stage(spark, docs_df, write_documents(docs_df, tmp_path))
    rows = result_df.collect()
    assert result_df.columns == docs_df.columns
    assert {(row.score, row.row, row.key, row.accepted) for row in rows} == {
        ("mine",) * 4
    }
    assert len(rows) == {"language": 6, "near_duplicates": 7, "mixing": 17}.get(
        name, 11
    )


def test_empty_corpus_returns_empty_mix(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_documents(documents(spark, []), tmp_path)
    ).isEmpty()
