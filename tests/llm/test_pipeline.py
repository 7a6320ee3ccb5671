"""Per-stage and end-to-end tests for the corpus pipeline."""

import pytest
from pyspark.sql.functions import col, length

import corpus_pipeline
from cartcast.llm.tables import checkpoint_frame, read_corpus_table
from tests.compare import rows
from tests.llm.corpus import generate_text, write_corpus


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_rows = [(n, generate_text(n, 400 + n)) for n in range(20)]
    # Deliberately corrupted texts and a synthetic email address.
    corrupted_rows = [
        (100 + n, generate_text(100 + n, 400 + n).replace(" ", " ### "))
        for n in range(10)
    ]
    injected_rows = [
        (200, "too short"),
        (201, clean_rows[1][1]),
        (202, clean_rows[2][1].replace(" ", "  ", 1)),
        (203, generate_text(203, 400) + " mail jo@mail.example.com"),
    ]
    labels = [(n, 1) for n, _ in clean_rows[5:]] + [
        (n, 0) for n, _ in corrupted_rows[3:]
    ]
    corpus_dir = write_corpus(
        tmp_path, clean_rows + corrupted_rows + injected_rows, labels
    )

    docs_df = source_df = read_corpus_table(spark, corpus_dir)
    dropped_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        previous_df, docs_df = docs_df, checkpoint_frame(
            stage(spark, docs_df, corpus_dir)
        )
        assert docs_df.dtypes == source_df.dtypes
        dropped_ids.append(
            [
                n
                for (n,) in rows(
                    previous_df.join(docs_df, "doc_id", "left_anti"), "doc_id"
                )
            ]
        )
    assert dropped_ids == [[*range(100, 110), 200], [1], [202], []]
    assert rows(docs_df.exceptAll(source_df), "doc_id", "text") == [
        (203, generate_text(203, 400) + " mail [EMAIL]")
    ]
    assert docs_df.filter(length("text") != col("n_chars")).isEmpty()
    _, pack = corpus_pipeline.STAGES[-1]
    assert rows(pack(spark, docs_df, corpus_dir), "doc_id") == rows(docs_df, "doc_id")


def test_handles_edge_case_rows(spark, odd_corpus):
    packed_df = corpus_pipeline.run(spark, odd_corpus).filter("piece = 0")
    assert [n for (n,) in rows(packed_df, "doc_id")] == [0, 6, 6, 15, 2**62, None]


def test_empty_corpus_returns_no_pieces(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()


def test_rejects_existing_output_path_before_running_any_stage(
    spark, odd_corpus, tmp_path, capsys
):
    with pytest.raises(SystemExit):
        corpus_pipeline.main(
            [odd_corpus, str(tmp_path), "--work", str(tmp_path / "work")]
        )
    assert "already exists" in capsys.readouterr().err
    assert not any(tmp_path.iterdir())
