"""Integration tests for the corpus pipeline stages."""

import corpus_pipeline
from tests.llm.corpus import documents, make_edge_case_rows, read_sample_rows
from tests.llm.test_minhash import brute_force_dedup
from tests.llm.test_packing import validate_and_count_sequences
from tests.support import frame


def test_each_stage_processes_previous_stage_output(spark, sample_dir, tmp_path):
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    outputs = []
    schema = docs_df.schema
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.schema == schema
        stage(spark, docs_df, sample_dir).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        outputs.append(docs_df.collect())
    filtered, exact_deduped, fuzzy_deduped = (
        {row.doc_id: row.text for row in rows} for rows in outputs[:3]
    )

    labels = read_sample_rows(sample_dir, "labels")
    assert (
        sum((row["doc_id"] in filtered) != row["quality"] for row in labels)
        <= len(labels) / 100
    )
    assert set(exact_deduped) == set(
        {filtered[doc_id]: doc_id for doc_id in sorted(filtered, reverse=True)}.values()
    )
    assert set(fuzzy_deduped) == {
        row[0] for row in brute_force_dedup(exact_deduped.items(), 5) if row[3]
    }
    assert len(filtered) > len(exact_deduped) > len(fuzzy_deduped)
    assert {row.doc_id for row in outputs[3]} == set(fuzzy_deduped)
    assert validate_and_count_sequences(outputs[3], 2048) < len(fuzzy_deduped)


def test_handles_edge_case_rows_with_conflicting_columns_and_no_labels(spark, tmp_path):
    documents(spark, make_edge_case_rows()).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    frame(spark, "doc_id long, quality int", []).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    first_pieces_df = corpus_pipeline.run(spark, str(tmp_path)).filter("piece = 0")
    assert first_pieces_df.count() == len(
        {text or "" for _, text in make_edge_case_rows()}
    )


def test_each_stage_handles_empty_input(spark, sample_dir):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents(spark, []), sample_dir).count() == 0
