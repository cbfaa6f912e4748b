from pathlib import Path

import pyarrow as pa
import pytest

import corpus_pipeline
from auditloom import cli
from auditloom.llm import lines, near_duplicates, packing
from auditloom.registry import get_area_queries
from auditloom.storage import materialize
from tests.llm.made_up import documents, prose, table, with_conflicting_columns
from tests.test_plans import fail_first_task_attempt

COLUMNS = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "source": pa.string(),
    "n_chars": pa.int64(),
}
FOOTER = "abc cab bac"


def write_corpus(spark, data_dir, texts, toxic_ids=()):
    rows = [
        (doc_id, text, "one" if doc_id % 7 else None, None, len(text or ""))
        for doc_id, text in texts.items()
    ]
    with_conflicting_columns(table(spark, rows + rows[:1], **COLUMNS)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    labels = [(doc_id, int(doc_id in toxic_ids)) for doc_id in texts if doc_id % 4]
    table(spark, labels, doc_id=pa.int64(), toxic=pa.int32()).write.parquet(
        f"{data_dir}/labels.parquet"
    )


@pytest.mark.usefixtures("tokenizer_dir")
def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    clean = {
        doc_id: prose(doc_id, 100) + f"\n{FOOTER}" * (doc_id < 12)
        for doc_id in range(60)
    }
    # "zorblat" is a placeholder for a toxic word.
    toxic = {
        doc_id: f"{prose(doc_id, 20)} zorblat {prose(-doc_id - 900, 20)}"
        for doc_id in range(100, 120)
    }
    non_alphabetic = {200: None, 201: "", 202: "12345 ?!"}
    duplicates = {300: clean[20].upper(), 301: clean[21] + " more", 302: prose(0, 100)}
    write_corpus(spark, tmp_path, clean | toxic | non_alphabetic | duplicates, toxic)

    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    expected_by_stage = [
        clean | toxic | duplicates,
        clean | duplicates,
        clean | duplicates,
        clean,
    ]
    for (_, stage), expected in zip(corpus_pipeline.STAGES, expected_by_stage):
        input_df, docs = docs, materialize(stage(spark, docs, str(tmp_path)))
        assert docs.dtypes == input_df.dtypes
        assert {
            row.doc_id
            for row in docs.filter("n_lines = 'mine' AND toxicity = 'mine'").collect()
        } == set(expected)
    assert all(
        (row.text, row.n_chars) == (prose(row.doc_id, 100), len(row.text))
        for row in docs.collect()
    )
    chunks_df = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).filter(
        "start = 0"
    )
    assert sorted(chunk.doc_id for chunk in chunks_df.collect()) == list(clean)


@pytest.mark.usefixtures("tokenizer_dir")
def test_handles_empty_corpus(spark, tmp_path):
    write_corpus(spark, tmp_path, {})
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


@pytest.mark.usefixtures("tokenizer_dir")
def test_run_leaves_only_final_output_in_checkpoint_dir(spark, tmp_path):
    write_corpus(
        spark, tmp_path, {doc_id: prose(doc_id % 8, 50) for doc_id in range(12)}
    )
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.glob("intermediate-*"))
    chunks_df = corpus_pipeline.run(spark, str(tmp_path))
    assert len(set(checkpoint_dir.glob("intermediate-*")) - existing_paths) == 1
    assert {chunk.doc_id for chunk in chunks_df.collect()} == set(range(8))
    assert spark.read.parquet(f"{tmp_path}/documents.parquet").count() == 13


def test_task_retries_do_not_change_results(spark, tokenizer_dir):
    rows = [
        (doc_id, f"{prose(doc_id % 30, 80)} {doc_id}\n{FOOTER}") for doc_id in range(60)
    ]

    def deduplicate_and_pack(docs):
        deduplicated_df = near_duplicates.deduplicate(lines.drop_frequent_lines(docs))
        return packing.pack(
            deduplicated_df, f"{tokenizer_dir}/byte_bpe_50k.json"
        ).collect()

    docs = materialize(documents(spark, rows))
    assert sorted(deduplicate_and_pack(fail_first_task_attempt(docs))) == sorted(
        baseline := deduplicate_and_pack(docs)
    )
    assert {chunk.doc_id for chunk in baseline} == set(range(30))


def test_queries_are_exposed_as_cli_commands(spark, sample_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)
    commands = get_area_queries("llm")
    output_path = str(tmp_path / "result")
    assert len(commands) == 10
    assert (
        cli.main(["license_mentions", sample_dir, "--save", output_path], commands) == 0
    )
    assert spark.read.parquet(output_path).filter("n_base > 0").count() > 0
