"""The insult, the benchmark item and the copies here are made up for the tests."""

import pytest

import corpus_pipeline
from riskloom.llm.sentence_pieces import decode_pieces
from riskloom.llm.tables import SCHEMAS, read_corpus_table
from riskloom.sizing import create_small_dataframe
from riskloom.storage import write_table
from tests.llm.corpus import make_text, with_extra_columns

PASSAGE = make_text(1001, 60)
ITEM = make_text(1002, 20)


def write_input_tables(spark, data_dir, texts=(), labels=(), benchmark_items=()):
    documents = [
        (doc_id, text, None, "web", text and len(text) or None)
        for doc_id, text in texts
    ]
    for name, rows in {
        "documents": documents,
        "labels": labels,
        "benchmark": benchmark_items,
    }.items():
        create_small_dataframe(spark, rows, SCHEMAS[name]).coalesce(2).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


@pytest.fixture(scope="module")
def stage_outputs(spark, tmp_path_factory):
    texts = [(n, make_text(n, 30) + " blorf blorf" * (n % 4 == 0)) for n in range(120)]
    texts += [
        (200, f"{PASSAGE}\n{make_text(200, 30)}"),
        (201, f"{make_text(201, 30)}\n{PASSAGE}"),
        (202, PASSAGE),
    ]
    texts += [
        (300, make_text(300, 200)),
        (301, make_text(300, 199)),
        (302, make_text(300, 198)),
    ]
    texts += [
        (400, f"{make_text(400, 30_000)} {ITEM}"),
        (500, None),
        (501, ""),
        (None, "no id"),
        texts[1],
    ]
    labels = [(n, 1, int(n % 4 == 0)) for n in range(100)]
    data_dir = write_input_tables(
        spark, tmp_path_factory.mktemp("corpus"), texts, labels, [(1, ITEM)]
    )

    outputs = {"input": (docs := read_corpus_table(spark, data_dir, "documents"))}
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        conflicting_df = with_extra_columns(
            docs, "score", "n_runs", "class_id", "contaminated", "token_ids"
        )
        outputs[name] = docs = write_table(
            stage(spark, conflicting_df, data_dir), f"{data_dir}/{name}"
        )
    return outputs


def test_each_stage_drops_only_expected_documents(stage_outputs):
    ids = [
        {row.doc_id for row in df.select("doc_id").collect()}
        for df in stage_outputs.values()
    ]
    dropped = [before - after for before, after in zip(ids, ids[1:])]
    assert dropped == [set(range(0, 120, 4)), {202}, {301, 302}, {400}, set()]


def test_intermediate_stages_preserve_document_schema(stage_outputs):
    *dfs, _ = stage_outputs.values()
    assert all(df.dtypes == stage_outputs["input"].dtypes for df in dfs)


def test_tokenized_output_excludes_removed_lines(stage_outputs):
    assert stage_outputs["decontamination"].filter(
        "doc_id = 201"
    ).first().n_chars == len(make_text(201, 30))
    texts = dict(
        decode_pieces(stage_outputs["sentencepiece"]).select("doc_id", "text").collect()
    )
    assert (texts[200], texts[201], texts[500]) == (
        f"{PASSAGE}\n{make_text(200, 30)}",
        make_text(201, 30),
        "",
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_input_tables(spark, tmp_path)).collect() == []
    )
