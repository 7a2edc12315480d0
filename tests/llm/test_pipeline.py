from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, random_words
from touchline.llm.bpe import decode_documents
from touchline.llm.jobs import WORD_TOKENIZER


def test_pipeline_applies_every_stage(spark, tmp_path):
    original = random_words("original", 200)
    question = random_words("question", 20)
    unique_passage = random_words("own", 150)
    clean_docs = {doc_id: random_words(doc_id, 100) for doc_id in range(10, 40)} | {
        40: random_words("long", 20_000)
    }
    stage_cases = {
        1: original,
        2: [*original[:-1], "edit"],
        3: unique_passage + original[50:110],
        4: random_words("leak", 100) + question,
        5: random_words("short", 49),
    }
    rows = [
        (doc_id, " ".join(words))
        for doc_id, words in (stage_cases | clean_docs).items()
    ]
    make_corpus(spark, [*rows, *rows[-3:], *EDGE_CASE_ROWS]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [" ".join(question)]}),
        tmp_path / "benchmark.parquet",
    )
    labels = [{"doc_id": doc_id, "quality": 1, "toxic": 0} for doc_id in range(10, 25)]
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")

    decoded = decode_documents(
        corpus_pipeline.run(spark, str(tmp_path)), WORD_TOKENIZER
    ).collect()
    actual = [
        (row.doc_id, row.decoded.replace(" ", "").replace("</w>", " ").split())
        for row in decoded
    ]
    assert sorted(actual) == [(1, original), (3, unique_passage), *clean_docs.items()]


def test_empty_input_passes_through_every_stage(spark, tmp_path):
    make_corpus(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    pq.write_table(
        pa.table({"item_id": [1], "text": ["a question"]}),
        tmp_path / "benchmark.parquet",
    )
    pq.write_table(
        pa.table({"doc_id": [1], "quality": [1], "toxic": [0]}),
        tmp_path / "labels.parquet",
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_intermediate_output_is_deleted_after_next_stage_is_written(
    spark, tmp_path, monkeypatch
):
    input_paths, exists_by_stage = [], []

    def passthrough_stage(spark, docs, tables_dir):
        input_paths.append(Path(urlparse(docs.inputFiles()[0]).path))
        exists_by_stage.append([path.exists() for path in input_paths])
        return docs

    make_corpus(spark, [(1, "text")]).write.parquet(str(tmp_path / "documents.parquet"))
    monkeypatch.setattr(corpus_pipeline, "STAGES", [("pass_on", passthrough_stage)] * 4)
    assert corpus_pipeline.run(spark, str(tmp_path)).select(
        "doc_id", "text"
    ).collect() == [(1, "text")]
    assert exists_by_stage[-1] == [True, False, False, True]
    assert [path.exists() for path in input_paths] == [True, False, False, False]
