import json
import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, sort_rows, random_words
from touchline.llm.elias_fano import EliasFano
from touchline.llm.jobs import BYTE_TOKENIZER, WORD_TOKENIZER
from touchline.llm.token_files import TokenFile, read_token_files, write_token_files
from touchline.llm.tokens import (
    supports_wordwise_encoding,
    load_tokenizer,
    read_tokenizer,
    unpack_ids,
)
from touchline.sources.task_files import create_file

ROWS = [
    (100 - n, " ".join(random_words(n, 5 * n)) + ".\n\n  The end,  \n")
    for n in range(60)
] + EDGE_CASE_ROWS


@given(st.lists(st.integers(0, 3) | st.integers(0, 2**50), min_size=1, max_size=600))
def test_elias_fano_round_trip(gaps):
    values = np.cumsum(gaps)
    encoded = EliasFano.from_bytes(EliasFano.encode(values).to_bytes())
    assert encoded.take(np.arange(len(values))[::-1]).tolist() == values[::-1].tolist()


def test_elias_fano_stays_near_space_bound_with_large_gap():
    gaps = np.random.default_rng(0).integers(1, 2000, 50_000)
    gaps[20_000] = 10**7
    values = np.cumsum(gaps)
    encoded = EliasFano.encode(values)
    assert 8 * len(encoded.to_bytes()) / len(values) < 2.25 + math.log2(
        values[-1] / len(values)
    )
    assert (encoded.take(np.arange(len(values))) == values).all()
    with pytest.raises(IndexError):
        encoded.take([len(values)])
    with pytest.raises(ValueError, match="never fall"):
        EliasFano.encode([2, 1])


@pytest.mark.parametrize(
    ("name", "end_id"), [(BYTE_TOKENIZER, 0), (WORD_TOKENIZER, 70_000)]
)
def test_token_files_match_tokenizer_output_in_doc_id_order(
    spark, tmp_path, name, end_id
):
    rows = [*ROWS, (500, " ".join(random_words(0, 60_000)))]
    tokenizer = load_tokenizer(read_tokenizer(name))
    assert (
        write_token_files(make_corpus(spark, rows), str(tmp_path), name, end_id).count()
        > 1
    )
    (tmp_path / "tokens-left-by-a-lost-task.bin").write_bytes(
        b"not listed in the index"
    )

    actual = (
        read_token_files(spark, str(tmp_path))
        .withColumn("token_ids", unpack_ids("token_ids"))
        .collect()
    )
    actual.sort(key=lambda row: row.start)
    expected = [
        (doc_id, [*tokenizer.encode(text or "").ids, end_id]) for doc_id, text in rows
    ]
    assert sort_rows((row.doc_id, row.token_ids) for row in actual) == sort_rows(
        expected
    )
    assert [row.doc_id for row in actual] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert [row.start for row in actual] == [
        0,
        *np.cumsum([row.n_tokens for row in actual[:-1]]),
    ]


def test_reads_single_document_and_rerun_overwrites_corpus(spark, tmp_path):
    write_token_files(make_corpus(spark, ROWS), str(tmp_path), BYTE_TOKENIZER, 0)
    (entry,) = write_token_files(
        make_corpus(spark, [(4, "Hello world")]), str(tmp_path), BYTE_TOKENIZER, 0
    ).collect()
    assert [row.doc_id for row in read_token_files(spark, str(tmp_path)).collect()] == [
        4
    ]

    data = (tmp_path / entry.file).read_bytes()
    assert np.frombuffer(data, "<u2", 3).tolist() == [15496, 995, 0]
    _, (token_ids,) = TokenFile(pa.BufferReader(data)).read(0, 1)
    assert np.frombuffer(token_ids.as_py(), "<u4").tolist() == [15496, 995, 0]
    with pytest.raises(ValueError, match="Not a whole"):
        TokenFile(pa.BufferReader(data[2:]))


def test_file_is_not_committed_when_task_fails(tmp_path):
    with pytest.raises(InterruptedError), create_file(
        str(tmp_path / "tokens.bin")
    ) as file:
        file.write(b"half")
        raise InterruptedError
    assert not (tmp_path / "tokens.bin").exists()


def test_wordwise_encoding_is_limited_to_compatible_tokenizers():
    config = json.loads(read_tokenizer(BYTE_TOKENIZER))
    assert supports_wordwise_encoding(config) and supports_wordwise_encoding(
        json.loads(read_tokenizer(WORD_TOKENIZER))
    )
    for override in ({"add_prefix_space": True}, {"use_regex": False}):
        assert not supports_wordwise_encoding(
            config | {"pre_tokenizer": config["pre_tokenizer"] | override}
        )
    assert not supports_wordwise_encoding(config | {"normalizer": {"type": "Strip"}})


def test_empty_input_writes_no_token_files(spark, tmp_path):
    assert (
        write_token_files(
            make_corpus(spark, []), str(tmp_path), BYTE_TOKENIZER, 0
        ).collect()
        == []
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []
