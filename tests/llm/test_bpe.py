import json
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    sort_rows,
    random_words,
    table,
)
from touchline.llm.bpe import (
    SHORT_WORD_LENGTH,
    BytePairEncoder,
    decode_documents,
    encode_documents,
)
from touchline.llm.jobs import BYTE_TOKENIZER, WORD_TOKENIZER
from touchline.llm.tokens import WordCache, load_tokenizer, read_tokenizer

parametrize_tokenizers = pytest.mark.parametrize(
    "name", [WORD_TOKENIZER, BYTE_TOKENIZER]
)
EDGE_CASE_FRAGMENTS = st.sampled_from(
    [
        *" \n\t.,'!1aŹ  Σİß\x1f",
        "  ",
        "'s",
        "'LL",
        "the",
        "aaaa",
        "<|endoftext|>",
        "<|startoftext|>",
    ]
)


@cache
def encoders(name):
    tokenizer_json = read_tokenizer(name)
    encoder = BytePairEncoder(json.loads(tokenizer_json))
    return load_tokenizer(tokenizer_json), encoder, WordCache(encoder, max_bytes=500)


def unpack_token_ids(column):
    return [np.frombuffer(ids, "<u4").tolist() for ids in column]


@parametrize_tokenizers
@settings(deadline=None, max_examples=200)
@given(
    texts=st.lists(
        st.lists(EDGE_CASE_FRAGMENTS | st.text(max_size=4), max_size=20).map("".join),
        max_size=4,
    )
)
def test_token_ids_match_reference_tokenizer(name, texts):
    reference, encoder, cached_encoder = encoders(name)
    expected = [reference.encode(text).ids for text in texts]
    assert (
        unpack_token_ids(encoder(pa.array(texts, pa.string())).to_pylist()) == expected
    )
    assert (
        unpack_token_ids(cached_encoder(pa.array(texts, pa.string())).to_pylist())
        == expected
    )


@parametrize_tokenizers
def test_tied_ranks_merge_left_to_right_in_short_and_long_words(name):
    reference, encoder, _ = encoders(name)
    long_words = (
        "a" * 20_000,
        "ha" * 10_000,
        "!" * 20_000,
        "".join(random_words(1, 5000)),
    )
    texts = [
        word[:length]
        for word in long_words
        for length in (*range(1, 12), SHORT_WORD_LENGTH, SHORT_WORD_LENGTH + 1, 20_000)
    ]
    assert unpack_token_ids(encoder(pa.array(texts)).to_pylist()) == [
        reference.encode(text).ids for text in texts
    ]


@parametrize_tokenizers
def test_document_encoding_and_decoding_match_reference_tokenizer(spark, name):
    rows = [*EDGE_CASE_ROWS, (1, " ".join(random_words(1, 50_000)))]
    reference = encoders(name)[0]
    actual = decode_documents(
        encode_documents(make_corpus(spark, rows), name), name
    ).collect()
    expected_ids = [(doc_id, reference.encode(text or "").ids) for doc_id, text in rows]
    assert sort_rows(
        (row.doc_id, row.n_tokens, *unpack_token_ids([row.token_ids]), row.decoded)
        for row in actual
    ) == sort_rows(
        (doc_id, len(ids), ids, reference.decode(ids, skip_special_tokens=False))
        for doc_id, ids in expected_ids
    )


def test_decoding_handles_nulls_unknown_ids_and_incomplete_utf8(spark):
    reference = encoders(BYTE_TOKENIZER)[0]
    ids = [reference.encode("🙂").ids[0], 4_000_000, 995]
    encoded_df = table(
        spark, [(np.array(ids, "<u4").tobytes(),), (None,)], token_ids=pa.binary()
    )
    assert [
        row.decoded for row in decode_documents(encoded_df, BYTE_TOKENIZER).collect()
    ] == [reference.decode(ids), ""]


def test_rejects_unsupported_tokenizer_configs():
    config = json.loads(read_tokenizer(BYTE_TOKENIZER))
    with pytest.raises(ValueError, match="must be unset"):
        BytePairEncoder(config | {"model": config["model"] | {"dropout": 0.1}})
    with pytest.raises(ValueError, match="byte-level"):
        BytePairEncoder(config | {"pre_tokenizer": {"type": "Whitespace"}})


def test_empty_input_returns_no_rows(spark):
    assert (
        decode_documents(
            encode_documents(make_corpus(spark, []), WORD_TOKENIZER), WORD_TOKENIZER
        ).collect()
        == []
    )
