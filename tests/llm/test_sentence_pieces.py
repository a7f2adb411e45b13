import hashlib

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tests.compare import assert_same_rows
from tests.llm.corpus import create_documents_df, make_edge_case_rows
from volute.llm import queries
from volute.llm.sentence_pieces import PieceModel, _Decoder, _Encoder, decode, encode


@pytest.fixture(scope="module")
def library(tokenizer_dir):
    return SentencePieceProcessor(
        model_file=f"{tokenizer_dir}/{queries.SENTENCEPIECE_MODEL}"
    )


@pytest.fixture(scope="module")
def model(tokenizer_dir):
    return PieceModel.load(f"{tokenizer_dir}/{queries.SENTENCEPIECE_MODEL}")


def test_encoder_matches_sentencepiece(library, model):
    encoder = _Encoder(model)
    pieces = st.lists(st.sampled_from(list(model.ids)), max_size=12).map("".join)
    runs = st.lists(
        st.tuples(st.sampled_from(" -=*.a▁\n#"), st.integers(1, 70)), max_size=4
    )
    texts = (
        st.text()
        | st.text("aeinrst ")
        | pieces
        | runs.map(lambda parts: "".join(c * n for c, n in parts))
    )

    @settings(deadline=None, database=None, max_examples=300)
    @given(st.lists(texts, min_size=1, max_size=8))
    def assert_encodings_match(batch):
        assert encoder(pa.array(batch)).to_pylist() == library.encode(
            batch, add_eos=True, num_threads=1
        )

    assert_encodings_match()


def test_decoder_matches_sentencepiece(library, model):
    decoder = _Decoder(model)
    ids = st.integers(0, 2) | st.integers(0, 270) | st.integers(0, len(library) - 1)

    @settings(deadline=None, database=None, max_examples=300)
    @given(st.lists(st.lists(ids, max_size=8), min_size=1, max_size=5))
    def assert_decodings_match(batch):
        assert decoder(pa.array(batch, pa.list_(pa.int32()))).to_pylist() == [
            library.decode(token_ids) for token_ids in batch
        ]

    assert_decodings_match()
    split_utf8_ids = [model.byte_ids[0xC3], model.end_id, model.byte_ids[0xA9]]
    assert decoder(pa.array([split_utf8_ids])).to_pylist() == [
        library.decode(split_utf8_ids)
    ]


def test_edge_case_round_trip_matches_sentencepiece(strained, library, model):
    rows = make_edge_case_rows() + [
        (70 + n, " " * n + "<s>word</s><unk>") for n in range(40)
    ]
    ids = encode(F.col("text"), model)
    round_trip_df = create_documents_df(strained, rows).select(
        "doc_id", ids, decode(ids, model)
    )
    expected = [
        (doc_id, library.encode(text or "", add_eos=True)) for doc_id, text in rows
    ]
    assert_same_rows(
        round_trip_df, [(doc_id, ids, library.decode(ids)) for doc_id, ids in expected]
    )


def test_null_ids_decode_to_empty_string(spark, model):
    ids_df = create_documents_df(
        spark,
        [(1, None), (2, [None, model.ids[" the"]])],
        "doc_id long, ids array<long>",
    )
    assert_same_rows(
        ids_df.select("doc_id", decode(F.col("ids"), model)), [(1, ""), (2, "the")]
    )


def test_sample_corpus_digests_match_sentencepiece(
    spark, sample_dir, sample_rows, library
):
    def compute_digests(ids):
        return (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, ids)), library.decode(ids))
        )

    encoded = [
        (doc_id, library.encode(text, add_eos=True)) for doc_id, text in sample_rows
    ]
    expected = [(doc_id, len(ids), *compute_digests(ids)) for doc_id, ids in encoded]
    assert_same_rows(queries.encode_sentence_pieces(spark, sample_dir), expected)


def test_empty_input_returns_no_rows(spark, model):
    assert (
        create_documents_df(spark, []).select(encode(F.col("text"), model)).collect()
        == []
    )
