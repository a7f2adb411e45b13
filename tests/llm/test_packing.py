import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.compare import assert_same_rows
from tests.llm.corpus import create_documents_df, make_edge_case_rows
from volute.functions.arrow import create_local_df
from volute.llm import chunk_cache, queries
from volute.llm.packing import (
    assemble_sequences,
    tokenize_into_pieces,
    pack_pieces,
    compute_packing_patterns,
)
from volute.llm.tokenizing import TextEncoder, WordEncoder


def expected_pieces(rows, tokenizer_file, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for start in range(0, len(ids), capacity):
            piece = ids[start : start + capacity]
            yield doc_id, start, len(piece), len(ids), piece.tobytes()


def check_sequence_lengths(packed, capacity):
    """Assert that sequences have no gaps and fit within capacity, then return their token counts."""
    lengths = defaultdict(int)
    for piece in sorted(packed, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    assert (
        sorted(lengths) == list(range(len(lengths)))
        and max(lengths.values()) <= capacity
    )
    return list(lengths.values())


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 16), max_size=60))
def test_packing_patterns_match_shortest_pack_first(lengths):
    packs = []
    for length in sorted(lengths, reverse=True):
        packs.sort()
        packs.append(
            length + (packs.pop(0) if packs and packs[0] + length <= 16 else 0)
        )
    patterns = [
        pattern
        for pattern, count in compute_packing_patterns(Counter(lengths), 16)
        for _ in range(count)
    ]
    assert sorted(map(sum, patterns)) == sorted(packs)
    assert sorted(length for pattern in patterns for length in pattern) == sorted(
        lengths
    )


def test_packs_entire_sample_corpus_with_little_padding(
    spark, sample_dir, sample_rows, tokenizer_dir
):
    packed = queries.pack_sequences(spark, sample_dir).collect()
    expected = expected_pieces(sample_rows, f"{tokenizer_dir}/word_bpe_49k.json", 2048)
    assert_same_rows(
        [row[:5] for row in packed],
        [(*row[:3], zlib.crc32(row[4]), row[3]) for row in expected],
    )
    assert np.mean(check_sequence_lengths(packed, 2048)) > 0.98 * 2048


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_edge_case_pieces_match_reference_tokenizer(
    strained, tokenizer_dir, monkeypatch, name, by_word
):
    monkeypatch.setattr(chunk_cache, "_CACHE_BYTES", 100)
    rows = make_edge_case_rows() + [
        (70 + n, "It's ΟΔΟΣ<|endoftext|>next ́ don't 'S 2024") for n in range(150)
    ]
    pieces = tokenize_into_pieces(
        create_documents_df(strained, rows), f"{tokenizer_dir}/{name}", 512, 1, by_word
    )
    assert_same_rows(pieces, expected_pieces(rows, f"{tokenizer_dir}/{name}", 512))


def test_word_encoder_matches_text_encoder(tokenizer_dir):
    tokenizer_json = Path(tokenizer_dir, "word_bpe_49k.json").read_text()
    word_encoder = WordEncoder(tokenizer_json, 1)
    text_encoder = TextEncoder(tokenizer_json, 1)
    parts = st.sampled_from(
        [*" \n.,'sSAÉÿßİ\u0301\xa01!", "<|endoftext|>", "<|ENDOFTEXT|>"]
    ) | st.text(max_size=3)

    @settings(deadline=None, database=None, max_examples=300)
    @given(
        st.lists(st.lists(parts, max_size=12).map("".join), min_size=1, max_size=4).map(
            pa.array
        )
    )
    def assert_encodings_match(texts):
        assert all(map(np.array_equal, word_encoder(texts), text_encoder(texts)))

    assert_encodings_match()
    with pytest.raises(ValueError, match="word by word"):
        WordEncoder(Path(tokenizer_dir, "byte_bpe_50k.json").read_text(), 1)


def test_packing_skewed_lengths_is_independent_of_partitioning(strained):
    rows = [(n % 250, 3 if n % 2 else 1 + n % 10, "old", "mine") for n in range(400)]
    pieces = create_local_df(
        strained, rows, "doc_id long, length long, offset string, rank string"
    )
    packed = pack_pieces(pieces, 10).collect()
    assert sum(check_sequence_lengths(packed, 10)) == sum(row[1] for row in rows) and {
        row.rank for row in packed
    } == {"mine"}
    assert_same_rows(pack_pieces(pieces.repartition(5), 10), packed)


def test_assemble_sequences_concatenates_and_pads_token_ids(spark):
    rows = [
        (len(ids), np.array(ids, "<u4").tobytes())
        for ids in ([1, 2, 3], [4], [5, 6, 7, 8, 9])
    ]
    sequences = assemble_sequences(
        pack_pieces(create_local_df(spark, rows, "length long, ids binary"), 5),
        5,
        pad_id=77,
    )
    assert [
        (np.frombuffer(row.ids, "<u4").tolist(), row.offsets)
        for row in sorted(sequences.collect())
    ] == [
        ([5, 6, 7, 8, 9], [0]),
        ([1, 2, 3, 4, 77], [0, 3]),
    ]


def test_rejects_piece_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="from 1 to 4"):
        pack_pieces(create_local_df(spark, [(5,)], "length long"), 4)


def test_empty_input_returns_no_pieces(spark, tokenizer_dir):
    assert (
        pack_pieces(
            queries.tokenize_documents(create_documents_df(spark, []), tokenizer_dir),
            2048,
        ).count()
        == 0
    )
