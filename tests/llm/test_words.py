import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_TEXTS, get_shingles, split_words
from volute.llm.arrays import slice_batches
from volute.llm.words import shingle_sets, word_hashes

TEXTS = st.lists(
    st.none() | st.text("aAbé\x00 \n", max_size=60) | st.sampled_from(EDGE_CASE_TEXTS),
    min_size=1,
    max_size=6,
)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_hashes_are_equal_iff_words_are_equal(texts):
    hashes, offsets = word_hashes(pa.array(["cut off", *texts], pa.string())[1:])
    words = [word for text in texts for word in split_words(text)]
    assert np.diff(offsets).tolist() == [len(split_words(text)) for text in texts]
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 5))
def test_hashing_preserves_shingle_overlap(texts, width):
    hashes, offsets = shingle_sets(pa.array(texts, pa.string()), width)
    hashed = np.split(hashes, offsets[1:-1])
    expected = [get_shingles(text, width) for text in texts]
    assert [len(shingles) for shingles in hashed] == [
        len(shingles) for shingles in expected
    ]
    assert [len(set(a) & set(b)) for a in hashed for b in hashed] == [
        len(a & b) for a in expected for b in expected
    ]


def test_slice_batches_preserves_row_boundaries_and_order():
    texts = pa.array(["ab", None, "c" * 50, "", "de", "fgh"])
    batches = [batch.to_pylist() for batch in slice_batches([texts, texts[:0]], size=4)]
    assert batches == [["ab", None, "c" * 50], ["", "de", "fgh"]]
