"""64-bit hashing of words and word shingles.

Text is split into words on ASCII whitespace, with A-Z lowercased. Two distinct words or shingles collide with
probability 2^-64.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from volute.llm.arrays import (
    sliding_uint64,
    flatten_bytes,
    mix64,
    sizes_to_offsets,
    parent_indices_and_positions,
)

WHITE_SPACE = b" \t\n\v\f\r"
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of the word hashes of all texts, in order, and each text's offset into it."""
    data, offsets = flatten_bytes(pc.ascii_lower(texts))
    data = np.insert(data, offsets, ord(" "))
    in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    starts, ends = (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T
    sizes = ends - starts
    chunks = sliding_uint64(data)

    hashes = (
        mix64(chunks[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])
        + sizes.astype(np.uint64) * _HASH_MULTIPLIER
    )
    long_word_indices = np.flatnonzero(sizes > 8)
    tail_chunk_counts = (sizes[long_word_indices] - 1) // 8
    parent_indices, positions = parent_indices_and_positions(tail_chunk_counts)
    word_indices = long_word_indices[parent_indices]
    byte_offsets = 8 * (positions + 1)
    tail_chunks = (
        chunks[starts[word_indices] + byte_offsets]
        & _LOW_BYTE_MASKS[np.minimum(sizes[word_indices] - byte_offsets, 8)]
    )
    hashes[long_word_indices] += np.add.reduceat(
        mix64(tail_chunks + mix64(byte_offsets)),
        sizes_to_offsets(tail_chunk_counts)[:-1],
    )
    return mix64(hashes), np.searchsorted(starts, offsets + np.arange(len(offsets)))


def shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's distinct shingle hashes, and each text's offset into it.

    A text with fewer than `shingle_size` words yields one shingle of all its words; a text with no words yields none.
    """
    hashes, word_offsets = word_hashes(texts)
    word_counts = np.diff(word_offsets)
    padded = np.insert(hashes, np.repeat(word_offsets[1:], shingle_size), 0)
    window_hashes = padded[:-shingle_size].copy()
    for shift in range(1, shingle_size):
        window_hashes *= _HASH_MULTIPLIER
        window_hashes += padded[shift : shift - shingle_size]

    shingle_counts = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    text_indices, positions = parent_indices_and_positions(shingle_counts)
    shingles = mix64(
        window_hashes[
            sizes_to_offsets(word_counts + shingle_size)[text_indices] + positions
        ]
    )
    offsets = sizes_to_offsets(shingle_counts)
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    is_first_occurrence = (positions == 0) | (shingles != np.roll(shingles, 1))
    return shingles[is_first_occurrence], sizes_to_offsets(is_first_occurrence)[offsets]
