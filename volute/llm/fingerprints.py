"""Document fingerprints by context-triggered piecewise hashing (Kornblum, 2006).

Text is split into chunks wherever a rolling hash of the last seven bytes falls below a threshold. Boundaries depend
only on local content, so an edit changes only the chunks it touches. Each chunk contributes one signature character.
The fingerprint format is `size:signature:signature`, for chunks of about `size` and `2 * size` bytes respectively.

Both public functions are row-wise column expressions with no shuffle: duplicate rows get equal results, other columns
are ignored, and empty input gives an empty result.
"""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from volute.llm.arrays import sliding_uint64, flatten_bytes, mix64, slice_batches

WINDOW_BYTES = 7
MIN_BLOCK_SIZE = 3
# Target chunk count. The block size is chosen to yield roughly 50-100% of it.
SIGNATURE_LENGTH = 64
_BASE64 = np.frombuffer(
    f"{string.ascii_uppercase}{string.ascii_lowercase}{string.digits}+/".encode(),
    np.uint8,
)


def fingerprint(text: Column) -> Column:
    """Compute the fingerprint of the full text, without truncation. Null is treated as empty and gives `3::`."""

    @F.arrow_udf("string")
    def piecewise_hash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in slice_batches(batches):
            data, offsets = flatten_bytes(texts)
            yield pa.array(
                [_compute_fingerprint(text) for text in np.split(data, offsets[1:-1])]
            )

    return piecewise_hash(text.cast("string"))


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the similarity of two fingerprints, from 0 to 1, or null if either is null.

    The score is one minus the signatures' edit distance divided by the longer signature's length, maximised over their
    common block sizes. Texts too different in length to share a block size score 0.
    """
    (left_size, left_fine, left_coarse), (right_size, right_fine, right_coarse) = (
        _parse_fingerprint(left),
        _parse_fingerprint(right),
    )
    return (
        F.when(
            left_size == right_size,
            F.greatest(
                _edit_similarity(left_fine, right_fine),
                _edit_similarity(left_coarse, right_coarse),
            ),
        )
        .when(left_size == 2 * right_size, _edit_similarity(left_fine, right_coarse))
        .when(2 * left_size == right_size, _edit_similarity(left_coarse, right_fine))
        .when(left_size != right_size, 0.0)
    )


def _parse_fingerprint(value: Column) -> tuple[Column, Column, Column]:
    block_size, fine, coarse = (
        F.split_part(value, F.lit(":"), F.lit(part)) for part in (1, 2, 3)
    )
    return block_size.cast("long"), fine, coarse


def _edit_similarity(left: Column, right: Column) -> Column:
    return 1 - F.levenshtein(left, right) / F.greatest(
        F.length(left), F.length(right), F.lit(1)
    )


def _compute_fingerprint(text: np.ndarray) -> str:
    if not len(text):
        return f"{MIN_BLOCK_SIZE}::"
    windows = sliding_uint64(
        np.concatenate([np.zeros(WINDOW_BYTES - 1, np.uint8), text])
    )[: len(text)]
    rolling_hashes = mix64(windows & np.uint64(256**WINDOW_BYTES - 1))

    block_size = MIN_BLOCK_SIZE
    while block_size * SIGNATURE_LENGTH < len(text):
        block_size *= 2
    fine = _compute_signature(rolling_hashes, block_size)
    coarse = _compute_signature(rolling_hashes, 2 * block_size)
    # Repetitive text has few distinct windows and may trigger too few boundaries at the initial block size.
    while len(fine) < SIGNATURE_LENGTH // 8 and block_size > MIN_BLOCK_SIZE:
        block_size //= 2
        fine, coarse = _compute_signature(rolling_hashes, block_size), fine
    return f"{block_size}:{fine}:{coarse}"


def _compute_signature(rolling_hashes: np.ndarray, block_size: int) -> str:
    """Hash each chunk to one character, merging adjacent chunks if there are far more than expected."""
    starts = np.append(
        0, np.flatnonzero(rolling_hashes[:-1] < np.uint64(2**64 // block_size)) + 1
    )
    starts = starts[:: -(-len(starts) // (2 * SIGNATURE_LENGTH))]
    return (
        _BASE64[np.add.reduceat(rolling_hashes, starts) % np.uint64(64)]
        .tobytes()
        .decode()
    )
