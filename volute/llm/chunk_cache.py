"""Cached chunk-level encoding, for tokenizers that encode each chunk independently of its context."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Limits memory per task. A cache that exceeds this size is cleared, which costs time but does not affect results.
_CACHE_BYTES = 24 * 2**20


class ChunkCache:
    """Per-task cache of token IDs by chunk, since most words in a text have been seen before."""

    def __init__(self, encode_fn: Callable[[pa.StringArray], pa.ListArray]) -> None:
        self._encode = encode_fn
        self._forget()

    def encode(
        self, chunks: pa.StringArray, offsets: np.ndarray, eos_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts given as offsets into `chunks`, appending `eos_id` to each. Return token IDs and offsets."""
        if self._chunks.nbytes + self._ids.nbytes > _CACHE_BYTES:
            self._forget()
        n_cached = len(self._chunks)
        # Dictionary encoding preserves first-seen order, so cached chunks keep their indices.
        dict_encoded = pc.dictionary_encode(pa.concat_arrays([self._chunks, chunks]))
        self._chunks = dict_encoded.dictionary
        if len(self._chunks) > n_cached:
            self._ids = pa.concat_arrays(
                [self._ids, self._encode(self._chunks[n_cached:])]
            )
        token_ids = self._ids.take(dict_encoded.indices[n_cached:])
        bounds = token_ids.offsets.to_numpy()[offsets].astype(np.int64)
        return np.insert(
            token_ids.values.to_numpy(), bounds[1:], eos_id
        ), bounds + np.arange(len(bounds))

    def _forget(self) -> None:
        self._chunks, self._ids = pa.array([], pa.string()), pa.array(
            [], pa.list_(pa.int32())
        )
