"""Exact SentencePiece BPE encoding (via backtracking) and decoding.

A sequence of pieces is the BPE encoding of its text if and only if every adjacent pair is the encoding of its own text
(Berglund and van der Merwe, 2023), so the encoder never runs merges over a whole text. It takes the longest
Aho-Corasick match at each position, validates it by replaying the merges for just that piece and the previous one, and
backtracks when no piece is valid. A bitfield of failed positions keeps the running time linear.

All three operators are row-wise column expressions that need no shuffle. Duplicate rows get identical results, other
columns are ignored, and empty input produces empty output.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from volute.llm.arrays import (
    binary_array,
    flatten_bytes,
    sizes_to_offsets,
    slice_batches,
)
from volute.llm.chunk_cache import ChunkCache

_SPACE_MARK = "▁"
_PAIR_CACHE_SIZE = 2**18
# The surrogateescape error handler maps invalid UTF-8 bytes to these code points.
_INVALID_BYTE_PATTERN = re.compile("[\udc80-\udcff]")
# Detects unsupported models: any normalisation changes this text, and non-BPE models encode it differently.
_PROBE_TEXT = " Unbelievably  ﬁne\ttokenizers:\né Ａ \U0001f9ec abracadabra thinginess interconnectedness "


@dataclass(frozen=True)
class PieceModel:
    """The vocabulary of a SentencePiece BPE model, with space markers replaced by plain spaces."""

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    end_id: int
    # Dummy prefix prepended to non-empty text: a single space or the empty string.
    prefix: str
    # Decoded bytes, indexed by token id.
    surfaces: list[bytes]

    @classmethod
    def load(cls, model_file: str) -> "PieceModel":
        """Load a model file. It must be a BPE model with byte fallback and no normalisation."""
        processor = SentencePieceProcessor(model_file=model_file)
        ids, scores, byte_ids, surfaces = {}, {}, [], []
        for token_id in range(len(processor)):
            piece = processor.id_to_piece(token_id).replace(_SPACE_MARK, " ")
            if processor.is_byte(token_id):
                byte_ids.append(token_id)
                surfaces.append(bytes([int(piece[1:-1], 16)]))
            elif processor.is_control(token_id) or processor.is_unknown(token_id):
                surfaces.append(processor.decode([token_id]).encode())
            else:
                ids[piece], scores[piece] = token_id, processor.get_score(token_id)
                surfaces.append(piece.encode())
        prefix = " " * processor.normalize("a").startswith(_SPACE_MARK)
        model = cls(ids, scores, byte_ids, processor.eos_id(), prefix, surfaces)
        probe = " ".join([_PROBE_TEXT, *list(ids)[:1000]])
        if len(byte_ids) != 256 or _Encoder(model)(pa.array([probe]))[
            0
        ].as_py() != processor.encode(probe, add_eos=True):
            raise ValueError(
                f"{model_file} is not a plain BPE model with byte fallback and without normalisation."
            )
        return model


def encode(text: Column, model: PieceModel) -> Column:
    """Encode text of any length as token ids followed by the EOS id. Null or empty text yields only the EOS id."""

    @F.arrow_udf("array<int>")
    def encode_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(_Encoder(model), slice_batches(batches))

    return encode_pieces(text.cast("string"))


def decode(ids: Column, model: PieceModel) -> Column:
    """Decode token ids to text. Null and control ids are skipped, and each invalid UTF-8 byte becomes U+FFFD."""

    @F.arrow_udf("string")
    def decode_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(_Decoder(model), batches)

    return decode_pieces(F.array_compact(ids.cast("array<int>")))


def round_trip(text: Column, model: PieceModel) -> Column:
    """Encode and decode text in a single UDF, returning a struct of the token `ids` and the `decoded` text."""

    @F.arrow_udf("ids array<int>, decoded string")
    def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = _Decoder(model)
        for ids in map(_Encoder(model), slice_batches(batches)):
            yield pa.StructArray.from_arrays([ids, decoder(ids)], ["ids", "decoded"])

    return encode_and_decode(text.cast("string"))


class _Encoder:
    def __init__(self, model: PieceModel) -> None:
        self._model = model
        # Single characters can always be encoded, via byte fallback if necessary, so the automaton omits them.
        self._matcher = ahocorasick.Automaton()
        self._shorter = {}
        for piece in (piece for piece in model.ids if len(piece) > 1):
            self._matcher.add_word(piece, (len(piece) - 1, piece))
            prefixes = (piece[:size] for size in range(len(piece) - 1, 1, -1))
            self._shorter[piece] = next(
                (prefix for prefix in prefixes if prefix in model.ids), piece[0]
            )
        self._matcher.make_automaton()
        self._may_follow = lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)
        self._cache = ChunkCache(self._encode_chunks)

        # Split texts into chunks between bytes that are never adjacent in any piece, since no merge can span them.
        data, offsets = flatten_bytes(pa.array(list(model.ids)))
        inner_positions = np.setdiff1d(
            np.arange(len(data)), offsets, assume_unique=True
        )
        self._is_cut = np.ones((256, 256), bool)
        self._is_cut[data[inner_positions - 1], data[inner_positions]] = self._is_cut[
            :, 0x80:0xC0
        ] = False

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = flatten_bytes(pc.replace_substring(texts, _SPACE_MARK, " "))
        if self._model.prefix:
            has_text = np.diff(offsets) > 0
            data = np.insert(data, offsets[:-1][has_text], ord(" "))
            offsets = offsets + sizes_to_offsets(has_text)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._is_cut.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = binary_array(data, chunk_offsets).view(pa.string())
        ids, offsets = self._cache.encode(
            chunks, np.searchsorted(chunk_offsets, offsets), self._model.end_id
        )
        return pa.ListArray.from_arrays(offsets, ids)

    def _encode_chunks(self, chunks: pa.StringArray) -> pa.ListArray:
        return pa.array(
            [*map(self._chunk_ids, chunks.to_numpy(zero_copy_only=False))],
            pa.list_(pa.int32()),
        )

    def _chunk_ids(self, chunk: str) -> list[int]:
        ids, vocabulary = [], self._model.ids
        for piece in self._backtrack(chunk):
            if piece in vocabulary:
                ids.append(vocabulary[piece])
            else:
                ids.extend(self._model.byte_ids[byte] for byte in piece.encode())
        return ids

    def _backtrack(self, chunk: str) -> list[str]:
        longest_matches = [*chunk, ""]
        for last_index, (distance_to_start, piece) in self._matcher.iter(chunk):
            longest_matches[last_index - distance_to_start] = piece

        size = len(chunk)
        is_valid_pair = self._may_follow
        get_shorter_prefix = self._shorter.get
        failed_positions = bytearray(size // 8 + 1)
        pieces = [""]
        position = 0
        piece = longest_matches[0]
        while position < size:
            end = position + len(piece)
            if not failed_positions[end >> 3] >> (end & 7) & 1 and is_valid_pair(
                pieces[-1], piece
            ):
                pieces.append(piece)
                position, piece = end, longest_matches[end]
                continue
            while not (piece := get_shorter_prefix(piece)):
                failed_positions[position >> 3] |= 1 << (position & 7)
                piece = pieces.pop()
                position -= len(piece)
        return pieces[1:]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Return whether BPE encodes `left + right` as those same pieces, merging by highest score, then leftmost."""
        get_score = self._model.scores.get
        no_merge_score = -math.inf
        parts, boundary = list(left + right), len(left)
        scores = [
            get_score(first + second, no_merge_score)
            for first, second in zip(parts, parts[1:])
        ]
        while scores and (best_score := max(scores)) > no_merge_score:
            index = scores.index(best_score)
            if index + 1 == boundary:
                return False
            boundary -= index < boundary
            parts[index] += parts.pop(index + 1)
            del scores[index]
            if index:
                scores[index - 1] = get_score(
                    parts[index - 1] + parts[index], no_merge_score
                )
            if index < len(scores):
                scores[index] = get_score(
                    parts[index] + parts[index + 1], no_merge_score
                )
        return len(parts) == 1 + bool(left)


class _Decoder:
    def __init__(self, model: PieceModel) -> None:
        self._surfaces = pa.array(model.surfaces, pa.large_binary())
        self._has_prefix = np.zeros(len(model.surfaces), bool)
        self._has_prefix[
            [
                token_id
                for piece, token_id in model.ids.items()
                if piece[0] == model.prefix
            ]
        ] = True

    def __call__(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().to_numpy()
        data, token_offsets = flatten_bytes(self._surfaces.take(ids))
        row_offsets = token_offsets[
            sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ]
        starts = row_offsets[:-1].copy()
        ends = row_offsets[1:]
        has_text = starts < ends
        starts[has_text] += self._has_prefix[
            ids[np.searchsorted(token_offsets, starts[has_text], "right") - 1]
        ]
        # Split at control ids so that the bytes on either side are never decoded as one character.
        control_offsets = token_offsets[1:][np.diff(token_offsets) == 0]
        texts = [
            "".join(
                _decode_utf8(part.tobytes())
                for part in np.split(
                    data[start:end], control_offsets[first:last] - start
                )
            )
            for start, end, first, last in zip(
                starts, ends, *np.searchsorted(control_offsets, [starts, ends])
            )
        ]
        return pa.array(texts, pa.string())


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _INVALID_BYTE_PATTERN.sub("�", data.decode(errors="surrogateescape"))
