"""Encoders built from a `tokenizers` JSON definition. Each returns a flat array of token ids and per-text offsets."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from volute.llm.arrays import binary_array, flatten_bytes, sizes_to_offsets
from volute.llm.chunk_cache import ChunkCache

_WORDS_PER_CALL = 256
_IS_ASCII_LETTER = np.array(
    [chr(byte).isascii() and chr(byte).isalpha() for byte in range(256)]
)
# Words made up of Latin-1 letters, for which normalisation is just lowercasing.
_PLAIN_WORD_PATTERN = "^[A-Za-zÀ-ÖØ-öø-ÿ]+$"
_PROBE_TEXT = "It's  a TEST,\tÉtude Straße... é ΟΔΟΣ 3.14, (x.y) 日本語\n"


class TextEncoder:
    """Encodes each text by passing it to the tokenizer in full."""

    def __init__(self, tokenizer_json: str, eos_id: int) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._end_id = eos_id

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False)
            for text in texts.to_pylist()
        )
        ids = [
            np.array([*encoding.ids, self._end_id], np.int32) for encoding in encodings
        ]
        return np.concatenate(ids), sizes_to_offsets(
            [len(sequence) for sequence in ids]
        )


class WordEncoder(TextEncoder):
    """Produces the same ids as `TextEncoder` many times faster by caching the encoding of each distinct word.

    Requires a byte-level BPE tokenizer that uses an end-of-word suffix, ignores case and whitespace, and splits letters
    from punctuation. Other tokenizers raise `ValueError`.
    """

    def __init__(self, tokenizer_json: str, eos_id: int) -> None:
        super().__init__(tokenizer_json, eos_id)
        self._cache = ChunkCache(self._encode_chunks)
        self._bare = Tokenizer(self._tokenizer.model)
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._bare.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), byte_level]
        )
        suffix = getattr(self._bare.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(len(vocabulary), bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        probe = pa.array(
            [
                _PROBE_TEXT
                + " ".join(
                    map(str, self._tokenizer.get_added_tokens_decoder().values())
                )
            ]
        )
        if not suffix or not np.array_equal(self(probe)[0], super().__call__(probe)[0]):
            raise ValueError("This tokenizer can't encode a text word by word.")

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        # Split off trailing full stops and commas and lowercase initial capitals to improve the cache hit rate.
        data, offsets = flatten_bytes(texts)
        punct_positions = np.flatnonzero((data == ord(".")) | (data == ord(",")))
        punct_positions = punct_positions[_IS_ASCII_LETTER[data[punct_positions - 1]]]
        data = np.insert(data, punct_positions, ord(" "))
        offsets = offsets + np.searchsorted(punct_positions, offsets)
        upper_positions = np.flatnonzero((data >= ord("A")) & (data <= ord("Z")))
        data[upper_positions[np.isin(data[upper_positions - 1], list(b" \n"))]] += ord(
            "a"
        ) - ord("A")
        words = pc.ascii_split_whitespace(binary_array(data, offsets).view(pa.string()))
        return self._cache.encode(words.values, words.offsets.to_numpy(), self._end_id)

    def _encode_chunks(self, chunks: pa.StringArray) -> pa.ListArray:
        is_plain = pc.match_substring_regex(chunks, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        plain_words = pc.utf8_lower(chunks.filter(is_plain))
        other_chunks = chunks.filter(~is_plain)
        encoded_batches = [
            encode(
                group[start : start + _WORDS_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            for encode, group in (
                (self._encode_other, other_chunks),
                (self._encode_plain, plain_words),
            )
            for start in range(0, len(group), _WORDS_PER_CALL)
        ]
        ids, counts = map(np.concatenate, zip(*encoded_batches))
        return pa.ListArray.from_arrays(sizes_to_offsets(counts), ids).take(
            np.argsort(np.argsort(is_plain, kind="stable"))
        )

    def _encode_plain(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = np.array(self._bare.encode_batch_fast([" ".join(words)])[0].ids, np.int32)
        return ids, np.diff(np.flatnonzero(self._ends_word[ids]), prepend=-1)

    def _encode_other(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoding = self._tokenizer.encode(
            chunks, is_pretokenized=True, add_special_tokens=False
        )
        chunk_indices = np.array(encoding.word_ids, np.int64)
        return np.array(encoding.ids, np.int32), np.bincount(
            chunk_indices, minlength=len(chunks)
        )
