"""Batch tokenisation with the `tokenizers` library, encoding each distinct word only once."""

import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from recordflow.llm.arrays import lengths_to_offsets, pack_binary, unpack
from recordflow.llm.plane_format import TOKEN_ID_DTYPE

# Maximum entry count and word length for each worker's token id cache (about 100 MB).
REMEMBERED_WORDS, REMEMBERED_LENGTH = 2**19, 40

_OTHER, _LETTER, _SIGN, _SPACE, _CONTROL_SPACE, _MAYBE_SPACE = range(6)


def _classify_byte(byte: int) -> int:
    if byte == 0x20:
        return _SPACE
    if 0x09 <= byte <= 0x0D:
        return _CONTROL_SPACE
    # Control characters and the UTF-8 lead bytes of non-ASCII whitespace.
    if byte < 0x20 or byte in (0xC2, 0xE1, 0xE2, 0xE3):
        return _MAYBE_SPACE
    if byte > 0x7F:
        return _OTHER
    return _LETTER if chr(byte).isalpha() else _SIGN


_BYTE_CLASSES = bytes(map(_classify_byte, range(256)))


class TextEncoder:
    """Produces the ids of `Tokenizer.encode(text, add_special_tokens=False)`, followed by `end_id`.

    A byte-level tokenizer never merges across pre-tokenizer word boundaries, so texts are split at
    guaranteed boundaries and each distinct segment is encoded once. With any other kind of
    tokenizer, and for texts that contain an added token, the whole text is a single segment.
    """

    def __init__(self, path: str, end_id: int):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._may_cut = _is_plain_byte_level(json.loads(Path(path).read_bytes()))
        self._remembered: dict[str, bytes] = {}
        self.end_id = end_id
        self.id_bits = max(
            end_id, *self._tokenizer.get_vocab().values(), 1
        ).bit_length()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        content, text_offsets = unpack(texts)
        split_offsets = self._cuts(texts, content, text_offsets)
        segments = (
            pack_binary(content, split_offsets).view(pa.string()).dictionary_encode()
        )
        ids, id_offsets = unpack(
            self._encode_parts(segments.dictionary).take(segments.indices)
        )
        offsets = (
            id_offsets[np.searchsorted(split_offsets, text_offsets)]
            // TOKEN_ID_DTYPE.itemsize
        )
        return (
            np.insert(ids.view(TOKEN_ID_DTYPE), offsets[1:], self.end_id),
            np.diff(offsets) + 1,
        )

    def _cuts(
        self, texts: pa.Array, content: np.ndarray, text_offsets: np.ndarray
    ) -> np.ndarray:
        is_boundary = np.zeros(len(content) + 1, bool)
        if self._may_cut:
            byte_classes = np.frombuffer(
                content.tobytes().translate(_BYTE_CLASSES), np.uint8
            )
            curr_class = byte_classes[:-1]
            next_class = byte_classes[1:]
            # The last whitespace character before a word is split from any preceding whitespace.
            is_text_start = np.zeros_like(is_boundary)
            is_text_start[text_offsets] = True
            before_word = (next_class <= _SIGN) & ~is_text_start[1:-1]
            is_boundary[:-2] = before_word & (
                (curr_class == _SPACE) | (curr_class == _CONTROL_SPACE)
            )
            is_boundary[1:-1] |= before_word & (curr_class == _CONTROL_SPACE)
            is_boundary[1:-1] |= (curr_class == _LETTER) & (next_class == _SIGN)
            for token in self._added:
                for text_idx in pc.indices_nonzero(
                    pc.match_substring(texts, token)
                ).to_pylist():
                    is_boundary[text_offsets[text_idx] : text_offsets[text_idx + 1]] = (
                        False
                    )
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _encode_parts(self, distinct_segments: pa.Array) -> pa.Array:
        segments = distinct_segments.to_numpy(zero_copy_only=False).tolist()
        encoded = list(map(self._remembered.get, segments))
        cache_misses = [idx for idx, ids in enumerate(encoded) if ids is None]
        if cache_misses:
            words = [segments[idx] for idx in cache_misses]
            tokens = self._tokenizer.encode(
                words, is_pretokenized=True, add_special_tokens=False
            )
            counts = np.bincount(
                np.array(tokens.word_ids, np.int64), minlength=len(cache_misses)
            )
            packed = pack_binary(
                np.array(tokens.ids, TOKEN_ID_DTYPE), lengths_to_offsets(counts)
            )
            for idx, word, ids in zip(
                cache_misses, words, packed.to_numpy(zero_copy_only=False)
            ):
                encoded[idx] = ids
                if (
                    len(word) <= REMEMBERED_LENGTH
                    and len(self._remembered) < REMEMBERED_WORDS
                ):
                    self._remembered[word] = ids
        return pa.array(encoded, pa.large_binary())


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        not config.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space", True)
    )
