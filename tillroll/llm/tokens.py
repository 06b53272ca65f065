"""Batch tokenization that encodes each distinct word only once."""

import json
import re
from array import array
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tillroll.llm.arrays import lengths_to_offsets
from tillroll.llm.words import iter_text_chunks

# A byte-level vocabulary maps these bytes to themselves, and the rest to code points from U+0100.
_PRINTABLE_BYTES = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_TO_UNICODE = {
    byte: 256 + n
    for n, byte in enumerate(b for b in range(256) if b not in _PRINTABLE_BYTES)
}

# Latin and Cyrillic letters after an optional space, which the pre-tokenizer never splits.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɿЀ-ѿ]+")

# The pre-tokenizer always splits before a run of whitespace. No UTF-8 whitespace character starts
# with any of these bytes.
_BEFORE_WHITE_SPACE = re.compile(rb"[!-~\xC3-\xE0\xE4-\xF4][\x80-\xBF]*(?=\s)")


class Fragments(NamedTuple):
    """Texts split into independently encodable fragments, with each text's fragment offsets."""

    parts: pa.DictionaryArray
    bounds: np.ndarray
    n_bytes: int


class Encoder:
    """Produces the same token ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    Special token strings in the input are encoded as ordinary text, and truncation is disabled.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._splits_at_words = _is_plain_byte_level(json.loads(tokenizer_json))

    def pieces(self, text: bytes) -> Iterator[bytes]:
        """Chunk a long text without changing its token ids, or yield it whole if no safe splits are known."""
        if not self._splits_at_words:
            return iter([text])
        return (
            chunk.text for chunk in iter_text_chunks(text, edge=_BEFORE_WHITE_SPACE)
        )

    def split(self, texts: list[bytes]) -> Fragments:
        data = np.frombuffer(b"".join(texts), np.uint8)
        text_offsets = lengths_to_offsets([len(text) for text in texts])
        is_boundary = (
            _word_boundaries(data, text_offsets)
            if self._splits_at_words
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[text_offsets] = True
        offsets = np.flatnonzero(is_boundary).astype(np.int32)
        fragments = pa.StringArray.from_buffers(
            len(offsets) - 1, *map(pa.py_buffer, (offsets, data))
        )
        n_bytes = data.nbytes + text_offsets.nbytes
        return Fragments(
            fragments.dictionary_encode(), offsets.searchsorted(text_offsets), n_bytes
        )

    def encode(
        self, batches: list[Fragments]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the flattened token ids and per-text offsets for each ``split`` result."""
        dictionaries = [fragments.parts.dictionary for fragments in batches]
        unified = pa.concat_arrays(dictionaries).dictionary_encode()
        ids_by_fragment = self._encode_each(unified.dictionary)
        for fragments, offset in zip(
            batches, lengths_to_offsets(list(map(len, dictionaries))), strict=False
        ):
            ids = ids_by_fragment.take(
                unified.indices[offset:].take(fragments.parts.indices)
            )
            yield ids.values.to_numpy(), ids.offsets.to_numpy()[
                fragments.bounds
            ].astype(np.int64)

    def _encode_each(self, fragments: pa.Array) -> pa.ListArray:
        tokenize_word = self._tokenizer.model.tokenize
        ids = array("I")
        offsets = array("i", [0])
        for start in range(0, len(fragments), 10_000):
            for fragment in fragments[start : start + 10_000].to_numpy(
                zero_copy_only=False
            ):
                if self._splits_at_words and _PLAIN_WORD.fullmatch(fragment):
                    byte_level_word = (
                        fragment.encode().decode("latin-1").translate(_BYTE_TO_UNICODE)
                    )
                    ids.extend([token.id for token in tokenize_word(byte_level_word)])
                else:
                    ids.extend(
                        self._tokenizer.encode(fragment, add_special_tokens=False).ids
                    )
                offsets.append(len(ids))
        return pa.ListArray.from_arrays(
            np.array(offsets, np.int32), np.array(ids, np.uint32)
        )


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and config["normalizer"] is None
        and all(token["special"] for token in config["added_tokens"])
    )


def _word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets where the byte-level pre-tokenizer is guaranteed to split.

    It splits after a run of letters, before a run of whitespace, and before the last character
    of that whitespace run. That character is attached to the next word only if it is a space.
    """
    is_letter = (data | 32) - 97 < 26
    lead, trail = data[:-1], data[1:]
    is_math_sign = (lead == 0xC3) & ((trail == 0x97) | (trail == 0xB7))
    is_two_byte_letter = ((lead - 0xC3 < 7) | (lead - 0xD0 < 2)) & ~is_math_sign
    is_letter[:-1] |= is_two_byte_letter
    is_letter[1:] |= is_two_byte_letter
    is_visible = is_letter | (data - 33 < 94)
    is_whitespace = (data == 32) | (data - 9 < 5)

    word_follows = np.append(is_visible, False)
    word_follows[text_offsets] = False
    is_last_whitespace = is_whitespace & word_follows[1:]
    is_boundary = np.append(is_last_whitespace, False)
    is_boundary[1:] |= is_last_whitespace & (data != 32)
    is_boundary[1:-1] |= (is_letter[:-1] & ~is_letter[1:] & (trail < 128)) | (
        is_visible[:-1] & is_whitespace[1:]
    )
    return is_boundary
