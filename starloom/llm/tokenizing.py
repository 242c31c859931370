"""Encode a text column to token ids using a ``tokenizers`` definition."""

from __future__ import annotations

import json
import re

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from starloom.llm.arrays import lengths_to_offsets, distinct
from starloom.llm.texts import binary_column, get_utf8_buffers

# Lookup table by byte value: True if no whitespace character starts with that byte in UTF-8.
_IS_WORD_START = (np.arange(256) > ord(" ")) & ~np.isin(
    np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3]
)
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
_WORDS_PER_CALL = 128


class Encoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, in the narrowest dtype that fits.

    Most words repeat. If no token can span two words, each distinct word is encoded only once per call, and the ids of
    the first ``remembered_words`` distinct words are cached for later calls.
    """

    def __init__(self, definition: str, remembered_words: int = 500_000):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self.vocabulary_size = max(vocabulary.values()) + 1
        self.id_type = np.dtype("<u2" if self.vocabulary_size <= 1 << 16 else "<u4")
        self._by_word = _respects_word_boundaries(json.loads(definition))
        # A byte-level vocabulary represents each byte as one character.
        self._token_bytes = np.zeros(self.vocabulary_size, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._remembered_words = remembered_words
        self._known_words = self._known_ids = pa.array([b""])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offsets into them. Nulls are treated as empty."""
        data, offsets = get_utf8_buffers(texts)
        if not self._by_word:
            return self._encode_each(binary_column(data, offsets))

        split_offsets = distinct(
            np.concatenate(
                [_word_starts(data), _word_ends(data), offsets], dtype=np.int32
            )
        )
        ids, word_offsets = get_utf8_buffers(
            self._look_up(binary_column(data, split_offsets))
        )
        return (
            ids.view(self.id_type),
            word_offsets[np.searchsorted(split_offsets, offsets)]
            // self.id_type.itemsize,
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids as bytes. Words are indexed in first-seen order, so cached indices are stable."""
        num_cached = len(self._known_words)
        dict_encoded = pa.concat_arrays([self._known_words, words]).dictionary_encode()
        ids = pa.concat_arrays(
            [self._known_ids, self._encode_words(dict_encoded.dictionary[num_cached:])]
        )
        self._known_words, self._known_ids = (
            column[: self._remembered_words]
            for column in (dict_encoded.dictionary, ids)
        )
        return ids.take(dict_encoded.indices[num_cached:])

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode many words per tokenizer call, then split the ids by word using each token's byte length."""
        data, offsets = get_utf8_buffers(words)
        continues_batch = np.isin(offsets, _word_starts(data)) & (
            np.arange(len(offsets)) % _WORDS_PER_CALL != 0
        )
        ids, _ = self._encode_each(binary_column(data, offsets[~continues_batch]))
        return binary_column(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )

    def _encode_each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        # Encode one text per call so the library does not start threads that compete with Spark tasks.
        encodings = (
            self._tokenizer.encode_batch_fast(
                [text.as_py().decode()], add_special_tokens=False
            )
            for text in texts
        )
        id_arrays = [np.array(encoding.ids, self.id_type) for [encoding] in encodings]
        return np.concatenate(
            [np.empty(0, self.id_type), *id_arrays]
        ), lengths_to_offsets([len(ids) for ids in id_arrays])


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Return the offsets of spaces that are followed by a non-whitespace character."""
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    return spaces[_IS_WORD_START[data[1:][spaces]]]


def _word_ends(data: np.ndarray) -> np.ndarray:
    """Return offsets of commas and periods after an ASCII letter. Splitting there gives a third fewer distinct words."""
    before_punctuation = np.flatnonzero((data[1:] == ord(",")) | (data[1:] == ord(".")))
    return before_punctuation[_IS_LETTER[data[before_punctuation]]] + 1


def _respects_word_boundaries(definition: dict) -> bool:
    """Return True if no token can span a word boundary, as in byte-level BPE with the standard split pattern."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    alters_text = definition["normalizer"] or pre_tokenizer.get("add_prefix_space")
    alters_tokens = any(
        model.get(option)
        for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    )
    adds_plain_tokens = all(
        re.fullmatch(r"[\w<>|/\[\]]+", token["content"], re.ASCII)
        and not (token["lstrip"] or token["rstrip"])
        for token in definition["added_tokens"]
    )
    return is_byte_level and adds_plain_tokens and not alters_text and not alters_tokens
