"""A byte-level BPE tokenizer with separate pre-tokenization and encoding steps.

The tokenizer first splits a text into pre-tokens, roughly words with their leading space, and
then encodes each pre-token independently. Most pre-tokens recur, so splitting texts in batches and
encoding only the distinct pre-tokens produces the same ids as the ``tokenizers`` library at a
fraction of the cost.
"""

from __future__ import annotations

import json
import os
import re
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from cartmood.llm.arrays import CharacterClassifier, pack, unpack

DEFAULT_FILE = "byte_bpe_50k.json"

# Larger than the default block size, since bigger blocks have more duplicate pre-tokens.
TOKEN_BLOCK_BYTES = 2**21

# Each worker caches the ids of this many short pre-tokens and clears the cache when it is full.
_MAX_CACHED_PRE_TOKENS = 2**19
_MAX_CACHED_PRE_TOKEN_BYTES = 32

_LETTER, _NUMBER, _SIGN, _SPACE = range(4)

# English contraction suffixes that form one pre-token with the preceding apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

# Vocabularies map bytes that are unprintable in Latin-1 to code points starting at U+0100.
_UNPRINTABLE = (*range(0x21), *range(0x7F, 0xA1), 0xAD)
_BYTE_TO_CODE_POINT = {byte: 0x100 + index for index, byte in enumerate(_UNPRINTABLE)}


class ByteLevelTokenizer:
    """A GPT-2 style tokenizer built from a ``tokenizer.json``.

    Special token strings in a text are encoded as special tokens. Only the definition is sent to
    executors; each worker builds its model on first use.
    """

    def __init__(self, definition: str):
        config = json.loads(definition)
        _validate_byte_level_config(config)
        self._definition = definition
        self._specials = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        self.size = 1 + max(
            [*config["model"]["vocab"].values(), *self._specials.values()]
        )
        self.id_type = np.dtype("<u2" if self.size <= 2**16 else "<u4")

    @classmethod
    def from_file(cls, path: str | None = None) -> ByteLevelTokenizer:
        """Load a tokenizer from ``path``, defaulting to ``DEFAULT_FILE`` in ``$TOKENIZER_DIR``."""
        if not path and "TOKENIZER_DIR" not in os.environ:
            raise FileNotFoundError(
                f"name a tokenizer, or set TOKENIZER_DIR for {DEFAULT_FILE}"
            )
        file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        return cls(file.read_text(encoding="utf-8"))

    def __getstate__(self) -> dict:
        return {
            name: vars(self)[name]
            for name in ("_definition", "_specials", "size", "id_type")
        }

    def pre_tokens(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return a flat array of all pre-tokens and each text's offsets into it."""
        data, offsets = unpack(texts)
        special_spans = self._special_spans(data, offsets)
        is_boundary = np.zeros(len(data) + 3, bool)
        is_boundary[offsets] = True
        is_boundary[[offset for span in special_spans for offset in span]] = True

        char_classes = self._classes(data)
        is_start = is_boundary.copy()
        is_start[1 : len(data)] |= char_classes[1:] != char_classes[:-1]
        _split_off_last_space(is_start, is_boundary, data, char_classes == _SPACE)
        _join_contractions(is_start, is_boundary, data)
        for start, end in special_spans:
            is_start[start + 1 : end] = False
        pre_token_offsets = np.flatnonzero(is_start)
        return pack(data, pre_token_offsets), np.searchsorted(
            pre_token_offsets, offsets
        )

    def piece_count(self, pre_token: bytes) -> int:
        """Return the number of tokens that a pre-token encodes to."""
        return 1 if pre_token in self._specials else len(self._pieces(pre_token))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of all token ids and each text's offsets into it."""
        pre_tokens, offsets = self.pre_tokens(texts)
        dict_encoded = pre_tokens.dictionary_encode()
        get_cached = self._remembered.get
        id_bytes = [
            get_cached(x) or self._id_bytes(x)
            for x in dict_encoded.dictionary.to_numpy(False)
        ]
        data, byte_offsets = unpack(
            pa.array(id_bytes, pa.binary()).take(dict_encoded.indices)
        )
        return data.view(self.id_type), byte_offsets[offsets] // self.id_type.itemsize

    def _id_bytes(self, pre_token: bytes) -> bytes:
        width = self.id_type.itemsize
        if pre_token in self._specials:
            return self._specials[pre_token].to_bytes(width, "little")
        ids = b"".join(
            [piece.id.to_bytes(width, "little") for piece in self._pieces(pre_token)]
        )
        if len(self._remembered) == _MAX_CACHED_PRE_TOKENS:
            self._remembered.clear()
        if len(pre_token) <= _MAX_CACHED_PRE_TOKEN_BYTES:
            self._remembered[pre_token] = ids
        return ids

    def _pieces(self, pre_token: bytes) -> list:
        return self._model.tokenize(
            pre_token.decode("latin-1").translate(_BYTE_TO_CODE_POINT)
        )

    def _special_spans(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> list[tuple[int, int]]:
        content = data.tobytes()
        present = sorted(
            (token for token in self._specials if token in content), key=len
        )
        if not present:
            return []
        pattern = re.compile(b"|".join(map(re.escape, reversed(present))))
        text_spans = zip(offsets[:-1].tolist(), offsets[1:].tolist())
        return [
            match.span()
            for span in text_spans
            for match in pattern.finditer(content, *span)
        ]

    @cached_property
    def _model(self):
        return Tokenizer.from_str(self._definition).model

    @cached_property
    def _remembered(self) -> dict[bytes, bytes]:
        return {}

    @cached_property
    def _classes(self) -> CharacterClassifier:
        """Classify characters with ``tokenizers``, whose Unicode tables may differ from Python's."""
        split = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str
        examples = {_LETTER: "a", _NUMBER: "1", _SIGN: "!"}
        return CharacterClassifier(
            lambda c: next(
                (kind for kind, e in examples.items() if len(split(e + c)) == 1), _SPACE
            )
        )


def _validate_byte_level_config(config: dict) -> None:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    if (
        config.get("normalizer")
        or config["model"].get("dropout")
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(
            t["lstrip"] or t["rstrip"] or t["single_word"]
            for t in config["added_tokens"]
        )
    ):
        raise ValueError(
            "only byte-level BPE with the standard pre-tokenizer is supported"
        )


def _split_off_last_space(
    is_start: np.ndarray,
    is_boundary: np.ndarray,
    data: np.ndarray,
    is_space: np.ndarray,
) -> None:
    """Split off the last whitespace character before a word; attach it to the word if U+0020."""
    last = np.flatnonzero(
        is_space[:-1] & ~is_space[1:] & ~is_boundary[1 : max(len(data), 1)]
    )
    is_start[last + 1] = data[last] != ord(" ")
    for _ in range(2):
        last -= (data[last] & 0xC0) == 0x80
    is_start[last] = True


def _join_contractions(
    is_start: np.ndarray, is_boundary: np.ndarray, data: np.ndarray
) -> None:
    apostrophes = np.flatnonzero(data == ord("'"))
    apostrophes = apostrophes[is_start[apostrophes]]
    for suffix in _CONTRACTIONS:
        positions = apostrophes
        for offset, letter in enumerate(suffix, 1):
            positions = positions[~is_boundary[positions + offset]]
            positions = positions[data[positions + offset] == letter]
        is_start[positions + 1] = False
        is_start[positions + 1 + len(suffix)] = True
