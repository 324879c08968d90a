"""Encode texts as token ids, caching results so each distinct pre-token is tokenized only once.

A byte-level BPE tokenizer first splits text into *pre-tokens*, such as a word with its leading
space, and never merges across them. This module splits only where the bytes alone guarantee a
pre-token boundary, so encoding the pieces gives exactly the same ids as encoding the full text.
For any other tokenizer type, the full text is a single piece. Pieces are keyed by a 64-bit hash.
"""

import json
import os
import re
import string
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa

from oddbeat.errors import SettingError
from oddbeat.llm.texts import (
    Spans,
    TextBatch,
    counts_to_bounds,
    concat_ranges,
    span_hashes,
    to_string_array,
    utf8,
)

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

_CACHE_SLOTS = 3 * 2**19
_CACHE_IDS = 2**23

_UNSURE, _SPACE, _LINE_BREAK, _ALPHANUMERIC, _PUNCTUATION, _OTHER_VISIBLE = range(6)
_BYTE_KINDS = np.full(256, _UNSURE, np.uint8)
_BYTE_KINDS[ord(" ")], _BYTE_KINDS[ord("\n")] = _SPACE, _LINE_BREAK
_BYTE_KINDS[list((string.ascii_letters + string.digits).encode())] = _ALPHANUMERIC
_BYTE_KINDS[list(string.punctuation.encode())] = _PUNCTUATION
# Lead bytes of multi-byte UTF-8 characters, excluding those that can start Unicode whitespace.
_BYTE_KINDS[[*range(0xC3, 0xE1), *range(0xE4, 0xF5)]] = _OTHER_VISIBLE


class HashTable:
    """Direct-mapped cache from 64-bit hashes to numbers. A slot collision evicts the older key."""

    def __init__(self, num_slots: int, dtype: type):
        self._keys = np.zeros(num_slots, np.uint64)
        self._values = np.zeros(num_slots, dtype)

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each key, or zero on a miss."""
        slots = self._slots(keys)
        return self._values[slots] * (self._keys[slots] == keys)

    def put(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Insert key-value pairs. The keys must be distinct."""
        slots = self._slots(keys)
        self._keys[slots] = keys
        inserted = self._keys[slots] == keys
        self._values[slots[inserted]] = values[inserted]

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys >> 32) * len(self._keys) >> 32).view(np.int64)


class Encoder:
    """Tokenizer with a bounded cache of encoded pieces.

    ``path`` points to a ``tokenizers`` .json or a ``sentencepiece`` .model file. It defaults to
    ``byte_bpe_50k.json`` in TOKENIZER_DIR. The file contents are serialized with this object, so
    executors do not need a local copy.
    """

    def __init__(self, path: str | None = None):
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise SettingError("name a tokenizer file, or set TOKENIZER_DIR")
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        self._content = file.read_bytes()
        self._is_json = file.suffix == ".json"
        config = json.loads(self._content) if self._is_json else {}
        self._is_byte_level = _uses_byte_level_pretokenizer(config)
        self._specials = [
            token["content"].encode() for token in config.get("added_tokens", [])
        ]
        self._places = None
        self._ids = None
        self._used = 0

    def pieces(self, texts: TextBatch) -> Spans:
        """Split UTF-8 texts into pieces that can be encoded independently."""
        is_split = np.zeros(len(texts.units) + 1, bool)
        if self._is_byte_level:
            kinds = _BYTE_KINDS.take(texts.units)
            lookahead = np.append(kinds, np.uint8(_UNSURE))
            lookahead[texts.bounds] = _UNSURE
            is_before_visible = lookahead[1:] >= _ALPHANUMERIC
            line_start = (kinds == _LINE_BREAK) & is_before_visible
            is_split[:-1] = line_start | (kinds == _SPACE) & is_before_visible
            is_split[1:] |= line_start | (kinds == _ALPHANUMERIC) & (
                lookahead[1:] == _PUNCTUATION
            )
            for special_token in self._specials:
                for match in re.finditer(re.escape(special_token), texts.units.data):
                    is_split[max(match.start() - 1, 0) : match.end()] = False
        is_split[texts.bounds] = True
        offsets = np.flatnonzero(is_split)
        return Spans(offsets[:-1], offsets[1:], np.searchsorted(offsets, texts.bounds))

    def lengths(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray
    ) -> np.ndarray:
        """Return the token count for each given piece of ``data``."""
        return self._locate(data, starts, ends, hashes)[1]

    def encode(self, chunk: pa.Array) -> TextBatch:
        """Encode a chunk of texts without adding special tokens, truncating or padding."""
        texts = utf8(chunk)
        starts, ends, bounds = self.pieces(texts)
        hashes = span_hashes(texts.units, starts, ends)
        offsets, lengths = self._locate(texts.units, starts, ends, hashes)
        return TextBatch(
            self._ids[concat_ranges(offsets, lengths)].astype("<u4"),
            counts_to_bounds(lengths)[bounds],
        )

    def _locate(self, data, starts, ends, hashes) -> tuple[np.ndarray, np.ndarray]:
        """Return each piece's cache offset and token count, resetting the cache first if full."""
        if self._places is None or self._used > _CACHE_IDS:
            self._places, self._used = HashTable(_CACHE_SLOTS, np.int64), 0
            self._ids = np.empty(_CACHE_IDS, np.uint16)
        entries = self._places.get(hashes)
        misses = np.flatnonzero(entries == 0)
        if len(misses):
            new_keys, first, inverse = np.unique(
                hashes[misses], return_index=True, return_inverse=True
            )
            ids, bounds = self._encode_pieces(
                data, starts[misses[first]], ends[misses[first]]
            )
            new_entries = (self._append(ids) + bounds[:-1]) << 32 | np.diff(bounds)
            self._places.put(new_keys, new_entries)
            entries[misses] = new_entries[inverse]
        return entries >> 32, entries & 0xFFFFFFFF

    def _append(self, ids: np.ndarray) -> int:
        if ids.max(initial=0) > np.iinfo(self._ids.dtype).max:
            self._ids = self._ids.astype(ids.dtype)
        start, self._used = self._used, self._used + len(ids)
        if self._used > len(self._ids):
            self._ids = np.concatenate([self._ids[:start], ids])
        else:
            self._ids[start : self._used] = ids
        return start

    def _encode_pieces(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> TextBatch:
        pieces = (
            to_string_array(data, starts, ends).to_numpy(zero_copy_only=False).tolist()
        )
        if not self._is_json:
            id_lists = self._library.encode(pieces, num_threads=1)
            return TextBatch(
                np.fromiter(chain(*id_lists), "<u4"),
                counts_to_bounds(list(map(len, id_lists))),
            )
        encoded = self._library.encode(
            pieces, is_pretokenized=True, add_special_tokens=False
        )
        counts = np.bincount(
            np.array(encoded.word_ids, np.int64), minlength=len(pieces)
        )
        return TextBatch(np.array(encoded.ids, "<u4"), counts_to_bounds(counts))

    @cached_property
    def _library(self):
        if not self._is_json:
            from sentencepiece import SentencePieceProcessor

            return SentencePieceProcessor(model_proto=self._content)
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_buffer(self._content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _uses_byte_level_pretokenizer(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    has_contextual_tokens = any(
        token["lstrip"] or token["rstrip"] or token["single_word"]
        for token in config.get("added_tokens", [])
    )
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (
            pre_tokenizer["add_prefix_space"]
            or config["normalizer"]
            or has_contextual_tokens
        )
    )
