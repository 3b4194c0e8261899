"""Batch tokenization with ``tokenizers`` and ``sentencepiece`` vocabulary files."""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable
from importlib.metadata import version
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from duecast.llm.arrays import from_binary, sizes_to_offsets, to_binary

TOKEN_IDS_ARROW_TYPE = pa.list_(pa.uint32())
WORD_CACHE_BYTES = 36 << 20
WORDS_PER_CALL = 2_048


class Tokenizer:
    """Encodes text to the same token ids as the underlying library, without special tokens, truncation or padding.

    The vocabulary file is read on the driver and serialized with this object, so executors need no local copy.
    """

    def __init__(self, path: str | os.PathLike):
        self._content = Path(path).read_bytes()
        self._library = (
            "sentencepiece" if Path(path).suffix == ".model" else "tokenizers"
        )
        self._encode: Callable[[pa.Array], pa.ListArray] | None = None

    @classmethod
    def named(cls, file_name: str, directory: str | None = None) -> Tokenizer:
        """Load a vocabulary file from ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
        return cls(Path(directory or os.environ["TOKENIZER_DIR"], file_name))

    @property
    def version(self) -> str:
        """Digest of everything that determines the token ids: the vocabulary file, library and library version."""
        return hashlib.sha256(
            f"{self._library} {version(self._library)} ".encode() + self._content
        ).hexdigest()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        self._encode = self._encode or self._load()
        return self._encode(pc.fill_null(texts, ""))

    def __getstate__(self) -> dict:
        return {**vars(self), "_encode": None}

    def _load(self) -> Callable[[pa.Array], pa.ListArray]:
        if self._library == "sentencepiece":
            processor = sentencepiece.SentencePieceProcessor(model_proto=self._content)
            return lambda texts: pa.array(
                map(processor.encode, texts.to_pylist()), TOKEN_IDS_ARROW_TYPE
            )
        # Disable the library's own parallelism, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        model = tokenizers.Tokenizer.from_buffer(self._content)
        model.no_truncation()
        model.no_padding()
        if _supports_word_caching(json.loads(self._content)):
            return CachedWordEncoder(model).encode
        return lambda texts: pa.array(
            (
                model.encode(text, add_special_tokens=False).ids
                for text in texts.to_pylist()
            ),
            TOKEN_IDS_ARROW_TYPE,
        )


class CachedWordEncoder:
    """Byte-level BPE encoder that tokenizes each distinct word once and caches the most frequently used words.

    Byte-level BPE never merges a non-whitespace character with a following space. Texts can therefore be split at
    those boundaries, and concatenating the token ids of the words gives exactly the token ids of the full text.
    """

    def __init__(self, model: tokenizers.Tokenizer, max_bytes: int = WORD_CACHE_BYTES):
        self._model, self._max_bytes = model, max_bytes
        vocabulary = model.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], TOKEN_IDS_ARROW_TYPE)
        self._uses = np.zeros(0, np.int32)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, text_offsets = from_binary(texts, np.uint8)
        is_boundary = np.append(_word_boundary_mask(data), True)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary(data, word_offsets).dictionary_encode()
        cache_indices = self._remember(words.dictionary)
        ids = self._ids.take(cache_indices[words.indices.to_numpy()])
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(word_offsets, text_offsets)), ids.values
        )

    def _remember(self, words: pa.LargeBinaryArray) -> np.ndarray:
        """Return the cache index of each word, encoding and adding any cache misses. ``words`` must be distinct."""
        while self._words.nbytes + self._ids.nbytes > self._max_bytes:
            most_used = np.argsort(-self._uses, kind="stable")[
                : len(self._words) * 3 // 4
            ]
            self._words, self._ids, self._uses = (
                self._words.take(most_used),
                self._ids.take(most_used),
                self._uses[most_used],
            )
        input_indices = pc.fill_null(
            pc.index_in(self._words, value_set=words), -1
        ).to_numpy()
        cache_hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[cache_hits]] = cache_hits
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays([self._ids, self._ask_library(new_words)])
        self._uses = np.append(self._uses, np.zeros(len(new_words), np.int32))
        self._uses[cache_indices] += 1
        return cache_indices

    def _ask_library(self, words: pa.LargeBinaryArray) -> pa.ListArray:
        texts = words.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        batches = (
            [texts[start : start + WORDS_PER_CALL]]
            for start in range(0, len(texts), WORDS_PER_CALL)
        )
        options = {"is_pretokenized": True, "add_special_tokens": False}
        encoded = (self._model.encode_batch_fast(batch, **options) for batch in batches)
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for [encoding] in encoded), np.uint32
        )
        # Tokens cover each word byte for byte, so cumulative token lengths show where each word's ids end.
        offsets = np.searchsorted(
            sizes_to_offsets(self._token_bytes[ids]), from_binary(words, np.uint8)[1]
        )
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)


def _word_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Flag spaces that are guaranteed not to follow whitespace. Non-ASCII whitespace has lead byte C2 or E1 to E3."""
    padded = np.concatenate([np.zeros(3, np.uint8), data])
    one_back = padded[2:-1]
    two_back = padded[1:-2]
    three_back = padded[:-3]
    return (
        (data == 0x20)
        & (one_back > 0x20)
        & (two_back != 0xC2)
        & ((three_back < 0xE1) | (three_back > 0xE3))
    )


def _supports_word_caching(config: dict) -> bool:
    """Return whether the tokenizer is plain byte-level BPE, where tokenization never crosses a word boundary."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and model.get("type") == "BPE"
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and all(
            char in model["vocab"]
            for char in tokenizers.pre_tokenizers.ByteLevel.alphabet()
        )
        and all(_is_plain_word(token) for token in config.get("added_tokens", []))
    )


def _is_plain_word(added_token: dict) -> bool:
    is_context_sensitive = any(
        added_token.get(option) for option in ("lstrip", "rstrip", "single_word")
    )
    return (
        added_token["content"].isascii()
        and " " not in added_token["content"]
        and not is_context_sensitive
    )
