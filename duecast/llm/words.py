"""Vectorised word splitting for batches of texts, without allocating a Python object per word."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from duecast.llm.arrays import from_binary, sizes_to_offsets, ranges, to_binary

# Lookup tables marking word bytes. All separators are ASCII, so a multi-byte UTF-8 character is never split.
NON_SPACE_BYTES = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC_BYTES = bytes(
    byte > 0x7F or bytes([byte]).isalnum() for byte in range(256)
)

# Format characters found inside words, such as soft hyphens and joiners. Excludes the zero-width space, a separator.
_INVISIBLE_CHAR_PATTERN = r"[^\P{Cf}\x{200B}]"
# Matches one character, with its combining marks, from a script that is written without spaces.
_UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\x{30FC}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]\pM*"
)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts in one flat array; text ``i`` spans ``offsets[i]`` to ``offsets[i + 1]``."""

    values: pa.LargeBinaryArray
    offsets: np.ndarray

    @classmethod
    def of(
        cls,
        texts: pa.Array | pa.ChunkedArray,
        alphabet: bytes = NON_SPACE_BYTES,
        lower: bool = False,
    ) -> Words:
        """Split each text into maximal runs of ``alphabet`` bytes. ``lower`` lowercases ASCII letters only."""
        data, text_offsets = from_binary(texts, np.uint8)
        content = data.tobytes().lower() if lower else data.tobytes()
        is_word_byte = np.frombuffer(content.translate(alphabet), bool)
        follows_boundary = np.concatenate([[True], ~is_word_byte])
        follows_boundary[text_offsets] = True
        is_word_start = is_word_byte & follows_boundary[:-1]
        word_bytes = np.frombuffer(content, np.uint8)[is_word_byte]
        values = to_binary(
            word_bytes,
            np.append(np.flatnonzero(is_word_start[is_word_byte]), len(word_bytes)),
        )
        return cls(values, np.searchsorted(np.flatnonzero(is_word_start), text_offsets))

    @classmethod
    def as_read(cls, texts: pa.Array | pa.ChunkedArray) -> Words:
        """Split texts on any whitespace, punctuation or symbol into lowercase, NFKD-normalised words.

        Scripts written without spaces yield character unigrams and bigrams. The slower Unicode processing runs only
        on the distinct tokens left after splitting on ASCII separators.
        """
        tokens = cls.of(texts, ALPHANUMERIC_BYTES, lower=True)
        distinct_tokens, indices = tokens.vocabulary()
        normalised = pc.replace_substring_regex(
            distinct_tokens.view(pa.large_string()), _INVISIBLE_CHAR_PATTERN, ""
        )
        normalised = pc.utf8_lower(
            pc.utf8_normalize(
                pc.replace_substring_regex(normalised, r"[^\pL\pM\pN]", " "), "NFKD"
            )
        )
        normalised = pc.replace_substring_regex(
            normalised, f"(?:{_UNSPACED_SCRIPT_PATTERN})+", r" \0 "
        )
        # Repeat each character three times, so the outer copies of adjacent characters join to form bigrams.
        subtokens = cls.of(
            pc.replace_substring_regex(
                normalised, _UNSPACED_SCRIPT_PATTERN, r"\0 \0 \0"
            )
        )
        counts = subtokens.counts[indices]
        return cls(
            subtokens.values.take(ranges(subtokens.offsets[indices], counts)),
            sizes_to_offsets(counts)[tokens.offsets],
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def vocabulary(self) -> tuple[pa.LargeBinaryArray, np.ndarray]:
        """Dictionary-encode the words, returning the distinct words and each word's index into them."""
        encoded = self.values.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        distinct_words, indices = self.vocabulary()
        return hash_words(distinct_words)[indices]

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every n-gram of ``width`` words that does not cross a text boundary."""
        return ranges(self.offsets[:-1], np.maximum(self.counts - width + 1, 0))

    def phrases(self, starts: np.ndarray, widths: np.ndarray | int) -> Iterator[bytes]:
        """Yield the space-joined n-gram for each start index and width."""
        word_bytes, offsets = from_binary(self.values, np.uint8)
        spaced = np.insert(word_bytes, offsets[1:], ord(" ")).tobytes()
        offsets = offsets + np.arange(len(offsets))
        return (
            spaced[start:end]
            for start, end in zip(
                offsets[starts].tolist(), (offsets[starts + widths] - 1).tolist()
            )
        )

    def keep(self, mask: np.ndarray) -> Words:
        return Words(self.values.filter(mask), sizes_to_offsets(mask)[self.offsets])

    def joined(self) -> pa.StringArray:
        """Join each text's words with single spaces."""
        word_lists = pa.LargeListArray.from_arrays(self.offsets, self.values)
        return (
            pc.binary_join(word_lists, pa.scalar(b" ", pa.large_binary()))
            .cast(pa.binary())
            .view(pa.string())
        )


def hash_words(words: pa.LargeBinaryArray) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(words),
    )
