"""Byte-level BPE tokenization, applied word by word.

The pre-tokenizer splits text into runs of letters, digits, other symbols and whitespace, where the
first three may have one leading space. BPE never merges across runs, so text can be split at any
guaranteed run boundary without changing its token ids:

- before whitespace that follows non-whitespace;
- between a letter and ASCII punctuation;
- after a single newline.

This module calls the resulting segments words. Boundaries that depend on the Unicode version are
not used.
"""

from __future__ import annotations

import functools
import json
import os
import re

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import lit, regexp_extract_all
from tokenizers import Tokenizer

from geomarts.llm.tasks import binary_array, bytes_and_offsets, chunk_by_size
from geomarts.sources.files import Location

DEFAULT_FILE = "byte_bpe_50k.json"
REMEMBERED_WORDS = 2**19
_BYTES_PER_CALL = 2**14
# Java matches an explicit Latin-1 character class much faster than a Unicode one, so try it first.
_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_COMMON_WORD_PATTERN = f"[ {_LATIN_LETTERS}][{_LATIN_LETTERS}]+(?=[ .,])|[.,](?= )"
_WORD_PATTERN = (
    _COMMON_WORD_PATTERN + r"|(?U: ?\p{L}++(?![^\s!-/:-@])|\n(?=\S)|\s*+\S++|\s++)"
)


def split_words(text: Column) -> Column:
    """Split text into words that concatenate back to the original text."""
    return regexp_extract_all(text, lit(_WORD_PATTERN), 0)


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of safe split points in UTF-8 bytes, covering only the most common cases."""
    padded = np.concatenate([np.zeros(3, np.uint8), data])
    prev1 = padded[2:-1]
    prev2 = padded[1:-2]
    prev3 = padded[:-3]
    # Non-ASCII whitespace has a lead byte of C2, E1, E2 or E3.
    after_non_space = (prev1 > 0x20) & (prev2 != 0xC2) & (prev3 - np.uint8(0xE1) > 2)
    after_accented = (prev2 == 0xC3) & ((prev1 | 0x20) != 0xB7)
    after_letter = ((prev1 | 0x20) - np.uint8(ord("a")) < 26) | after_accented
    line_break = (data == ord("\n")) & after_non_space
    is_start = line_break | (data == ord(" ")) & after_non_space
    is_start |= ((data == ord(".")) | (data == ord(","))) & after_letter
    is_start[1:] |= (
        line_break[:-1] & (data[1:] > 0x20) & ((data[1:] < 0x7F) | (data[1:] == 0xC3))
    )
    return is_start


def load_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast[str]:
    """Read and validate a tokenizer file, then broadcast it to the executors.

    Defaults to ``byte_bpe_50k.json`` in the local folder given by ``TOKENIZER_DIR``.
    """
    path = (
        path or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{DEFAULT_FILE}"
    )
    definition = Location(spark, path).read().decode()
    config = json.loads(definition)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens_supported = all(
        re.fullmatch(r"<[^\s.,]+>", token["content"])
        and not (token["lstrip"] or token["rstrip"] or token["single_word"])
        for token in config.get("added_tokens", [])
    )
    if not (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer.get("add_prefix_space") or config.get("normalizer"))
        and not config["model"].get("dropout")
        and added_tokens_supported
    ):
        raise ValueError(
            f"{path} is not a byte-level BPE that can be applied word by word"
        )
    return spark.sparkContext.broadcast(definition)


class WordTokenizer:
    """A tokenizer with a word cache, local to one Python worker."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.pieces = self._pieces()
        self.id_type = np.dtype("<u2" if len(self.pieces) <= 2**16 else "<u4")
        self._piece_bytes = np.array([len(piece) for piece in self.pieces])
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.binary())
        self._uses = np.zeros(0, np.int64)

    def _pieces(self) -> list[bytes]:
        """Return each token id's bytes. The vocabulary maps unprintable bytes to U+0100 and up."""
        unprintable = [
            byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
        ]
        unicode_to_byte = dict(enumerate(unprintable, start=256))
        vocabulary = self._tokenizer.get_vocab()
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        pieces = [b""] * (max(vocabulary.values()) + 1)
        for token, token_id in vocabulary.items():
            is_added = token_id in added_tokens
            pieces[token_id] = (
                token.encode()
                if is_added
                else token.translate(unicode_to_byte).encode("latin-1")
            )
        return pieces

    def encode_words(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word, packed as ``id_type``."""
        _, word_offsets = bytes_and_offsets(words)
        word_strings = words.cast(pa.string()).to_numpy(zero_copy_only=False)
        id_chunks = [np.zeros(0, self.id_type)]
        for chunk in chunk_by_size(np.diff(word_offsets), _BYTES_PER_CALL):
            (encoding,) = self._tokenizer.encode_batch_fast(
                [word_strings[chunk].tolist()],
                is_pretokenized=True,
                add_special_tokens=False,
            )
            id_chunks.append(np.array(encoding.ids, self.id_type))
        ids = np.concatenate(id_chunks)
        piece_offsets = np.concatenate([[0], np.cumsum(self._piece_bytes[ids])])
        if piece_offsets[-1] != word_offsets[-1]:
            raise ValueError("the tokenizer's vocabulary doesn't cover every byte")
        return binary_array(
            ids, np.searchsorted(piece_offsets, word_offsets) * self.id_type.itemsize
        )

    def encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token offsets of each text.

        The most frequent words are cached across calls, so only cache misses are encoded.
        """
        data, text_offsets = bytes_and_offsets(texts)
        is_start = np.append(_word_starts(data), True)
        is_start[text_offsets] = True
        word_offsets = np.flatnonzero(is_start)
        n_cached = len(self._words)
        dict_array = pa.concat_arrays(
            [self._words, binary_array(data, word_offsets)]
        ).dictionary_encode()
        word_indices = dict_array.indices[n_cached:]
        self._words = dict_array.dictionary
        self._ids = pa.concat_arrays(
            [self._ids, self.encode_words(self._words[n_cached:])]
        )
        ids, id_offsets = bytes_and_offsets(self._ids.take(word_indices))
        self._forget_rare_words(
            np.bincount(word_indices.to_numpy(), minlength=len(self._words))
        )
        offsets = (
            id_offsets[np.searchsorted(word_offsets, text_offsets)]
            // self.id_type.itemsize
        )
        return ids.view(self.id_type), offsets

    def _forget_rare_words(self, counts: np.ndarray) -> None:
        counts[: len(self._uses)] += self._uses
        self._uses = counts
        if (
            len(counts) > 2 * REMEMBERED_WORDS
            or self._words.nbytes > 64 * REMEMBERED_WORDS
        ):
            short_indices = np.flatnonzero(
                np.diff(bytes_and_offsets(self._words)[1]) <= 32
            )
            top_indices = short_indices[
                np.argsort(-counts[short_indices])[:REMEMBERED_WORDS]
            ]
            self._words, self._ids = self._words.take(top_indices), self._ids.take(
                top_indices
            )
            self._uses = counts[top_indices]


@functools.lru_cache(maxsize=1)
def word_tokenizer(definition: str) -> WordTokenizer:
    """Return this process's cached tokenizer for the given JSON definition."""
    # Spark runs one task per core, so tokenizer threads would only oversubscribe the CPU.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordTokenizer(definition)
