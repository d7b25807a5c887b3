"""Turning batches of texts into token ids with a ``tokenizers`` vocabulary file."""

import json
import os
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from cartcast.llm.arrays import (
    TextBuffer,
    to_binary_array,
    counts_to_bounds,
    chunk_batches,
    to_text_buffer,
    lists,
)

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# The first bytes of the white-space characters beyond ASCII, in UTF-8.
WHITESPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
WORDS_PER_CALL = 256


def default_tokenizer_file() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)


class BatchTokenizer:
    """Gives the ids of ``encode(text, add_special_tokens=False)`` for many texts at once.

    A byte-level tokenizer never merges across the start of a word that follows a space. For such a
    tokenizer each distinct word of a batch is encoded only once, which saves most of the work.
    """

    def __init__(self, definition: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        settings = json.loads(definition)
        added = settings["added_tokens"]
        splitter = settings["pre_tokenizer"] or {}
        self.by_word = (
            settings["normalizer"] is None
            and splitter.get("type") == "ByteLevel"
            and splitter.get("use_regex", True)
            and not splitter["add_prefix_space"]
            and not any(
                t["lstrip"] or t["rstrip"] or " " in t["content"] for t in added
            )
        )
        self.opens_word = np.arange(256) > 0x20
        self.opens_word[
            [*WHITESPACE_LEAD_BYTES, *(t["content"].encode()[0] for t in added)]
        ] = False
        vocabulary = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token in added:
            self.token_bytes[token["id"]] = len(token["content"].encode())

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text."""
        if not self.by_word:
            yield from (np.array(self._ids(text.as_py()), np.uint32) for text in texts)
            return
        pieces = chunk_batches([pa.record_batch({"text": texts})], "text")
        words, counts = zip(
            *(self._split(piece["text"]) for piece in pieces), strict=True
        )
        words = pa.chunked_array(words).dictionary_encode().combine_chunks()
        ids_by_word = self._encode_words(to_text_buffer(words.dictionary))
        numbers = words.indices
        for start, end in pairwise(counts_to_bounds(np.concatenate(counts)).tolist()):
            yield ids_by_word.take(numbers[start:end]).values.to_numpy()

    def _split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """The words of texts, each with its leading space, and their number in each text."""
        flat = to_text_buffer(texts)
        is_cut = self._word_starts(flat.data)
        is_cut[flat.bounds] = True
        cuts = np.flatnonzero(is_cut)
        return to_binary_array(flat.data, cuts), np.diff(
            np.searchsorted(cuts, flat.bounds)
        )

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        """The spaces that are sure to begin a token, whatever comes before them."""
        found = data == 0x20
        found[found] = self.opens_word[data[1:][found[:-1]]]
        return found

    def _encode_words(self, words: TextBuffer) -> pa.ListArray:
        """Encode words in long strings, and part the ids again by the bytes that they stand for."""
        starts = words.bounds[:-1]
        opens_call = ~self._word_starts(words.data)[starts] | (
            np.diff(words.bounds) < 2
        )
        opens_call[::WORDS_PER_CALL] = True
        cuts = np.append(starts[opens_call], words.bounds[-1]).tolist()
        strings = (words.data[a:b].tobytes().decode() for a, b in pairwise(cuts))
        ids = np.fromiter(chain.from_iterable(map(self._ids, strings)), np.uint32)
        return lists(
            np.searchsorted(counts_to_bounds(self.token_bytes[ids]), words.bounds), ids
        )

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
