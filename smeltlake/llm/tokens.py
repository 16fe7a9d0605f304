"""Turn texts into token ids with a vocabulary file of the `tokenizers` library."""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from smeltlake.llm.arrays import MEBIBYTE, sizes_to_offsets, chunk_ranges, split_words

TOKEN_ID_DTYPE = np.dtype("<u4")
TOKEN_ID_LIST_TYPE = pa.list_(pa.uint32())
TEXT_BYTES_PER_CALL = 6 * MEBIBYTE
BYTES_PER_LIBRARY_CALL = 32 * 1024
MAX_REMEMBERED_BYTES = 48 * MEBIBYTE


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file that every executor can open, and the id that ends a document.

    Set `word_by_word` only if the tokenizer drops white space and never looks across it. Each
    distinct word is then encoded once per worker, which gives the same ids several times faster.
    """

    path: str
    end_id: int
    word_by_word: bool = False

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of non-null texts laid end to end, each text followed by the end id, and their bounds."""
        if self.word_by_word:
            terms = split_words(texts)
            lists = _get_encoder(self.path).words(terms.distinct).take(terms.codes)
            bounds = terms.bounds
        else:
            lists = _get_encoder(self.path).texts(texts)
            bounds = np.arange(len(texts) + 1)
        bounds = sizes_to_offsets(lists.value_lengths().to_numpy())[bounds]
        ids = np.insert(lists.flatten().to_numpy(), bounds[1:], self.end_id)
        return ids.astype(TOKEN_ID_DTYPE, copy=False), bounds + np.arange(len(bounds))


def word_vocabulary(folder: str | None = None) -> Vocabulary:
    """The lower-case word BPE vocabulary of 49,408 ids, from a folder or else from `TOKENIZER_DIR`."""
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return Vocabulary(path, end_id=1, word_by_word=True)


class _Encoder:
    """A worker's tokenizer, with a bounded memory of the words that it has encoded."""

    def __init__(self, path: str):
        # A task owns one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known = pa.record_batch(
            {"word": pa.array([], pa.string()), "ids": pa.array([], TOKEN_ID_LIST_TYPE)}
        )

    def texts(self, texts: pa.Array) -> pa.Array:
        """The ids of each text."""
        parts = [pa.array([], TOKEN_ID_LIST_TYPE)]
        for start, stop in chunk_ranges(
            pc.binary_length(texts).to_numpy(), BYTES_PER_LIBRARY_CALL
        ):
            some = texts[start:stop].to_numpy(zero_copy_only=False).tolist()
            encodings = self._tokenizer.encode_batch_fast(
                some, add_special_tokens=False
            )
            parts.append(
                pa.array([encoding.ids for encoding in encodings], TOKEN_ID_LIST_TYPE)
            )
        return pa.concat_arrays(parts)

    def words(self, words: pa.Array) -> pa.Array:
        """The ids of distinct words. A full memory keeps its older half, where the common words are."""
        words = words.cast(pa.string())
        known = self._known
        asked_as = pc.index_in(known["word"], words).fill_null(-1).to_numpy()
        is_new = np.ones(len(words), bool)
        is_new[asked_as[asked_as >= 0]] = False
        new_words = words.filter(is_new)
        new = pa.record_batch({"word": new_words, "ids": self.texts(new_words)})

        found = pa.concat_arrays([known["ids"].filter(asked_as >= 0), new["ids"]])
        places = np.empty(len(words), np.int64)
        places[np.concatenate([asked_as[asked_as >= 0], np.flatnonzero(is_new)])] = (
            np.arange(len(words))
        )
        while len(known) and known.nbytes + new.nbytes > MAX_REMEMBERED_BYTES:
            known = known.slice(0, len(known) // 2)
        self._known = pa.concat_batches([known, new])
        return found.take(places)


@lru_cache(maxsize=1)
def _get_encoder(path: str) -> _Encoder:
    return _Encoder(path)
