"""Encode texts as token ids using a tokenizer file from the ``tokenizers`` library."""

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from watchmill.llm.arrays import lengths_to_offsets, slices_by_size

REMEMBERED_WORDS = 3_000_000
BYTES_PER_CALL = 1 << 16


class TextEncoder:
    """Encodes each text as a whole, without special tokens."""

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> pa.LargeListArray:
        """Return the token ids of each text. Texts must not be null."""
        ids_type = pa.large_list(pa.uint32())
        chunks = [pa.array([], ids_type)]
        for row_slice in slices_by_size(texts, BYTES_PER_CALL):
            batch = texts[row_slice].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            chunks.append(pa.array([encoding.ids for encoding in encodings], ids_type))
        return pa.concat_arrays(chunks)


class WordEncoder(TextEncoder):
    """Produces the same ids several times faster for tokenizers that drop whitespace between words.

    Each distinct word is encoded once and cached, up to ``REMEMBERED_WORDS`` entries.
    """

    def __init__(self, definition: str):
        super().__init__(definition)
        self._words = pa.array([], pa.large_string())
        self._ids = super().encode(self._words)

    def encode(self, texts: pa.Array) -> pa.LargeListArray:
        words = pc.ascii_split_whitespace(texts.cast(pa.large_string()))
        dict_encoded = words.flatten().dictionary_encode()
        cache_indices = self._learn(dict_encoded.dictionary)[
            dict_encoded.indices.to_numpy()
        ]
        ids = self._ids.take(cache_indices)
        self._words, self._ids = (
            self._words[:REMEMBERED_WORDS],
            self._ids[:REMEMBERED_WORDS],
        )
        text_offsets = lengths_to_offsets(ids.value_lengths().to_numpy())[
            words.offsets.to_numpy()
        ]
        return pa.LargeListArray.from_arrays(text_offsets, ids.flatten())

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each of the distinct ``words``, encoding and caching any misses."""
        word_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_hits = np.flatnonzero(word_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[cache_hits]] = cache_hits
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays([self._ids, super().encode(new_words)])
        return cache_indices
