"""Encode batches of text to token ids, using a cache to tokenize each distinct word only once."""

import os
from functools import lru_cache
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from platebook.llm.arrays import lengths_to_offsets

# Size limit of a worker's word cache. On overflow, the oldest half is kept, because frequent words
# tend to be seen first.
_REMEMBERED_WORDS = 600_000
_WORDS_PER_CALL = 256


def broadcast_tokenizer(spark: SparkSession, file: str | Path) -> Broadcast:
    """Broadcast a tokenizer file to the executors. Relative paths resolve against TOKENIZER_DIR."""
    definition = Path(os.environ.get("TOKENIZER_DIR", ""), file).read_text("utf-8")
    return spark.sparkContext.broadcast(definition)


class WordEncoder:
    """Caching encoder that exactly matches a byte-level BPE tokenizer with no special tokens added.

    Such a tokenizer never merges a visible character with the following space. Text is split into
    words at those boundaries, and most words are then served from the cache.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        pre_tokenizer = self._tokenizer.pre_tokenizer
        is_supported = (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
        )
        if not is_supported or self._tokenizer.normalizer is not None:
            raise ValueError(
                "expected a byte-level tokenizer that leaves its input unchanged"
            )
        self._token_bytes = np.zeros(self._tokenizer.get_vocab_size(), np.int64)
        for token, token_id in self._tokenizer.get_vocab(
            with_added_tokens=False
        ).items():
            self._token_bytes[token_id] = len(token)
        for token_id, added_token in self._tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(added_token.content.encode())
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.large_list(pa.uint32()))

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as a flat array, and the offsets that delimit each text."""
        joined = b"".join(texts)
        text_offsets = lengths_to_offsets([len(text) for text in texts])
        is_boundary = _find_word_starts(joined)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(joined)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(word_offsets) - 1, buffers
        ).dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)],
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        if len(self._words) > _REMEMBERED_WORDS:
            num_retained = _REMEMBERED_WORDS // 2
            self._words, self._ids = (
                self._words[:num_retained],
                self._ids[:num_retained],
            )
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        if len(cache_misses):
            cache_indices[cache_misses] = len(self._words) + np.arange(
                len(cache_misses)
            )
            self._ids = pa.concat_arrays(
                [self._ids, self._tokenize(words.take(cache_misses))]
            )
            self._words = pa.concat_arrays([self._words, words.take(cache_misses)])
        return self._ids.take(cache_indices)

    def _tokenize(self, words: pa.Array) -> pa.Array:
        """Tokenize words in batches, then map the token ids back to words by byte offset."""
        word_offsets = lengths_to_offsets(pc.binary_length(words).to_numpy())
        joined = words.buffers()[2][: word_offsets[-1]].to_pybytes()
        is_batch_start = ~_find_word_starts(joined)[word_offsets]
        is_batch_start[::_WORDS_PER_CALL] = True
        batch_texts = (
            joined[start:end].decode()
            for start, end in pairwise(word_offsets[is_batch_start].tolist())
        )
        encode = self._tokenizer.encode_batch_fast
        encoded = (
            encode([text], add_special_tokens=False)[0].ids for text in batch_texts
        )
        ids = np.fromiter(chain.from_iterable(encoded), np.uint32)
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), word_offsets
        )
        return pa.LargeListArray.from_arrays(token_offsets, ids)


@lru_cache(maxsize=1)
def get_worker_encoder(definition: str) -> WordEncoder:
    """Return the cached encoder that consecutive tasks on this worker reuse."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordEncoder(definition)


def _find_word_starts(text: bytes) -> np.ndarray:
    """Return a mask over byte offsets 0 to `len(text)` marking spaces that follow a visible character.

    Only printable ASCII and two-byte characters from U+00C0 up are treated as visible.
    """
    data = np.frombuffer(b"\n\n" + text + b"\n", np.uint8)
    lead_byte = data[:-2]
    prev_byte = data[1:-1]
    current_byte = data[2:]
    follows_visible = (prev_byte > 0x20) & (prev_byte < 0x7F) | (lead_byte >= 0xC3) & (
        lead_byte < 0xE0
    )
    return follows_visible & (current_byte == ord(" "))
