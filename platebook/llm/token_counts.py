"""Count tokens exactly, without producing them, using a tokenizer compiled to a finite-state machine.

Text is normalised, word ends are marked using character classes, and the resulting symbols are fed
through the BPE merge transducer in fixed-size chunks. Each task compiles only the part of the
transducer that its rows need, so there is no shuffle and a failed task can simply be retried.
"""

import json
import re
from collections.abc import Iterator
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from platebook.llm.arrays import lengths_to_offsets
from platebook.llm.tasks import (
    SLICE_BYTES,
    Columns,
    with_text_metrics,
    iter_text_slices,
)
from platebook.llm.token_ids import broadcast_tokenizer
from platebook.llm.transducer import (
    BLANK,
    WORD_END,
    CountingTransducer,
    count_tokens_by_scan,
)

CHUNK_SYMBOLS = 64
# To bound memory usage, a worker resets its transducer once it exceeds this many states.
MAX_STATES = 100_000

# The supported tokenizer configuration: its normalizer steps and its pre-tokenizer pattern.
NORMALIZERS = ["NFC", "Replace", "Lowercase"]
CONTRACTIONS = "'s|'t|'re|'ve|'m|'ll|'d"
WORD_PATTERN = CONTRACTIONS + r"|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

_UNSEEN, _SPACE, _LETTER, _DIGIT, _OTHER = range(5)
_ASCII = bytes(range(0x80))
# UTF-8 bytes of all characters below U+0300, which NFC normalisation leaves unchanged.
_SETTLED = bytes(range(0xCC))
_WHITE_SPACE = re.compile(rb"\s")


def count_tokens(documents: DataFrame, tokenizer_file: str | Path) -> DataFrame:
    """Add `n_bytes` and `n_tokens`, matching the `tokenizers` library with no special tokens added.

    The file must define a lowercasing byte-level BPE tokenizer with an end-of-word suffix; any
    other raises `ValueError`. A special token in the text counts as one token. Null text counts as
    empty, invalid UTF-8 counts as the replacement character, and duplicate rows are counted
    independently. Very long texts are processed in segments and never truncated.
    """
    tokenizer = broadcast_tokenizer(documents.sparkSession, tokenizer_file)
    _validate_tokenizer_type(json.loads(tokenizer.value))
    text_col = F.make_valid_utf8("text")
    return with_text_metrics(
        documents,
        partial(_count_batch_tokens, tokenizer),
        "n_bytes BIGINT, n_tokens BIGINT",
        text_col,
    )


class TokenCounter:
    """Counts tokens for one tokenizer by marking word boundaries and running its transducer."""

    def __init__(self, definition: str, chunk_symbols: int = CHUNK_SYMBOLS) -> None:
        config = json.loads(definition)
        _validate_tokenizer_type(config)
        self._machine = CountingTransducer(_parse_symbol_merges(config["model"]))
        self._specials = [
            added_token["content"].encode() for added_token in config["added_tokens"]
        ]
        self._chunk_symbols = chunk_symbols
        # Use the library only for Unicode character data, which differs between Unicode versions.
        empty_vocab_config = {
            "model": config["model"] | {"vocab": {}, "merges": []},
            "added_tokens": [],
        }
        self._unicode = Tokenizer.from_str(json.dumps(config | empty_vocab_config))
        self._classes = np.full(0x110000, _UNSEEN, np.uint8)
        self._ascii_classes = (
            self._classes_of(np.arange(0x80)).tobytes().ljust(0x100, b"\0")
        )

    def count(self, texts: list[bytes]) -> np.ndarray:
        """Return the number of tokens in each UTF-8 text."""
        if len(self._machine) > MAX_STATES:
            self._machine.forget()
        chunk_size = self._chunk_symbols
        padded = [
            text + b" " * (chunk_size - len(text) % chunk_size)
            for text in map(self._normalised, texts)
        ]
        chunks = self._symbols(b"".join(padded)).reshape(-1, chunk_size)
        return count_tokens_by_scan(
            self._machine,
            chunks,
            lengths_to_offsets([len(text) // chunk_size for text in padded]),
        )

    def _normalised(self, text: bytes) -> bytes:
        for special_token in self._specials:
            # Like a special token, a single digit counts as one token and acts as a word boundary.
            text = text.replace(special_token, b" 0 ")
        if text.translate(None, _SETTLED):
            return self._unicode.normalizer.normalize_str(text.decode()).encode()
        return text.decode().lower().encode()

    def _symbols(self, text: bytes) -> np.ndarray:
        """Convert normalised text, which must end with a space, to transducer input symbols."""
        data = np.frombuffer(text, np.uint8)
        classes = np.frombuffer(
            bytearray(text.translate(self._ascii_classes)), np.uint8
        )
        non_ascii_indices = np.flatnonzero(data >= 0x80)
        code_points = np.frombuffer(
            text.translate(None, _ASCII).decode().encode("utf-32-le"), "<u4"
        )
        classes[non_ascii_indices] = self._classes_of(code_points)[
            np.cumsum(data[non_ascii_indices] >= 0xC0) - 1
        ]

        is_word_end = np.zeros(len(data), bool)
        is_char_end = (data[1:] & 0xC0) != 0x80
        is_word_end[:-1] = (classes[:-1] != classes[1:]) | (
            classes[:-1] == _DIGIT
        ) & is_char_end
        for contraction in re.finditer(CONTRACTIONS.encode(), text):
            start, end = contraction.span()
            if classes[start - 1] != _OTHER:
                is_word_end[start], is_word_end[end - 1] = False, True
        return np.where(
            classes == _SPACE, np.int16(BLANK), data + is_word_end * np.int16(WORD_END)
        )

    def _classes_of(self, code_points: np.ndarray) -> np.ndarray:
        pre_tokenize = self._unicode.pre_tokenizer.pre_tokenize_str
        for code_point in set(
            code_points[self._classes[code_points] == _UNSEEN].tolist()
        ):
            words_when_doubled = len(pre_tokenize(2 * chr(code_point)))
            letter_or_other = (
                _LETTER if len(pre_tokenize("a" + chr(code_point))) == 1 else _OTHER
            )
            self._classes[code_point] = (_SPACE, letter_or_other, _DIGIT)[
                words_when_doubled
            ]
        return self._classes[code_points]


def _validate_tokenizer_type(parts: dict) -> None:
    normalizers = (parts["normalizer"] or {}).get("normalizers", [])
    pre_tokenizers = (parts["pre_tokenizer"] or {}).get("pretokenizers", [{}])
    if (
        [step["type"] for step in normalizers] != NORMALIZERS
        or pre_tokenizers[0].get("pattern") != {"Regex": WORD_PATTERN}
        or not parts["model"].get("end_of_word_suffix")
    ):
        raise ValueError(
            "expected a lower-casing byte-level BPE tokenizer with word-end marks"
        )


def _parse_symbol_merges(model: dict) -> list[tuple[str, str]]:
    """Parse the BPE merges into symbol strings. The file encodes non-printable bytes from U+0100 up."""
    printable_bytes = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    unicode_to_byte = dict(
        enumerate(sorted(set(range(0x100)) - set(printable_bytes)), start=0x100)
    )
    suffix = model["end_of_word_suffix"]

    def to_symbols(token: str) -> str:
        text = token.removesuffix(suffix).translate(unicode_to_byte)
        return (
            text[:-1] + chr(ord(text[-1]) + WORD_END)
            if token.endswith(suffix)
            else text
        )

    return [(to_symbols(left), to_symbols(right)) for left, right in model["merges"]]


@lru_cache(maxsize=1)
def _get_worker_counter(definition: str) -> TokenCounter:
    return TokenCounter(definition)


def _count_batch_tokens(tokenizer: Broadcast, texts: list[bytes]) -> Columns:
    counter = _get_worker_counter(tokenizer.value)
    token_counts = np.zeros(len(texts), np.int64)
    row_indices, segments = zip(
        *((row, segment) for row, text in enumerate(texts) for segment in _parts(text))
    )
    for segment_slice, segment_texts in iter_text_slices(
        pa.array(segments, pa.large_binary())
    ):
        np.add.at(
            token_counts, list(row_indices[segment_slice]), counter.count(segment_texts)
        )
    return {"n_bytes": [len(text) for text in texts], "n_tokens": token_counts}


def _parts(text: bytes) -> Iterator[bytes]:
    """Split a very long text at whitespace, where the transducer is always in its initial state."""
    start = 0
    while match := _WHITE_SPACE.search(text, start + SLICE_BYTES // 2):
        yield text[start : match.start()]
        start = match.start()
    yield text[start:]
