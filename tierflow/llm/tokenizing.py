"""Encode texts as token ids on the executors, using a vocabulary file from the ``tokenizers`` library."""

import hashlib
import os
import string
from dataclasses import dataclass
from itertools import chain, product
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tierflow.llm.batches import from_utf8_buffers, to_utf8_buffers

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
CACHE_BYTES = 48 * 2**20

_STRINGS_PER_CALL = 256
_ID_LIST_TYPE = pa.large_list(pa.uint32())
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\r"))
# UTF-8 lead bytes that cannot start whitespace. Every non-ASCII space starts with one of the four excluded bytes.
_IS_NON_SPACE = (np.arange(256) > 0x20) & ~np.isin(
    np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3]
)


@dataclass(frozen=True)
class TokenizerFile:
    """A tokenizer's JSON ``definition`` and a ``version`` that includes its content hash."""

    definition: str
    version: str

    @classmethod
    def read(cls, filename: str, directory: str | None = None) -> Self:
        """Read ``filename`` from ``directory`` (default: $TOKENIZER_DIR). The file is only needed on the driver."""
        path = Path(directory or os.environ[TOKENIZER_DIR_ENV_VAR], filename)
        content = path.read_bytes()
        return cls(
            content.decode(), f"{path.stem}@{hashlib.sha256(content).hexdigest()[:12]}"
        )

    def share(self, spark: SparkSession) -> Broadcast:
        """Broadcast the definition to the executors for use with :func:`get_cached_encoder`."""
        return spark.sparkContext.broadcast({"definition": self.definition})


class CachingEncoder:
    """An encoder that returns the same ids as the underlying tokenizer but tokenizes each distinct word only once.

    Texts are split before a word's leading space and before its trailing punctuation, and the ids of those pieces are
    cached up to ``memo_bytes``. If the tokenizer's tokens can span these boundaries, whole texts are encoded instead.
    """

    def __init__(self, definition: str, memo_bytes: int = CACHE_BYTES) -> None:
        # Disable tokenizer threading by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memo_bytes = memo_bytes
        self._memo = pa.table(
            {
                "piece": pa.array([], pa.large_string()),
                "ids": pa.array([], _ID_LIST_TYPE),
            }
        )

        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        closing_chars = (
            set(string.punctuation)
            - {"'"}
            - set("".join(tok.content for tok in added_tokens))
        )
        self._is_closing = np.isin(np.arange(256), list(map(ord, closing_chars)))
        spans_space = any(
            tok.lstrip or tok.rstrip or tok.content.split() != [tok.content]
            for tok in added_tokens
        )
        self.by_word = not spans_space and self._respects_cuts()

    def encode(self, texts: pa.Array) -> pa.LargeListArray:
        """Return the token ids of each text, without adding special tokens."""
        if not self.by_word:
            return self._ask(texts)
        pieces, text_offsets = self._cut(texts)
        dict_encoded = pieces.dictionary_encode()
        ids_by_piece = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.LargeListArray.from_arrays(
            ids_by_piece.offsets.take(text_offsets), ids_by_piece.values
        )

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split ``texts`` at word boundaries. Return a flat array of pieces and each text's offset into it."""
        data, offsets = to_utf8_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = _IS_LETTER[data[:-1]] & self._is_closing[data[1:]]
        is_boundary[:-2] |= _IS_SPACE[data[:-1]] & _IS_NON_SPACE[data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return from_utf8_buffers(data, boundaries), np.searchsorted(boundaries, offsets)

    def _look_up(self, pieces: pa.Array) -> pa.LargeListArray:
        """Return the token ids of the distinct ``pieces``, calling the tokenizer only for cache misses."""
        piece_indices = pc.index_in(self._memo["piece"], pieces)
        hits = piece_indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(pieces)), hits)
        new_entries = pa.table(
            {"piece": pieces.take(misses), "ids": self._ask(pieces.take(misses))}
        )
        ids = pa.concat_arrays(
            [
                *self._memo["ids"].filter(piece_indices.is_valid()).chunks,
                *new_entries["ids"].chunks,
            ]
        )
        if self._memo.nbytes + new_entries.nbytes <= self._memo_bytes:
            self._memo = pa.concat_tables([self._memo, new_entries]).combine_chunks()
        return ids.take(np.argsort(np.concatenate([hits, misses])))

    def _ask(self, strings: pa.Array) -> pa.LargeListArray:
        chunks = [pa.array([], _ID_LIST_TYPE)]
        for start in range(0, len(strings), _STRINGS_PER_CALL):
            batch = (
                strings[start : start + _STRINGS_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            chunks.append(
                pa.array([encoding.ids for encoding in encodings], _ID_LIST_TYPE)
            )
        return pa.concat_arrays(chunks)

    def _respects_cuts(self) -> bool:
        """Check that splitting a text first does not change its pre-tokenization at any kind of word boundary."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer

        def pre_tokenize(text: str) -> list[str]:
            normalized = normalizer.normalize_str(text) if normalizer else text
            return [word for word, _ in pre_tokenizer.pre_tokenize_str(normalized)]

        samples = ["a", "É", "7", ".", "'s", "\N{COMBINING ACUTE ACCENT}"]
        separators = [
            "",
            " ",
            "\n",
            "\t",
            "\r",
            "  ",
            "\r\n",
            "\n ",
            "\n\n",
            *string.punctuation,
        ]
        probe = "".join(map("".join, product(samples, separators, samples)))
        pieces = self._cut(pa.array([probe]))[0].to_pylist()
        return pre_tokenizer is not None and pre_tokenize(probe) == list(
            chain.from_iterable(map(pre_tokenize, pieces))
        )


def get_cached_encoder(broadcast: Broadcast) -> CachingEncoder:
    """Return the encoder for a broadcast tokenizer. Workers reuse it and its cache for the broadcast's lifetime."""
    if "encoder" not in broadcast.value:
        broadcast.value["encoder"] = CachingEncoder(broadcast.value["definition"])
    return broadcast.value["encoder"]
