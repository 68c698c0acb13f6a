"""Tokenize documents into chunks of token IDs.

Byte-level BPE encodes each word independently, so each distinct word in a batch is encoded once and the texts are
reassembled from the results. This produces the same IDs as encoding the full texts, but several times faster.
"""

import json
import os
import re
from array import array
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tablecensus.llm.arrays import batch_slices, concat_ranges
from tablecensus.llm.texts import (
    SLICE_BYTES,
    SPACES,
    Texts,
    binary_column,
    iter_text_slices,
    texts_from_arrow,
    translate_bytes,
)

PIECE_SCHEMA = "doc_id long, doc_tokens long, start long, length long, ids binary, tokens_before long"

# ASCII character classes: 1 = alphanumeric, 2 = punctuation, 3 = whitespace, 0 = any other byte.
# A transition from a nonzero class to a higher one is always a token boundary.
ASCII_CHAR_CLASSES = bytes(
    (
        3
        if byte in SPACES
        else 0 if not 0x20 < byte < 0x7F else 1 if chr(byte).isalnum() else 2
    )
    for byte in range(256)
)

# Bytes that cannot start a UTF-8 whitespace character. A space before one of them always starts a token.
NEVER_SPACE = bytes(
    byte > 0x20 and byte not in b"\xc2\xe1\xe2\xe3" for byte in range(256)
)

# Latin, Greek and Cyrillic letters with an optional leading space. The pre-tokenizer never splits these words.
PLAIN_WORD = r"\A ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ώЀ-џ]+\z"

# Byte-level BPE alphabet: printable bytes map to themselves, the rest to consecutive code points from U+0100.
NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
BYTE_TO_UNICODE = np.array(
    [
        256 + NON_PRINTABLE_BYTES.index(byte) if byte in NON_PRINTABLE_BYTES else byte
        for byte in range(256)
    ],
    "<u2",
)


def read_tokenizer(
    filename: str, folder: str | None = None, specials_as_text: bool = False
) -> str:
    """Read a Hugging Face ``tokenizers`` file as a JSON string. ``folder`` defaults to ``$TOKENIZER_DIR``.

    As in that library, special token strings in a text encode as special tokens, unless ``specials_as_text`` is set.
    """
    tokenizer_json = (Path(folder or os.environ["TOKENIZER_DIR"]) / filename).read_text(
        encoding="utf-8"
    )
    if not specials_as_text:
        return tokenizer_json
    config = json.loads(tokenizer_json)
    return json.dumps(
        config
        | {
            "added_tokens": [
                token for token in config["added_tokens"] if not token["special"]
            ]
        }
    )


def vocabulary_size(tokenizer_json: str) -> int:
    return max(Tokenizer.from_str(tokenizer_json).get_vocab().values()) + 1


def _splits_into_words(tokenizer: Tokenizer) -> bool:
    """Return whether this is a plain byte-level tokenizer whose tokens never cross word boundaries."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and not any(
            token.lstrip or token.rstrip or token.single_word or token.normalized
            for token in added_tokens
        )
    )


class Encoder:
    """Encodes batches of texts as token IDs."""

    def __init__(self, tokenizer_json: str, end_id: int, id_bytes: int) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.end_id = end_id
        self.id_type = np.dtype(f"<u{id_bytes}")
        self.by_word = _splits_into_words(self.tokenizer)
        self.named_ids = {
            token.content: id_
            for id_, token in self.tokenizer.get_added_tokens_decoder().items()
        }
        self.names = "|".join(
            map(re.escape, sorted(self.named_ids, key=len, reverse=True))
        ).encode()

    def encode(self, column: pa.Array) -> pa.Array:
        """Return each text's token IDs, followed by ``end_id``, as bytes.

        Distinct words are encoded once for the whole column, then expanded slice by slice to limit memory use.
        """
        word_batches = [self._words(texts) for _, texts in iter_text_slices(column)]
        words = (
            pa.chunked_array([batch for batch, _ in word_batches], pa.binary())
            .dictionary_encode()
            .combine_chunks()
        )
        encoded_words = self._encode_words(words.dictionary.cast(pa.string()))
        results = [pa.array([], pa.binary())]
        batch_start = 0
        for batch, word_offsets in word_batches:
            data, offsets = texts_from_arrow(
                encoded_words.take(
                    words.indices[batch_start : batch_start + len(batch)]
                )
            )
            bounds = offsets[word_offsets] // self.id_type.itemsize
            ids = np.insert(data.view(self.id_type), bounds[1:], self.end_id)
            results.append(self._as_bytes(ids, bounds + np.arange(len(bounds))))
            batch_start += len(batch)
        return pa.concat_arrays(results)

    def _as_bytes(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        return binary_column(ids.view(np.uint8), offsets * self.id_type.itemsize)

    def _named_spans(self, texts: Texts) -> Iterator[tuple[int, int]]:
        if self.names and re.search(self.names, texts.data):
            for start, end in pairwise(texts.offsets):
                yield from (
                    match.span()
                    for match in re.compile(self.names).finditer(texts.data, start, end)
                )

    def _words(self, texts: Texts) -> tuple[pa.Array, np.ndarray]:
        """Split texts at guaranteed token boundaries and return the words, along with per-text offsets."""
        bounds = np.unique(texts.offsets)
        if self.by_word:
            char_classes = translate_bytes(texts.data, ASCII_CHAR_CLASSES)
            is_boundary = np.zeros(len(char_classes) + 1, bool)
            is_boundary[:-2] = (texts.data[:-1] == 0x20) & translate_bytes(
                texts.data[1:], NEVER_SPACE
            ).view(bool)
            is_boundary[1:-1] |= (char_classes[:-1] > 0) & (
                char_classes[:-1] < char_classes[1:]
            )
            # An added token is treated as a single word and terminates the preceding text.
            added_token_spans = np.array([*self._named_spans(texts)], np.int64)
            for start, end in added_token_spans:
                is_boundary[max(start - 1, 0) : end] = False
            is_boundary[added_token_spans] = is_boundary[bounds] = True
            bounds = np.flatnonzero(is_boundary)
        return binary_column(texts.data, bounds), np.searchsorted(bounds, texts.offsets)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return each word's token IDs as bytes."""
        ids, offsets = array("I"), array("q", [0])
        for word_token_ids in (
            self._merged(words) if self.by_word else self._encoded_whole(words)
        ):
            ids.extend(word_token_ids)
            offsets.append(len(ids))
        return self._as_bytes(np.array(ids, self.id_type), np.array(offsets))

    def _merged(self, words: pa.Array) -> Iterator[list[int]]:
        """Encode words directly with the BPE model, skipping pre-tokenization for those matching ``PLAIN_WORD``."""
        tokenize = self.tokenizer.model.tokenize
        pre_tokenize = self.tokenizer.pre_tokenizer.pre_tokenize_str
        data, offsets = texts_from_arrow(words)
        byte_level_text = BYTE_TO_UNICODE[data].tobytes().decode("utf-16-le")
        plain_mask = pc.match_substring_regex(words, PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        for (start, end), is_plain in zip(
            pairwise(offsets.tolist()), plain_mask.tolist()
        ):
            if is_plain:
                yield [token.id for token in tokenize(byte_level_text[start:end])]
            elif (word := data[start:end].tobytes().decode()) in self.named_ids:
                yield [self.named_ids[word]]
            else:
                yield [
                    token.id
                    for pre_token, _ in pre_tokenize(word)
                    for token in tokenize(pre_token)
                ]

    def _encoded_whole(self, texts: pa.Array) -> Iterator[list[int]]:
        return (
            self.tokenizer.encode(text.as_py(), add_special_tokens=False).ids
            for text in texts
        )


def encode_documents(
    documents: DataFrame,
    tokenizer_json: str,
    end_id: int,
    id_bytes: int,
    max_chunk_tokens: int,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split into chunks of ``max_chunk_tokens`` plus any remainder.

    Returns ``doc_id``, ``doc_tokens``, the chunk's ``start`` and ``length``, its ``ids`` (little-endian, ``id_bytes``
    bytes each), and ``tokens_before``, the number of preceding tokens in the partition. ``tokenizer_json`` is the
    output of ``read_tokenizer``. Null text is treated as empty, and invalid UTF-8 is replaced with U+FFFD.
    """
    tokenizer_bc = documents.sparkSession.sparkContext.broadcast(tokenizer_json)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, token_offset = None, 0
        for batch in batches:
            encoder = encoder or Encoder(tokenizer_bc.value, end_id, id_bytes)
            data, offsets = texts_from_arrow(encoder.encode(batch["text"]))
            n_tokens = np.diff(offsets) // id_bytes
            n_chunks = -(-n_tokens // max_chunk_tokens)
            doc_idx = np.repeat(np.arange(len(n_tokens)), n_chunks)
            starts = max_chunk_tokens * concat_ranges(np.zeros_like(n_tokens), n_chunks)
            bounds = np.append(offsets[doc_idx] // id_bytes + starts, n_tokens.sum())
            chunks = pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "doc_tokens": n_tokens[doc_idx],
                    "start": starts,
                    "length": np.diff(bounds),
                    "ids": binary_column(data, bounds * id_bytes),
                    "tokens_before": token_offset + bounds[:-1],
                }
            )
            token_offset += bounds[-1]
            yield from (
                chunks[row_slice] for row_slice in batch_slices(bounds, SLICE_BYTES)
            )

    texts_df = documents.select(
        col("doc_id").cast("long"), make_valid_utf8("text").alias("text")
    )
    return texts_df.mapInArrow(encode_partition, PIECE_SCHEMA)
