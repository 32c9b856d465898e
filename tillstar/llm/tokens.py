"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

from __future__ import annotations

import os
from functools import cached_property
from itertools import chain
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tillstar.llm.arrays import TextArray, expand_counts, lengths_to_offsets
from tillstar.llm.corpus import Columns, broadcast, map_texts, select_texts

_CHUNK_BYTES = 4 << 20
_MAX_CACHE_BYTES = 96 << 20
_ENCODE_BATCH_SIZE = 2048


def tokenize_into_chunks(
    documents: DataFrame,
    tokenizer_file: str,
    *,
    capacity: int = 2048,
    end_id: int = 0,
    word_by_word: bool = False,
    word_ends: str = "",
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split into chunks of ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset), ``length`` and
    ``ids`` (little-endian uint32). The last chunk may be shorter. No special tokens are added.

    Set ``word_by_word`` if the tokenizer drops whitespace and never uses context across it. The ids
    are the same, but each worker only encodes words missing from its cache. If the tokenizer also
    splits certain ASCII punctuation from a preceding ASCII letter, list it in ``word_ends`` to
    avoid re-encoding a word when it is followed by, say, a comma or a full stop.

    Null or empty text yields one chunk containing ``end_id``. Rows are deduplicated by
    ``corpus.deduplicate_by_key``, other columns are ignored, and empty input returns no rows.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    encoder = broadcast(
        documents.sparkSession, _CachingEncoder(tokenizer_json, word_ends)
    )

    def tokenize_batch(rows: pa.RecordBatch, _: TextArray) -> Columns:
        encode = encoder.value.encode_words if word_by_word else encoder.value.encode
        encoded = encode(rows["text"])
        offsets = encoded.offsets.to_numpy()
        ids = np.insert(encoded.values.to_numpy(), offsets[1:], end_id)
        token_counts = np.diff(offsets) + 1
        row_indices, chunk_indices = expand_counts(-(-token_counts // capacity))
        lengths = np.minimum(
            capacity, token_counts[row_indices] - chunk_indices * capacity
        )
        return {
            "doc_id": rows["doc_id"].take(row_indices),
            "piece": chunk_indices,
            "start": chunk_indices * capacity,
            "length": lengths,
            "ids": TextArray(
                ids.view(np.uint8), 4 * lengths_to_offsets(lengths)
            ).to_arrow(),
        }

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_texts(select_texts(documents), tokenize_batch, schema, _CHUNK_BYTES)


class _CachingEncoder:
    """A per-worker tokenizer with a size-bounded cache of encoded words."""

    def __init__(self, tokenizer_json: str, word_ends: str):
        self._definition = tokenizer_json
        self._is_word_end = bytes(
            byte in word_ends.encode("ascii") for byte in range(256)
        )
        self._memory: list[tuple[pa.Array, pa.Array]] = []

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # A task has one core, but by default the tokenizer starts a thread per core on the host.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return Tokenizer.from_str(self._definition)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        ids, counts = [np.empty(0, "<u4")], []
        for start in range(0, len(texts), _ENCODE_BATCH_SIZE):
            raw_texts = (
                texts[start : start + _ENCODE_BATCH_SIZE].cast(pa.binary()).to_pylist()
            )
            strings = [text.decode(errors="replace") for text in raw_texts]
            encodings = self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            id_lists = [encoding.ids for encoding in encodings]
            counts += map(len, id_lists)
            ids.append(np.fromiter(chain.from_iterable(id_lists), "<u4"))
        offsets = lengths_to_offsets(np.array(counts, np.int64)).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, np.concatenate(ids))

    def encode_words(self, texts: pa.Array) -> pa.ListArray:
        word_lists = pc.ascii_split_whitespace(
            self._with_signs_apart(TextArray.of(texts))
        )
        words = word_lists.values.dictionary_encode()
        ids = self._recall(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(word_lists.offsets), ids.values
        )

    def _with_signs_apart(self, texts: TextArray) -> pa.Array:
        data, offsets = texts
        is_punctuation = np.frombuffer(
            data.tobytes().translate(self._is_word_end), bool
        )
        preceding = np.flatnonzero(is_punctuation[1:])
        split_points = (
            preceding[np.isin(data[preceding], list(ascii_letters.encode()))] + 1
        )
        spaced = TextArray(
            np.insert(data, split_points, ord(" ")),
            offsets + np.searchsorted(split_points, offsets),
        )
        return spaced.to_arrow().view(pa.string())

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct ``words``, encoding only the cache misses."""
        if (
            sum(cached_words.nbytes + ids.nbytes for cached_words, ids in self._memory)
            > _MAX_CACHE_BYTES
        ):
            self._memory.clear()
        cached_words = pa.chunked_array(
            [cached_words for cached_words, _ in self._memory], words.type
        )
        cached_ids = pa.chunked_array(
            [ids for _, ids in self._memory], pa.list_(pa.uint32())
        )
        word_indices = pc.index_in(cached_words, value_set=words)
        hits = word_indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(words)), hits)
        new_ids = self.encode(words.take(misses))
        self._memory.append((words.take(misses), new_ids))
        ids = pa.concat_arrays(
            [*cached_ids.filter(word_indices.is_valid()).chunks, new_ids]
        )
        return ids.take(np.argsort(np.concatenate([hits, misses])))
