"""Test token chunking against the plain tokenizer, and packing against a sequential reference."""

from __future__ import annotations

import os
import random
import struct
import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.made_up_corpus import EDGE_CASE_TEXTS, documents, generate_text
from tillstar.llm import queries
from tillstar.llm.packing import pack_pieces, packed_sequences, plan_slots
from tillstar.llm.tokens import tokenize_into_chunks
from tillstar.operators.frames import create_small_dataframe


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def expected_pieces(texts) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_file(queries.TOKENIZER_FILE))
    chunks = []
    for doc_id, text in texts.items():
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for chunk_index, start in enumerate(range(0, len(token_ids), 2048)):
            chunk = token_ids[start : start + 2048]
            checksum = zlib.crc32(struct.pack(f"<{len(chunk)}I", *chunk))
            chunks.append((doc_id, chunk_index, start, len(chunk), checksum))
    return sorted(chunks)


def reference_sequence_lengths(lengths, capacity) -> list[int]:
    large_lengths = sorted(length for length in lengths if 3 * length > capacity)
    sequence_lengths = []
    while large_lengths:
        sequence_lengths.append(large_lengths.pop())
        if candidates := [
            length
            for length in large_lengths
            if sequence_lengths[-1] + length <= capacity
        ]:
            sequence_lengths[-1] += candidates[-1]
            large_lengths.remove(candidates[-1])
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        best_fit = max(
            (used for used in sequence_lengths if used + length <= capacity),
            default=None,
        )
        if best_fit is None:
            sequence_lengths.append(length)
        else:
            sequence_lengths[sequence_lengths.index(best_fit)] += length
    return sorted(sequence_lengths)


def validated_sequence_lengths(placements) -> list[int]:
    """Return sorted sequence lengths from (sequence_id, offset, length) placements.

    Asserts that the placements have no gaps or overlaps.
    """
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    return sorted(sequence_lengths.values())


def assert_packed(rows, texts):
    assert sorted(tuple(row[:5]) for row in rows) == expected_pieces(texts)
    sequence_lengths = validated_sequence_lengths(
        (row.sequence_id, row.offset, row.length) for row in rows
    )
    assert sequence_lengths == reference_sequence_lengths(
        [row.length for row in rows], 2048
    )


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 12)))
def test_histogram_plan_matches_sequential_packing(histogram):
    placements = [
        (
            slots.first_sequence + sequence_index,
            slots.offset + slot_index * slots.length,
            slots.length,
        )
        for slots in plan_slots(histogram, 30)
        for sequence_index in range(slots.sequences)
        for slot_index in range(slots.each)
    ]
    assert Counter(length for *_, length in placements) == histogram
    assert validated_sequence_lengths(placements) == reference_sequence_lengths(
        list(Counter(histogram).elements()), 30
    )


def test_plan_size_is_bounded_for_large_corpus():
    histogram = {length: 10**12 // length**2 + length for length in range(1, 2049)}
    assert len(plan_slots(histogram, 2048)) < 10 * 2048


def test_sample_documents_match_reference(spark, sample, sample_texts):
    assert_packed(queries.packed_documents(spark, sample).collect(), sample_texts)


def test_handles_edge_case_documents(odd, spread_out):
    assert_packed(queries.pack(odd).collect(), EDGE_CASE_TEXTS)
    assert queries.pack(odd.limit(0)).collect() == []


def test_per_word_tokenization_matches_full_text_tokenization(spark):
    fragments = [
        *queries.WORD_END_CHARS,
        *"as'tΣé1 \n\xa0|",
        "'ll",
        "\u0301",
        "\u0338",
        "<|endoftext|>",
    ]
    texts = {
        n: "".join(random.Random(n).choices(fragments, k=n % 40)) for n in range(2000)
    }
    assert_packed(queries.pack(documents(spark, texts)).collect(), texts)


def test_texts_round_trip_through_packed_sequences(spark):
    texts = {
        doc_id: generate_text(doc_id * 7, doc_id) + "\n  end" for doc_id in range(12)
    }
    tokenizer_path = tokenizer_file("byte_bpe_50k.json")
    chunks_df = tokenize_into_chunks(
        documents(spark, texts), tokenizer_path, capacity=64, end_id=50256
    )
    packed_df = pack_pieces(chunks_df, capacity=64)
    sequences = {
        row.sequence_id: row.ids for row in packed_sequences(packed_df).collect()
    }
    token_ids = defaultdict(list)
    for row in packed_df.orderBy("doc_id", "piece").collect():
        struct_format = f"<{row.length}I"
        token_ids[row.doc_id] += struct.unpack_from(
            struct_format, sequences[row.sequence_id], 4 * row.offset
        )
    assert (
        dict(
            zip(
                token_ids,
                Tokenizer.from_file(tokenizer_path).decode_batch(
                    list(token_ids.values())
                ),
            )
        )
        == texts
    )


def test_packs_duplicate_chunks_and_rejects_invalid_lengths(spark):
    schema = "doc_id long, piece int, length long, offset string, lane string"
    packed_df = pack_pieces(
        create_small_dataframe(spark, [(1, 0, 4, "old", "own")] * 5, schema), capacity=8
    )
    assert validated_sequence_lengths(
        packed_df.select("sequence_id", "offset", "length").collect()
    ) == [4, 8, 8]
    assert {row.lane for row in packed_df.collect()} == {"own"}
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(
            create_small_dataframe(spark, [(1, 0, 9), (2, 0, None)], schema), capacity=8
        )
