"""Test line deduplication against a brute-force comparison of each line with earlier lines."""

from __future__ import annotations

import random
from os.path import commonprefix

import pytest

from tests.llm.made_up_corpus import EDGE_CASE_TEXTS, collect_by_id, documents
from tests.support import executed_plan
from tillstar.llm import queries
from tillstar.llm.line_dedup import remove_repeated_lines


def within_one_edit(a: str, b: str) -> bool:
    pos = len(commonprefix([a, b]))
    return (
        a[pos + 1 :] == b[pos + 1 :]
        or a[pos:] == b[pos + 1 :]
        or a[pos + 1 :] == b[pos:]
    )


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


def expected_texts(
    texts, is_duplicate=within_one_edit, max_edits=1
) -> dict[int, tuple]:
    seen_by_length, result = {}, {}
    for doc_id in sorted(texts):
        output_lines, n_lines, n_removed = [], 0, 0
        for line in (texts[doc_id] or "").split("\n"):
            should_remove = False
            if line.strip(" \t\v\f\r"):
                lengths = range(len(line) - max_edits, len(line) + max_edits + 1)
                candidates = (
                    candidate
                    for length in lengths
                    for candidate in seen_by_length.get(length, ())
                )
                should_remove = any(
                    is_duplicate(line, candidate) for candidate in candidates
                )
                seen_by_length.setdefault(len(line), set()).add(line)
                n_lines = n_lines + 1
                n_removed = n_removed + should_remove
            output_lines += [] if should_remove else [line]
        result[doc_id] = (texts[doc_id] and "\n".join(output_lines), n_lines, n_removed)
    return result


def collect_dedup_results(df) -> dict[int, tuple]:
    return {
        doc_id: (row.text, row.n_lines, row.n_removed)
        for doc_id, row in collect_by_id(df).items()
    }


def test_sample_documents_match_reference(spark, sample, sample_texts):
    result = queries.documents_without_repeated_lines(spark, sample)
    assert collect_dedup_results(result) == expected_texts(sample_texts)
    assert "Python" not in executed_plan(result)


def test_handles_all_edit_types_and_positions(spark, spread_out):
    rng, lines = random.Random(0), []
    for length in (*range(1, 9), 63, 64, 65, 66, 131, 1100):
        for pos in range(0, length + 1, 1 if length < 200 else 17):
            for num_deleted, inserted in ((0, "é"), (1, "😀"), (1, ""), (2, "zz")):
                line = "".join(rng.choices("abcdefgñ", k=length))
                lines += [line, line[:pos] + inserted + line[pos + num_deleted :]]
    rng.shuffle(lines)
    texts = {doc_id: "\n".join(lines[doc_id::40]) for doc_id in range(40)}
    assert collect_dedup_results(
        remove_repeated_lines(documents(spark, texts))
    ) == expected_texts(texts)


def test_handles_edge_case_documents(odd):
    result = remove_repeated_lines(odd)
    assert collect_dedup_results(result) == expected_texts(EDGE_CASE_TEXTS)
    assert set(result.columns) == set(odd.columns)
    assert {(row.owner, row.row, row["with.dot"]) for row in result.collect()} == {
        ("extra",) * 3
    }
    assert remove_repeated_lines(odd.limit(0)).collect() == []


def test_zero_max_edits_removes_only_exact_duplicates(odd):
    result = remove_repeated_lines(odd, max_edits=0)
    assert collect_dedup_results(result) == expected_texts(EDGE_CASE_TEXTS, str.__eq__)
    with pytest.raises(ValueError):
        remove_repeated_lines(odd, max_edits=-1)


@pytest.mark.parametrize("edits", [2, 3])
def test_larger_max_edits_finds_all_near_duplicates(spark, edits):
    # Generate synthetic lines and copies of them with random edits.
    rng, lines = random.Random(edits), [" ", ""]
    for length in (*range(1, 14), 23, 41) * 4:
        line = "".join(rng.choices("abcdefñ😀", k=length))
        lines.append(line)
        for num_edits in (edits, edits, edits + 1):
            for _ in range(num_edits):
                pos = rng.randint(0, len(line))
                num_deleted, inserted = rng.choice([(0, "é"), (1, "z"), (1, "")])
                line = line[:pos] + inserted + line[pos + num_deleted :]
            lines.append(line)
    rng.shuffle(lines)
    texts = {doc_id: "\n".join(lines[doc_id::9]) for doc_id in range(9)} | {9: None}
    expected = expected_texts(texts, lambda a, b: distance(a, b) <= edits, edits)
    assert (
        collect_dedup_results(
            remove_repeated_lines(documents(spark, texts), max_edits=edits)
        )
        == expected
    )
