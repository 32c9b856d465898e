"""Remove lines that are exact or near duplicates of an earlier line in the corpus.

Two lines are within edit distance 1 if and only if they match after deleting at most one character
from each at the same position. These deletion variants are hashed and used as join keys. All lines
sharing a variant are within one edit of each other, so each is compared only with the earliest.

A line has two variants per character, and almost none of them match another line. Deleting whole
blocks prunes the candidates: lines that match outside a position also match outside the block that
contains it. The search therefore deletes halves first, then progressively smaller blocks of the
halves that matched, and finally single characters. Pruning causes no false negatives.

Larger edit distances would generate too many variants. Each line is instead split into
``max_edits + 1`` segments, so any near duplicate contains one of them intact at a nearby offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    floor,
    greatest,
    inline,
    least,
    left,
    levenshtein,
    lit,
    posexplode,
    right,
    shiftright,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from tillstar.llm.corpus import WORD, deduplicate_by_key, workspace
from tillstar.llm.expressions import indices, let
from tillstar.operators.joins import join_spread
from tillstar.operators.staging import restage, stage, stage_with_metrics

_BLOCKS_PER_STEP = 16
_MAX_LEAF_BLOCK_CHARS = 32


def remove_repeated_lines(documents: DataFrame, *, max_edits: int = 1) -> DataFrame:
    """Remove duplicate lines from ``text`` and add ``n_lines`` and ``n_removed`` columns.

    Lines are delimited by line feeds. A line is removed if an earlier input line, ordered by
    ``doc_id`` and then position, is within ``max_edits`` code point insertions, deletions or
    substitutions, even if that earlier line is also removed. Lines with no words are always kept
    and are not counted. Exact duplicates are detected by hashes of at least 128 bits, and near
    duplicates are verified against the text. For ``max_edits > 1``, runtime is quadratic in the
    number of lines that share a segment but are not near duplicates.

    Null text stays null, and text with all lines removed becomes empty. Input rows are
    deduplicated by ``corpus.deduplicate_by_key``. Existing ``n_lines`` and ``n_removed`` columns
    are overwritten, and other columns are preserved. Empty input returns no rows.
    """
    if max_edits < 0:
        raise ValueError("max_edits must not be negative.")
    rows = (
        deduplicate_by_key(documents)
        .drop("n_lines", "n_removed")
        .select(struct("*").alias("row"))
    )
    texts = rows.select("row.doc_id", "row.text")

    with workspace(documents.sparkSession) as materialize:
        distinct_lines = stage(_first_occurrences(texts), "lines")
        retained = distinct_lines.select("place")
        if max_edits == 1:
            retained = retained.join(
                _find_one_edit_duplicates(texts, distinct_lines), "place", "left_anti"
            )
        elif max_edits:
            retained = retained.join(
                _find_near_duplicates(texts, distinct_lines, max_edits),
                "place",
                "left_anti",
            )
        line_numbers = collect_list("place.line_no").alias("staying")
        retained = materialize(
            retained.groupBy(col("place.doc_id").alias("owner")).agg(line_numbers)
        )

    joined = rows.join(retained, col("row.doc_id") == col("owner"), "left")
    result = let(
        split("row.text", "\n"), lambda lines: _rebuild_text(lines, col("staying"))
    )
    rewritten = joined.select("row", inline(array(result)))
    rewritten = rewritten.withColumn("row", col("row").withField("text", col("text")))
    return rewritten.select("row.*", "n_lines", "n_removed")


def _rebuild_text(lines: Column, retained_indices: Column) -> Column:
    retained_indices = coalesce(retained_indices, array())

    def build_result(blank_indices: Column) -> Column:
        output_lines = transform(
            sort_array(concat(retained_indices, blank_indices)), lambda i: lines[i]
        )
        n_lines = (coalesce(array_size(lines), lit(0)) - F.size(blank_indices)).cast(
            "long"
        )
        return struct(
            when(lines.isNotNull(), array_join(output_lines, "\n")).alias("text"),
            n_lines.alias("n_lines"),
            (n_lines - F.size(retained_indices)).alias("n_removed"),
        )

    return let(
        F.filter(indices(array_size(lines)), lambda i: ~lines[i].rlike(WORD)),
        build_result,
    )


def _first_occurrences(texts: DataFrame) -> DataFrame:
    """Return each distinct line's earliest ``place`` and its hash keys with either half deleted.

    Lines of different lengths need matching split points, so each line is halved twice: once at
    its own length, and once as if it were a shorter line with one character inserted.
    """
    lines = texts.select(
        "doc_id", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    lines = lines.where(col("line").rlike(WORD)).withColumn("length", F.length("line"))
    keys = []
    for base_length in (col("length"), col("length") - 1):
        midpoint = shiftright(base_length, 1)
        suffix = substr("line", col("length") - base_length + midpoint + 1)
        prefix = substr("line", lit(1), midpoint)
        keys += [
            xxhash64(base_length, lit(0), suffix),
            xxhash64(base_length, lit(1), prefix),
        ]
    digest = xxhash64("line").alias("digest")
    return (
        lines.groupBy(*(key.alias(f"key_{i}") for i, key in enumerate(keys)), digest)
        .agg(F.min(struct("doc_id", "line_no")).alias("place"))
        .select("place", array(*(f"key_{i}" for i in range(len(keys)))).alias("keys"))
    )


def _find_one_edit_duplicates(texts: DataFrame, distinct_lines: DataFrame) -> DataFrame:
    """Return the ``place`` of each distinct line at edit distance 1 from an earlier line."""
    halves = _filter_shared_keys(
        distinct_lines.select("place", posexplode("keys").alias("half", "key"))
    )
    candidates, (max_length,) = stage_with_metrics(
        _join_line_text(texts, halves), "suspects", F.max(F.length("line"))
    )
    blocks = stage(_halves_as_blocks(candidates), "blocks")
    block_size = -(-(max_length or 0) // 2)
    while block_size > _MAX_LEAF_BLOCK_CHARS:
        blocks = restage(blocks, _split_blocks(blocks), "blocks")
        blocks = restage(blocks, _filter_shared_keys(blocks), "blocks")
        block_size = -(-block_size // _BLOCKS_PER_STEP)

    variants = restage(blocks, _deletion_variants(blocks), "variants")
    earliest = (
        variants.groupBy("key")
        .agg(F.min("place").alias("earliest"), F.count("*").alias("lines"))
        .where("lines > 1")
    )
    pairs = variants.join(earliest, "key").where("earliest < place")
    return stage(
        _verify_candidates(pairs, candidates.select("place", "line")), "repeats"
    )


def _filter_shared_keys(df: DataFrame) -> DataFrame:
    shared_keys = df.groupBy("key").count().where("count > 1").select("key")
    return join_spread(
        df, stage(shared_keys, "shared-keys"), "key", "place", "left_semi"
    )


def _join_line_text(texts: DataFrame, halves: DataFrame) -> DataFrame:
    """Look up the text of each line that shares a half with another line."""
    candidates_by_doc = (
        halves.groupBy("place")
        .agg(collect_list(struct("half", "key")).alias("halves"))
        .groupBy("place.doc_id")
        .agg(collect_list(struct("place", "halves")).alias("wanted"))
    )

    def attach_text(lines: Column) -> Column:
        return transform(
            "wanted", lambda entry: entry.withField("line", lines[entry.place.line_no])
        )

    return texts.join(candidates_by_doc, "doc_id").select(
        inline(let(split("text", "\n"), attach_text))
    )


def _halves_as_blocks(candidates: DataFrame) -> DataFrame:
    """Convert the deleted halves of candidate lines into the initial blocks.

    A block is the substring ``core``, at offset ``before``, that is excluded from the hash ``key``.
    It has ``size`` characters, or one more if the line is treated as having an insertion.
    """
    halves = candidates.select("place", "line", inline("halves"))
    length_diff = shiftright("half", 1)
    is_second_half = col("half") % 2 == 1
    base_length = F.length("line") - length_diff
    midpoint = shiftright(base_length, 1)
    offset = when(is_second_half, midpoint).otherwise(0)
    size = when(is_second_half, base_length - midpoint).otherwise(midpoint)
    block_text = substr("line", offset + 1, size + length_diff)
    return halves.select(
        "place",
        "key",
        offset.alias("before"),
        size.alias("size"),
        block_text.alias("core"),
    )


def _split_blocks(blocks: DataFrame) -> DataFrame:
    size = col("size")
    n_leaf_blocks = ceil(size / _MAX_LEAF_BLOCK_CHARS).cast("int")
    n_parts = greatest(lit(1), least(lit(_BLOCKS_PER_STEP), n_leaf_blocks))

    def build_block(part: Column) -> Column:
        start, end = (
            floor(size.cast("long") * i / n_parts).cast("int") for i in (part, part + 1)
        )
        width = end - start + F.length("core") - size
        return struct(
            _deletion_hash(start, width).alias("key"),
            (col("before") + start).alias("before"),
            (end - start).alias("size"),
            substr("core", start + 1, width).alias("core"),
        )

    return blocks.select("place", inline(transform(indices(n_parts), build_block)))


def _deletion_variants(blocks: DataFrame) -> DataFrame:
    """Generate a key for each single-character deletion and possible insertion point in a block."""

    def build_variants(count: Column, width: int) -> Column:
        def build_variant(start: Column) -> Column:
            key = _deletion_hash(start, lit(width))
            return struct(key.alias("key"), (col("before") + start).alias("before"))

        return transform(indices(count), build_variant)

    length = F.length("core")
    n_insertion_points = when(length == col("size"), length + 1).otherwise(0)
    return blocks.select(
        "place",
        inline(
            concat(build_variants(length, 1), build_variants(n_insertion_points, 0))
        ),
    )


def _deletion_hash(start: Column, width: Column) -> Column:
    """Hash the line with ``width`` characters deleted at offset ``start`` of its block."""
    prefix = substr("core", lit(1), start)
    suffix = substr("core", start + width + 1)
    return xxhash64("key", start, prefix, suffix)


def _verify_candidates(pairs: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the ``place`` of each line confirmed to be within one edit of its ``earliest`` match.

    Common prefixes and suffixes do not affect edit distance, so they are compared directly and
    Levenshtein runs only on the characters between them. This is linear in the line length.
    """
    pairs = pairs.groupBy("place", "earliest").agg(F.min("before").alias("before"))
    pairs = stage(pairs, "pairs")
    other_lines = lines.toDF("earliest", "other")
    joined = join_spread(
        pairs.join(lines, "place"), other_lines, "earliest", "place", probe=pairs
    )
    prefix_len = col("before")
    suffix_len = greatest(
        lit(0), least(F.length("line"), F.length("other")) - prefix_len - 1
    )
    infixes = (
        substr(t, prefix_len + 1, F.length(t) - prefix_len - suffix_len)
        for t in ("line", "other")
    )
    return joined.where(
        (left("line", prefix_len) == left("other", prefix_len))
        & (right("line", suffix_len) == right("other", suffix_len))
        & (levenshtein(*infixes, 1) >= 0)
    ).select("place")


def _find_near_duplicates(
    texts: DataFrame, distinct_lines: DataFrame, max_edits: int
) -> DataFrame:
    """Return the ``place`` of each distinct line within ``max_edits`` of an earlier line.

    Lines are first compared with the earliest line sharing a segment, which resolves large
    clusters of near duplicates with one comparison per line. Only the lines still unmatched are
    compared with the other lines sharing that segment.
    """
    positions = distinct_lines.groupBy("place.doc_id").agg(
        collect_list("place").alias("places")
    )

    def attach_text(doc_lines: Column) -> Column:
        return transform(
            "places", lambda position: struct(position, doc_lines[position.line_no])
        )

    lines = texts.join(positions, "doc_id").select(
        inline(let(split("text", "\n"), attach_text))
    )
    lines = stage(lines.toDF("place", "line"), "lines")

    def find_matches(probe_keys: DataFrame, index_keys: DataFrame) -> DataFrame:
        pairs = join_spread(probe_keys, index_keys, "key", "place", "inner").where(
            "earlier < place"
        )
        pairs = stage(pairs.select("place", "earlier").distinct(), "pairs")
        other_lines = lines.toDF("earlier", "other")
        joined = join_spread(
            pairs.join(lines, "place"), other_lines, "earlier", "place", probe=pairs
        )
        return stage(
            joined.where(levenshtein("line", "other", max_edits) >= 0)[["place"]],
            "repeats",
        )

    segments = range(max_edits + 1)
    # At least one intact segment has no more edits on each side than segments on that side.
    alignments = [
        (segment, length_diff, shift)
        for segment in segments
        for length_diff in range(-max_edits, max_edits + 1)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_edits - segment
    ]
    index_keys = _segment_keys(
        lines, len(segments), [(segment, 0, 0) for segment in segments]
    )
    index_keys = stage(index_keys.toDF("earlier", "key"), "segments")
    earliest = stage(
        index_keys.groupBy("key").agg(F.min("earlier").alias("earlier")), "segments"
    )
    probe_keys = join_spread(
        _segment_keys(lines, len(segments), alignments),
        earliest,
        "key",
        "place",
        "inner",
    )
    probe_keys = stage(probe_keys.where("earlier < place").drop("earlier"), "segments")
    matched = find_matches(probe_keys, earliest)
    return matched.union(
        find_matches(probe_keys.join(matched, "place", "left_anti"), index_keys)
    )


def _segment_keys(
    lines: DataFrame, n_segments: int, alignments: list[tuple[int, int, int]]
) -> DataFrame:
    """Return a hash ``key`` for each line and ``(segment, length_diff, shift)`` alignment.

    Segment boundaries are those of a line ``length_diff`` characters shorter, offset by ``shift``.
    """
    segment, length_diff, shift = (col("move")[i] for i in range(3))
    base_length = (col("length") - length_diff).cast("long")
    start, end = (
        floor(base_length * i / n_segments).cast("int") for i in (segment, segment + 1)
    )
    key = xxhash64(base_length, segment, substr("line", start + shift + 1, end - start))
    return (
        lines.withColumn("length", F.length("line"))
        .withColumn("move", explode(lit([list(alignment) for alignment in alignments])))
        .select("place", key.alias("key"))
    )
