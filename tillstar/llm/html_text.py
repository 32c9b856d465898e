"""Extract the article text of web pages, learning each host's boilerplate from its own pages.

A host's pages are concatenated into one token stream, where each block is a marker for its DOM
path followed by its words. In the suffix array of that stream, a long substring shared by many
pages appears as a run of adjacent suffixes from distinct pages. Blocks covered by such substrings
are boilerplate, and the article is selected from the remaining runs of unique blocks.

A host too large for one task is split into shards. Counts are aggregated by host and substring,
so a repeat is detected even if no single shard contains it twice. Each shard receives the totals
for its own substrings only, so no task has to hold all of a host's repeats.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    least,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from tillstar.llm.arrays import (
    SPACE_SEPARATED,
    TextArray,
    WordArray,
    hash_windows,
    lengths_to_offsets,
    sorted_distinct,
)
from tillstar.llm.corpus import arrow_schema, deduplicate_by_key, workspace
from tillstar.llm.html_article import extract_article_blocks, sitewide_threshold
from tillstar.llm.html_blocks import Page
from tillstar.llm.suffix_array import suffix_array
from tillstar.llm.urls import extract_host
from tillstar.operators.frames import union_all
from tillstar.operators.joins import join_spread
from tillstar.operators.staging import stage_with_metrics

_MIN_COVERAGE_RATIO = 0.8
_NO_HOST = ""
_NUM_PASSES = 4
_COUNTS_SCHEMA = "windows array<long>, pages array<long>"
_ARTICLES_SCHEMA = (
    "page_id long, url string, text string, n_blocks long, n_repeated_blocks long"
)


def extract_main_text(
    pages: DataFrame, *, window: int = 8, min_pages: int = 2, shard_bytes: int = 4 << 20
) -> DataFrame:
    """Return ``page_id``, ``url``, article ``text``, ``n_blocks`` and ``n_repeated_blocks``.

    Blocks are joined with a blank line, with character references decoded and whitespace
    collapsed. A block is repeated if windows from :func:`find_repeated_windows` cover it;
    ``html_article.extract_article_blocks`` decides how repeated blocks are handled.

    Null or empty HTML yields empty text, and malformed markup is parsed on a best-effort basis.
    A page that has no host, or is its host's only page, is evaluated on markup alone. Rows are
    deduplicated on ``page_id`` by ``corpus.deduplicate_by_key``. Other columns are ignored, and
    empty input yields no rows.
    """
    html_df = deduplicate_by_key(
        pages.select("page_id", "url", "html"), "page_id", "html"
    ).select(
        "page_id",
        "url",
        coalesce(extract_host(col("url")), lit(_NO_HOST)).alias("host"),
        coalesce("html", lit("")).alias("text"),
    )
    html_df, batches = assign_shards(html_df, shard_bytes)
    with workspace(pages.sparkSession) as materialize:
        repeats_df = union_all(
            [
                materialize(find_repeated_windows(batch, window, min_pages))
                for batch in batches
            ]
        )
    schema = arrow_schema(_ARTICLES_SCHEMA)

    def extract_articles(shard: pa.Table, shard_repeats: pa.Table) -> pa.Table:
        parsed_pages = list(_parse_pages(shard))
        results = []
        stream = _TokenStream.of(parsed_pages, window)
        counts = _WindowCounts.of(shard_repeats)
        host_pages = shard["host_pages"][0].as_py()
        container_page_counts = dict(
            zip(stream.holders.tolist(), counts.pages_of(stream.holders).tolist())
        )
        for page, repeat_counts in zip(parsed_pages, stream.block_pages(counts)):
            is_sitewide = [
                count >= sitewide_threshold(host_pages) for count in repeat_counts
            ]
            article = extract_article_blocks(
                page, repeat_counts, is_sitewide, host_pages, container_page_counts
            )
            text = "\n\n".join(block.text for block in article)
            results.append((text, len(page.blocks), sum(map(bool, repeat_counts))))
        result_columns = dict(
            zip(("text", "n_blocks", "n_repeated_blocks"), zip(*results))
        )
        columns = {"page_id": shard["page_id"], "url": shard["url"], **result_columns}
        return pa.table(columns, schema=schema)

    cogrouped = html_df.groupBy("host", "shard").cogroup(
        repeats_df.groupBy("host", "shard")
    )
    return cogrouped.applyInArrow(extract_articles, _ARTICLES_SCHEMA)


def assign_shards(df: DataFrame, shard_bytes: int) -> tuple[DataFrame, list[DataFrame]]:
    """Add ``host_pages``, ``shards`` and ``shard``; return the result both whole and in batches.

    ``df`` has ``page_id``, ``host`` and the HTML as ``text``. Sharding bounds per-task memory.
    A batch is one very large host or a hash bucket of the other hosts, and counting one batch at
    a time reduces disk usage. Neither sharding nor batching changes the result.
    """
    host_stats = df.groupBy("host").agg(
        F.count("*").alias("host_pages"), F.sum(octet_length("text") + 1).alias("bytes")
    )
    host_stats, (total_bytes,) = stage_with_metrics(host_stats, "hosts", F.sum("bytes"))
    large_hosts = [
        row.host
        for row in host_stats.where(
            col("bytes") * _NUM_PASSES > (total_bytes or 0)
        ).collect()
    ]
    num_shards = least("host_pages", ceil(col("bytes") / shard_bytes)).alias("shards")
    df = join_spread(
        df,
        host_stats.select("host", "host_pages", num_shards),
        "host",
        "page_id",
        "inner",
    )
    df = df.withColumn("shard", pmod(xxhash64("page_id"), "shards"))

    small_hosts_df = df.where(~col("host").isin(large_hosts))
    batches = [df.where(col("host") == host) for host in large_hosts]
    batches += [
        small_hosts_df.where(pmod(xxhash64("host"), _NUM_PASSES) == i)
        for i in range(_NUM_PASSES)
    ]
    return df, batches


def find_repeated_windows(df: DataFrame, window: int, min_pages: int) -> DataFrame:
    """Return, per ``host`` and ``shard``, the ``windows`` on at least ``min_pages`` host pages.

    ``df`` must contain complete hosts from :func:`assign_shards`. Each window of ``window`` tokens
    is identified by its hash, and ``pages`` holds its host-wide page count. The paths of text
    container elements are counted along with the windows. A shard's lists may span several rows.
    """

    def count_shard_windows(key: tuple, shard: pa.Table) -> pa.Table:
        host, shard_id, num_shards = key
        stream = _TokenStream.of(_parse_pages(shard), window)
        container_counts = np.unique(stream.holders, return_counts=True)
        counts = _WindowCounts(
            *map(np.concatenate, zip(stream.window_pages(), container_counts))
        )
        if num_shards.as_py() == 1:
            counts = counts.take(counts.pages >= min_pages)
        return counts.listed_by(
            "bucket", counts.windows % num_shards.as_py(), host=host, shard=shard_id
        )

    def sum_bucket_counts(key: tuple, bucket: pa.Table) -> pa.Table:
        counts = _WindowCounts.of(bucket)
        _, inverse = np.unique(counts.windows, return_inverse=True)
        totals = _WindowCounts(
            counts.windows, np.bincount(inverse, counts.pages).astype(np.int64)[inverse]
        )
        lengths = bucket["windows"].combine_chunks().value_lengths().to_numpy()
        shard_ids = np.repeat(bucket["shard"].to_numpy(), lengths)
        is_repeated = totals.pages >= min_pages
        return totals.take(is_repeated).listed_by(
            "shard", shard_ids[is_repeated], host=key[0]
        )

    return (
        df.where((col("host") != _NO_HOST) & (col("host_pages") >= min_pages))
        .select("host", "shard", "shards", "text")
        .groupBy("host", "shard", "shards")
        .applyInArrow(
            count_shard_windows,
            f"host string, shard long, bucket long, {_COUNTS_SCHEMA}",
        )
        .groupBy("host", "bucket")
        .applyInArrow(sum_bucket_counts, f"host string, shard long, {_COUNTS_SCHEMA}")
    )


def _parse_pages(shard: pa.Table) -> Iterable[Page]:
    texts = shard["text"].cast(pa.large_binary()).to_pylist()
    return (Page(html.decode(errors="replace")) for html in texts)


class _WindowCounts(NamedTuple):
    """Window hashes and the number of pages containing each."""

    windows: np.ndarray
    pages: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> _WindowCounts:
        """Flatten a table produced by :meth:`listed_by` back into counts."""
        return cls(
            *(table[name].combine_chunks().flatten().to_numpy() for name in cls._fields)
        )

    def take(self, indexer: np.ndarray) -> _WindowCounts:
        return _WindowCounts(self.windows[indexer], self.pages[indexer])

    def listed_by(
        self, key_col: str, keys: np.ndarray, **constants: pa.Scalar
    ) -> pa.Table:
        """Group into one row of lists per key, which is cheaper to shuffle than a row per window."""
        unique_keys, sizes = np.unique(keys, return_counts=True)
        offsets = lengths_to_offsets(sizes).astype(np.int32)
        lists = (
            pa.ListArray.from_arrays(offsets, values)
            for values in self.take(np.argsort(keys))
        )
        columns = {
            name: pa.repeat(value, len(unique_keys))
            for name, value in constants.items()
        }
        return pa.table(
            {**columns, key_col: unique_keys, **dict(zip(self._fields, lists))}
        )

    def pages_of(self, hashes: np.ndarray) -> np.ndarray:
        """Look up the page count for each window hash, defaulting to 0."""
        if not self.windows.size:
            return np.zeros(len(hashes), np.int64)
        windows, page_counts = self.take(np.argsort(self.windows))
        positions = np.minimum(windows.searchsorted(hashes), len(windows) - 1)
        return np.where(windows[positions] == hashes, page_counts[positions], 0)


class _TokenStream(NamedTuple):
    """Concatenated page tokens, with the hash of the window starting at each token.

    ``holders`` contains the path of every text container element, deduplicated per page.
    """

    window: int
    tokens: np.ndarray
    windows: np.ndarray
    page_offsets: np.ndarray
    block_sizes: list[list[int]]
    holders: np.ndarray

    @classmethod
    def of(cls, pages: Iterable[Page], window: int) -> _TokenStream:
        """Tokenize pages into a single stream.

        Short blocks are padded to a full window with their path marker so they can match alone.
        """
        page_texts = []
        block_sizes = []
        container_paths = []
        for page in pages:
            word_counts = [block.text.count(" ") + 1 for block in page.blocks]
            block_sizes.append([max(count + 1, window) for count in word_counts])
            padded_blocks = (
                f"<{block.element.path}> " * (size - count) + block.text
                for block, count, size in zip(page.blocks, word_counts, block_sizes[-1])
            )
            page_texts.append(" ".join(padded_blocks))
            container_paths += {block.element.holder.path for block in page.blocks}
        words = WordArray.of(
            TextArray.of(pa.array(page_texts, pa.large_string())), SPACE_SEPARATED
        )
        tokens = words.hashes()
        windows = hash_windows(tokens, window).view(np.int64)
        return cls(
            window,
            tokens,
            windows,
            words.firsts,
            block_sizes,
            np.array(container_paths, np.int64),
        )

    def window_pages(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct windows and the number of distinct pages containing each."""
        _, symbols = np.unique(self.tokens, return_inverse=True)
        page_indices = np.repeat(
            np.arange(len(self.block_sizes)), np.diff(self.page_offsets)
        )
        suffixes = suffix_array(symbols, self.window)[1:]
        suffixes = suffixes[
            suffixes + self.window <= self.page_offsets[page_indices[suffixes] + 1]
        ]

        matches = np.arange(1, len(suffixes))
        for offset in reversed(range(self.window)):
            matches = matches[
                symbols[suffixes[matches] + offset]
                == symbols[suffixes[matches - 1] + offset]
            ]
        is_run_start = np.ones(len(suffixes), bool)
        is_run_start[matches] = False
        run_ids = (
            sorted_distinct(np.cumsum(is_run_start) - 1 << 32 | page_indices[suffixes])
            >> 32
        )
        return self.windows[suffixes[is_run_start]], np.bincount(run_ids)

    def block_pages(self, counts: _WindowCounts) -> list[list[int]]:
        """Return the repeat count of each block, grouped by page.

        This is the largest N for which windows found on N or more pages cover at least
        ``_MIN_COVERAGE_RATIO`` of the block's tokens.
        """
        page_ends = np.repeat(self.page_offsets[1:], np.diff(self.page_offsets))
        page_counts = counts.pages_of(self.windows)
        starts = np.flatnonzero(page_counts)
        starts = starts[starts + self.window <= page_ends[starts]]
        max_counts = np.zeros(len(self.tokens), np.int64)
        for offset in range(self.window):
            max_counts[starts + offset] = np.maximum(
                max_counts[starts + offset], page_counts[starts]
            )

        sizes = np.fromiter(chain.from_iterable(self.block_sizes), np.int64)
        counts_desc = max_counts[
            np.lexsort((-max_counts, np.repeat(np.arange(len(sizes)), sizes)))
        ]
        min_tokens = np.ceil(_MIN_COVERAGE_RATIO * sizes).astype(np.int64)
        block_counts = iter(
            counts_desc[lengths_to_offsets(sizes)[:-1] + min_tokens - 1].tolist()
        )
        return [
            [next(block_counts) for _ in page_block_sizes]
            for page_block_sizes in self.block_sizes
        ]
