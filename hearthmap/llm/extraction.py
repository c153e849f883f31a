"""Main-text extraction that detects each host's boilerplate using a suffix array of its pages.

A host's pages are concatenated into one token stream, with each block's tag followed by its words.
A long substring repeated across distinct pages is a contiguous interval in the stream's suffix
array. Blocks covered by such substrings are boilerplate; the unique spans between are the article.

Large hosts are partitioned into shards of bounded size, each with its own suffix array. The total
page count and the page counts of n-grams shared between shards are aggregated over the whole host,
so the result does not depend on the sharding. That aggregation shuffles only hashes.
"""

import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hearthmap.errors import require_count
from hearthmap.functions import sql
from hearthmap.functions.hashing import splitmix64
from hearthmap.llm import anchors
from hearthmap.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    get_parent_indices,
    rebatch_by_bytes,
    ranges,
    run_bounds,
    rebatch_by_group,
    count_values,
)
from hearthmap.llm.corpus import Sieve, sanitize_text
from hearthmap.llm.html_blocks import Outline
from hearthmap.llm.main_text import REPEATED, TEMPLATE, UNIQUE, select_main_blocks
from hearthmap.llm.suffix_array import suffix_array
from hearthmap.llm.words import CharMap, Words
from hearthmap.operators.joins import join_lookup
from hearthmap.session import SHUFFLE_CLEANUP_SETTINGS, tuned
from hearthmap.sources.scratch import Workspace, stage

_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)"
_PAGE_BYTES = 256
_COVERAGE_THRESHOLD = 0.7
_TEMPLATE_THRESHOLD = 0.6
_TOKENS = CharMap(lambda char: 0 if char in " \n" else ord(char) + 1)
_STREAM_SCHEMA = "host long, shard long, page long, n_tokens long, stream binary"


@dataclass(frozen=True)
class MainTextExtractor:
    """Extracts article text. A repeat is `min_repeat` or more tokens shared by a host's pages.

    Pages with identical text count once, so duplicates never mark each other as boilerplate. Pages
    without a host form one group. A task holds about `shard_bytes` of HTML at a time.
    """

    min_repeat: int = 8
    shard_bytes: int = 2 << 20

    def __post_init__(self):
        require_count("min_repeat", self.min_repeat, 1)
        require_count("shard_bytes", self.shard_bytes, 1)

    def extract(
        self,
        pages: DataFrame,
        id_column: str = "page_id",
        url_column: str = "url",
        html_column: str = "html",
    ) -> DataFrame:
        """Return `page_id`, `url`, `text` and `repeated_chars` for each row, including duplicates.

        `text` is the article's blocks, decoded, whitespace-normalized and joined by newlines; it
        is empty for a null page or one without an article. `repeated_chars` is the total length of
        the page's blocks that are repeated within its host.
        """
        sharded = self._sharded(
            pages.select(
                F.col(sql.name(id_column)).alias("page_id"),
                F.col(sql.name(url_column)).cast("string").alias("url"),
                sanitize_text(html_column).alias("html"),
            )
        )
        # Compress the HTML before its only shuffle, and deduplicate rows within each shard.
        deduplicated = (
            sharded.select(
                "host", "shard", "page_id", "url", _deflate_column("html").alias("html")
            )
            .repartition("shard")
            .groupBy("shard", "host", "page_id", "url", "html")
            .agg(F.count("*").alias("copies"))
        )
        output_fields = StructType.fromDDL(
            "url string, copies long, text string, repeated_chars long"
        )
        return (
            deduplicated.groupBy("shard")
            .cogroup(self._host_wide_counts(sharded).groupBy("shard"))
            .applyInArrow(
                lambda shard, host_counts: self._extract_shard(shard, host_counts),
                StructType([deduplicated.schema["page_id"], *output_fields]),
            )
            .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
            .drop("copy", "copies")
        )

    def _sharded(self, pages: DataFrame) -> DataFrame:
        host_name = F.lower(F.regexp_extract(sanitize_text("url"), _HOST_PATTERN, 1))
        pages_with_host = pages.withColumn("host", F.xxhash64(host_name))
        n_shards_expr = (
            f"ceil(sum(octet_length(html) + {_PAGE_BYTES}) / {self.shard_bytes})"
        )
        large_hosts = stage(
            pages_with_host.groupBy("host")
            .agg(F.count("*").alias("n_rows"), F.expr(n_shards_expr).alias("n_shards"))
            .filter("n_shards > 1")
        )
        salt = F.pmod(F.xxhash64("page_id", "url", "html"), "n_shards")
        return join_lookup(pages_with_host, large_hosts, "host").withColumn(
            "shard", F.xxhash64("host", salt)
        )

    def _host_wide_counts(self, sharded: DataFrame) -> DataFrame:
        """Return, per shard of a split host, the host-wide `n_pages` of each cross-shard n-gram.

        `run` is the n-gram hash. The row with a null `run` holds the host's total page count.
        """
        large_host_pages = sharded.filter("n_shards > 1").select(
            "host", "shard", "html"
        )
        with tuned(large_host_pages.sparkSession, SHUFFLE_CLEANUP_SETTINGS), Workspace(
            large_host_pages.sparkSession
        ) as workspace:
            streams = workspace.stage(
                large_host_pages.mapInArrow(_build_token_streams, _STREAM_SCHEMA)
            )
            # A page duplicated across shards is counted in only one of them.
            page_stats = streams.groupBy("page").agg(F.count("*"), F.min("shard"))
            primary_shards = workspace.stage(
                page_stats.toDF("page", "n_rows", "home").filter("n_rows > 1")
            )
            is_counted = F.expr("home IS NULL OR home = shard")
            flagged_streams = join_lookup(streams, primary_shards, "page").withColumn(
                "counts", is_counted
            )
            ((n_tokens,),) = streams.selectExpr("coalesce(sum(n_tokens), 0)").collect()

            # One row per n-gram and shard. Drop the counts that a shard can compute locally.
            ngram_counts = (
                self._shared_runs(flagged_streams, n_tokens, workspace)
                .repartition("shard")
                .sortWithinPartitions("shard", "page")
                .mapInArrow(_count_shard_ngrams, "shard long, run long, n_own long")
                .withColumn("n_pages", F.sum("n_own").over(Window.partitionBy("run")))
                .filter("n_pages > greatest(n_own, 1)")
                .drop("n_own")
            )
            host_totals = streams.groupBy("host").agg(
                F.count_distinct("page").alias("n_pages")
            )
            totals_by_shard = (
                streams.select("host", "shard")
                .distinct()
                .join(host_totals, "host")
                .drop("host")
            )
            return stage(
                ngram_counts.unionByName(totals_by_shard, allowMissingColumns=True)
            )

    def _shared_runs(
        self, streams: DataFrame, n_tokens: int, workspace: Workspace
    ) -> DataFrame:
        """Return `shard`, `page`, `counts` and the distinct n-grams (`runs`) that may be shared.

        N-gram hashes take more space than the text, so they are computed twice and most are never
        materialized as rows.
        """
        n_partitions = 1 + n_tokens // anchors.KEY_BATCH_SIZE
        min_repeat = self.min_repeat

        def partition_minimizers(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            page_ngrams = _iter_page_ngrams(batches, min_repeat)
            distinct_keys = (
                _deduplicate_page_keys(minimizers, offsets)[1]
                for *_, minimizers, offsets in page_ngrams
            )
            return anchors.pack_keys_by_partition(distinct_keys, n_partitions)

        packed_keys = streams.filter("counts").mapInArrow(
            partition_minimizers, anchors.PACKED_KEYS_SCHEMA
        )
        shared_filter = Sieve.of(
            workspace.stage(anchors.find_duplicate_fingerprints(packed_keys)), "mark"
        )

        def filter_shared_ngrams(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for pages, ngrams, minimizers, offsets in _iter_page_ngrams(
                batches, min_repeat
            ):
                is_candidate = shared_filter.passes(
                    anchors.fingerprint_keys(minimizers, n_partitions)
                )
                offsets, ngrams = _deduplicate_page_keys(
                    ngrams[is_candidate], lengths_to_offsets(is_candidate)[offsets]
                )
                pages = pages.select(["shard", "page", "counts"])
                has_ngrams = np.diff(offsets) > 0
                yield pages.append_column(
                    "runs", to_list_array(offsets, ngrams)
                ).filter(has_ngrams)

        return streams.mapInArrow(
            filter_shared_ngrams,
            "shard long, page long, counts boolean, runs array<long>",
        )

    def _extract_shard(self, shard: pa.Table, host_counts: pa.Table) -> pa.Table:
        pages = [
            Outline(zlib.decompress(compressed).decode())
            for compressed in shard["html"].to_pylist()
        ]
        streams = [_token_lines(page) for page in pages]
        ngram_page_counts, n_host_pages = 0, 0
        if len(host_counts):
            texts = ["\n".join(lines) for lines in streams]
            ngrams, *_ = _runs(texts, shard["host"].to_numpy(), self.min_repeat)
            indices = pc.index_in(pa.array(ngrams), host_counts["run"])
            ngram_page_counts = (
                host_counts["n_pages"].take(indices).fill_null(0).to_numpy()
            )
            n_host_pages = pc.max(host_counts["n_pages"]).as_py()
        block_labels = classify_block_repetition(
            streams, self.min_repeat, ngram_page_counts, n_host_pages
        )
        texts, repeated_chars = [], []
        for page, labels in zip(
            pages,
            np.split(block_labels, lengths_to_offsets(list(map(len, streams)))[1:-1]),
        ):
            texts.append(
                "\n".join(
                    block.text for block in select_main_blocks(page, labels.tolist())
                )
            )
            repeated_chars.append(
                sum(len(page.blocks[i].text) for i in np.flatnonzero(labels))
            )
        return (
            shard.select(["page_id", "url", "copies"])
            .append_column("text", pa.array(texts, pa.string()))
            .append_column("repeated_chars", pa.array(repeated_chars, pa.int64()))
        )


def classify_block_repetition(
    streams: Sequence[Sequence[str]],
    min_repeat: int,
    ngram_page_counts: np.ndarray | int = 0,
    n_host_pages: int = 0,
) -> np.ndarray:
    """Label each block of the given pages as `UNIQUE`, `REPEATED` or `TEMPLATE`.

    Each page is a sequence of blocks, each a string of space-separated tokens. For a subset of a
    host's `n_host_pages` pages, `ngram_page_counts` gives each n-gram's host-wide page count.
    """
    lines = pc.split_pattern(
        pa.array([line for stream in streams for line in stream], pa.string()), " "
    )
    block_offsets = lines.offsets.to_numpy().astype(np.int64)
    page_offsets = block_offsets[
        lengths_to_offsets([len(stream) for stream in streams])
    ]
    digests, page_to_digest = np.unique(
        list(map(_page_digest, streams)), return_inverse=True
    )
    tokens = lines.flatten().dictionary_encode().indices.to_numpy()

    suffixes, intervals = suffix_array(tokens, min_repeat)
    page_idx = get_parent_indices(page_offsets)[suffixes]
    is_within_page = suffixes + min_repeat <= page_offsets[page_idx + 1]
    suffixes, page_idx, interval_idx = (
        arr[is_within_page]
        for arr in (suffixes, page_idx, get_parent_indices(intervals))
    )
    interval_page_keys, _ = count_values(
        interval_idx * len(digests) + page_to_digest[page_idx]
    )
    n_pages = np.bincount(interval_page_keys // max(len(digests), 1))[interval_idx]
    host_counts = np.zeros(len(tokens), np.int64)
    n_ngrams = np.diff(page_offsets) - min_repeat + 1
    host_counts[ranges(page_offsets[:-1], np.maximum(n_ngrams, 0))] = ngram_page_counts
    n_pages = np.maximum(n_pages, host_counts[suffixes])
    n_host_pages = max(n_host_pages, len(digests))

    block_labels = np.full(len(lines), UNIQUE)
    for label, min_pages in (
        (REPEATED, 2),
        (TEMPLATE, max(3, _TEMPLATE_THRESHOLD * n_host_pages)),
    ):
        cumulative_starts = np.cumsum(
            np.bincount(suffixes[n_pages >= min_pages], minlength=len(tokens))
        )
        is_covered = (
            cumulative_starts
            > np.append(np.zeros(min_repeat), cumulative_starts)[: len(tokens)]
        )
        n_covered = np.diff(lengths_to_offsets(is_covered)[block_offsets])
        block_labels[n_covered >= _COVERAGE_THRESHOLD * np.diff(block_offsets)] = label
    return block_labels


def _build_token_streams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, "html"):
        texts = [
            "\n".join(_token_lines(Outline(html))) for html in batch["html"].to_pylist()
        ]
        digests = np.array(list(map(_digest, texts)), np.int64)
        yield (
            batch.drop_columns("html")
            .append_column("page", pa.array(digests ^ batch["host"].to_numpy()))
            .append_column("n_tokens", pa.array([text.count(" ") for text in texts]))
            .append_column(
                "stream", pa.array([zlib.compress(text.encode(), 3) for text in texts])
            )
        )


def _runs(
    texts: Sequence[str], hosts: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Return host-scoped hashes and minimizers of all `width`-token n-grams, and per-text offsets.

    A minimizer is the smallest hash of the slightly shorter n-grams within an n-gram. Equal n-grams
    share a minimizer, as do many adjacent ones, which halves the number of keys to shuffle.
    """
    words = Words.of(texts, _TOKENS)
    inner_width = max(width - 2, 1)
    (hashes, offsets), (inner_hashes, inner_offsets) = words.grams(width), words.grams(
        inner_width
    )
    starts = ranges(inner_offsets[:-1], np.diff(offsets))
    minimizers = splitmix64(
        np.minimum.reduce(
            [inner_hashes[starts + i] for i in range(width - inner_width + 1)]
        )
    )
    host_hashes = np.repeat(hosts, np.diff(offsets))
    return (
        hashes.view(np.int64) ^ host_hashes,
        minimizers.view(np.int64) ^ host_hashes,
        offsets,
    )


def _iter_page_ngrams(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple]:
    """Yield batches of pages with their n-gram hashes, minimizers and offsets from `_runs`."""
    for pages in rebatch_by_bytes(batches, "stream"):
        texts = [
            zlib.decompress(compressed).decode()
            for compressed in pages["stream"].to_pylist()
        ]
        yield pages, *_runs(texts, pages["host"].to_numpy(), width)


def _deduplicate_page_keys(
    keys: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate the keys within each page and return the new offsets and keys."""
    distinct_keys = [
        count_values(page_keys)[0] for page_keys in np.split(keys, offsets[1:-1])
    ]
    return lengths_to_offsets(list(map(len, distinct_keys))), np.concatenate(
        distinct_keys
    )


def _count_shard_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count pages with `counts` set per shard and n-gram. Input must be sorted by shard and page."""
    for shards in rebatch_by_group(batches, "shard"):
        for start, end in pairwise(run_bounds(shards["shard"].to_numpy()).tolist()):
            pages = shards.take(
                start + run_bounds(shards["page"][start:end].to_numpy())[:-1]
            )
            ngrams, ngram_indices = np.unique(
                pages["runs"].flatten().to_numpy(), return_inverse=True
            )
            is_counted = pages["counts"].take(pages["runs"].value_parent_indices())
            local_counts = np.bincount(
                ngram_indices[is_counted.to_numpy(zero_copy_only=False)],
                minlength=len(ngrams),
            )
            shard = np.full(len(ngrams), pages["shard"][0].as_py(), np.int64)
            yield pa.record_batch(
                {"shard": shard, "run": ngrams, "n_own": local_counts}
            )


def _token_lines(page: Outline) -> list[str]:
    return [f"<{block.element.tag}> {block.text}" for block in page.blocks]


def _digest(text: str) -> int:
    return int.from_bytes(blake2b(text.encode(), digest_size=8).digest(), signed=True)


def _page_digest(lines: Sequence[str]) -> int:
    return _digest("\n".join(lines))


def _deflate_column(column: str):
    @F.arrow_udf("binary")
    def deflate(texts: pa.Array) -> pa.Array:
        return pa.array(
            [zlib.compress(text.as_buffer(), 1) for text in texts], pa.binary()
        )

    return deflate(column)
