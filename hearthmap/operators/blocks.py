"""Cache feature rows as small matrices for iterative algorithms.

Converting rows to matrices costs far more than a training pass, so it is done once. Encoded
features have low cardinality, so dictionary encoding usually needs one byte per value, not eight.
The cache keeps its lineage: blocks lost with an executor are recomputed from the source table.
"""

import copy
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row

from hearthmap.errors import InputError
from hearthmap.functions import sql
from hearthmap.functions.distance import tiles
from hearthmap.functions.patterns import PatternedRows
from hearthmap.operators.checks import require_numeric
from hearthmap.session import tuned
from hearthmap.sources.scratch import cached, stage

_BLOCK_SCHEMA = (
    "part long, opens_task boolean, checksum long, n_rows long, n_unusable long, "
    "is_coded binary, levels binary, codes binary, plain binary, tags binary"
)
_TILE_COLUMNS = ("is_coded", "levels", "codes", "plain")
_MAX_LEVELS = 256
_SUM_SCHEMA = "total binary"

_PATTERN_SCHEMA = (
    "part long, levels binary, n_levels binary, widths array<long>, spellings array<binary>, "
    "codes binary"
)

# Approximate batch size for pattern detection, in feature values or rows. Fully dictionary-encoded
# rows use less memory, so they count as a fraction of a row.
_PATTERNED_VALUES = 4 << 20
_PATTERNED_ROWS = 60_000
_CODED_ROW = 0.25

# Each block is one large row, so Spark's row limit for Arrow batches does not bound their size.
_SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2 << 20)}
_SMALL_FILE_CONF = {"spark.sql.files.maxRecordsPerFile": "64"}

# Above this many feature values per core, a pass over pattern blocks uses several tasks per core.
_VALUES_PER_TASK = 512 << 20

# Partial sums are collected directly up to this total size; above it they are tree-reduced first.
MAX_FETCH_BYTES = 64 << 20
_SUM_FAN_IN = 64

# accumulate(total, tile, part) adds one tile's contribution to a task's running total.
AccumulateFn = Callable[[np.ndarray, np.ndarray | PatternedRows, int], None]


class FeatureBlocks:
    """A DataFrame's feature vectors, validated, counted and cached. Close it to free the cache.

    `parts` holds SQL expressions for the IDs of the parts (logical subsets) a row belongs to, so
    that a pass can filter by part or treat parts differently. Null IDs are ignored, but each row
    needs at least one part. `checksum` is an order-independent checksum of the input. `tag` is a
    SQL expression for the integer key that `vectors` uses to look up a row.
    """

    def __init__(
        self,
        df: DataFrame,
        features: Sequence[str],
        parts: Sequence[str] = ("0",),
        tag: str = "NULL",
    ):
        if not features:
            raise InputError("there are no features to train on")
        require_numeric(df, features)
        self.features = tuple(features)
        self._caches, self._unpack = ExitStack(), _unpack
        try:
            self._load(df, parts, tag)
        except BaseException:
            self.close()
            raise

    def __enter__(self) -> "FeatureBlocks":
        return self

    def __exit__(self, *error) -> None:
        self.close()

    def close(self) -> None:
        self._caches.close()

    def patterned(self) -> "FeatureBlocks":
        """Return a separately cached copy that uses `PatternedRows` where feature values repeat.

        This costs one extra pass, which pays off when training many models. The copy does not
        support `vectors`. Large inputs are first repartitioned evenly to avoid straggler tasks.
        """
        clone = copy.copy(self)
        clone._caches, clone._unpack = ExitStack(), _unpack_patterns
        blocks_df = self._blocks.drop("tags")
        n_cores = blocks_df.sparkSession.sparkContext.defaultParallelism
        n_tasks = n_cores * math.ceil(
            self.n_rows * len(self.features) / (n_cores * _VALUES_PER_TASK)
        )
        if n_tasks != self._n_tasks and self.n_rows >= n_cores * _PATTERNED_ROWS:
            blocks_df, clone._n_tasks = (
                _stage_blocks(blocks_df).repartition(n_tasks),
                n_tasks,
            )
        patterns_df = blocks_df.mapInArrow(_pack_pattern_blocks, _PATTERN_SCHEMA)
        with tuned(patterns_df.sparkSession, _SMALL_ARROW_BATCH_CONF):
            clone._blocks = clone._cache(patterns_df)
        return clone

    def sum(
        self,
        accumulate: AccumulateFn,
        shape: tuple[int, ...],
        parts: Sequence[int] = (0,),
        max_fetch_bytes: int = MAX_FETCH_BYTES,
    ) -> np.ndarray:
        """Aggregate the rows of `parts` in one pass, adding up one partial sum array per task."""
        unpack = self._unpack

        def sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(shape)
            for batch in batches:
                for part, *stored in zip(*batch.columns):
                    accumulate(total, unpack(*stored), part.as_py())
            if total.any():
                yield _serialize_sum(total)

        blocks_df = self._blocks.drop("tags")
        if set(self.parts) - set(parts):
            blocks_df = blocks_df.filter(f"part IN ({', '.join(map(str, parts))})")
        sums_df, n_sums = blocks_df.mapInArrow(sum_blocks, _SUM_SCHEMA), self._n_tasks
        while n_sums > 1 and n_sums * 8 * math.prod(shape) > max_fetch_bytes:
            n_sums = math.ceil(n_sums / _SUM_FAN_IN)
            sums_df = sums_df.repartition(n_sums).mapInArrow(
                _merge_partial_sums, _SUM_SCHEMA
            )
        partial_sums = (
            np.frombuffer(row.total).reshape(shape) for row in _collect_results(sums_df)
        )
        return sum(partial_sums, np.zeros(shape))

    def vectors(self, tags: Iterable[int]) -> dict[int, list[float]]:
        """Look up cached feature vectors by tag. Intended for a small number of rows."""
        requested_tags = np.fromiter(tags, np.int64)

        def find_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block_tags, *stored in zip(*batch.columns):
                    block_tags = np.frombuffer(block_tags.as_buffer(), np.int64)
                    if (is_match := np.isin(block_tags, requested_tags)).any():
                        vectors = _unpack(*stored).T[is_match].tolist()
                        yield pa.record_batch(
                            {"tag": block_tags[is_match], "vector": vectors}
                        )

        matched_df = self._blocks.drop("part").mapInArrow(
            find_vectors, "tag long, vector array<double>"
        )
        return dict(_collect_results(matched_df.dropDuplicates(["tag"])))

    def _load(self, df: DataFrame, parts: Sequence[str], tag: str) -> None:
        n_features = len(self.features)
        parts_sql = f"CAST(array({', '.join(parts)}) AS ARRAY<LONG>)"
        vector_sql = sql.feature_vector(self.features)
        vectors_df = df.selectExpr(
            parts_sql, vector_sql, "xxhash64(*)", f"bigint({tag})"
        )
        blocks_df = self._cache(
            vectors_df.mapInArrow(
                lambda batches: _pack_blocks(batches, n_features), _BLOCK_SCHEMA
            )
        )
        (summary,) = blocks_df.selectExpr(
            "coalesce(sum(n_rows), 0) AS n_rows",
            "sum(n_unusable) AS n_unusable",
            "coalesce(sum(CAST(checksum AS DECIMAL(28))), 0) AS checksum",
            "sort_array(collect_set(part)) AS parts",
            "count(*) AS n_blocks",
            "count_if(opens_task) AS n_tasks",
        ).collect()
        if summary.n_unusable:
            raise InputError(
                f"{summary.n_unusable} rows have null, NaN or infinite features"
            )
        self.n_rows, self.parts = summary.n_rows, summary.parts
        self.checksum = int(summary.checksum) % (1 << 64)
        self._n_tasks = summary.n_tasks

        self._blocks = blocks_df.select("part", "tags", *_TILE_COLUMNS)
        target_tasks = min(
            df.sparkSession.sparkContext.defaultParallelism, summary.n_blocks
        )
        if 0 < 2 * self._n_tasks <= target_tasks:
            self._share_out(target_tasks)

    def _share_out(self, n_tasks: int) -> None:
        """Repartition the blocks to increase parallelism when the input has few splits."""
        staged_df = _stage_blocks(self._blocks)
        self.close()
        self._blocks, self._n_tasks = (
            self._cache(staged_df.repartition(n_tasks)),
            n_tasks,
        )

    def _cache(self, blocks_df: DataFrame) -> DataFrame:
        return self._caches.enter_context(cached(blocks_df))


def _stage_blocks(blocks_df: DataFrame) -> DataFrame:
    """Materialize blocks for safe repartitioning, in files small enough to read as one batch.

    A recomputed split may group its rows into different blocks, and mixing those with blocks that
    were already shuffled would double-count some rows.
    """
    with tuned(blocks_df.sparkSession, _SMALL_FILE_CONF):
        return stage(blocks_df)


def _collect_results(results_df: DataFrame) -> list[Row]:
    """Collect using small Arrow batches, so a Python worker holds only a few blocks at a time."""
    with tuned(results_df.sparkSession, _SMALL_ARROW_BATCH_CONF):
        return results_df.collect()


def _pack_blocks(
    batches: Iterator[pa.RecordBatch], n_features: int
) -> Iterator[pa.RecordBatch]:
    """Pack (parts, vector, row hash, tag) rows into one output row per block."""
    for batch_index, batch in enumerate(filter(len, batches)):
        parts, vectors, hashes, tags = batch.columns
        pairs = pa.table(
            {"part": parts.flatten(), "row": parts.value_parent_indices()}
        ).drop_null()
        rows_by_part = pairs.group_by("part", use_threads=False).aggregate(
            [("row", "list")]
        )
        blocks = []
        for part, indices in zip(
            rows_by_part["part"].to_pylist(), rows_by_part["row_list"]
        ):
            part_vectors = (
                vectors
                if len(indices) == len(vectors)
                else vectors.take(indices.values)
            )
            remaining_tags = tags.take(indices.values).drop_null().to_numpy()
            for tile in tiles(part_vectors, n_features):
                tile_tags, remaining_tags = np.split(remaining_tags, [tile.shape[1]])
                header = {"part": part, "opens_task": False, "checksum": 0}
                blocks.append(
                    header | _encode_block(tile) | {"tags": tile_tags.tobytes()}
                )
        blocks[0] |= {
            "opens_task": batch_index == 0,
            "checksum": hashes.to_numpy().sum().item(),
        }
        yield pa.RecordBatch.from_pylist(blocks)


def _encode_block(tile: np.ndarray) -> dict:
    """Dictionary-encode the features that fit one-byte codes, and store the rest unencoded."""
    is_coded, encoded = (
        np.ones(len(tile), bool),
        pa.array(tile.ravel()).dictionary_encode(),
    )
    if len(encoded.dictionary) > _MAX_LEVELS:
        feature_levels = [
            np.unique(row) for row in encoded.indices.to_numpy().reshape(tile.shape)
        ]
        levels = np.empty(0, np.int32)
        for feature in np.argsort(list(map(len, feature_levels))):
            merged_levels = np.union1d(
                levels, feature_levels[feature][: _MAX_LEVELS + 1]
            )
            is_coded[feature] = len(merged_levels) <= _MAX_LEVELS
            levels = merged_levels if is_coded[feature] else levels
        encoded = pa.array(tile[is_coded].ravel()).dictionary_encode()
    return {
        "n_rows": tile.shape[1],
        "n_unusable": int(np.count_nonzero(~np.isfinite(tile).all(axis=0))),
        "is_coded": is_coded.tobytes(),
        "levels": encoded.dictionary.to_numpy().tobytes(),
        "codes": encoded.indices.to_numpy().astype(np.uint8).tobytes(),
        "plain": tile[~is_coded].tobytes(),
    }


class _StoredTile:
    """A serialized tile that can be decoded all at once or one feature at a time."""

    def __init__(self, *stored: pa.BinaryScalar):
        self.is_coded, self._levels, codes, plain = (
            np.frombuffer(scalar.as_buffer(), dtype)
            for scalar, dtype in zip(stored, (bool, np.float64, np.uint8, np.float64))
        )
        self.n_rows = (len(codes) + len(plain)) // len(self.is_coded)
        self._codes, self._plain = codes.reshape(-1, self.n_rows), plain.reshape(
            -1, self.n_rows
        )

    def __iter__(self) -> Iterator[np.ndarray]:
        decoded = map(self._levels.take, self._codes)
        plain = iter(self._plain)
        return (next(decoded if is_coded else plain) for is_coded in self.is_coded)

    def whole(self) -> np.ndarray:
        decoded = self._levels.take(self._codes)
        if self.is_coded.all():
            return decoded
        tile = np.empty((len(self.is_coded), self.n_rows))
        tile[self.is_coded], tile[~self.is_coded] = decoded, self._plain
        return tile


def _unpack(*stored: pa.BinaryScalar) -> np.ndarray:
    return _StoredTile(*stored).whole()


def _pack_pattern_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge consecutive blocks of the same part into pattern blocks, one per output row."""
    blocks = (block for batch in batches for block in zip(*batch.columns))
    for part, part_blocks in groupby(blocks, lambda block: block[0].as_py()):
        part_tiles = (_StoredTile(*block[1:]) for block in part_blocks)
        while tile_batch := _take_tiles(part_tiles):
            for rows in PatternedRows.of(tile_batch):
                yield _build_pattern_batch(part, rows)


def _build_pattern_batch(part: int, rows: PatternedRows) -> pa.RecordBatch:
    """Serialize `rows`. If no values repeat, the levels equal the tile, so patterns are omitted."""
    has_repeats = len(rows.levels) < len(rows.n_levels) * rows.codes.shape[1]
    pattern_groups = rows.spellings if has_repeats else []
    dtype = _get_index_dtype(rows.levels)
    serialized_groups = [group.astype(dtype).tobytes() for group in pattern_groups]
    return pa.record_batch(
        {
            "part": [part],
            "levels": [rows.levels.tobytes()],
            "n_levels": [rows.n_levels.astype(np.int64).tobytes()],
            "widths": pa.array([list(map(len, pattern_groups))], pa.list_(pa.int64())),
            "spellings": pa.array([serialized_groups], pa.list_(pa.binary())),
            "codes": [rows.codes.astype(dtype).tobytes() if has_repeats else b""],
        }
    )


def _take_tiles(stored_tiles: Iterator[_StoredTile]) -> list[_StoredTile]:
    tile_batch, n_rows, row_weight = [], 0, _CODED_ROW
    for tile in stored_tiles:
        tile_batch.append(tile)
        n_rows = n_rows + tile.n_rows
        row_weight = row_weight if tile.is_coded.all() else 1
        if n_rows * row_weight >= min(
            _PATTERNED_ROWS, _PATTERNED_VALUES // len(tile.is_coded)
        ):
            break
    return tile_batch


def _get_index_dtype(levels: np.ndarray) -> np.dtype:
    """Return an integer dtype wide enough to index both `levels` and a group's patterns."""
    return np.promote_types(np.uint16, np.min_scalar_type(len(levels)))


def _unpack_patterns(*stored: pa.Scalar) -> PatternedRows | np.ndarray:
    levels, n_levels, widths, serialized_groups, codes = stored
    levels = np.frombuffer(levels.as_py())
    n_levels = np.frombuffer(n_levels.as_py(), np.int64)
    if not len(widths):
        return levels.reshape(len(n_levels), -1)
    dtype = _get_index_dtype(levels)
    groups = zip(widths.as_py(), serialized_groups.as_py())
    pattern_groups = [
        np.frombuffer(buffer, dtype).reshape(width, -1) for width, buffer in groups
    ]
    pattern_codes = np.frombuffer(codes.as_buffer(), dtype).reshape(
        len(pattern_groups), -1
    )
    return PatternedRows(levels, n_levels, pattern_groups, pattern_codes)


def _serialize_sum(total: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"total": [total.tobytes()]})


def _merge_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = None
    for batch in batches:
        for scalar in batch.column(0):
            partial_sum = np.frombuffer(scalar.as_buffer())
            total = partial_sum if total is None else total + partial_sum
    if total is not None:
        yield _serialize_sum(total)
