"""Build verified near-duplicate clusters from hash buckets without materialising pairs.

Overlapping buckets are merged into neighbourhoods (the `hood` column), so each text is shuffled
once or twice instead of once per bucket. A task verifies one bounded block of a neighbourhood at a
time and emits only the component labels of its members.

A neighbourhood too large for one block is first pruned of members that provably have no match, and
then split. A few pivots are replicated to all of its blocks, which resolves a large cluster of near
duplicates in linear time. Members still outside the largest component are then compared with every
other block, so no match is missed. Only that remainder takes quadratic time.
"""

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthmap.llm.arrays import run_bounds, rebatch_by_group
from hearthmap.llm.components import connected_components
from hearthmap.llm.corpus import Sieve
from hearthmap.sources.scratch import Workspace

BLOCK_BYTES = 4 << 20

# Give each text a minimum weight, which also bounds the number of texts in a block.
_ROW_WEIGHT_EXPR = "greatest(n_bytes, 4096)"
_BLOCK_TO_PIVOT_RATIO = 32
_TASK_WEIGHT = 64 * BLOCK_BYTES

# Takes a batch of complete cells (groups of rows verified together) and returns the index of the
# first row in each row's connected component.
Verifier = Callable[[pa.RecordBatch], np.ndarray]

# Takes the members of large neighbourhoods and returns `hood`, `node` and `oddness` for those that
# may have a match. `oddness` is an outlier score, lowest for the most representative member.
CandidateFilter = Callable[[DataFrame, Workspace], DataFrame]


class TextSource(NamedTuple):
    """Deferred text lookup. `fetch` adds `text` to staged rows, about `wave_bytes` per call."""

    fetch: Callable[[DataFrame], DataFrame]
    wave_bytes: int


def make_per_cell_verifier(verify: Verifier) -> Verifier:
    """Wrap a single-cell verifier so that it accepts batches of multiple cells."""

    def verify_batch(batch: pa.RecordBatch) -> np.ndarray:
        bounds = pairwise(run_bounds(batch["cell"].to_numpy()).tolist())
        return np.concatenate(
            [start + verify(batch[start:end]) for start, end in bounds]
        )

    return verify_batch


def find_shared_key_postings(nodes: DataFrame, workspace: Workspace) -> DataFrame:
    """Return (`node`, `key`) rows for the hashes that occur more than once across `keys` arrays.

    Most keys occur once, so a Bloom filter drops them before the arrays are exploded into rows.
    """
    counts_df = nodes.select(F.explode("keys").alias("key")).groupBy("key").count()
    shared_keys_df = workspace.stage(counts_df.filter("count > 1").select("key"))
    bloom_filter = Sieve.of(shared_keys_df, "key")

    def prefilter_postings(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["keys"].flatten()
            row_indices = batch["keys"].value_parent_indices()
            postings = pa.record_batch(
                {"node": batch["node"].take(row_indices), "key": keys}
            )
            yield postings.filter(bloom_filter.passes(keys.to_numpy()))

    return nodes.mapInArrow(prefilter_postings, "node long, key long").join(
        shared_keys_df, "key", "left_semi"
    )


def neighbourhoods(seats: DataFrame, workspace: Workspace) -> DataFrame:
    """Return (`hood`, `node`) rows such that nodes with a common key share a neighbourhood.

    `seats` contains the (`node`, `key`) postings.
    """
    leaders_df = workspace.stage(
        seats.groupBy("key")
        .agg(F.min("node").alias("leader"), F.count("*").alias("size"))
        .filter("size > 1")
        .drop("size")
    )
    # Force a sort-merge join: Catalyst estimates exploded postings to be as small as their source
    # and might broadcast them.
    joined_df = seats.hint("merge").join(leaders_df, "key")
    members_df = workspace.stage(joined_df.select("leader", "node").distinct())
    neighbourhoods_df = workspace.stage(
        members_df.groupBy("node").agg(F.min("leader")).toDF("leader", "hood")
    )
    return workspace.stage(
        members_df.join(neighbourhoods_df, "leader").select("hood", "node").distinct()
    )


def find_verified_components(
    members: DataFrame,
    verify: Verifier,
    workspace: Workspace,
    block_bytes: int = BLOCK_BYTES,
    candidate_filter: CandidateFilter | None = None,
    texts: TextSource | None = None,
) -> DataFrame:
    """Return (`node`, `root`) rows for the components that `verify` finds within neighbourhoods.

    Root nodes get no row of their own.

    `members` must have `hood`, `node`, `text` and any other columns that `verify` reads. If `texts`
    is given, it needs `n_bytes` instead of `text`, and the text is fetched in waves whose shuffle
    files can be discarded. This bounds disk usage however many neighbourhoods a text belongs to.
    """

    def label_cells(cells_df: DataFrame, condition: str = "true") -> DataFrame:
        if texts is None:
            return workspace.stage(
                _verify_cells(cells_df.repartition("cell"), verify).filter(condition)
            )
        waves = _iter_cell_waves(workspace.stage(cells_df), texts)
        label_dfs = (
            workspace.stage(_verify_cells(df, verify).filter(condition)) for df in waves
        )
        return reduce(DataFrame.union, label_dfs)

    members = workspace.stage(members).withColumn("oddness", F.lit(0.0))
    if texts is None:
        members = members.withColumn("n_bytes", F.octet_length("text"))
    oversized_df = workspace.stage(_find_large_neighbourhoods(members, block_bytes))
    if candidate_filter and not oversized_df.isEmpty():
        candidates_df = members.join(oversized_df, "hood", "left_semi").drop("oddness")
        filtered_df = workspace.stage(
            candidates_df.join(
                candidate_filter(candidates_df, workspace), ["hood", "node"]
            )
        )
        members = members.join(oversized_df, "hood", "left_anti").unionByName(
            filtered_df
        )
        oversized_df = workspace.stage(
            _find_large_neighbourhoods(filtered_df, block_bytes)
        )
    edges_df = label_cells(_assign_blocks_with_pivots(members, oversized_df))
    if not oversized_df.isEmpty():
        labels_by_node = edges_df.join(oversized_df, "hood", "left_semi").groupBy(
            "hood", "node"
        )
        labelled_df = members.join(
            labels_by_node.agg(F.min("label").alias("label")), ["hood", "node"]
        )
        cells_df = _remaining_cells(
            workspace.stage(labelled_df), workspace, block_bytes
        )
        edges_df = edges_df.union(label_cells(cells_df, "node != label"))
    return connected_components(
        edges_df.filter("node != label").select("node", "label"), workspace
    )


def _find_large_neighbourhoods(members: DataFrame, block_bytes: int) -> DataFrame:
    return (
        members.groupBy("hood")
        .agg(
            F.expr("min(struct(oddness, node)).node").alias("centre"),
            F.expr(f"ceil(sum({_ROW_WEIGHT_EXPR}) / {block_bytes})").alias("n_blocks"),
        )
        .filter("n_blocks > 1")
    )


def _assign_blocks_with_pivots(
    members: DataFrame, oversized_df: DataFrame
) -> DataFrame:
    """Assign each member to one block of its neighbourhood, and replicate pivots to every block.

    The pivots are the neighbourhood's centre and a small sample of other members.
    """
    is_pivot = f"node <=> centre OR pmod(xxhash64(node), n_blocks * {_BLOCK_TO_PIVOT_RATIO}) = 0"
    blocks_sql = (
        "if(goes_first, sequence(0, n_blocks - 1), array(pmod(node, n_blocks)))"
    )
    return (
        members.join(oversized_df, "hood", "left")
        .fillna({"n_blocks": 1})
        .withColumn("goes_first", F.expr(is_pivot))
        .withColumn("block", F.explode(F.expr(blocks_sql)))
        .select(
            *members.columns, "goes_first", F.xxhash64("hood", "block").alias("cell")
        )
    )


def _remaining_cells(
    labelled_df: DataFrame, workspace: Workspace, block_bytes: int
) -> DataFrame:
    """Pair each block outside a neighbourhood's largest component with every other block."""
    layout_df = workspace.stage(
        labelled_df.groupBy("hood", "label")
        .agg(F.expr(f"sum({_ROW_WEIGHT_EXPR})").alias("bytes"))
        .groupBy("hood")
        .agg(
            F.expr("max(struct(bytes, label)).label").alias("core"),
            F.expr(f"ceil(max(bytes) / {block_bytes})").alias("n_core"),
            F.expr(f"ceil((sum(bytes) - max(bytes)) / {block_bytes})").alias("n_rest"),
        )
        .filter("n_rest > 0")
    )
    block_sql = "if(label = core, n_rest + pmod(node, n_core), pmod(node, n_rest))"
    paired_blocks_sql = "sequence(0, if(label = core, n_rest, n_rest + n_core) - 1)"
    cell_id = F.xxhash64(
        "hood", F.least("block", "partner"), F.greatest("block", "partner")
    )
    return (
        labelled_df.join(layout_df, "hood")
        .withColumn("block", F.expr(block_sql))
        .withColumn("partner", F.explode(F.expr(paired_blocks_sql)))
        .filter("block != partner")
        .select(
            *labelled_df.columns,
            F.expr("label = core").alias("goes_first"),
            cell_id.alias("cell"),
        )
    )


def _iter_cell_waves(cells_df: DataFrame, texts: TextSource) -> Iterator[DataFrame]:
    """Yield waves of complete cells with their text, repartitioned by estimated verification cost.

    Adaptive query execution sizes partitions by bytes, so it would coalesce all cells of short
    texts into a few tasks.
    """
    ((n_bytes, weight),) = (
        cells_df.selectExpr("sum(n_bytes)", f"sum({_ROW_WEIGHT_EXPR})")
        .fillna(0)
        .collect()
    )
    n_waves = 1 + n_bytes // texts.wave_bytes
    n_cores = cells_df.sparkSession.sparkContext.defaultParallelism
    n_tasks = n_cores * (1 + weight // (n_waves * n_cores * _TASK_WEIGHT))
    for wave in range(n_waves):
        wave_df = cells_df.filter(f"pmod(xxhash64(cell), {n_waves}) = {wave}")
        yield texts.fetch(wave_df.drop("n_bytes", "oddness", "label")).repartition(
            n_tasks, "cell"
        )


def _verify_cells(cells_df: DataFrame, verify: Verifier) -> DataFrame:
    """Label each row with the first node of its connected component within its cell.

    `cells_df` must already be partitioned by `cell`.
    """

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, "cell"):
            labels = batch["node"].take(verify(batch))
            yield batch.select(["hood", "node"]).append_column("label", labels)

    sorted_df = cells_df.sortWithinPartitions("cell", F.desc("goes_first"), "node")
    return sorted_df.mapInArrow(label_batches, "hood long, node long, label long")
