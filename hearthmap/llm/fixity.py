"""Detect and locate corruption across web archive replicas using Merkle trees.

Each replica's tree has one leaf per record. Leaves roll up into ordered 64 KB and 8 MB offset
ranges, then files, file buckets (`shelf`), and the root. Replicas with the same root hash are
identical. Otherwise the audit descends level by level into mismatched subtrees only, so the
number of comparisons scales with the amount of corruption rather than the archive size.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from os import PathLike

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthmap.functions import sql
from hearthmap.sources.files import Location
from hearthmap.sources.scratch import stage
from hearthmap.sources.tables import read_source, replace_table

# Path from the root to a leaf. The first n columns identify a node at depth n.
MERKLE_PATH_COLUMNS = ("shelf", "file", "wide_range", "narrow_range", "offset")

_N_FILE_BUCKETS = 1024
_WIDE_BITS, _NARROW_BITS = 23, 16


@dataclass(frozen=True)
class MerkleTrees:
    """Per-replica Merkle trees, as one DataFrame of `replica`, node path and `digest` per depth."""

    levels: Sequence[DataFrame]

    @classmethod
    def build(
        cls, segments: DataFrame, directory: str | PathLike | None = None
    ) -> "MerkleTrees":
        """Build trees from the segments listed by `hearthmap.llm.warc`, ignoring duplicate rows.

        If `directory` is given, the trees are saved there, so each site can hash its own replica
        and later audits only need to read the trees.
        """

        def write_level(df: DataFrame, depth: int) -> DataFrame:
            if directory is None:
                return stage(df)
            return replace_table(
                df, Location(df.sparkSession, directory) / f"depth-{depth}"
            )

        leaves = segments.withColumns(
            {
                "shelf": F.pmod(F.xxhash64("file"), _N_FILE_BUCKETS),
                "wide_range": F.shiftright("offset", _WIDE_BITS),
                "narrow_range": F.shiftright("offset", _NARROW_BITS),
            }
        )
        levels = [write_level(leaves, len(MERKLE_PATH_COLUMNS))]
        for depth in reversed(range(len(MERKLE_PATH_COLUMNS))):
            child = F.struct(
                MERKLE_PATH_COLUMNS[depth], F.hex("digest").alias("digest")
            )
            children = F.to_json(F.sort_array(F.collect_set(child)))
            digest = F.unhex(F.sha2(children, 256)).alias("digest")
            levels.insert(
                0,
                write_level(
                    levels[0]
                    .groupBy("replica", *MERKLE_PATH_COLUMNS[:depth])
                    .agg(digest),
                    depth,
                ),
            )
        return cls(levels)

    @classmethod
    def load(cls, spark: SparkSession, directory: str | PathLike) -> "MerkleTrees":
        """Load the trees that `build` saved to `directory`."""
        root = Location(spark, directory)
        return cls(
            [
                read_source(spark, root / f"depth-{depth}")
                for depth in range(len(MERKLE_PATH_COLUMNS) + 1)
            ]
        )

    def union(self, other: "MerkleTrees") -> "MerkleTrees":
        """Union these trees with those of other replicas, level by level."""
        return MerkleTrees(
            [left.unionByName(right) for left, right in zip(self.levels, other.levels)]
        )

    def roots(self) -> dict[str, str]:
        """Return each replica's root digest as a hex string."""
        return {row.replica: row.digest.hex() for row in self.levels[0].collect()}

    def audit(self, replicas: Sequence[str] = ()) -> DataFrame:
        """Return one row per replica and mismatched location, or no rows if all replicas match.

        The columns are `replica`, `file`, `offset`, `length`, `record_id`, `uri`, `finding`, and
        `repair_from`, a replica that has the expected record at that offset, if any. The expected
        record is the valid record that the most replicas have there. Possible findings:

        - `corrupt`: the bytes differ from the expected record or are not a valid record;
        - `missing`: the expected record is absent or unreadable;
        - `moved`: the record is intact but shifted to this offset, e.g. by lost or inserted bytes;
        - `extra`: a valid record where most replicas have none;
        - `disputed`: one of several valid records tied for the most replicas.

        Pass the expected `replicas` to also audit those that have no files at all.
        """
        roots = self.roots()
        replicas = sorted({*replicas, *roots})
        if len({roots.get(replica) for replica in replicas}) <= 1:
            return _classify_mismatches(self.levels[-1].limit(0), replicas)
        return _classify_mismatches(self.differing_leaves(len(replicas)), replicas)

    def differing_leaves(self, n_replicas: int) -> DataFrame:
        """Return the leaf segments left after pruning subtrees that match across all replicas."""
        is_mismatch = F.expr(
            f"count(*) < {n_replicas} OR min(digest) != max(digest)"
        ).alias("differs")
        nodes = self.levels[1]
        for depth in range(1, len(MERKLE_PATH_COLUMNS)):
            join_keys = list(MERKLE_PATH_COLUMNS[:depth])
            mismatched_nodes = stage(
                nodes.groupBy(*join_keys)
                .agg(is_mismatch)
                .filter("differs")
                .select(*join_keys)
            )
            nodes = self.levels[depth + 1].join(
                mismatched_nodes, join_keys, "left_semi"
            )
        return nodes


def _classify_mismatches(leaves: DataFrame, replicas: Sequence[str]) -> DataFrame:
    """Compare the record versions at each offset in the mismatched ranges and assign findings."""
    digest_window = Window.partitionBy("file", "digest")
    offset_window = Window.partitionBy("file", "offset")
    versions = (
        leaves.groupBy(
            "file", "offset", "digest", "length", "is_sound", "record_id", "uri"
        )
        .agg(F.sort_array(F.collect_set("replica")).alias("holders"))
        .filter(F.size("holders") < len(replicas))
        .withColumns(
            {
                "home": F.expr("min(struct(-size(holders), holders, offset))").over(
                    digest_window
                ),
                "anywhere": F.flatten(F.collect_set("holders").over(digest_window)),
            }
        )
        .withColumn(
            "is_moved", F.expr("is_sound AND NOT arrays_overlap(holders, home.holders)")
        )
        .withColumn("votes", F.expr("if(is_sound AND NOT is_moved, size(holders), 0)"))
        .withColumns(
            {
                "best": F.expr("max(struct(votes, holders, record_id, uri))").over(
                    offset_window
                ),
                "n_present": F.sum(F.size("holders")).over(offset_window),
            }
        )
        .withColumn(
            "n_best",
            F.expr("count_if(votes > 0 AND votes = best.votes)").over(offset_window),
        )
    )
    finding_sql = f"""CASE
        WHEN is_moved THEN 'moved'
        WHEN votes = 0 OR votes < best.votes THEN 'corrupt'
        WHEN n_best > 1 THEN 'disputed'
        WHEN 2 * greatest(n_present, size(anywhere)) < {len(replicas)} THEN 'extra'
        ELSE 'missing' END"""
    unmoved_replicas = F.flatten(
        F.expr("collect_list(if(is_moved, NULL, holders))").over(offset_window)
    )
    missing_replicas_sql = f"array_except({sql.array_literal(replicas, 'STRING')}, concat(anywhere, unmoved))"
    is_repairable_sql = "finding IN ('corrupt', 'missing') AND n_best = 1"
    return versions.withColumns(
        {"finding": F.expr(finding_sql), "unmoved": unmoved_replicas}
    ).selectExpr(
        f"explode(if(finding = 'missing', {missing_replicas_sql}, holders)) AS replica",
        "file",
        "offset",
        "length",
        f"if({is_repairable_sql}, best.record_id, record_id) AS record_id",
        f"if({is_repairable_sql}, best.uri, uri) AS uri",
        "finding",
        f"CASE WHEN {is_repairable_sql} THEN best.holders[0] WHEN is_moved THEN home.holders[0] END"
        " AS repair_from",
    )
