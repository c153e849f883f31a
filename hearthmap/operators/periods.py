"""Collapse cluster assignments into segment membership periods (SCD Type 2).

A period is a maximal run of an entity's consecutive updates, in event order, with the same cluster.
A late-arriving update can split or extend a period but never removes one, so an incremental update
only rewrites the period it falls into and those after it.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthmap.functions import sql
from hearthmap.operators import ordering
from hearthmap.operators.joins import join_lookup
from hearthmap.operators.updates import EVENT_ORDER
from hearthmap.sources.scratch import cached

# Schema of a period, excluding the leading entity id column.
PERIOD_FIELDS = (
    "period_no long, cluster_id int, valid_from timestamp_ntz, valid_to timestamp_ntz, "
    "n_updates long, first_update_id long"
)

_EVENT_KEY_SQL = f"struct({', '.join(EVENT_ORDER)})"
_PERIOD_START_SQL = "struct(valid_from AS updated_at, first_update_id AS update_id)"


@contextmanager
def revised_periods(
    periods: DataFrame, assignments: DataFrame, arrived: DataFrame, id_column: str
) -> Iterator[DataFrame]:
    """Yield the periods to upsert for the `arrived` rows, which `assignments` must already include.

    Write the result inside the `with` block, while its intermediate DataFrames are still cached.
    """
    arrival_stats_df = arrived.groupBy(id_column).agg(
        F.expr("count(*) AS n_rows"), F.expr(f"min({_EVENT_KEY_SQL}) AS since")
    )
    with cached(arrival_stats_df), cached(
        _get_resume_points(periods, arrival_stats_df, id_column)
    ) as resume_points_df:
        affected_df = join_lookup(assignments, resume_points_df, id_column).filter(
            f"periods_before IS NOT NULL AND (start IS NULL OR {_EVENT_KEY_SQL} >= start)"
        )
        with cached(affected_df.drop("start")) as cached_df:
            yield build_membership_periods(cached_df, id_column)


def build_membership_periods(assignments: DataFrame, id_column: str) -> DataFrame:
    """Return the entity id and `PERIOD_FIELDS` for each period, numbered from `periods_before` + 1.

    To handle skew, an entity with many updates is split across tasks. The input is scanned
    multiple times.
    """
    group_columns = [id_column]
    bucketed_df = ordering.assign_range_buckets(assignments, [id_column, *EVENT_ORDER])
    updates_df = ordering.add_row_numbers(
        bucketed_df, EVENT_ORDER, group_columns, carry=F.col("cluster_id")
    )
    starts_df = updates_df.filter("NOT previous <=> cluster_id").selectExpr(
        ordering.RANGE_COLUMN,
        sql.name(id_column),
        "periods_before",
        "cluster_id",
        "updated_at AS valid_from",
        "update_id AS first_update_id",
        "position AS first_position",
        "group_size + 1 AS past_last_position",
    )
    period_start = F.struct("first_position", "valid_from")
    return ordering.add_row_numbers(
        starts_df, ["first_position"], group_columns, carry=period_start
    ).selectExpr(
        sql.name(id_column),
        "periods_before + position AS period_no",
        "cluster_id",
        "valid_from",
        "following.valid_from AS valid_to",
        "coalesce(following.first_position, past_last_position) - first_position AS n_updates",
        "first_update_id",
    )


def _get_resume_points(
    periods: DataFrame, arrival_stats_df: DataFrame, id_column: str
) -> DataFrame:
    """For each updated entity, return the latest period `start` that precedes all its new updates."""
    earlier_df = join_lookup(periods, arrival_stats_df, id_column).filter(
        f"{_PERIOD_START_SQL} < since"
    )
    starts_df = earlier_df.selectExpr(
        sql.name(id_column),
        "n_updates AS n_rows",
        "period_no",
        f"{_PERIOD_START_SQL} AS start",
    )
    return (
        starts_df.unionByName(arrival_stats_df.drop("since"), allowMissingColumns=True)
        .groupBy(id_column)
        .agg(
            F.expr("sum(n_rows) AS n_rows"),
            F.expr("max(start) AS start"),
            F.expr("coalesce(max(period_no) - 1, 0) AS periods_before"),
        )
    )
