"""Test the reporting jobs on a small synthetic household dataset with hand-computed results."""

import math
from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hearthmap.plans import distances, maps, quality, segments
from hearthmap.sources.schemas import ONE_HOT_COLUMNS, ORDERED_COLUMNS
from tests.support import assert_same_rows

JANUARY = datetime(2025, 1, 20)
FEBRUARY = datetime(2025, 2, 3)


def attributes(n_rows: int, **columns) -> dict:
    null_column = pa.nulls(n_rows, pa.string())
    return dict.fromkeys([*ORDERED_COLUMNS, *ONE_HOT_COLUMNS], null_column) | columns


@pytest.fixture(scope="module")
def tables(tmp_path_factory) -> str:
    # Three nodes of the 4x5 SOM are close to the households in feature space; the rest are distant.
    node_weights = [
        {0: (0, 0), 1: (0.3, 0.4), 19: (1, 1)}.get(node_id, (3, 4))
        for node_id in range(20)
    ]
    table_data = {
        "households": attributes(
            6,
            universal_id=[1, 2, 3, 4, 5, 6],
            market_id=[7, 7, 7, 7, 7, None],
            home_pool=["YES", "NO", " yes", "UNKNOWN", None, " yes"],
            occupation=["B", "B", None, "A", "A", ""],
            annual_spend=[10.0, 30.0, math.nan, -4.0, None, 8.0],
        ),
        "household_updates": attributes(
            5,
            update_id=[1, 1, 2, 3, 4],
            updated_at=[JANUARY, JANUARY, JANUARY, FEBRUARY, None],
            occupation=["A", "A", "NEW", None, "NEW"],
        ),
        "category_orders": {
            "attribute_name": ["home_pool"],
            "categories": [["NO", "YES"]],
        },
        "published_segments": {
            "universal_id": [1, 2, 3, 4, 99],
            "cluster_id": [1, 1, 1, 2, 3],
        },
        "panel_features": {
            "universal_id": [1, 2, 3, 4, 5],
            "x": [0.0, 0.3, 0.3, 1.0, 0.9],
            "y": [0.0, 0.4, 0.4, 1.0, 1.0],
            "zero": [0.0] * 5,
        },
        "feature_updates": {
            "update_id": [1, 2, 3, 4],
            "universal_id": [1, 1, 2, 8],
            "updated_at": [FEBRUARY, JANUARY, JANUARY, JANUARY],
            "x": [0.9, 0.1, 1.5, 0.0],
            "y": [0.9, 0.1, 1.0, 0.0],
            "zero": [0.0] * 4,
        },
        "saved_models": {
            "model_name": ["kmeans_live"] * 2 + ["som_hex"] * 20,
            "cluster_id": [1, 2, *range(20)],
            "x": [0.0, 1.0, *(weights[0] for weights in node_weights)],
            "y": [0.0, 1.0, *(weights[1] for weights in node_weights)],
            "zero": [0.0] * 22,
        },
        "run_centroids": {
            "run_id": ["r", "r", "r", "r", "R"],
            "cluster_id": pa.array([1, 2, 3, 3, 1], pa.int32()),
            "x": [0.0, 0.3, 0.0, 0.0, 1.0],
            "y": [0.0, 0.4, 0.0, 0.0, 1.0],
        },
    }
    tables_dir = tmp_path_factory.mktemp("by_hand")
    for name, columns in table_data.items():
        pq.write_table(pa.table(columns), tables_dir / f"{name}.parquet")
    return str(tables_dir)


CASES = {
    quality.attribute_profile: (
        "attribute_name IN ('market_id', 'home_pool', 'occupation', 'home_office')",
        [
            ("market_id", 6, 1, 0, 1, "7", 5),
            ("home_pool", 6, 1, 1, 4, " yes", 2),
            ("occupation", 6, 1, 0, 3, "A", 2),
            ("home_office", 6, 6, 0, 0, None, 0),
        ],
    ),
    quality.attribute_drift: (
        "attribute_name = 'occupation'",
        [
            (date(2025, 1, 1), "occupation", 2, 2 / 3, 1),
            (date(2025, 2, 1), "occupation", 1, 5 / 6, 0),
        ],
    ),
    quality.unlisted_category_audit: (
        "true",
        [
            ("home_pool", " yes", 2, 1 / 3, "YES"),
            ("home_pool", "UNKNOWN", 1, 1 / 6, None),
        ],
    ),
    quality.feature_correlations: (
        "true",
        [
            ("x", "y", 0.74 / math.sqrt(0.74 * 0.752)),
            ("x", "zero", None),
            ("y", "zero", None),
        ],
    ),
    distances.distance_between_centroids: (
        "cluster_id_l > 1 OR run_id = 'R'",
        [
            *(("r", 2, 2, 0.0, 1), ("r", 2, 1, 0.5, 2), ("r", 2, 3, 0.5, 3)),
            *(("r", 3, 1, 0.0, 1), ("r", 3, 3, 0.0, 2), ("r", 3, 2, 0.5, 3)),
            ("R", 1, 1, 0.0, 1),
        ],
    ),
    # Grid neighbours by node: 0 -> (1, 4, 5); 1 -> (0, 2, 5); 2 -> (1, 3, 5, 6, 7).
    maps.som_map_quality: (
        "cluster_id IN (0, 1, 2, 19)",
        [
            (0, 1, 0.0, 0.0, (0.5 + 5 + 5) / 3),
            (1, 2, 0.0, 0.0, (0.5 + 4.5 + 4.5) / 3),
            (2, 0, None, None, 4.5 / 5),
            (19, 2, 0.05, 1.0, math.sqrt(13)),
        ],
    ),
    maps.som_neighbour_influence: (
        "bmu_id = 1 AND (cluster_id = 0 OR cluster_id = 1 AND sigma = 0)",
        [
            (0.0, 1, 1, 0.0, 1.0, 2, 2.0, [0.3, 0.4, 0.0]),
            (0.0, 1, 0, 1.25, 0.0, 2, 0.0, [0.0] * 3),
            (0.5, 1, 0, 1.25, math.exp(-2.5), 2, 2 * math.exp(-2.5), [0.0] * 3),
            (1.0, 1, 0, 1.25, math.exp(-0.625), 2, 2 * math.exp(-0.625), [0.0] * 3),
        ],
    ),
    segments.segment_feature_profiles: (
        "feature != 'y'",
        [
            (1, "x", 3, 0.2, math.sqrt(0.02), 0.5, 0.4),
            (2, "x", 2, 0.95, 0.05, 0.5, 1.9),
            (1, "zero", 3, 0.0, 0.0, 0.0, None),
            (2, "zero", 2, 0.0, 0.0, 0.0, None),
        ],
    ),
    segments.segment_outliers: ("true", [(2, 1, 0.5, 1, 3), (5, 2, 0.1, 1, 2)]),
    segments.segment_migration_matrix: (
        "true",
        [(1, 1, 2, 2 / 3), (1, 2, 1, 1 / 3), (2, 2, 2, 1.0), (None, 1, 1, 1.0)],
    ),
    segments.segment_category_lift: (
        "attribute_name = 'occupation'",
        [
            (1, "occupation", "B", 2, 2 / 3, 4 / 3),
            (1, "occupation", None, 1, 1 / 3, 4 / 3),
            (2, "occupation", "A", 1, 1.0, 4.0),
        ],
    ),
    segments.segment_market_mix: (
        "true",
        [
            (7, 1, 3, 0.6, 20.0, 20.0),
            (7, 2, 1, 0.2, -4.0, -4.0),
            (7, None, 1, 0.2, None, None),
            (None, None, 1, 1.0, 8.0, 8.0),
        ],
    ),
    segments.segments_extend_to_unlabelled: ("true", [(5, 2, 0.1, 1)]),
}


@pytest.mark.parametrize("job", CASES, ids=lambda job: job.__name__)
def test_report_matches_expected_rows(spark, tables, job):
    filter_expr, expected = CASES[job]
    assert_same_rows(job(spark, tables).filter(filter_expr).collect(), expected)
