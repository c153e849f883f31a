"""Edge-case variants of the standard test tables. All injected values are synthetic."""

import math
from datetime import datetime
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

FILES_PER_TABLE = 3

# Synthetic categories that would break naive quoting, naming, trimming or ordering.
EDGE_CASE_STRINGS = [
    "",
    " ",
    "NONE",
    "None",
    "RETIRED ",
    "Retired",
    "OFFICE ADMIN",
    "office / admin",
    "it's",
    'say "yes"',
    "back\\slash",
    "${spark.app.name}",
    "YES\n",
    "yes",
    "a.b`c",
    "é",
    "é",
    "～",
    "\U0001f3e0",
    "LONG " * 40,
    None,
]

# Synthetic run IDs that are unsafe to use as file names.
EDGE_CASE_RUN_IDS = [
    "",
    "007",
    "1e5",
    "_hidden",
    ".dot",
    "a/b c",
    "50%+x*",
    "~tilde",
    "café",
    "A=1",
]

# Synthetic parameter records with malformed JSON, wrong types and missing keys.
EDGE_CASE_PARAMS = [
    '{"model_name": "kmeans", "k": 3} trailing',
    '{"model_name": "kmeans", "k": "3", "maxIter": 2.5}',
    '{"model_name": 7, "k": 2, "topology": ["hexagonal"]}',
    '{"model_name": "som", "w": 3, "k": 2}',
    '{"model_name": "som", "w": 100000, "h": 100000}',
    "{'model_name': 'kmeans', 'k': 3}",
    "[1, 2]",
    "",
]


def write_edge_case_tables(source_dir: Path, target_dir: Path) -> None:
    rng = np.random.default_rng(7)
    transforms = {
        "households": _add_attribute_edge_cases,
        "household_updates": lambda rows, rng: _add_feed_edge_cases(
            _add_attribute_edge_cases(rows, rng, "NEW "), rng
        ),
        "feature_updates": _add_feed_edge_cases,
        "panel_features": _add_panel_edge_cases,
        "run_meta": _add_run_record_edge_cases,
        "run_centroids": _add_centroid_edge_cases,
        "customer": _add_customer_edge_cases,
        "embeddings": _add_embedding_edge_cases,
    }
    passthrough_tables = [
        "category_orders",
        "published_segments",
        "saved_models",
        "centroid_history",
        "orders",
    ]
    for name in [*transforms, *passthrough_tables]:
        table = pq.read_table(source_dir / f"{name}.parquet")
        rows = table.to_pylist()
        if name in transforms:
            rows = transforms[name](rows, rng)
        shuffled = pa.Table.from_pylist(rows, table.schema).take(
            rng.permutation(len(rows))
        )
        (target_dir / f"{name}.parquet").mkdir()
        for index, row_indices in enumerate(
            np.array_split(np.arange(len(rows)), FILES_PER_TABLE)
        ):
            pq.write_table(
                shuffled.take(row_indices),
                target_dir / f"{name}.parquet" / f"{index}.parquet",
            )


def write_degenerate_tables(source_dir: Path, target_dir: Path) -> None:
    """Write all-null household attributes, identical feature rows, and no updates or labels."""
    for path in source_dir.glob("*.parquet"):
        table = pq.read_table(path)
        if path.stem in ("households", "panel_features"):
            template_row = (
                table.slice(0, 1).to_pylist()[0]
                if path.stem == "panel_features"
                else {}
            )
            rows = [template_row | {"universal_id": i} for i in range(40)]
            table = pa.Table.from_pylist(rows, table.schema)
        elif path.stem not in ("category_orders", "saved_models"):
            table = table.slice(0, 0)
        pq.write_table(table, target_dir / path.name)


def _inject_values(rows: list[dict], rng, column: str, values: list) -> None:
    for index, value in zip(rng.choice(len(rows), len(values), replace=False), values):
        rows[index][column] = value


def _add_attribute_edge_cases(rows: list[dict], rng, prefix: str = "") -> list[dict]:
    n_skewed = len(rows) // 3
    _inject_values(rows, rng, "market_id", [5001] * n_skewed + [None] * 20)
    _inject_values(
        rows,
        rng,
        "annual_spend",
        [99.5] * n_skewed + [0.0, -0.0, math.inf, -math.inf, math.nan],
    )
    _inject_values(rows, rng, "age", [-(2**31), 2**31 - 1])
    _inject_values(rows, rng, "dwelling_type", [f"{prefix}YURT"] * 30)
    for column in ("occupation", "child_present", "music_interest"):
        _inject_values(rows, rng, column, EDGE_CASE_STRINGS)
    for row in rows:
        row["home_pool"] = "YES"
        if not prefix:
            row["pets_interest"] = row["layout_version"] = None
        if row["market_id"] is None:
            row["home_sq_ft"] = None
    return rows


def _add_feed_edge_cases(rows: list[dict], rng) -> list[dict]:
    deduped = list({row["update_id"]: row for row in rows}.values())
    hot_key = deduped[0]["universal_id"] or 1
    _inject_values(
        deduped, rng, "universal_id", [hot_key] * (len(deduped) // 3) + [None] * 5
    )
    _inject_values(
        deduped, rng, "updated_at", [datetime(2025, 3, 30, 2, 30)] * 60 + [None] * 5
    )
    return deduped + deduped[:20] + [deduped[25]] * (len(deduped) // 2)


def _add_panel_edge_cases(rows: list[dict], rng) -> list[dict]:
    template_row = dict(rows[0])
    for index in rng.choice(len(rows), len(rows) // 3, replace=False):
        rows[index] = template_row | {"universal_id": rows[index]["universal_id"]}
    return rows + [
        dict.fromkeys(template_row, 0) | {"universal_id": -i} for i in (1, 2)
    ]


def _add_run_record_edge_cases(rows: list[dict], rng) -> list[dict]:
    scores = [math.nan, math.inf, 0.9, 0.9, -0.0, 0.0, None, 0.1]
    return rows + [
        rows[0] | {"run_id": run_id, "param": param, "score": score}
        for run_id, param, score in zip(EDGE_CASE_RUN_IDS, EDGE_CASE_PARAMS, scores)
    ]


def _add_centroid_edge_cases(rows: list[dict], rng) -> list[dict]:
    extra_rows = [
        rows[cluster_id // 2]
        | {"run_id": run_id, "cluster_id": cluster_id, "age_encode": 5e-324}
        for n_clusters, run_id in enumerate(EDGE_CASE_RUN_IDS, start=1)
        for cluster_id in range(n_clusters)
    ]
    return rows + extra_rows + extra_rows[:9]


def _add_customer_edge_cases(rows: list[dict], rng) -> list[dict]:
    _inject_values(rows, rng, "c_acctbal", [None, math.nan, math.inf])
    _inject_values(rows, rng, "c_nationkey", [None, None, -4])
    _inject_values(rows, rng, "c_mktsegment", EDGE_CASE_STRINGS)
    return rows


def _add_embedding_edge_cases(rows: list[dict], rng) -> list[dict]:
    invalid_vectors = [[0.1] * 63 + [value] for value in (None, math.nan, math.inf)]
    _inject_values(
        rows, rng, "embedding", [None, [], [0.1] * 63, [0.1] * 65, *invalid_vectors]
    )
    return rows
