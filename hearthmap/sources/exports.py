"""Export centroids as one CSV file per run, for tools outside Spark."""

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame

from hearthmap.functions import sql
from hearthmap.sources.files import Location
from hearthmap.sources.models import EXPORT_FILE, get_weight_columns
from hearthmap.sources.schemas import build_schema

FILE_SUFFIX = "_cluster.csv"
MANIFEST_FILE = "_manifest.json"

# Run ids are URL-encoded. Names starting with "_" or "." get a tilde prefix so they aren't hidden.
_FILE_NAME_SQL = (
    f"regexp_replace(concat(url_encode(run_id), '{FILE_SUFFIX}'), '^(?=[_.])', '~')"
)

# Spark reports file names URI-encoded, which adds a second layer of encoding to decode.
_RUN_ID_SQL = (
    "url_decode(regexp_replace(replace(_metadata.file_name, '%25', '%'), "
    f"'^~|{FILE_SUFFIX}$', ''))"
)


def export_centroids(centroids_df: DataFrame, export_dir: Location) -> list[str]:
    """Write or rewrite `<run_id>_cluster.csv` for each run of a centroid table; gives the names.

    The tasks write the files; a run's rows are one model and so are few.
    """
    weight_cols = sql.names(get_weight_columns(centroids_df))
    export_df = (
        centroids_df.selectExpr(
            f"{_FILE_NAME_SQL} AS {EXPORT_FILE}", "cluster_id", *weight_cols
        )
        .repartition(EXPORT_FILE)
        .dropDuplicates([EXPORT_FILE, "cluster_id"])
        .sortWithinPartitions(EXPORT_FILE, "cluster_id")
    )
    file_names = []
    with export_dir.draft() as staging_dir:
        export_df.write.partitionBy(EXPORT_FILE).csv(staging_dir.path, header=True)
        for partition in staging_dir.names():
            (part_name,) = (staging_dir / partition).names()
            file_names.append(unquote(partition.removeprefix(f"{EXPORT_FILE}=")))
            (staging_dir / partition / part_name).move_over(export_dir / file_names[-1])
    return file_names


def replace_export(centroids_df: DataFrame, export_dir: Location) -> None:
    """Replace the export in `export_dir` with the runs in a centroid table.

    A manifest tracks the exported files. Files are never deleted: those of stale runs are truncated
    to their header and listed as retired. Files not in the manifest are left untouched.
    """
    manifest = export_dir / MANIFEST_FILE
    previous = (
        set().union(*manifest.read_json().values()) if manifest.exists() else set()
    )
    current = export_centroids(centroids_df, export_dir)
    retired = sorted(
        previous.intersection(export_dir.names("*" + FILE_SUFFIX)).difference(current)
    )
    if retired:
        with export_dir.draft() as staging_dir:
            empty_df = centroids_df.select(
                "cluster_id", *sql.names(get_weight_columns(centroids_df))
            ).limit(0)
            empty_df.write.csv(staging_dir.path, header=True)
            for name in retired:
                (staging_dir / staging_dir.names()[0]).copy_over(export_dir / name)
    export_dir.put_json(MANIFEST_FILE, {"current": current, "retired": retired})


def read_exports(export_dir: Location, features: Sequence[str]) -> DataFrame:
    """Read exported CSV files as a centroid table; fail if a header does not match `features`."""
    schema = build_schema({"cluster_id": "integer"} | dict.fromkeys(features, "double"))
    export_df = export_dir.spark.read.csv(
        export_dir.path,
        schema,
        header=True,
        enforceSchema=False,
        mode="FAILFAST",
        pathGlobFilter="*" + FILE_SUFFIX,
    )
    return export_df.selectExpr(f"{_RUN_ID_SQL} AS run_id", "*")
