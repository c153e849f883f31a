"""Compare each deterministic batch job with its reference SQL and check its physical plan."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from hearthmap.plans import (
    distances,
    distances_sql,
    features,
    features_sql,
    kmeans,
    kmeans_sql,
    maps,
    maps_sql,
    quality,
    quality_sql,
    refresh,
    refresh_sql,
    runs,
    runs_sql,
    scores,
    scores_sql,
    segmentation,
    segmentation_sql,
    segments,
    segments_sql,
)
from tests.support import assert_matches_sql, assert_same_rows, connect_duckdb

SQL_BY_JOB = {
    features.feature_table_build: features_sql.FEATURE_TABLE,
    features.customer_order_features: features_sql.CUSTOMER_ORDER_FEATURES,
    features.feature_encoder_fit: features_sql.ENCODER_DICTIONARY,
    features.feature_encoder_apply: features_sql.ENCODED_UPDATES,
    features.impute_mean: features_sql.MEAN_FILLED,
    features.minmax_scale: features_sql.SCALED_AMOUNTS,
    features.zero_fill_and_scale: features_sql.ZERO_FILLED_AMOUNTS,
    features.encode_dense_rank: features_sql.RANK_CODES,
    features.encode_ordinal: features_sql.ORDINAL_CODES,
    features.encode_onehot: features_sql.OCCUPATION_INDICATORS,
    features.rank_scale_spend: features_sql.SPEND_RANKS,
    features.scale_within_market: features_sql.MARKET_STANDING,
    quality.attribute_profile: quality_sql.ATTRIBUTE_PROFILE,
    quality.unlisted_category_audit: quality_sql.UNLISTED_CATEGORIES,
    quality.onehot_column_catalog: quality_sql.INDICATOR_CATALOG,
    quality.attribute_drift: quality_sql.MONTHLY_DRIFT,
    quality.feature_correlations: quality_sql.FEATURE_CORRELATIONS,
    quality.feature_updates_validate: quality_sql.UPDATE_VALIDATION_RESULTS,
    refresh.household_upsert: refresh_sql.MERGED_HOUSEHOLDS,
    refresh.feature_table_refresh: refresh_sql.FEATURE_CHANGES,
    refresh.published_segments_refresh: refresh_sql.MERGED_SEGMENTS,
    distances.distance_ranked_euclidean: distances_sql.EUCLIDEAN_RANKING,
    distances.distance_ranked_squared: distances_sql.SQUARED_RANKING,
    distances.distance_ranked_cosine: distances_sql.COSINE_RANKING,
    distances.distance_ranked_manhattan: distances_sql.MANHATTAN_RANKING,
    distances.distance_ranked_chebyshev: distances_sql.CHEBYSHEV_RANKING,
    distances.nearest_two_segments: distances_sql.NEAREST_TWO,
    distances.distance_between_centroids: distances_sql.CENTROID_NEIGHBOURS,
    kmeans.kmeans_assign: kmeans_sql.ASSIGNMENTS,
    kmeans.kmeans_cluster_sizes: kmeans_sql.CLUSTER_SIZES,
    kmeans.kmeans_update_step: kmeans_sql.MEMBER_MEANS,
    kmeans.kmeans_reassigned: kmeans_sql.REASSIGNMENTS,
    maps.som_map_rectangular: maps_sql.RECTANGULAR_ASSIGNMENTS,
    maps.som_map_hexagonal: maps_sql.HEXAGONAL_ASSIGNMENTS,
    maps.som_hit_counts: maps_sql.HIT_COUNTS,
    maps.som_neighbour_influence: maps_sql.NEIGHBOUR_INFLUENCE,
    maps.som_map_quality: maps_sql.MAP_QUALITY,
    maps.som_update_step: maps_sql.UPDATED_WEIGHTS,
    scores.silhouette_score: scores_sql.MODEL_SILHOUETTES,
    scores.silhouette_by_cluster: scores_sql.CLUSTER_SILHOUETTES,
    scores.stored_runs_rescore: scores_sql.RUN_SCORES,
    scores.segmentation_agreement: scores_sql.AGREEMENT_WITH_PUBLISHED,
    segments.segment_feature_profiles: segments_sql.FEATURE_PROFILES,
    segments.segment_exemplars: segments_sql.EXEMPLARS,
    segments.segment_outliers: segments_sql.OUTLIERS,
    segments.segment_migration_matrix: segments_sql.MIGRATIONS,
    segments.segment_category_lift: segments_sql.CATEGORY_LIFT,
    segments.segment_market_mix: segments_sql.MARKET_MIX,
    segments.segments_extend_to_unlabelled: segments_sql.EXTENDED_LABELS,
    segmentation.raw_households_assign: segmentation_sql.RAW_HOUSEHOLD_SEGMENTS,
    runs.run_leaderboard: runs_sql.LEADERBOARD,
    runs.best_run_assign: runs_sql.BEST_RUN_SEGMENTS,
    runs.centroid_csv_export: runs_sql.STORED_WEIGHTS,
}


@pytest.fixture(scope="module")
def results(spark, data_dir, request):
    """Yield a future per selected job. Jobs run concurrently since small ones mostly wait."""

    def run_job(job):
        result_df = job(spark, data_dir)
        return result_df, result_df.collect()

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if hasattr(item, "callspec")
    ]
    jobs = [
        job
        for job in SQL_BY_JOB
        if any(params.get("job") is job for params in selected_params)
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {job: pool.submit(run_job, job) for job in jobs}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(results, data_dir, job, capsys):
    result_df, rows = results[job].result()
    result_df.select("*").explain()
    plan = capsys.readouterr().out
    assert not [
        operator
        for operator in ("Cartesian", "NestedLoop", "BatchEvalPython")
        if operator in plan
    ]
    udf_expr_ids = re.findall(r"ArrowEvalPython \[.*?\)#(\d+)\]", plan)
    assert len(udf_expr_ids) == len(set(udf_expr_ids))
    expected = connect_duckdb(data_dir).sql(SQL_BY_JOB[job])
    assert result_df.columns == expected.columns
    assert_same_rows(rows, expected.fetchall())


@pytest.mark.parametrize(
    "job",
    [
        features.feature_table_build,
        features.scale_within_market,
        quality.attribute_profile,
        quality.feature_correlations,
        refresh.household_upsert,
        scores.segmentation_agreement,
        scores.stored_runs_rescore,
        segments.segment_outliers,
        segments.segment_market_mix,
        segments.segments_extend_to_unlabelled,
        runs.centroid_csv_export,
    ],
    ids=lambda job: job.__name__,
)
def test_job_matches_reference_sql_on_blank_tables(spark, blank_dir, job):
    assert_matches_sql(job(spark, blank_dir), blank_dir, SQL_BY_JOB[job])
