"""DuckDB reference query for assigning raw households to the live model's segments."""

from hearthmap.plans.shared_sql import feature_vectors_sql, model, nearest

RAW_HOUSEHOLD_SEGMENTS = f"""
SELECT universal_id, cluster_id, distance
FROM {nearest(model("kmeans_live"), rows=feature_vectors_sql("households", "universal_id"))}
"""
