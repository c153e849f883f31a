"""DuckDB reference queries for the refresh jobs."""

from hearthmap.plans.shared_sql import (
    ENCODED_COLUMNS,
    IS_LATEST,
    LIVE_SEGMENTS,
    format_per_column,
    encode_columns_sql,
)

_MERGE_CTE = f"""
WITH winners AS (
    SELECT * FROM household_updates WHERE universal_id IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY {IS_LATEST}),
merged AS MATERIALIZED (
    SELECT *, CASE WHEN universal_id IN (SELECT universal_id FROM households)
                   THEN 'replaced' ELSE 'inserted' END AS outcome
    FROM winners
    UNION ALL BY NAME
    SELECT *, 'kept' AS outcome FROM households ANTI JOIN winners USING (universal_id))
"""

MERGED_HOUSEHOLDS = f"""{_MERGE_CTE}
SELECT universal_id, outcome, update_id, updated_at, market_id, age, estimated_household_income,
       occupation, marital_status
FROM merged
"""

FEATURE_CHANGES = f"""{_MERGE_CTE}
SELECT new.universal_id, old.universal_id IS NULL AS is_new,
       {format_per_column("(abs(new.{c}_encode - old.{c}_encode) > 1e-9)::INT", ENCODED_COLUMNS, " + ")}
           AS changed_features,
       new.age_encode, new.estimated_household_income_encode, new.reading_interest_encode
FROM {encode_columns_sql("merged", "merged")} new
LEFT JOIN {encode_columns_sql("households", "households")} old ON new.universal_id = old.universal_id
"""

MERGED_SEGMENTS = f"""
SELECT universal_id, old.cluster_id AS previous_cluster_id,
       coalesce(new.cluster_id, old.cluster_id) AS cluster_id,
       CASE WHEN old.cluster_id IS NULL THEN 'inserted' WHEN new.cluster_id IS NULL THEN 'kept'
            WHEN new.cluster_id = old.cluster_id THEN 'confirmed' ELSE 'moved' END AS outcome
FROM published_segments old FULL JOIN {LIVE_SEGMENTS} new USING (universal_id)
"""
