"""DuckDB reference queries for the profiling and audit jobs."""

from hearthmap.plans.shared_sql import (
    FEATURE_NAMES,
    PANEL,
    VECTOR,
    ascii_lower_sql,
    unpivot_features_sql,
    cells,
)
from hearthmap.sources.schemas import (
    HOUSEHOLD_UPDATES_SCHEMA,
    ONE_HOT_COLUMNS,
    ORDERED_COLUMNS,
)

_PROFILED_COLUMNS = [
    name for name in HOUSEHOLD_UPDATES_SCHEMA.names[4:] if name != "annual_spend"
]
_CATEGORICAL_COLUMNS = list(dict.fromkeys([*ORDERED_COLUMNS, *ONE_HOT_COLUMNS]))

ATTRIBUTE_PROFILE = f"""
SELECT attribute_name, sum(n)::BIGINT AS n_rows,
       coalesce(sum(n) FILTER (raw_value IS NULL), 0)::BIGINT AS null_count,
       coalesce(sum(n) FILTER (raw_value = 'UNKNOWN'), 0)::BIGINT AS unknown_count,
       count(raw_value) AS distinct_count,
       first(raw_value ORDER BY n DESC, raw_value) FILTER (raw_value IS NOT NULL) AS top_value,
       coalesce(max(n) FILTER (raw_value IS NOT NULL), 0) AS top_count
FROM (SELECT attribute_name, raw_value, count(*) AS n
      FROM {cells("households", _PROFILED_COLUMNS)} GROUP BY ALL)
GROUP BY attribute_name
"""

UNLISTED_CATEGORIES = f"""
SELECT attribute_name, raw_value, n_rows, n_rows / (SELECT count(*) FROM households) AS row_share,
       list_filter(categories, lambda category:
           {ascii_lower_sql("trim(category, ' ')")} = {ascii_lower_sql("trim(raw_value, ' ')")}
       )[1] AS likely_category
FROM (SELECT attribute_name, raw_value, count(*) AS n_rows
      FROM {cells("households", ORDERED_COLUMNS)} GROUP BY ALL)
JOIN category_orders USING (attribute_name)
WHERE raw_value IS NOT NULL AND NOT list_contains(categories, raw_value)
"""

INDICATOR_CATALOG = f"""
SELECT attribute_name, raw_value, plain_name, n_rows,
       CASE WHEN raw_value IS NULL THEN 0 ELSE n_rows END AS n_ones,
       count(*) OVER (PARTITION BY {ascii_lower_sql("plain_name")}) > 1 AS clashes,
       attribute_name || '_onehot_' || CASE
           WHEN raw_value IS NULL THEN 'none'
           WHEN regexp_full_match(raw_value, '[A-Z0-9]+( [A-Z0-9]+)*')
                AND length(raw_value) <= 40 AND raw_value != 'NONE' THEN words
           ELSE left(words, 40) || '__' || left(sha256(raw_value), 12) END AS stored_name
FROM (SELECT attribute_name, raw_value, count(*) AS n_rows,
             attribute_name || '_onehot_' || coalesce(raw_value, 'None') AS plain_name,
             regexp_replace({ascii_lower_sql("raw_value")}, '[^a-z0-9]+', '_', 'g') AS words
      FROM {cells("households", ONE_HOT_COLUMNS)} GROUP BY attribute_name, raw_value)
"""

MONTHLY_DRIFT = f"""
WITH updates AS (
    SELECT DISTINCT *, date_trunc('month', updated_at)::DATE AS event_month
    FROM household_updates WHERE updated_at IS NOT NULL),
months AS (SELECT event_month, count(*) AS n_updates FROM updates GROUP BY ALL),
counts AS (
    SELECT event_month, attribute_name, raw_value, sum(arrived) AS arrived, sum(held) AS held
    FROM (SELECT event_month, attribute_name, raw_value, 1 AS arrived, 0 AS held
          FROM {cells("updates", _CATEGORICAL_COLUMNS)}
          UNION ALL
          SELECT event_month, attribute_name, raw_value, 0, 1
          FROM {cells("households", _CATEGORICAL_COLUMNS)}, months)
    GROUP BY ALL)
SELECT event_month, attribute_name, n_updates,
       sum(abs(arrived / n_updates - held / (SELECT count(*) FROM households))) / 2 AS drift,
       coalesce(sum(arrived) FILTER (held = 0), 0)::BIGINT AS unseen_rows
FROM counts JOIN months USING (event_month)
GROUP BY event_month, attribute_name, n_updates
"""

FEATURE_CORRELATIONS = f"""
WITH columns AS (
    SELECT feature, min(x) < max(x) AS varies, list(x - mean ORDER BY universal_id) AS centred
    FROM (SELECT universal_id, feature, x, avg(x) OVER (PARTITION BY feature) AS mean
          FROM {unpivot_features_sql(PANEL, "v")})
    GROUP BY feature)
SELECT a.feature AS feature_a, b.feature AS feature_b,
       CASE WHEN a.varies AND b.varies THEN list_cosine_similarity(a.centred, b.centred) END
           AS correlation
FROM columns a JOIN columns b ON a.feature < b.feature
"""

UPDATE_VALIDATION_RESULTS = f"""
SELECT update_id, universal_id, copies, len(bad)::INT AS bad_features, bad[1] AS first_bad_feature,
       CASE WHEN universal_id IS NULL THEN 'missing_id'
            WHEN updated_at IS NULL THEN 'missing_time'
            WHEN len(bad) > 0 THEN 'bad_feature' ELSE 'valid' END AS verdict
FROM (SELECT update_id, universal_id, updated_at, count(*) AS copies,
             list_where({FEATURE_NAMES}, list_transform(any_value({VECTOR}),
                 lambda x: NOT coalesce(x BETWEEN 0 AND 1, false))) AS bad
      FROM feature_updates GROUP BY update_id, universal_id, updated_at)
"""
