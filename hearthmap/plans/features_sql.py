"""DuckDB SQL equivalents of the feature jobs."""

from hearthmap.plans.shared_sql import (
    ENCODED_COLUMNS,
    INTEREST_COLUMNS,
    cells,
    format_per_column,
    encode_columns_sql,
    min_max_scale_sql,
)
from hearthmap.sources.schemas import (
    MEAN_FILLED_COLUMNS,
    ONE_HOT_COLUMNS,
    ORDERED_COLUMNS,
)

_AMOUNT_COLUMNS = ("annual_spend", "home_sq_ft", "layout_version")
_FINITE_OR_NULL = "CASE WHEN isfinite({c}::DOUBLE) THEN {c} END"
_CATEGORY_ORDER = (
    "(SELECT categories FROM category_orders WHERE attribute_name = '{c}')"
)
_ORDINAL_POSITION = "coalesce(list_position(" + _CATEGORY_ORDER + ", {c}) - 1, 0)"
_RANK = "dense_rank() OVER (ORDER BY {c} NULLS FIRST)"
_FILLED_RANK = (
    "dense_rank() OVER (ORDER BY coalesce({c}, (SELECT avg({c}) FROM households)))"
)


def _coded_values_sql(code_template: str, columns: tuple[str, ...]) -> str:
    select_prefix = "SELECT '{c}' AS attribute_name, {c}::VARCHAR AS raw_value, count(*) AS n_rows, "
    return format_per_column(
        select_prefix + code_template + " AS code FROM households GROUP BY {c}",
        columns,
        " UNION ALL ",
    )


FEATURE_TABLE = f"""
SELECT universal_id, {format_per_column("{c}_encode", ENCODED_COLUMNS)},
       (SELECT count(*)::INT FROM (
            SELECT DISTINCT attribute_name, raw_value FROM {cells("households", ONE_HOT_COLUMNS)})
       ) AS indicator_count,
       list_filter([{format_per_column("'{c}_onehot_' || {c}", ONE_HOT_COLUMNS)}], lambda x: x IS NOT NULL)
           AS active_indicators
FROM {encode_columns_sql("households", "households")}
"""

ENCODER_DICTIONARY = f"""
SELECT attribute_name, raw_value, n_rows, code::BIGINT AS code,
       {min_max_scale_sql("code", "(PARTITION BY attribute_name)")} AS scaled
FROM ({_coded_values_sql(_FILLED_RANK, MEAN_FILLED_COLUMNS)}
      UNION ALL {_coded_values_sql(_ORDINAL_POSITION, ORDERED_COLUMNS)}
      UNION ALL {_coded_values_sql(_RANK, INTEREST_COLUMNS)})
"""

ENCODED_UPDATES = f"""
SELECT update_id, universal_id, {format_per_column("{c}_encode", ENCODED_COLUMNS)},
       {format_per_column("({c}_encode IS NULL)::INT", ENCODED_COLUMNS, " + ")} AS unseen_count
FROM {encode_columns_sql("(SELECT DISTINCT * FROM household_updates)", "households")}
"""

MEAN_FILLED = f"""
SELECT universal_id,
       {format_per_column("coalesce({c}, avg({c}) OVER ()) AS {c}", [*MEAN_FILLED_COLUMNS, "home_sq_ft"])}
FROM households
"""

SCALED_AMOUNTS = f"""
SELECT universal_id, {format_per_column(min_max_scale_sql("{c}") + " AS {c}_scale", _AMOUNT_COLUMNS)}
FROM (SELECT universal_id, {format_per_column(_FINITE_OR_NULL + "::DOUBLE AS {c}", _AMOUNT_COLUMNS)} FROM households)
"""

ZERO_FILLED_AMOUNTS = f"""
SELECT *, {format_per_column(min_max_scale_sql("{c}::DOUBLE") + " AS {c}_scale", _AMOUNT_COLUMNS)}
FROM (SELECT universal_id, {format_per_column("coalesce(" + _FINITE_OR_NULL + ", 0) AS {c}", _AMOUNT_COLUMNS)} FROM households)
"""

RANK_CODES = f"""
SELECT universal_id, {format_per_column(_RANK + " AS {c}_code", ["age", "occupation", *INTEREST_COLUMNS])}
FROM households
"""

ORDINAL_CODES = f"""
SELECT universal_id, {format_per_column(_ORDINAL_POSITION + "::INT AS {c}_code", ORDERED_COLUMNS)} FROM households
"""

OCCUPATION_INDICATORS = """
SELECT universal_id,
       list(coalesce(occupation = value, false)::INT ORDER BY value NULLS FIRST) AS indicators
FROM households, (SELECT DISTINCT occupation AS value FROM households)
GROUP BY universal_id
"""

SPEND_RANKS = f"""
SELECT *, {min_max_scale_sql("spend_code")} AS annual_spend_encode
FROM (SELECT universal_id, {_RANK.format(c="annual_spend")} AS spend_code FROM households)
"""

MARKET_STANDING = f"""
SELECT universal_id, market_id, home_sq_ft_filled,
       {min_max_scale_sql("home_sq_ft_filled", "(PARTITION BY market_id)")} AS home_sq_ft_scale,
       {min_max_scale_sql("spend_rank", "(PARTITION BY market_id)")} AS annual_spend_encode
FROM (SELECT universal_id, market_id,
             coalesce(home_sq_ft, avg(home_sq_ft) OVER market) AS home_sq_ft_filled,
             dense_rank() OVER (market ORDER BY annual_spend NULLS FIRST) AS spend_rank
      FROM households WINDOW market AS (PARTITION BY market_id))
"""

CUSTOMER_ORDER_FEATURES = f"""
SELECT c_custkey, {min_max_scale_sql("n_orders")} AS n_orders_scale, {min_max_scale_sql("recency")} AS last_order_encode,
       {min_max_scale_sql("spending")} AS spending_encode
FROM (SELECT c_custkey, count(o_custkey) AS n_orders,
             {_RANK.format(c="max(o_orderdate::DATE)")} AS recency,
             {_RANK.format(c="sum(try_cast(o_totalprice AS DECIMAL(18, 2)))")} AS spending
      FROM customer LEFT JOIN orders ON c_custkey = o_custkey GROUP BY c_custkey)
"""
