"""Jobs that fill, scale and encode household attributes, up to the stored feature table."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthmap.functions import sql
from hearthmap.operators import encoding, ordering, scaling
from hearthmap.operators.checks import (
    get_feature_columns,
    require_columns,
    require_unique_ids,
)
from hearthmap.operators.encoding import (
    CODE_SUFFIX,
    ENCODE_SUFFIX,
    FeatureEncoder,
    FeatureSpec,
)
from hearthmap.plans.inputs import Folder, category_orders, build_household_spec
from hearthmap.session import job
from hearthmap.sources.schemas import HOUSEHOLD_ID, INTEREST_MARKER, MEAN_FILLED_COLUMNS
from hearthmap.sources.scratch import resolve_output_folder, stage
from hearthmap.sources.tables import (
    Source,
    read_source,
    read_table,
    replace_table,
    lowercase_column_names,
)

_AMOUNT_COLUMNS = ("annual_spend", "home_sq_ft", "layout_version")
_SCALED_AMOUNT_COLUMNS = tuple(
    column + scaling.SCALE_SUFFIX for column in _AMOUNT_COLUMNS
)

_ORDER_HISTORY_SQL = """
SELECT c_custkey, n_orders, last_order, spending
FROM {customer} LEFT JOIN (
    SELECT o_custkey, count(*) AS n_orders, max(date(o_orderdate)) AS last_order,
           sum(try_cast(o_totalprice AS DECIMAL(18, 2))) AS spending
    FROM {orders} GROUP BY o_custkey
) ON c_custkey = o_custkey
"""


@job
def feature_table_build(
    spark: SparkSession,
    data_dir: Folder,
    output_dir: Folder | None = None,
    source: Source | None = None,
    target: Folder | None = None,
) -> DataFrame:
    """Encode the attribute table into the feature table that training reads, and replace it.

    `source` may be a table name, a path or SQL text instead of `households`, and `target` a
    catalog table or a path instead of `<output_dir>/features`. The stored table has a column per
    indicator; the result names each household's active indicators instead.
    """
    if source is None:
        source = read_table(spark, data_dir, "households")
    households = lowercase_column_names(read_source(spark, source))
    spec = build_household_spec(spark, data_dir, households)
    require_columns(households, spec.attributes)
    require_unique_ids(households, HOUSEHOLD_ID)
    encoder = spec.fit(households)
    target = target or resolve_output_folder(spark, output_dir) / "features"
    stored = replace_table(encoder.transform(households), target)
    return stored.withColumn(
        "active_indicators", encoder.active_indicators()
    ).selectExpr(
        HOUSEHOLD_ID,
        *sql.names(column + ENCODE_SUFFIX for column in spec.encode),
        f"{len(encoder.indicators)} AS indicator_count",
        "active_indicators",
    )


@job
def customer_order_features(
    spark: SparkSession, data_dir: Folder, output_dir: Folder | None = None
) -> DataFrame:
    """Store features of how recently, how often and how much each customer orders.

    The entity table is a SQL query, and spending has about as many values as there are customers.
    """
    tables = {
        name: read_table(spark, data_dir, name) for name in ("customer", "orders")
    }
    buyers = stage(spark.sql(_ORDER_HISTORY_SQL, **tables))
    spec = FeatureSpec(
        "c_custkey", scale=["n_orders"], encode=["last_order", "spending"]
    )
    target = resolve_output_folder(spark, output_dir) / "features"
    return replace_table(spec.fit(buyers).transform(buyers), target)


@job
def feature_encoder_fit(
    spark: SparkSession, data_dir: Folder, output_dir: Folder | None = None
) -> DataFrame:
    """Learn and store the encoder, and list the code and feature value of every attribute value."""
    return _fit_and_reload_encoder(spark, data_dir, output_dir).code_table()


@job
def feature_encoder_apply(
    spark: SparkSession, data_dir: Folder, output_dir: Folder | None = None
) -> DataFrame:
    """Encode each record update on the attribute table's scale, using the encoder as stored.

    A ranked value that the attribute table lacks gives null and is counted in `unseen_count`.
    """
    encoder = _fit_and_reload_encoder(spark, data_dir, output_dir, one_hot=())
    keys = ["update_id", HOUSEHOLD_ID]
    updates = read_table(spark, data_dir, "household_updates")
    once = updates.selectExpr(*keys, *sql.names(encoder.spec.attributes)).distinct()
    unseen = " + ".join(
        f"int({feature} IS NULL)" for feature in sql.names(encoder.features)
    )
    return encoder.transform(once, keys).selectExpr("*", f"{unseen} AS unseen_count")


@job
def impute_mean(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Fill missing ages, lengths of residence and home sizes with the column's mean."""
    columns = [*MEAN_FILLED_COLUMNS, "home_sq_ft"]
    households = read_table(spark, data_dir, "households").select(
        HOUSEHOLD_ID, *columns
    )
    return scaling.fill_mean(households, columns)


@job
def minmax_scale(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Scale the numeric attributes to [0, 1], leaving missing values missing."""
    households = read_table(spark, data_dir, "households")
    return scaling.min_max_scale(households, _AMOUNT_COLUMNS).select(
        HOUSEHOLD_ID, *_SCALED_AMOUNT_COLUMNS
    )


@job
def zero_fill_and_scale(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Treat missing numeric attributes as zero, then scale them to [0, 1]."""
    households = read_table(spark, data_dir, "households").select(
        HOUSEHOLD_ID, *_AMOUNT_COLUMNS
    )
    return scaling.min_max_scale(
        scaling.fill_zero(households, _AMOUNT_COLUMNS), _AMOUNT_COLUMNS
    )


@job
def encode_dense_rank(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Code age, occupation and the interests by their rank among the distinct values."""
    households = read_table(spark, data_dir, "households")
    columns = [
        "age",
        "occupation",
        *get_feature_columns(households, HOUSEHOLD_ID, INTEREST_MARKER),
    ]
    return FeatureSpec(HOUSEHOLD_ID, encode=columns).fit(households).codes(households)


@job
def encode_ordinal(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Code bands and flags by their position in the configured order."""
    households = read_table(spark, data_dir, "households")
    orders = category_orders(spark, data_dir, households)
    codes = sql.names(column + CODE_SUFFIX for column in orders)
    return encoding.encode_ordinal(households, orders).selectExpr(HOUSEHOLD_ID, *codes)


@job
def encode_onehot(
    spark: SparkSession, data_dir: Folder, output_dir: Folder | None = None
) -> DataFrame:
    """Expand occupation into one indicator per value: stored as columns, returned as an array."""
    households = read_table(spark, data_dir, "households")
    encoder = FeatureSpec(HOUSEHOLD_ID, one_hot=["occupation"]).fit(households)
    target = resolve_output_folder(spark, output_dir) / "occupation_indicators"
    stored = replace_table(encoder.transform(households), target)
    flags = ", ".join(sql.names(encoder.indicators))
    return stored.selectExpr(
        HOUSEHOLD_ID, f"CAST(array({flags}) AS ARRAY<INT>) AS indicators"
    )


@job
def rank_scale_spend(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Scale annual spend by its exact rank, so that its heavy tail does not flatten the rest."""
    households = read_table(spark, data_dir, "households").select(
        HOUSEHOLD_ID, "annual_spend"
    )
    return _with_spend_rank(households).selectExpr(
        HOUSEHOLD_ID, "rank AS spend_code", "annual_spend_encode"
    )


@job
def scale_within_market(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Fill and scale home size and rank spend inside each market, to show local standing."""
    households = read_table(spark, data_dir, "households").select(
        HOUSEHOLD_ID, "market_id", "home_sq_ft", "annual_spend"
    )
    statistics = scaling.compute_group_statistics(households, "home_sq_ft", "market_id")
    ranked = _with_spend_rank(households, "market_id")
    return scaling.fill_and_scale_by_group(
        ranked, "home_sq_ft", "market_id", statistics
    ).select(
        HOUSEHOLD_ID,
        "market_id",
        "home_sq_ft_filled",
        "home_sq_ft_scale",
        "annual_spend_encode",
    )


def _with_spend_rank(households: DataFrame, *groups: str) -> DataFrame:
    ranged = ordering.assign_range_buckets(
        households, [*groups, "annual_spend", HOUSEHOLD_ID]
    )
    ranked = ordering.dense_rank(ranged, "annual_spend", groups)
    scaled = F.expr("IF(n_ranks > 1, (rank - 1) / (n_ranks - 1), 0)")
    return ranked.withColumn("annual_spend_encode", scaled)


def _fit_and_reload_encoder(
    spark: SparkSession, data_dir: Folder, output_dir: Folder | None, **roles
) -> FeatureEncoder:
    """Fit the household spec, with `roles` overridden, then store the encoder and load it."""
    households = read_table(spark, data_dir, "households")
    folder = resolve_output_folder(spark, output_dir) / "encoder"
    replace(build_household_spec(spark, data_dir, households), **roles).fit(
        households
    ).save(folder)
    return FeatureEncoder.load(folder)
