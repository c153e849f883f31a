"""Test attribute imputation, scaling and encoding."""

import math
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pytest import approx

from hearthmap import FeatureEncoder, FeatureSpec, InputError, Location
from hearthmap.operators import scaling
from hearthmap.operators.encoding import encode_ordinal
from hearthmap.operators.layout import encode_into_layout, build_spec_for_layout
from hearthmap.plans import features
from tests.awkward import EDGE_CASE_STRINGS
from tests.support import assert_same_rows, column, link_tables

CHILD_ORDER = {"child": ["NO", "UNKNOWN", "YES"]}
SPEC = FeatureSpec(
    "id",
    fill_mean=["age"],
    scale=["flat"],
    encode=["age", "child", "golf_interest"],
    one_hot=["marital", "child"],
    orders=CHILD_ORDER,
)


@pytest.fixture(scope="module")
def people(spark):
    rows = [
        (1, 20, "NO", "SINGLE", None, 7),
        (2, 30, "UNKNOWN", "MARRIED", "YES", 7),
        (3, None, "YES", None, "UNKNOWN", None),
        (4, 30, "MAYBE", "MARRIED", "YES", 7),
        (5, 71, None, "SINGLE", None, 7),
    ]
    schema = (
        "id int, age int, child string, marital string, golf_interest string, flat int"
    )
    return spark.createDataFrame(rows, schema)


def test_mean_and_zero_imputation(people):
    assert column(scaling.fill_mean(people, ["age"]), "age") == [20, 30, 37.75, 30, 71]
    assert column(scaling.fill_zero(people, ["age"]), "age") == [20, 30, 0, 30, 71]
    assert column(scaling.fill_mean(people.where("id = 3"), ["age"]), "age") == [None]


def test_scaling_keeps_nulls_unless_the_column_is_constant(people):
    scaled = scaling.min_max_scale(people, ["age", "flat"])
    assert column(scaled, "age_scale") == approx([0, 10 / 51, None, 10 / 51, 1])
    assert column(scaled, "flat_scale") == [0] * 5


def test_scaling_handles_range_that_overflows_double(spark):
    df = spark.createDataFrame(
        enumerate([-1.5e308, 0.0, 1.5e308, math.nan]), "id int, x double"
    )
    assert column(scaling.min_max_scale(df, ["x"]), "x_scale") == [0, 0.5, 1, None]


def test_ordinal_and_rank_codes(people):
    assert column(encode_ordinal(people, CHILD_ORDER), "child_code") == [0, 1, 2, 0, 0]
    assert column(SPEC.fit(people).codes(people), "golf_interest_code") == [
        1,
        3,
        2,
        3,
        1,
    ]


def test_transform_produces_scaled_encoded_and_one_hot_features(people):
    features = SPEC.fit(people).transform(people).orderBy("id").toPandas()
    assert list(features)[:8] == [
        "id",
        "flat_scale",
        "age_encode",
        "child_encode",
        "golf_interest_encode",
        "marital_onehot_none",
        "marital_onehot_married",
        "marital_onehot_single",
    ]
    assert list(features["flat_scale"]) == [1, 1, 0, 1, 1]
    assert list(features["age_encode"]) == approx([0, 1 / 3, 2 / 3, 1 / 3, 1])
    assert list(features["child_encode"]) == [0, 0.5, 1, 0, 0]
    assert list(features["marital_onehot_none"]) == [0] * 5
    assert list(features["marital_onehot_married"]) == [0, 1, 0, 1, 0]
    assert list(features["child_onehot_maybe"]) == [0, 0, 0, 1, 0]


def test_saved_encoder_preserves_training_scale(spark, people, tmp_path):
    SPEC.fit(people.where("id IN (2, 3)")).save(Location(spark, tmp_path))
    encoder = FeatureEncoder.load(Location(spark, tmp_path))
    features = encoder.transform(people)
    assert column(features, "child_encode") == [-1, 0, 1, -1, -1]
    assert column(features, "age_encode") == [None, 0, 0, 0, None]
    assert column(features, "golf_interest_encode") == [None, 1, 0, 1, None]
    assert column(encoder.transform(people, unseen=0), "golf_interest_encode") == [
        0,
        1,
        0,
        1,
        0,
    ]


def test_imputed_mean_and_equal_value_share_a_code(spark):
    def make_ages_df(*values):
        return spark.createDataFrame(enumerate(values), "id int, age int")

    spec = FeatureSpec("id", fill_mean=["age"], encode=["age"])
    assert column(
        spec.fit(make_ages_df(10, None, 30)).transform(make_ages_df(20)), "age_encode"
    ) == [0.5]
    assert column(
        spec.fit(make_ages_df(10, 20, 30)).transform(make_ages_df(None)), "age_encode"
    ) == [0.5]
    assert column(
        spec.fit(make_ages_df(None)).transform(make_ages_df(None, 5)), "age_encode"
    ) == [0, None]


@pytest.mark.parametrize(
    "data_type, values, codes",
    [
        ("int", [10, 9, -2, None], [4, 3, 2, 1]),
        ("long", [2**62 + 1, 2**62], [2, 1]),
        ("double", [math.nan, -0.0, 0.0, -math.inf, 1e-320], [4, 2, 2, 1, 3]),
        ("decimal(5,2)", [Decimal("10.10"), Decimal("9.99")], [2, 1]),
        ("date", [date(2025, 1, 2), date(1999, 12, 31)], [2, 1]),
        ("boolean", [True, False, None], [3, 2, 1]),
        ("string", ["\U0001f3e0", "～", "a", "B", ""], [5, 4, 3, 2, 1]),
    ],
)
def test_ranks_follow_data_type_sort_order(spark, data_type, values, codes):
    df = spark.createDataFrame(enumerate(values), f"id int, `the.x` {data_type}")
    assert (
        column(FeatureSpec("id", encode=["the.x"]).fit(df).codes(df), "the.x_code")
        == codes
    )


def test_edge_case_values_get_unique_sanitized_column_names(spark):
    df = spark.createDataFrame(enumerate(EDGE_CASE_STRINGS), "id int, job string")
    encoded = FeatureSpec("id", one_hot=["job"]).fit(df).transform(df)
    assert len({name.lower() for name in encoded.columns[1:]}) == len(
        set(EDGE_CASE_STRINGS)
    )
    assert all(name.isascii() and name.isidentifier() for name in encoded.columns)
    assert all(
        sum(row[1:]) == (EDGE_CASE_STRINGS[row.id] is not None)
        for row in encoded.collect()
    )


def test_very_long_values_are_joined_instead_of_inlined_in_plan(spark):
    df = spark.range(5).selectExpr("id", "concat(repeat('x', 30000), id % 3) AS notes")
    encoder = FeatureSpec("id", encode=["notes"], one_hot=["notes"]).fit(df)
    assert not encoder.vocabularies["notes"].fits_in_plan
    assert tuple(encoder.transform(df).where("id = 4").first()) == (4, 0.5, 0, 1, 0)


def test_high_cardinality_attributes_use_distributed_ranking(spark, tmp_path):
    amount_expr = "CASE id % 3 WHEN 0 THEN 5 WHEN 1 THEN hash(id) END AS amount"
    df = spark.range(900).selectExpr("id", amount_expr, "id % 4 AS small")
    spec = FeatureSpec("id", encode=["amount", "small"])
    spec.fit(df, max_listed=20).save(Location(spark, tmp_path))
    encoder = FeatureEncoder.load(Location(spark, tmp_path))
    assert encoder.vocabularies["amount"].values is None
    assert_same_rows(
        encoder.transform(df).collect(), spec.fit(df).transform(df).collect()
    )


def test_high_cardinality_encoding_does_not_duplicate_rows_when_mean_equals_a_value(
    spark,
):
    df = spark.range(42).selectExpr("id", "nullif(id, 41) AS age")
    spec = FeatureSpec("id", fill_mean=["age"], encode=["age"])
    assert column(spec.fit(df, max_listed=20).codes(df), "age_code") == [
        *range(1, 42),
        21,
    ]


def test_one_hot_encodes_five_thousand_occupations(spark, small_dir, tmp_path):
    data_dir = link_tables(small_dir, tmp_path / "data", "category_orders")
    households = spark.read.parquet(f"{small_dir}/households.parquet").limit(1)
    households = households.withColumn(
        "universal_id", F.expr("explode(sequence(0L, 4999L))")
    )
    households = households.withColumn(
        "occupation", F.expr("printf('JOB %04d', universal_id)")
    )
    households.write.parquet(f"{data_dir}/households.parquet")

    indicator_summary = features.encode_onehot(spark, data_dir).selectExpr(
        "size(indicators)", "indicators[universal_id]", "array_remove(indicators, 0)"
    )
    assert indicator_summary.distinct().collect() == [(5000, 1, [1])]
    for row in features.feature_table_build(spark, data_dir, tmp_path).collect():
        assert f"occupation_onehot_JOB {row.universal_id:04}" in row.active_indicators
    assert (
        "occupation_onehot_job_4999"
        in spark.read.parquet(f"{tmp_path}/features").columns
    )


def test_column_resolution_is_case_insensitive(people):
    uppercase_df = people.toDF(*map(str.upper, people.columns))
    expected = SPEC.fit(people).transform(people).collect()
    assert SPEC.fit(uppercase_df).transform(uppercase_df).collect() == expected


@pytest.mark.parametrize("spec", [SPEC, FeatureSpec("id", scale=["age"])])
def test_empty_input_returns_no_rows(people, spec):
    assert spec.fit(people.limit(0)).transform(people.limit(0)).count() == 0


def test_error_lists_missing_columns(people):
    with pytest.raises(InputError, match="missing columns: child, marital"):
        SPEC.fit(people.drop("child", "marital"))


def test_rebuilds_model_layout_from_feature_names(people):
    layout = [
        "marital_onehot_single",
        "child_encode",
        "marital_onehot_none",
        "flat_scale",
    ]
    spec = build_spec_for_layout(layout, people.columns, "id", ["age"], CHILD_ORDER)
    encoded = encode_into_layout(people, spec.fit(people), layout, ["id"])
    assert encoded.columns == ["id", *layout]
    assert column(encoded, "marital_onehot_single") == [1, 0, 0, 0, 1]
    with pytest.raises(InputError, match="no source column .*: pets_encode"):
        build_spec_for_layout([*layout, "pets_encode"], people.columns, "id", [], {})
