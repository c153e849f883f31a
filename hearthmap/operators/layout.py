"""Encode raw rows to match the feature layout of a model saved without its encoder.

The encoding is inferred from the feature names: `<column>_scale`, `<column>_encode` and
`<column>_onehot_<category>`. Categories are lowercased, with consecutive spaces and slashes
replaced by a single underscore.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from hearthmap.errors import InputError
from hearthmap.functions import sql
from hearthmap.operators.categories import INDICATOR_INFIX, NULL_INDICATOR
from hearthmap.operators.checks import require_columns
from hearthmap.operators.encoding import ENCODE_SUFFIX, FeatureEncoder, FeatureSpec
from hearthmap.operators.scaling import SCALE_SUFFIX


def group_features_by_attribute(features: Sequence[str]) -> dict[str, list[str]]:
    """Group features by the source column parsed from their names."""
    features_by_attribute = {}
    for feature in features:
        attribute, is_indicator, _ = feature.partition(INDICATOR_INFIX)
        if not is_indicator:
            suffix = ENCODE_SUFFIX if feature.endswith(ENCODE_SUFFIX) else SCALE_SUFFIX
            attribute = feature.removesuffix(suffix)
        features_by_attribute.setdefault(attribute, []).append(feature)
    return features_by_attribute


def build_spec_for_layout(
    features: Sequence[str],
    columns: Sequence[str],
    id_column: str,
    fill_mean: Sequence[str],
    orders: Mapping[str, Sequence],
) -> FeatureSpec:
    """Build a spec for the scaled and encoded features. Every feature must have a source column."""
    scale = [column for column in columns if column + SCALE_SUFFIX in features]
    encode = [column for column in columns if column + ENCODE_SUFFIX in features]
    spec_features = {c + SCALE_SUFFIX for c in scale} | {
        c + ENCODE_SUFFIX for c in encode
    }
    unmatched_features = [
        feature
        for feature in features
        if feature not in spec_features
        and not (
            INDICATOR_INFIX in feature
            and feature.partition(INDICATOR_INFIX)[0] in columns
        )
    ]
    if unmatched_features:
        raise InputError(
            f"no source column for the model's features: {', '.join(unmatched_features)}"
        )
    imputed_columns = [
        column for column in fill_mean if column in scale or column in encode
    ]
    return FeatureSpec(id_column, imputed_columns, scale, encode, orders=orders)


def encode_into_layout(
    df: DataFrame,
    encoder: FeatureEncoder,
    features: Sequence[str],
    keep_columns: Sequence[str],
) -> DataFrame:
    """Return `keep_columns` followed by exactly `features`, encoding unseen values as 0."""
    fitted_features = set(encoder.features)
    indicators = {
        f: f.split(INDICATOR_INFIX, 1) for f in features if f not in fitted_features
    }
    source_columns = dict.fromkeys(column for column, _ in indicators.values())
    require_columns(df, source_columns)
    aliases = {
        column: f"_category_{index}" for index, column in enumerate(source_columns)
    }
    category_exprs = [
        f"regexp_replace({sql.ascii_lower(sql.name(column))}, '[ /]+', '_') AS {alias}"
        for column, alias in aliases.items()
    ]

    def build_feature_expr(feature: str) -> str:
        if feature in fitted_features:
            return sql.name(feature)
        column, category = indicators[feature]
        match_expr = f"int({aliases[column]} <=> {sql.text(category)})"
        return (
            f"{0 if category == NULL_INDICATOR else match_expr} AS {sql.name(feature)}"
        )

    normalized_df = df.selectExpr("*", *category_exprs)
    encoded_df = encoder.transform(
        normalized_df, [*keep_columns, *aliases.values()], unseen=0.0
    )
    return encoded_df.selectExpr(
        *sql.names(keep_columns), *map(build_feature_expr, features)
    )
