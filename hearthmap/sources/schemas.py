"""Column roles in the household tables and explicit schemas for the update feeds."""

from pyspark.sql.types import StructType

HOUSEHOLD_ID = "universal_id"

# Any attribute or feature with this in its name describes an interest.
INTEREST_MARKER = "_interest"

# Numeric columns whose nulls are imputed with the mean before ranking.
MEAN_FILLED_COLUMNS = ("age", "length_of_residence")

# Ordinal columns (bands and flags) whose order is configured in the category_orders table.
ORDERED_COLUMNS = (
    "estimated_household_income",
    "home_mkt_val",
    "number_of_children",
    "child_present",
    "child_under_6_present",
    "child_6_10_present",
    "child_11_15_present",
    "child_16_17_present",
    "education_level",
    "home_pool",
    "senior_adult_in_hh",
    "single_parent",
    "spanish_speaking",
    "uses_credit_card",
    "home_office",
)

# Categorical columns with no fixed set of values, which are one-hot encoded.
ONE_HOT_COLUMNS = (
    "education_level",
    "household_composition",
    "occupation",
    "dwelling_type",
    "home_ownership",
    "marital_status",
)

# Interests that the feeds provide as flags; travel is a numeric level instead.
_INTEREST_FLAGS = tuple(
    topic + INTEREST_MARKER
    for topic in (
        "baking boating camping crafts cycling gaming gardening investing music pets reading"
    ).split()
)
_INTEREST_LEVEL = "travel_interest_level"

# The categories that have a one-hot column in the feature feed, in column order.
_FEED_INDICATORS = {
    "education_level": (
        "high_school vocational_technical_school unknown college graduate_school none"
    ),
    "household_composition": (
        "one_adult couple one_adult_w_children couple_w_children shared unknown none"
    ),
    "occupation": (
        "office_admin retail skilled_trade health_care teaching engineering management "
        "transport farming student retired unknown none"
    ),
    "dwelling_type": "detached_house apartment mobile_home unknown none",
    "home_ownership": "renter owner unknown none",
    "marital_status": "single married unknown none",
}

_UPDATE_METADATA_TYPES = {
    "update_id": "long",
    HOUSEHOLD_ID: "long",
    "updated_at": "timestamp_ntz",
    "received_at": "timestamp_ntz",
}

_FEATURE_TYPES = {
    f"{column}_encode": "double"
    for column in (
        *MEAN_FILLED_COLUMNS,
        *ORDERED_COLUMNS,
        *_INTEREST_FLAGS,
        _INTEREST_LEVEL,
    )
} | {
    f"{column}_onehot_{category}": "integer"
    for column, categories in _FEED_INDICATORS.items()
    for category in categories.split()
}

_ATTRIBUTE_TYPES = {
    "market_id": "long",
    **dict.fromkeys(MEAN_FILLED_COLUMNS, "integer"),
    **dict.fromkeys((*ORDERED_COLUMNS, *ONE_HOT_COLUMNS, *_INTEREST_FLAGS), "string"),
    _INTEREST_LEVEL: "integer",
    "annual_spend": "double",
    "home_sq_ft": "integer",
    "layout_version": "integer",
    "interest_notes": "string",
}


def build_schema(column_types: dict[str, str]) -> StructType:
    """Build a flat schema of nullable columns; unlike parsing DDL, this needs no active session."""
    schema = StructType()
    for column, data_type in column_types.items():
        schema.add(column, data_type)
    return schema


FEED_FEATURES = tuple(_FEATURE_TYPES)
FEATURE_UPDATES_SCHEMA = build_schema(_UPDATE_METADATA_TYPES | _FEATURE_TYPES)
HOUSEHOLD_UPDATES_SCHEMA = build_schema(_UPDATE_METADATA_TYPES | _ATTRIBUTE_TYPES)
