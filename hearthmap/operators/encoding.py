"""Encode raw attributes as numeric features in [0, 1].

A `FeatureSpec` defines the transformations for each column. Fitting takes a fixed number of scans
regardless of the column count. The resulting `FeatureEncoder` is a single projection that can be
saved, loaded and applied to batch or streaming DataFrames.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthmap.errors import InputError, SettingsError
from hearthmap.functions import sql
from hearthmap.operators.categories import raw_indicator_name_sql
from hearthmap.operators.checks import (
    require_columns,
    require_numeric,
    match_column_case,
)
from hearthmap.operators.joins import join_lookup
from hearthmap.operators.scaling import (
    SCALE_SUFFIX,
    ValueRange,
    compute_column_means,
    compute_value_ranges,
)
from hearthmap.operators.vocabulary import (
    DICTIONARY_SCHEMA,
    MAX_LISTED_VALUES,
    Vocabulary,
    learn_vocabularies,
)
from hearthmap.sources.files import Location
from hearthmap.sources.scratch import stage
from hearthmap.sources.sinks import SnapshotTable

ENCODE_SUFFIX = "_encode"
CODE_SUFFIX = "_code"


class _Indicator(NamedTuple):
    rank: int
    value: str | None
    name: str


@dataclass(frozen=True)
class FeatureSpec:
    """Per-column transformations for an entity table. A column may have more than one.

    fill_mean: impute missing values with the column mean before any other transformation.
    scale:     fill missing values with 0, then min-max scale into `<column>_scale`.
    encode:    ordinal-encode, then min-max scale over the observed codes into `<column>_encode`.
               The code is the position in the column's `orders` entry, or else its dense rank.
    one_hot:   add a 0/1 column `<column>_onehot_<value>` for each value. The null indicator is
               always 0, and is omitted if `null_indicator` is false.
    """

    id_column: str
    fill_mean: Sequence[str] = ()
    scale: Sequence[str] = ()
    encode: Sequence[str] = ()
    one_hot: Sequence[str] = ()
    orders: Mapping[str, Sequence] = field(default_factory=dict)
    null_indicator: bool = True

    def __post_init__(self):
        if not (self.scale or self.encode or self.one_hot):
            raise SettingsError(
                "a feature spec needs a column to scale, encode or one-hot encode"
            )

    @property
    def attributes(self) -> list[str]:
        """The distinct source columns of the features."""
        return list(dict.fromkeys([*self.scale, *self.encode, *self.one_hot]))

    def fit(
        self,
        df: DataFrame,
        max_listed: int = MAX_LISTED_VALUES,
        means: Mapping[str, float | None] | None = None,
    ) -> "FeatureEncoder":
        """Fit value ranges and vocabularies on `df`, computing `means` if not provided.

        Rank-encoded vocabularies with over `max_listed` values are kept in a table, not in memory.
        """
        df = match_column_case(df, [self.id_column, *self.fill_mean, *self.attributes])
        require_numeric(df, self.scale)
        means = compute_column_means(df, self.fill_mean) if means is None else means
        categorical_columns = list(dict.fromkeys([*self.encode, *self.one_hot]))
        vocabularies, dictionary_df = learn_vocabularies(
            df, categorical_columns, means, max_listed, always_listed=self.one_hot
        )
        return FeatureEncoder(
            self, means, vocabularies, {}, dictionary_df
        )._with_ranges_of(df)


@dataclass(frozen=True, eq=False)
class FeatureEncoder:
    """A fitted `FeatureSpec` that transforms rows using statistics from the training data."""

    spec: FeatureSpec
    means: Mapping[str, float | None]
    vocabularies: Mapping[str, Vocabulary]
    ranges: Mapping[str, ValueRange]
    dictionary: DataFrame

    @property
    def features(self) -> list[str]:
        """The output column names: scaled, then encoded, then one-hot indicators."""
        names = [
            *(column + SCALE_SUFFIX for column in self.spec.scale),
            *(column + ENCODE_SUFFIX for column in self.spec.encode),
            *self.indicators,
        ]
        duplicates = [
            name for name, n in Counter(map(str.lower, names)).items() if n > 1
        ]
        if duplicates:
            raise InputError(f"feature names clash: {', '.join(duplicates)}")
        return names

    @property
    def indicators(self) -> list[str]:
        """The stored names of all one-hot indicator columns."""
        return [
            ind.name
            for column in self.spec.one_hot
            for ind in self._indicators_of(column)
        ]

    def transform(
        self,
        df: DataFrame,
        keep_columns: Sequence[str] | None = None,
        unseen: float | None = None,
        count_unseen: bool = False,
    ) -> DataFrame:
        """Return `keep_columns` (the id by default) followed by the feature columns.

        Features are not clipped. Unseen values map to `unseen` in rank-encoded columns and set no
        indicator in one-hot columns. `count_unseen` adds `unseen_count`, which counts both cases.
        """
        keep_columns = [self.spec.id_column] if keep_columns is None else keep_columns
        df = match_column_case(df, [*keep_columns, *self.spec.attributes])
        exprs = [
            sql.min_max(self._zero_filled(column), *self.ranges[column + SCALE_SUFFIX])
            for column in self.spec.scale
        ]
        for column in self.spec.encode:
            exprs.append(
                f"coalesce({self._scaled_code(column)}, {sql.double_literal(unseen)})"
            )
        for column in self.spec.one_hot:
            for rank, value, _ in self._indicators_of(column):
                exprs.append(
                    "0" if value is None else f"int({self._rank(column)} <=> {rank})"
                )
        output_exprs = [
            f"{expr} AS {name}" for expr, name in zip(exprs, sql.names(self.features))
        ]
        if count_unseen:
            output_exprs.append(f"{self._unseen_count()} AS unseen_count")
        return self._with_ranks(df).selectExpr(*sql.names(keep_columns), *output_exprs)

    def codes(self, df: DataFrame) -> DataFrame:
        """Return the id and the unscaled `<column>_code` for each encoded column."""
        code_exprs = [
            f"{self._code(c)} AS {sql.name(c + CODE_SUFFIX)}" for c in self.spec.encode
        ]
        return self._with_ranks(df).selectExpr(
            sql.name(self.spec.id_column), *code_exprs
        )

    def active_indicators(self) -> Column:
        """Return the raw `<column>_onehot_<value>` names of indicators set in an encoded row."""
        name_exprs = []
        for column in self.spec.one_hot:
            indicators = self._indicators_of(column)
            flags = ", ".join(sql.name(ind.name) for ind in indicators)
            values = sql.array_literal([ind.value for ind in indicators], "string")
            value = f"get({values}, int(array_position(CAST(array({flags}) AS ARRAY<INT>), 1)) - 1)"
            name_exprs.append(
                f"coalesce({raw_indicator_name_sql(sql.text(column), value)}, '')"
            )
        return F.expr(
            f"array_remove(CAST(array({', '.join(name_exprs)}) AS ARRAY<STRING>), '')"
        )

    def code_table(self) -> DataFrame:
        """Return (attribute_name, raw_value, n_rows, code, scaled) for each encoded value."""
        code_cases, scaled_cases = [], []
        for column in self.spec.encode:
            data_type = self.vocabularies[column].data_type
            code_expr = "rank"
            if column in self.spec.orders:
                value_expr = f"try_cast(value AS {data_type})"
                code_expr = sql.ordinal_encode(
                    value_expr, self.spec.orders[column], data_type
                )
            bounds = self.ranges[column + ENCODE_SUFFIX]
            code_cases.append(f"WHEN {sql.text(column)} THEN {code_expr}")
            scaled_cases.append(
                f"WHEN {sql.text(column)} THEN {sql.min_max('code', *bounds)}"
            )
        return (
            self.dictionary.filter(F.col("attribute_name").isin(list(self.spec.encode)))
            .withColumn(
                "code",
                F.expr(f"bigint(CASE attribute_name {' '.join(code_cases)} END)"),
            )
            .withColumn(
                "scaled", F.expr(f"CASE attribute_name {' '.join(scaled_cases)} END")
            )
            .drop("value", "rank")
        )

    def save(self, folder: Location, label: str | None = None) -> None:
        """Save the encoder to `folder`, overwriting any existing one."""
        metadata = {
            "spec": asdict(self.spec),
            "means": self.means,
            "vocabularies": {
                column: asdict(v) for column, v in self.vocabularies.items()
            },
            "ranges": self.ranges,
        }
        SnapshotTable(folder).replace(self.dictionary, label, metadata)

    @classmethod
    def load(cls, folder: Location) -> "FeatureEncoder":
        """Load the encoder saved in `folder`."""
        snapshot = SnapshotTable(folder, DICTIONARY_SCHEMA)
        metadata = snapshot.read_notes()
        return cls(
            FeatureSpec(**metadata["spec"]),
            metadata["means"],
            {
                column: Vocabulary(**fields)
                for column, fields in metadata["vocabularies"].items()
            },
            {
                feature: ValueRange(*bounds)
                for feature, bounds in metadata["ranges"].items()
            },
            snapshot.read(),
        )

    def _with_ranges_of(self, df: DataFrame) -> "FeatureEncoder":
        """Derive ranges from the vocabularies where possible and compute the rest in one scan."""
        known_ranges = {}
        scan_exprs = {c + SCALE_SUFFIX: self._zero_filled(c) for c in self.spec.scale}
        for column in self.spec.encode:
            feature, vocabulary = column + ENCODE_SUFFIX, self.vocabularies[column]
            if column not in self.spec.orders:
                known_ranges[feature] = ValueRange(1, vocabulary.size)
            elif vocabulary.values is not None and vocabulary.data_type == "string":
                order = [str(category) for category in self.spec.orders[column]]
                codes = [order.index(v) if v in order else 0 for v in vocabulary.values]
                known_ranges[feature] = ValueRange(
                    min(codes, default=None), max(codes, default=None)
                )
            else:
                scan_exprs[feature] = self._code(column)
        return replace(self, ranges=known_ranges | compute_value_ranges(df, scan_exprs))

    def _with_ranks(self, df: DataFrame) -> DataFrame:
        """Add the dense rank of each rank-encoded or one-hot column, or null for unseen values."""
        ranked_columns = [
            column for column in self.spec.encode if column not in self.spec.orders
        ]
        inline_exprs = []
        for column in dict.fromkeys([*ranked_columns, *self.spec.one_hot]):
            vocabulary = self.vocabularies[column]
            if vocabulary.fits_in_plan:
                inline_exprs.append(
                    f"{self._inline_rank(column)} AS {self._rank(column)}"
                )
                continue
            lookup_df = (
                self.dictionary.filter(F.col("attribute_name") == column)
                .groupBy(F.expr(f"try_cast(value AS {vocabulary.data_type}) AS _value"))
                .agg(
                    F.expr("sum(n_rows) AS n_rows"),
                    F.expr(f"min(rank) AS {self._rank(column)}"),
                )
            )
            keyed_df = df.withColumn("_value", F.expr(self._value(column)))
            df = join_lookup(keyed_df, stage(lookup_df), "_value").drop("_value")
        return df.selectExpr("*", *inline_exprs)

    def _unseen_count(self) -> str:
        """Build SQL counting unseen values. Null can count in ranked but not in one-hot columns."""
        checks = [
            f"{self._rank(c)} IS NULL"
            for c in self.spec.encode
            if c not in self.spec.orders
        ]
        for column in self.spec.one_hot:
            checks.append(
                f"{self._rank(column)} IS NULL AND {self._value(column)} IS NOT NULL"
            )
        return " + ".join(f"int({check})" for check in checks) or "0"

    def _inline_rank(self, column: str) -> str:
        vocabulary = self.vocabularies[column]
        value_expr = self._value(column)
        known_values = sql.array_literal(vocabulary.values, vocabulary.data_type)
        null_rank = 1 if None in vocabulary.values else 0
        return f"nullif(coalesce(array_position({known_values}, {value_expr}), {null_rank}), 0)"

    def _rank(self, column: str) -> str:
        return sql.name(f"_rank_of_{column}")

    def _value(self, column: str) -> str:
        name = sql.name(column)
        return (
            sql.fill_missing(name, self.means[column]) if column in self.means else name
        )

    def _zero_filled(self, column: str) -> str:
        return sql.fill_missing(self._value(column), 0)

    def _code(self, column: str) -> str:
        if column not in self.spec.orders:
            return self._rank(column)
        data_type = self.vocabularies[column].data_type
        return sql.ordinal_encode(
            self._value(column), self.spec.orders[column], data_type
        )

    def _scaled_code(self, column: str) -> str:
        """Build SQL for the scaled code. Null stays null, even if all fitted codes are equal."""
        code_expr, (low, high) = self._code(column), self.ranges[column + ENCODE_SUFFIX]
        has_nonzero_range = low is not None and high > low
        return (
            sql.min_max(code_expr, low, high)
            if has_nonzero_range
            else f"{code_expr} * 0D"
        )

    def _indicators_of(self, column: str) -> list[_Indicator]:
        vocabulary = self.vocabularies[column]
        indicators = map(_Indicator, count(1), vocabulary.values, vocabulary.indicators)
        return [
            ind
            for ind in indicators
            if ind.value is not None or self.spec.null_indicator
        ]


def encode_ordinal(df: DataFrame, orders: Mapping[str, Sequence]) -> DataFrame:
    """Add `<column>_code`, the 0-based position in the column's order, without scanning the data.

    Null and unlisted values map to 0, the same as the first category.
    """
    require_columns(df, orders)
    dtypes = dict(df.dtypes)
    code_exprs = [
        f"{sql.ordinal_encode(sql.name(column), order, dtypes[column])} AS {sql.name(column + CODE_SUFFIX)}"
        for column, order in orders.items()
    ]
    return df.selectExpr("*", *code_exprs)
