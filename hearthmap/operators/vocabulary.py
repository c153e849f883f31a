"""Learning the ordered distinct values of many attributes from one scan."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from hearthmap.functions import sql
from hearthmap.operators import ordering
from hearthmap.operators.categories import sanitized_indicator_name_sql, value_counts
from hearthmap.sources.scratch import stage
from hearthmap.sources.tables import create_local_dataframe

# `value` is the raw value after filling, and `rank` its 1-based place in ascending order.
DICTIONARY_SCHEMA = (
    "attribute_name string, raw_value string, value string, n_rows long, rank long"
)
_DICTIONARY_COLUMNS = ("attribute_name", "raw_value", "value", "n_rows", "rank")

# Attributes with at most this many values are held in memory; larger ones stay in a table.
MAX_LISTED_VALUES = 4096

# Within these limits values are searched in an array constant; beyond them a join is better.
_MAX_INLINE_VALUES = 512
_MAX_INLINE_CHARACTERS = 1 << 16


@dataclass(frozen=True)
class Vocabulary:
    """The distinct values of one attribute.

    `values` lists them in ascending order as text, null first, and `indicators` names their
    indicator columns. Both are None if the attribute has too many values to list.
    """

    data_type: str
    size: int
    values: Sequence[str | None] | None = None
    indicators: Sequence[str] | None = None

    @property
    def fits_in_plan(self) -> bool:
        """Whether the values are few and short enough to be a constant of a query."""
        if self.values is None or self.size > _MAX_INLINE_VALUES:
            return False
        return sum(len(value or "") for value in self.values) <= _MAX_INLINE_CHARACTERS


def learn_vocabularies(
    table: DataFrame,
    columns: Sequence[str],
    fills: Mapping[str, float | None],
    max_listed: int = MAX_LISTED_VALUES,
    always_listed: Sequence[str] = (),
) -> tuple[dict[str, Vocabulary], DataFrame]:
    """Each column's vocabulary after `fills` are applied, and the dictionary table behind them.

    Usually all columns together have few values and one job settles everything. Otherwise the
    counts are staged, and the columns with many values are ranked across the cluster. Those in
    `always_listed` are listed however many values they have, as when each becomes a column.
    """
    types = dict(table.dtypes) | dict.fromkeys(fills, "double")
    counts = _with_sort_key(
        value_counts(table, columns), {c: types[c] for c in columns}, fills
    )

    entries = _collect_ranked_entries(
        counts.orderBy("attribute_name").limit(max_listed + 1)
    )
    large, sizes, unlisted = [], {}, None
    if len(entries) > max_listed:
        counts = stage(counts)
        per_column = (
            counts.groupBy("attribute_name").count().filter(F.col("count") > max_listed)
        )
        large = [row[0] for row in per_column.collect() if row[0] not in always_listed]
        entries = _collect_ranked_entries(
            counts.filter(~F.col("attribute_name").isin(large))
        )
    if large:
        is_large = F.col("attribute_name").isin(large)
        ranged = ordering.assign_range_buckets(
            counts.filter(is_large), ["attribute_name", "sort_key"]
        )
        ranked = ordering.dense_rank(ranged, "sort_key", ["attribute_name"])
        unlisted = stage(ranked.select(*_DICTIONARY_COLUMNS))
        sizes = dict(unlisted.groupBy("attribute_name").max("rank").collect())

    vocabularies = {
        column: (
            Vocabulary(types[column], sizes[column])
            if column in sizes
            else _build_vocabulary(
                types[column], [row for row in entries if row.attribute_name == column]
            )
        )
        for column in columns
    }
    rows = [entry[: len(_DICTIONARY_COLUMNS)] for entry in entries]
    dictionary = create_local_dataframe(
        table.sparkSession, rows, DICTIONARY_SCHEMA
    ).coalesce(1)
    return vocabularies, (
        dictionary if unlisted is None else dictionary.unionByName(unlisted)
    )


def _with_sort_key(
    counts: DataFrame, types: Mapping[str, str], fills: Mapping[str, float | None]
) -> DataFrame:
    """Add the filled `value` and a `sort_key` that orders each attribute by its own type."""
    value = "raw_value"
    for column, fill in fills.items():
        filled = sql.cast_to_string(
            sql.fill_missing("try_cast(raw_value AS double)", fill), "double"
        )
        value = f"IF(attribute_name = {sql.text(column)}, {filled}, {value})"
    typed_values = []
    for data_type in dict.fromkeys(types.values()):
        members = ", ".join(
            sql.text(column) for column in types if types[column] == data_type
        )
        typed = f"try_cast(value AS {data_type})"
        typed_values.append(f"IF(attribute_name IN ({members}), {typed}, NULL)")
    filled_counts = counts.withColumn("value", F.expr(value))
    return filled_counts.withColumn(
        "sort_key", F.expr(f"struct({', '.join(typed_values)})")
    )


def _collect_ranked_entries(few_counts: DataFrame) -> list[Row]:
    return few_counts.selectExpr(
        *_DICTIONARY_COLUMNS[:-1],
        "dense_rank() OVER (PARTITION BY attribute_name ORDER BY sort_key) AS rank",
        f"{sanitized_indicator_name_sql('attribute_name', 'value')} AS indicator",
    ).collect()


def _build_vocabulary(data_type: str, entries: Sequence[Row]) -> Vocabulary:
    by_rank = {entry.rank: entry for entry in entries}
    ordered = [by_rank[rank] for rank in sorted(by_rank)]
    values = [e.value for e in ordered]
    indicators = [e.indicator for e in ordered]
    return Vocabulary(data_type, len(ordered), values, indicators)
