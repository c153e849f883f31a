"""Helpers for building small test corpora. All generated text is synthetic."""

import random
import re
from collections.abc import Callable, Iterable, Sequence
from contextlib import redirect_stdout
from io import StringIO
from itertools import combinations

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

# Names that could collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "row_key",
    "node",
    "key",
    "root",
    "first",
    "removed",
    "score",
    "a.b",
)

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo".split()


def generate_words(
    count: int, seed: int, syllables: Sequence[str] = _SYLLABLES
) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(count)]


def generate_text(count: int, seed: int, syllables: Sequence[str] = _SYLLABLES) -> str:
    return " ".join(generate_words(count, seed, syllables))


def with_edits(text: str, count: int, seed: int) -> str:
    """Return the text with `count` randomly chosen words replaced."""
    words, rng = text.split(" "), random.Random(seed)
    positions = rng.sample(range(len(words)), count)
    for position, word in zip(positions, generate_words(count, -seed - 999)):
        words[position] = word
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[tuple], id_column: str = "doc_id"
) -> DataFrame:
    """Create a DataFrame of (id, text) rows with at most two partitions."""
    rows = list(rows)
    ids, texts = ([row[i] for row in rows] for i in (0, 1))
    table = pa.table(
        {id_column: pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES})


def read_table_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def brute_force_connected_components(nodes: Sequence, has_edge: Callable) -> list[int]:
    """Label each node with the smallest index in its connected component."""
    roots = list(range(len(nodes)))
    for left, right in combinations(range(len(nodes)), 2):
        if roots[left] != roots[right] and has_edge(nodes[left], nodes[right]):
            low, high = sorted((roots[left], roots[right]))
            roots = [low if root == high else root for root in roots]
    return roots


def levenshtein(left: Sequence, right: Sequence) -> int:
    row = list(range(len(right) + 1))
    for i, left_item in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_item in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_item != right_item),
                )
            )
    return row[-1]


def capture_shuffle_columns(monkeypatch) -> list[set[str]]:
    """Patch Parquet writes to record each shuffle's column names in the returned list."""
    shuffle_columns = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        with redirect_stdout(StringIO()) as plan:
            writer._df.explain("formatted")
        exchange_inputs = re.findall(
            r"\) Exchange\nInput \[\d+\]: (.*)", plan.getvalue()
        )
        shuffle_columns.extend(
            set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs
        )
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return shuffle_columns
