"""Row keys for a corpus, and Bloom-filtered lookups that avoid shuffling every text."""

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthmap.functions import sql

BLOOM_FILTER_BYTES = 16 << 20

# Offsets of six-bit fields in a key. Each selects one bit of the key's Bloom filter word.
_BIT_FIELDS = (46, 52, 58)


def sanitize_text(column: str) -> Column:
    """Cast a column to string, converting null to an empty string and replacing invalid UTF-8."""
    return F.make_valid_utf8(
        F.coalesce(F.col(sql.name(column)).cast("string"), F.lit(""))
    )


def row_key(id_column: str, text_column: str) -> Column:
    """Hash id and text to a 64-bit key. Unlike the id, it is never null and distinguishes texts."""
    return F.xxhash64(F.col(sql.name(id_column)), sanitize_text(text_column))


def select_keyed_text(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select `doc_id`, `row_key` and a non-null `text` column."""
    return docs.select(
        F.col(sql.name(id_column)).alias("doc_id"),
        row_key(id_column, text_column).alias("row_key"),
        sanitize_text(text_column).alias("text"),
    )


def nest_rows_with_key(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select `row_key` and nest all input columns in a `row` struct to avoid name collisions."""
    return docs.select(
        row_key(id_column, text_column).alias("row_key"), F.struct("*").alias("row")
    )


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size along with its class, which executors may not have."""
    return spark.sparkContext.broadcast(_PickledModel(cloudpickle.dumps(model)))


@dataclass(frozen=True)
class _PickledModel:
    pickled: bytes

    def __reduce__(self):
        return pickle.loads, (self.pickled,)


@dataclass(frozen=True)
class Sieve:
    """A Bloom filter of 64-bit hashes, capped at `BLOOM_FILTER_BYTES` by default.

    It has no false negatives, and its false positive rate rises as it fills. It only prefilters
    rows for an exact join, so it never affects the result.
    """

    words: Broadcast

    @classmethod
    def of(
        cls, df: DataFrame, key: str, max_bytes: int = BLOOM_FILTER_BYTES
    ) -> "Sieve":
        """Build a Bloom filter from hash column `key`. Stage `df` first, as it is read twice."""
        size = min(
            1 << (df.count() // 4).bit_length(), 1 << (max_bytes // 16).bit_length()
        )
        mask_expr = " | ".join(
            f"shiftleft(1L, int(shiftright({key}, {shift}) & 63))"
            for shift in _BIT_FIELDS
        )
        slot_masks = (
            df.groupBy(F.expr(f"int({key} & {size - 1})").alias("slot"))
            .agg(F.expr(f"bit_or({mask_expr})").alias("bits"))
            .toArrow()
        )
        words = np.zeros(size, np.int64)
        words[slot_masks["slot"].to_numpy()] = slot_masks["bits"].to_numpy()
        return cls(df.sparkSession.sparkContext.broadcast(words))

    def passes(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the signed hashes that the filter might contain."""
        words = self.words.value
        key_words = words[keys & (len(words) - 1)]
        has_bits = 1
        for shift in _BIT_FIELDS:
            has_bits = has_bits & (key_words >> ((keys >> shift) & 63))
        return has_bits.astype(bool)

    def filter(self, df: DataFrame, key: str) -> DataFrame:
        """Keep the rows whose `key` the filter might contain."""

        def filter_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(self.passes(batch[key].to_numpy()))

        return df.mapInArrow(filter_batches, df.schema)


def fetch(source_df: DataFrame, keys_df: DataFrame, join_key: str) -> DataFrame:
    """Join `source_df` to the staged `keys_df`, prefiltering it with a Bloom filter.

    `join_key` must be a hash that determines the other columns of `source_df`, which is
    deduplicated on it.
    """
    return (
        Sieve.of(keys_df, join_key)
        .filter(source_df, join_key)
        .dropDuplicates([join_key])
        .join(keys_df, join_key)
    )
