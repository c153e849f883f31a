"""Nearest-centroid language identification with multiple centroids per language.

Each text is an L2-normalized TF-IDF vector of hashed character n-grams. Spherical k-means fits
several centroids per language, so different registers and spellings are not averaged together.
A text is assigned the language of the centroid with the highest cosine similarity, and is rejected
if that similarity is far below that of the language's training texts of similar length.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from hearthmap.errors import InputError, require_count
from hearthmap.functions import sql
from hearthmap.llm.arrays import (
    lengths_to_offsets,
    get_parent_indices,
    rebatch_by_bytes,
    matrix_to_list_array,
    slice_by_bytes,
    count_values,
)
from hearthmap.llm.corpus import broadcast_model, sanitize_text
from hearthmap.llm.words import CharMap, to_code_points, is_mark, lower_case
from hearthmap.sources.scratch import stage
from hearthmap.sources.tables import create_local_dataframe

UNDETERMINED = "und"

_FEATURE_BITS = 16
_N_FEATURES = 1 << _FEATURE_BITS
_MAX_NGRAM_LENGTH = 4
_N_LENGTH_BANDS = 32
_LEVELS_PER_DOUBLING = 4
_SPACE = ord(" ")
_NORMALIZATION_MAP = CharMap(
    lambda char: lower_case(char) if char.isalpha() or is_mark(char) else _SPACE
)
_IS_LETTER = CharMap(str.isalpha)
_LANGUAGE_STATS_SCHEMA = "language string, n_texts long, last_level int"
_THRESHOLD_SCHEMA = "lang_pred string, length_band int, least_cosine double"
_PREDICTION_TYPE = (
    "struct<lang_pred: string, score: double, rejected: boolean, length_band: int>"
)


@dataclass(frozen=True)
class _Vectors:
    """Sparse vectors in CSR format: `offsets` delimit each row's `features` and `weights`."""

    offsets: np.ndarray
    features: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, code_points: np.ndarray, offsets: np.ndarray) -> "_Vectors":
        """Compute sublinear TF of character 2- to 4-grams over normalized, space-padded words."""
        chars = _NORMALIZATION_MAP(code_points)
        keep_mask = chars != _SPACE
        keep_mask[1:] |= chars[:-1] != _SPACE
        lengths = np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int64)
        chars = np.append(np.int32(_SPACE), chars[keep_mask]).view(np.uint32)
        row_prefixes = np.arange(len(offsets), dtype=np.uint32) << np.uint32(
            _FEATURE_BITS
        )
        char_rows = np.repeat(row_prefixes[:-1], lengths)
        keys, hashes = [], chars * np.uint32(0x85EBCA6B)
        for shift in range(1, _MAX_NGRAM_LENGTH):
            hashes = (hashes[:-1] ^ hashes[:-1] >> np.uint32(15)) + chars[shift:]
            hashes *= np.uint32(0x9E3779B1)
            # An n-gram may start at the previous text's trailing space, but no earlier.
            end_rows = char_rows[shift - 1 :]
            keys.append(
                (end_rows | hashes >> np.uint32(32 - _FEATURE_BITS))[
                    end_rows == char_rows[: len(end_rows)]
                ]
            )
        keys, counts = count_values(np.concatenate(keys))
        weights = 1 + np.log(counts, dtype=np.float32)
        return cls(np.searchsorted(keys, row_prefixes), keys.astype(np.uint16), weights)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` by row, given one value per stored entry."""
        is_nonempty = np.diff(self.offsets) > 0
        sums = np.zeros(len(is_nonempty))
        sums[is_nonempty] = np.add.reduceat(values, self.offsets[:-1][is_nonempty])
        return sums

    def weighted(self, idf: np.ndarray) -> "_Vectors":
        """Apply the `idf` weights and L2-normalize each vector."""
        weights = self.weights * idf[self.features]
        weights /= np.repeat(np.sqrt(self.sums(weights**2)), np.diff(self.offsets))
        return replace(self, weights=weights)

    def cosines(self, centroids: np.ndarray) -> np.ndarray:
        """Return the cosine similarity matrix, of shape (n_centroids, n_vectors)."""
        features = self.features.astype(np.intp)
        return np.array(
            [
                self.sums(centroid.take(features) * self.weights)
                for centroid in centroids
            ]
        )


@dataclass(frozen=True)
class LanguageModel:
    """Unit-norm `centroids`, each with a language and a rejection threshold per length band."""

    idf: np.ndarray
    languages: Sequence[str]
    centroids: np.ndarray
    least_cosines: np.ndarray

    def predict(
        self, docs: DataFrame, text_column: str = "text", with_band: bool = False
    ) -> DataFrame:
        """Add or replace the `lang_pred`, `score` (cosine similarity) and `rejected` columns.

        Rejected texts still get their nearest language. Texts that are null or have no letters are
        labelled `und`, score 0 and are rejected. If the model has no centroids, all other texts are
        also `und` but are not rejected. Set `with_band` to also add `length_band`.
        """
        output_columns = [
            "lang_pred",
            "score",
            "rejected",
            *(["length_band"] if with_band else []),
        ]
        prediction = self.prediction(docs.sparkSession, sanitize_text(text_column))
        return docs.withColumns({name: prediction[name] for name in output_columns})

    def accepted(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Filter out the rows of `docs` that the model rejects."""
        return docs.filter(
            ~self.prediction(docs.sparkSession, sanitize_text(text_column))["rejected"]
        )

    def prediction(self, spark: SparkSession, text: Column) -> Column:
        """Return a struct column with the prediction for `text`, which must be non-null."""
        model_broadcast = broadcast_model(spark, self)

        @F.arrow_udf(_PREDICTION_TYPE)
        def predict_language(texts: pa.Array) -> pa.Array:
            chunks = (
                model_broadcast.value._classify(texts[rows].to_pylist())
                for rows in slice_by_bytes(texts)
            )
            return pa.concat_arrays(chunks)

        return predict_language(text)

    def _classify(self, texts: list[str]) -> pa.StructArray:
        code_points, offsets = to_code_points(texts)
        letter_counts = np.add.reduceat(_IS_LETTER(code_points), offsets[:-1])
        bands = np.log2(np.maximum(letter_counts, 1)).astype(np.int32)
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        rejected = letter_counts == 0
        if self.languages:
            has_letters = letter_counts > 0
            similarities = (
                _Vectors.of(code_points, offsets)
                .weighted(self.idf)
                .cosines(self.centroids)
            )
            nearest = similarities.argmax(axis=0)[has_letters]
            labels[has_letters] = np.array(self.languages, object)[nearest]
            scores[has_letters] = np.minimum(similarities.max(axis=0), 1)[
                has_letters
            ].round(6)
            rejected[has_letters] = (
                scores[has_letters] <= self.least_cosines[nearest, bands[has_letters]]
            )
        columns = {
            "lang_pred": labels,
            "score": scores,
            "rejected": rejected,
            "length_band": bands,
        }
        return pa.record_batch(columns).to_struct_array()


@dataclass(frozen=True)
class LanguageIdentifier:
    """Trains a `LanguageModel` on texts labelled with their language.

    Document frequencies and rejection thresholds use all labelled texts. Centroids are fitted on a
    hash-based sample of at most `examples_per_language` distinct texts per language. Each centroid
    takes 256 KB. Fitting raises `InputError` if there are more than `max_languages` languages.
    """

    centroids_per_language: int = 4
    examples_per_language: int = 1000
    iterations: int = 8
    max_languages: int = 256

    def __post_init__(self):
        for name in ("centroids_per_language", "examples_per_language", "iterations"):
            require_count(name, getattr(self, name), 1)

    def fit(
        self,
        docs: DataFrame,
        language_column: str = "lang",
        text_column: str = "text",
        with_limits: bool = True,
    ) -> LanguageModel:
        """Fit a model on the rows that have a language label and at least one letter of text.

        Rejection thresholds need an extra scoring pass. With `with_limits=False` they are all 0.
        """
        labelled = docs.select(*_language_and_text(language_column, text_column))
        labelled = labelled.filter(_is_labelled())
        level_sql = (
            f"int({_LEVELS_PER_DOUBLING} * log2(shiftrightunsigned(draw, 1) + 1D))"
        )
        hashed = labelled.withColumn("draw", F.xxhash64("text")).withColumn(
            "level", F.expr(level_sql)
        )
        language_stats = self._census(hashed)
        hashed = hashed.join(
            F.broadcast(
                create_local_dataframe(
                    docs.sparkSession, language_stats, _LANGUAGE_STATS_SCHEMA
                )
            ),
            "language",
        )
        idf = _inverse_document_frequencies(
            hashed, sum(row.n_texts for row in language_stats)
        )
        examples = hashed.filter("level <= last_level").dropDuplicates(
            ["language", "draw"]
        )

        def fit_centroids(table: pa.Table) -> pa.Table:
            sorted_table = table.sort_by(
                [("level", "ascending"), ("draw", "ascending")]
            )
            centroids = self._cluster(
                sorted_table[: self.examples_per_language].to_batches(), idf
            )
            language = table["language"].take([0] * len(centroids))
            return pa.table(
                {"language": language, "centroid": matrix_to_list_array(centroids)}
            )

        centroid_table = (
            examples.groupBy("language")
            .applyInArrow(fit_centroids, "language string, centroid array<float>")
            .toArrow()
            .sort_by("language")
        )
        centroids = (
            centroid_table["centroid"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, _N_FEATURES)
        )
        zero_thresholds = np.zeros((len(centroids), _N_LENGTH_BANDS))
        model = LanguageModel(
            idf, centroid_table["language"].to_pylist(), centroids, zero_thresholds
        )
        if not with_limits:
            return model
        prediction = model.prediction(docs.sparkSession, F.col("text")).alias(
            "prediction"
        )
        scored = labelled.select("language", prediction).select(
            "language", "prediction.*"
        )
        return replace(
            model, least_cosines=_compute_rejection_thresholds(scored, model)
        )

    def fit_predict(
        self,
        docs: DataFrame,
        is_training: Column,
        id_column: str = "doc_id",
        language_column: str = "lang",
        text_column: str = "text",
    ) -> DataFrame:
        """Fit on the rows where `is_training` is true, then predict for all rows.

        Returns `doc_id`, `lang_pred`, `score` and `rejected`. The results match `fit` followed by
        `predict`, but each text is scored only once: the scores are staged without the text column
        and used both to compute the rejection thresholds and to apply them.
        """
        spark = docs.sparkSession
        model = self.fit(
            docs.filter(is_training), language_column, text_column, with_limits=False
        )
        inputs = docs.select(
            F.col(sql.name(id_column)).alias("doc_id"),
            *_language_and_text(language_column, text_column),
            is_training.alias("is_training"),
        ).withColumn("is_training", F.col("is_training") & _is_labelled())
        scored = stage(model.predict(inputs, with_band=True).drop("text"))
        thresholds_by_language = dict(
            zip(
                model.languages,
                _compute_rejection_thresholds(scored.filter("is_training"), model),
            )
        )
        threshold_rows = [
            (language, band, threshold)
            for language, band_thresholds in thresholds_by_language.items()
            for band, threshold in enumerate(band_thresholds.tolist())
        ]
        return scored.join(
            F.broadcast(
                create_local_dataframe(spark, threshold_rows, _THRESHOLD_SCHEMA)
            ),
            ["lang_pred", "length_band"],
            "left",
        ).selectExpr(
            "doc_id",
            "lang_pred",
            "score",
            "rejected OR coalesce(score <= least_cosine, false) AS rejected",
        )

    def _census(self, hashed: DataFrame) -> list[Row]:
        """Collect each language's text count and the hash level cutoff that gives enough examples.

        Levels are log-scale buckets of the text hashes, which avoids sorting a language's texts.
        """
        running_total = F.sum("n_distinct").over(
            Window.partitionBy("language").orderBy("level")
        )
        language_stats = (
            hashed.groupBy("language", "level")
            .agg(
                F.count("*").alias("n_texts"),
                F.count_distinct("draw").alias("n_distinct"),
            )
            .withColumn(
                "is_needed",
                running_total - F.col("n_distinct") < self.examples_per_language,
            )
            .groupBy("language")
            .agg(
                F.sum("n_texts").alias("n_texts"),
                F.expr("max(if(is_needed, level, NULL))"),
            )
            .head(self.max_languages + 1)
        )
        if len(language_stats) > self.max_languages:
            raise InputError(
                f"there are more than max_languages={self.max_languages} languages"
            )
        return language_stats

    def _cluster(self, batches: list[pa.RecordBatch], idf: np.ndarray) -> np.ndarray:
        """Run spherical k-means on one language's examples, seeding clusters by feature count."""
        chunks = [
            _vectorize_batch(batch).weighted(idf) for batch in rebatch_by_bytes(batches)
        ]
        feature_counts = [np.diff(chunk.offsets) for chunk in chunks]
        ranks = np.argsort(np.argsort(np.concatenate(feature_counts), kind="stable"))
        split_indices = lengths_to_offsets([len(counts) for counts in feature_counts])[
            1:-1
        ]
        assignments = np.split(
            ranks * self.centroids_per_language // len(ranks), split_indices
        )
        for _ in range(self.iterations):
            sums = np.zeros(self.centroids_per_language * _N_FEATURES, np.float32)
            for chunk, cluster_ids in zip(chunks, assignments):
                flat_indices = (
                    cluster_ids[get_parent_indices(chunk.offsets)] * _N_FEATURES
                    + chunk.features
                )
                np.add.at(sums, flat_indices, chunk.weights)
            sums = sums.reshape(-1, _N_FEATURES)
            norms = np.linalg.norm(sums, axis=1)
            centroids = sums[norms > 0] / norms[norms > 0, None]
            assignments = [chunk.cosines(centroids).argmax(axis=0) for chunk in chunks]
        return centroids


def _language_and_text(language_column: str, text_column: str) -> list[Column]:
    language = F.col(sql.name(language_column)).cast("string")
    return [language.alias("language"), sanitize_text(text_column).alias("text")]


def _is_labelled() -> Column:
    """Return a filter for usable training rows: `language` is non-null and `text` has a letter."""
    return F.col("language").isNotNull() & F.col("text").rlike(r"\p{L}")


def _vectorize_batch(batch: pa.RecordBatch) -> _Vectors:
    return _Vectors.of(*to_code_points(batch["text"].to_pylist()))


def _inverse_document_frequencies(labelled: DataFrame, n_texts: int) -> np.ndarray:
    """Compute IDF with all languages weighted equally.

    Otherwise the n-grams of the most common language would get the lowest weights.
    """

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last element holds the total weighted document count.
        doc_counts = np.zeros(_N_FEATURES + 1, np.int64)
        for batch in rebatch_by_bytes(batches):
            vectors = _vectorize_batch(batch)
            weights = batch["weight"].to_numpy()
            np.add.at(
                doc_counts,
                vectors.features.astype(np.intp),
                weights[get_parent_indices(vectors.offsets)],
            )
            doc_counts[-1] += weights.sum()
        yield pa.record_batch(
            {"feature": np.flatnonzero(doc_counts), "texts": doc_counts[doc_counts > 0]}
        )

    # Use integer weights so the sums do not depend on aggregation order.
    weighted = labelled.selectExpr("text", f"{1 << 48} DIV n_texts AS weight")
    partial_counts = weighted.mapInArrow(count_documents, "feature long, texts long")
    totals = (
        partial_counts.groupBy("feature").agg(F.sum("texts").alias("texts")).toArrow()
    )
    doc_counts = np.zeros(_N_FEATURES + 1)
    doc_counts[totals["feature"].to_numpy()] = totals["texts"].to_numpy()
    frequencies = n_texts * doc_counts[:-1] / max(doc_counts[-1], 1)
    return (1 + np.log((1 + n_texts) / (1 + frequencies))).astype(np.float32)


def _compute_rejection_thresholds(
    scored: DataFrame, model: LanguageModel
) -> np.ndarray:
    """Compute the score at or below which a text is rejected, per centroid and length band.

    Short texts are noisy and far from every centroid, so each power-of-two length band has its own
    threshold. An empty band inherits the threshold of the band below. `scored` must contain the
    true `language` and the prediction for each labelled text.
    """
    histogram = (
        scored.groupBy("language", "length_band", F.round("score", 2))
        .agg(F.expr("count_if(language = lang_pred)").alias("recognised"))
        .filter("recognised > 0")
        .collect()
    )
    bins_by_group = defaultdict(list)
    for language, band, score, count in histogram:
        bins_by_group[language, band].append((score, count))
    thresholds = np.zeros_like(model.least_cosines)
    for (language, band), bins in sorted(bins_by_group.items()):
        thresholds[np.array(model.languages) == language, band:] = _lower_tukey_fence(
            *np.transpose(bins)
        )
    return thresholds


def _lower_tukey_fence(scores: np.ndarray, counts: np.ndarray) -> float:
    """Return Tukey's lower outer fence (Q1 - 3 * IQR), clipped to [median / 5, median / 2]."""
    q1, median, q3 = np.percentile(
        scores, [25, 50, 75], weights=counts, method="inverted_cdf"
    )
    return float(np.clip(q1 - 3 * (q3 - q1), median / 5, median / 2))
