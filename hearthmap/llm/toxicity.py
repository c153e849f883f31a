"""Toxicity scoring that is robust to obfuscated spelling.

Each text is deobfuscated by the noisy-channel decoder, then matched against learned cues: whole
words and word prefixes. A match is weighted by how much more often its cue occurs in a toxic text
than in a non-toxic text of the same length. A word that never occurs in non-toxic texts therefore
has the same weight at any text length, while an ambiguous word matters only at high density.
Logistic regression maps the total evidence to a probability, and a single unambiguous insult is
enough to produce a high score.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthmap.errors import require_count
from hearthmap.functions import sql
from hearthmap.functions.hashing import splitmix64
from hearthmap.llm.arrays import (
    to_list_array,
    get_parent_indices,
    rebatch_by_bytes,
    ranges,
    matrix_to_list_array,
    run_bounds,
    slice_by_bytes,
    count_values,
)
from hearthmap.llm.corpus import select_keyed_text, broadcast_model, sanitize_text
from hearthmap.llm.deobfuscation import DECODE_BYTES, CharacterModel
from hearthmap.llm.near_duplicates import minhash_collections
from hearthmap.llm.words import Words
from hearthmap.sources.scratch import Workspace

_PREFIX_LENGTHS = range(3, 9)
_FITTING_STEPS = 200
_CUE_PRIOR_COUNT = 10
_N_SLOTS = 1 << 16


class _CueHits(NamedTuple):
    """Cue matches as parallel `text` and `cue` index arrays, plus every text's word count."""

    text: np.ndarray
    cue: np.ndarray
    n_words: np.ndarray


@dataclass(frozen=True)
class Lexicon:
    """Cue hashes (`cues`), most predictive first, and their expected frequencies.

    A cue's expected count in a non-toxic text is `rates` per word plus the smoothing term `doubt`.
    A toxic text is expected to have `extras` additional occurrences. `floors` is the minimum score
    of a text containing the cue, and is high for frequent cues seen only in toxic texts.
    """

    cues: np.ndarray
    rates: np.ndarray
    extras: np.ndarray
    floors: np.ndarray
    doubt: float

    @classmethod
    def counted(
        cls, cues: np.ndarray, hits: _CueHits, is_toxic: np.ndarray
    ) -> "Lexicon":
        """Estimate the frequencies of `cues` from labelled texts."""
        non_toxic_counts, toxic_counts = (
            np.bincount(hits.cue[is_toxic[hits.text] == label], minlength=len(cues))
            for label in (False, True)
        )
        rates = non_toxic_counts / max(hits.n_words[~is_toxic].sum(), 1)
        excess_counts = np.maximum(
            toxic_counts - rates * hits.n_words[is_toxic].sum(), 0
        )
        floors = (
            (non_toxic_counts == 0) * toxic_counts / (toxic_counts + _CUE_PRIOR_COUNT)
        )
        smoothing = 0.5 / (1 + np.count_nonzero(~is_toxic))
        return cls(
            cues, rates, excess_counts / max(is_toxic.sum(), 1), floors, smoothing
        )

    def evidence(self, hits: _CueHits) -> np.ndarray:
        """Return the sum of word log-likelihood ratios for each text."""
        expected = self.rates[hits.cue] * hits.n_words[hits.text] + self.doubt
        return np.bincount(
            hits.text, np.log1p(self.extras[hits.cue] / expected), len(hits.n_words)
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A deobfuscation model, a lexicon, and a logistic regression on the lexicon's evidence."""

    spelling: CharacterModel
    lexicon: Lexicon
    intercept: float
    slope: float

    def score(
        self, docs: DataFrame, text_column: str = "text", score_column: str = "score"
    ) -> DataFrame:
        """Add the toxicity probability as `score_column`. Null and empty texts match no cues."""
        model_broadcast = broadcast_model(docs.sparkSession, self)

        @F.arrow_udf("double")
        def score_toxicity(texts: pa.Array) -> pa.Array:
            batches = (
                texts[rows].to_pylist() for rows in slice_by_bytes(texts, DECODE_BYTES)
            )
            return pa.concat_arrays(
                pa.array(model_broadcast.value._scores(batch)) for batch in batches
            )

        return docs.withColumn(score_column, score_toxicity(sanitize_text(text_column)))

    def _scores(self, texts: Sequence[str]) -> np.ndarray:
        hits = _find_cue_hits(self.lexicon.cues, self.spelling.decode(texts))
        probs = _logistic(self.intercept + self.slope * self.lexicon.evidence(hits))
        np.maximum.at(probs, hits.text, self.lexicon.floors[hits.cue])
        return probs.round(12)


@dataclass(frozen=True)
class ToxicityTrainer:
    """Trains a `ToxicityModel`.

    The character model is fitted on all documents. Up to `max_cues` cues are fitted on at most
    `max_examples` labelled documents, sampled by id hash.
    """

    max_examples: int = 20_000
    max_cues: int = 2048

    def __post_init__(self):
        require_count("max_examples", self.max_examples, 1)
        require_count("max_cues", self.max_cues, 1)

    def fit(
        self,
        docs: DataFrame,
        labels: DataFrame,
        id_column: str = "doc_id",
        text_column: str = "text",
        label_column: str = "toxic",
    ) -> ToxicityModel:
        """Fit a model using `labels`, which assigns 0 or 1 to a subset of the document ids.

        Null labels and ids are ignored, and an id with conflicting labels counts as toxic. If
        several texts share an id, only one is used. With no examples, every text scores 0.5.
        """
        texts = select_keyed_text(docs, id_column, text_column)
        char_model = CharacterModel.fit(texts)
        sampled_labels = (
            labels.select(
                sql.name(id_column), F.col(sql.name(label_column)).cast("boolean")
            )
            .toDF("doc_id", "toxic")
            .dropna()
            .groupBy("doc_id")
            .agg(F.max("toxic").alias("toxic"))
            .orderBy(F.xxhash64("doc_id"))
            .limit(self.max_examples)
        )
        labelled = texts.join(F.broadcast(sampled_labels), "doc_id").groupBy(
            "doc_id", "toxic"
        )
        with Workspace(docs.sparkSession) as workspace:
            deobfuscated = char_model.restore(
                labelled.agg(F.min("text").alias("text")), "text", "text"
            )
            examples = _drop_near_duplicates(workspace.stage(deobfuscated), workspace)
            cues = self._choose_cues(examples, workspace)
            hits, is_toxic = _collect_labelled_hits(examples, cues)
        lexicon = Lexicon.counted(cues, hits, is_toxic)
        return ToxicityModel(
            char_model, lexicon, *_fit_logistic(lexicon.evidence(hits), is_toxic)
        )

    def _choose_cues(self, examples: DataFrame, workspace: Workspace) -> np.ndarray:
        """Select features significantly associated with toxic texts, most significant first."""
        schema = "feature long, vagueness long, toxic long, texts long"
        counts = workspace.stage(
            examples.mapInArrow(_count_features, schema)
            .groupBy("feature", "vagueness")
            .agg(F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts"))
        )
        toxic_feature_rate, n_tested = counts.selectExpr(
            "sum(toxic) / sum(texts)", "count_if(toxic > 1)"
        ).first()
        (toxic_text_rate,) = examples.selectExpr("avg(int(toxic))").first()
        # Rare words skew to long texts and common words occur in any, so use the higher base rate.
        base_rate = max(toxic_feature_rate or 0, toxic_text_rate or 0)
        if not (n_tested and base_rate < 1):
            return np.zeros(0, np.int64)
        base_rate = sql.double_literal(base_rate)
        evidence_sql = f"toxic * ln(share / {base_rate}) + (texts - toxic) * ln((1 - share) / (1 - {base_rate}))"
        selected = (
            counts.withColumn("share", F.expr(f"(toxic + {base_rate}) / (texts + 1)"))
            .withColumn("evidence", F.expr(evidence_sql))
            .filter(
                f"share > (1 + 3 * {base_rate}) / 4 AND evidence > {math.log(1 + n_tested)}"
            )
            .orderBy(F.desc("evidence"), "vagueness", "feature")
            .limit(self.max_cues)
        )
        return selected.toArrow()["feature"].to_numpy()


def _extract_features(words: Words) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (vagueness, word indices, hashes) for whole words and for each prefix length.

    Vagueness is 0 for whole words and increases as prefixes get shorter.
    """
    word_indices = np.arange(len(words.starts))
    yield 0, word_indices, splitmix64(words.hashes).view(np.int64)
    for length in _PREFIX_LENGTHS:
        word_indices = word_indices[
            words.ends[word_indices] - words.starts[word_indices] >= length
        ]
        hashes = words.hash_letters(
            words.starts[word_indices], words.starts[word_indices] + length
        )
        yield _PREFIX_LENGTHS.stop - length, word_indices, hashes.view(np.int64)


def _find_cue_hits(cues: np.ndarray, texts: Sequence[str]) -> _CueHits:
    """Match each word to its most predictive cue, counting a word at most twice per text."""
    words = Words.of(texts)
    cue_order = np.argsort(cues)
    slot_has_cue = np.bincount(cues & (_N_SLOTS - 1), minlength=_N_SLOTS) > 0
    best_cue = np.full(len(words.starts), len(cues))
    for _, word_indices, hashes in _extract_features(words):
        candidates = np.flatnonzero(slot_has_cue[hashes & (_N_SLOTS - 1)])
        cue_ids = cue_order[
            np.searchsorted(cues, hashes[candidates], "right", cue_order) - 1
        ]
        np.minimum.at(
            best_cue,
            word_indices[candidates],
            np.where(cues[cue_ids] == hashes[candidates], cue_ids, len(cues)),
        )
    word_indices = np.flatnonzero(best_cue < len(cues))
    text_ids = np.searchsorted(words.offsets, word_indices, "right") - 1
    text_word_keys = splitmix64(text_ids) ^ words.hashes[word_indices]
    order = np.argsort(text_word_keys)
    capped_hits = np.sort(
        order[ranges(0, np.diff(run_bounds(text_word_keys[order]))) < 2]
    )
    return _CueHits(
        text_ids[capped_hits], best_cue[word_indices[capped_hits]], words.counts
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, max_bytes=DECODE_BYTES):
        words = Words.of(batch["text"].to_pylist())
        vagueness_levels, word_indices, features = zip(*_extract_features(words))
        unique_features, inverse = np.unique(
            np.concatenate(features), return_inverse=True
        )
        vagueness = np.zeros(len(unique_features), np.int64)
        vagueness[inverse] = np.repeat(vagueness_levels, list(map(len, word_indices)))
        text_ids = get_parent_indices(words.offsets)[np.concatenate(word_indices)]
        feature_ids, text_ids = np.divmod(
            count_values(inverse * len(batch) + text_ids)[0], len(batch)
        )
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[text_ids]
        yield pa.record_batch(
            {
                "feature": unique_features,
                "vagueness": vagueness,
                "toxic": np.bincount(
                    feature_ids[is_toxic], minlength=len(unique_features)
                ),
                "texts": np.bincount(feature_ids, minlength=len(unique_features)),
            }
        )


def _drop_near_duplicates(examples: DataFrame, workspace: Workspace) -> DataFrame:
    """Drop near-duplicates, which would make every word of a repeated toxic text look like a cue."""

    def compute_bands(batch: pa.Array) -> pa.Array:
        return matrix_to_list_array(
            minhash_collections(*Words.of(batch.to_pylist()).shingles(4), 8, 4)
        )

    @F.arrow_udf("array<long>")
    def minhash_bands(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            compute_bands(texts[rows]) for rows in slice_by_bytes(texts)
        )

    row_number = F.row_number().over(
        Window.partitionBy("band", "toxic").orderBy("draw", "doc_id")
    )
    duplicates = workspace.stage(
        examples.withColumn("draw", F.xxhash64("text"))
        .select(
            "doc_id", "toxic", "draw", F.explode(minhash_bands("text")).alias("band")
        )
        .withColumn("turn", row_number)
        .filter("turn > 1")
        .select("doc_id")
    )
    return examples.join(F.broadcast(duplicates), "doc_id", "left_anti").select(
        "toxic", "text"
    )


def _collect_labelled_hits(
    examples: DataFrame, cues: np.ndarray
) -> tuple[_CueHits, np.ndarray]:
    """Collect the examples' cue matches and toxicity labels to the driver."""

    def match_cues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            text_ids, cue_ids, n_words = _find_cue_hits(cues, batch["text"].to_pylist())
            cue_lists = to_list_array(
                np.searchsorted(text_ids, np.arange(len(batch) + 1)), cue_ids
            )
            yield pa.record_batch(
                {"toxic": batch["toxic"], "n_words": n_words, "cues": cue_lists}
            )

    schema = "toxic boolean, n_words long, cues array<long>"
    table = examples.mapInArrow(match_cues, schema).toArrow()
    cue_lists = table["cues"].combine_chunks()
    columns = cue_lists.value_parent_indices(), cue_lists.flatten(), table["n_words"]
    return (
        _CueHits(*(column.to_numpy() for column in columns)),
        table["toxic"].to_numpy(),
    )


def _logistic(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _fit_logistic(evidence: np.ndarray, is_toxic: np.ndarray) -> np.ndarray:
    """Fit the intercept and slope of a ridge logistic regression using clipped Newton steps."""
    inputs = np.column_stack([np.ones(len(evidence)), evidence])
    ridge = np.diag([1e-3, 1])
    weights = np.zeros(2)
    for _ in range(_FITTING_STEPS):
        probs = _logistic(inputs @ weights)
        hessian = inputs.T * (probs * (1 - probs)) @ inputs + ridge
        step = np.linalg.solve(hessian, inputs.T @ (is_toxic - probs) - ridge @ weights)
        weights += step / max(1, 4 * abs(step).max())
    return weights
