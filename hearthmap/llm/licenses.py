"""Detect license names and notices using n-gram matching and diagonal voting.

Every word trigram in the corpus is hashed and joined to the template trigrams. A match at document
position p and template position q votes for the diagonal p - q, the word offset at which the
template would start. Insertions and deletions shift the diagonal slightly, so votes are aggregated
over bands of nearby diagonals. Candidates with enough votes are verified against the template by
word-level edit distance.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from hearthmap.errors import SettingsError
from hearthmap.llm.arrays import to_list_array, rebatch_by_bytes, slice_by_bytes
from hearthmap.llm.corpus import fetch, select_keyed_text
from hearthmap.llm.edit_distance import edit_distance
from hearthmap.llm.license_templates import TEMPLATES, LicenseTemplate
from hearthmap.llm.words import CharMap, Words, from_code_points
from hearthmap.sources.scratch import Workspace, stage
from hearthmap.sources.tables import create_local_dataframe

# Words consist of ASCII letters, ASCII digits and any non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_NORMALIZATION_MAP = CharMap(
    lambda char: (
        ord(char.lower() if char.isascii() else char)
        if re.match(_WORD_PATTERN, char)
        else 0
    )
)
_NGRAM_WORDS = 3
_MIN_FUZZY_MATCH_WORDS = 12


class _Span(NamedTuple):
    first_word: int
    end_word: int
    start: int
    end: int
    label: str
    base: bool
    similarity: float


_SPAN_TYPE = pa.struct(
    zip(_Span._fields, [*[pa.int64()] * 4, pa.string(), pa.bool_(), pa.float64()])
)
_VERIFIED_SCHEMA = pa.schema({"row_key": pa.int64(), "spans": pa.list_(_SPAN_TYPE)})


@dataclass(frozen=True)
class LicenseScanner:
    """Finds occurrences of `templates` in text, ignoring ASCII case and ASCII punctuation.

    Templates under twelve words must match exactly, and every match is reported. Longer templates
    need a word-level edit similarity of at least `similarity`; when such matches overlap, the best
    is kept. Templates are broadcast, so their total length is capped at `max_template_words`.
    """

    templates: Sequence[LicenseTemplate] = TEMPLATES
    similarity: float = 0.8
    max_template_words: int = 1_000_000

    def __post_init__(self):
        lengths = self._template_words().counts
        if not lengths.all() or lengths.sum() > self.max_template_words:
            raise SettingsError(
                "templates need a word each, and max_template_words at most"
            )
        if not 0.75 <= self.similarity <= 1:
            raise SettingsError(
                "similarity must be within [0.75, 1], or a match may have no vote"
            )

    def scan(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return `doc_id`, `n_words` and the sorted matching `spans` (empty for null text) per row.

        Each span has zero-based word offsets (`first_word`, `end_word`) and code point offsets
        (`start`, `end`), the template's `label` and `base` flag, and the match `similarity`.
        """
        texts = select_keyed_text(docs, id_column, text_column)
        with Workspace(docs.sparkSession) as workspace:
            candidates = workspace.stage(self._candidates(texts.drop("doc_id")))
            candidate_texts = fetch(texts.drop("doc_id"), candidates, "row_key")
            matches = stage(
                candidate_texts.mapInArrow(
                    self._verify, from_arrow_schema(_VERIFIED_SCHEMA)
                )
            )
        n_words = F.arrow_udf(_count_words, "long")("text").alias("n_words")
        return (
            texts.select("doc_id", "row_key", n_words)
            .join(matches, "row_key", "left")
            .selectExpr("doc_id", "n_words", "coalesce(spans, array()) AS spans")
        )

    def _template_words(self) -> Words:
        return Words.of(
            [template.text for template in self.templates], _NORMALIZATION_MAP
        )

    def _allowed_edits(self, length: int) -> int:
        return (
            int((1 - self.similarity) * length + 1e-9)
            if length >= _MIN_FUZZY_MATCH_WORDS
            else 0
        )

    def _gram_widths(self) -> list[int]:
        """Return the n-gram size for each template, capped at the template's word count."""
        return np.minimum(self._template_words().counts, _NGRAM_WORDS).tolist()

    def _template_grams(self, spark: SparkSession) -> DataFrame:
        words = self._template_words()
        ngrams, offsets = words.shingles(_NGRAM_WORDS)
        rows = []
        for template_index, (start, end) in enumerate(pairwise(offsets.tolist())):
            length = int(words.counts[template_index])
            max_edits = self._allowed_edits(length)
            # Each edit invalidates at most n of the n-grams.
            min_votes = end - start - max_edits * _NGRAM_WORDS
            for position, ngram in enumerate(ngrams[start:end].view(np.int64).tolist()):
                rows.append(
                    (ngram, template_index, position, length, max_edits, min_votes)
                )
        schema = "gram long, template int, place int, length int, slack int, quorum int"
        return create_local_dataframe(spark, rows, schema)

    def _candidates(self, texts: DataFrame) -> DataFrame:
        """Return the `candidates` per `row_key`, each a template index and a band of diagonals."""
        ngram_sizes = sorted(set(self._gram_widths()))

        def hash_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_bytes(batches):
                words = Words.of(batch["text"].to_pylist(), _NORMALIZATION_MAP)
                for ngrams, offsets in map(words.grams, ngram_sizes):
                    ngram_lists = to_list_array(offsets, ngrams.view(np.int64))
                    yield pa.record_batch(
                        {"row_key": batch["row_key"], "grams": ngram_lists}
                    )

        group_keys = ["row_key", "template", "length", "slack", "quorum"]
        diagonal_window = Window.partitionBy(*group_keys).orderBy("diagonal")
        is_new_band = F.col("diagonal") - F.lag("diagonal").over(
            diagonal_window
        ) > F.col("slack")
        return (
            texts.mapInArrow(hash_ngrams, "row_key long, grams array<long>")
            .select("row_key", F.posexplode("grams").alias("word", "gram"))
            .join(F.broadcast(self._template_grams(texts.sparkSession)), "gram")
            .groupBy(*group_keys, F.expr("word - place").alias("diagonal"))
            .agg(F.collect_set("place").alias("places"))
            .withColumn("is_apart", is_new_band)
            .withColumn("band", F.count_if("is_apart").over(diagonal_window))
            .groupBy(*group_keys, "band")
            .agg(
                F.expr("size(array_distinct(flatten(collect_list(places))))").alias(
                    "votes"
                ),
                F.sort_array(F.collect_list("diagonal")).alias("diagonals"),
            )
            .where("votes >= quorum")
            .groupBy("row_key")
            .agg(F.collect_list(F.struct("template", "diagonals")).alias("candidates"))
        )

    def _verify(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenized_templates = [
            text.split(" ") for text in self._template_words().normalized()
        ]
        for batch in rebatch_by_bytes(batches):
            words = Words.of(batch["text"].to_pylist(), _NORMALIZATION_MAP)
            spans = []
            for row, candidates in enumerate(batch["candidates"].to_pylist()):
                exact_matches, fuzzy_matches = [], []
                for candidate in candidates:
                    template_tokens = tokenized_templates[candidate["template"]]
                    if span := self._best_span(
                        words, row, template_tokens, **candidate
                    ):
                        (
                            fuzzy_matches
                            if len(template_tokens) >= _MIN_FUZZY_MATCH_WORDS
                            else exact_matches
                        ).append(span)
                spans.append(
                    sorted(exact_matches + _resolve_overlapping_spans(fuzzy_matches))
                )
            yield pa.record_batch(
                {"row_key": batch["row_key"], "spans": spans}, schema=_VERIFIED_SCHEMA
            )

    def _best_span(
        self,
        words: Words,
        row: int,
        template_tokens: list[str],
        template: int,
        diagonals: list[int],
    ) -> _Span | None:
        """Return the band's span with the lowest edit distance, or None if it exceeds the limit."""
        offset = int(words.offsets[row])
        n_words = int(words.counts[row])

        def compute_distance(start: int, end: int) -> int:
            positions = range(offset + start, offset + end)
            tokens = [
                from_code_points(words.letters[words.starts[i] : words.ends[i]])
                for i in positions
            ]
            return edit_distance(tokens, template_tokens)

        starts = [max(diagonal, 0) for diagonal in diagonals]
        ends = [min(diagonal + len(template_tokens), n_words) for diagonal in diagonals]
        start, end = min(zip(starts, ends), key=lambda span: compute_distance(*span))
        start = min(starts, key=lambda new_start: compute_distance(new_start, end))
        end = min(ends, key=lambda new_end: compute_distance(start, new_end))
        if (distance := compute_distance(start, end)) > self._allowed_edits(
            len(template_tokens)
        ):
            return None
        label, _, base = self.templates[template]
        similarity = 1 - distance / len(template_tokens)
        return _Span(
            start, end, *words.char_span(row, start, end), label, base, similarity
        )


def _count_words(texts: pa.Array) -> pa.Array:
    chunks = (
        Words.of(texts[rows].to_pylist(), _NORMALIZATION_MAP)
        for rows in slice_by_bytes(texts)
    )
    return pa.concat_arrays(pa.array(words.counts) for words in chunks)


def _resolve_overlapping_spans(spans: list[_Span]) -> list[_Span]:
    selected_spans, covered_positions = [], set()
    for span in sorted(spans, key=lambda span: (-span.similarity, span)):
        positions = set(range(span.first_word, span.end_word))
        if 2 * len(positions & covered_positions) < len(positions):
            selected_spans.append(span)
            covered_positions |= positions
    return selected_spans
