"""Tests for greedy string tiling and benchmark contamination detection on synthetic documents."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hearthmap.llm.decontamination import Decontaminator
from hearthmap.llm.queries import benchmark_leaks
from hearthmap.llm.tiling import greedy_tiles
from tests.llm.support import (
    documents,
    generate_words,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
    with_edits,
)

short_token_lists = st.lists(st.integers(1, 3), max_size=25)


def brute_force_greedy_tiling(pattern: list, text: list, min_match: int) -> list[tuple]:
    pattern = [*pattern, None]
    text = [*text, None]
    tiles = []
    while True:
        longest_match = (0, 0, 0)
        for i in range(len(pattern)):
            for j in range(len(text)):
                length = 0
                while pattern[i + length] and pattern[i + length] == text[j + length]:
                    length += 1
                longest_match = (
                    (i, j, length) if length > longest_match[2] else longest_match
                )
        i, j, length = longest_match
        if length < min_match:
            return tiles
        tiles.append(longest_match)
        pattern[i : i + length] = text[j : j + length] = [None] * length


@settings(deadline=None)
@given(short_token_lists, short_token_lists, st.integers(1, 4))
def test_greedy_tiles_match_brute_force(pattern, text, min_match):
    actual = greedy_tiles(
        np.array(pattern, np.uint64), np.array(text, np.uint64), min_match
    )
    assert actual == brute_force_greedy_tiling(pattern, text, min_match)


def test_detects_verbatim_reordered_and_partial_matches(spark):
    words = generate_words(40, 1)
    item = " ".join(words)
    reordered = ". ".join(" ".join(words[i : i + 5]).upper() for i in range(35, -1, -5))
    expected_coverage = {
        f"{generate_text(80_000, 2)} {item}": 1.0,
        f"é {reordered}": 1.0,
        " ".join(words[:20]): 0.5,
        " ".join(words[:19]): 0.0,
        " ".join(words[:10] * 4): 0.0,
        " ".join(reversed(words)): 0.0,
        "too short": 0.0,
        "": 0.0,
        None: 0.0,
    }
    items = [(9, item), (4, item), (4, item), (5, None), (6, "too short")]
    items = documents(spark, items, "item_id")
    doc_rows = [*enumerate(expected_coverage), (2, " ".join(words[:20]))]
    docs = with_conflicting_columns(documents(spark, doc_rows))
    rows = sorted(Decontaminator().report(docs, items).collect())
    assert rows.pop(2) == rows[2] and [row.coverage for row in rows] == list(
        expected_coverage.values()
    )
    assert {row[1:4] for row in rows} == {(True, 2, 4), (False, 0, None)}
    tile_texts = [
        f"é {reordered}"[tile.start : tile.end].lower() for tile in rows[1].tiles
    ]
    assert " ".join(tile_texts) == item
    clean_df = Decontaminator().drop(docs, items)
    assert clean_df.columns == docs.columns and clean_df.count() == 6


def test_min_words_limits_matches_at_low_threshold(spark):
    words = generate_words(30, 1)
    items = documents(
        spark, [(1, " ".join(words)), (2, generate_text(5, 2))], "item_id"
    )
    docs = documents(
        spark,
        enumerate([" ".join(words[:8]), " ".join(words[:9]), generate_text(5, 2)]),
    )
    clean_df = Decontaminator(threshold=0.2, min_words=9).drop(docs, items)
    assert [row.doc_id for row in clean_df.collect()] == [0]


def test_flags_long_contiguous_match_regardless_of_coverage(spark, tmp_path):
    # The benchmark item and its excerpts are synthetic.
    words = generate_words(59, 1)
    quotes = [words[10:39], words[5:18], words[5:17], words[:10] + words[30:40]]
    texts = [
        f"{generate_text(20, 2)} {' '.join(quote)} {generate_text(20, 3)}"
        for quote in quotes
    ]
    documents(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    items = documents(spark, [(1, " ".join(words))], "item_id")
    items.write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = sorted(benchmark_leaks(spark, str(tmp_path)).collect())
    actual = [(row.contaminated, row.coverage, len(row.tiles)) for row in rows]
    assert actual == [
        (True, 29 / 59, 1),
        (True, 13 / 59, 1),
        (False, 0, 0),
        (False, 0, 0),
    ]


@pytest.mark.parametrize("stock_items", [2, 1000])
def test_common_phrase_threshold_does_not_affect_matches(spark, stock_items):
    items = [
        f"{generate_text(8, 0)} {generate_text(2 + 3 * seed, seed + 1)}"
        for seed in range(8)
    ]
    texts = [with_edits(item, seed % 4, seed) for seed, item in enumerate(items * 3)]
    expected = []
    for doc_id, text in enumerate(texts):
        for item_id, item in enumerate(items):
            tiles = brute_force_greedy_tiling(item.split(), text.split(), 4)
            expected.append(
                (doc_id, item_id, sum(tile[2] for tile in tiles) / len(item.split()))
            )
    matches_df = Decontaminator(stock_items=stock_items).matches(
        documents(spark, enumerate(texts)),
        documents(spark, enumerate(items), "item_id"),
    )
    rows = sorted(matches_df.select("doc_id", "item_id", "coverage").collect())
    assert rows == [match for match in expected if match[2] >= 0.5]


def test_benchmark_leaks_flags_verbatim_matches_in_corpus(spark, medium_dir):
    items = [
        " ".join(row["text"].split())
        for row in read_table_rows(medium_dir, "benchmark")
    ]
    doc_rows = read_table_rows(medium_dir, "documents")
    texts = {row["doc_id"]: " ".join(row["text"].split()) for row in doc_rows}
    verbatim_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    flagged_ids = {
        row.doc_id
        for row in benchmark_leaks(spark, medium_dir).collect()
        if row.contaminated
    }
    assert verbatim_ids and flagged_ids == verbatim_ids


def test_handles_empty_tables(spark):
    empty_items = documents(spark, [], "item_id")
    assert (
        Decontaminator()
        .drop(documents(spark, [(None, generate_text(9, 0))]), empty_items)
        .count()
        == 1
    )
    assert Decontaminator().report(documents(spark, []), empty_items).count() == 0
