"""Test near-duplicate grouping against a brute-force pairwise comparison."""

from collections import Counter

import pytest

from hearthmap import SettingsError
from hearthmap.llm import linking
from hearthmap.llm.near_duplicates import NearDuplicateDetector
from hearthmap.llm.queries import near_duplicate_groups
from tests.llm.support import (
    documents,
    brute_force_connected_components,
    generate_words,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
    with_edits,
)


def shingles(text: str | None) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def expected_groups(texts: list[str | None]) -> list[tuple]:
    shingle_sets = list(map(shingles, texts))
    roots = brute_force_connected_components(
        shingle_sets, lambda a, b: a and 100 * len(a & b) >= 85 * len(a | b)
    )
    return [
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in enumerate(roots)
    ]


def test_stored_document_groups_match_brute_force(spark, small_dir):
    rows = sorted(
        read_table_rows(small_dir, "documents"), key=lambda row: row["doc_id"]
    )
    expected = expected_groups([row["text"] for row in rows])
    assert sorted(near_duplicate_groups(spark, small_dir).collect()) == expected


def test_edge_case_texts_and_pairs_near_threshold(spark):
    words = generate_words(24, 1)
    long_text = generate_text(60_000, 2)
    texts = [
        *(" ".join(words[:count]) for count in (24, 21, 18)),
        *(None, "", " \n", None),
        *(
            "Short TEXT",
            "short\ttext ",
            "short text too",
            "É",
            "é",
            "a\0b",
            "a b",
            "a\xa0b",
        ),
        *("spam " * 9, "SPAM " * 900, "spam spam"),
        *(long_text, with_edits(long_text, 500, 1), with_edits(long_text, 2000, 2)),
    ]
    actual = sorted(
        NearDuplicateDetector(0.85).groups(documents(spark, enumerate(texts))).collect()
    )
    assert actual == expected_groups(texts)
    assert [row.component_id for row in actual[:3]] == [0, 0, 2]


def test_groups_larger_than_a_block_match_brute_force(spark):
    base_text = generate_text(150, 3)
    texts = [with_edits(base_text, 1 + seed % 4, seed) for seed in range(90)]
    texts += [
        with_edits(text, 1, 100 + seed) for seed, text in enumerate(texts[::3])
    ] + [base_text] * 60
    groups_df = NearDuplicateDetector(0.85, block_bytes=60_000).groups(
        documents(spark, enumerate(texts))
    )
    expected = expected_groups(texts)
    assert (
        sorted(groups_df.collect()) == expected
        and len({row[2] for row in expected}) > 20
    )


def test_documents_sharing_only_a_passage_skip_cross_block_comparison(
    spark, monkeypatch
):
    texts = [
        f"{generate_text(200, 0)} {generate_text(60, seed)}" for seed in range(1, 300)
    ]
    texts.append(with_edits(texts[7], 1, 0))
    monkeypatch.delattr(linking, "_remaining_cells")
    groups_df = NearDuplicateDetector(0.85, block_bytes=60_000).groups(
        documents(spark, enumerate(texts))
    )
    assert sorted(groups_df.collect()) == expected_groups(texts)


def test_drop_keeps_one_row_per_group_and_preserves_schema(spark):
    text_a, text_b, text_c = (generate_text(40, seed) for seed in range(3))
    rows = [
        (None, text_a),
        (7, text_a),
        (5, text_b),
        (5, text_b),
        (5, text_c),
        (9, text_c),
        (1, None),
        (2, None),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    deduped_df = NearDuplicateDetector().drop(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert Counter(row[:2] for row in deduped_df.collect()) == Counter(
        [(7, text_a), (5, text_b), (5, text_c), (1, None), (2, None)]
    )


def test_empty_input_returns_no_rows(spark):
    assert NearDuplicateDetector().groups(documents(spark, [])).count() == 0


def test_collection_count_is_about_sqrt_of_hash_table_count():
    assert NearDuplicateDetector(0.85).n_collections == 20
    with pytest.raises(SettingsError):
        NearDuplicateDetector(threshold=0)
