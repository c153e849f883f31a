"""Test line deduplication against handwritten cases and a brute-force pairwise comparison."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hearthmap.llm import line_buckets
from hearthmap.llm.anchors import AnchorGenerator
from hearthmap.llm.edit_distance import (
    bag_distances,
    edit_distance_upper_bound,
    edit_distance,
    ngram_candidate_mask,
    are_pairs_within_distance,
)
from hearthmap.llm.line_groups import find_line_components
from hearthmap.llm.lines import LineDeduplicator, simhash
from hearthmap.llm.normalized_lines import NormalizedLines, split_lines
from hearthmap.llm.words import Words, to_code_points
from tests.llm.support import (
    documents,
    brute_force_connected_components,
    generate_text,
    with_conflicting_columns,
    with_edits,
)


def compute_fingerprints(lines: list[str]) -> np.ndarray:
    return simhash(Words.of(lines), LineDeduplicator.blocks)


def are_similar(left: str, right: str) -> bool:
    return edit_distance(left, right) <= 0.15 * max(len(left), len(right))


def with_typos(line: str, count: int, seed: int) -> str:
    """The line with `count` characters corrupted; the damage is made up for the test."""
    positions = random.Random(seed).sample(range(len(line)), count)
    return "".join("x" if i in positions else char for i, char in enumerate(line))


def test_short_line_fingerprint_is_bitwise_majority_of_distinct_words():
    line = "to be or not to be, that is it"
    word_bits = np.unpackbits(
        compute_fingerprints("to be or not that is it".split()).view(np.uint8), axis=1
    )
    assert (
        np.unpackbits(compute_fingerprints([line]).view(np.uint8))
        == (word_bits.sum(axis=0) > 3)
    ).all()


@pytest.mark.parametrize("n_words", [100, 1500])
def test_hamming_distance_tracks_angle_between_word_sets(n_words):
    words = [
        [f"w{line}x{word}" for word in range(n_words * 3 // 2)] for line in range(40)
    ]
    left = compute_fingerprints(
        [" ".join(line_words[:n_words]) for line_words in words]
    )
    right = compute_fingerprints(
        [" ".join(line_words[-n_words:]) for line_words in words]
    )
    normalized_hamming = np.unpackbits((left ^ right).view(np.uint8)).mean()
    assert normalized_hamming == pytest.approx(np.arccos(0.5) / np.pi, abs=0.02)


@pytest.mark.parametrize("n_words", [12, 80])
def test_one_word_edits_usually_share_a_block_and_unrelated_lines_do_not(n_words):
    lines = [generate_text(n_words, seed) for seed in range(300)]
    edited = compute_fingerprints(
        [with_edits(line, 1, seed) for seed, line in enumerate(lines)]
    )
    assert (compute_fingerprints(lines) == edited).any(axis=1).mean() > 0.9
    assert not (compute_fingerprints(lines)[1:] == edited[:-1]).any()


def test_long_lines_with_same_vocabulary_rarely_share_a_block():
    fingerprints = compute_fingerprints(
        [generate_text(5000, seed, ["la", "lo"]) for seed in range(30)]
    )
    assert not (fingerprints[1:] == fingerprints[:-1]).any()


def test_lines_differing_by_long_id_usually_share_a_block():
    # The notices and their ids are synthetic.
    left, right = (
        [f"{generate_text(12, seed)} {seed + offset:032}" for seed in range(300)]
        for offset in (0, 1)
    )
    assert (compute_fingerprints(left) == compute_fingerprints(right)).any(
        axis=1
    ).mean() > 0.9


def test_deduplicates_lines_differing_by_long_id(spark):
    # The notices and their ids are synthetic.
    notices = [f"{generate_text(12, 0)} {notice_id:032}" for notice_id in range(60)]
    deduped_df = LineDeduplicator(block_bytes=40_000).drop(
        documents(spark, enumerate(notices))
    )
    assert deduped_df.collect() == [(0, notices[0])]


def test_keeps_first_occurrence_and_preserves_other_content(spark):
    long_line = generate_text(20_000, 1)
    reordered = " ".join(reversed(generate_text(30, 2).split()))
    cases = [
        (None, "Accept cookies\nonly here", "only here", [0]),
        (3, "ACCEPT  cookies!\r\n\n---\nmine\nMine.\n", "\n---\nmine\n", [0, 4]),
        (2, "first\nAccept cookies\n---", "first\nAccept cookies\n---", []),
        (2, "first\nAccept cookies\n---", "first\nAccept cookies\n---", []),
        (2, "other text\nfirst", "other text", [1]),
        (4, None, None, []),
        (5, "", "", []),
        (6, long_line, long_line, []),
        (7, with_edits(long_line, 9, 0), "", [0]),
        (
            8,
            f"{generate_text(30, 2)}\n{reordered}",
            f"{generate_text(30, 2)}\n{reordered}",
            [],
        ),
    ]
    docs = with_conflicting_columns(documents(spark, cases))
    result = LineDeduplicator().apply(docs)
    assert result.columns == [*docs.columns, "removed_lines"]
    actual = Counter(
        (row.doc_id, row.text, *row.removed_lines) for row in result.collect()
    )
    assert actual == Counter(
        (doc_id, text, *removed) for doc_id, _, text, removed in cases
    )


def test_groups_larger_than_a_block_match_brute_force(spark):
    base_lines = [generate_text(90, seed) for seed in range(3)]
    lines = [with_edits(base_lines[seed % 3], seed % 5, seed) for seed in range(150)]
    lines += [" ".join(sorted(line.split())) for line in lines[:30]]
    roots = set(brute_force_connected_components(lines, are_similar))
    deduped_df = LineDeduplicator(block_bytes=40_000).drop(
        documents(spark, enumerate(lines))
    )
    assert sorted(deduped_df.collect()) == [
        (root, lines[root]) for root in sorted(roots)
    ]
    assert 6 <= len(roots) < 100


def test_duplicate_detection_depends_only_on_edit_similarity(spark):
    cases = [
        (2, with_typos, 1),
        (5, with_typos, 1),
        (30, with_typos, 10),
        (12, with_edits, 1),
    ]
    cases += [
        (20, with_edits, 2),
        (30, with_edits, 3),
        (80, with_edits, 4),
        (80, with_edits, 15),
    ]
    pairs = [
        (line := generate_text(n_words, seed), edit_fn(line, count, seed))
        for seed, (n_words, edit_fn, count) in enumerate(cases * 50)
    ]
    docs = documents(spark, enumerate(map("\n".join, pairs)))
    actual = [
        row.removed_lines for row in sorted(LineDeduplicator().apply(docs).collect())
    ]
    assert actual == [[1] if are_similar(*pair) else [] for pair in pairs]


@settings(deadline=None)
@given(
    st.lists(st.text("ab é", max_size=30), min_size=1, max_size=5),
    st.sampled_from([1, 9, 70]),
)
def test_ngram_filter_keeps_all_pairs_within_distance_limit(parts, repeats):
    lines = [
        f"{part}{generate_text(2 * repeats - 2, 0)}{part * repeats}" for part in parts
    ]
    distances = np.array(
        [[edit_distance(left, right) for right in lines] for left in lines]
    )
    assert (ngram_candidate_mask(lines, distances) == np.tri(len(lines), k=-1)).all()


def test_empty_input_returns_no_rows(spark):
    assert LineDeduplicator().apply(documents(spark, [])).count() == 0


def compute_anchor_sets(lines: list[str], similarity: float = 0.85) -> list[set[int]]:
    line_indices, keys = AnchorGenerator(similarity)(*to_code_points(lines))
    return [set(keys[line_indices == line].tolist()) for line in range(len(lines))]


def apply_random_edits(line: str, count: int, rng: random.Random) -> str:
    """The line after `count` random edits; the damage is made up for the test."""
    for _ in range(count):
        pos = rng.randrange(len(line) + 1)
        line = (
            line[:pos] + rng.choice(["", "x", "é"]) + line[pos + rng.randrange(2) :]
            or line
        )
    return line


@pytest.mark.parametrize("similarity, longest", [(0.85, 26), (0.6, 9)])
def test_all_similar_short_lines_share_an_anchor(similarity, longest):
    rng = random.Random(0)
    left_lines = [
        "".join(rng.choices("abcdefgh ", k=rng.randint(1, longest)))
        for _ in range(3000)
    ]
    right_lines = [
        apply_random_edits(line, rng.randint(1, 4), rng)[:longest]
        for line in left_lines
    ]
    anchor_set_pairs = zip(
        compute_anchor_sets(left_lines, similarity),
        compute_anchor_sets(right_lines, similarity),
    )
    for left, right, (left_anchors, right_anchors) in zip(
        left_lines, right_lines, anchor_set_pairs
    ):
        if (
            0
            < edit_distance(left, right)
            <= (1 - similarity) * max(len(left), len(right))
        ):
            assert left_anchors & right_anchors, (left, right)


def test_common_word_at_different_offsets_in_short_lines_creates_no_hot_key():
    rng = random.Random(0)
    token_lists = (["the ", *rng.choices("abcdefghijklmnop", k=8)] for _ in range(2000))
    lines = ["".join(rng.sample(tokens, len(tokens))) for tokens in token_lists]
    assert (
        max(
            Counter(
                key for anchors in compute_anchor_sets(lines) for key in anchors
            ).values()
        )
        < 300
    )


@pytest.mark.parametrize("similarity", [0.85, 0.5])
def test_components_within_cells_match_brute_force(similarity):
    rng, lines, cells, expected = random.Random(1), [], [], []

    def meets_threshold(left: str, right: str) -> bool:
        return (
            edit_distance(left, right)
            <= (1 - similarity) * max(len(left), len(right)) + 1e-9
        )

    shapes = [
        (1, 3),
        (8, 150),
        (21, 70),
        (40, 90),
        (118, 70),
        (300, 1),
        (300, 9),
        (1400, 5),
    ]
    for cell, (length, n_lines) in enumerate(
        shapes + [(n, 3) for n in range(5, 200, 3)]
    ):
        base_lines = [
            generate_text(length, seed)[:length] for seed in range(1 + n_lines // 4)
        ]
        cell_lines = [
            apply_random_edits(rng.choice(base_lines), rng.randint(0, length // 5), rng)
            for _ in range(n_lines)
        ]
        expected += [
            len(lines) + root
            for root in brute_force_connected_components(cell_lines, meets_threshold)
        ]
        lines, cells = lines + cell_lines, cells + [cell] * n_lines
    assert find_line_components(lines, np.array(cells), similarity).tolist() == expected


def test_upper_bound_falls_back_to_line_length_only_above_limit():
    line = f"one two {generate_text(50, 0)}"
    other = f"six ten {generate_text(50, 0)}"
    bound = edit_distance_upper_bound(line, other)
    assert (
        edit_distance_upper_bound(line, other, bound)
        == bound
        < edit_distance_upper_bound(line, other, bound - 1)
        == len(line)
    )


def test_skips_text_fetch_when_phrase_shift_exceeds_edit_budget(spark):
    n_fetched = spark.sparkContext.accumulator(0)
    lines = []

    class CountingDeduplicator(LineDeduplicator):
        def _verify(self, rows):
            n_fetched.add(len(rows))
            return LineDeduplicator._verify(self, rows)

    for seed in range(0, 80, 4):
        phrase = generate_text(20, seed)
        lines += [
            f"{phrase} {generate_text(25, seed + 1)}",
            f"{generate_text(25, seed + 2)} {phrase}",
        ]
        lines += [f"{phrase} {generate_text(50, seed + 3)}"]
    lines += [generate_text(40, 99), with_edits(generate_text(40, 99), 1, 0)]
    deduped_df = CountingDeduplicator().drop(documents(spark, enumerate(lines)))
    assert sorted(deduped_df.collect()) == list(enumerate(lines[:-1]))
    assert n_fetched.value == 2


def test_lines_match_when_common_substrings_shift_by_full_edit_budget(spark):
    rng, pairs = random.Random(2), []
    for length in (27, 40, 60, 100, 333, 1000, 4093, 4094, 4500, 6000):
        max_edits = int(0.15 * length + 1e-9)
        for n_deleted, n_inserted in (
            (max_edits, 0),
            (max_edits // 2, max_edits // 2),
            (max_edits + 1, 0),
        ):
            for step in (1, -1):
                line = "".join(rng.choices("abcdefghijklmnop", k=length))
                pairs.append(
                    (
                        line[::step],
                        (line[n_deleted:] + "x" * n_inserted)[::step],
                        n_deleted <= max_edits,
                    )
                )
    docs = documents(
        spark, enumerate(f"{line}\n{shifted}" for line, shifted, _ in pairs)
    )
    actual = [
        row.removed_lines for row in sorted(LineDeduplicator().apply(docs).collect())
    ]
    assert actual == [[1] if is_similar else [] for *_, is_similar in pairs]


def test_large_group_in_one_task_merges_with_lines_from_other_tasks_over_multiple_rounds(
    spark,
):
    # The notices and their ids are synthetic.
    notices = [f"{generate_text(12, 0)} {notice_id:05}" for notice_id in range(12_000)]
    docs = documents(
        spark, enumerate([*notices[:20], "\n".join(notices[20:]), generate_text(12, 1)])
    )
    deduped_df = LineDeduplicator(block_bytes=150_000).drop(
        docs.repartition(4, "doc_id")
    )
    assert sorted(deduped_df.collect()) == [(0, notices[0]), (21, generate_text(12, 1))]


def test_hot_key_does_not_skew_its_partition():
    keys = np.full(1000, 12345)
    partition_sizes = Counter()
    for task in range(5):
        postings = np.arange(1000 * task, 1000 * (task + 1)) << 24
        for batch in line_buckets.pack_postings_by_partition([(keys, postings)], 4):
            for row in batch.to_pylist():
                partition_sizes[row["part"]] += len(row["seats"]) // 8
    assert sorted(partition_sizes.values()) == [5, *[999] * 5]


@settings(deadline=None)
@given(st.lists(st.text() | st.text("aZ9 ,\n\0éİ\u212a—語😀"), min_size=1, max_size=5))
def test_line_normalization_matches_word_normalization(texts):
    expected = Words.of(
        [line for text in texts for line in text.split("\n")]
    ).normalized()
    raw_lines, offsets = split_lines(
        pa.array([b"skipped", *map(str.encode, texts)])[1:]
    )
    lines = NormalizedLines.of(raw_lines)
    assert np.diff(offsets).tolist() == [text.count("\n") + 1 for text in texts]
    assert list(zip(lines.worded, lines.texts())) == [
        entry for entry in enumerate(expected) if entry[1]
    ]
    assert (
        simhash(lines.words(), LineDeduplicator.blocks)
        == compute_fingerprints(expected)
    ).all()
    assert set(AnchorGenerator(0.85)(lines.points, lines.offsets)[1]) == set().union(
        *(compute_anchor_sets([line])[0] for line in lines.texts())
    )


def test_invalid_utf8_bytes_act_as_word_separators():
    # The corrupted text is synthetic.
    raw_lines, _ = split_lines(
        pa.array([b"Caf\xc3x\xa9 au\xfflait\n\xe2\x82", "Café".encode()])
    )
    assert NormalizedLines.of(raw_lines).texts() == ["caf x au lait", "café"]


@pytest.mark.parametrize("n_letters", [5, 9000])
def test_batched_pair_checks_agree_with_exact_edit_distance(n_letters):
    rng = random.Random(3)
    letters = [chr(0x4E00 + i) for i in range(n_letters)]

    def apply_random_splices(line: str) -> str:
        for _ in range(rng.randrange(5)):
            pos = rng.choice([0, len(line), rng.randint(0, len(line))])
            n_inserted, n_deleted = rng.choices([0, 0, 1, 40, 90], k=2)
            line = (
                line[:pos]
                + "".join(rng.choices(letters, k=n_inserted))
                + line[pos + n_deleted :]
            )
        return line

    left_lines = [
        "".join(rng.choices(letters, k=n)) for n in [0, 1, 63, 64, 65, 128, 500] * 40
    ]
    right_lines = list(map(apply_random_splices, left_lines))
    distances = np.array(list(map(edit_distance, left_lines, right_lines)))
    for limits in distances, np.maximum(distances - 1, 0), distances // 3:
        assert (
            are_pairs_within_distance(left_lines, right_lines, limits)
            == (distances <= limits)
        ).all()
    pairs = np.arange(2 * len(left_lines)).reshape(2, -1).T
    assert (bag_distances(left_lines + right_lines, pairs) <= distances).all()
