"""Tests for the utilities shared by the corpus operators."""

import random

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from hearthmap.llm.arrays import get_parent_indices, rebatch_by_group
from hearthmap.llm.components import connected_components
from hearthmap.llm.corpus import Sieve, select_keyed_text
from hearthmap.llm.edit_distance import (
    edit_distance_upper_bound,
    edit_distance,
    edit_distances,
)
from hearthmap.llm.suffix_array import suffix_array
from hearthmap.llm.words import Words
from hearthmap.sources.scratch import Workspace
from tests.llm.support import brute_force_connected_components, levenshtein

short_strings = st.text("ab c", max_size=40)


@given(short_strings, st.lists(short_strings, min_size=1), short_strings)
def test_edit_distances_match_reference_levenshtein(source, targets, affix):
    expected = [levenshtein(source, target) for target in targets]
    assert [edit_distance(source, target) for target in targets] == expected
    padded_targets = [affix + target + affix for target in targets]
    assert edit_distances(affix + source + affix, padded_targets).tolist() == expected
    assert all(
        edit_distance_upper_bound(source, target) >= distance
        for target, distance in zip(targets, expected)
    )


@given(st.lists(st.integers(0, 2), max_size=40), st.integers(1, 9))
def test_suffixes_are_sorted_and_grouped_by_prefix(tokens, depth):
    order, intervals = suffix_array(np.array(tokens, np.int64), depth)
    prefixes = [tuple(tokens[start : start + depth]) for start in order]
    assert sorted(order) == list(range(len(tokens))) and prefixes == sorted(prefixes)
    assert get_parent_indices(intervals).tolist() == [
        sorted(set(prefixes)).index(p) for p in prefixes
    ]


@given(st.lists(st.text("aB1é \n-", max_size=12), max_size=6))
def test_ngram_hashes_match_iff_normalized_words_match(texts):
    words = Words.of(texts)
    token_lists = [text.lower().replace("-", " ").split() for text in texts]
    assert words.normalized() == [" ".join(tokens) for tokens in token_lists]
    bigrams = [bigram for tokens in token_lists for bigram in zip(tokens, tokens[1:])]
    hashes = words.grams(2)[0].tolist()
    assert (
        len(set(zip(bigrams, hashes, strict=True)))
        == len(set(bigrams))
        == len(set(hashes))
    )


@given(st.lists(st.integers(0, 5), max_size=30), st.integers(1, 7))
def test_rebatch_keeps_each_group_in_one_batch(keys, batch_size):
    table = pa.table({"key": pa.array(sorted(keys), pa.int64())})
    batches = [
        batch["key"].to_pylist()
        for batch in rebatch_by_group(table.to_batches(batch_size), "key")
    ]
    assert sum(batches, []) == sorted(keys)
    assert all(left[-1] != right[0] for left, right in zip(batches, batches[1:]))


def test_connected_components_of_chain_and_star_graphs_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    chain = random.Random(0).sample(range(60), 60)
    edges = {
        *zip(chain, chain[1:]),
        *((99, leaf) for leaf in range(60, 99)),
        (100, 101),
    }
    with Workspace(session) as workspace:
        actual = dict(
            connected_components(
                session.createDataFrame(list(edges)), workspace
            ).collect()
        )
    roots = brute_force_connected_components(
        range(102), lambda a, b: (a, b) in edges or (b, a) in edges
    )
    assert actual == {node: root for node, root in enumerate(roots) if node != root}


def test_membership_filter_has_no_false_negatives_even_when_saturated(spark):
    keys = spark.range(4000).selectExpr("id", "xxhash64(id) AS key")
    hashes = keys.toArrow()["key"].to_numpy()
    sparse, saturated = (
        Sieve.of(keys.filter("id < 500"), "key", size) for size in (1 << 20, 64)
    )
    assert (
        sparse.passes(hashes[:500]).all() and sparse.passes(hashes[500:]).mean() < 0.03
    )
    assert saturated.passes(hashes[:500]).all() and saturated.words.value.nbytes == 64


def test_invalid_utf8_is_replaced(spark):
    docs = spark.sql("SELECT 1 AS `my.id`, string(X'61FF62') AS body")
    assert select_keyed_text(docs, "my.id", "body").first().text == "a�b"
