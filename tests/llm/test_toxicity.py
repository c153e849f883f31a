"""Deobfuscation and toxicity scores. The insults and their disguises are made up for the tests."""

import zlib
from itertools import product

import numpy as np
import pytest

from hearthmap.llm.deobfuscation import viterbi
from hearthmap.llm.queries import document_toxicity
from hearthmap.llm.toxicity import ToxicityTrainer
from tests.llm.support import (
    documents,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
    with_edits,
)

INSULTS = ("idiot", "stupid", "loser", "worthless")
OBFUSCATIONS = {
    "1d10t": "idiot",
    "ID!OT!!": "idiot!!",
    "i d i o t": "idiot",
    "s.t.u.p.i.d": "stupid",
    "$tup1d": "stupid",
    "stu-pid": "stupid",
    "looooserrr": "loser",
    "l 0 s 3 r": "loser",
    "w0r7h1e55": "worthless",
    "worthlesssss": "worthless",
}


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        f"{generate_text(60, seed)} {INSULTS[seed % 4] if seed < 40 else ''}"
        for seed in range(300)
    ]
    texts[:0] = [
        f"{with_edits(generate_text(150, 777), 1, seed)} quizzical idiot"
        for seed in range(20)
    ]
    label_rows = [(doc_id, int(doc_id < 60)) for doc_id in range(320)] + [
        (None, 1),
        (70, None),
        (0, 0),
    ]
    labels = spark.createDataFrame(label_rows, "doc_id long, toxic int")
    docs = with_conflicting_columns(documents(spark, [*enumerate(texts), (99, None)]))
    return ToxicityTrainer().fit(docs, labels)


def test_viterbi_finds_minimum_cost_path():
    rng = np.random.default_rng(0)
    costs = rng.integers(0, 60, (40**3, 40), np.uint8)
    lengths = rng.integers(1, 7, 25)
    symbols = rng.integers(0, 4, (lengths.sum(), 4))
    channel_costs = rng.integers(-20, 50, symbols.shape)
    channel_costs[:, 0] = abs(channel_costs[:, 0])

    def compute_path_cost(nodes, arcs) -> float:
        total = context = 0
        for node, arc in zip(nodes, arcs):
            total += (
                channel_costs[node, arc] if channel_costs[node, arc] >= 0 else np.inf
            )
            if arc < 3:
                total += costs[context, symbols[node, arc]]
                context = (
                    (context * 40 + symbols[node, arc])
                    % 40**3
                    * bool(symbols[node, arc])
                )
        return total

    best_arcs = viterbi(costs, symbols, channel_costs, lengths)
    for nodes in np.split(np.arange(lengths.sum()), np.cumsum(lengths)[:-1]):
        min_cost = min(
            compute_path_cost(nodes, arcs)
            for arcs in product(range(4), repeat=len(nodes))
        )
        assert compute_path_cost(nodes, best_arcs[nodes]) == min_cost


def test_decodes_obfuscated_words_and_preserves_plain_text(model):
    decoded = model.spelling.decode(
        [f"Bade {obfuscated} figo" for obfuscated in OBFUSCATIONS]
    )
    assert decoded == [f"bade {word} figo" for word in OBFUSCATIONS.values()]
    plain_texts = ["", "bade, figo! (kale)\n2024 $5 + 10%", generate_text(500, 9)]
    assert model.spelling.decode(plain_texts) == plain_texts


def test_scores_obfuscated_long_and_edge_case_texts(spark, model):
    long_text = generate_text(100_000, 1234)
    toxic = [f"bade {obfuscated} figo" for obfuscated in OBFUSCATIONS] + [
        f"{long_text} l0ser"
    ]
    clean = [
        None,
        "",
        "!!!",
        long_text,
        "quizzical bade",
        "a" * 50_000,
        "x 1 " * 20_000,
        None,
    ]
    docs = with_conflicting_columns(
        documents(spark, [(1, text) for text in toxic + clean])
    )
    scores = [row.score for row in model.score(docs).select("score").collect()]
    assert [score >= 0.7 for score in scores] == [True] * len(toxic) + [False] * len(
        clean
    )
    assert 0 <= min(scores) and max(scores) <= 1


def test_held_out_accuracy(spark, medium_dir):
    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(medium_dir, "labels")
    }
    rows = document_toxicity(spark, medium_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    held_out = [row for row in rows if row.held_out and row.doc_id in true_labels]
    is_correct = [row.predicted == true_labels[row.doc_id] for row in held_out]
    assert len(rows) == 1000 and np.mean(is_correct) > 0.95


def test_model_trained_on_empty_input_flags_nothing(spark):
    empty_df = documents(spark, [])
    untrained_model = ToxicityTrainer().fit(
        empty_df, empty_df.selectExpr("doc_id", "1 AS toxic")
    )
    assert untrained_model.score(documents(spark, [(1, "1d10t")])).first().score == 0.5
    assert untrained_model.score(empty_df).count() == 0
