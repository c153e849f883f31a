"""Tests comparing bottom-k sketch estimates with exact values from the full shingle sets."""

from pyspark.sql import functions as F
from pytest import approx

from hearthmap.llm.fingerprints import BottomKSketcher, from_hex, to_hex
from tests.llm.support import (
    documents,
    generate_words,
    generate_text,
    with_conflicting_columns,
    with_edits,
)


def shingles(text: str) -> set[tuple]:
    words = text.split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}


def collect_sketch_estimates(
    spark, pairs: list[tuple], sketcher: BottomKSketcher
) -> list[tuple]:
    sketches_df = spark.createDataFrame(pairs, "a string, b string").select(
        *(sketcher.sketch(F.col(name)).alias(name) for name in "ab")
    )
    a, b = F.col("a"), F.col("b")
    return sketches_df.select(
        sketcher.resemblance(a, b),
        sketcher.containment(a, b),
        sketcher.distinct_count(a),
    ).collect()


def test_estimates_are_exact_for_short_texts_and_approximate_for_long_texts(spark):
    short_text = generate_text(60, 1)
    long_text = generate_text(50_000, 2)
    pairs = [
        (short_text, with_edits(short_text, 3, 1)),
        (long_text, with_edits(long_text, 4000, 1)),
    ]
    pairs.append((long_text[:99_000], long_text))
    for pair, actual, tolerance in zip(
        pairs,
        collect_sketch_estimates(spark, pairs, BottomKSketcher(512)),
        (1e-12, 0.1, 0.1),
    ):
        a, b = map(shingles, pair)
        assert actual[:2] == approx(
            (len(a & b) / len(a | b), len(a & b) / len(a)), abs=tolerance
        )
        assert actual[2] == approx(len(a), rel=1.5 * tolerance)


def test_estimates_for_edge_case_pairs(spark):
    cases = {
        (None, " \n"): (1, 1, 0),
        ("", "some words"): (0, 1, 0),
        ("Some  WORDS", "some words"): (1, 1, 1),
        ("some words", None): (0, 0, 1),
        ("la " * 500, "la " * 6): (1, 1, 1),
        ("some words", generate_text(20_000, 1)): (0, None, 1),
    }
    assert collect_sketch_estimates(spark, list(cases), BottomKSketcher(4)) == list(
        cases.values()
    )


def test_merged_chunk_sketches_match_full_text_sketch(spark):
    words = generate_words(3000, 1)
    sketcher = BottomKSketcher()
    chunks = [(1, " ".join(words[i : i + 304])) for i in range(0, 3000, 300)]
    sketches_df = sketcher.documents(
        documents(spark, [*chunks, *chunks, (1, None), (None, "")])
    )
    full_sketch = (
        sketcher.documents(documents(spark, [(1, " ".join(words))])).first().sketch
    )
    assert dict(sketcher.merge_groups(sketches_df, ["doc_id"]).collect()) == {
        1: full_sketch,
        None: [],
    }
    half_sketches = (
        sketcher.sketch(F.lit(" ".join(half))) for half in (words[:1504], words[1500:])
    )
    assert (
        spark.range(1)
        .select(from_hex(to_hex(sketcher.merge(*half_sketches))))
        .first()[0]
        == full_sketch
    )


def test_sketch_plan_has_no_python_udf_or_shuffle(spark, small_dir, capsys):
    docs = with_conflicting_columns(
        spark.read.parquet(f"{small_dir}/documents.parquet")
    )
    BottomKSketcher().documents(docs).explain()
    plan = capsys.readouterr().out
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))
    assert BottomKSketcher().documents(docs.limit(0)).count() == 0
