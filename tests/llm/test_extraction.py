"""Tests for main-text extraction from synthetic HTML pages."""

import html
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hearthmap.llm.extraction import MainTextExtractor, classify_block_repetition
from hearthmap.llm.html_blocks import Outline
from hearthmap.llm.main_text import UNIQUE, select_main_blocks
from hearthmap.llm.queries import page_articles
from tests.llm.support import (
    generate_text,
    capture_shuffle_columns,
    read_table_rows,
    with_conflicting_columns,
)

PAGES_SCHEMA = "page_id long, url string, html string"


@pytest.mark.parametrize(
    "markup, text",
    [
        (
            "<p>a &amp;lt; b&nbsp;&#x41;\n c<P>x<b>y</B>z<br>1 < 2",
            "a &lt; b A c\nxyz\n1 < 2",
        ),
        (
            '<title>t</title><script>"</p>"</script><!-- <p>c --><p title="a>b">kept<style>p',
            "kept",
        ),
        (
            "<nav>menu</nav><div class='top-ad'>buy</div><p>kept</p><footer>legal",
            "kept",
        ),
        ("<p>a <span hidden>b <span>c</span> d</span>e<button>f</button>", "a e"),
        (
            "<article><header><h1>T</h1>by me</header><ul><li>a<li>b</ul></article><p>out",
            "T\na\nb",
        ),
        (
            "<article><p>story</p><div id=userComments><p>mine</div><article>reply",
            "story",
        ),
        (
            "<form><div class=has-sidebar><main><p>kept</main><aside>no</aside></div></form>",
            "kept",
        ),
        (
            "<article><p>a much longer teaser</article><article><h1>T</h1><p>b</article>",
            "T\nb",
        ),
        (
            "<div><a href=/>home</a> | <a href=/b>more</a></div><p>see <a href=/>it</a>",
            "see it",
        ),
        ("</div></p>" + "<div>" * 5000 + "deep", "deep"),
        ("<nav>only a menu", ""),
        ("<div>teaser</div><main><h2 id=related-work>W</h2><p>b</main>", "W\nb"),
        (
            "<div><div><h1>T</h1></div><div><p>the story</div></div><div><p>mine",
            "T\nthe story",
        ),
    ],
    ids=range(13),
)
def test_selects_main_blocks_from_markup_only(markup, text):
    page = Outline(markup)
    assert (
        "\n".join(
            block.text
            for block in select_main_blocks(page, [UNIQUE] * len(page.blocks))
        )
        == text
    )


@settings(deadline=None)
@given(
    st.lists(st.lists(st.text("ab", min_size=1, max_size=5).map(" ".join)), max_size=4)
)
def test_block_repetition_matches_brute_force(pages):
    streams = ["".join(page).replace(" ", "") for page in pages]
    expected = []
    for page, stream in zip(pages, streams):
        other_streams = [
            text for other_page, text in zip(pages, streams) if other_page != page
        ]
        ngrams = (stream[i : i + 3] for i in range(len(stream) - 2))
        starts = [
            i for i, ngram in enumerate(ngrams) if ngram in "|".join(other_streams)
        ]
        covered = iter(
            [any(0 <= i - start < 3 for start in starts) for i in range(len(stream))]
        )
        for tokens in map(str.split, page):
            expected.append(sum(next(covered) for _ in tokens) >= 0.7 * len(tokens))
    assert (classify_block_repetition(pages, 3) != UNIQUE).tolist() == expected


@pytest.mark.parametrize("shard_bytes", [1 << 20, 300])
def test_removes_per_host_boilerplate_without_markup_hints(spark, shard_bytes):
    banner = generate_text(60, 100)
    rare_block = generate_text(12, 101)
    rows = [
        (
            seed,
            f"https://News.test/{seed}",
            f"<div>{banner}</div><div><p>{generate_text(30, seed)}</div>",
        )
        for seed in range(12)
    ]
    rows[:2] = [
        (n, url.lower(), f"{markup}<div>{rare_block}</div>")
        for n, url, markup in rows[:2]
    ]
    rows.append((12, "http://other.test", rows[2][2]))
    result_df = MainTextExtractor(shard_bytes=shard_bytes).extract(
        spark.createDataFrame(rows, PAGES_SCHEMA)
    )
    expected = [
        *(generate_text(30, seed) for seed in range(12)),
        f"{banner}\n{generate_text(30, 2)}",
    ]
    assert [row.text for row in sorted(result_df.collect())] == expected


def test_removes_boilerplate_but_keeps_quotes_reprints_and_edge_case_rows(spark):
    quote = generate_text(20, 100)
    boilerplate = generate_text(20, 101)
    long_text = generate_text(80_000, 102)
    cases = [
        *(
            (
                n,
                "//a.test",
                f"<p>{generate_text(30, n)}<p>{boilerplate}",
                generate_text(30, n),
            )
            for n in range(4)
        ),
        *(
            (
                n,
                "//a.test",
                f"<p>{generate_text(9, n)}<p>{quote}<p>{boilerplate}",
                f"{generate_text(9, n)}\n{quote}",
            )
            for n in (4, 5)
        ),
        *(
            (
                n,
                "//b.test",
                f"{n}<article><p>{quote}<div>{boilerplate}</div><p>.",
                f"{quote}\n.",
            )
            for n in (6, 7)
        ),
        *[(None, None, f"<p>{long_text}", long_text)] * 2,
        (8, "no url", None, ""),
        (8, "//c.test", "", ""),
    ]
    pages = with_conflicting_columns(
        spark.createDataFrame([case[:3] for case in cases], PAGES_SCHEMA)
    )
    actual = Counter(row[:3] for row in MainTextExtractor().extract(pages).collect())
    assert actual == Counter((page_id, url, text) for page_id, url, _, text in cases)
    assert MainTextExtractor().extract(pages.limit(0)).count() == 0


def test_page_articles_extracts_article_text(spark, medium_dir):
    expected = []
    for page in read_table_rows(medium_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert sorted(
        row[:4] for row in page_articles(spark, medium_dir).collect()
    ) == sorted(expected)


def test_host_sharding_does_not_affect_results(spark):
    notice, passage, rows = generate_text(20, 100), generate_text(30, 101), []
    for n in range(20):
        parts = [
            generate_text(30, n),
            *[notice] * (n < 13),
            *[f"{n} {passage}"] * (n in (3, 17)),
        ]
        rows.append((n, f"//a.test/{n}", "".join(f"<p>{part}" for part in parts)))
    rows += [(n, f"//a.test/{n}", f"{rows[19][2]}<!-- {n} -->") for n in range(20, 40)]
    rows += [(40, "//a.test", None), (41, "//b.test", rows[0][2])]
    pages = spark.createDataFrame(rows, PAGES_SCHEMA).coalesce(2)
    unsharded = sorted(MainTextExtractor().extract(pages).collect())
    assert [row.page_id for row in unsharded if notice in row.text] == [41]
    assert unsharded[17].repeated_chars > 0 == unsharded[19].repeated_chars
    for shard_bytes in (100, 3000):
        assert (
            sorted(MainTextExtractor(shard_bytes=shard_bytes).extract(pages).collect())
            == unsharded
        )


def test_counting_across_host_shards_does_not_shuffle_text(spark, monkeypatch):
    rows = [
        (n, f"//a.test/{n}", f"<p>{generate_text(200, n)}<p>{generate_text(20, 100)}")
        for n in range(12)
    ]
    pages = spark.createDataFrame(rows * 2, PAGES_SCHEMA).coalesce(2)
    shuffle_columns = capture_shuffle_columns(monkeypatch)
    result_df = MainTextExtractor(shard_bytes=8000).extract(pages)
    assert any("run" in columns for columns in shuffle_columns)
    assert not any(columns & {"html", "stream"} for columns in shuffle_columns)
    assert [row.text for row in sorted(result_df.collect())] == [
        generate_text(200, n // 2) for n in range(24)
    ]
