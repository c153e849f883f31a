"""WARC segments and the Merkle audit. All damage is made up for the tests."""

import gzip
import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hearthmap.llm import warc
from hearthmap.llm.fixity import MerkleTrees
from tests.llm.support import generate_text, with_conflicting_columns

DATE = "2025-01-01T00:00:00Z"
FILES_SCHEMA = "replica string, file string, content binary"
PAGES = [
    (None, None),
    *((f"http://site.test/{n:02}", f"<p>{generate_text(900, n)}") for n in range(40)),
    (
        "http://site.test/aé\r\nContent-Length: 0",
        "WARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n",
    ),
    ("http://site.test/long", generate_text(50_000, 41)),
]


def parse_warc_segments(content: bytes) -> list[warc.Segment]:
    return list(
        warc.segments(
            lambda offset, length: content[offset : offset + length], len(content)
        )
    )


def flip_bit(content: bytes, offset: int) -> bytes:
    return content[:offset] + bytes([content[offset] ^ 1]) + content[offset + 1 :]


@pytest.fixture(scope="module")
def archives(spark) -> dict[bool, bytes]:
    """Plain and gzipped WARC files containing all pages, keyed by the `compress` flag."""
    pages = with_conflicting_columns(
        spark.createDataFrame(PAGES[::-1] * 2, "url string, html string")
    )
    packed = {
        compress: warc.pack_pages(pages, DATE, compress=compress).collect()
        for compress in (False, True)
    }
    return {compress: bytes(file.content) for compress, (file,) in packed.items()}


def test_pages_round_trip_through_warc_records(archives):
    assert gzip.decompress(archives[True]) == archives[False]
    for segment, (_, html) in zip(
        parse_warc_segments(archives[False]), PAGES, strict=True
    ):
        record = archives[False][segment.offset :][: segment.length]
        assert segment.is_sound and record.partition(b"\r\n\r\n")[2][:-4].decode() == (
            html or ""
        )
    plain, gzipped = (
        [segment[3:] for segment in parse_warc_segments(file)]
        for file in archives.values()
    )
    assert plain == gzipped


@settings(deadline=None, max_examples=60)
@given(
    st.booleans(), st.integers(0, 20_000), st.integers(0, 3000), st.binary(max_size=20)
)
def test_segments_cover_corrupted_file_exactly(
    archives, compress, offset, n_deleted, inserted
):
    content = (
        archives[compress][:offset]
        + inserted
        + archives[compress][offset + n_deleted :]
    )
    segments = parse_warc_segments(content)
    parts = [content[segment.offset :][: segment.length] for segment in segments]
    assert b"".join(parts) == content
    assert [hashlib.sha256(part).digest() for part in parts] == [
        s.digest for s in segments
    ]
    assert sum(segment.is_sound for segment in segments) >= len(PAGES) - 3


def test_audit_locates_each_corruption_type(spark, archives):
    plain, gzipped = archives[False], archives[True]
    offsets = [s.offset for s in parse_warc_segments(plain)]
    gzip_offset = parse_warc_segments(gzipped)[7].offset
    variants = {
        "intact": plain,
        "bit": flip_bit(plain, offsets[30] + 999),
        "header": flip_bit(plain, offsets[2]),
        "cut": plain[: offsets[41] + 9],
        "gap": plain[: offsets[40] + 5] + plain[offsets[40] + 8 :],
        "longer": plain + b"WARC/1.0\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n",
    }
    rows = [(replica, file, plain) for replica in "ab" for file in variants] * 2
    rows += [("c", file, content) for file, content in variants.items()]
    rows += [
        ("a", "z", flip_bit(gzipped, gzip_offset + 99)),
        ("b", "z", gzipped),
        ("c", "z", gzipped),
    ]
    rows += [(replica, "lost", plain[: offsets[1]]) for replica in "bc"] + [
        ("a", None, None)
    ]
    trees = MerkleTrees.build(
        warc.index_contents(spark.createDataFrame(rows, FILES_SCHEMA))
    )
    findings = (
        trees.audit()
        .select("file", "offset", "replica", "finding", "repair_from")
        .collect()
    )
    assert sorted(findings) == [
        ("", 0, "a", "corrupt", None),
        ("bit", offsets[30], "c", "corrupt", "a"),
        ("cut", offsets[41], "c", "corrupt", "a"),
        ("cut", offsets[42], "c", "missing", "a"),
        ("gap", offsets[40], "c", "corrupt", "a"),
        ("gap", offsets[41] - 3, "c", "moved", "a"),
        ("gap", offsets[42] - 3, "c", "moved", "a"),
        ("header", offsets[2], "c", "corrupt", "a"),
        ("longer", len(plain), "c", "extra", None),
        ("lost", 0, "a", "missing", "b"),
        ("z", gzip_offset, "a", "corrupt", "b"),
    ]
    leaves = trees.differing_leaves(3).filter("file IN ('intact', 'bit')").collect()
    assert {(leaf.file, leaf.narrow_range) for leaf in leaves} == {
        ("bit", offsets[30] >> 16)
    }


def test_audit_compares_independently_built_replica_trees(spark, archives, tmp_path):
    redated = archives[False].replace(b"2025", b"2026", 1)
    for replica, plain in (
        ("here", archives[False]),
        ("far away", flip_bit(redated, -9)),
    ):
        (tmp_path / replica / "crawl").mkdir(parents=True)
        (tmp_path / replica / "crawl/one.warc").write_bytes(plain)
        (tmp_path / replica / "two.warc.gz").write_bytes(archives[True])
        segments = warc.index_folders(spark, {replica: tmp_path / replica})
        MerkleTrees.build(segments, tmp_path / "trees" / replica)
    local, remote = (
        MerkleTrees.load(spark, f"{tmp_path}/trees/{n}") for n in ("here", "far away")
    )
    findings = (
        local.union(remote)
        .audit()
        .select("file", "replica", "finding", "uri")
        .collect()
    )
    assert sorted(findings) == [
        ("crawl/one.warc", "far away", "corrupt", PAGES[-1][0]),
        ("crawl/one.warc", "far away", "disputed", ""),
        ("crawl/one.warc", "here", "disputed", ""),
    ]
    assert local.audit().count() == 0
    assert local.audit(["here", "gone"]).filter(
        "finding = 'missing'"
    ).count() == 2 * len(PAGES)


def test_empty_archive_has_no_roots_or_findings(spark):
    trees = MerkleTrees.build(
        warc.index_contents(spark.createDataFrame([], FILES_SCHEMA))
    )
    assert trees.roots() == {} and trees.audit().count() == 0
