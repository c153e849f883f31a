"""Test license name matching against a naive search, and notice matching with synthetic edits."""

import re

import pytest

from hearthmap import SettingsError
from hearthmap.llm.__main__ import main
from hearthmap.llm.license_templates import (
    NAME_TEMPLATES,
    NOTICE_TEMPLATES,
    LicenseTemplate,
)
from hearthmap.llm.licenses import LicenseScanner
from hearthmap.llm.queries import document_licenses
from tests.llm.support import (
    documents,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)

NOTICE_TEXT_BY_LABEL = {notice.label: notice.text for notice in NOTICE_TEMPLATES}


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def plain_search(text: str | None) -> tuple:
    words = tokenize_words(text)
    matches = [
        (position, template.label)
        for template in NAME_TEMPLATES
        for phrase in [tokenize_words(template.text)]
        for position in range(len(words))
        if words[position : position + len(phrase)] == phrase
    ]
    positions = [position for position, _ in matches]
    labels = sorted({label for _, label in matches})
    first = min(positions, default=None)
    last = max(positions, default=None)
    return len(words), len(matches), first, last, ",".join(labels)


def test_license_name_counts_match_naive_search(spark, small_dir, tmp_path):
    texts = [row["text"] for row in read_table_rows(small_dir, "documents")] + [
        *(
            None,
            "",
            "cc by cc by cc cc by",
            "MIT_License",
            "mit\xa0license",
            "émit license",
        ),
        *("GNU general\npublic LICENSE", "gnu general public general public license"),
        *NOTICE_TEXT_BY_LABEL.values(),
        f"{generate_text(80_000, 1)} apache-license",
    ]
    docs = with_conflicting_columns(documents(spark, enumerate(texts)))
    docs.union(docs).write.parquet(str(tmp_path / "documents.parquet"))
    rows = sorted(document_licenses(spark, tmp_path).collect())
    assert [row[1:6] for row in rows[::2]] == list(map(plain_search, texts))
    assert rows[::2] == rows[1::2]
    for row in rows:
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert (row.score > 0) == bool(row.labels)


def test_detects_edited_notices_with_correct_spans(spark):
    edited = (
        NOTICE_TEXT_BY_LABEL["mit"]
        .replace("free of charge, ", "")
        .replace("to deal", "at will to deal")
    )
    cases = {
        f"Ünder it: {edited}. The end": ["mit"],
        f"{NOTICE_TEXT_BY_LABEL['bsd']} {NOTICE_TEXT_BY_LABEL['bsd']}": ["bsd", "bsd"],
        NOTICE_TEXT_BY_LABEL["lgpl"]: ["lgpl", "lgpl"],
        NOTICE_TEXT_BY_LABEL["isc"][11:]: ["isc"],
        NOTICE_TEXT_BY_LABEL["isc"][:100]: [],
        " ".join(reversed(NOTICE_TEXT_BY_LABEL["bsd"].split(", "))): [],
        "CC BY-SA 4.0": ["cc-by", "cc-by-sa"],
    }
    rows = sorted(LicenseScanner().scan(documents(spark, enumerate(cases))).collect())
    assert [[span.label for span in row.spans] for row in rows] == list(cases.values())
    (span,) = rows[0].spans
    assert next(iter(cases))[span.start : span.end] == edited
    assert span.similarity == 1 - 5 / len(tokenize_words(NOTICE_TEXT_BY_LABEL["mit"]))


def test_custom_templates_and_empty_input(spark):
    scanner = LicenseScanner([LicenseTemplate("house", "Confidential")])
    (span,) = scanner.scan(documents(spark, [(None, "so CONFIDENTIAL")])).first().spans
    assert (span.label, span.first_word) == ("house", 1)
    assert scanner.scan(documents(spark, [])).count() == 0
    with pytest.raises(SettingsError):
        LicenseScanner([LicenseTemplate("none", "...")])


def test_cli_writes_one_row_per_document(spark, small_dir, tmp_path):
    main(
        [
            "document_licenses",
            "--data",
            small_dir,
            "--save",
            f"{tmp_path}/found.parquet",
        ]
    )
    assert len(read_table_rows(tmp_path, "found")) == len(
        read_table_rows(small_dir, "documents")
    )
