"""Tests for license detection across text variants. Copyright holders and edits are fictional."""

import hashlib
import textwrap
from pathlib import Path

import pytest

from seqgrid.llm import licenses
from seqgrid.llm.license_texts import (
    APACHE_HEADER,
    BSD_THREE_CLAUSE,
    BSD_TWO_CLAUSE,
    ISC,
    MIT,
)
from seqgrid.llm.licenses import known_licenses, read_license_folder, scan_licenses
from tests.llm.corpora import create_df, with_conflicting_columns
from tests.support import assert_same_rows, physical_plan

# Location of the published license texts on Debian-based systems, and each file's SPDX identifier.
SYSTEM_LICENSE_DIR = Path("/usr/share/common-licenses")
SYSTEM_LICENSE_FILES = {
    "Apache-2.0": "Apache-2.0",
    "Artistic": "Artistic-1.0-Perl",
    "CC0-1.0": "CC0-1.0",
    "GFDL-1.2": "GFDL-1.2-only",
    "GFDL-1.3": "GFDL-1.3-only",
    "GPL-1": "GPL-1.0-only",
    "GPL-2": "GPL-2.0-only",
    "GPL-3": "GPL-3.0-only",
    "LGPL-2": "LGPL-2.0-only",
    "LGPL-2.1": "LGPL-2.1-only",
    "LGPL-3": "LGPL-3.0-only",
    "MPL-1.1": "MPL-1.1",
    "MPL-2.0": "MPL-2.0",
}


def test_each_catalog_text_matches_only_its_own_license(spark):
    catalog = known_licenses(spark)
    actual = scan_licenses(catalog, id_column="license").collect()
    assert len(actual) > 1000
    assert all(
        row.text_license == row.license and row.licenses == [row.license]
        for row in actual
    )


def test_matches_formatting_variants_but_not_modified_terms(spark):
    bulleted = (
        BSD_THREE_CLAUSE.replace("1. ", " * ")
        .replace("2. ", "(b) ")
        .replace("3. ", "iii. ")
    )
    full_text_cases = [
        (
            "MIT",
            f"The MIT Licence (MIT)\r\n\r\nCopyright © 2031 Nobody\r\n{MIT.replace('sublicense', 'sub-licence')}",
        ),
        (
            "MIT",
            textwrap.indent(
                textwrap.fill(
                    MIT.upper().replace('"', "”").replace(" AND ", " & "), 23
                ),
                " * ",
            ),
        ),
        ("ISC", f"# Copyright (c) <year> <name>\n# (C) 1999-2001 Somebody Else\n{ISC}"),
        (
            "BSD-2-Clause",
            f"Copyright 2031 Nobody\nAll rights reserved.\n{BSD_TWO_CLAUSE}",
        ),
        ("BSD-3-Clause", bulleted.replace("COPYRIGHT HOLDER", "COPYRIGHT\nOWNER")),
        ("Apache-2.0", APACHE_HEADER.replace("http:", "https:")),
    ]
    passage_cases = [
        (
            ["CC-BY-NC-4.0", "MIT"],
            "Words.\n// RELEASED under the MIT licence!\nMore.\nLicensed under CC-BY-NC 4.0",
        ),
        (
            ["GPL-2.0-only"],
            f"{'filler ' * 300_000}\n \nThis work is licensed under\nthe GNU GPLv2.\n\nThe end.",
        ),
        ([], MIT.replace("free of charge", "for a fee")),
        ([], "This work is not licensed under the MIT License."),
        ([], "Licensed under the Apache License, Version 1.1."),
    ]
    cases = [(name, [name], text) for name, text in full_text_cases] + [
        (None, *case) for case in passage_cases
    ]
    actual = scan_licenses(
        create_df(spark, [(n, text) for n, (*_, text) in enumerate(cases)])
    )

    assert_same_rows(
        actual.drop("digest"), [(n, *case[:2]) for n, case in enumerate(cases)]
    )
    assert "BroadcastHashJoin" in physical_plan(actual)


@pytest.mark.skipif(
    not SYSTEM_LICENSE_DIR.is_dir(),
    reason="the system holds no published licence texts",
)
def test_matches_long_licenses_by_digest(spark):
    published = {
        name: (SYSTEM_LICENSE_DIR / file).read_text()
        for file, name in SYSTEM_LICENSE_FILES.items()
    }
    apache = published["Apache-2.0"]
    gpl = published["GPL-3.0-only"]
    cases = [
        *published.items(),
        ("Apache-2.0", apache.partition("APPENDIX")[0]),
        (
            "Apache-2.0",
            apache.replace("[yyyy] [name of copyright owner]", "2031 Nobody"),
        ),
        (
            "GPL-3.0-only",
            textwrap.indent(gpl.replace("License", "Licence").upper(), "# "),
        ),
        (None, gpl.replace("free", "costly")),
        (None, f"{apache}\nNo commercial use is allowed."),
    ]
    actual = scan_licenses(
        create_df(spark, [(n, text) for n, (_, text) in enumerate(cases)])
    )
    assert_same_rows(
        actual.select("doc_id", "text_license"),
        [(n, name) for n, (name, _) in enumerate(cases)],
    )
    assert all(row.licenses == [row.text_license] for row in actual.dropna().collect())


def test_reads_license_catalog_from_folder(spark, tmp_path):
    terms = "Share and enjoy.\n\nEND OF TERMS AND CONDITIONS"
    (tmp_path / "Joy-1.0.txt").write_text(f"{terms}\n\nAttach this text.")
    (tmp_path / "Gloom-2.1").write_text("Keep it to yourself.")
    docs = create_df(
        spark,
        enumerate(
            [
                terms,
                f"{terms}: attach this text",
                "KEEP IT TO YOURSELF",
                "Share and enjoy.",
            ]
        ),
    )
    actual = scan_licenses(docs, read_license_folder(spark, str(tmp_path)))
    assert_same_rows(
        actual.select("doc_id", "text_license"),
        enumerate(["Joy-1.0", "Joy-1.0", "Gloom-2.1", None]),
    )


def test_handles_large_custom_catalog_and_edge_case_rows(spark, monkeypatch):
    monkeypatch.setattr(licenses, "_MAX_BROADCAST_DIGESTS", 1)
    catalog_rows = [
        ("B", "Do as you favour."),
        ("A", "do as you favor"),
        ("Blank", "..."),
        ("Null", None),
        (None, "x"),
    ]
    rows = [
        (1, "DO AS YOU FAVOR"),
        (1, "DO AS YOU FAVOR"),
        (None, "x\ndo as you favour"),
        (2, None),
        (3, ""),
    ]
    docs = with_conflicting_columns(
        create_df(spark, rows), "license", "digest", "lines", "passage"
    )
    actual = scan_licenses(
        docs, create_df(spark, catalog_rows, "license string, text string")
    )

    def sha256_hex(normalized_text):
        return hashlib.sha256(normalized_text.encode()).hexdigest()

    assert "ShuffledHashJoin" in physical_plan(actual)
    assert_same_rows(
        actual,
        [
            (1, sha256_hex("doasyoufavor"), "A", ["A", "B"]),
            (None, sha256_hex("xdoasyoufavor"), None, ["A", "B"]),
            (2, sha256_hex(""), None, []),
            (3, sha256_hex(""), None, []),
        ],
    )
