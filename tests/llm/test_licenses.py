import hashlib
import textwrap
from collections import Counter
from pathlib import Path

import pytest

from reelwise.llm import queries
from reelwise.llm.license_texts import (
    ALL_RIGHTS_RESERVED,
    LICENSE_BY_DIGEST,
    MIT,
    list_license_variants,
)
from reelwise.llm.licenses import load_builtin_licenses, read_licenses, scan_licenses
from tests.llm.support import (
    make_edge_case_rows,
    make_documents_df,
    load_sample_rows,
    with_colliding_columns,
)
from tests.support import get_executed_plan, collect_rows

SYSTEM_LICENSES = Path("/usr/share/common-licenses")
END_OF_TERMS = "END OF TERMS AND CONDITIONS"
BSD_TEXT = next(
    text for license_id, text in list_license_variants() if license_id == "BSD-3-Clause"
)

# The copyright holders are fictional.
BSD_WITH_HOLDER = (
    BSD_TEXT.replace("the copyright holder", "Sample & Co.")
    .replace("THE COPYRIGHT HOLDERS AND CONTRIBUTORS", "SAMPLE\n& CO.")
    .replace("THE COPYRIGHT HOLDER OR", "ADA SAMPLE OR")
)
COMMENTED_MIT = textwrap.indent(textwrap.fill(MIT, 31), " * ")
FULL_TEXT_MIT_MATCH = [("text", 1, "MIT")]
CASES = {
    MIT: FULL_TEXT_MIT_MATCH,
    f"The MIT Licence\r\n\r\nCopyright (c) 2021 Ada Sample\r\nAll rights reserved.\r\n{MIT.upper()}": FULL_TEXT_MIT_MATCH,
    f"/*\n * © Sample & Co\n{COMMENTED_MIT}\n */": [
        ("paragraph", 1, "MIT"),
        ("text", 1, "MIT"),
    ],
    MIT.replace("sublicense", "sub-\nlicence")
    .replace(" and ", " & ")
    .replace("HOLDERS", "owners"): FULL_TEXT_MIT_MATCH,
    f"Intro\n\n\n{COMMENTED_MIT}\n\ncode()": [("paragraph", 2, "MIT")],
    "one\n// SPDX-License-Identifier: Apache-2.0\nAll Rights Reserved": [
        ("line", 2, "Apache-2.0"),
        ("line", 3, ALL_RIGHTS_RESERVED),
    ],
    "Title\nLicensed under CC BY-NC 4.0.": [("line", 2, "CC-BY-NC-4.0")],
    f"Copyright Sample Foundation and others\n\n{MIT}": FULL_TEXT_MIT_MATCH,
    f"Copyright 2020 Ada Sample. All\nrights reserved.\n{BSD_WITH_HOLDER}": [
        ("text", 1, "BSD-3-Clause")
    ],
    BSD_WITH_HOLDER.replace("without specific", "with no"): [],
    f"{MIT}\nCopyright law forbids all of this.": [],
    MIT.replace("free of charge", "for a fee"): [],
    f"{MIT}\nIt shall be used for good.": [],
    "It was never released under the MIT License.": [],
    "Copyright 2020 Ada Sample": [],
}


def test_matches_only_complete_license_texts_without_python_udfs(spark, written_plans):
    report_df = scan_licenses(
        make_documents_df(spark, enumerate(CASES)), load_builtin_licenses(spark)
    )
    assert [
        list(map(tuple, row.findings)) for row in sorted(report_df.collect())
    ] == list(CASES.values())
    plans = "".join([*written_plans, get_executed_plan(report_df)])
    assert (
        "BroadcastHashJoin" in plans and "Python" not in plans and "Arrow" not in plans
    )


def test_every_builtin_variant_matches_its_own_license(spark):
    licenses_df = load_builtin_licenses(spark)
    report = scan_licenses(
        licenses_df.filter("text IS NOT NULL"), licenses_df, keep=["license"]
    ).collect()
    assert len(report) == len(list_license_variants()) and all(
        row.licenses == [row.license] for row in report
    )


@pytest.mark.skipif(
    not SYSTEM_LICENSES.is_dir(), reason="needs the licence texts of a Debian system"
)
def test_detects_long_licenses_with_and_without_appendix(spark):
    rows = []
    for path in filter(lambda path: not path.is_symlink(), SYSTEM_LICENSES.iterdir()):
        terms, end_marker, appendix = path.read_text().partition(END_OF_TERMS)
        rows += [
            (path.name, terms + end_marker + appendix),
            (path.name, terms + end_marker),
        ]
        rows += [(path.name, terms)] if path.name == "Apache-2.0" else []
    report = scan_licenses(
        spark.createDataFrame(rows, ["name", "text"]),
        load_builtin_licenses(spark),
        ["name"],
    ).collect()
    assert all(
        len(row.licenses) == 1 and row.licenses[0].startswith(row.name)
        for row in report
    )
    assert {row.canonical_sha256 for row in report} >= set(LICENSE_BY_DIGEST)


def test_custom_license_directory_extends_catalogue(spark, tmp_path):
    # These licenses are fictional.
    (tmp_path / "Sample-1.0.txt").write_text("Use it.\n\nShare it.")
    (tmp_path / "Sample-2.0").write_text("Keep it.")
    licenses_df = load_builtin_licenses(spark).union(
        read_licenses(spark, str(tmp_path))
    )
    report_df = scan_licenses(
        make_documents_df(
            spark, enumerate(["USE IT, share it!", "keep it", MIT, "Use it."])
        ),
        licenses_df,
    )
    assert [row.licenses for row in sorted(report_df.collect())] == [
        ["Sample-1.0"],
        ["Sample-2.0"],
        ["MIT"],
        [],
    ]


def test_edge_case_rows_with_dirty_catalogue_and_no_broadcast(spark, no_broadcast):
    licenses_df = spark.createDataFrame(
        [("B", "One."), ("A", "ONE"), ("C", None), ("D", "...")], ["license", "text"]
    )
    rows = [*make_edge_case_rows(), *[(3, "one")] * 40]
    docs_df = with_colliding_columns(make_documents_df(spark, rows), "licenses")
    report = scan_licenses(
        docs_df, licenses_df, keep=["doc_id", "unit", "row"]
    ).collect()
    expected = Counter(
        (doc_id, "unit", "row", *["A"] * (text == "one")) for doc_id, text in rows
    )
    assert Counter((*row[:3], *row.licenses) for row in report) == expected
    assert {row.canonical_sha256 for row in report if row.doc_id in (0, 1, 2)} == {
        hashlib.sha256().hexdigest()
    }
    assert not scan_licenses(make_documents_df(spark, []), licenses_df).collect()


def test_report_on_sample_data(spark, small_dir):
    report = dict(
        collect_rows(
            queries.license_report(spark, small_dir).select("doc_id", "licenses")
        )
    )
    for doc_id, text in load_sample_rows(small_dir):
        assert ("MIT" in report[doc_id]) == (
            "released under the mit license." in text.lower().splitlines()
        )
