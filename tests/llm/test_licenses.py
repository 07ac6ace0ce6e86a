"""The copyright holders in these tests are fictional."""

import hashlib
import textwrap
from importlib.resources import files

from linkloom.llm import license_texts
from linkloom.llm.licenses import scan_licenses
from tests.llm.corpora import documents, with_edge_case_rows
from tests.support import assert_rows_equal, create_df, get_physical_plan


def wording(license_id):
    return files(license_texts).joinpath(f"{license_id}.txt").read_text()


def test_matches_reformatted_licenses_but_not_modified_terms(spark):
    mit, bsd, apache = map(wording, ("MIT", "BSD-3-Clause", "Apache-2.0"))
    as_comment = textwrap.indent(textwrap.fill(mit, 23), " * ")
    bulleted = (
        bsd.replace("1. ", "* ")
        .replace("2. ", "(b) ")
        .replace("HOLDER OR", "\nOWNER OR")
    )
    cases = [
        (
            f"The MIT Licence\r\n\r\nCopyright (c) 2020 Nobody\r\n{mit.upper()}",
            "MIT",
            ["MIT"],
        ),
        (f"/* © Someone Else\n{as_comment}\n */", "MIT", ["MIT"]),
        (f"Copyright 1999 No One.\n{bulleted}", "BSD-3-Clause", ["BSD-3-Clause"]),
        (
            apache.replace("http:", "https:").replace(" and ", " & "),
            "Apache-2.0",
            ["Apache-2.0"],
        ),
        (mit.replace("free of charge", "for a charge"), None, []),
        (mit + "No military use.", None, []),
        (
            "Text.\nLicenced under CC BY-NC 4.0\nreleased under the MIT license!\n" * 2,
            None,
            ["CC-BY-NC-4.0", "MIT"],
        ),
        ("This is not released under the MIT License.", None, []),
    ]
    result = scan_licenses(
        documents(spark, [(doc_id, case[0]) for doc_id, case in enumerate(cases)])
    ).collect()
    assert [row[2:] for row in sorted(result)] == [case[1:] for case in cases]


def test_matches_full_text_of_long_licenses(spark):
    license_ids = "Apache-2.0 CC-BY-SA-4.0 CC0-1.0 GPL-2.0-only GPL-3.0-only LGPL-3.0-only MPL-2.0 Unlicense".split()
    cases = [
        (textwrap.indent(wording(f"entire/{id_}").upper(), "# "), id_, [id_])
        for id_ in license_ids
    ]
    apache = wording("entire/Apache-2.0")
    cases += [
        (
            apache.replace("[yyyy] [name of copyright owner]", "2020 Nobody"),
            "Apache-2.0",
            ["Apache-2.0"],
        ),
        (apache[: apache.index("APPENDIX")], "Apache-2.0", ["Apache-2.0"]),
        (apache.replace("irrevocable", "revocable"), None, []),
    ]
    result = scan_licenses(
        documents(spark, [(doc_id, case[0]) for doc_id, case in enumerate(cases)])
    ).collect()
    assert [row[2:] for row in sorted(result)] == [case[1:] for case in cases]


def test_scans_edge_case_rows_against_custom_licenses(spark):
    rows = with_edge_case_rows(["Use it!", "use it\n" * 100_000])
    license_rows = ("B", "USE IT"), ("A", "use it."), ("C", None), (None, "one")
    licenses_df = create_df(spark, "license_id string, text string", *license_rows)
    result = scan_licenses(documents(spark, rows), licenses_df).collect()
    matches = {"Use it!": ("A", ("A", "B")), rows[1][1]: (None, ("A", "B"))}
    expected = [(doc_id, *matches.get(text, (None, ()))) for doc_id, text in rows]
    assert_rows_equal(
        [(row.doc_id, row.license_id, tuple(row.licenses)) for row in result], expected
    )
    assert {row.digest for row in result if row.doc_id == 0} == {
        hashlib.sha256(b"useit").hexdigest()
    }
    assert scan_licenses(documents(spark, []), licenses_df.limit(0)).collect() == []


def test_uses_salted_join_when_licenses_exceed_broadcast_limit(harsh_spark):
    docs = documents(
        harsh_spark,
        with_edge_case_rows([f"Chapter {number}\nUse it!" for number in range(300)]),
    )
    licenses_df = create_df(
        harsh_spark,
        "license_id string, text string",
        ("A", "use it"),
        ("B", "chapter 7 use it"),
    )
    salted_df = scan_licenses(docs, licenses_df, max_broadcast=1)
    assert "__salt" in get_physical_plan(
        salted_df
    ) and "Broadcast" not in get_physical_plan(salted_df)
    actual = salted_df.collect()
    assert sum("A" in row.licenses for row in actual) >= 300
    assert sorted(map(repr, actual)) == sorted(
        map(repr, scan_licenses(docs, licenses_df).collect())
    )
