"""Tests for license detection. The notices use public license text with fictional copyright holders."""

import pytest

from tests.llm.corpus import documents, random_text
from tests.support import assert_rows, final_plan
from tierforge import ConfigError
from tierforge.llm.license_rules import SENTENCES, LicenseRule, SentencePattern
from tierforge.llm.licenses import scan_licenses

BSD = [
    "Copyright (c) 2020 Example, Inc.\nAll rights reserved.\n",
    "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that:",
    "1. Redistributions of source code must retain the above copyright notice.",
    "2. Redistributions in binary form must reproduce the above\n   copyright notice.",
    "3. Neither the name of Example nor the names of its contributors may be used to endorse or promote products\n"
    "   derived from this software without specific prior written permission.",
    'THIS SOFTWARE IS PROVIDED BY THE AUTHOR "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED.',
]
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software, subject to
the following conditions:

The above copyright notice and this permission notice shall be included in all copies of the Software."""
GNU = """# This program is free software; you can redistribute it and/or modify it under the terms of the GNU
# {}General Public License as published by the Free Software Foundation; either version {} of the
# License, or (at your option) any later version."""
UNRELATED_CLAUSE = "No redistribution is allowed on Sundays."
CASES = [
    ("\n".join(BSD), ["BSD-3-Clause"], "permissive"),
    ("\n".join(BSD).replace("\n", "\n * "), ["BSD-3-Clause"], "permissive"),
    ("\n".join(BSD[:4] + BSD[5:]), ["BSD-2-Clause"], "permissive"),
    ("\n".join([*BSD[1:3], UNRELATED_CLAUSE, *BSD[3:]]), [], "unknown"),
    ("\n\n".join([BSD[1], BSD[3], BSD[2], *BSD[4:]]), [], "unknown"),
    (MIT, ["MIT"], "permissive"),
    (GNU.format("", 2), ["GPL-2.0-or-later"], "copyleft"),
    (GNU.format("Lesser ", 2.1), ["LGPL-2.1-or-later"], "weak_copyleft"),
    (
        "This work is licensed under the GNU General Public License, version 3.",
        ["GPL-3.0-only"],
        "copyleft",
    ),
    (
        "// SPDX-License-Identifier: AGPL-3.0-or-later",
        ["AGPL-3.0-or-later"],
        "copyleft",
    ),
    ("Released under GPLv2+", ["GPL-2.0-or-later"], "copyleft"),
    (
        "a | b | c\nLicensed under the Apache License, Version 2.0.",
        ["Apache-2.0"],
        "permissive",
    ),
    ("Licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"], "restricted"),
    (
        "Available under a Creative Commons Attribution-ShareAlike 3.0 Licence",
        ["CC-BY-SA-3.0"],
        "copyleft",
    ),
    (
        "Released under the MIT License. Some prose. All rights reserved.",
        ["LicenseRef-all-rights-reserved", "MIT"],
        "proprietary",
    ),
    (
        f"{random_text(0, 30_000)}. Released under the MIT licence. Released under the MIT licence.",
        ["MIT"],
        "permissive",
    ),
    ("This is not licensed under the MIT License.", [], "unknown"),
    ("She studied at MIT.", [], "none"),
    ("", [], "none"),
    (None, [], "none"),
]


def test_detects_licenses_by_sentence_sequence(spark):
    rows = [(doc_id, text) for doc_id, (text, _, _) in enumerate(CASES)] + [
        (None, UNRELATED_CLAUSE)
    ] * 2
    results_by_id = {
        row.doc_id: row for row in scan_licenses(documents(spark, rows)).collect()
    }
    assert [(text, *results_by_id[doc_id][1:3]) for doc_id, text in rows[:-2]] == CASES
    assert results_by_id[3].sentence_ids[:4] == [
        "bsd_permission",
        "bsd_source",
        "unknown",
        "bsd_binary",
    ]
    assert results_by_id[3].n_unknown == results_by_id[None].n_unknown == 1


def test_scan_preserves_duplicate_rows_and_avoids_python_udfs_and_shuffles(
    spark, capsys
):
    result_df = scan_licenses(
        spark.range(3).selectExpr("1 AS doc_id", "string(id * 0) AS text")
    )
    plan = final_plan(result_df, capsys)
    assert result_df.count() == 3 and "Python" not in plan and "Exchange" not in plan
    assert_rows(scan_licenses(documents(spark, [])), [])


def test_rejects_rule_with_unknown_sentence_id(spark):
    with pytest.raises(ConfigError, match="absent"):
        scan_licenses(
            documents(spark, []),
            rules=[LicenseRule("X", "permissive", "copyright absent")],
        )


def test_builtin_patterns_match_without_license_keywords(spark):
    grants = [
        f"{verb} under"
        for verb in (
            "Released",
            "Distributed",
            "Available",
            "Provided",
            "Published",
            "Offered",
        )
    ]
    spdx_ids = {
        "MIT": "MIT",
        "Apache 2.0": "Apache-2.0",
        "BSD-3-Clause": "BSD-3-Clause",
        "CC_BY 4.0": "CC-BY-4.0",
    }
    cases = [
        (f"Some prose. {grant} {name}.", [spdx_id], "permissive")
        for grant in (*grants, "Governed by", "Subject\n * to")
        for name, spdx_id in spdx_ids.items()
    ]
    cases += [
        ("ALL_RIGHTS_RESERVED", ["LicenseRef-all-rights-reserved"], "proprietary"),
        ("It is in the public_domain.", ["LicenseRef-public-domain"], "public_domain"),
        (
            "All advertising materials mentioning features or use of this software must display it.",
            [],
            "unknown",
        ),
        (
            "Prices are subject to change. Needs Python 3.8 or later. You may obtain a copy of the menu.",
            [],
            "none",
        ),
        (
            "Released under GPLv2. Available under Python 3.8 or later.",
            ["GPL-2.0-only"],
            "copyleft",
        ),
    ]
    docs_df = documents(spark, [(doc_id, case[0]) for doc_id, case in enumerate(cases)])
    results = sorted(scan_licenses(docs_df).collect())
    assert [
        (cases[row.doc_id][0], row.licenses, row.category) for row in results
    ] == cases
    assert (
        sorted(
            scan_licenses(
                docs_df, [*SENTENCES, SentencePattern("own", "matches nothing")]
            ).collect()
        )
        == results
    )


def test_custom_patterns_match_without_license_keywords(spark):
    docs_df = documents(
        spark, [(1, "Some prose. Do as you please!"), (2, "Some prose."), (3, None)]
    )
    result_df = scan_licenses(
        docs_df,
        [SentencePattern("free", "do as you please")],
        [LicenseRule("Free", "permissive", "free")],
    )
    assert_rows(
        result_df.select("doc_id", "category"),
        [(1, "permissive"), (2, "none"), (3, "none")],
    )
