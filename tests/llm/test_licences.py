import textwrap

from pyspark.sql import functions as F

from groveline.llm import licences, queries
from groveline.llm.licence_rules import KEYWORDS, SENTENCE_PATTERNS, LicenceRule
from groveline.llm.licences import filter_by_category, scan_licences
from tests.llm.corpus import (
    assert_no_python_udfs,
    make_doc,
    make_documents_df,
    make_docs,
    make_edge_case_docs,
    make_random_text,
    collect_rows,
)
from tests.support import assert_same_rows, read_stored_rows

# The copyright holders in these notices are fictional; the wording comes from the public licences.
BSD_HEADER = (
    "Copyright (c) 2019 Example Inc. All rights reserved.\n\nRedistribution and use in source and "
    "binary forms, with or without modification, are permitted provided that these are met:"
)
BSD_SOURCE_CLAUSE = (
    "1. Redistributions of source code must retain the above copyright notice."
)
BSD_BINARY_CLAUSE = (
    "2. Redistributions in binary form must reproduce the above copyright notice."
)
BSD_ENDORSEMENT_CLAUSE = (
    "3. Neither the name of Example nor the names of its contributors may be used to endorse or "
    "promote products derived from this software without specific prior written permission."
)
MIT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of it, "
    "subject to the following conditions: The above copyright notice and this permission notice "
    "shall be included in all copies or substantial portions of the Software."
)
LGPL = (
    "This library is free software; you can redistribute it and/or modify it under the terms of "
    "the GNU Lesser General Public License as published by the Free Software Foundation; either "
    "version 2.1 of the License, or (at your option) any later version."
)


def make_block_comment(*paragraphs: str) -> str:
    lines = (line for paragraph in paragraphs for line in textwrap.wrap(paragraph, 50))
    return "\n".join(f" * {line}" for line in lines)


CASES = {
    make_block_comment(BSD_HEADER, BSD_SOURCE_CLAUSE, BSD_BINARY_CLAUSE): (
        ["BSD-2-Clause"],
        "permissive",
    ),
    make_block_comment(
        BSD_HEADER, BSD_SOURCE_CLAUSE, BSD_BINARY_CLAUSE, BSD_ENDORSEMENT_CLAUSE
    ): (["BSD-3-Clause"], "permissive"),
    make_block_comment(
        BSD_HEADER.partition("\n")[2], BSD_BINARY_CLAUSE, BSD_SOURCE_CLAUSE
    ): ([], "unknown"),
    make_block_comment(
        BSD_HEADER.partition("\n")[2],
        BSD_SOURCE_CLAUSE,
        "Pay us first.",
        BSD_BINARY_CLAUSE,
    ): ([], "unknown"),
    make_block_comment(MIT): (["MIT"], "permissive"),
    make_block_comment(LGPL): (["LGPL-2.1"], "weak_copyleft"),
    "// SPDX-License-Identifier: GPL-2.0-only\nint zlib;": (["GPL-2.0"], "copyleft"),
    "Distributed under the GNU Affero General Public Licence.": (["AGPL"], "copyleft"),
    "Released under GPLv3!": (["GPL-3.0"], "copyleft"),
    "Subject to the terms of the Mozilla Public License, v. 2.0.": (
        ["MPL-2.0"],
        "weak_copyleft",
    ),
    "Licensed under the MIT license or Apache 2.0.": (
        ["MIT", "Apache-2.0"],
        "permissive",
    ),
    "Licensed under CC BY-NC-SA 4.0. Code released under the MIT License.": (
        ["CC-BY-NC-SA-4.0", "MIT"],
        "non_commercial",
    ),
    "Available under a Creative Commons Attribution license.": (
        ["CC-BY"],
        "permissive",
    ),
    "RELEASED*** UNDER&&& THE%%% MIT### LICENSE.$$$ more": (["MIT"], "permissive"),
    "© 2021 Example\nAll rights reserved.": (["All-Rights-Reserved"], "proprietary"),
    "This is not licensed under the MIT License.": ([], "none"),
    "The MIT License is a short one.": ([], "none"),
    "He was released under the new law.": ([], "none"),
    "Licensed under the Example Corporate License.": ([], "unknown"),
    make_random_text("long", 60_000)
    + "\nReleased under the MIT License.": (["MIT"], "permissive"),
}


def test_sentence_sequences_are_matched_in_order(spark):
    result_df = scan_licences(make_documents_df(spark, make_docs(CASES)))
    assert_no_python_udfs(result_df)
    actual = {row.doc_id: (row.licences, row.category) for row in result_df.collect()}
    assert actual == dict(enumerate(CASES.values()))


def test_detects_every_grant_phrase_with_every_short_name(spark, monkeypatch):
    verbs = "licensed released distributed available provided published shared".split()
    grants = [f"{verb} under" for verb in (*verbs, "modify it", "to you")]
    grants += ["subject to the terms of", "governed by", "covered by"]
    grants += ["SPDX-License-Identifier:", "Licence:"]
    names = {
        "CC BY-NC 4.0": (["CC-BY-NC-4.0"], "non_commercial"),
        "CC BY-SA 4.0": (["CC-BY-SA-4.0"], "copyleft"),
        "Apache 2.0": (["Apache-2.0"], "permissive"),
        "MIT": (["MIT"], "permissive"),
        "MPL 2.0": (["MPL-2.0"], "weak_copyleft"),
        "EPL 2.0": (["EPL-2.0"], "weak_copyleft"),
        "BSD 3-Clause": (["BSD-3-Clause"], "permissive"),
        "ODbL": (["ODbL-1.0"], "copyleft"),
        "GFDL": (["GFDL"], "copyleft"),
    }
    cases = {
        f"{grant} {name}.": expected
        for grant in grants
        for name, expected in names.items()
    }
    # These pass the document-level keyword prefilter, so only the sentence-level one could skip them.
    cases |= {f"Copyright 2020. {case}": expected for case, expected in cases.items()}
    docs_df = make_documents_df(spark, make_docs(cases))
    prefiltered_results = scan_licences(docs_df).collect()
    actual = {row.doc_id: (row.licences, row.category) for row in prefiltered_results}
    assert actual == dict(enumerate(cases.values()))
    monkeypatch.setattr(licences, "_has_keyword", lambda lowercase_text: F.lit(True))
    assert scan_licences(docs_df).collect() == prefiltered_results


def test_keyword_prefilter_does_not_skip_known_sentences(spark):
    sentences = {
        "This software is provided as is.": "as_is",
        "It may not be used to endorse or promote products derived from this software.": (
            "bsd_endorsement"
        ),
        "You should have received a copy of the GNU FDL.": "gnu_copy",
    }
    rows = (
        scan_licences(make_documents_df(spark, make_docs(sentences)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.sentence_ids for row in rows] == [[name] for name in sentences.values()]
    assert all(
        any(word in pattern for word in KEYWORDS)
        for pattern in SENTENCE_PATTERNS.values()
    )


def test_ties_are_broken_by_rule_order(spark):
    rules = [
        LicenceRule(name, "copyleft", ("bsd_source", "bsd_binary"))
        for name in ("First", "Second")
    ]
    row = scan_licences(
        make_documents_df(
            spark, [make_doc(1, f"{BSD_SOURCE_CLAUSE} {BSD_BINARY_CLAUSE}")]
        ),
        rules,
    ).first()
    assert (row.licences, row.sentence_ids) == (["First"], ["bsd_source", "bsd_binary"])


def test_edge_case_rows_have_no_licence_and_keep_their_columns(spark):
    docs_df = make_documents_df(
        spark, [*make_edge_case_docs(), make_doc(1, "All rights reserved.")]
    )
    assert scan_licences(docs_df).filter("category = 'none'").count() == len(
        make_edge_case_docs()
    )
    assert_same_rows(
        collect_rows(filter_by_category(docs_df, ["none", "permissive"])),
        make_edge_case_docs(),
    )


def test_empty_input_returns_no_rows(spark):
    assert scan_licences(make_documents_df(spark, [])).count() == 0


def test_query_finds_exactly_the_declared_licences(spark, medium_dir):
    statements = {
        "Released under the MIT License.": "MIT",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "All rights reserved.": "All-Rights-Reserved",
    }
    expected = {
        row["doc_id"]: {
            name for line, name in statements.items() if line in row["text"]
        }
        for row in read_stored_rows(medium_dir, "documents")
    }
    report = queries.licence_report(spark, medium_dir).collect()
    assert {row.doc_id: set(row.licences) for row in report} == expected
