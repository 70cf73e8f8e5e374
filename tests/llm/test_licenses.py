"""Test license detection on synthetic repositories."""

import math
import re
from collections import Counter

from tests.builders import to_multiset, spy_on_writes
from tests.llm.corpora import assert_native, make_corpus, random_text
from tradevet.llm.license_templates import ALL_RIGHTS_RESERVED
from tradevet.llm.licenses import UNRECOGNISED, scan_licenses

FILES_SCHEMA = "doc_id LONG, repository STRING, path STRING, text STRING"
APACHE_HEADER = """/*
 * Copyright 2020 Example Ltd. All rights reserved.
 *
 * Licensed under the Apache License, Version 2.0 (the "License");
 * you may not use this file except in compliance with the License.
 */
int main() {}
"""
GPL_HEADER = """# Frobnicator is free software; you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation; either version 2 of the License, or
# (at your option) any later version.
"""

# Each case is (repository, path, text, expected license, file the license is inherited from).
CASES = [
    ("a", "LICENSE.md", "The MIT License (MIT)", "MIT", None),
    ("a", "main.py", "print()", "MIT", "LICENSE.md"),
    ("a", "main.py", "print()", "MIT", "LICENSE.md"),
    ("a", "license.py", "check a driving license", "MIT", "LICENSE.md"),
    ("a", "src/a.c", APACHE_HEADER, "Apache-2.0", None),
    ("a", "src/deep/b.c", None, "MIT", "LICENSE.md"),
    (
        "a",
        "lib/COPYING",
        "GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007",
        "GPL-3.0",
        None,
    ),
    ("a", "./lib//x/y/z.c", "", "GPL-3.0", "lib/COPYING"),
    ("a", "lib/old.py", GPL_HEADER, "GPL-2.0", None),
    ("a", "library/z.c", "", "MIT", "LICENSE.md"),
    ("a", "vendor/LICENCE", "Released under the Zorblax License.", UNRECOGNISED, None),
    ("a", "vendor/v.c", "", UNRECOGNISED, "vendor/LICENCE"),
    ("a", None, "no path", None, None),
    ("b", "main.py", "print()", None, None),
    (
        "b",
        "closed.txt",
        "(c) 2021 Example Ltd. All rights reserved.",
        ALL_RIGHTS_RESERVED,
        None,
    ),
    (
        "b",
        "long.txt",
        f"{random_text(1, 100_000)}\nLicensed under CC BY-NC 4.0.",
        "CC-BY-NC-4.0",
        None,
    ),
    ("b", "free.txt", "Licensed under CC BY 4.0", "CC-BY-4.0", None),
    ("b", "tag.rs", "// SPDX-License-Identifier: BSD-3-Clause", "BSD-3-Clause", None),
    (None, "LICENSE-MIT", "MIT License", "MIT", None),
    (None, "LICENSE-ISC", "ISC License", "ISC", None),
    (None, "COPYING", None, UNRECOGNISED, None),
    (None, "x", "", "ISC", "LICENSE-ISC"),
]


def test_detects_declared_and_inherited_licenses(cluster_like):
    files_df = make_corpus(
        cluster_like, [(None, *case[:3]) for case in CASES], FILES_SCHEMA
    )
    with spy_on_writes(assert_native):
        result_df = scan_licenses(files_df)
    assert_native(result_df)
    expected = [(*case[:2], *case[3:]) for case in CASES]
    assert to_multiset(
        result_df, "repository", "path", "license", "inherited_from"
    ) == to_multiset(expected)


def test_similarity_matches_tf_idf_cosine(spark):
    templates = [("A", "alpha licence grant"), ("B", "beta licence")]
    texts = ["alpha alpha licence extra", "grant extra", "beta"]

    def vectorize(text):
        def compute_weight(term, count):
            doc_freq = sum(term in doc.split() for doc in texts)
            template_freq = sum(term in template.split() for _, template in templates)
            template_idf = 1 + math.log(3 / (template_freq + 1)) if template_freq else 1
            return (
                (1 + math.log(count))
                * (1 + math.log(4 / (doc_freq + 1)))
                * template_idf
            )

        weights = {
            t: compute_weight(t, n)
            for t, n in Counter(re.findall(r"\w+", text)).items()
        }
        return {
            term: value / math.hypot(*weights.values())
            for term, value in weights.items()
        }

    def cosine_similarity(text, template):
        text_vec = vectorize(text)
        template_vec = vectorize(template)
        return round(
            sum(value * template_vec.get(term, 0) for term, value in text_vec.items()),
            6,
        )

    files_df = make_corpus(
        spark,
        [(n, "r", f"{n}.txt", text) for n, text in enumerate(texts)],
        FILES_SCHEMA,
    )
    matches_df = scan_licenses(files_df, templates, 0.5).dropna(subset="license")
    best_matches = [
        max((cosine_similarity(text, template), name) for name, template in templates)
        for text in texts
    ]
    expected = [
        (n, name, score) for n, (score, name) in enumerate(best_matches) if score >= 0.5
    ]
    assert len(expected) == 3 and to_multiset(
        matches_df, "doc_id", "license", "similarity"
    ) == to_multiset(expected)


def test_notice_without_license_keyword_overrides_inherited_license(spark):
    cases = [
        ("LICENSE", "MIT License", "MIT", None),
        ("a.py", "# Released under the GPLv3\nprint()", "GPL-3.0", None),
        ("b.c", "// Distributed under the terms of the GPLv2", "GPL-2.0", None),
        (
            "c",
            "Creative Commons Attribution-NonCommercial 4.0 International",
            "CC-BY-NC-4.0",
            None,
        ),
        ("d.py", "print()", "MIT", "LICENSE"),
        ("e.txt", "Komm mit! Mit dem.", "MIT", "LICENSE"),
        ("f.js", "// MIT", "MIT", None),
        ("g.yaml", "license: mit", "MIT", None),
        ("h.txt", "KOMM!! MIT!! UNS!!", "MIT", "LICENSE"),
        ("i.txt", "THE MIT LICENSE", "MIT", None),
    ]
    result_df = scan_licenses(
        make_corpus(spark, [(None, "r", *case[:2]) for case in cases], FILES_SCHEMA)
    )
    expected = [(case[0], *case[2:]) for case in cases]
    assert to_multiset(result_df, "path", "license", "inherited_from") == to_multiset(
        expected
    )


def test_template_matches_without_highest_weighted_term(spark):
    files_df = make_corpus(
        spark, [(1, "r", "a", "Intro. One two three four 5.0. End.")], FILES_SCHEMA
    )
    result_df = scan_licenses(files_df, [("A", "rarest one two three four 5")])
    assert to_multiset(result_df, "license") == to_multiset(["A"])


def test_empty_input(spark):
    assert scan_licenses(make_corpus(spark, [], FILES_SCHEMA)).isEmpty()
