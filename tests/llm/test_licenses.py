"""Tests for license detection, using fictional repositories and authors."""

import math
import random
import re
import textwrap
from collections import Counter

import pytest

from fleettally.llm.license_templates import TEMPLATES
from fleettally.llm.licenses import UNRECOGNISED, scan_licenses
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_prose, with_conflicting_columns
from tests.support import rows, stages_run

SAMPLE_CODE = "def add(a, b):\n    return a + b\n"


def run_license_scan(spark, files, **options):
    records = [(doc_id, *file) for doc_id, file in enumerate(files)]
    files_df = spark.createDataFrame(
        records, "doc_id long, repo string, path string, text string"
    )
    return scan_licenses(with_conflicting_columns(files_df), **options)


def make_code_with_header(text):
    lines = [
        "Copyright (c) 2020 Example Authors.",
        "All rights reserved.",
        "",
        *text.splitlines(),
    ]
    return "".join(f"# {line}\n" for line in lines) + "\n" + SAMPLE_CODE


def test_detects_notices_anywhere_in_file(spark):
    expected = {
        f"{SAMPLE_CODE}\n{text}\n": name
        for name, texts in TEMPLATES.items()
        for text in texts
    }
    expected |= {
        make_code_with_header(texts[-1]): name for name, texts in TEMPLATES.items()
    }
    expected |= {
        SAMPLE_CODE * 50_000 + "This project is released under the MIT licence.": "MIT",
        "text\nThis work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "You need a license to fish here, and permission from the owner.": None,
        "Licensed under the Example Community License": None,
        **dict.fromkeys(EDGE_CASE_TEXTS),
    }
    actual = rows(
        run_license_scan(spark, [("repo", "a.py", text) for text in expected]),
        "doc_id",
        "license",
    )
    assert actual == list(enumerate(expected.values()))


def test_detects_notice_inline_with_other_text(spark):
    rng = random.Random(36)
    before = generate_prose(rng, 40)
    after = generate_prose(rng, 40)
    minified = "".join(f"function f{n}(a{n}){{return a{n}+{n}}};" for n in range(40))
    notices = {
        "This project is released under the MIT licence.": "MIT",
        "Licensed under the Apache License, Version 2.0": "Apache-2.0",
        "Licensed under the GNU General Public License, v. 3.": "GPL-3.0",
        **{
            TEMPLATES[name][-1]: name
            for name in ("MPL-2.0", "BSD-2-Clause", "BSD-3-Clause")
        },
    }
    expected = {f"{before}. You need a license to fish here. {after}": None}
    for notice, name in notices.items():
        expected[f"{before}. {notice.rstrip('.')}. {after}"] = name
        expected[f"{minified}/*! {notice} */{minified}"] = name
        expected[f"<p>{before}<!-- {notice} -->{after}</p>"] = name
    expected[f"{minified}// SPDX-License-Identifier: ISC"] = "ISC"

    files = [("repo", "a.js", text.replace("\n", " ")) for text in expected]
    assert rows(run_license_scan(spark, files), "doc_id", "license") == list(
        enumerate(expected.values())
    )


def test_matches_multi_paragraph_header_as_single_notice(spark):
    expected = {}
    for name in ("BSD-2-Clause", "BSD-3-Clause"):
        template = " ".join(TEMPLATES[name][-1].split())
        grant, *clauses, disclaimer = re.split(
            r" (?=Redistributions|Neither|This software)", template
        )
        numbered_clauses = [
            f"{number}. {clause}" for number, clause in enumerate(clauses, 1)
        ]
        paragraphs = [
            "Copyright (c) 2020, Example Authors",
            grant,
            *numbered_clauses,
            disclaimer.upper(),
        ]
        for comment_prefix, separator in [("", ""), ("# ", ""), ("// ", "//")]:
            wrapped = [
                textwrap.indent(textwrap.fill(paragraph), comment_prefix)
                for paragraph in paragraphs
            ]
            expected[f"\n{separator}\n".join(wrapped) + f"\n\n{SAMPLE_CODE}"] = name

    actual = rows(
        run_license_scan(spark, [("repo", "a.py", text) for text in expected]),
        "doc_id",
        "license",
    )
    assert actual == list(enumerate(expected.values()))


def test_files_inherit_from_nearest_license_file(spark, tiny_hot_keys):
    cases = [
        (("a", "LICENSE", TEMPLATES["MIT"][-1]), ("MIT", "LICENSE", False)),
        (("a", "main.py", SAMPLE_CODE), ("MIT", "LICENSE", True)),
        (("a", "main.py", SAMPLE_CODE), ("MIT", "LICENSE", True)),
        (("a", "lib/COPYING.txt", "ISC License"), ("ISC", "lib/COPYING.txt", False)),
        (
            ("a", "lib/LICENSE-OTHER", "Ask us."),
            (UNRECOGNISED, "lib/LICENSE-OTHER", False),
        ),
        (("a", "/lib//x/./y/deep.py", None), ("ISC", "lib/COPYING.txt", True)),
        (("a", "library/license.py", SAMPLE_CODE), ("MIT", "LICENSE", True)),
        (("a", "lib/own.py", "# CC BY 4.0"), ("CC-BY-4.0", "lib/own.py", False)),
        (("a", "vendor/licence.md", None), (UNRECOGNISED, "vendor/licence.md", False)),
        (("a", "vendor/x.py", SAMPLE_CODE), (UNRECOGNISED, "vendor/licence.md", True)),
        (("a", "", SAMPLE_CODE), ("MIT", "LICENSE", True)),
        (("a", None, SAMPLE_CODE), (None, None, None)),
        (("b", "main.py", SAMPLE_CODE), (None, None, None)),
        ((None, "LICENSE", "MIT License"), ("MIT", "LICENSE", False)),
        ((None, "main.py", SAMPLE_CODE), (None, None, None)),
    ]
    result_df = run_license_scan(spark, [file for file, _ in cases])
    actual = rows(result_df, "doc_id", "license", "license_path", "inherited")
    assert actual == [(doc_id, *expected) for doc_id, (_, expected) in enumerate(cases)]


def test_cosine_similarity_matches_reference_tf_idf(spark):
    templates = {"Open": ["use it use it freely"], "Shut": ["never use it", "keep out"]}
    passages = [(name, text) for name, texts in templates.items() for text in texts]

    def count_terms(text):
        words = re.findall(r"\w+", text)
        return Counter(words + [" ".join(bigram) for bigram in zip(words, words[1:])])

    def vectorize(text):
        doc_freqs = Counter(
            term for _, passage in passages for term in count_terms(passage)
        )
        idf = {
            term: 1 + math.log((1 + len(passages)) / (1 + n))
            for term, n in doc_freqs.items()
        }
        weights = {
            term: (1 + math.log(n)) * idf.get(term, 1)
            for term, n in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    def cosine_similarity(left, right):
        return sum(
            weight * vectorize(right).get(term, 0)
            for term, weight in vectorize(left).items()
        )

    texts = ["please use it freely freely", "never ever use it", "keep out of use"]
    files = [("repo", "a.txt", text) for text in texts]
    result_df = run_license_scan(
        spark, files, templates=templates, cues=["use"], min_cosine=0.1
    )
    for (_, score, name), text in zip(
        rows(result_df, "doc_id", "cosine", "license"), texts
    ):
        best_match = max(
            (cosine_similarity(text, passage), template_name)
            for template_name, passage in passages
        )
        assert (score, name) == (pytest.approx(best_match[0]), best_match[1])


def test_notice_terms_are_not_shuffled(spark):
    rng = random.Random(7)
    texts = [
        f"license {' '.join(map(str, rng.sample(range(10**6), 2_000)))}"
        for _ in range(20)
    ]
    files = [("repo", "a.txt", text) for text in [*texts, "MIT License"]]
    with stages_run(spark) as stages:
        actual = rows(
            run_license_scan(spark, files, templates={"MIT": ["MIT License"]}),
            "license",
        )
    assert actual == [(None,)] * len(texts) + [("MIT",)]
    assert 0 < max(stage.shuffled for stage in stages) <= 2 * len(files)


def test_empty_input_returns_no_rows(spark):
    assert rows(run_license_scan(spark, [])) == []
