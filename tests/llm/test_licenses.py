import random
import textwrap

import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    collect_by_id,
    make_corpus,
    generate_prose,
    read_stored_rows,
)
from tests.support.frames import rows
from tests.support.sessions import physical_plan
from tidytill.llm import queries
from tidytill.llm.license_templates import FULL_TEXTS, MIT_TEXT, TEMPLATES
from tidytill.llm.licenses import scan_licenses


def test_detects_licenses_in_full_texts_headers_and_sentences(spark):
    header = "".join(f"# {line}\n" for line in MIT_TEXT.splitlines())
    cases = {
        f"Copyright (c) 2020 Nobody\n\n{MIT_TEXT.upper()}": ["MIT"],
        f"{header}#\n{generate_prose(1, 900)}": ["MIT"],
        f"{generate_prose(2, 50)}. Licenced under CC BY-NC 4.0. {generate_prose(3, 50)}": [
            "CC-BY-NC-4.0"
        ],
        f"{generate_prose(4, 50_000)}\nReleased under the GNU General Public License version 2": [
            "GPL-2.0"
        ],
        "// SPDX-License-Identifier: Apache-2.0\nAll rights reserved.": [
            "Apache-2.0",
            "LicenseRef-All-Rights-Reserved",
        ],
        "A driving license is issued under the law, and all seats are reserved.": [],
    }
    actual = collect_by_id(
        scan_licenses(make_corpus(spark, enumerate(cases))), "licenses"
    )
    assert actual == dict(enumerate(cases.values()))


def test_detects_embedded_licenses_regardless_of_formatting(spark):
    bsd = next(template for name, template in TEMPLATES if name == "BSD-3-Clause")
    # The copyright holder is fictitious.
    bsd = " ".join(bsd.split()).replace(
        "the copyright holder nor", "Nobody In Particular Ltd nor"
    )
    paragraphs = "\n\n".join(
        textwrap.fill(f"{sentence}.") for sentence in bsd.split(". ")
    )
    cases = {
        f"All rights reserved.\n\n{paragraphs}\n\n{generate_prose(1, 900)}": "BSD-3-Clause",
        f"{generate_prose(2, 50_000)}\n{textwrap.fill(MIT_TEXT, 40)}\n{generate_prose(3, 300)}": "MIT",
        f"{generate_prose(4, 300)} {f'{MIT_TEXT} ' * 500}": "MIT",
        f"GNU LESSER GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007\n\n{generate_prose(5, 90)}": "LGPL-3.0",
        "We talked about the GNU Lesser General Public License, version 3, all night long.": None,
    }
    actual = collect_by_id(
        scan_licenses(make_corpus(spark, enumerate(cases))), "license"
    )
    assert actual == dict(enumerate(cases.values()))


def test_detects_long_licenses_from_full_text(spark):
    texts = [textwrap.fill(" ".join(text.split()), 200) for text in FULL_TEXTS.values()]
    texts += [
        f"{generate_prose(1, 2000)} {text} {generate_prose(2, 2000)}" for text in texts
    ]
    result_df = scan_licenses(make_corpus(spark, enumerate(texts)).repartition(8))
    actual = collect_by_id(result_df, "license", "dice", "licenses")
    for doc_id, name in enumerate([*FULL_TEXTS] * 2):
        embedded = (
            ["LicenseRef-All-Rights-Reserved"] if name in ("MPL-1.1", "PSF-2.0") else []
        )
        assert actual[doc_id] == (name, 1.0, [*embedded, name])


def test_detects_truncated_and_concatenated_licenses(spark):
    cases = {
        FULL_TEXTS["Apache-2.0"].partition("APPENDIX")[0]: ["Apache-2.0"],
        FULL_TEXTS["LGPL-3.0"].partition("0. Additional")[2]: ["LGPL-3.0"],
        FULL_TEXTS["LGPL-3.0"] + FULL_TEXTS["GPL-3.0"]: ["GPL-3.0", "LGPL-3.0"],
        FULL_TEXTS["GPL-2.0"]
        + FULL_TEXTS["LGPL-2.1"]
        + MIT_TEXT: ["GPL-2.0", "LGPL-2.1", "MIT"],
    }
    texts = [f"{generate_prose(1, 3000)} {' '.join(text.split())}" for text in cases]
    actual = collect_by_id(
        scan_licenses(make_corpus(spark, enumerate(texts)).repartition(4)), "licenses"
    )
    assert actual == dict(enumerate(cases.values()))


def test_detects_wrapped_or_inline_notices_and_titles(spark):
    # These sentences are synthetic.
    cases = {
        "All code under the top folder is released under\nthe MIT License for now.": [
            "MIT"
        ],
        "This work is licensed under the GNU General Public\nLicense, version 3.": [
            "GPL-3.0"
        ],
        "Our maps are licensed under the Apache\nSoftware License, Version 2.0 too.": [
            "Apache-2.0"
        ],
        "Then came Boost Software License - Version\n1.0 - August 17th, 2003 in full.": [
            "BSL-1.0"
        ],
        "This project is licensed under the terms that the two of us once agreed on.": [],
        "Nobody here has ever read the Apache License, Version 2.0 to the very end.": [],
    }
    texts = [
        f"{generate_prose(1, 80)}.\n{text}\n{generate_prose(2, 80)}" for text in cases
    ]
    actual = collect_by_id(
        scan_licenses(make_corpus(spark, enumerate(texts))), "licenses"
    )
    assert actual == dict(enumerate(cases.values()))


@pytest.mark.parametrize("least_dice", [0.5, 0.8])
def test_pruning_preserves_all_matches(spark, least_dice):
    rng, texts = random.Random(1), []
    # Deliberately corrupt the license templates by dropping and adding words.
    for _, template in TEMPLATES * 2:
        rate = rng.random() / 3
        sampled = [word for word in template.split() if rng.random() > rate]
        texts.append(
            " ".join(sampled + generate_prose(rate, int(rate * len(sampled))).split())
        )
    texts += [
        f"{generate_prose(1, 60)} {text} {generate_prose(2, 60)}"
        for text in texts
        if len(text) > 150
    ]
    result_df = scan_licenses(
        make_corpus(spark, enumerate(texts)).repartition(8), least_dice=least_dice
    )
    expected = brute_force.match_licenses(texts, TEMPLATES, least_dice)
    assert collect_by_id(result_df, "license", "dice", "licenses") == dict(
        enumerate(expected)
    )


def test_handles_edge_case_rows_and_ties(spark):
    templates = [("B", "one two three"), ("A", "One, two, three!"), ("C", "wordless")]
    docs = make_corpus(
        spark, [(None, "one two three"), (1, None), (2, ""), (3, "one"), (3, "one")]
    )
    assert rows(scan_licenses(docs, templates)) == [
        (None, "A", 1.0, ["A"]),
        *((doc_id, None, None, []) for doc_id in (1, 2, 3, 3)),
    ]
    assert set(collect_by_id(scan_licenses(docs, []), "license").values()) == {None}
    assert scan_licenses(make_corpus(spark, [])).collect() == []


def test_query_matches_brute_force_without_python_udfs_or_joins(spark, data_root):
    ids, texts = zip(
        *read_stored_rows(data_root / "sf0.01", "documents", "doc_id", "text")
    )
    df = queries.document_licenses(spark, data_root / "sf0.01")
    expected = {
        key: row[:2]
        for key, row in zip(ids, brute_force.match_licenses(texts, TEMPLATES))
    }
    assert (
        collect_by_id(df, "license", "dice") == expected
        and len(set(expected.values())) > 4
    )
    assert not any(
        node in physical_plan(df) for node in ("Python", "Join", "Aggregate")
    )
