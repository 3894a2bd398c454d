"""Tests for licence signatures and resolving overlapping detections, using synthetic notices."""

import random
import re
from re import _parser as regex_parser

from tests.llm.brute_force import ascii_lower
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    load_sample_texts,
    with_conflicting_columns,
)
from tests.plans import executed_plan
from tidelex.llm import queries
from tidelex.llm.license_signatures import SIGNATURES, Signature
from tidelex.llm.licenses import WORD, scan_licenses

NOTICES = {
    "Released under the MIT\nLicense.": ["mit"],
    "Licensed under the Apache License, Version 2.0 (the 'License')": ["apache-2.0"],
    "the GNU Lesser General Public License, version 2.1": ["lgpl-2.1"],
    "the GNU Affero General Public License": ["agpl"],
    "GNU General Public License as published by the Free Software Foundation; either version 2 "
    "of the License, or (at your option) any later version.": ["gpl-2.0-or-later"],
    "// SPDX-License-Identifier: GPL-3.0-or-later": ["gpl-3.0-or-later"],
    "Licensed under CC BY-NC 4.0. All rights reserved.": [
        "all-rights-reserved",
        "cc-by-nc-4.0",
    ],
    "https://creativecommons.org/licenses/by-nc-sa/4.0/": ["cc-by-nc-sa-4.0"],
    "Creative Commons Attribution-ShareAlike 3.0 Unported": ["cc-by-sa-3.0"],
    "Dual-licensed: BSD 3-Clause or GPLv2.": [
        "bsd-3-clause",
        "dual-licensed",
        "gpl-2.0",
    ],
    "Tous droits réservés.": ["all-rights-reserved"],
    "Submit license forms to the general public. Er kam mit Lizenz. An Apache helicopter.": [],
}


def generate_matching_string(parsed_pattern, rng: random.Random) -> str:
    """Generate a random string that matches a parsed regex."""
    generators = {
        "LITERAL": chr,
        "RANGE": lambda bounds: chr(rng.randint(*bounds)),
        "CATEGORY": lambda _: "x",
        "IN": lambda options: generate_matching_string([rng.choice(options)], rng),
        "BRANCH": lambda branch: generate_matching_string(rng.choice(branch[1]), rng),
        **dict.fromkeys(
            ["MAX_REPEAT", "MIN_REPEAT"],
            lambda repeat: generate_matching_string(repeat[2], rng)
            * rng.randint(repeat[0], min(repeat[1], 2)),
        ),
    }
    return "".join(generators[str(opcode)](value) for opcode, value in parsed_pattern)


def test_every_signature_is_detected_and_passes_keyword_prefilter(spark):
    rng, rows = random.Random(0), []
    for rank, signature in enumerate(SIGNATURES):
        examples = [
            generate_matching_string(regex_parser.parse(signature.pattern), rng)
            for _ in range(40)
        ]
        for example in examples:
            assert re.findall(WORD, example) == example.split(" "), signature
            assert set(signature.keywords) & set(example.split()), (signature, example)
        rows.append((rank, f"Note: {examples[0].replace(' ', ' - ')}."))
    assert len(rows) > 250
    for rank, row in collect_by_id(scan_licenses(documents(spark, rows))).items():
        assert any((d.rank, d.start) == (rank, 1) for d in row.detections), row.text


def test_notices_get_most_specific_label(spark):
    docs = with_conflicting_columns(
        documents(spark, [(None, text) for text in NOTICES] * 2)
    )
    rows = scan_licenses(docs).collect()
    assert [(row.text, row.licenses) for row in rows] == list(NOTICES.items()) * 2
    assert all((0 < row.score <= 1) == bool(row.licenses) for row in rows)


def test_pattern_gap_matches_long_clause_but_not_unrelated_text(spark):
    ebook_template = "This eBook is for the use of anyone anywhere {} at no cost."
    notices = {
        ebook_template.format(""): ["gutenberg"],
        ebook_template.format(
            "in the United States and\nmost other parts of the world"
        ): ["gutenberg"],
        "No part of this book, including its cover, its maps, its tables and all of its "
        "photographs, may be reproduced.": ["proprietary"],
        "Unauthorized copying of this file or of any part of it, via any medium, is strictly "
        "prohibited.": ["proprietary"],
        f"No part of this {'long story ' * 30}may be reproduced.": [],
    }
    rows = scan_licenses(documents(spark, list(enumerate(notices)))).collect()
    assert {row.text: row.licenses for row in rows} == notices


def test_span_containment_takes_precedence_over_signature_rank(spark):
    patterns = {
        "inner": "b c",
        "early": "d e",
        "outer": "a b c",
        "late": "e f",
        "twin": "a b c",
    }
    signatures = [
        Signature(name, 1.0, (text[0],), text) for name, text in patterns.items()
    ]
    row = scan_licenses(
        documents(spark, [(1, "a b c d e f, b c, e f")]), signatures
    ).first()
    unsuppressed = [
        (d.label, d.start, d.end) for d in row.detections if not d.suppressed
    ]
    assert unsuppressed == [
        ("outer", 0, 3),
        ("early", 3, 5),
        ("inner", 6, 8),
        ("late", 8, 10),
    ]
    assert len(row.detections) == 7


def test_license_report_counts_base_phrases_without_shuffle(
    spark, small_data, tmp_path
):
    texts = [
        *EDGE_CASE_TEXTS,
        *NOTICES,
        *load_sample_texts(small_data).values(),
        "MIT_license " * 20_000,
    ]
    texts += [
        "MİT license, mit licenseé, mit\xa0license",
        "mit mit license\x00apache license",
    ]
    documents(spark, list(enumerate(texts))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    report_df = queries.license_report(spark, str(tmp_path))
    rows_by_id = collect_by_id(report_df)
    phrases = {
        "mit license": "mit",
        "apache license": "apache",
        "general public license": "gpl",
    }
    for doc_id, text in enumerate(texts):
        words = re.findall(WORD, ascii_lower(text))
        matches = {
            start: label
            for phrase, label in phrases.items()
            for start in range(len(words))
            if words[start : start + phrase.count(" ") + 1] == phrase.split()
        }
        first = min(matches, default=None)
        last = max(matches, default=None)
        labels = ",".join(sorted(set(matches.values())))
        assert rows_by_id[doc_id][1:6] == (
            len(words),
            len(matches),
            first,
            last,
            labels,
        )
        assert set(matches.values()) <= set(rows_by_id[doc_id].labels.split(","))
    assert not re.search("Exchange|Python|Arrow", executed_plan(report_df))
