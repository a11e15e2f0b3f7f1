"""Tests that licences are detected at any position and that candidate pruning drops no matches."""

import random
import re
import textwrap
from collections import Counter
from functools import cache
from itertools import pairwise

import pytest

from scholarspark.llm import queries
from scholarspark.llm.license_scan import (
    NOTICE_WORDS,
    PASSAGE_BREAK_PATTERNS,
    read_templates,
    scan_licenses,
)
from scholarspark.llm.license_templates import NO_GRANT, TEMPLATES, TEXTS, FULL_TEXTS
from tests.llm.documents import (
    make_document,
    generate_text,
    read_documents,
    create_df_from_texts,
    write_dataset,
)


@cache
def normalised(text):
    return re.findall(r"[^\W_]+", text.lower().replace("licenc", "licens"))


@cache
def bigrams(text):
    return set(pairwise(normalised(text)))


@cache
def closest_window(text, template):
    """Return the negated Dice coefficient, start and stop of the best-matching template-length sliding window."""
    text_bigrams = list(pairwise(normalised(text)))
    template_bigrams = bigrams(template)
    window_counts = Counter()
    overlap = 0
    scored = []
    width = min(len(normalised(template)) - 1, len(text_bigrams))
    for i, bigram in enumerate(text_bigrams):
        overlap += bigram in template_bigrams and bigram not in window_counts
        window_counts[bigram] += 1
        if i >= width - 1:
            start = i - width + 1
            scored.append(
                (
                    -2 * overlap / (len(window_counts) + len(template_bigrams)),
                    start,
                    i + 2,
                )
            )
            window_counts[text_bigrams[start]] -= 1
            if not window_counts[text_bigrams[start]]:
                del window_counts[text_bigrams[start]]
                overlap -= text_bigrams[start] in template_bigrams
    return min(scored)


def find_window_matches(text, min_dice):
    windows = []
    for name, template in TEMPLATES:
        if bigrams(text) & bigrams(template):
            neg_dice, start, stop = closest_window(text, template)
            if -neg_dice >= (
                1 if len(normalised(template)) <= NOTICE_WORDS else min_dice
            ):
                windows.append(((neg_dice, start - stop, name), start, stop))
    word_matches = list(re.finditer(r"[^\W_İ]*İ|[^\W_]+", text))
    return [
        (
            rank[0],
            rank[2],
            True,
            text[word_matches[start].start() : word_matches[stop - 1].end()],
        )
        for rank, start, stop in windows
        if not any(
            other_rank < rank
            and 2 * (min(stop, other_stop) - max(start, other_start)) > stop - start
            for other_rank, other_start, other_stop in windows
        )
    ]


def brute_force_license_scan(text, min_dice=0.8):
    """Return the licence matches found by scoring every passage and window against every template."""
    text = text or ""
    candidates = find_window_matches(text, min_dice)
    for passage in {
        text,
        *(
            part
            for pattern in PASSAGE_BREAK_PATTERNS
            for part in re.split(pattern, text, flags=re.ASCII)
        ),
    }:
        passage_bigrams = bigrams(passage)
        scored = (
            (
                -2
                * len(passage_bigrams & bigrams(t))
                / (len(passage_bigrams) + len(bigrams(t))),
                name,
                passage,
            )
            for name, t in TEMPLATES
        )
        neg_dice, name, _ = min(scored)
        candidates.append((neg_dice, name, False, passage))
    matches = {}
    for neg_dice, name, _, passage in sorted(candidates):
        if -neg_dice >= min_dice:
            matches.setdefault(name, (name, -neg_dice, passage))
    return sorted(matches.values(), key=lambda match: match[0] == NO_GRANT)


def test_report_matches_brute_force(spark, any_dir):
    expected = []
    for doc_id, text, *_ in read_documents(any_dir):
        matches = brute_force_license_scan(text)
        expected.append(
            (
                doc_id,
                *(matches[0] if matches else [None] * 3),
                [name for name, _, _ in matches],
            )
        )
    assert queries.document_licenses(spark, any_dir).collect() == expected


@pytest.mark.parametrize("min_dice", [0.5, 0.8, 1.0])
def test_pruning_preserves_all_matches(spark, min_dice):
    # The licence texts are deliberately corrupted for this test.
    rng, texts = random.Random(3), []
    for _, license_text in TEXTS * 4 + TEMPLATES[::4]:
        corruption_rate = rng.choice([0, 0.05, 0.1, 0.2])
        words = [
            (
                word
                if rng.random() > corruption_rate
                else rng.choice(["", "zz", f"zz {word}"])
            )
            for word in license_text.split()
        ]
        texts.append(" ".join(words[: round(len(words) * rng.choice([1, 1, 0.7]))]))
    result = scan_licenses(
        create_df_from_texts(spark, texts), min_dice=min_dice
    ).collect()
    assert [row.matches for row in result] == [
        brute_force_license_scan(text, min_dice) for text in texts
    ]


def test_detects_licenses_in_any_position_and_layout(spark):
    full_text = " ".join(dict(TEXTS)["MIT"].split())
    header = textwrap.indent(
        textwrap.fill(" ".join(dict(TEXTS)["GPL-2.0"].split()), 50), "# "
    )
    cases = {
        f"Copyright 2020 Someone\n\n{textwrap.fill(full_text)}": ["MIT"],
        f"# A tool\n#\n{header}\n#\n{generate_text(1)}": ["GPL-2.0"],
        f"{generate_text(2, 30_000)}. RELEASED UNDER THE MIT LICENCE! {generate_text(3)}": [
            "MIT"
        ],
        "Licensed under CC BY-SA 4.0.\nAll rights reserved": [
            "CC-BY-SA-4.0",
            "LicenseRef-All-Rights-Reserved",
        ],
        f"All rights reserved.\n\n{full_text.replace('Software', 'Font', 1)}": [
            "MIT",
            NO_GRANT,
        ],
        "She was released under the terms of her driving license.": [],
        "This work is licensed under the Frobnicator License.": [],
    }
    result = scan_licenses(create_df_from_texts(spark, list(cases))).collect()
    assert [[match.license for match in row.matches] for row in result] == list(
        cases.values()
    )


def test_detects_licenses_within_sentences_and_across_paragraphs(spark):
    # The notices and copyright holders are fictional test data.
    bsd_2_clause, bsd_3_clause = (
        re.sub(r"(?<=[a-z][.:])\s+", "\n\n", dict(TEXTS)[f"BSD-{n}-Clause"])
        for n in (2, 3)
    )
    lgpl_body = FULL_TEXTS["LGPL-3.0"].split("\n", 2)[2]
    cases = {
        "İzmir's software is Released under the MIT Licence, as before.": ["MIT"],
        "This software is released under the MIT License.": ["MIT"],
        "Copyright 2020 Acme Ltd, all rights reserved.": [NO_GRANT],
        f"{bsd_2_clause}\n\n{generate_text(8, 300)}": ["BSD-2-Clause"],
        f"{generate_text(9, 300)} {bsd_2_clause.replace('copyright holder', 'author')} {generate_text(8, 300)}": [
            "BSD-2-Clause"
        ],
        f"{generate_text(9, 300)} {bsd_3_clause} {generate_text(8, 300)}": [
            "BSD-3-Clause"
        ],
        f"{bsd_3_clause} {generate_text(8, 300)} {bsd_2_clause}": [
            "BSD-2-Clause",
            "BSD-3-Clause",
        ],
        f"{generate_text(9, 2_000)}\n{lgpl_body}{generate_text(8, 2_000)}": [
            "LGPL-3.0"
        ],
        "As far as we know this work is licensed under the Frobnicator License and no other.": [],
    }
    result = scan_licenses(create_df_from_texts(spark, list(cases))).collect()
    assert [[match.license for match in row.matches] for row in result] == list(
        cases.values()
    )
    assert result[0].matches == [("MIT", 1.0, "Released under the MIT Licence")]
    assert [row.matches for row in result] == [
        brute_force_license_scan(text) for text in cases
    ]


def test_distinguishes_long_licenses_by_heading(spark):
    headings = {
        "Apache-2.0": "   Apache License\n   Version 2.0, January 2004\n   http://www.apache.org/licenses/",
        "GPL-3.0": "   GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007",
        "LGPL-3.0": "   GNU LESSER GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007",
        "LGPL-2.0": "   GNU LIBRARY GENERAL PUBLIC LICENSE\r\n   Version 2, June 1991",
    }
    result = scan_licenses(
        create_df_from_texts(
            spark,
            [
                f"{heading}\n\n{generate_text(4, 2_000)}"
                for heading in headings.values()
            ],
        )
    )
    assert [names for (names,) in result.select("matches.license").collect()] == [
        [name] for name in headings
    ]


@pytest.mark.parametrize("title_lines", [0, 2], ids=["with_title", "without_title"])
def test_detects_long_licenses_by_body_without_blank_lines(
    spark, tmp_path, title_lines
):
    names = """Apache-2.0 Artistic-1.0-Perl BSL-1.0 CC-BY-SA-4.0 CC0-1.0 GFDL-1.2 GFDL-1.3 GPL-1.0 GPL-2.0 GPL-3.0 ISC
        LGPL-2.0 LGPL-2.1 LGPL-3.0 MPL-1.1 MPL-2.0 PSF-2.0 Unlicense""".split()
    texts = [
        "\n".join([*filter(str.strip, FULL_TEXTS[name].splitlines())][title_lines:])
        for name in names
    ]
    data_dir = write_dataset(
        tmp_path, [make_document(n, text) for n, text in enumerate(texts)]
    )
    assert [
        row.license for row in queries.document_licenses(spark, data_dir).collect()
    ] == names


def test_reads_full_license_templates_from_directory(spark, tmp_path, monkeypatch):
    # These licences are fictional test data.
    license_texts = {
        "First-1.0": generate_text(5, 3_000),
        "Second-2.0+": generate_text(6, 300),
    }
    for name, license_text in license_texts.items():
        (tmp_path / f"{name}.txt").write_text(license_text)
    (tmp_path / "index.json").write_text("{}")
    templates = read_templates(spark, str(tmp_path))
    assert templates == list(license_texts.items())

    texts = [
        f"{generate_text(7, 200)}\n{generate_text(5, 2_800)}",
        generate_text(6, 300).upper(),
        generate_text(5, 1_000),
    ]
    result = scan_licenses(
        create_df_from_texts(spark, texts), templates=templates
    ).collect()
    assert [row.license for row in result] == [*license_texts, None]

    monkeypatch.setattr("scholarspark.llm.license_scan.MAX_TEMPLATE_BYTES", 1_000)
    with pytest.raises(ValueError, match="bytes of templates"):
        read_templates(spark, str(tmp_path))


def test_custom_templates_and_tie_breaking(spark):
    templates = [
        ("b", "do as you please"),
        ("a", "Do as you please!"),
        ("too short", "word"),
    ]
    result = scan_licenses(
        create_df_from_texts(spark, ["do as you please", "word"]), templates=templates
    )
    assert result.select("license", "dice").collect() == [("a", 1.0), (None, None)]
