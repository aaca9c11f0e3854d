import random

import pytest

from tests.llm.corpus import (
    alphanumeric_words,
    assert_same_rows,
    generate_text,
    table,
    with_edge_case_rows,
)
from tillroll.llm.licenses import LICENSE_NAMES, NOTICE_TEMPLATES, scan_licenses


def brute_force_license_scan(text, templates=NOTICE_TEMPLATES, percent=85):
    """Return a text's word count, license mentions and notices by comparing every line with every template."""
    words = alphanumeric_words(text)
    tokenized_names = [
        (label, alphanumeric_words(name)) for label, name in LICENSE_NAMES
    ]
    mentions = [
        (start, label)
        for label, name in tokenized_names
        for start in range(len(words))
        if words[start : start + len(name)] == name
    ]
    notices = set()
    for line_number, line in enumerate((text or "").split("\n")):
        for label, template in templates:
            template_words = set(alphanumeric_words(template))
            if 100 * (
                overlap := len(template_words.intersection(alphanumeric_words(line)))
            ) >= percent * len(template_words):
                notices.add((line_number, label, overlap / len(template_words)))
    return len(words), sorted(mentions), sorted(notices)


def test_mentions_and_notices_match_brute_force_on_edge_cases(spark):
    rows = with_edge_case_rows(
        [
            f"{generate_text(1, 20)}\nReleased under the MIT License.\nSee the mit-license, or CC BY-NC 4.0",
            "The GNU General\nPublic License",
            "Permission is granted, free of charge, to any person obtaining a copy of this software and "
            "associated files",
            "permit license, cc byé, apache licensed",
            f"{generate_text(2, 50_000)}\nALL RIGHTS RESERVED cc by",
        ]
    )
    assert_same_rows(
        scan_licenses(table(spark, rows)),
        [(doc_id, *brute_force_license_scan(text)) for doc_id, text in rows],
    )


@pytest.mark.parametrize("percent", [50, 80])
def test_candidate_filters_have_no_false_negatives(spark, large_data_plans, percent):
    rng = random.Random(percent)

    def generate_line(vocab_size):
        return " ".join(
            f"w{int(vocab_size * rng.random() ** 2)}" for _ in range(rng.randint(1, 16))
        )

    templates = [(f"t{index}", generate_line(30)) for index in range(15)]
    rows = [
        (doc_id, "\n".join(generate_line(24) for _ in range(4))) for doc_id in range(80)
    ]
    result = scan_licenses(table(spark, rows), templates, threshold=percent / 100)
    assert_same_rows(
        result,
        [
            (doc_id, *brute_force_license_scan(text, templates, percent))
            for doc_id, text in rows
        ],
    )


def test_paragraph_mode_detects_line_wrapped_notice(spark):
    docs = table(spark, [(1, "Title\n \nAll rights\nreserved")])
    assert_same_rows(
        scan_licenses(docs, block="paragraph"),
        [(1, 4, [], [(1, "all-rights-reserved", 1.0)])],
    )


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(table(spark, [])).count() == 0
