"""Test well-formed PII spans against reference regexes and check spans learned by bootstrapping.

All addresses, numbers and handles in these tests are synthetic.
"""

import random
import re

from biotally.llm import personal_data
from tests.helpers import make_df, sort_rows, collect_sorted_rows
from tests.llm.corpora import (
    assert_extra_columns_intact,
    make_documents_df,
    with_clashing_columns,
)


def plain_spans(text):
    def extract_digits(value):
        return [int(char) for char in value if char in "0123456789"]

    def passes_luhn_check(value):
        doubled = [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]
        checksum = sum(
            doubled[d] if i % 2 else d
            for i, d in enumerate(extract_digits(value)[::-1])
        )
        return 13 <= len(extract_digits(value)) <= 19 and checksum % 10 == 0

    detectors = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", passes_luhn_check),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    return sorted(
        (*match.span(), kind)
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    )


def test_well_formed_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    fragments = [*"a_@.+- (😀٣0", "@b.c", "1.", "25", "255.", "0007.", "+1 555 01"]
    fragments.append("4111 1111 1111 1111")
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(1500)]
    rows = personal_data.find_personal_data(
        make_documents_df(spark, list(enumerate(texts)))
    ).collect()
    spans_by_doc = {
        row.doc_id: [span[:3] for span in row.spans if not span.learned] for row in rows
    }
    assert spans_by_doc == dict(enumerate(map(plain_spans, texts)))
    assert {span[2] for spans in spans_by_doc.values() for span in spans} == set(
        personal_data.PII_FORMATS
    )


def learned(spark, texts, **options):
    spans_df = personal_data.find_personal_data(
        make_documents_df(spark, list(enumerate(texts))), **options
    )
    return {
        texts[row.doc_id][span.start : span.end]: span.kind
        for row in spans_df.collect()
        for span in row.spans
        if span.learned
    }


def test_bootstrapping_iteratively_learns_formats_and_patterns(spark):
    local_numbers = [f"(030) 555-{number:04}" for number in range(40)]
    texts = [f"please ring me on +49 30 555 {number:04} today" for number in range(300)]
    texts += [f"ring me on {number}" for number in local_numbers] + [
        f"Fax: {number}" for number in local_numbers
    ]
    texts += ["fax 555/0199"]
    # Negative cases: a context with few seeds among many other numbers, and one with a single duplicated seed.
    texts += [f"order A{number:05}" for number in range(60)]
    texts += [f"order +49 30 555 {number:04}" for number in range(10)]
    texts += ["room +49 30 555 0001"] * 200 + ["room 12345"]
    expected_first_round = dict.fromkeys(local_numbers, "phone")
    assert (
        learned(spark, texts, bootstrap=personal_data.BootstrapConfig(rounds=1))
        == expected_first_round
    )
    assert learned(spark, texts) == {**expected_first_round, "555/0199": "phone"}


def test_learns_new_pii_kind_from_custom_seeds(spark):
    passport_numbers = [f"X{number:07}" for number in range(24)]
    seed_rows = [(number, "passport") for number in passport_numbers[:20]]
    seed_rows += [(None, "passport"), ("v1.2.3", None)]
    seeds_df = make_df(spark, seed_rows, "entity string, kind string")
    texts = [f"passport no. {number}" for number in passport_numbers] + [
        "release v1.2.3"
    ]
    assert learned(spark, texts, seeds=seeds_df) == dict.fromkeys(
        passport_numbers, "passport"
    )


def test_redaction_handles_edge_case_rows(spark):
    pathological_text = (
        "a" * 300_000 + " " + "1" * 300_000 + ".1.1.1 " + "b." * 100_000 + "@ "
    )
    cases = [
        (1, "😀 ann@example.org, 10.0.0.1", "😀 <EMAIL>, <IP>"),
        (1, "😀 ann@example.org, 10.0.0.1", "😀 <EMAIL>, <IP>"),
        (None, "x@10.0.0.1 overlaps", "<EMAIL> overlaps"),
        (2, None, None),
        (3, "", ""),
        (4, pathological_text + "bo@example.org", pathological_text + "<EMAIL>"),
    ]
    docs = with_clashing_columns(make_documents_df(spark, [case[:2] for case in cases]))
    spans_df = personal_data.find_personal_data(docs)
    rows = personal_data.redact_personal_data(docs, spans_df).collect()
    assert sort_rows((row.doc_id, row.text) for row in rows) == sort_rows(
        case[::2] for case in cases
    )
    assert_extra_columns_intact(rows)


def test_empty_corpus_returns_no_spans(spark):
    assert (
        collect_sorted_rows(
            personal_data.find_personal_data(make_documents_df(spark, []))
        )
        == []
    )
