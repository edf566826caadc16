"""All addresses and numbers in these tests are synthetic."""

import random
import re

import pytest

from barvault.llm.boosting import Split
from barvault.llm.pii import SpanModel, find_personal_data, fit_span_model, redact
from barvault.llm.pii_candidates import KINDS
from barvault.llm.pii_examples import generate_synthetic_examples
from tests.llm.corpora import (
    assert_columns_preserved,
    assert_no_python_udfs,
    documents,
    make_df,
    generate_prose,
    to_sorted_tuples,
)

BASE_ONLY_MODEL = SpanModel([], 1.0, dict.fromkeys(KINDS, 1.0))
REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+){3}",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def is_valid(kind, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
    luhn_sum = sum(digits[0::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def reference_base_spans(text):
    return {
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    }


def collect_detected_spans(docs, model):
    rows = find_personal_data(docs, model).collect()
    return {(row.doc_id, *span[:3]) for row in rows for span in row.spans}


def fill_random_digits(template, rng):
    return "".join(
        rng.choice("0123456789") if char == "#" else char for char in template
    )


@pytest.fixture(scope="module")
def model(spark):
    """Return a span model fitted on a corpus that contains no PII."""
    rows = [(n, generate_prose(n, 60)) for n in range(300)]
    return fit_span_model(documents(spark, [*rows, (None, None)]))


def test_base_spans_match_reference_patterns(spark):
    rng = random.Random(0)
    fragments = "a@b.c|_d@e.f|x|@|.|-| | |\n|😀|+|+# (###) ###-####|1#.#.0##.2##".split(
        "|"
    )
    fragments += ["####", "#### #### ", "4111111111111111", "#" * 16]
    texts = [
        fill_random_digits("".join(rng.choices(fragments, k=rng.randrange(25))), rng)
        for _ in range(600)
    ]
    docs = documents(spark, enumerate(texts))
    expected = {
        (n, *span)
        for n, text in enumerate(texts)
        for span in reference_base_spans(text)
    }
    assert {span[1] for span in expected} == set(KINDS)
    assert collect_detected_spans(docs, BASE_ONLY_MODEL) == expected
    assert_no_python_udfs(find_personal_data(docs, BASE_ONLY_MODEL))


def test_long_texts_avoid_stack_overflow_and_quadratic_runtime(spark):
    prefixes = ["7" * 300_000, "x" * 300_000, "1 " * 150_000, "é 10.0.0.1" * 20_000]
    prefixes.append("a@" + "b." * 100_000)
    docs = documents(
        spark, [(n, f"{prefix}, me@example.org") for n, prefix in enumerate(prefixes)]
    )
    span_counts = find_personal_data(docs, fit_span_model(docs)).selectExpr(
        "doc_id", "size(spans)"
    )
    assert dict(span_counts.collect()) == {0: 1, 1: 1, 2: 1, 3: 20_001, 4: 2}


def test_model_fitted_on_labelled_spans_generalizes_to_held_out_documents(spark):
    cases = [
        ("call", "(###) ###-####", "phone"),
        ("or", "###-###-####", "phone"),
        ("invoice", "###-###-####", None),
        ("with", "#### #### #### ###1", "card"),
        ("stamp", "1#############", None),
        ("to", "ann## [at] example [dot] org", "email"),
        ("from", "2001:db8::###a:####", "ip"),
        ("at", "1#:##:##", None),
        ("see", "9##.#.#.#", None),
    ]
    rng, rows, true_spans = random.Random(0), [], set()
    for doc_id in range(1500):
        cue, template, kind = rng.choice(cases)
        prefix = f"{generate_prose(doc_id, 8)} {cue} "
        rows.append(
            (
                doc_id,
                f"{prefix}{fill_random_digits(template, rng)} {generate_prose(-doc_id, 5)}",
            )
        )
        true_spans |= (
            {(doc_id, kind, len(prefix), len(prefix) + len(template))}
            if kind
            else set()
        )
    labels_df = make_df(
        spark, true_spans, doc_id="int64", kind="string", start="int64", end="int64"
    )
    model = fit_span_model(documents(spark, rows[:1000]), labels_df, max_examples=500)
    detected = collect_detected_spans(documents(spark, rows[1000:]), model)
    expected = {span for span in true_spans if span[0] >= 1000}
    assert len(detected & expected) >= 0.98 * len(detected | expected)


def test_model_without_labels_detects_phones_by_context_and_adjacent_card_numbers(
    spark,
):
    rng, rows, expected = random.Random(0), [], set()

    def generate_card_number(valid):
        candidates = (fill_random_digits("#" * 16, rng) for _ in range(1000))
        return next(
            digits for digits in candidates if is_valid("card", digits) == valid
        )

    for n in range(0, 600, 3):
        rows.append((n, f"{generate_card_number(True)} {generate_card_number(False)}"))
        rows.append((n + 1, fill_random_digits("call ###-###-####", rng)))
        rows.append((n + 2, fill_random_digits("part ###-###-#### at 1#:##:##", rng)))
        expected |= {(n, "card", 0, 16), (n + 1, "phone", 5, 17)}
    docs = documents(spark, rows)
    assert collect_detected_spans(docs, BASE_ONLY_MODEL) == set()
    assert collect_detected_spans(docs, fit_span_model(docs)) == expected


def test_redacts_only_pii_in_realistic_sentences(spark, model):
    pii_cases = {
        "call me at (415) 555-2671 today": "call me at <PHONE> today",
        "reach me on 415-555-2671 today": "reach me on <PHONE> today",
        "Front desk: 212.555.0147, open daily.": "Front desk: <PHONE>, open daily.",
        "About your order, call 1-800-555-0199.": "About your order, call <PHONE>.",
        "Joignable au 01 99 00 12 34 le soir": "Joignable au <PHONE> le soir",
        "My mobile is 2025550143": "My mobile is <PHONE>",
        "ask jo.doe [at] example [dot] org first": "ask <EMAIL> first",
        "it is sam at example dot com now": "it is <EMAIL> now",
        "seen from 2001:db8:85a3::8a2e:370:7334 twice": "seen from <IP> twice",
        "it beacons to 203.0.113[.]7 hourly": "it beacons to <IP> hourly",
        "paid with 3782 822463 10005 online": "paid with <CARD> online",
    }
    non_pii_texts = [
        "the train leaves at 12:30:45 today",
        "the score was 10:2:3 then",
        "ISBN 978-3-16-148410-0 is out",
        "invoice 415-555-2671 is overdue",
        "logged at 1700000000123 or 1700000000",
        "born on 01.02.1990 at 09.30",
        "it cost 12 500 000 in 1998-2004",
        "take values[1::2] and look at the dot product",
        "12 eggs @ 0.35 each",
    ]
    expected = pii_cases | {text: text for text in non_pii_texts}
    docs = documents(spark, enumerate(expected))
    redacted = dict(redact(docs, model).select("doc_id", "text").collect())
    assert [redacted[n] for n in range(len(expected))] == list(expected.values())


def test_precision_and_recall_per_kind_on_unseen_contexts(spark, model):
    held_out_docs = documents(
        spark, [(n, generate_prose(n, 60)) for n in range(1000, 1400)]
    )
    examples = generate_synthetic_examples(held_out_docs, min_examples=4000, seed=1)
    true_spans = set(
        map(tuple, examples.dropna().select("doc_id", "kind", "start", "end").collect())
    )
    base_spans = {
        (x.doc_id, *span)
        for x in examples.collect()
        for span in reference_base_spans(x.text)
    }
    detected = collect_detected_spans(examples, model)
    for kind in KINDS:
        predicted, expected = (
            {x for x in spans - base_spans if x[1] == kind}
            for spans in (detected, true_spans)
        )
        assert len(predicted & expected) >= 0.95 * max(
            len(predicted), len(expected), 100
        )


def test_model_uses_context_features_and_per_kind_thresholds(model):
    def get_split_features(tree):
        if not isinstance(tree, Split):
            return set()
        return (
            {tree.feature}
            | get_split_features(tree.low)
            | get_split_features(tree.high)
        )

    own_cue_feature, other_cue_feature = 0, 1
    assert {own_cue_feature, other_cue_feature} <= set().union(
        *map(get_split_features, model.trees)
    )
    assert len(set(model.thresholds.values())) > 1


def test_long_text_is_fully_redacted(spark):
    docs = documents(spark, [(1, "é me@example.org " * 20_000)])
    assert redact(docs, BASE_ONLY_MODEL).first().text == "é <EMAIL> " * 20_000


def test_redaction_handles_edge_cases(spark):
    cases = [
        (1, "﻿😀 me@example.org, é 10.0.0.1", "﻿😀 <EMAIL>, é <IP>"),
        (2, "+1 10.20.30.40 x 4111 1111 1111 1111.", "<PHONE> x <CARD>."),
        *[(None, "a@b.c_d@e.f", "<EMAIL><EMAIL>")] * 2,
        (3, "version 1.2.3.400", "version 1.2.3.400"),
        (4, None, None),
        (5, "", ""),
    ]
    docs = documents(spark, [case[:2] for case in cases])
    redacted = redact(docs, BASE_ONLY_MODEL)
    assert to_sorted_tuples(redacted.select("doc_id", "text")) == to_sorted_tuples(
        x[::2] for x in cases
    )
    assert_columns_preserved(redacted, docs)
    span_counts = find_personal_data(docs, BASE_ONLY_MODEL).selectExpr(
        "doc_id", "size(spans)"
    )
    assert to_sorted_tuples(span_counts) == [
        (1, 2),
        (2, 3),
        (3, 0),
        (4, 0),
        (5, 0),
        (None, 2),
        (None, 2),
    ]


def test_empty_input_returns_base_only_model_and_empty_result(spark):
    docs = documents(spark, [])
    assert fit_span_model(docs) == BASE_ONLY_MODEL
    assert find_personal_data(docs, BASE_ONLY_MODEL).collect() == []
    assert redact(docs, BASE_ONLY_MODEL).collect() == []
