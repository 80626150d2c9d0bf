"""Tests for PII detection and redaction. All addresses, numbers and keys are synthetic."""

import hashlib
import random
import re

from beatledger.llm import queries
from beatledger.llm.personal_data import (
    CREDENTIAL_RECOGNIZERS,
    RECOGNIZERS,
    find_personal_data,
    redact_personal_data,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    assign_doc_ids,
    load_sample_texts,
    write_documents,
)
from tests.support.frames import make_df, table


def extract_digits(text):
    return re.sub("[^0-9]", "", text)


def passes_luhn(number):
    terms = (
        int(digit) * (1 + index % 2)
        for index, digit in enumerate(extract_digits(number)[::-1])
    )
    return sum(sum(divmod(term, 10)) for term in terms) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda m: 12 <= len(extract_digits(m)) <= 19 and passes_luhn(m),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= len(extract_digits(m)) <= 15),
}
FRAGMENTS = [
    *"@.+- ()_%😀é\n09a",
    "a@b.c",
    "1.2.3.4",
    "255.",
    "256.",
    "000000000000001.",
    "4111111111111111",
    "4111 1111 1111 1111",
    "+1 (555) 010-0199",
    "+49.30.1234567",
    "000000000000",
    "x.y",
]


def reference_spans(text):
    matches = [
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, (pattern, is_valid)) in enumerate(REFERENCE_RULES.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return [span for _, _, span in sorted(matches)]


def test_base_spans_match_reference_patterns(spark, sample_data, tmp_path):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 60))) for _ in range(600)
    ]
    texts = assign_doc_ids(
        [
            *EDGE_CASE_TEXTS,
            *random_texts,
            *load_sample_texts(sample_data).values(),
            "a@b.c_d@e.f",
        ]
    )
    results = collect_by_doc_id(
        queries.personal_data_spans(spark, write_documents(tmp_path, texts))
    )
    assert results.keys() == texts.keys()
    for doc_id, text in texts.items():
        spans, row = reference_spans(text), results[doc_id]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        ), text
        assert set(spans) <= set(row.spans.split(","))
        for kind in REFERENCE_RULES:
            assert row[f"n_{kind}"] == sum(span.startswith(kind) for span in spans)


def passes_mod_97(iban):
    rearranged = (iban[4:] + iban[:4]).replace(" ", "")
    return (
        len(rearranged) >= 15
        and int("".join(str(int(char, 36)) for char in rearranged)) % 97 == 1
    )


def test_extra_spans_match_reference_pattern_checksum_and_context_rules(spark):
    validators = {
        "card": passes_luhn,
        "iban": passes_mod_97,
        "ssn": lambda number: all(map(int, number.split("-")))
        and not re.match("666|9", number),
        "secret": bool,
    }
    extra_recognizers = [
        r for r in RECOGNIZERS if r.kind in validators and not r.base
    ] + [CREDENTIAL_RECOGNIZERS[0]]
    fragments = [
        *(
            "DE89370400440532013000",
            "GB82 WEST 1234 5698 7654 32",
            "GB83WEST12345698765432",
        ),
        *(
            "4111111111111111",
            "4111111111111112",
            "123-45-6789",
            "000-45-6789",
            "token: abcdefg",
        ),
        *("SSN", "order", "card", "😀" * 15, "kalumo tisane ripoka lumoti"),
    ]
    rng = random.Random(4)
    texts = {n: "; ".join(rng.choices(fragments, k=n % 9)) for n in range(400)}

    def iter_expected_spans(text, rule):
        matches = list(re.finditer(rule.pattern, text))
        gaps = re.split(rule.pattern, text)
        for match, before, after in zip(matches, gaps, gaps[1:]):
            context = f"{before[-40:]} {after[:20]}".lower()
            positive_cue, negative_cue = (
                re.search(rf"\b({w})\b", context) for w in (rule.signs, rule.doubts)
            )
            score = round(
                rule.score + 0.3 * (bool(positive_cue) - bool(negative_cue)), 2
            )
            if validators[rule.kind](match[0]) and score >= 0.5:
                yield (rule.kind, *match.span(), min(score, 1), False)

    for doc_id, spans in find_personal_data(
        documents(spark, texts), extra_recognizers
    ).collect():
        expected = [
            span
            for rule in extra_recognizers
            for span in iter_expected_spans(texts[doc_id], rule)
        ]
        assert sorted(map(tuple, spans)) == sorted(expected), texts[doc_id]


def test_redaction_respects_validators_and_context(spark):
    cases = {
        "pay GB82 WEST 1234 5698 7654 32 now": "pay <IBAN> now",
        "pay DE89370400440532013000.": "pay <IBAN>.",
        "pay GB83WEST12345698765432": None,
        "Call 555-010-0199 today": "Call <PHONE> today",
        "recall 555-010-0199 today": None,
        "(555) 010-0199": "<PHONE>",
        "invoice (555) 010-0199": None,
        "SSN: 123-45-6789": "SSN: <SSN>",
        "SSN: 000-45-6789 and": None,
        "part 123-45-6789": None,
        "from 2001:db8::8a2e:7334 at 12:30:45": "from <IPV6> at 12:30:45",
        "4111111111111111 5555555555554444": "<CARD> <CARD>",
        "card 4111111111111112": None,
        "version 1.2.3.4": "version <IP>",
        "\ufeff😀 x1.2.3.4@example.org\ufeff é a@b.c": "\ufeff😀 <EMAIL>\ufeff é <EMAIL>",
        **dict.fromkeys(EDGE_CASE_TEXTS),
    }
    texts = assign_doc_ids(list(cases))
    docs = documents(spark, texts)
    redacted_df = redact_personal_data(docs)
    assert redacted_df.columns == docs.columns
    assert dict(table(redacted_df, "doc_id", "text")) == {
        n: cases[t] or t for n, t in texts.items()
    }


def test_context_adjusts_base_span_score_without_dropping_span(spark):
    texts = {1: "version 1.2.3.4", 2: "1.2.3.4", 3: "1.2.3.4 is our server"}
    scores_df = find_personal_data(documents(spark, texts)).selectExpr(
        "doc_id", "spans.score"
    )
    assert table(scores_df) == [(1, [0.3]), (2, [0.6]), (3, [0.9])]


def test_handles_very_long_runs_and_many_spans(spark):
    texts = {
        1: "7" * 300_000,
        2: "1 " * 150_000,
        3: "a" * 300_000 + "@",
        4: "a@" + "b." * 100_000,
    }
    docs = documents(spark, texts | {5: "é a@b.c" * 20_000})
    span_stats_df = find_personal_data(docs).selectExpr(
        "doc_id", "size(spans)", "array_max(spans.end)"
    )
    assert table(span_stats_df)[2:] == [
        (3, 0, None),
        (4, 1, 200_001),
        (5, 20_000, 140_000),
    ]
    redacted_df = redact_personal_data(docs.where("doc_id = 5"))
    assert table(redacted_df, "text") == [("é <EMAIL>" * 20_000,)]


def test_returns_one_row_per_input_row_without_python_udfs_or_shuffle(spark, capsys):
    docs = make_df(
        spark, "doc_id BIGINT, text STRING", [(None, "a@b.c"), (1, None), (1, None)]
    )
    spans_df = find_personal_data(docs)
    assert table(spans_df.selectExpr("doc_id", "size(spans)")) == [
        (None, 1),
        (1, 0),
        (1, 0),
    ]
    generated_df = spark.range(3).selectExpr("id AS doc_id", "string(id) AS text")
    for operator in (find_personal_data, redact_personal_data):
        operator(generated_df).explain()
    assert not re.search("Python|Pandas|Arrow|Exchange", capsys.readouterr().out)
