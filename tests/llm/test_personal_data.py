"""Tests for PII detection and redaction. All addresses, card numbers and identifiers are synthetic."""

import hashlib
import random
import re

from emberline.llm import queries
from emberline.llm.personal_data import (
    Bootstrap,
    find_personal_data,
    redact_personal_data,
)
from emberline.llm.tables import MAX_HOT_KEYS_SETTING
from tests.llm.corpus import (
    create_documents_df,
    to_sorted_tuples,
    make_edge_case_docs,
    generate_text,
    write_corpus,
)
from tests.support import rows_of

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = (
    "ann@mail.example|@|a.b|_|+|-|.| | |\n|😀|é|10.0.0.7|1.2.3.256|0001.2.3.004|4111 1111 1111 1111|"
    "4111-1111-1111-1112|+1 (555) 010-0199|+44 20|(|7|x"
).split("|")


def is_valid(kind: str, value: str) -> bool:
    digits = [int(c) for c in reversed(value) if c.isdigit()]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        luhn_sum = sum(digits[0::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[1::2]
        )
        return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def compute_seed_digest(text: str) -> tuple:
    spans_by_kind = [
        [
            f"{kind}:{m.start()}:{m.end()}"
            for m in re.finditer(pattern, text)
            if is_valid(kind, m[0])
        ]
        for kind, pattern in REFERENCE_PATTERNS.items()
    ]
    serialized_spans = ",".join(span for spans in spans_by_kind for span in spans)
    return (
        *map(len, spans_by_kind),
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
    )


def test_seed_spans_match_reference_patterns(spark, tmp_path):
    rng = random.Random(4)
    docs = [
        (n, "".join(rng.choices(FRAGMENTS, k=12))) for n in range(500)
    ] + make_edge_case_docs()
    docs += [
        (600, "1 " * 40_000),
        (601, "a@b" + ".c" * 20_000),
        (602, "9.9.9.9, " * 5_000),
    ]
    rows = queries.personal_data_spans(
        spark, write_corpus(tmp_path, documents=docs)
    ).collect()
    expected = to_sorted_tuples(
        (doc_id, *compute_seed_digest(text or "")) for doc_id, text in docs
    )
    assert to_sorted_tuples(row[:6] for row in rows) == expected
    for row in rows:
        seed_spans = ",".join(
            span for span in row.spans.split(",") if "identifier" not in span
        )
        assert hashlib.sha256(seed_spans.encode()).hexdigest() == row.base_sha256


def test_bootstrapping_expands_from_seeds_one_hop_at_a_time(spark, configure):
    configure(MAX_HOT_KEYS_SETTING, 3)
    handles = [f"@user_{n}" for n in range(30)]
    phrases = [
        *(f"reach me: p{n}@mail.example" for n in range(300)),
        *(f"reach me: {handle}" for handle in handles),
        *(f"follow {handle}" for handle in [*handles, "@only_followed"]),
        *(f"model XR-{n}000" for n in range(40)),
        "model ann@mail.example",
        "reach me: 4111-1111-1111-1112",
        "reach me: 2024-05-06",
        *["quote bob@mail.example"] * 50,
        "quote AB-123456",
    ]
    texts = [f"{generate_text(n, 4)} {phrase}" for n, phrase in enumerate(phrases)]

    def find_identifier_patterns(hops):
        rows = find_personal_data(
            create_documents_df(spark, enumerate(texts)), Bootstrap(hops)
        ).collect()
        spans = ((texts[row.doc_id], span) for row in rows for span in row.spans)
        return {
            text[s.start : s.end]: s.pattern
            for text, s in spans
            if s.kind == "identifier"
        }

    first_hop_matches = dict.fromkeys(handles, "reach me: <>")
    assert find_identifier_patterns(1) == first_hop_matches
    assert find_identifier_patterns(2) == {
        **first_hop_matches,
        "@only_followed": "follow <>",
    }


def test_labelled_identifiers_are_detected_and_seed_new_patterns(spark):
    api_keys = [f"k{n}x9f3a" for n in range(12)]
    texts = [
        *(f'API_KEY = "{key}"' for key in api_keys),
        *(f"signed with {key}" for key in [*api_keys, "unseen77"]),
        "Passport: X1234567",
        "a token of XR-1000, the token XR-2000 and betoken: XR-3000",
    ]

    def find_identifiers(spec):
        rows = find_personal_data(
            create_documents_df(spark, enumerate(texts)), spec
        ).collect()
        return {
            texts[row.doc_id][span.start : span.end]
            for row in rows
            for span in row.spans
        }

    assert find_identifiers(Bootstrap(hops=2)) == {*api_keys, "unseen77", "X1234567"}
    assert find_identifiers(Bootstrap(hops=1, cues=())) == set()


def test_redaction_replaces_overlapping_spans_once_and_preserves_other_text(spark):
    text = "😀 ann@10.0.0.7 or +1 (555) 010-0199, é 10.1.1.1"
    docs_df = create_documents_df(
        spark, [(1, text), (1, text), *make_edge_case_docs(500)]
    )
    redacted_df = redact_personal_data(docs_df, Bootstrap(hops=1))
    assert redacted_df.dtypes == docs_df.dtypes
    expected = [(1, "😀 <EMAIL> or <PHONE>, é <IP>")] * 2 + make_edge_case_docs(500)
    assert rows_of(redacted_df, "doc_id", "text") == to_sorted_tuples(expected)


def test_redacts_all_ip_addresses_in_long_log(spark):
    lines = [
        f"é😀 {'x' * (n % 700 if n % 50 == 0 else 3)} {{}}\n" for n in range(30_000)
    ]
    log = (
        "".join(line.format(f"10.0.{n % 200}.7") for n, line in enumerate(lines))
        + "10.0.0.1"
    )
    (row,) = redact_personal_data(
        create_documents_df(spark, [(1, log)]), Bootstrap(hops=1)
    ).collect()
    assert row.text.splitlines(True) == [
        *(line.format("<IP>") for line in lines),
        "<IP>",
    ]


def test_empty_corpus_returns_no_rows(spark):
    assert find_personal_data(create_documents_df(spark, [])).collect() == []
