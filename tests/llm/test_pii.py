"""All addresses, numbers and account names in these tests are synthetic."""

import hashlib
import re
import time

from hypothesis import given, settings
from hypothesis import strategies as st

from spokeflow.llm import identifiers, jobs
from spokeflow.llm.pii import (
    bootstrap_instances,
    find_personal_data,
    redact_personal_data,
)
from spokeflow.llm.tables import read_table
from tests.llm.corpus import by_id, documents, prose


def digits(text):
    return [int(c) for c in text if c.isdigit()]


def passes_luhn(text):
    reversed_digits = digits(text)[::-1]
    return (
        sum(reversed_digits[::2])
        + sum(2 * d - 9 * (d > 4) for d in reversed_digits[1::2])
    ) % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda m: max(map(int, m.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda m: 16 <= len(digits(m)) <= 19 and passes_luhn(m),
    ),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
}
FRAGMENTS = [
    "a",
    "é",
    "@",
    ".",
    "_",
    "-",
    "+",
    " ",
    "(",
    "0",
    "1",
    "25",
    "256",
    "b.c",
    "1.2.3",
    "4111",
    "1111 1111",
]


def find_reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def find_pii_strings(docs, **options):
    texts = dict(docs["doc_id", "text"].collect())
    rows = by_id(find_personal_data(docs, **options))
    return {
        i: [(span.kind, texts[i][span.start : span.end]) for span in row.spans]
        for i, row in rows.items()
    }


@settings(max_examples=1500, deadline=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from([*FRAGMENTS, "x@y.z", "4111-1111-1111-1111", "+1 (555) 01"]),
        max_size=20,
    ).map("".join)
)
def test_formatted_spans_match_reference_regexes(text):
    assert list(identifiers.find_formatted_spans(text)) == find_reference_spans(text)


def test_long_repetitive_input_avoids_quadratic_runtime():
    start_time = time.process_time()
    for text in (
        "a" * 300_000 + "@",
        "1" * 300_000,
        "0" * 300_000 + ".1.1.1",
        "+1" + " " * 300_000,
        "@a" * 150_000,
    ):
        identifiers.mentions(text)
    assert time.process_time() - start_time < 10


def test_job_hashes_and_reports_all_formatted_spans(spark, sample_dir):
    docs = by_id(read_table(spark, sample_dir, "documents"))
    results = by_id(jobs.personal_data(spark, sample_dir))
    assert results.keys() == docs.keys()
    for doc_id, row in results.items():
        spans = find_reference_spans(docs[doc_id].text)
        serialized = ",".join("{}:{}:{}".format(*span) for span in spans)
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS
        )
        assert row.base_sha256 == hashlib.sha256(
            serialized.encode()
        ).hexdigest() and row.spans.startswith(serialized)
        assert re.search("[0-9@]", docs[doc_id].text) or not row.spans


def test_bootstrapping_learns_new_patterns_from_discovered_identifiers(spark):
    seeded = [
        f"{prose(n, 8)} Contact me at user{n}@example.com {prose(-n, 8)}"
        for n in range(300, 460)
    ]
    handles = [
        f"{prose(n, 8)} Contact me at gamer_{n} {prose(-n, 8)}" for n in range(81, 89)
    ]
    reused = [
        f"{prose(n + 99, 8)} My handle is gamer_{n} {prose(-n - 99, 8)}"
        for n in range(81, 89)
    ]
    others = [
        "😀 My handle is zed_0042, thanks",
        "We bought part XK-20391 in 2019",
        "The code ISO-8601 is fine",
    ]
    matches = find_pii_strings(documents(spark, others + handles + reused + seeded))
    assert [matches[i] for i in range(4)] == [
        [("identifier", "zed_0042")],
        [],
        [],
        [("identifier", "gamer_81")],
    ]


def test_learns_patterns_from_explicit_seeds_but_not_duplicate_texts(spark):
    texts = (
        [f"patient number PN-{n:04d}" for n in range(7)]
        + ["see AB-12345"]
        + ["see a@example.com"] * 50
    )
    seeds = spark.createDataFrame(
        [(f"PN-{n:04d}",) for n in range(6)] + [(None,)], "instance string"
    )
    matches = find_pii_strings(documents(spark, texts), seeds=seeds)
    assert (matches[6], matches[7]) == ([("identifier", "PN-0006")], [])


def test_confidence_decays_with_each_generation(spark):
    edges = [("p", f"seed{n}") for n in range(18)] + [
        ("p", "new"),
        ("q", "seed0"),
        ("q", "stranger"),
    ]
    edges = spark.createDataFrame(edges, "pattern string, instance string")
    instances = bootstrap_instances(
        edges, edges.filter("instance LIKE 'seed%'").select("instance")
    )
    assert instances.filter("generation > 0").collect() == [("new", 0.9 * 0.95, 1)]


def test_redaction_tags_spans_merges_overlaps_and_preserves_other_text(spark):
    texts = [
        "é Mail jo@example.org or call +1 (555) 010-9999.",
        "root@10.0.0.1: 4111 1111 1111 1111",
        "No. 2.0",
        None,
    ]
    redacted = by_id(
        redact_personal_data(documents(spark, texts), length_column="n_chars")
    )
    expected = ["é Mail [EMAIL] or call [PHONE].", "[EMAIL]: [CARD]", "No. 2.0", None]
    assert [(redacted[i].text, redacted[i].n_chars) for i in range(4)] == [
        (t, len(t or "")) for t in expected
    ]
