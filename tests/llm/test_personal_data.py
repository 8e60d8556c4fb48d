"""Tests that PII rules match reference regexes and bootstrapping finds more spans. All identifiers are synthetic."""

import hashlib
import random
import re

import pyarrow.parquet as pq
import pytest

from studypace.llm.personal_data import (
    KINDS,
    bootstrap,
    find_personal_data,
    mask_personal_data,
)
from studypace.llm.queries import personal_data_spans
from studypace.operators.large_groups import SkewedKeys
from studypace.sources.tables import table_path
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    create_corpus_df,
    make_document,
)
from tests.support import create_df, rows_of

CARD_NUMBER = "4111111111111111"


def passes_luhn(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) << i % 2, 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda value, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value, digits: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value, digits: 14 <= len(digits) <= 19 and passes_luhn(digits),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value, digits: 10 <= len(digits) <= 15,
    ),
}


def plain_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def test_rules_match_reference_regexes(spark):
    rng = random.Random(2)
    parts = [
        *"a1.@+- _(\n😀é",
        "0",
        "25",
        "256",
        "a@b.c",
        "1.2.3.4",
        "0001.",
        CARD_NUMBER,
        "+1 (555) 010-0199",
        "4111-1111 ",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(1500)]
    texts += [None, "", "a@b.c_d@e.f", "+" + "0" * 14, "é a@b.co " * 20_000]
    expected = dict(enumerate(map(plain_spans, texts)))
    # Naive regexes take quadratic time or overflow the stack on these inputs.
    texts += [
        "a" * 300_000 + " @",
        "7" * 300_000,
        "1 " * 100_000,
        "a." * 100_000 + " 1",
    ]
    docs_df = create_corpus_df(
        spark, "documents", [make_document(*row) for row in enumerate(texts)]
    )
    actual = find_personal_data(docs_df, bootstrap(docs_df)).collect()
    assert len(actual) == len(texts)
    for doc_id, spans, *_ in actual:
        assert [span[:3] for span in spans if span.by_rule] == expected.get(
            doc_id, []
        ), texts[doc_id]


@pytest.fixture(scope="module")
def letters(spark):
    local_numbers = [f"555-01{number:02d}" for number in range(20)]
    texts = [f"Please ring +1 202 555 0{number:03d} soon" for number in range(200)]
    texts += [f"Please ring {number} soon" for number in local_numbers] + [
        f"Fax: {number}" for number in local_numbers
    ]
    texts += [f"Badge no. ID-{number:04d}" for number in range(8)] + [
        f"Order {10**6 + n} left" for n in range(30)
    ]
    texts += ["Order +1 202 555 0001 left"] * 300
    cases = {
        -1: "Fax: 555-0188",
        -2: "😀 555-0188, said ID-0007 of order 1000003",
        -3: f"From 10.0.0.254 {CARD_NUMBER}\nto 1.2.3.4@mail.example.org.",
        -4: "ü" * 3000 + " a@b.co " + "ü" * 3000,
        -5: None,
        None: "Nothing here",
    }
    rows = [
        make_document(*row)
        for row in (
            *enumerate(texts),
            *cases.items(),
            (-1, cases[-1]),
            (-1, "Fax: none"),
        )
    ]
    docs_df = create_corpus_df(spark, "documents", rows)
    seeds_df = create_df(
        spark,
        "identifier string, kind string",
        [(f"ID-{number:04d}", "badge") for number in range(7)],
    )
    return docs_df, bootstrap(docs_df, seeds_df)


def test_confidence_propagates_from_seeds_through_patterns_to_unseen_identifiers(
    letters,
):
    patterns = {
        pattern: confidence for pattern, _, confidence in rows_of(letters[1].patterns)
    }
    assert (
        patterns["ring <number>"] > patterns["fax: <number>"] >= 0.7
        and "order <number>" not in patterns
    )
    kinds = dict(rows_of(letters[1].identifiers, "identifier", "kind"))
    assert (
        kinds["555-0100"] == kinds["555-0188"] == "phone"
        and kinds["ID-0007"] == "badge"
        and len(kinds) == 29
    )


def test_masking_replaces_only_detected_spans(letters):
    masked_df = mask_personal_data(*letters)
    rows = (
        masked_df.filter("doc_id < 0 OR doc_id IS NULL")
        .orderBy("doc_id", "text")
        .collect()
    )
    assert [row.text for row in rows] == [
        "Nothing here",
        None,
        "ü" * 3000 + " [EMAIL] " + "ü" * 3000,
        "From [IP] [CARD]\nto [EMAIL].",
        "😀 [PHONE], said [BADGE] of order 1000003",
        *("Fax: [PHONE]", "Fax: [PHONE]", "Fax: none"),
    ]
    assert all(row.n_chars == (row.text and len(row.text)) for row in rows)
    assert_extra_columns_preserved(masked_df, rows)
    assert not re.search(
        "Python|Arrow", masked_df._jdf.queryExecution().executedPlan().toString()
    )


def test_counts_discovered_spans_separately_from_rule_near_misses(letters):
    spans_df = find_personal_data(*letters).filter("doc_id IN (-2, -3, -5)")
    assert rows_of(spans_df, "doc_id", "n_discovered", "n_rescued") == [
        (-5, 0, 0),
        (-3, 0, 1),
        (-2, 2, 0),
    ]


def test_splitting_skewed_patterns_and_identifiers_preserves_matches(
    spark, monkeypatch
):
    monkeypatch.setattr(SkewedKeys, "MIN_SHARE", 2)
    texts = [f"ring +1 202 555 0{number:03d}" for number in range(100)]
    texts += [f"ring 555-01{number:02d}" for number in range(20)]
    texts += [f"{'x' * length} 555-0100" for length in range(1, 31)]
    docs_df = create_corpus_df(
        spark, "documents", [make_document(*row) for row in enumerate(texts)]
    )
    spans_df = find_personal_data(docs_df, bootstrap(docs_df))
    assert rows_of(spans_df, "doc_id", "n_discovered") == [
        (doc_id, int(doc_id >= 100)) for doc_id in range(150)
    ]


def test_confidence_ties_resolve_to_alphabetically_last_kind(spark):
    seeds_df = create_df(
        spark,
        "identifier string, kind string",
        [("ID-0001", "ticket"), ("ID-0001", "badge")],
    )
    result = bootstrap(
        create_corpus_df(spark, "documents", [make_document(1, "See ID-0001")]),
        seeds_df,
    )
    assert rows_of(result.identifiers) == [("ID-0001", "ticket", 1.0)]


def test_query_counts_and_hashes_match_reference_regexes(spark, medium_dir):
    texts = {
        row["doc_id"]: row["text"]
        for row in pq.read_table(table_path(medium_dir, "documents")).to_pylist()
    }
    rows = personal_data_spans(spark, medium_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts) and any(
        row.spans for row in rows
    )
    for row in rows:
        entries = ["{}:{}:{}".format(*span) for span in plain_spans(texts[row.doc_id])]
        assert row.base_sha256 == hashlib.sha256(",".join(entries).encode()).hexdigest()
        assert all(
            row[f"n_{kind}"] == sum(entry.startswith(kind) for entry in entries)
            for kind in KINDS
        )
        assert re.findall(f"(?:{'|'.join(KINDS)})[0-9:]+", row.spans) == entries
        assert row.spans.count("identifier") == row.n_discovered + row.n_rescued
