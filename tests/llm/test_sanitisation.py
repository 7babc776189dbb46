"""Test identifier detection against reference regexes, and disclosure against reference counts.

All addresses, numbers and names in this file are synthetic.
"""

import hashlib
import math
import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from foldwise.llm import queries
from foldwise.llm.identifiers import IDENTIFIER_KINDS, find_identifiers
from foldwise.llm.sanitisation import sanitise
from tests.llm.corpus import create_documents_df, generate_text

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
NUMBERS = ["255", "256.", "1.2.3.", "0007", "4111 1111 1111 1111", "+1 55501", "٣"]
TEXT_FRAGMENTS = [*"a_@.-+ (é0", "b.c", *NUMBERS]


def is_valid_identifier(kind: str, value: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
    passes_luhn = (
        sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(digits)) % 10
        == 0
    )
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        return 14 <= len(digits) <= 19 and passes_luhn
    return kind == "email" or 10 <= len(digits) <= 15


def plain_identifiers(text: str) -> list[tuple]:
    matches = [
        (kind, m)
        for kind, pattern in PATTERNS.items()
        for m in re.finditer(pattern, text)
    ]
    spans = [
        (kind, *match.span())
        for kind, match in matches
        if is_valid_identifier(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def reference_sensitive_spans(texts: list[str]) -> list[list[tuple]]:
    """Return each text's identifier spans, plus terms whose disclosure of an identifier exceeds 0.9."""
    spans = list(map(plain_identifiers, texts))
    non_identifier_words = []
    mentions = []
    words = [list(re.finditer(r"[^\W_]+", text.lower())) for text in texts]
    context_pairs = set()
    for text, doc_spans, matches in zip(texts, spans, words):
        non_identifier_words.append(
            [
                m
                for m in matches
                if all(m.end() <= a or m.start() >= b for _, a, b in doc_spans)
            ]
        )
        mentions.append(set())
        for _, start, end in doc_spans:
            before = [m[0] for m in non_identifier_words[-1] if m.start() < start][-10:]
            after = [m[0] for m in non_identifier_words[-1] if m.start() > start][:10]
            entity = text[start:end].lower()
            context_pairs |= {(entity, term) for term in [*before, *after]}
            mentions[-1] |= {(entity, None), *((entity, m[0]) for m in matches)}
    term_counts = Counter(term for matches in words for term in {m[0] for m in matches})
    pair_counts = Counter(pair for pairs in mentions for pair in pairs)
    for doc_spans, matches, pairs in zip(spans, non_identifier_words, mentions):
        information_content = {
            entity: math.log(len(texts) / pair_counts[entity, None])
            for entity, _ in pairs
        }
        disclosing_terms = {
            term
            for entity, term in pairs
            if (entity, term) in context_pairs or pair_counts[entity, term] >= 2
            if term
            and math.log(term_counts[term] / pair_counts[entity, term])
            < 0.1 * information_content[entity]
        }
        doc_spans += [("term", *m.span()) for m in matches if m[0] in disclosing_terms]
    return [sorted(doc_spans, key=lambda span: span[1]) for doc_spans in spans]


def listed(spans) -> str:
    return ",".join("{}:{}:{}".format(*span) for span in spans)


@settings(max_examples=1500, deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=5, max_size=40).map("".join))
def test_find_identifiers_matches_reference_regexes(text):
    assert [span[:3] for span in find_identifiers(text)] == plain_identifiers(text)


def test_find_identifiers_handles_adjacent_addresses_and_long_runs():
    for text in (
        "a@b.c_d@e.f",
        "@b.c@d.e",
        "a@b@c.d",
        "1.2.3.4.5.6.7.8",
        "999.1.1.1.1",
    ):
        assert [span[:3] for span in find_identifiers(text)] == plain_identifiers(text)
    long_runs = " x ".join(
        fragment * 300_000 for fragment in ("a", "7", "7 ", "@a", "+1 ")
    )
    assert find_identifiers(f"{long_runs} x {'9' * 9000}.1.1.1") == []


def test_personal_data_spans_match_reference(sample):
    texts = list(sample.sql("SELECT text FROM documents ORDER BY doc_id").text)
    result = sample.run(queries.personal_data_spans).sort_values("doc_id")
    expected = reference_sensitive_spans(texts)
    assert list(result.spans) == list(map(listed, expected))
    assert result.spans.str.contains("term").any()
    base_spans = [listed(plain_identifiers(text)) for text in texts]
    assert list(result.base_sha256) == [
        hashlib.sha256(spans.encode()).hexdigest() for spans in base_spans
    ]
    for kind in IDENTIFIER_KINDS:
        assert list(result[f"n_{kind}"]) == [spans.count(kind) for spans in base_spans]


def test_disclosing_terms_are_generalised_or_removed(spark):
    filler = [f"{generate_text(i, 20)} ask at the market or call" for i in range(60)]
    texts = [
        "😀 Ask Marlowe Qxyzzy at mq@example.com or call Qxyzzy",
        "call +1 192.168.100.200 or the market",
        "the Zwicky of the market",
        None,
    ]
    result = sorted(sanitise(create_documents_df(spark, texts + filler)).collect())
    assert [row.text for row in result] == [
        "😀 Ask Mar* [REMOVED] at [EMAIL] or call [REMOVED]",
        "call [PHONE] or the market",
        "the Zwicky of the market",
        "",
        *filler,
    ]
    assert [span[:3] for span in result[0].spans][:2] == [
        ("term", 6, 13),
        ("term", 14, 20),
    ]
    assert [span.kind for span in result[1].spans] == ["phone", "ip"]


def test_names_outside_context_window_are_sanitised_at_min_support(spark):
    # The names and addresses are synthetic.
    gap = "and so on " * 10
    texts = [
        *[f"Qxyzzy {gap}a@example.com"] * 2,
        "Zwicky b@example.com",
        *[f"b@example.com {gap}Zwicky"] * 3,
        f"Vortle {gap}c@example.com",
    ]
    docs_df = create_documents_df(spark, texts + [gap] * 60)
    assert [row.text for row in sorted(sanitise(docs_df).collect())[:7]] == [
        *[f"[REMOVED] {gap}[EMAIL]"] * 2,
        "[REMOVED] [EMAIL]",
        *[f"[EMAIL] {gap}[REMOVED]"] * 3,
        f"Vortle {gap}[EMAIL]",
    ]
    assert (
        sorted(sanitise(docs_df, min_support=1).collect())[6].text
        == f"[REMOVED] {gap}[EMAIL]"
    )


def test_entity_in_every_document_has_no_disclosing_terms(spark):
    rows = sanitise(create_documents_df(spark, ["Qxyzzy 10.0.0.1"] * 2)).collect()
    assert [row.text for row in rows] == ["Qxyzzy [IP]"] * 2
