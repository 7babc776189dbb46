"""Test the latent space against a dense SVD, and leaks against injected and brute-force matches."""

import random
from itertools import pairwise, starmap

import numpy as np
import pytest
from numpy.testing import assert_allclose

from foldwise.llm import queries
from foldwise.llm.decontamination import Decontaminator, weighted_lcs
from foldwise.llm.latent import STRIDE, LatentSpace, Passages, Vocabulary
from foldwise.sources.tables import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    NULL_AND_DUPLICATE_ID_ROWS,
    create_documents_df,
    create_edge_case_documents_df,
    generate_text,
)
from tests.support import rows_of

BENCHMARK_TEXTS = [
    generate_text(1000 + i, 10 + i % 60, line_words=99) for i in range(300)
]


def create_benchmark_df(spark, texts):
    return create_small_df(spark, enumerate(texts), "item_id long, text string")


def inside_a_document(seed: int, passage: str) -> str:
    return f"{generate_text(seed, seed % 97)} {passage} {generate_text(-seed - 5000, seed % 41)}"


def perturb_text(seed: int, text: str) -> str:
    """Replace every seventh word, insert a few filler words, and change case and punctuation."""
    rng = random.Random(seed)
    words = text.upper().split()
    words[3::7] = ["other"] * len(words[3::7])
    return ", ".join(word + " indeed" * (rng.random() < 0.15) for word in words)


def build_dense_passage_vectors(vocabulary: Vocabulary, texts: list[str]) -> np.ndarray:
    rows = []
    for text in texts:
        terms = vocabulary.encode([text])[0]
        blocks = [
            set(terms[i : i + STRIDE]) for i in range(0, max(len(terms), 17), STRIDE)
        ]
        rows += [
            np.bincount([*a, *b, 0], None, vocabulary.size) for a, b in pairwise(blocks)
        ]
    return np.array(rows) * (np.arange(vocabulary.size) > 1)


def test_weighted_lcs_matches_recursive_reference():
    def reference_lcs(left: list, right: list) -> float:
        if not left or not right:
            return 0
        matched = (weights[left[0]] + reference_lcs(left[1:], right[1:])) * (
            left[0] == right[0]
        )
        return max(
            matched, reference_lcs(left[1:], right), reference_lcs(left, right[1:])
        )

    rng = np.random.default_rng(1)
    weights = np.array([0, 1, 2.5, 7])
    left = rng.integers(4, size=(40, 5))
    right = rng.integers(4, size=(40, 6))
    expected = list(map(reference_lcs, left.tolist(), right.tolist()))
    assert_allclose(weighted_lcs(left, right, weights), expected)


def test_sparse_matrix_products_match_dense():
    texts = [
        generate_text(i, length) for i, length in enumerate([0, 1, 16, 32, 33, 900])
    ]
    vocabulary = Vocabulary.of(texts[3:])
    rng = np.random.default_rng(2)
    passages = Passages(*vocabulary.encode(texts))
    dense = build_dense_passage_vectors(vocabulary, texts)
    term_matrix, passage_matrix = (
        rng.normal(size=(size, 3)) for size in dense.shape[::-1]
    )
    term_matrix[:2] = 0
    assert_allclose(passages.times(term_matrix), dense @ term_matrix)
    assert_allclose(
        passages.transposed_times(passage_matrix, vocabulary.size),
        dense.T @ passage_matrix,
    )
    assert list(passages.frequencies(vocabulary.size)[2:]) == list(
        (dense > 0).sum(axis=0)[2:]
    )


def test_latent_space_spans_corpus_topics(spark):
    topics = [generate_text(50 + i, 16) for i in range(6)]
    texts = [" ".join([topics[i % 6]] * 4) for i in range(60)]
    vocabulary = Vocabulary.of(topics)
    encoded_docs = vocabulary.store(create_documents_df(spark, texts).repartition(4))
    space = LatentSpace.fit(
        encoded_docs, vocabulary, Passages(*vocabulary.encode(topics[:1])), rank=6
    )
    counts = build_dense_passage_vectors(vocabulary, texts)
    expected = np.linalg.svd(counts * space.idf, compute_uv=False)[:6]
    assert_allclose(
        np.linalg.svd(counts @ space.term_vectors, compute_uv=False),
        expected,
        rtol=1e-3,
    )


@pytest.mark.parametrize(
    "block_chars", [2**18, 2**15], ids=["one block", "three blocks"]
)
def test_detects_copies_and_paraphrases_without_false_positives(spark, block_chars):
    passages = [
        *BENCHMARK_TEXTS,
        *(perturb_text(n, item) for n, item in enumerate(BENCHMARK_TEXTS)),
        *[""] * 300,
    ]
    docs = create_documents_df(
        spark, [inside_a_document(n, passage) for n, passage in enumerate(passages)]
    )
    leaks = Decontaminator(block_chars=block_chars).find_leaks(
        docs, create_benchmark_df(spark, BENCHMARK_TEXTS)
    )
    matches = {(row.doc_id, row.item_id) for row in leaks.collect()}
    assert {(n, n) for n in range(300)} <= matches <= {(n, n % 300) for n in range(600)}
    assert len(matches) >= 594


def test_flags_loose_paraphrase_only_when_answer_is_present(spark):
    question = [f"q{i}" for i in range(20)]
    answer = "purple walrus"
    paraphrase = " ".join(
        word if n % 2 or not n else "so" for n, word in enumerate(question)
    )
    passages = [
        f"{paraphrase} it is a Purple Walrus",
        f"{paraphrase} unknown",
        answer,
        " ".join(question),
    ]
    docs = create_documents_df(
        spark, starmap(inside_a_document, enumerate(passages + [""] * 99))
    )
    items = create_small_df(
        spark,
        [(7, " ".join(question), answer)],
        "item_id long, text string, answer string",
    )
    leaks = Decontaminator().find_leaks(docs, items)
    assert rows_of(leaks.select("doc_id", "answer_overlap")) == [(0, 1), (3, 0)]


def test_flags_excerpt_of_long_item_but_not_short_phrase(spark):
    words = generate_text(77, 600).split()
    passages = [" ".join(words[205:255]), " ".join(words[205:213]), *[""] * 50]
    docs = create_documents_df(spark, starmap(inside_a_document, enumerate(passages)))
    leaks = (
        Decontaminator()
        .find_leaks(docs, create_benchmark_df(spark, [" ".join(words)]))
        .collect()
    )
    assert [(row.doc_id, row.overlap < 0.2) for row in leaks] == [(0, True)]


@pytest.mark.parametrize("min_cosine", [0.4, 99], ids=["usual bar", "bar out of reach"])
def test_detects_quotes_of_13_to_40_words_at_every_offset(spark, min_cosine):
    items = [
        generate_text(9000 + length, length).split() for length in (13, 28, 50, 90)
    ]
    quotes = [
        (item_id, " ".join(words[offset : offset + length]))
        for item_id, words in enumerate(items)
        for length in range(13, 41)
        for offset in range(len(words) - length + 1)
    ]
    docs = create_documents_df(
        spark, [inside_a_document(n, quote) for n, (_, quote) in enumerate(quotes)]
    )
    decontaminator = Decontaminator(min_cosine=min_cosine)
    leaks = decontaminator.find_leaks(
        docs, create_benchmark_df(spark, map(" ".join, items))
    )
    matches = {(row.doc_id, row.item_id) for row in leaks.collect()}
    assert len(matches) == len(quotes)
    assert matches == {(n, item_id) for n, (item_id, _) in enumerate(quotes)}


def test_quote_matches_all_source_items_and_never_spans_two_texts(spark):
    first = generate_text(81, 200).split()
    second = generate_text(82, 200).split()
    excerpts = [first[50:62], first[62:74], first[-7:] + second[:7], [], first[100:113]]
    items = create_benchmark_df(spark, map(" ".join, [first, second + first[100:113]]))
    leaks = Decontaminator().find_leaks(
        create_documents_df(spark, map(" ".join, excerpts)).coalesce(1), items
    )
    assert rows_of(leaks.select("doc_id", "item_id")) == [(4, 0), (4, 1)]


def test_keeps_edge_case_rows_unless_contaminated_or_id_is_null(spark):
    docs = create_edge_case_documents_df(
        spark, EDGE_CASE_ROWS + NULL_AND_DUPLICATE_ID_ROWS
    )
    items = create_benchmark_df(
        spark,
        [
            None,
            "",
            "x",
            generate_text(2, 20_000)[-3000:],
            BENCHMARK_TEXTS[0],
            BENCHMARK_TEXTS[0],
        ],
    )
    decontaminated = Decontaminator().drop_contaminated(docs, items)
    assert rows_of(decontaminated) == rows_of(docs.filter("doc_id <> 5"))


def test_contamination_query_matches_brute_force_search(sample):
    docs, items = (
        sample.sql(f"FROM {name} ORDER BY 1") for name in ("documents", "benchmark")
    )
    vocabulary = Vocabulary.of(list(items.text))
    encoded_items = [
        vocabulary.encode([text])[0].astype("<u4").tobytes() for text in items.text
    ]
    expected = [
        [
            item_id
            for item_id, terms in zip(items.item_id, encoded_items)
            if terms in doc_terms.astype("<u4").tobytes()
        ]
        for doc_terms in (vocabulary.encode([text])[0] for text in docs.text)
    ]
    result = sample.run(queries.benchmark_contamination).sort_values("doc_id")
    assert any(expected) and list(map(list, result.item_ids)) == expected
    assert list(result.contaminated) == list(map(bool, expected))
