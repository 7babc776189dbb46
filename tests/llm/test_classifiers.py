"""Test quality, toxicity and language models on held-out data and against reference versions."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from numpy.testing import assert_allclose
from pyspark.sql.functions import col, expr

from foldwise.llm import queries
from foldwise.llm.boosted_trees import HistogramBoosting
from foldwise.llm.kernels import sigmoid
from foldwise.llm.labelled import sample_labelled_texts
from foldwise.llm.language import CharNgramHasher, LanguageIdentifier
from foldwise.llm.ordinal import OrdinalModel, SparseRows
from foldwise.llm.quality import compute_text_statistics
from foldwise.llm.toxicity import ToxicityModel
from foldwise.sources.tables import read_table, create_small_df
from tests import brute_force
from tests.llm.corpus import create_documents_df, generate_text
from tests.support import rows_of


def compute_hash_buckets(ids, n_buckets: int) -> np.ndarray:
    return np.array([zlib.crc32(str(doc_id).encode()) % n_buckets for doc_id in ids])


def test_quality_model_is_accurate_without_label_leakage(spark, larger, tmp_path):
    result = larger.run(queries.quality_scores).sort_values("doc_id")
    assert np.array_equal(result.held_out, compute_hash_buckets(result.doc_id, 3) == 1)
    assert np.array_equal(result.predicted, result.score >= 0.5)
    held_out = result[result.held_out].merge(larger.sql("FROM labels"))
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() >= 0.9

    flipped = expr("if(crc32(string(doc_id)) % 3 = 1, 1 - quality, quality)")
    labels = read_table(spark, larger.data_dir, "labels").withColumn("quality", flipped)
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    docs = read_table(spark, larger.data_dir, "documents").select("doc_id", "text")
    docs.repartition(5).write.parquet(str(tmp_path / "documents.parquet"))
    rerun_scores = rows_of(
        queries.quality_scores(spark, tmp_path).select("doc_id", "score")
    )
    assert rerun_scores == list(zip(result.doc_id, result.score))


def test_text_statistics_are_independent_of_adjacent_texts():
    stats = compute_text_statistics(["", "Go on.\nGo on.\n#7", "on " * 9])
    assert not any(values[0] for values in stats.values())
    expected = {
        "characters": 16,
        "words": 5,
        "lines": 3,
        "upper_case": 2 / 16,
        "symbol": 1 / 16,
        "word_length": 12 / 5,
        "finished_lines": 2 / 3,
        "repeated_words": 2 / 5,
        "repeated_lines": 1 / 3,
        "repeated_phrases": 0,
    }
    assert {name: stats[name][1] for name in expected} == pytest.approx(expected)
    assert (stats["commonest_word"][2], stats["repeated_phrases"][2]) == (1, 6 / 9)


def test_histogram_boosting_matches_reference():
    rng = np.random.default_rng(4)
    x = (rng.random((600, 7)) < 0.4).astype(float)
    y = rng.random(600) < np.where(x[:, 0] != x[:, 1], 0.85, 0.1 + 0.3 * x[:, 2])
    model = HistogramBoosting(12, 3, learning_rate=0.3, min_child_weight=2).fit(x, y)
    margins = np.full(len(y), model.base)
    for _ in range(12):
        g, h = sigmoid(margins) - y, sigmoid(margins) * sigmoid(-margins)
        margins = margins + brute_force.Tree(
            x,
            score=lambda rows, g=g, h=h: g[rows].sum() ** 2 / (h[rows].sum() + 1),
            value=lambda rows, g=g, h=h: -0.3 * g[rows].sum() / (h[rows].sum() + 1),
            may_split=lambda rows: True,
            may_be_child=lambda rows, h=h: h[rows].sum() >= 2,
            min_gain=1e-9,
        ).predict(x, 3)
    assert_allclose(model.probabilities(x), sigmoid(margins))


def test_training_sample_is_bounded_and_deduplicated(spark):
    docs = create_documents_df(spark, [f"text {i % 40}" for i in range(400)])
    labels = spark.range(-50, 900).selectExpr(
        "id AS doc_id", "nullif(id % 2, 1) AS good"
    )
    assert sample_labelled_texts(docs, labels, "good", 1000).count() == 20
    samples = [
        rows_of(sample_labelled_texts(docs.repartition(n), labels, "good", 5))
        for n in (1, 6)
    ]
    assert samples[0] == samples[1] and 0 < len(samples[0]) <= 5


def test_ordinal_regression_recovers_shared_weights_and_thresholds():
    rng = np.random.default_rng(6)
    x = rng.normal(size=(20_000, 3)) * (rng.random((20_000, 3)) < 0.6)
    weights = np.array([2.0, -1.0, 0.0])
    thresholds = np.array([-1.0, 0.5, 3.0])
    grades = np.searchsorted(thresholds, x @ weights + rng.logistic(size=len(x)))
    features = SparseRows(x.shape, *x.nonzero(), x[x != 0])
    model = OrdinalModel.fit(features, grades, l2=1e-6)
    assert_allclose(model.weights, weights, atol=0.08)
    assert_allclose(model.thresholds, thresholds, atol=0.08)
    probabilities = -np.diff(model.exceedances(features), prepend=1, append=0)
    loss, *gradients = model.loss(features, grades)
    assert loss == pytest.approx(
        -np.log(probabilities[np.arange(len(x)), grades]).sum()
    )
    assert_allclose(np.concatenate(gradients), 0, atol=0.2)


def test_expected_severity_matches_labelled_grades(spark):
    # The insults are synthetic. Higher grades contain more of them, in several inflections.
    insults = ["grumpkin", "grumpkins", "snarlish", "grumpkinly"]
    grades = [(0, 0, 0, 1, 2, 4)[i % 6] for i in range(360)]
    texts = [
        " ".join(
            [generate_text(i, 80), *(insults[(i + n) % 4] for n in range(3 * grade))]
        )
        for i, grade in enumerate(grades)
    ]
    docs = create_documents_df(spark, [*texts, None, ""])
    labels = create_small_df(spark, enumerate(grades[:300]), "doc_id long, grade int")
    model = ToxicityModel.fit(docs, labels, "grade")
    scored = sorted(model.transform(docs).collect())[300:]
    assert [row.grade for row in scored] == [*grades[300:], 0, 0]
    assert_allclose(
        [row.severity for row in scored], [row.grade for row in scored], atol=0.1
    )
    assert model.drop_toxic(docs).count() == grades.count(0) + 2


@pytest.mark.parametrize(
    ("n_insults", "uses"), [(40, 3), (400, 10)], ids=["rare", "many"]
)
def test_detects_every_toxic_word(spark, n_insults, uses):
    # The insults are random letter sequences, and each toxic text contains only one.
    letters = np.random.default_rng(8).choice(
        list("bcdfghjklmnpqrstvwxz"), (n_insults, 8)
    )
    insults = [*map("".join, letters), *[""] * 3 * n_insults] * (uses + 1)
    docs = create_documents_df(
        spark, [f"{generate_text(n, 12)} {insult}" for n, insult in enumerate(insults)]
    )
    grades = [int(bool(insult)) for insult in insults]
    n_train = 4 * n_insults * uses
    labels = create_small_df(
        spark, enumerate(grades[:n_train]), "doc_id long, toxic int"
    )
    scored = ToxicityModel.fit(docs, labels).transform(
        docs.where(col("doc_id") >= n_train)
    )
    is_toxic = np.array([row.toxic for row in sorted(scored.collect())])
    assert is_toxic[:n_insults].mean() == 1 and is_toxic[n_insults:].mean() <= 0.01


def test_detects_toxic_documents_in_held_out_set(spark, larger):
    docs, labels = (
        read_table(spark, larger.data_dir, name) for name in ("documents", "labels")
    )
    model = ToxicityModel.fit(
        docs, labels.where("doc_id % 3 > 0"), split_top_grade=True
    )
    held_out = labels.where("doc_id % 3 = 0").selectExpr("doc_id", "toxic AS label")
    scored = model.transform(docs.join(held_out, "doc_id")).toArrow().to_pandas()
    positive_rate = scored.groupby("label").toxic.mean()
    assert (
        list(model.grades) == [0, 1, 2]
        and positive_rate[0] <= 0.03
        and positive_rate[1] >= 0.6
    )


def test_identifies_languages_of_held_out_documents(sample):
    result = sample.run(queries.predicted_languages).merge(sample.sql("FROM documents"))
    assert np.array_equal(result.held_out, compute_hash_buckets(result.doc_id, 4) == 2)
    assert (result.lang_pred == result.lang)[result.held_out].mean() >= 0.98


def test_language_scores_match_reference_naive_bayes(spark):
    def count_ngrams(text: str) -> Counter:
        normalized = re.sub(r"[\W\d]+", " ", f" {text.lower()} ")
        return Counter(
            normalized[i : i + n]
            for n in (1, 2, 3)
            for i in range(len(normalized) - n + 1)
        )

    train_rows = [
        ("aa", "Abba, ab 12 ba!"),
        ("aa", "cab"),
        ("zz", "Éb zab zz"),
        ("no", "42"),
    ]
    counts_by_lang = {lang: Counter() for lang in ("aa", "zz")}
    for lang, text in train_rows[:3]:
        counts_by_lang[lang] += count_ngrams(text)
    train_df = create_small_df(
        spark, [*train_rows, (None, "zzz"), ("no", None)], "lang string, text string"
    )
    model = LanguageIdentifier.fit(
        train_df, CharNgramHasher((1, 2, 3), bits=20), smoothing=0.5
    )
    texts = ["ab", "éB -- z", "q", "...", "", None]
    scored = sorted(model.transform(create_documents_df(spark, texts)).collect())
    for text, row in zip(texts[:3], scored):
        joint = {
            lang: prior
            * math.prod(
                ((counts[ngram] + 0.5) / (counts.total() + 2**19)) ** n
                for ngram, n in count_ngrams(text).items()
            )
            for (lang, counts), prior in zip(counts_by_lang.items(), (2, 1))
        }
        assert row.lang_pred == max(joint, key=joint.get)
        assert row.score == pytest.approx(
            max(joint.values()) / sum(joint.values()), abs=1e-4
        )
    assert [(row.lang_pred, row.score) for row in scored[3:]] == [("und", 0)] * 3
