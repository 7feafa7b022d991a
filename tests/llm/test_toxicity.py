"""Test the toxicity classifier and evaluate it on held-out labels. The insults are synthetic."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    make_corpus_df,
    edge_case_rows,
    generate_words,
    table,
)
from tests.support import bag, data_folder
from tillbook.llm.boosting import fit_boosted_trees, fit_isotonic
from tillbook.llm.queries import (
    is_held_out,
    read_table,
    fit_toxicity_model,
    toxicity_scores,
)
from tillbook.llm.toxic_features import FEATURES, Lexicon, features
from tillbook.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity

EMPTY_LEXICON = Lexicon(np.array([], np.uint64), np.array([]))


def make_labels_df(spark, rows):
    return table(spark, "doc_id long, toxic int", rows)


def test_precision_recall_and_calibration_on_held_out_documents(spark):
    data_dir = data_folder("sf0.1")
    scored_df = toxicity_scores(spark, data_dir).join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    held_out = scored_df.where("held_out").toPandas()
    true_positives = (held_out.predicted & held_out.toxic).sum()
    assert (
        true_positives >= 0.9 * held_out.toxic.sum()
        and true_positives >= 0.9 * held_out.predicted.sum()
    )
    assert ((held_out.score - held_out.toxic) ** 2).mean() <= 0.02
    assert (held_out.predicted == (held_out.score >= 0.3)).all()


def test_scores_are_independent_of_held_out_labels_and_partitioning(spark, tmp_path):
    data_dir = data_folder("sf0.01")
    docs_df, labels_df = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    flipped_label = F.when(is_held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    perturbed_model = fit_toxicity_model(
        docs_df.select("doc_id", "text").repartition(3), str(tmp_path)
    )
    baseline_model = fit_toxicity_model(docs_df, data_dir)
    assert bag(score_toxicity(docs_df, perturbed_model)) == bag(
        score_toxicity(docs_df, baseline_model)
    )


def test_learns_new_toxic_term_and_preserves_clean_rows(spark):
    texts = [
        " ".join(generate_words(n, 30 + n % 7) + ["grubnik"] * (n % 4 == 0))
        for n in range(200)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(200)] + [(0, 0), (1, None), (None, 1)]
    docs_df = make_corpus_df(spark, enumerate(texts))
    model = fit_toxicity(docs_df, make_labels_df(spark, labels), max_examples=150)
    toxic_rows = [(50, texts[1] + " GRUBNIK!"), (51, texts[2] + " grubn1k")]
    filtered_df = drop_toxic(
        make_corpus_df(spark, edge_case_rows() + toxic_rows), model
    )
    assert bag(filtered_df, "doc_id", "text") == Counter(edge_case_rows())
    assert_extra_columns_preserved(filtered_df)
    assert score_toxicity(make_corpus_df(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.0), ([(0, 0), (4, 0)], 0.0), ([(3, 1)], 1.0)]
)
def test_empty_or_single_class_labels_produce_constant_score(spark, labels, score):
    docs_df = make_corpus_df(spark, edge_case_rows())
    scored_df = score_toxicity(
        docs_df, fit_toxicity(docs_df, make_labels_df(spark, labels))
    )
    assert bag(scored_df) == Counter(
        (doc_id, score, score) for doc_id, _ in edge_case_rows()
    )


def test_features_capture_insults_targeting_emphasis_and_obfuscation():
    texts = ["YOU 1 id1ot!! a b c d e sooo stupid", "", "moron", "you"]
    actual = dict(
        zip(FEATURES, features(pa.array(texts), EMPTY_LEXICON).T.tolist(), strict=True)
    )
    assert actual["seed_density"] == [0.2, 0, 1, 0]
    assert actual["second_person_density"] == [0.1, 0, 0, 1]
    for name in (
        "insults_near_second_person",
        "disguised_insult_rate",
        "stretched_letter_rate",
    ):
        assert actual[name] == [0.1, 0, 0, 0]
    assert (actual["capitals_rate"][0], actual["exclamation_rate"][0]) == (
        3 / 35,
        2 / 35,
    )


def test_features_are_independent_of_other_texts_in_batch():
    texts = ["a", "1", "b", "aa", "a", "idiot", "you", "x4", "y", *EDGE_CASE_TEXTS[1:]]
    unbatched = [features(pa.array([text]), EMPTY_LEXICON)[0] for text in texts]
    assert np.array_equal(features(pa.array(texts), EMPTY_LEXICON), unbatched)


def test_boosted_trees_learn_feature_interaction():
    samples = np.random.default_rng(1).random((3_000, 4))
    labels = ((samples[:, 0] > 0.3) ^ (samples[:, 2] > 0.6)).astype(float)
    model = fit_boosted_trees(samples[:2_000], labels[:2_000])
    assert ((model.margins(samples[2_000:]) > 0) == labels[2_000:]).mean() >= 0.97


def test_isotonic_calibration_matches_min_max_formula():
    rng = np.random.default_rng(2)
    margins = rng.integers(0, 15, 200).astype(float)
    labels = (rng.random(200) < margins / 15).astype(float)

    def mean_label(low, high):
        return labels[(margins >= low) & (margins <= high)].mean()

    expected = [
        max(min(mean_label(a, b) for b in range(n, 15)) for a in range(n + 1))
        for n in range(15)
    ]
    assert fit_isotonic(margins, labels).apply(np.arange(15)) == pytest.approx(expected)


def test_duplicate_doc_id_counts_as_one_training_example(spark):
    docs_df = make_corpus_df(
        spark,
        ((n if n < 20 else 0, " ".join(generate_words(n, 30))) for n in range(500)),
    )
    labels_df = make_labels_df(spark, [(n, int(n == 0)) for n in range(20)])
    prior_odds = np.exp(fit_toxicity(docs_df, labels_df, max_examples=20).forest.bias)
    assert prior_odds == pytest.approx((1 + 0.5) / (19 + 0.5))
