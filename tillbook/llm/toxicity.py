"""A toxicity classifier: boosted trees over dense features, with isotonic calibration.

The feature lexicon is also learned from the labels, so it covers the languages in the training
data. To prevent target leakage, the sample is split into folds and each training text is
featurized with an out-of-fold lexicon.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.boosting import (
    Calibration,
    BoostedTrees,
    fit_boosted_trees,
    fit_isotonic,
)
from tillbook.llm.execution import (
    map_text_batches,
    apply_text_udf,
    select_texts,
    workspace,
)
from tillbook.llm.toxic_features import FEATURES, Lexicon, Terms, features
from tillbook.llm.words import mix_hashes, extend_rolling_hashes
from tillbook.sources.scratch import Scratch

THRESHOLD = 0.3

_FOLDS = 5
# A term enters the lexicon if its toxic rate exceeds the base rate by this many standard errors.
_WILSON_Z_SCORE = 2.5
# Evidence is quantized to multiples of 1/16 so floating-point sums are exact in any order.
_EVIDENCE_STEPS = 16


@dataclass(frozen=True)
class ToxicityModel:
    """A model trained by `fit_toxicity`. Its size is bounded by that function's parameters."""

    lexicon: Lexicon
    forest: BoostedTrees
    calibration: Calibration

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the document-level toxicity probability of each text."""
        return self.calibration.apply(
            self.forest.margins(features(texts, self.lexicon))
        )

    def score(self, spark: SparkSession) -> Column:
        """Return the toxicity probability of the `text` column. Null text is scored as empty."""
        broadcast_model = spark.sparkContext.broadcast(self)
        return apply_text_udf(
            spark,
            lambda texts: pa.array(broadcast_model.value.probabilities(texts)),
            "double",
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    max_terms: int = 20_000,
) -> ToxicityModel:
    """Train on the `labels` (`doc_id`, `toxic` 0 or 1) of at most `max_examples` documents.

    Documents are sampled by id hash. Texts stay on the executors; only their features and at most
    `max_terms` lexicon entries are collected. Null labels are ignored. Identical texts are
    deduplicated and count as toxic if any label is positive, and each id contributes at most one
    text. With only one class, the model always predicts that label; with no labels, it predicts 0.
    """
    with workspace(docs.sparkSession) as scratch:
        train_df = _build_training_examples(
            docs, _sample_labels(labels, max_examples), scratch
        )
        *fold_lexicons, lexicon = _fit_lexicons(train_df, max_terms, scratch)
        feature_matrix, is_toxic, folds = _collect_features(train_df, fold_lexicons)

    margins = np.zeros(len(feature_matrix))
    for is_held_out in (folds == fold for fold in range(_FOLDS)):
        fold_model = fit_boosted_trees(
            feature_matrix[~is_held_out], is_toxic[~is_held_out]
        )
        margins[is_held_out] = fold_model.margins(feature_matrix[is_held_out])
    return ToxicityModel(
        lexicon,
        fit_boosted_trees(feature_matrix, is_toxic),
        fit_isotonic(margins, is_toxic),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return `doc_id`, `score` and `predicted` (1 if score >= threshold), keeping duplicate rows."""
    scored_df = docs.select("doc_id", model.score(docs.sparkSession).alias("score"))
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below the threshold, unchanged and without a shuffle."""
    return docs.filter(model.score(docs.sparkSession) < threshold)


def _sample_labels(labels: DataFrame, sample_size: int) -> DataFrame:
    """Sample at most `sample_size` labels, one per id, by taking the lowest id hashes."""
    valid_df = labels.select("doc_id", F.col("toxic").cast("int")).dropna()
    sample_key = F.pmod(F.xxhash64("doc_id"), 2**53) / 2**53
    # Prefilter to about twice the sample size, since the final top-k runs in a single task.
    candidates_df = valid_df.filter(
        sample_key < (2 * sample_size + 100) / max(valid_df.count(), 1)
    )
    deduped_df = candidates_df.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    return deduped_df.orderBy(sample_key, "doc_id").limit(sample_size)


def _build_training_examples(
    docs: DataFrame, sampled_labels: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return distinct texts with `toxic` and `fold`, at most one per label in the small sample."""
    labelled_df = select_texts(docs).join(F.broadcast(sampled_labels), "doc_id")
    deduped_df = labelled_df.groupBy("text").agg(
        (F.max("toxic") > 0).alias("toxic"), F.min("doc_id").alias("doc_id")
    )
    hashed_df = scratch.store(deduped_df.withColumn("text_hash", F.xxhash64("text")))
    min_hashes_df = hashed_df.groupBy("doc_id").agg(
        F.min("text_hash").alias("text_hash")
    )
    examples_df = hashed_df.join(
        F.broadcast(min_hashes_df), min_hashes_df.columns, "left_semi"
    )
    return examples_df.select(
        "text", "toxic", F.pmod("text_hash", _FOLDS).alias("fold")
    )


def _fit_lexicons(
    train_df: DataFrame, max_terms: int, scratch: Scratch
) -> list[Lexicon]:
    """Fit one lexicon per held-out fold, followed by one on the full training set."""
    aggs = {}
    for fold in range(_FOLDS + 1):
        train_evidence = F.when(F.col("fold") != fold, F.col("evidence")).otherwise(0)
        aggs[f"seen{fold}"] = F.sum(train_evidence)
        aggs[f"toxic{fold}"] = F.sum(train_evidence * F.col("toxic").cast("int"))
    terms_df = map_text_batches(
        train_df,
        _extract_term_evidence,
        "term long, fold long, toxic boolean, evidence double",
    )
    counts_df = scratch.store(
        terms_df.groupBy("term").agg(*(aggs[name].alias(name) for name in aggs))
    )
    totals = (
        counts_df.agg(*(F.sum(name).alias(name) for name in aggs)).fillna(0).first()
    )
    weights = [
        _term_weight(
            F.col(toxic_col),
            F.col(total_col),
            (totals[toxic_col] + 0.5) / (totals[total_col] + 1),
        )
        for toxic_col, total_col in (
            (f"toxic{fold}", f"seen{fold}") for fold in range(_FOLDS + 1)
        )
    ]
    weights_df = counts_df.select("term", F.array(*weights).alias("weights"))
    max_weight = F.array_max("weights")
    top_terms = (
        weights_df.filter(max_weight > 0)
        .orderBy(max_weight.desc(), "term")
        .limit(max_terms)
        .collect()
    )
    hashes = np.array([row.term for row in top_terms], np.int64).view(np.uint64)
    weight_matrix = np.array([row.weights for row in top_terms]).reshape(-1, _FOLDS + 1)
    order = np.argsort(hashes)
    return [
        Lexicon(hashes[order], fold_weights) for fold_weights in weight_matrix[order].T
    ]


def _term_weight(toxic_count: Column, total_count: Column, base_rate: float) -> Column:
    """Rescale the Wilson lower bound of a term's toxic rate from [`base_rate`, 1] to [0, 1], clipped at 0."""
    z = _WILSON_Z_SCORE
    margin = z * F.sqrt(
        toxic_count * (total_count - toxic_count) / F.greatest(total_count, F.lit(1))
        + z**2 / 4
    )
    lower_bound = (toxic_count + z**2 / 2 - margin) / (total_count + z**2)
    return F.greatest((lower_bound - base_rate) / (1 - base_rate), F.lit(0.0))


def _extract_term_evidence(batch: pa.RecordBatch) -> dict[str, object]:
    """Return each text's distinct terms, with sublinear term frequency (1 + log tf) as `evidence`."""
    terms = Terms(batch["text"])
    hashes = np.append(terms.words.values, terms.stems)
    text_indices = np.tile(terms.words.owners, 2)
    _, first_indices, counts = np.unique(
        extend_rolling_hashes(mix_hashes(text_indices), hashes),
        return_index=True,
        return_counts=True,
    )
    rows = batch.select(["fold", "toxic"]).take(text_indices[first_indices])
    return {
        "term": hashes[first_indices].view(np.int64),
        "fold": rows["fold"],
        "toxic": rows["toxic"],
        "evidence": 1 + np.round(np.log(counts) * _EVIDENCE_STEPS) / _EVIDENCE_STEPS,
    }


def _collect_features(
    train_df: DataFrame, fold_lexicons: list[Lexicon]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Collect features, labels and folds to the driver in an order independent of partitioning."""
    broadcast_lexicons = train_df.sparkSession.sparkContext.broadcast(fold_lexicons)

    def featurize(batch: pa.RecordBatch) -> dict[str, object]:
        feature_matrix = np.zeros((len(batch), len(FEATURES)))
        folds = batch["fold"].to_numpy()
        for fold in np.unique(folds):
            texts = batch["text"].filter(folds == fold)
            feature_matrix[folds == fold] = features(
                texts, broadcast_lexicons.value[fold]
            )
        return dict(zip(FEATURES, feature_matrix.T, strict=True)) | {
            "toxic": batch["toxic"],
            "fold": folds,
        }

    schema = ", ".join(
        [*(f"{name} double" for name in FEATURES), "toxic boolean", "fold long"]
    )
    feature_table = map_text_batches(train_df, featurize, schema).toArrow()
    columns = [column.to_numpy() for column in feature_table.columns]
    sorted_rows = np.column_stack(columns)[np.lexsort(columns)]
    return sorted_rows[:, :-2], sorted_rows[:, -2], sorted_rows[:, -1]
