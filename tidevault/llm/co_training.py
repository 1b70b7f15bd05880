"""A quality classifier co-trained on a few labels and the whole unlabelled corpus (Blum and Mitchell, 1998)."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrow_udf,
    broadcast,
    col,
    concat_ws,
    expr,
    lit,
    struct,
    xxhash64,
)

from tidevault.llm.corpus import (
    read_corpus,
    text_bytes,
    unnest_input_columns,
    nest_input_columns,
)
from tidevault.llm.linear_models import (
    BagClassifier,
    fit_blend,
    fit_calibrated,
    sigmoid,
)
from tidevault.llm.steps import materialize_step
from tidevault.llm.views import VIEWS, bags_of
from tidevault.operators.ranking import top_n_per_key
from tidevault.storage.scratch import scratch_scope

# Defects that disqualify a document, as SQL predicates on the labels table. Null means unknown.
DEFECTS = {"junk": "quality = 0", "toxic": "toxic = 1"}


@dataclass(frozen=True)
class DefectModel:
    """A calibrated classifier for each of the `VIEWS`, and a linear blend of their log-odds."""

    classifiers: Mapping[str, BagClassifier]
    weights: np.ndarray
    bias: float

    def chances(self, bags: pa.StructArray) -> np.ndarray:
        log_odds = [self.classifiers[view].log_odds(bags.field(view)) for view in VIEWS]
        return sigmoid(self.weights @ log_odds + self.bias)


@dataclass(frozen=True)
class QualityModel:
    """The model fitted by `co_train`. Inference is a single pass with no shuffle.

    Each row is scored in full and independently, regardless of its id. Null text is treated as empty, and null
    metadata as a category of its own.
    """

    flaws: Mapping[str, DefectModel]
    metadata: Sequence[str]

    def score(self, docs: DataFrame, max_probability: float = 0.5) -> DataFrame:
        """Add `score` (probability of no defect), each `p_<defect>`, and `kept` (none exceeds `max_probability`)."""
        predictions_df = self._judged(docs, max_probability)
        score = lit(1.0)
        probabilities = {f"p_{defect}": col("chances")[defect] for defect in self.flaws}
        for probability in probabilities.values():
            score *= 1 - probability
        return unnest_input_columns(
            predictions_df, score=score, kept=col("kept"), **probabilities
        )

    def filter(self, docs: DataFrame, max_probability: float = 0.5) -> DataFrame:
        """Return the documents that `score` marks as `kept`, unchanged."""
        return unnest_input_columns(self._judged(docs, max_probability).where("kept"))

    def _judged(self, docs: DataFrame, max_probability: float) -> DataFrame:
        models = self.flaws

        def predict(texts: pa.Array, metadata_features: pa.Array) -> pa.Array:
            bags = bags_of(texts, metadata_features)
            return pa.StructArray.from_arrays(
                [model.chances(bags) for model in models.values()], list(models)
            )

        predict_udf = arrow_udf(
            predict, ", ".join(f"`{defect}` double" for defect in models)
        )
        predictions_df = nest_input_columns(
            docs, chances=predict_udf(text_bytes(), _metadata_features(self.metadata))
        )
        return predictions_df.withColumn(
            "kept", array_max(array("chances.*")) <= max_probability
        )


def co_train(
    docs: DataFrame,
    labels: DataFrame,
    defects: Mapping[str, str] = DEFECTS,
    metadata: Sequence[str] = ("source", "lang"),
    *,
    rounds: int = 2,
    max_labelled: int = 10_000,
    growth: int = 250,
    confidence: float = 0.98,
) -> QualityModel:
    """Co-train a model for each defect on two views: the text content, and the page's `metadata` and layout.

    In each round, each view's classifier scores all unlabelled documents. From the predictions that reach
    `confidence`, `growth` more per class become pseudo-labels for the other view, and both classifiers are refitted.
    Calibration and the final blend use true labels only. The models are fitted in one process, on at most
    `max_labelled` labelled documents sampled by a hash of their id, and `2 * rounds * growth` pseudo-labelled ones.

    A null label is unknown, and a document labelled twice has a defect if either row flags it. Labels without a
    matching document, and documents without an id, are ignored. A defect with no labels gets a probability of 0.5.
    """
    featurize_udf = arrow_udf(bags_of, ", ".join(f"{view} binary" for view in VIEWS))
    with scratch_scope(docs.sparkSession):
        features_df = docs.where("doc_id IS NOT NULL").select(
            "doc_id", featurize_udf(text_bytes(), _metadata_features(metadata))
        )
        bags_df = materialize_step(
            features_df.toDF("doc_id", "bags").select("doc_id", "bags.*")
        )
        doc_labels_df = labels.groupBy("doc_id").agg(
            *(
                F.max(expr(predicate)).alias(defect)
                for defect, predicate in defects.items()
            )
        )
        doc_labels_df = doc_labels_df.dropna(how="all", subset=list(defects)).join(
            bags_df, "doc_id", "left_semi"
        )
        sample_df = materialize_step(
            doc_labels_df.orderBy(xxhash64("doc_id"), "doc_id").limit(max_labelled)
        )
        labelled = _collect_sample(bags_df, sample_df)
        unlabelled_df = bags_df.join(broadcast(sample_df), "doc_id", "left_anti")

        models = {
            defect: _fit_defect_model(labelled, defect, None) for defect in defects
        }
        for round_index in range(rounds):
            pseudo_labelled = _collect_sample(
                bags_df,
                _pseudo_labels(
                    unlabelled_df, models, confidence, growth * (round_index + 1)
                ),
            )
            models = {
                defect: _fit_defect_model(labelled, defect, pseudo_labelled)
                for defect in defects
            }
    pa.default_memory_pool().release_unused()
    return QualityModel(models, metadata)


def _metadata_features(metadata: Sequence[str]) -> Column:
    features = (
        concat_ws("=", lit(name), col(name).cast("string")) for name in metadata
    )
    return array(*features).cast("array<string>")


def _collect_sample(bags_df: DataFrame, sample_df: DataFrame) -> pa.Table:
    """Collect a bounded sample and its feature bags to the driver, in a deterministic order."""
    grouped = bags_df.join(broadcast(sample_df), "doc_id").groupBy(sample_df.columns)
    table = (
        grouped.agg(F.min(struct(*VIEWS)).alias("bags"))
        .select(*sample_df.columns, "bags.*")
        .toArrow()
    )
    return table.sort_by([(name, "ascending") for name in sample_df.columns])


def _pseudo_labels(
    unlabelled_df: DataFrame,
    models: Mapping[str, DefectModel],
    confidence: float,
    max_per_class: int,
) -> DataFrame:
    """Sample at most `max_per_class` high-confidence predictions for each `flaw`, `teacher` view and `guess`.

    Sampling is by hash, because the most confident predictions are the easiest examples, from which the other view
    learns least.
    """

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for defect, model in models.items():
                for view, classifier in model.classifiers.items():
                    probabilities = sigmoid(classifier.log_odds(batch[view]))
                    key_columns = {
                        "flaw": pa.repeat(defect, len(batch)),
                        "teacher": pa.repeat(view, len(batch)),
                    }
                    predictions = pa.record_batch(
                        {
                            "doc_id": batch["doc_id"],
                            **key_columns,
                            "guess": probabilities > 0.5,
                        }
                    )
                    yield predictions.filter(
                        np.maximum(probabilities, 1 - probabilities) >= confidence
                    )

    unlabelled_df = unlabelled_df.withColumn("doc_id", col("doc_id").cast("bigint"))
    predictions_df = unlabelled_df.mapInArrow(
        predict_batches, "doc_id bigint, flaw string, teacher string, guess boolean"
    )
    sample_df = top_n_per_key(
        predictions_df,
        ["flaw", "teacher", "guess"],
        [xxhash64("teacher", "doc_id"), "doc_id"],
        max_per_class,
    )
    return materialize_step(sample_df.drop("position"))


def _fit_defect_model(
    labelled: pa.Table, defect: str, pseudo_labelled: pa.Table | None
) -> DefectModel:
    labelled = labelled.filter(pc.is_valid(labelled[defect]))
    true_labels = labelled[defect].to_numpy().astype(bool)
    classifiers, held_out_log_odds = {}, []
    for view in VIEWS:
        examples = labelled.select([view, defect]).rename_columns([view, "guess"])
        if pseudo_labelled is not None:
            pseudo_examples = pseudo_labelled.filter(
                pc.and_(
                    pc.equal(pseudo_labelled["flaw"], defect),
                    pc.not_equal(pseudo_labelled["teacher"], view),
                )
            )
            examples = pa.concat_tables(
                [examples, pseudo_examples.select([view, "guess"])],
                promote_options="default",
            )
        targets = examples["guess"].to_numpy().astype(bool)
        classifiers[view], log_odds = fit_calibrated(
            examples[view].combine_chunks(), targets, len(true_labels)
        )
        held_out_log_odds.append(log_odds)
    return DefectModel(classifiers, *fit_blend(held_out_log_odds, true_labels))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the labels and return each document's score, `kept` flag, and junk and toxic probabilities."""
    docs = read_corpus(spark, data_dir)
    scored_df = co_train(docs, read_corpus(spark, data_dir, "labels")).score(docs)
    return scored_df.select(
        "doc_id", "score", "kept", *(f"p_{defect}" for defect in DEFECTS)
    )
