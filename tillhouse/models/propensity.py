"""Predict the probability of a binary order outcome with logistic regression.

A high-cardinality ID, such as the merchant, is target encoded rather than one-hot encoded. The
target statistics (``track_records``) are stored as a table and joined, so they can be of any size.
"""

from __future__ import annotations

import json
import logging
import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.frames import with_sql_columns, aliased_exprs, project
from tillhouse.operators.lookup import lookup_join
from tillhouse.storage.folder import Folder

log = logging.getLogger(__name__)

_FOLDS = 5
# Target encoding smoothing: the number of pseudo-observations at the base rate added to each ID.
_PRIOR_ORDERS = 10
_HASHED_FEATURES = 4096


@dataclass(frozen=True)
class OutcomeSpec:
    """Column names for an outcome's boolean label, target-encoded ID, and categorical and numeric features."""

    label: str
    tracked_id: str
    categories: tuple[str, ...]
    numbers: tuple[str, ...]


@dataclass(frozen=True)
class PropensityModel:
    """A fitted model. If the training data lacks either class, it has no regression and predicts the base rate."""

    outcome: OutcomeSpec
    base_rate: float
    track_records: DataFrame
    regression: LogisticRegressionModel | None

    @classmethod
    def train(
        cls, examples: DataFrame, outcome: OutcomeSpec, path: str
    ) -> PropensityModel:
        """Fit a model and save it under ``path``, which must not exist. ``examples`` is scanned twice."""
        spark = examples.sparkSession
        folder = Folder(examples.sparkSession, path)
        examples = project(
            examples,
            "*",
            label=f"double({outcome.label})",
            fold=f"pmod(xxhash64(order_id), {_FOLDS})",
        )
        fold_count_exprs = {
            name: f"array({', '.join(f'count_if(fold = {fold} AND {condition})' for fold in range(_FOLDS))})"
            for name, condition in (("fold_orders", "true"), ("fold_hits", "label = 1"))
        }
        target_stats = examples.groupBy(outcome.tracked_id).agg(
            *aliased_exprs(
                orders="count(*)", hits="count_if(label = 1)", **fold_count_exprs
            )
        )
        target_stats.write.parquet(folder.path("track_records"))
        target_stats = spark.read.schema(target_stats.schema).parquet(
            folder.path("track_records")
        )
        total_count, positive_count = target_stats.selectExpr(
            "coalesce(sum(orders), 0)", "coalesce(sum(hits), 0)"
        ).collect()[0]
        base_rate = (positive_count + 1) / (total_count + 2)

        if has_regression := 0 < positive_count < total_count:
            # Use out-of-fold statistics to avoid target leakage.
            training_data = _build_features(
                examples,
                outcome,
                target_stats,
                base_rate,
                "hits - fold_hits[fold]",
                "orders - fold_orders[fold]",
            )
            estimator = LogisticRegression(
                regParam=_PRIOR_ORDERS / total_count,
                standardization=False,
                maxIter=30,
                tol=1e-4,
            )
            estimator.fit(training_data.select("features", "label")).save(
                folder.path("regression")
            )
        folder.create_text(
            "model.json",
            json.dumps({"base_rate": base_rate, "has_regression": has_regression}),
        )
        return cls.load(spark, outcome, path)

    @classmethod
    def load(
        cls, spark: SparkSession, outcome: OutcomeSpec, path: str
    ) -> PropensityModel:
        folder = Folder(spark, path)
        metadata = json.loads(folder.read_text("model.json"))
        regression = (
            LogisticRegressionModel.load(folder.path("regression"))
            if metadata["has_regression"]
            else None
        )
        return cls(
            outcome,
            metadata["base_rate"],
            spark.read.parquet(folder.path("track_records")),
            regression,
        )

    def score(self, orders: DataFrame) -> DataFrame:
        """Add a non-null ``probability`` column. The label column is not read."""
        if self.regression is None:
            return project(orders, "*", probability=f"{self.base_rate}D")
        predictions = self.regression.transform(
            _build_features(
                orders,
                self.outcome,
                self.track_records,
                self.base_rate,
                "hits",
                "orders",
            )
        )
        return predictions.select(
            *orders.columns, vector_to_array("probability")[1].alias("probability")
        )


def report_auc(predictions: DataFrame, outcome: OutcomeSpec, path: str) -> None:
    """Log the area under the ROC curve for labelled predictions and save it alongside the model."""
    scores_and_labels = project(
        predictions, rawPrediction="probability", label=f"double({outcome.label})"
    )
    auc = BinaryClassificationEvaluator().evaluate(scores_and_labels)
    log.info("Area under the ROC curve for %s: %.3f", outcome.label, auc)
    Folder(predictions.sparkSession, path).create_text(
        "quality.json", json.dumps({"area_under_roc": auc})
    )


def _build_features(
    examples: DataFrame,
    outcome: OutcomeSpec,
    target_stats: DataFrame,
    base_rate: float,
    positives_expr: str,
    total_expr: str,
) -> DataFrame:
    smoothed_rate = f"(({positives_expr} + {_PRIOR_ORDERS * base_rate}D) / ({total_expr} + {_PRIOR_ORDERS}))"
    encoded_examples = with_sql_columns(
        lookup_join(examples, target_stats, [outcome.tracked_id], spread_by="order_id"),
        track_record=f"ln({smoothed_rate} / (1 - {smoothed_rate})) - ({math.log(base_rate / (1 - base_rate))}D)",
    )
    hasher = FeatureHasher(
        inputCols=["track_record", *outcome.numbers, *outcome.categories],
        categoricalCols=list(outcome.categories),
        numFeatures=_HASHED_FEATURES,
        outputCol="features",
    )
    return hasher.transform(encoded_examples)
