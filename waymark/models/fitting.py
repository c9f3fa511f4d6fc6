"""Shared regression training, evaluation and persistence for the ML jobs."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from waymark.storage.scratch import materialize
from waymark.storage.tables import Table

L2_PENALTY = 1e-3

# Round predictions to hide floating-point noise caused by task aggregation order.
DECIMALS = 6


@dataclass(frozen=True)
class RegressionSpec:
    """A generalized linear model spec: 'binomial' for a binary `outcome`, 'poisson' for a count.

    `features` maps feature names to SQL expressions over the input columns.
    """

    family: str
    outcome: str
    prediction: str
    features: Mapping[str, str]

    def learn(self, past: DataFrame, present: DataFrame, folder: str) -> DataFrame:
        """Train on `past` and return `present` with the prediction column added.

        The model and its evaluation metrics on `present` are saved under `folder`.
        """
        model = self.fit(past)
        lower_bound = 10**-DECIMALS if self.family == "poisson" else 0
        pred_sql = f"greatest(round(prediction, {DECIMALS}), {lower_bound}D) AS {self.prediction}"
        scored = materialize(
            model.transform(present).selectExpr(*present.columns, pred_sql), "scored"
        )
        save_model(model, self.quality(scored), folder)
        return scored

    def fit(self, examples: DataFrame) -> PipelineModel:
        """Fit a pipeline that derives the features and adds a `prediction` column."""
        feature_sql = ", ".join(
            f"DOUBLE({sql}) AS {name}" for name, sql in self.features.items()
        )
        featurizer = SQLTransformer(statement=f"SELECT *, {feature_sql} FROM __THIS__")
        assembler = VectorAssembler(inputCols=list(self.features), outputCol="features")
        train_df = featurizer.transform(examples).selectExpr(
            f"DOUBLE({self.outcome}) AS label", "1D AS trust", *self.features
        )
        # Low-weight examples labeled 0 and 1 keep the fit defined on empty or single-class data.
        prior = examples.sparkSession.range(2, numPartitions=1).selectExpr(
            "DOUBLE(id)", "0.01D", *("0D" for _ in self.features)
        )
        regression = GeneralizedLinearRegression(
            family=self.family, regParam=L2_PENALTY, weightCol="trust", tol=1e-3
        )
        model = regression.fit(
            assembler.transform(materialize(train_df.union(prior), "examples"))
        )
        return PipelineModel([featurizer, assembler, model])

    def quality(self, scored: DataFrame) -> DataFrame:
        """Return one row of metrics: `n_rows`, `loss` and `baseline_loss`.

        The baseline always predicts the mean label. The loss is the mean Poisson deviance for
        Poisson models and the mean squared error for binomial models, which also report `auc`.
        """
        eval_df = scored.selectExpr(
            f"DOUBLE({self.outcome}) AS y", f"{self.prediction} AS p"
        )
        if self.family == "poisson":
            return eval_df.selectExpr(
                "count(*) AS n_rows",
                "2 * avg(if(y > 0, y * ln(y / p), 0) - y + p) AS loss",
                "2 * (avg(if(y > 0, y * ln(y), 0)) - avg(y) * ln(avg(y))) AS baseline_loss",
            )
        evaluator = BinaryClassificationEvaluator(labelCol="y", rawPredictionCol="p")
        return eval_df.selectExpr(
            "count(*) AS n_rows",
            "avg(pow(y - p, 2)) AS loss",
            "var_pop(y) AS baseline_loss",
        ).withColumn("auc", lit(evaluator.evaluate(eval_df)))


def save_model(model: PipelineModel, metrics: DataFrame, folder: str) -> None:
    """Save the model under a unique name, then record its name and metrics in `folder/quality`."""
    name = f"model-{uuid.uuid4().hex}"
    model.save(f"{folder}/{name}")
    table = Table(metrics.sparkSession, f"{folder}/quality")
    table.replace(metrics.withColumn("model", lit(name)))


def load_model(spark: SparkSession, folder: str) -> PipelineModel:
    """Load the latest model saved under `folder`."""
    name = Table(spark, f"{folder}/quality").read().first().model
    return PipelineModel.load(f"{folder}/{name}")
