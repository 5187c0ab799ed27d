"""Learning reason codes from incident descriptions, to fill in missing or unusable codes.

Incidents whose trimmed, upper-cased code is one of the known reason codes
and whose description is non-empty are the labelled examples.  A Spark ML
pipeline turns each description into hashed word and word-pair counts and
fits a multinomial naive Bayes model: training aggregates counts per code
across the cluster, and the fitted model has a fixed size (codes x hashed
features), so scoring runs inside the tasks.  Incidents with
``load_id % 5 == 0`` are held out of training to measure accuracy.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import (
    HashingTF,
    IndexToString,
    NGram,
    RegexTokenizer,
    SQLTransformer,
    StringIndexer,
    StringIndexerModel,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petromart.schemas import REASON_CODES

HOLDOUT_MODULUS = 5
HASHED_FEATURES = 1 << 18


def with_label(staged: DataFrame) -> DataFrame:
    """Staged incidents with ``label_code`` (the known code, else NULL) and a non-empty description."""
    code = F.upper(F.trim(F.col("reason_code")))
    return (staged.where(F.col("reason_desc").isNotNull() & (F.length(F.trim("reason_desc")) > 0))
            .withColumn("label_code", F.when(code.isin(*REASON_CODES), code)))


def build_pipeline() -> Pipeline:
    tokens = RegexTokenizer(inputCol="reason_desc", outputCol="_words", pattern=r"[^\p{L}\p{N}]+",
                            gaps=True, toLowercase=True)
    pairs = NGram(n=2, inputCol="_words", outputCol="_pairs")
    both = SQLTransformer(statement="SELECT *, concat(_words, _pairs) AS _terms FROM __THIS__")
    tf = HashingTF(inputCol="_terms", outputCol="features", numFeatures=HASHED_FEATURES)
    index = StringIndexer(inputCol="label_code", outputCol="label", handleInvalid="skip")
    nb = NaiveBayes(modelType="multinomial", smoothing=1.0, featuresCol="features", labelCol="label")
    return Pipeline(stages=[tokens, pairs, both, tf, index, nb])


@dataclass
class ReasonModel:
    model: PipelineModel
    holdout_accuracy: float | None
    holdout_rows: int

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add ``predicted_code``; the label indexer is left out so unlabelled rows are kept."""
        indexer = next(s for s in self.model.stages if isinstance(s, StringIndexerModel))
        scoring = PipelineModel(stages=[s for s in self.model.stages if s is not indexer])
        decode = IndexToString(inputCol="prediction", outputCol="predicted_code", labels=indexer.labels)
        return decode.transform(scoring.transform(rows))


def train(staged: DataFrame) -> ReasonModel:
    """Fit on labelled incidents outside the hold-out and measure accuracy on the hold-out."""
    labelled = with_label(staged).where(F.col("label_code").isNotNull())
    holdout = F.pmod(F.col("load_id"), F.lit(HOLDOUT_MODULUS)) == 0
    model = build_pipeline().fit(labelled.where(~holdout))
    held = labelled.where(holdout)
    scored = ReasonModel(model, None, 0).predict(held)
    row = scored.agg(F.count(F.lit(1)).alias("n"),
                     F.sum(F.when(F.col("predicted_code") == F.col("label_code"), 1).otherwise(0)).alias("hit"),
                     ).collect()[0]
    accuracy = (row["hit"] / row["n"]) if row["n"] else None
    return ReasonModel(model, accuracy, int(row["n"]))


def fill_missing_codes(staged: DataFrame, model: ReasonModel | None = None) -> DataFrame:
    """(load_id, predicted_code) for incidents with a description but no usable code."""
    model = model or train(staged)
    unlabelled = with_label(staged).where(F.col("label_code").isNull())
    return model.predict(unlabelled).select("load_id", "predicted_code")
