"""Logistic regression pipeline shared by the conversion, confirmation and churn models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from tapledger.plans.lineage import materialize

MAX_CATEGORIES = 100_000

# Precision of the Gaussian prior on each coefficient. Unlike a fixed per-example penalty, this regularization
# shrinks rare campaigns towards the mean and weakens as the training set grows.
PRIOR_PRECISION = 10.0


def train_classifier(
    examples: DataFrame,
    features: Sequence[str],
    label_col: str,
    path: str,
    max_categories: int = MAX_CATEGORIES,
) -> PipelineModel:
    """Fit a classifier for the boolean ``label_col`` on numeric and string ``features``, and save it to ``path``.

    Examples are neither sampled nor binned, and numeric nulls are imputed as 0. A string feature's ``max_categories``
    most frequent values each get a coefficient; null, unseen and rarer values share one more. One all-null
    pseudo-example per class is added so that the fit is defined for small, single-class or empty training sets.
    """
    pseudo_examples = examples.sparkSession.range(2, numPartitions=1).toDF("label")
    labelled_df = examples.select(
        *features, col(label_col).cast("bigint").alias("label")
    )
    smoothed_df = labelled_df.unionByName(pseudo_examples, allowMissingColumns=True)
    train_df = materialize(smoothed_df.groupBy(*features, "label").count())
    classifier = LogisticRegression(
        regParam=PRIOR_PRECISION / train_df.agg(F.sum("count")).first()[0],
        weightCol="count",
        standardization=False,
        maxIter=40,
        tol=1e-4,
        probabilityCol="chances",
    )
    Pipeline(
        stages=[*_build_feature_stages(train_df, features, max_categories), classifier]
    ).fit(train_df).save(path)
    # Reload because a freshly fitted model references its SparkSession, which cannot always be serialized to tasks.
    return PipelineModel.load(path)


def _build_feature_stages(
    train_df: DataFrame, features: Sequence[str], max_categories: int
) -> list:
    """Build the pipeline stages that encode ``features`` and assemble them into one vector."""
    categorical_cols = [
        name for name in features if dict(train_df.dtypes)[name] == "string"
    ]
    # Prefix every value because Spark rejects an empty string as a category name.
    select_exprs = (
        (
            f"concat('=', {name}) AS {name}Value"
            if name in categorical_cols
            else f"zeroifnull({name}) AS {name}Encoded"
        )
        for name in features
    )
    stages = [
        SQLTransformer(statement=f"SELECT *, {', '.join(select_exprs)} FROM __THIS__")
    ]
    for name in categorical_cols:
        counts = (
            train_df.dropna(subset=name)
            .groupBy(name)
            .agg(F.sum("count").alias("count"))
        )
        categories = [
            f"={value}"
            for value, _ in counts.orderBy(desc("count"), name).take(max_categories)
        ] or ["="]
        stages.append(
            StringIndexerModel.from_labels(
                categories, f"{name}Value", f"{name}Index", handleInvalid="keep"
            )
        )
        stages.append(
            OneHotEncoder(
                inputCol=f"{name}Index", outputCol=f"{name}Encoded", dropLast=False
            )
        )
    return [
        *stages,
        VectorAssembler(
            inputCols=[f"{name}Encoded" for name in features], outputCol="features"
        ),
    ]


def predict(
    model: PipelineModel, examples: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Score each example, returning ``passthrough_cols`` and the positive-class ``probability``."""
    return model.transform(examples).select(
        *passthrough_cols, vector_to_array("chances")[1].alias("probability")
    )
