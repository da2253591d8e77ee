"""Scoring, feature importances and persistence for trained delay models."""

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    LogisticRegressionModel,
    ProbabilisticClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taskloom.functions.columns import quoted_column
from taskloom.prediction.forest_scoring import FlatForest
from taskloom.prediction.frame import add_missing_feature_columns
from taskloom.schema import FEATURES, NUMERIC_FEATURES, TEXT_FEATURES
from taskloom.sources.tables import create_small_table
from taskloom.sources.workspace import glob_paths

_METADATA_SCHEMA = (
    "model_name STRING, feature_columns ARRAY<STRING>, text_features ARRAY<STRING>, "
    "numeric_features ARRAY<STRING>, slot_names ARRAY<STRING>, training_rows BIGINT"
)
_IMPORTANCES_SCHEMA = "feature STRING, model_name STRING, importance DOUBLE, position INT, in_top_15 BOOLEAN"


@dataclass(frozen=True)
class DelayModel:
    """A classifier and its fitted preprocessing, composed entirely of built-in Spark ML stages.

    For random forests, ``forest`` holds a flat array representation that computes the same probabilities faster.
    """

    name: str
    transformer: PipelineModel
    slot_names: list[str]
    training_rows: int | None
    forest: FlatForest | None = None

    @property
    def classifier(self) -> ProbabilisticClassificationModel:
        """The fitted classifier, which is the final pipeline stage."""
        return self.transformer.stages[-1]

    def score(self, tasks: DataFrame) -> DataFrame:
        """Add ``delay_probability`` to a batch or streaming DataFrame. Missing feature columns are treated as null."""
        predictions = self.transformer.transform(add_missing_feature_columns(tasks))
        if self.forest is None:
            probability = F.unwrap_udt(self.classifier.getProbabilityCol())["values"][1]
        else:
            probability = self.forest.probability(
                self.classifier.getFeaturesCol(), len(self.slot_names)
            )
        return predictions.select(
            *map(quoted_column, tasks.columns), probability.alias("delay_probability")
        )

    def importances(self, spark: SparkSession) -> DataFrame:
        """Rank features by signed coefficient or, for tree models, by impurity-based importance."""
        is_linear = isinstance(self.classifier, LogisticRegressionModel)
        values = (
            (
                self.classifier.coefficients
                if is_linear
                else self.classifier.featureImportances
            )
            .toArray()
            .tolist()
        )
        ranked = sorted(
            zip(self.slot_names, values), key=lambda item: (-item[1], item[0])
        )
        rows = [
            (feature, self.name, value, rank, rank <= 15)
            for rank, (feature, value) in enumerate(ranked, 1)
        ]
        return create_small_table(spark, rows, _IMPORTANCES_SCHEMA)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the pipeline stages, then the model metadata, which also serves as the completion marker."""
        self.transformer.write().overwrite().save(f"{path}/stages")
        metadata = [
            (
                self.name,
                FEATURES,
                TEXT_FEATURES,
                NUMERIC_FEATURES,
                self.slot_names,
                self.training_rows,
            )
        ]
        create_small_table(spark, metadata, _METADATA_SCHEMA).write.json(
            f"{path}/description", mode="overwrite"
        )

    @staticmethod
    def is_saved(spark: SparkSession, path: str) -> bool:
        """Return whether a fully saved model exists at ``path``."""
        return bool(glob_paths(spark, f"{path}/description/*.json"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "DelayModel":
        """Load a saved model; no training data is needed. Raises ``FileNotFoundError`` if none exists at ``path``."""
        if not cls.is_saved(spark, path):
            raise FileNotFoundError(f"No saved delay model at {path}")
        metadata = spark.read.json(f"{path}/description", _METADATA_SCHEMA).head()
        pipeline_model = PipelineModel.load(f"{path}/stages")
        is_forest = isinstance(
            classifier := pipeline_model.stages[-1], RandomForestClassificationModel
        )
        forest = (
            FlatForest.read(spark, f"{path}/stages/stages/*_{classifier.uid}")
            if is_forest
            else None
        )
        return cls(
            metadata.model_name,
            pipeline_model,
            metadata.slot_names,
            metadata.training_rows,
            forest,
        )
