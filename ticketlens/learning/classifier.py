"""A bag-of-words classifier that is trained, saved and applied with MLlib."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import CountVectorizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_max,
    array_position,
    col,
    element_at,
    lit,
    pmod,
    transform,
)

from ticketlens.operators.rows import ensure_min_partitions
from ticketlens.scratch import materialize
from ticketlens.sources.files import FileSystem, VersionedFolder

# Every task gets a copy of the model, so its size must not grow with the number of tickets. Tokens are hashed
# into a fixed number of buckets, and each bucket seen in training gets one weight per class.
_NUM_HASH_BUCKETS = 1 << 17
_EXAMPLES_PER_TASK = 200_000


@dataclass(frozen=True)
class TextClassifier:
    """Classifies rows by their ``tokens``. Models are versioned under ``folder`` and loaded from there for scoring."""

    folder: str
    tokens: Column

    def train(
        self,
        train_df: DataFrame,
        estimator: Estimator,
        task_examples: int = _EXAMPLES_PER_TASK,
    ) -> None:
        """Fit and save a model that predicts the string column ``target``. Nothing is saved for empty input.

        The estimator caches its feature vectors and scans them on every iteration, and they are much larger than
        the source files. Inputs with more than ``task_examples`` rows per core are therefore repartitioned to
        about that many rows per partition.
        """
        num_partitions = math.ceil(train_df.count() / task_examples)
        if not num_partitions:
            return
        num_cores = train_df.sparkSession.sparkContext.defaultParallelism
        train_df = self._with_terms(train_df).select("terms", "target")
        train_df = materialize(
            train_df.repartition(num_partitions)
            if num_partitions > num_cores
            else train_df
        )
        indexer = StringIndexer(
            inputCol="target", outputCol="label", stringOrderType="alphabetAsc"
        ).fit(train_df)
        vectorizer = CountVectorizer(
            inputCol="terms",
            outputCol="features",
            vocabSize=_NUM_HASH_BUCKETS,
            binary=True,
        )
        versions = self._versions(train_df)
        staging_path = versions.draft()
        Pipeline(stages=[indexer, vectorizer, estimator]).fit(train_df).save(
            staging_path
        )
        versions.publish(staging_path)

    def score(self, df: DataFrame, positive_class: str | None = None) -> DataFrame:
        """Add prediction columns from the saved model, or nulls if there is no model.

        ``predicted`` is the most likely class and ``confidence`` is its probability. ``chance`` is
        the probability of ``positive_class``.
        """
        versions = self._versions(df)
        if not versions.versions():
            return df.selectExpr(
                "*",
                "string(NULL) predicted",
                "double(NULL) confidence",
                "double(NULL) chance",
            )
        indexer, vectorizer, model = PipelineModel.load(versions.current()).stages
        classes = indexer.labels
        scored_df = model.transform(vectorizer.transform(self._with_terms(df)))
        probabilities = col("chances")
        max_probability = array_max("chances")
        return scored_df.withColumn(
            "chances", vector_to_array(col("probability"))
        ).select(
            *df.columns,
            element_at(
                lit(classes), array_position(probabilities, max_probability).cast("int")
            ).alias("predicted"),
            max_probability.alias("confidence"),
            (
                probabilities[classes.index(positive_class)]
                if positive_class in classes
                else lit(0.0)
            ).alias("chance"),
        )

    def _versions(self, df: DataFrame) -> VersionedFolder:
        return VersionedFolder(FileSystem(df.sparkSession, self.folder), self.folder)

    def _with_terms(self, df: DataFrame) -> DataFrame:
        """Add hashed tokens as ``terms``. A sentinel token keeps the vocabulary non-empty when no ticket has text."""
        buckets = transform(
            array_append(self.tokens, "*"),
            lambda token: pmod(F.hash(token), _NUM_HASH_BUCKETS),
        )
        return ensure_min_partitions(df).withColumn(
            "terms", buckets.cast("array<string>")
        )
