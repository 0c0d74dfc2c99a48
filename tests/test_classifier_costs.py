"""Check that training limits the number of examples per task."""

from pyspark.ml.classification import NaiveBayes
from pyspark.sql.functions import array

from tests.metrics import measured
from ticketlens.learning.classifier import TextClassifier


def test_training_spreads_single_partition_input_across_tasks(spark, tmp_path):
    num_tasks = spark.sparkContext.defaultParallelism + 3
    examples = spark.range(50 * num_tasks, numPartitions=1).selectExpr(
        "string(id % 2) AS target"
    )
    classifier = TextClassifier(str(tmp_path / "model"), array("target"))
    with measured(spark) as metrics:
        classifier.train(examples, NaiveBayes(), task_examples=50)
    assert metrics["most_tasks"] == num_tasks
    assert (
        classifier.score(examples).filter("predicted = target").count()
        == 50 * num_tasks
    )
