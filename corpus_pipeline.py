"""Turn a table of documents into training sequences.

Toxic, near-duplicate and benchmark-contaminated documents are removed, PII is redacted, and the remaining text is
packed into sequences. Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the data directory with the ``documents``, ``labels`` and ``benchmark`` tables. All stages but the last
preserve their input columns. Null and empty texts pass every filter, but are deduplicated against each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from ticketlens.llm.decontamination.index import build_index, split_items
from ticketlens.llm.decontamination.screening import drop_contaminated
from ticketlens.llm.jobs import read_table, get_tokenizer_path
from ticketlens.llm.minhash.classes import drop_near_duplicates
from ticketlens.llm.packing import pack_sequences, explode_pieces
from ticketlens.llm.pii.detection import redact_pii
from ticketlens.llm.pii.labelling import generate_labelled_excerpts
from ticketlens.llm.pii.training import train_tagger
from ticketlens.llm.support.tables import materialize
from ticketlens.llm.toxicity import drop_toxic, train_toxicity_model
from ticketlens.scratch import temporary_results


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labelled documents in ``sf_dir`` and drop documents more likely toxic than not."""
    return drop_toxic(
        docs,
        train_toxicity_model(
            read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
        ),
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that quote an item from the ``benchmark`` table."""
    return drop_contaminated(
        docs, build_index(split_items(read_table(spark, sf_dir, "benchmark")))
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII in ``text`` with placeholders and recompute ``n_chars``, if present, for non-null texts."""
    redacted_df = docs.withColumn(
        "text", redact_pii(train_tagger(generate_labelled_excerpts(docs)))
    )
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn("n_chars", coalesce(length("text"), "n_chars"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and its position in a 1,024-token sequence."""
    return explode_pieces(pack_sequences(docs, get_tokenizer_path()))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with temporary_results() as retain:
            docs = retain(materialize(stage(spark, docs, sf_dir)))
    return docs
