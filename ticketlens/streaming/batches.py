"""Read feeds as streams and write each micro-batch exactly once."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructField

from ticketlens.model import Feed
from ticketlens.operators.rows import get_latest_per_key
from ticketlens.scratch import temporary_results
from ticketlens.sources.store import Store


def read_feed_stream(spark: SparkSession, input_dir: str, feed: Feed) -> DataFrame:
    """Stream the Parquet files moved into ``input_dir``, either individually or as whole directories."""
    # Raise maxFileAge, or Spark would skip files that are much older than the newest one.
    return (
        spark.readStream.schema(feed.schema)
        .options(recursiveFileLookup=True, maxFileAge="36500d")
        .parquet(input_dir)
    )


def with_state_partitions(spark: SparkSession, num_partitions: int = 2) -> SparkSession:
    """Create a session for a stream with little state; Spark keeps and commits one state store per shuffle partition."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", num_partitions)
    return session


def foreach_labeled_batch(
    stream_df: DataFrame, process_batch: Callable[[DataFrame, str], None]
) -> DataStreamWriter:
    """Call ``process_batch(batch_df, label)`` per micro-batch, with a store label that is stable across replays."""

    def process_with_label(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with temporary_results():
            process_batch(batch_df, f"stream-{query_id}-{batch_id:010d}")

    return stream_df.writeStream.foreachBatch(process_with_label)


def run_available_now(writer: DataStreamWriter, checkpoint_dir: str) -> None:
    """Start a streaming query from its checkpoint, process all available data, and stop."""
    writer.option("checkpointLocation", checkpoint_dir).trigger(
        availableNow=True
    ).start().awaitTermination()


@dataclass(frozen=True)
class SummaryTable:
    """An auxiliary table that a stream maintains incrementally to avoid rescanning ``sources``.

    It is labelled with a fingerprint of the source tables. Any write that the stream did not account for, whether
    from another job or a partially completed batch, makes it stale.
    """

    name: str
    sources: Sequence[str]

    def is_stale(self, store: Store) -> bool:
        return store.labels(self.name) != [store.state(*self.sources)]

    def save(self, store: Store, df: DataFrame) -> None:
        store.replace({self.name: df}, store.state(*self.sources))


@dataclass(frozen=True)
class LatestTable:
    """A merge-on-read auxiliary table that exposes the row with the highest ``order`` for each key.

    A merge appends only its own rows, and reads deduplicate by key. Every ``merges_per_rewrite`` merges
    the table is compacted to drop superseded rows, which avoids a full rewrite in every batch.
    """

    name: str
    fields: Sequence[StructField]
    keys: Sequence[str]
    order: Sequence[str]
    merges_per_rewrite: int = 32

    def merge(self, store: Store, updates_df: DataFrame, label: str) -> None:
        store.append(
            {self.name: get_latest_per_key(updates_df, self.keys, self.order)}, label
        )
        if len(store.labels(self.name)) > self.merges_per_rewrite:
            store.replace({self.name: self.read(store)})

    def read(self, store: Store) -> DataFrame:
        return get_latest_per_key(
            store.read(self.name, self.fields), self.keys, self.order
        )
