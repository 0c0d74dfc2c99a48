"""Read from a catalog namespace, or a data directory with one ``<name>.parquet`` per table and recorded feed."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ticketlens.model import FEEDS, TABLE_SCHEMAS, Feed, FeedRows, Tracker


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(
        f"{data_dir}/{table}.parquet"
    )


def read_tracker(spark: SparkSession, data_dir: str) -> Tracker:
    return Tracker(partial(read_table, spark, data_dir))


def read_namespace(spark: SparkSession, namespace: str) -> Tracker:
    return Tracker(lambda table: spark.table(f"`{namespace}`.{table}"))


def read_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return spark.read.schema(feed.schema).parquet(f"{data_dir}/{feed.name}.parquet")


def read_feeds(
    spark: SparkSession, data_dir: str, feeds: Iterable[Feed] = FEEDS
) -> FeedRows:
    return {feed: read_feed(spark, data_dir, feed) for feed in feeds}
