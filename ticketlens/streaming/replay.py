"""Replay recorded feeds through a streaming job, to backfill it or to test restart recovery."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx
from pyspark.sql.streaming import DataStreamWriter

from ticketlens.model import FeedRows
from ticketlens.scratch import new_scratch_path
from ticketlens.session import run_concurrently
from ticketlens.sources.files import FileSystem
from ticketlens.streaming.batches import run_available_now, read_feed_stream


def replay(
    spark: SparkSession,
    feeds: FeedRows,
    build_writer: Callable[..., DataStreamWriter],
    batches: int = 3,
) -> None:
    """Replay the feeds as files in ascending ``line_no`` order, restarting the query after each batch.

    ``build_writer`` is called on every start with one stream per feed, so only the checkpoint and the
    store persist across restarts.
    """
    replay_dir = new_scratch_path(spark, "replay")
    fs = FileSystem(spark, replay_dir)
    staging_dirs = {feed: f"{replay_dir}/outbox/{feed.name}" for feed in feeds}
    input_dirs = {feed: f"{replay_dir}/inbox/{feed.name}" for feed in feeds}
    run_concurrently(
        spark,
        (
            partial(_write_batches, df, staging_dirs[feed], batches)
            for feed, df in feeds.items()
        ),
    )
    for input_dir in input_dirs.values():
        fs.make_folder(input_dir)
    for batch_id in range(batches):
        for feed in feeds:
            for batch_dir in fs.names(staging_dirs[feed], f"batch={batch_id}"):
                fs.move(
                    f"{staging_dirs[feed]}/{batch_dir}",
                    f"{input_dirs[feed]}/{batch_id}",
                )
        run_available_now(
            build_writer(
                *(read_feed_stream(spark, input_dirs[feed], feed) for feed in feeds)
            ),
            f"{replay_dir}/checkpoint",
        )


def _write_batches(rows: DataFrame, folder: str, batches: int) -> None:
    """Write the rows as batches of roughly equal size, partitioned by ``line_no`` range."""
    upper_bounds = rows.select(
        percentile_approx("line_no", [i / batches for i in range(1, batches + 1)])
    ).first()[0]
    batch_id = sum(
        ((col("line_no") > bound).cast("int") for bound in (upper_bounds or [])[:-1]),
        lit(0),
    )
    rows.withColumn("batch", batch_id).write.partitionBy("batch").parquet(folder)
