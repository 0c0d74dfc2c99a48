"""Read-only profiling and data quality reports for feeds, before or after loading."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    get,
    isnotnull,
    length,
    lit,
    when,
    zeroifnull,
)

from ticketlens.functions import dates
from ticketlens.functions.text import is_null_or_empty, strip
from ticketlens.ingest.loading import deduplicate_and_validate
from ticketlens.model import FEEDS, FeedRows
from ticketlens.operators.constraints import is_valid
from ticketlens.operators.rows import union_all


def column_profile(feeds: FeedRows) -> DataFrame:
    """Return null, blank, padded and distinct value counts, and min and max lengths, per feed and column."""
    cell_dfs = []
    for feed, df in feeds.items():
        unpivoted_df = df.select(*feed.cells).unpivot(
            [], feed.cells, "column_name", "cell"
        )
        # Add a zero-weight placeholder row per column so that empty feeds still appear in the result.
        placeholder_df = df.sparkSession.tvf.explode(lit(feed.cells)).toDF(
            "column_name"
        )
        weighted_df = union_all(
            [
                unpivoted_df.withColumn("n", lit(1)),
                placeholder_df.withColumn("n", lit(0)),
            ]
        )
        cell_dfs.append(weighted_df.withColumn("feed", lit(feed.name)))

    value_counts_df = (
        union_all(cell_dfs)
        .groupBy("feed", "column_name", "cell")
        .agg(F.sum("n").alias("n"))
    )
    return (
        value_counts_df.withColumn("core", strip("cell"))
        .groupBy("feed", "column_name")
        .agg(
            F.sum("n").alias("row_count"),
            F.expr("sum(if(cell IS NULL, n, 0))").alias("null_cells"),
            F.expr("sum(if(core = '', n, 0))").alias("blank_cells"),
            F.expr("sum(if(core <> '' AND core <> cell, n, 0))").alias("padded_cells"),
            count("cell").alias("distinct_values"),
            F.min(length("cell")).cast("bigint").alias("min_length"),
            F.max(length("cell")).cast("bigint").alias("max_length"),
        )
    )


def key_conflicts(feeds: FeedRows) -> DataFrame:
    """Return ids that have conflicting versions within a feed, i.e. corrections that a load would reject."""
    keyed_df = union_all(
        df.select(
            lit(feed.name).alias("feed"),
            strip(feed.key).alias("record_id"),
            array(*feed.cells[1:]).alias("contents"),
            "line_no",
        )
        for feed, df in feeds.items()
    )
    return (
        keyed_df.filter(~is_null_or_empty("record_id"))
        .groupBy("feed", "record_id")
        .agg(
            count("*").alias("row_count"),
            count_distinct("contents").alias("versions"),
            F.min("line_no").alias("first_line_no"),
            F.max("line_no").alias("last_line_no"),
        )
        .filter("versions > 1")
    )


def reconciliation(feeds: FeedRows) -> DataFrame:
    """Count each feed's duplicate, invalid, key-conflicting and loadable rows, assuming an empty store."""
    validated_df = union_all(
        deduplicate_and_validate(df, feed).select(
            lit(FEEDS.index(feed)).alias("feed_no"),
            lit(feed.table).alias("table"),
            when(is_valid(), col(f"record.{feed.key}").cast("string")).alias("key"),
            "copies",
        )
        for feed, df in feeds.items()
    )
    # Aggregate to at most one row per key and feed. If feeds share a key, the first to load takes precedence.
    key_counts_df = validated_df.groupBy("table", "key", "feed_no").agg(
        F.sum("copies").alias("sent"), count("*").alias("n")
    )
    is_loadable = isnotnull("key") & (
        col("feed_no") == F.min("feed_no").over(Window.partitionBy("table", "key"))
    )
    count_exprs = {
        "delivered": "sent",
        "repeats": "sent - n",
        "invalid": "if(key IS NULL, n, 0)",
        "key_clashes": "if(key IS NULL, 0, n - loads)",
        "loaded": "loads",
    }
    all_feeds_df = validated_df.sparkSession.tvf.explode(
        lit([FEEDS.index(feed) for feed in feeds])
    ).toDF("feed_no")
    return (
        union_all(
            [key_counts_df.withColumn("loads", is_loadable.cast("int")), all_feeds_df]
        )
        .groupBy(get(lit([feed.name for feed in FEEDS]), "feed_no").alias("feed"))
        .agg(
            *(
                zeroifnull(F.sum(F.expr(expr))).alias(name)
                for name, expr in count_exprs.items()
            )
        )
    )


def with_parsed_dates(df: DataFrame, column: str = "published_on") -> DataFrame:
    """Parse each row's date leniently, report the matching format, and flag ambiguous day/month order."""
    text = col("text")
    dates_by_format = {
        "day_first": dates.day_first(text),
        "month_first": dates.month_first(text),
        "year_first": dates.year_first(text),
        "month_name": dates.month_name(text),
    }
    matched_formats = (when(isnotnull(name), name) for name in dates_by_format)
    return (
        df.select("line_no", dates.normalize_date_text(column).alias("text"))
        .withColumns(dates_by_format)
        .select(
            "line_no",
            coalesce(*dates_by_format).alias("parsed_on"),
            coalesce(*matched_formats, lit("unreadable")).alias("reading"),
            F.expr("coalesce(day_first <> month_first, false)").alias("ambiguous"),
        )
    )
