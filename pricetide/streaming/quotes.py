"""Streaming queries for market quotes and downloaded quote files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from pricetide.plans.market import (
    latest_quote_aggregate,
    monthly_closes,
    parse_quotes,
    usable_month,
)
from pricetide.sources.downloads import DownloadNames, empty_downloads, stream_downloads
from pricetide.sources.quote_files import list_quote_files, parse_quote_files
from pricetide.sources.upsert_table import UpsertTable
from pricetide.streaming.sink import start_update_stream


def closes_table(spark: SparkSession, output_dir: str) -> UpsertTable:
    """Return the table of closing prices per feed and month."""
    return UpsertTable(spark, f"{output_dir}/closes", ["feed_id", "month_start"])


def start_monthly_closes(
    quotes_df: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that updates :func:`closes_table`. A late quote with an older date never replaces a newer one."""
    table = closes_table(quotes_df.sparkSession, output_dir)
    return start_update_stream(
        monthly_closes(parse_quotes(quotes_df)), output_dir, table.upsert, interval
    )


def file_quotes_table(spark: SparkSession, output_dir: str) -> UpsertTable:
    """Return the table of parsed lines from all ingested quote files."""
    return UpsertTable(spark, f"{output_dir}/quotes", keys=())


def file_log_table(spark: SparkSession, output_dir: str) -> UpsertTable:
    """Return the ingestion log table, with each quote file's line count, usable line count and latest quote."""
    return UpsertTable(spark, f"{output_dir}/file_log", keys=())


def start_file_ingestion(
    files_df: DataFrame,
    output_dir: str,
    interval: str | None = None,
    names: DownloadNames = DownloadNames(),
    root: str | None = None,
) -> StreamingQuery:
    """Append each new quote file to :func:`file_quotes_table` and log it, even if it has no parseable lines.

    Pass ``root`` when streaming from a directory: an empty file triggers a micro-batch but produces no row in it.
    """
    quotes_table = file_quotes_table(files_df.sparkSession, output_dir)
    log_table = file_log_table(files_df.sparkSession, output_dir)

    def find_new_empty_files(batch_id: int) -> DataFrame:
        empty_files_df = empty_downloads(files_df.sparkSession, root)
        return (
            empty_files_df.join(log_table.read(batch_id - 1), "file_id", "left_anti")
            if batch_id
            else empty_files_df
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        lines_df = quotes_table.upsert(parse_quote_files(batch_df, names), batch_id)
        latest_quote = latest_quote_aggregate("line_no")
        file_stats_df = lines_df.groupBy("file_id").agg(
            count("*").alias("line_count"),
            count(usable_month()).alias("usable_count"),
            latest_quote["quote_date"].alias("last_date"),
            latest_quote["price"].alias("last_price"),
        )
        new_files_df = (
            batch_df.unionByName(find_new_empty_files(batch_id)) if root else batch_df
        )
        log_entries_df = (
            list_quote_files(new_files_df, names)
            .drop("has_header")
            .join(file_stats_df, "file_id", "left")
        )
        log_table.upsert(
            log_entries_df.fillna({"line_count": 0, "usable_count": 0}), batch_id
        )

    return start_update_stream(
        files_df.filter(col("file_name").endswith(names.quote_suffix)),
        output_dir,
        process_batch,
        interval,
    )


def start_folder_ingestion(
    spark: SparkSession,
    root: str,
    output_dir: str,
    interval: str | None = None,
    names: DownloadNames = DownloadNames(),
) -> StreamingQuery:
    """Run :func:`start_file_ingestion` on the files arriving under ``root``, including empty files."""
    return start_file_ingestion(
        stream_downloads(spark, root), output_dir, interval, names, root
    )
