"""Jobs that process recorded responses from the paginated feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biotally.feeds import GBIF, IDIGBIO, OBIS, SOURCES, Feed
from biotally.functions.page_records import limit_page_batch_size
from biotally.operators import pages
from biotally.sources.tables import Tables
from biotally.sources.topics import FileTopics
from biotally.storage import resolve_output_folder
from biotally.streaming.harvest import harvest


def _harvest_feed(tables: Tables, feed: Feed, output_dir: str | None) -> DataFrame:
    spark = tables.spark
    output = resolve_output_folder(spark, output_dir)
    topics = FileTopics(f"{output}/topics").create(spark)
    harvest(
        tables.stream("feed_pages"),
        topics,
        f"{output}/harvest/{feed.name}",
        [feed.name],
    )
    published = topics.read(spark, [feed.name])
    if feed.cursor_parameter:
        pages.run_cursors(published).write.parquet(
            f"{output}/cursors/{feed.name}", "overwrite"
        )
    return pages.harvested_records(published)


def harvest_idigbio(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each item's data from the first 720 pages of every iDigBio run.

    Failed pages are skipped and reported to the failure topic. Returns the published records.
    """
    return _harvest_feed(Tables(spark, data_dir), IDIGBIO, output_dir)


def harvest_obis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish all results from the first 720 pages of every OBIS run and save each run's cursor.

    Failed pages are skipped and reported to the failure topic. Returns the published records.
    """
    return _harvest_feed(Tables(spark, data_dir), OBIS, output_dir)


def harvest_gbif_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish all results from the unbounded GBIF feed without deduplicating refetched pages.

    Fetches include the retries and restarts from page 0 made by ``sources.web_feeds``.
    Returns the published records.
    """
    return _harvest_feed(Tables(spark, data_dir), GBIF, output_dir)


def page_cursors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the resume cursor before and after each fetch of an OBIS run."""
    return pages.page_cursors(Tables(spark, data_dir).read("feed_pages"))


def harvest_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the outcome and data volume of each harvester run."""
    return pages.run_summary(Tables(spark, data_dir).read("feed_pages"))


def harvest_missing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the missing page ranges for each run of a bounded feed."""
    return pages.find_missing_pages(Tables(spark, data_dir).read("feed_pages"))


def publish_missing_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate and publish the fetched records that are missing from the message log.

    Records published by earlier runs count as delivered. Returns all records recovered so far.
    """
    tables = Tables(spark, data_dir)
    recovered_topics = FileTopics(
        f"{resolve_output_folder(spark, output_dir)}/recovered_topics"
    ).create(spark)
    delivered = tables.subscribed_messages().unionByName(
        recovered_topics.read(spark, SOURCES)
    )
    with limit_page_batch_size(spark):
        recovered_topics.publish(
            pages.missing_record_messages(tables.read("feed_pages"), delivered)
        )
    return recovered_topics.read(spark).select(
        F.col("topic").alias("source"),
        pages.get_header("record_id"),
        pages.get_header("fetch_id", "long"),
        pages.get_header("position", "int"),
        pages.get_header("times_fetched", "long"),
    )
