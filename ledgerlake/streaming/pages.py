"""Continuous ingest of API pages, emitting each request's records once.

Pages arrive in any order.  Each micro-batch lands its page fetches,
bucketed by request, then reads back only the buckets of the requests it
touched that were not emitted yet.  Their page chains are walked once
(:mod:`ledgerlake.sources.api_pages`), and a request whose chain is now
complete has its records appended to the output and its id to the emitted
set.  Pages of unfinished requests stay landed for later batches.  Every
write is keyed by batch id and done at most once, so a restart neither
loses nor doubles records, and a page fetched twice still gives its
records once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.plans.storage import materialize
from ledgerlake.sources import api_pages
from ledgerlake.sources.schemas import API_PAGES_SCHEMA, BRONZE_COLUMNS
from ledgerlake.streaming import sinks

RECORD_COLUMNS = ["request_id", "page_no", "record_index"] + BRONZE_COLUMNS

RECORDS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("record_index", T.IntegerType()),
    ]
    + [T.StructField(c, T.StringType()) for c in BRONZE_COLUMNS]
)

EMITTED_SCHEMA = T.StructType([T.StructField("request_id", T.LongType())])


# Folders that each batch of pages is split into, by a hash of the request.
BUCKETS = 64

# Most pending request ids that are shipped to every task.
BROADCAST_REQUESTS = 1_000_000


class PageIngestSinks:
    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.pages = f"{self.root}/landed_pages"
        self.records = f"{self.root}/records"
        self.emitted = f"{self.root}/emitted_requests"
        self.checkpoint = f"{self.root}/_checkpoint"

    def landed_pages(self, spark: SparkSession) -> DataFrame:
        return sinks.read_batches(spark, self.pages, API_PAGES_SCHEMA)

    def write(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        bucket = F.pmod(F.xxhash64("request_id"), F.lit(BUCKETS)).cast("int").alias("bucket")
        sinks.write_batch_once(batch.select("*", bucket), self.pages, batch_id, partition_by="bucket")
        done = sinks.read_batches(spark, self.emitted, EMITTED_SCHEMA)
        touched = batch.select("request_id", bucket).distinct()
        pending = materialize(touched.join(done, "request_id", "left_anti"))
        buckets = [row["bucket"] for row in pending.select("bucket").distinct().collect()]
        ids = pending.select("request_id")
        if ids.limit(BROADCAST_REQUESTS + 1).count() <= BROADCAST_REQUESTS:
            ids = F.broadcast(ids)
        landed = self.landed_pages(spark).filter(F.col("bucket").isin(buckets)) if buckets else self.landed_pages(spark).limit(0)
        pages = landed.join(ids, "request_id", "left_semi")
        chains = materialize(api_pages.page_chains(pages))
        sinks.write_batch_once(api_pages.parsed_records(pages, chains), self.records, batch_id)
        complete = api_pages.request_outcomes(pages, chains=chains).filter("complete").select("request_id")
        sinks.write_batch_once(complete, self.emitted, batch_id)

    def emitted_records(self, spark: SparkSession) -> DataFrame:
        return sinks.read_batches(spark, self.records, RECORDS_SCHEMA).select(*RECORD_COLUMNS)


def start_page_ingest(pages_stream: DataFrame, root: str, available_now: bool = True):
    """Start the page ingest query; returns it and its sinks."""
    out = PageIngestSinks(root)
    writer = pages_stream.writeStream.foreachBatch(out.write).option("checkpointLocation", out.checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(), out
