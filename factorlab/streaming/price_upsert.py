"""Keep the latest price per (Dates, Symbol) while deliveries arrive as a stream.

Each micro-batch is merged into the target table, where the version with the greatest
``loaded_at`` wins. The stream itself keeps no state, so corrections may arrive
arbitrarily late. The target equals the batch answer however rows are split into
batches, and a restart neither loses nor doubles rows: a batch that is merged again
changes nothing.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlab.session import checkpoint_root
from factorlab.sources.merged import merge_rows, read_merged
from factorlab.sources.store import code_version
from factorlab.sources.tables import SCHEMAS, table_path

COLUMNS = ["Dates", "Symbol", "AdjPrc", "close", "MktCap", "TradeStop", "loaded_at"]


def _reader(spark: SparkSession, source: str):
    return spark.readStream.schema(SCHEMAS["prices"])


def stream_path(source: str) -> str:
    """The file source watches folders; a single delivered file is matched by a
    glob so that its folder is listed and only that file is read."""
    s = source.rstrip("/")
    return s[:-1] + "[" + s[-1] + "]" if s.endswith(".parquet") else s


def upsert_batch(target: str, batch: DataFrame) -> list[str]:
    """Merge a batch into the target table (greatest ``loaded_at`` wins); returns the months that were rewritten."""
    rows = batch.select(*COLUMNS, F.date_format("Dates", "yyyy-MM").alias("month"))
    return merge_rows(rows, target, ["Dates", "Symbol"], "loaded_at", "month")


def read_prices(spark: SparkSession, target: str) -> DataFrame:
    """The table that the stream maintains."""
    return read_merged(spark, target).select(*COLUMNS)


def run_price_upsert(spark: SparkSession, source_dir: str, target: str, checkpoint: str,
                     max_files_per_trigger: int | None = None) -> str:
    """Stream the price deliveries in ``source_dir`` into ``target`` until all
    available input is processed."""
    reader = _reader(spark, source_dir)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(stream_path(source_dir)).select(*COLUMNS)

    def merge(batch: DataFrame, epoch_id: int) -> None:
        upsert_batch(target, batch)

    q = (stream.writeStream.foreachBatch(merge)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    return target


def price_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest price per session and symbol maintained from a stream of deliveries.

    The table and the stream's progress lie below ``spark.checkpoint.dir``, which must be set.
    """
    source = table_path(data_dir, "prices")
    key = hashlib.sha1(f"{data_dir} {code_version(__name__)}".encode()).hexdigest()[:16]
    base = f"{checkpoint_root(spark)}/price_stream-{key}"
    run_price_upsert(spark, source, f"{base}/table", f"{base}/checkpoint")
    return read_prices(spark, f"{base}/table")
