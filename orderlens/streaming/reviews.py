"""Keep each order's selected review current while review rows arrive as a stream.

Each micro-batch is reduced to per-order review summaries (``review_state``) and merged exactly with the
stored ones (``merge_review_states``), of which only the buckets that hold its orders are rewritten. The
summaries are mergeable, so a review answered months after the others of its order still replaces the
selection when it ranks first, without rereading earlier batches.

Restart safety: Structured Streaming's checkpoint replays an uncommitted batch with the same id and the same
files. A batch takes effect in one step and batches that have done so are left out, so a replay neither loses
nor double-counts rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from orderlens.operators import reviews as R
from orderlens.schemas import ORDER_REVIEWS
from orderlens.sources.buckets import BUCKET, read_buckets, update_buckets


def apply_batch(spark: SparkSession, batch: DataFrame, batch_id: int, out: str) -> None:
    """Merge one micro-batch of review rows into the keyed state table under ``out``."""

    def merge(old: DataFrame | None, new: DataFrame) -> DataFrame:
        new = new.drop(BUCKET)
        return new if old is None else R.merge_review_states(old.drop(BUCKET), new)

    update_buckets(R.review_state(batch), out, "order_id", merge, batch=batch_id)


def start(spark: SparkSession, source_dir: str, out: str, checkpoint: str, max_files_per_trigger: int | None = None,
          available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start the stream over Parquet review files arriving in ``source_dir``."""
    reader = spark.readStream.schema(ORDER_REVIEWS.schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source_dir)
    writer = stream.writeStream.foreachBatch(lambda df, bid: apply_batch(spark, df, bid, out)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def current_selection(spark: SparkSession, out: str) -> DataFrame:
    """The selected review per order as of the last committed batch."""
    state = read_buckets(spark, out)
    if state is None:
        raise FileNotFoundError(f"no committed batch under {out}")
    return R.selection_from_stats(R.finalize_review_state(state))
