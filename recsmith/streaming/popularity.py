"""Running per-movie popularity over a stream of ratings.

A stateful streaming aggregation keeps count, rating sum and latest time per movie in the
state store; there is no watermark, so a late row counts like any other. Each micro-batch
writes the complete result table over the output folder, which makes a replayed batch after
a restart idempotent; the checkpoint makes sure no batch is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from recsmith import config
from recsmith.sources.csv_ingest import RATINGS_SCHEMA
from recsmith.operators.split import usable_ratings


def popularity_counts(ratings: DataFrame) -> DataFrame:
    """``movie_id, n_ratings, mean_rating, last_ts`` over usable rows (batch or stream)."""
    return usable_ratings(ratings).groupBy(config.MOVIE).agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.avg(config.RATING).alias("mean_rating"),
        F.max(config.TS).alias("last_ts"),
    )


def start_popularity_counts(
    spark: SparkSession,
    ratings_dir: str,
    output_path: str,
    checkpoint_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the running aggregate over Parquet ratings files arriving in ``ratings_dir``."""
    reader = spark.readStream.schema(RATINGS_SCHEMA)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    counts = popularity_counts(reader.parquet(ratings_dir))

    def publish(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output_path)

    writer = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(publish)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
