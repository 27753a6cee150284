"""Base class for file-source streaming jobs, and helpers to backfill them by replaying a table."""

from abc import ABC, abstractmethod
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx, pmod, unix_date, xxhash64
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from tidytill.folders import Folder
from tidytill.scale.scratch import passing_scratch

DELIVERIES = 3
# Session config key for the maximum input bytes per micro-batch, and its default.
BATCH_BYTES_SETTING = "spark.tidytill.maxBytesPerBatch"
_BATCH_BYTES = str(64 << 30)


class StreamJob(ABC):
    """Base class for jobs that update tables under ``output`` from a stream matching ``schema``.

    Spark reprocesses a micro-batch if the job stopped before finishing it. Non-idempotent writes
    must pass the batch label, so that the table can skip batches it has already committed.
    """

    schema: StructType
    output_mode = "append"

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = str(output)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, which may be stateful."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, label: str) -> None:
        """Write one micro-batch of the transformed stream to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's tables."""

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query from its last checkpoint.

        Without a ``trigger_interval``, the query processes all available data and stops.
        """
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.output}/checkpoint")
            .foreachBatch(self._store_batch)
            .trigger(**trigger)
            .start()
        )

    def watch(
        self, input_path: str, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query on Parquet files arriving in ``input_path``, a directory or glob."""
        batch_bytes = self.spark.conf.get(BATCH_BYTES_SETTING, _BATCH_BYTES)
        reader = self.spark.readStream.schema(self.schema).option(
            "maxBytesPerTrigger", batch_bytes
        )
        return self.start(reader.parquet(str(input_path)), trigger_interval)

    def _store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with passing_scratch():
            self.store(batch_df, f"batch-{batch_id}")


def replay(job: StreamJob, batches: Iterable[DataFrame]) -> DataFrame:
    """Write each batch to the job's input directory and run the job on it, as a scheduler would.

    The query stops after each batch and resumes from its checkpoint for the next. Batches
    already in the input directory are not rewritten, so an interrupted replay can be resumed.
    """
    input_dir = Folder(job.spark, f"{job.output}/inbox")
    for batch_number, batch_df in enumerate(batches, start=1):
        if not input_dir.contains(f"delivery-{batch_number}"):
            with input_dir.drafting(f"delivery-{batch_number}") as staging_path:
                batch_df.write.parquet(staging_path)
        job.watch(input_dir.child("delivery-*")).awaitTermination()
    return job.result()


def split_by_key_hash(
    df: DataFrame, key: str, num_batches: int = DELIVERIES
) -> list[DataFrame]:
    """Split the rows into batches by the hash of ``key``."""
    batch_index = pmod(xxhash64(key), lit(num_batches))
    return [df.filter(batch_index == i) for i in range(num_batches)]


def split_by_load_date(
    lines_df: DataFrame, num_batches: int = DELIVERIES
) -> list[DataFrame]:
    """Split the lines into batches of roughly equal size, earliest ``load_date`` first."""
    load_day = unix_date(col("load_date").cast("date"))
    quantiles = [i / num_batches for i in range(1, num_batches + 1)]
    cutoff_days = (
        lines_df.agg(percentile_approx(load_day, quantiles, 1000)).first()[0] or []
    )
    batch_index = sum(
        ((load_day > day).cast("int") for day in cutoff_days[:-1]), lit(0)
    )
    return [lines_df.filter(batch_index == i) for i in range(num_batches)]
