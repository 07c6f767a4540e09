"""Replay static tables as streams, for testing and backfills."""

import math

from pyspark.sql import DataFrame

from tableproof.session import run_concurrently
from tableproof.sources import files
from tableproof.sources.scratch import create_temp_directory
from tableproof.streaming.job import StreamJob


class BatchReplayer:
    """Splits a table into batches and moves them to a landing directory one at a time.

    Rows are assigned round-robin, so every batch spans the table's whole time range. This is the
    worst case for a job: most rows arrive late, and duplicates are spread across batches.
    """

    def __init__(self, table: DataFrame, count: int) -> None:
        self._table = table
        self._spark = table.sparkSession
        self._folder = create_temp_directory(self._spark, "replay")
        self._landed = 0
        batched_df = table.selectExpr(
            "*", f"monotonically_increasing_id() % {count} AS delivery_no"
        )
        batched_df.write.partitionBy("delivery_no").parquet(f"{self._folder}/waiting")
        files.create_directory(self._spark, f"{self._folder}/landed")
        file_count = len(files.find(self._spark, f"{self._folder}/waiting/*/part-*"))
        self._files_per_delivery = max(math.ceil(file_count / count), 1)

    def stream(self) -> DataFrame:
        """Stream the landing directory with the table's schema, about one batch per trigger."""
        reader = self._spark.readStream.schema(self._table.schema)
        reader = reader.option("maxFilesPerTrigger", self._files_per_delivery)
        return reader.parquet(f"{self._folder}/landed", recursiveFileLookup=True)

    def land_next(self) -> None:
        """Publish the next batch in a single move, or write an empty file if it has no rows."""
        staging_path = f"{self._folder}/waiting/delivery_no={self._landed}"
        landing_path = f"{self._folder}/landed/{self._landed}"
        if files.find(self._spark, staging_path):
            files.move_path(self._spark, staging_path, landing_path)
        else:
            self._table.limit(0).write.parquet(landing_path)
        self._landed += 1


def replay(job: StreamJob, *tables: DataFrame, num_batches: int = 3) -> DataFrame:
    """Stream whole tables through a job and return its result.

    The job is stopped before the last batch and restarted from its checkpoint, so every
    replay also exercises recovery.
    """
    replayers = run_concurrently(
        job.namespace.spark, lambda table: BatchReplayer(table, num_batches), tables
    )
    for batches_in_run in (num_batches - 1, 1):
        for replayer in replayers * batches_in_run:
            replayer.land_next()
        job.start(*[replayer.stream() for replayer in replayers]).awaitTermination()
    return job.result()
