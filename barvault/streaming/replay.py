"""Replay stored tables through a streaming job to backfill or validate it."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barvault import scratch
from barvault.session import run_concurrently
from barvault.sources import files
from barvault.streaming.base import StreamJob
from barvault.tables import Table


def replay(
    job: StreamJob, inputs: Mapping[Table, DataFrame], num_batches: int = 3
) -> DataFrame:
    """Stream every row of `inputs` through `job`, unchanged, and return the job's result.

    Rows are hash-partitioned into `num_batches` batches of files and arrive in no particular
    order. The job stops after each batch and resumes from its checkpoint for the next.
    """
    spark = job.spark
    scratch_dir = scratch.create_scratch_folder(spark, "replay")

    def stage_input(table: Table) -> None:
        batch_col = F.pmod(F.xxhash64(*table.columns), F.lit(num_batches))
        df = table.conform(inputs[table]).withColumn("delivery", batch_col)
        df.write.partitionBy("delivery").parquet(f"{scratch_dir}/packed/{table.name}")
        files.make_folder(spark, f"{scratch_dir}/inbox/{table.name}")

    run_concurrently(spark, *[partial(stage_input, table) for table in inputs])
    input_dirs = [f"{scratch_dir}/inbox/{table.name}" for table in job.inputs]
    for batch_index in range(num_batches):
        for table in inputs:
            staged_dir = f"{scratch_dir}/packed/{table.name}/delivery={batch_index}"
            if files.exists(spark, staged_dir):
                files.move(
                    spark, staged_dir, f"{scratch_dir}/inbox/{table.name}/{batch_index}"
                )
        job.start(*input_dirs).awaitTermination()
    return job.result()
