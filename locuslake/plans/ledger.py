"""The lake's ledger: which datasets a job finished, and which objects a stopped job left half-written.

A partitioned write moves its files into place one by one, so a job stopped in that moment leaves objects
that look like any other. Each write therefore names its targets in the ledger first and its datasets
after the commit. What was started last by a run that never finished counts as absent, and the next
run replaces it. A finished dataset stays done, whichever chromosomes its source has.

The ledger is a folder of small Parquet files under ``<lake_base>/_ledger``, which lake listings hide. Each
provider has a folder of its own in it, so that loads of different providers can run at the same time.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EVENTS = "run string, event string, provider string, dataset string, chr int, path string, at timestamp"
DS = ["provider", "dataset"]


def _record(rows: DataFrame, run: str, event: str, provider: str, lake_base: str) -> None:
    path = F.col("path") if event == "retired" else F.lit(None).cast("string")
    rows.select(F.lit(run).alias("run"), F.lit(event).alias("event"), F.lit(provider).alias("provider"), "dataset", "chr",
                path.alias("path"), F.current_timestamp().alias("at")).coalesce(1).write.mode("append").parquet(f"{lake_base.rstrip('/')}/_ledger/{provider}")


def read_ledger(spark: SparkSession, lake_base: str) -> DataFrame:
    """All events of a lake; none if it has no ledger yet."""
    try:
        return spark.read.schema(EVENTS).option("recursiveFileLookup", "true").parquet(f"{lake_base.rstrip('/')}/_ledger")
    except AnalysisException:
        return spark.createDataFrame([], EVENTS)


def start_writing(targets: DataFrame, provider: str, lake_base: str) -> tuple[str, DataFrame]:
    """Name the objects (dataset, chr) about to be written, with a null ``chr`` for flat ones.

    Returns the run and the stored targets."""
    run = uuid.uuid4().hex
    _record(targets.select("dataset", "chr").distinct(), run, "started", provider, lake_base)
    stored = read_ledger(targets.sparkSession, lake_base).where((F.col("run") == run) & (F.col("event") == "started"))
    return run, stored.select("dataset", "chr")


def finish_writing(datasets: DataFrame, run: str, provider: str, lake_base: str, done: bool = True) -> None:
    """Record that a run's write of these datasets is committed, and whether loads are done with them."""
    rows = datasets.select("dataset", F.lit(None).cast("int").alias("chr")).distinct()
    _record(rows, run, "finished" if done else "written", provider, lake_base)


def half_written(events: DataFrame) -> DataFrame:
    """(provider, dataset, chr) of objects that were last started by a run that did not commit them."""
    last = events.where("event = 'started'").groupBy(*DS, "chr").agg(F.max_by("run", "at").alias("run"))
    committed = events.where("event IN ('finished', 'written')").select("run", *DS).distinct()
    return last.join(committed, ["run", *DS], "left_anti").select(*DS, "chr")


def finished_datasets(events: DataFrame) -> DataFrame:
    """(provider, dataset) that a job finished and no later one left half-written."""
    finished = events.where("event = 'finished'").select(*DS).distinct()
    return finished.join(half_written(events), DS, "left_anti")


def without_half_written(inventory: DataFrame, events: DataFrame) -> DataFrame:
    """A classified inventory without the objects that a stopped run may have left incomplete."""
    broken = half_written(events).withColumnsRenamed({"provider": "_provider", "dataset": "_dataset", "chr": "_chr"})
    same = (F.col("provider") == F.col("_provider")) & (F.col("dataset") == F.col("_dataset")) & F.col("chr").eqNullSafe(F.col("_chr"))
    return inventory.join(broken, same & (F.col("layout") != "other"), "left_anti")


def retire_objects(objects: DataFrame, provider: str, lake_base: str) -> None:
    """Record that listed objects (path, dataset, chr) no longer count, their rows being held elsewhere."""
    _record(objects, uuid.uuid4().hex, "retired", provider, lake_base)


def retired_objects(events: DataFrame) -> DataFrame:
    """(path) of all retired objects, as the lake's listing names them."""
    return events.where("event = 'retired'").select("path").distinct()
