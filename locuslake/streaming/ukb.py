"""Structured Streaming variants of the UKB harmonisation and load.

* ``harmonise_ukb_stream``: raw UKB rows arrive as a stream and are joined with the static
  variant mapping (a stream-static join), dealt by partition and appended to the partitioned lake by the file sink.
  The sink's commit log makes every micro-batch exactly-once, so a restart from the checkpoint
  neither loses nor repeats rows.
* ``ingest_ukb_stream``: catalog entries arrive as a stream; each micro-batch runs the regular
  UKB load on its entries (``foreachBatch``) against the lake as it stands, so a dataset written by
  an earlier batch is done for later ones. The load writes only absent partitions, so replaying a
  batch after a failure writes nothing twice; its status rows are stored per batch id, replacing
  the rows of a replayed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from locuslake.operators.harmonise import harmonise_ukb
from locuslake.plans.ingest import ingest_ukb
from locuslake.plans.lake_writes import read_partitions
from locuslake.schema import CANONICAL_COLUMNS, DEFAULT_ROOTS, DEFAULT_UKB_PARENT
from locuslake.session import grouped_listing
from locuslake.sources.lake import PARTITION_READ_SCHEMA, list_lake


def harmonise_ukb_stream(spark: SparkSession, stats_stream: DataFrame, mapping: DataFrame, lake_base: str,
                         checkpoint: str, roots: dict[str, str] | None = None,
                         available_now: bool = True) -> DataFrame:
    """Run the streaming harmonisation into ``<lake_base>/<ukb root>`` and return the lake's rows.

    With ``available_now`` the query processes what has arrived and stops (a scheduled
    incremental run); otherwise it keeps running and the returned frame reads what is committed.
    """
    roots = roots or DEFAULT_ROOTS
    folder = f"{lake_base.rstrip('/')}/{roots['ukb']}"
    # All rows that a batch has for a partition go to one task, which writes them to one file.
    rows = harmonise_ukb(stats_stream, mapping).repartition("chr", "dataset")
    writer = (
        rows.writeStream.format("parquet").option("path", folder).option("checkpointLocation", checkpoint)
        .partitionBy("chr", "dataset").outputMode("append")
    )
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    with grouped_listing(spark):
        return spark.read.schema(PARTITION_READ_SCHEMA).parquet(folder).select("dataset", *CANONICAL_COLUMNS)


def ingest_ukb_stream(spark: SparkSession, catalog_stream: DataFrame, members: DataFrame, stats: DataFrame,
                      mapping: DataFrame, objects: DataFrame, lake_base: str, checkpoint: str,
                      parent: str = DEFAULT_UKB_PARENT, roots: dict[str, str] | None = None,
                      available_now: bool = True):
    """Load catalog entries as they arrive; returns ``(rows written, per-batch status)``.

    ``objects`` is the lake listing before the first batch; each batch adds what is under
    ``lake_base`` by then.
    """
    roots = roots or DEFAULT_ROOTS
    status_root = f"{lake_base.rstrip('/')}/_stream_status"

    def load(batch: DataFrame, batch_id: int) -> None:
        listing = objects.unionByName(list_lake(spark, lake_base))
        result = ingest_ukb(spark, batch, members, stats, mapping, listing, lake_base, parent=parent, roots=roots)
        (
            result.status.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id").parquet(status_root)
        )

    query = (
        catalog_stream.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    )
    handle = (query.trigger(availableNow=True) if available_now else query).start()
    if available_now:
        handle.awaitTermination()
    written = read_partitions(spark, f"{lake_base.rstrip('/')}/{roots['ukb']}").select("dataset", *CANONICAL_COLUMNS)
    try:
        status = spark.read.parquet(status_root)
    except Exception:  # no batch has run yet
        status = None
    return written, status
