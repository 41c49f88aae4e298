"""locuslake: harmonise genetic association summary statistics into a chromosome-partitioned lake.

The package turns raw GWAS / pQTL files from three providers (deCODE, FinnGen, UKB-PPP) into one
typed table, stores it as Parquet partitioned by chromosome and dataset, and keeps the lake in
order: resumable loads that skip finished datasets, targeted backfills, migration of
unpartitioned ("flat") objects, and reports on the state of every dataset.

Every job is a Spark DataFrame plan over all datasets at once; no Python loop runs over datasets
or chromosomes.

Sub-packages:

* ``functions``  -- column expressions (chromosome labels, names, p-values).
* ``sources``    -- readers: work lists, delimited gzip files, tar archives, the lake inventory.
* ``operators``  -- harmonisation per provider and analytics over harmonised or lake rows.
* ``plans``      -- end-to-end jobs: ingest, backfill, migration, lake bookkeeping and reports.
* ``streaming``  -- Structured Streaming variants of the UKB load and of completion tracking.
"""

from locuslake.schema import CANONICAL_COLUMNS, CANONICAL_SCHEMA, DEFAULT_ROOTS

__all__ = ["CANONICAL_COLUMNS", "CANONICAL_SCHEMA", "DEFAULT_ROOTS"]
