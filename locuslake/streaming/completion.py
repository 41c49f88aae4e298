"""Watch the lake listing as a stream and emit each dataset once, when its last expected partition lands.

Listing rows arrive in modification order. Per (provider, dataset) the state keeps the expected
chromosomes seen so far and the modification times of its partition objects (a few dozen at
most). When the last expected chromosome arrives, one row is emitted with ``completed_at`` (the
latest modification among the expected partitions) and the number of partition objects at or
before that moment; the state then only remembers that the dataset was emitted, so later objects
change nothing. State lives in the checkpoint, so a restart emits no duplicate.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from locuslake.schema import DEFAULT_ROOTS, EXPECTED_CHROMOSOMES
from locuslake.sources.lake import classify_paths

OUTPUT_SCHEMA = "provider string, dataset string, completed_at timestamp, n_objects bigint"
STATE_SCHEMA = "seen array<int>, times array<timestamp>, last_expected timestamp, emitted boolean"


def _tracker(expected: tuple[int, ...]):
    need = set(expected)

    def step(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.exists:
            seen, times, last_expected, emitted = state.get
            seen, times = set(seen or []), list(times or [])
        else:
            seen, times, last_expected, emitted = set(), [], None, False
        if emitted:
            for _ in batches:
                pass
            return
        for pdf in batches:
            for chr_value, modified in zip(pdf["chr"], pdf["modified"]):
                times.append(modified)
                if chr_value in need:
                    seen.add(int(chr_value))
                    if last_expected is None or modified > last_expected:
                        last_expected = modified
        if need <= seen:
            n_objects = sum(1 for t in times if t <= last_expected)
            state.update((sorted(seen), [], last_expected, True))
            yield pd.DataFrame({"provider": [key[0]], "dataset": [key[1]], "completed_at": [last_expected],
                                "n_objects": [n_objects]})
        else:
            state.update((sorted(seen), times, last_expected, False))

    return step


def dataset_completion_stream(spark: SparkSession, listing_stream: DataFrame, sink: str, checkpoint: str,
                              roots: dict[str, str] | None = None, expected=EXPECTED_CHROMOSOMES,
                              available_now: bool = True) -> DataFrame:
    """Run the completion tracker over a stream of ``(path, size, modified)`` rows into ``sink``."""
    parts = (
        classify_paths(listing_stream, roots or DEFAULT_ROOTS)
        .where(F.col("layout") == "partition")
        .select("provider", "dataset", "chr", "modified")
    )
    tracked = parts.groupBy("provider", "dataset").applyInPandasWithState(
        _tracker(tuple(expected)), OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )
    writer = (
        tracked.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return spark.read.parquet(sink)
