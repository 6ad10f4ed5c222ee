"""Read a folder as a stream and apply each micro-batch to a store exactly once."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reelrank.session import ROCKSDB_STATE_CONF, configured
from reelrank.sources.scratch import scratch_scope
from reelrank.sources.store import Commit, Store


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that land in ``folder``, oldest first."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def apply_batches(
    stream: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[Commit, DataFrame], object],
    *,
    every: str | None = None,
    output_mode: str = "append",
    after_commit: Callable[[], object] | None = None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` within one commit per micro-batch.

    Spark replays a batch if the query stopped before checkpointing its completion. The batch id is
    therefore committed atomically with its changes, and already committed batches are skipped.
    ``after_commit`` runs once the batch is committed, including on replay, so it must be
    idempotent. The query's checkpoint is kept in the store under ``name``.

    Scratch tables are deleted after each batch, and the state store defaults to RocksDB unless the
    session overrides it, so a query can run indefinitely.
    """
    last_batch_key = f"last_batch/{name}"

    @scratch_scope(store.spark)
    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        last_committed_id = store.snapshot().notes.get(last_batch_key, -1)
        if batch_id < last_committed_id:
            raise RuntimeError(
                f"the saved progress of {name!r} is at batch {batch_id}, "
                f"but the store already holds batch {last_committed_id}"
            )
        if batch_id == last_committed_id:
            # Stateful operators save their state only if the batch is actually computed.
            batch_df.write.format("noop").mode("append").save()
        else:
            with store.commit() as commit:
                process_batch(commit, batch_df)
                commit.notes[last_batch_key] = batch_id
        if after_commit:
            after_commit()

    trigger = {"processingTime": every} if every else {"availableNow": True}
    spark = stream.sparkSession
    state_conf = {
        key: spark.conf.get(key, value) for key, value in ROCKSDB_STATE_CONF.items()
    }
    with configured(spark, state_conf):
        return (
            stream.writeStream.outputMode(output_mode)
            .option("checkpointLocation", f"{store.path}/progress/{name}")
            .foreachBatch(on_batch)
            .trigger(**trigger)
            .start()
        )


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [
                query for query in running if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in running:
            query.stop()
