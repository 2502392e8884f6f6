"""Exactly-once streaming writes to a table.

No job here sets a watermark: impressions can arrive days late and must still be counted. State
therefore grows with the number of keys, so it is kept in RocksDB unless the session configures
another state store.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clickloom.sources import files
from clickloom.sources.versions import IncrementalTable

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class Sink:
    """The checkpoint location, output table and trigger of a streaming job.

    With an ``interval`` such as ``"1 minute"`` the job keeps running. Without one it processes the
    available data and stops. Restarting it on the same folder resumes from the checkpoint.
    """

    folder: str
    interval: str | None = None

    def table(self, spark: SparkSession, keys: Sequence[str] = ()) -> IncrementalTable:
        """Return the job's output table."""
        return IncrementalTable(spark, f"{self.folder}/table", keys)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the job's output as of its latest committed batch."""
        return self.table(spark).read()

    def note(self, spark: SparkSession, name: str, value: str) -> str:
        """Persist a write-once setting across restarts and return the value first stored."""
        path = f"{self.folder}/{name}"
        if not files.exists(spark, path):
            files.write_text_atomically(spark, path, value)
        return files.read_text(spark, path)

    def start(
        self,
        stream: DataFrame,
        handler: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Call ``handler`` for each micro-batch. The last batch may be replayed after a restart.

        Temporary tables created by ``handler`` are removed as soon as it returns.
        """

        def handle_and_clean_up(batch_df: DataFrame, batch_id: int) -> None:
            with files.temporary_scope():
                handler(batch_df, batch_id)

        conf = stream.sparkSession.conf
        conf.set(STATE_STORE_SETTING, conf.get(STATE_STORE_SETTING, _ROCKSDB_PROVIDER))
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream.writeStream.foreachBatch(handle_and_clean_up)
            .outputMode(mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def write(
        self,
        stream: DataFrame,
        mode: str,
        keys: Sequence[str] = (),
        per_batch: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
    ) -> StreamingQuery:
        """Upsert each batch by ``keys``, or append it if no keys are given."""
        table = self.table(stream.sparkSession, keys)

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id > table.progress().get("batch_id", -1):
                table.add(per_batch(batch_df), batch_id=batch_id)
            else:
                # The batch is already written, but stateful operators must run to commit state.
                batch_df.write.format("noop").mode("append").save()

        return self.start(stream, write_batch, mode)
