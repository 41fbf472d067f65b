"""Start streaming queries that write micro-batches to warehouse tables."""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quotemill.sources.warehouse import Warehouse

_STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

_start_lock = threading.Lock()


@contextmanager
def _default_to_rocksdb(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB unless a state store is already configured, since state grows unbounded without watermarks."""
    with _start_lock:
        if spark.conf.get(_STATE_STORE_CONF, None):
            yield
            return
        spark.conf.set(_STATE_STORE_CONF, _ROCKSDB_PROVIDER)
        try:
            yield
        finally:
            spark.conf.unset(_STATE_STORE_CONF)


def start_job(
    name: str,
    stream: DataFrame,
    process_batch: Callable[[DataFrame, str], None],
    warehouse: Warehouse,
    interval: str | None,
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch's new or changed rows and an idempotency token.

    The token is stable across replays. Checkpoints are stored under ``_streams/<name>`` in the warehouse root.
    """

    def process_with_token(batch_df: DataFrame, batch_id: int) -> None:
        query_id = warehouse.spark.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        process_batch(batch_df, f"{query_id}/{batch_id}")

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_with_token)
        .trigger(**trigger)
    )
    with _default_to_rocksdb(stream.sparkSession):
        return writer.start(checkpointLocation=str(warehouse.root / f"_streams/{name}"))
