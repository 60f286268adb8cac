"""Load a stream of precomputed signature rows, for example from another site, into the signature store."""

from pyspark.sql import DataFrame, SparkSession

from tracesift.sources.store import to_store_schema, open_signature_store
from tracesift.streaming.job import SignatureStreamJob, epoch_write_name


class SignatureLoader(SignatureStreamJob):
    """Appends each micro-batch to `store` exactly once. A batch's rows may span any number of micro-batches."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.store = open_signature_store(spark, folder)

    def process(self, batch_df: DataFrame, epoch_id: int) -> None:
        self.store.append_rows(epoch_write_name(epoch_id), to_store_schema(batch_df))
