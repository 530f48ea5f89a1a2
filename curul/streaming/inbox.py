"""The landing directory for incoming raw files."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from curul.sources.raw import SCHEMAS

# By default Spark ignores files modified over a week before the newest one, and files moved here may be that old.
MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class Inbox:
    """Streaming source for a raw table's new Parquet files, found anywhere under ``<folder>/<table>.parquet``.

    With a trigger ``interval`` such as "1 minute" a job keeps running; otherwise it processes available data and stops.
    """

    spark: SparkSession
    folder: str
    interval: str | None = None
    files_per_batch: int | None = None

    def read(self, table: str) -> DataFrame:
        """Read the table's incoming files as a stream with the declared schema."""
        reader = self.spark.readStream.schema(SCHEMAS[table]).options(
            recursiveFileLookup=True, maxFileAge=MAX_FILE_AGE
        )
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(f"{self.folder}/{table}.parquet")

    @property
    def trigger(self) -> dict:
        """Keyword arguments for ``DataStreamWriter.trigger``."""
        return (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
