"""Replays a stored table as a stream, to reprocess historical data with the production jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, pmod, to_date, unix_date, when, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from rxledger.scratch import scratch_folder
from rxledger.sources.files import FileSystem
from rxledger.sources.layout import COMPRESSION

NUM_BATCHES = 3


class StreamReplay:
    """Exposes ``df`` as a file ``stream``, one batch per ``batch_id_col`` value, lowest first."""

    def __init__(self, df: DataFrame, batch_id_col: Column):
        self._spark = spark = df.sparkSession
        self._folder = scratch_folder(spark, "replay")
        self._files = FileSystem(spark, self._folder)
        self.checkpoint = f"{self._folder}/checkpoint"
        # Write each batch separately: a partitioned write would sort each task's rows in memory.
        for (batch_id,) in df.select(batch_id_col).distinct().collect():
            staging_path = f"{self._folder}/waiting/batch={batch_id}"
            df.filter(batch_id_col == batch_id).write.parquet(
                staging_path, compression=COMPRESSION
            )
        self._files.make_folder(f"{self._folder}/inbox")
        self.stream = spark.readStream.schema(df.schema).parquet(
            f"{self._folder}/inbox/*"
        )

    @classmethod
    def in_order(
        cls, df: DataFrame, time_col: str, batches: int = NUM_BATCHES
    ) -> StreamReplay:
        """Replay complete days in date order, in batches that cover equal date ranges."""
        return cls(df, _period_index(df, time_col, batches))

    @classmethod
    def with_stragglers(
        cls, df: DataFrame, time_col: str, key_col: str, batches: int = NUM_BATCHES
    ) -> StreamReplay:
        """Replay in date order, delaying about 10% of keys to the last batch as late data."""
        is_late = pmod(xxhash64(key_col), 10) == 0
        return cls(
            df,
            when(is_late, batches - 1).otherwise(
                _period_index(df, time_col, batches - 1)
            ),
        )

    @classmethod
    def shuffled(
        cls, df: DataFrame, key_col: str, batches: int = NUM_BATCHES
    ) -> StreamReplay:
        """Replay rows out of order. Rows with the same ``key_col`` value share a batch."""
        return cls(df, pmod(xxhash64(key_col), batches))

    def waiting(self) -> list[int]:
        """Return the IDs of the pending batches, in ascending order."""
        names = self._files.names(f"{self._folder}/waiting", "batch=")
        return sorted(int(name.removeprefix("batch=")) for name in names)

    def play(self, writer: DataStreamWriter, batches: int | None = None) -> None:
        """Deliver the next ``batches`` (all pending by default), running ``writer`` after each."""
        for batch_id in self.waiting()[:batches]:
            self._files.rename(
                f"{self._folder}/waiting/batch={batch_id}",
                f"{self._folder}/inbox/{batch_id}",
            )
            self.resume(writer)

    def resume(self, writer: DataStreamWriter) -> None:
        """Run ``writer`` from its checkpoint until all available data is processed."""
        writer.trigger(availableNow=True).start().awaitTermination()


def _period_index(df: DataFrame, time_col: str, num_periods: int) -> Column:
    """Split the date range into ``num_periods`` equal periods and return each row's period index."""
    epoch_day = unix_date(to_date(time_col))
    [(min_day, max_day)] = (
        df.agg(F.min(epoch_day), F.max(epoch_day)).fillna(0).collect()
    )
    return floor((epoch_day - min_day) * num_periods / (max_day - min_day + 1))
