"""Streaming source for the arrival log, using log positions as offsets.

A trigger with no new data makes a single file existence check and starts no micro-batch. A replayed
micro-batch reads the same entries, regardless of later changes to the landing directory.
"""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from candleflow.sources import files
from candleflow.sources.arrivals import (
    ENTRY_SCHEMA,
    ArrivalLog,
    get_commit_log,
    list_entry_folders,
)


def stream_log_entries(log: ArrivalLog) -> DataFrame:
    """Return a streaming DataFrame of all log entries, starting from the earliest offset."""
    log.spark.dataSource.register(_ArrivalLogDataSource)
    return (
        log.spark.readStream.format(_ArrivalLogDataSource.name())
        .option("folder", log.folder)
        .load()
    )


class _ArrivalLogDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "candleflow_arrivals"

    def schema(self) -> str:
        return ENTRY_SCHEMA

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return ArrivalLogStreamReader(self.options["folder"], to_arrow_schema(schema))


class ArrivalLogStreamReader(DataSourceStreamReader):
    """Plans micro-batches from the log's commits, with one input partition per entry file."""

    def __init__(self, folder: str, schema: pa.Schema):
        self._folder = folder
        self._schema = schema
        self._position = 0

    def initialOffset(self) -> dict:
        return {"position": 0}

    def latestOffset(self) -> dict:
        self._position = get_commit_log(self._folder).last_from(self._position)
        return {"position": self._position}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return [
            InputPartition(f"{folder}/{file_info.base_name}")
            for folder in list_entry_folders(
                self._folder, start["position"], end["position"]
            )
            for file_info in files.entries(folder)
            if file_info.extension == "parquet"
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        with files.File(partition.value).open() as stream:
            parquet_file = pq.ParquetFile(stream, coerce_int96_timestamp_unit="us")
            yield from (
                batch.cast(self._schema) for batch in parquet_file.iter_batches()
            )
