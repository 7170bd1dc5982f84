"""Comments stored by creation month, so that jobs read only the months they need.

Each delivery goes to a folder of its own and then counts for the months that it
holds, in place of earlier deliveries; all other months stay as they are.  Delivering
the same rows again therefore changes nothing, and a reader sees a delivery whole or,
while it is being written or after it failed, not at all.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadsift.functions.time import utc_month
from threadsift.sources.schemas import COMMENT_DUMP_SCHEMA

STORED_SCHEMA = T.StructType([*COMMENT_DUMP_SCHEMA.fields, T.StructField("month", T.StringType())])
_ROWS_SCHEMA = T.StructType([*COMMENT_DUMP_SCHEMA.fields, T.StructField("delivery", T.StringType()), T.StructField("month", T.StringType())])
_NO_MONTH = "__HIVE_DEFAULT_PARTITION__"  # how Spark names the folder of a null


class MonthlyComments:
    """The comment table under ``path``, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._rows, self._log = f"{path}/rows", f"{path}/deliveries"
        self._written: set[str] = set()

    def _delivered(self) -> list[tuple[str, int, str]]:
        """Folder of each delivered month, with the delivery's number and the month as its folder names it."""
        try:
            log = self.spark.read.schema("delivery string, number long, month string").parquet(self._log)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        return [(r.delivery, r.number, r.month) for r in log.collect()]

    @staticmethod
    def _current(delivered: list[tuple[str, int, str]]) -> set[tuple[str, str]]:
        newest = {month: delivery for delivery, _, month in sorted(delivered, key=lambda d: (d[1], d[0]))}
        return {(delivery, month) for month, delivery in newest.items()}

    def deliver(self, comments: DataFrame) -> None:
        """Store ``comments`` in place of what the table held for their months.

        Rows are dealt out by month before the write, which keeps the number of files
        low.  Adaptive execution divides a month that is too large for one task.
        """
        delivery = f"d{uuid.uuid4().hex}"
        folder = f"{self._rows}/delivery={delivery}"
        rows = comments.select(*COMMENT_DUMP_SCHEMA.names, utc_month(F.col("created_utc")).alias("month"))
        rows.hint("rebalance", "month").write.partitionBy("month").parquet(folder)
        self._written.add(delivery)
        number = 1 + max((n for _, n, _ in self._delivered()), default=0)
        months = self.spark.read.schema(STORED_SCHEMA).parquet(folder).select(F.coalesce("month", F.lit(_NO_MONTH)).alias("month")).distinct()
        log = months.select(F.lit(delivery).alias("delivery"), F.lit(number).cast("long").alias("number"), "month")
        log.coalesce(1).write.mode("append").parquet(self._log)

    def read(self) -> DataFrame:
        """All comments with their month; a filter on ``month`` keeps the scan to those months' files."""
        current = self._current(self._delivered())
        if not current:
            return self.spark.createDataFrame([], STORED_SCHEMA)
        rows = self.spark.read.schema(_ROWS_SCHEMA).parquet(self._rows)
        place = F.concat("delivery", F.lit("/"), F.coalesce("month", F.lit(_NO_MONTH)))
        return rows.where(place.isin([f"{delivery}/{month}" for delivery, month in sorted(current)])).select(*STORED_SCHEMA.names)

    def replaced(self) -> list[str]:
        """Folders whose month a later delivery replaced and that still hold files."""
        delivered = self._delivered()
        old = {(delivery, month) for delivery, _, month in delivered} - self._current(delivered)
        folders = [f"{self._rows}/delivery={delivery}/month={month}" for delivery, month in sorted(old)]
        return [folder for folder in folders if self._files(folder)[0].exists(self._files(folder)[1])]

    def drop_replaced(self) -> list[str]:
        """Remove replaced folders that this object wrote; returns those of earlier runs, which are their owner's to remove.

        Call it when no reader from before the last delivery is left.
        """
        left = []
        for folder in self.replaced():
            if folder.split("/delivery=")[-1].split("/")[0] in self._written:
                files, path = self._files(folder)
                files.delete(path, True)
            else:
                left.append(folder)
        return left

    def _files(self, folder: str):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
