"""Intermediate tables in the cluster's shared folder, which cut lineage and survive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodscope.session import fresh_folder


class Staging:
    """Parquet tables of one run, written once and read back by later steps."""

    def __init__(self, spark: SparkSession, job: str) -> None:
        self.spark, self.root = spark, fresh_folder(spark, job)
        self.made: list[tuple[DataFrame, str]] = []
        self.written = 0

    def keep(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and return it as read back from its own folder."""
        path = f"{self.root}/{self.written}"
        self.written += 1
        df.write.parquet(path)
        table = self.spark.read.schema(df.schema).parquet(path)
        self.made.append((table, path))
        return table

    def drop(self, *tables: DataFrame) -> None:
        """Delete tables that ``keep`` wrote, once no later step reads them."""
        jvm, hadoop = self.spark._jvm, self.spark._jsc.hadoopConfiguration()
        for table, folder in self.made:
            if any(table is t for t in tables):
                path = jvm.org.apache.hadoop.fs.Path(folder)
                path.getFileSystem(hadoop).delete(path, True)
        self.made = [m for m in self.made if not any(m[0] is t for t in tables)]
