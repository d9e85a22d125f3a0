"""Writing and reading the lake's tables.

A table is a dataset at ``<root>/<name>`` in a Spark data source format (Parquet by
default), optionally registered in the session catalog as ``<database>.<name>`` so SQL
can reach it. Writing replaces the table whole, schema included.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shoplens.session import run_dir


@dataclass(frozen=True)
class Lake:
    spark: SparkSession
    root: str
    database: str | None = None
    fmt: str = "parquet"

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def overwrite(self, df: DataFrame, name: str) -> DataFrame:
        """Replace table ``name`` with ``df`` and return a scan of the written table."""
        writer = df.write.mode("overwrite").format(self.fmt).option("path", self.path(name))
        if self.database:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`")
            writer.saveAsTable(f"`{self.database}`.`{name}`")
        else:
            writer.save()
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        if self.database:
            self.spark.catalog.refreshTable(f"`{self.database}`.`{name}`")
            return self.spark.table(f"`{self.database}`.`{name}`")
        return self.spark.read.format(self.fmt).load(self.path(name))


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder in the shared work folder and return it read back.

    What follows reads the files, so a lost executor costs only its own tasks, and values
    that depend on where a row was computed stay the same however often they are read.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
