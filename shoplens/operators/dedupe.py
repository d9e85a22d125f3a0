"""Removing re-sent landing rows.

A re-sent row repeats an earlier row exactly, so a table's rows that share an id are
copies. Projecting the columns a query needs (the id among them) and taking ``distinct``
therefore leaves one row per id.

Hardly any row is a copy, so a task that removes them keeps nearly all its rows in memory. Files
are compact: one task may scan tens of millions of rows. Rows are therefore first placed by id in
all of the session's shuffle partitions, and copies removed there. The number of partitions is
given outright, since adaptive execution would merge them again by their compressed size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def placed(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` shuffled by ``keys`` into as many parts as ``spark.sql.shuffle.partitions`` says.

    What groups or joins by these keys next needs no shuffle of its own, and the rows that one
    of its tasks holds are set by that number, not by how well they compress.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def distinct_rows(df: DataFrame, *cols: str | Column, placed_by: str | None = None) -> DataFrame:
    """One row per id over the given columns (default: all), of which the table's id is the first.

    Filters that depend only on a row's own values give the same answer for every copy,
    so apply them before this call: the scan then pushes them down and less data shuffles.

    ``placed_by`` names a column to shuffle by instead of the id, for tables that are joined or
    grouped by it next: that step then needs no shuffle of its own. It must not be skewed.
    """
    rows = df.select(*cols) if cols else df
    return placed(rows, placed_by or rows.columns[0]).distinct()
