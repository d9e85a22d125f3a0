"""The CSV landing area: lossless export, schema-bound reads, and an audit of what landed.

Options chosen so that a write followed by a read with the table's schema returns the
same rows: quotes are escaped by doubling, values may span lines (``multiLine``), outer
blanks are kept, timestamps carry microseconds, NULL is written as an empty unquoted
field and an empty string as ``""``. The reader's NULL marker is set to a string the
writer never produces, so only the unquoted empty field reads as NULL.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
}
# A file whose values may span lines is read by one task, so no file may hold too many rows.
WRITE_OPTIONS = dict(_COMMON, maxRecordsPerFile="500000")
# A NULL marker the writer never emits: only an unquoted empty field reads as NULL.
READ_NULL_MARKER = "\u0000\u0001<null>\u0001\u0000"
READ_OPTIONS = dict(_COMMON, nullValue=READ_NULL_MARKER, emptyValue="", mode="FAILFAST")


def export_csv(df: DataFrame, path: str) -> None:
    """Overwrite the CSV dataset at ``path`` with ``df``, header included."""
    df.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


def is_written(spark: SparkSession, path: str) -> bool:
    """Whether a dataset was completely written at ``path``."""
    try:
        spark.read.format("binaryFile").load(f"{path}/_SUCCESS")
    except AnalysisException:
        return False
    return True


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a CSV dataset; with ``schema`` nothing is inferred and the round trip is exact.

    Without a schema, types are inferred from the data (an extra pass over the files).
    """
    reader = spark.read.options(**READ_OPTIONS)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema",
                                                                            "true")
    return reader.csv(path)


def audit_landing(spark: SparkSession, landing_dir: str,
                  datasets: dict[str, StructType]) -> DataFrame:
    """Rows, data files and bytes per CSV dataset -> dataset, files, rows, bytes.

    File sizes come from a ``binaryFile`` listing that selects no content, so no file is
    read for them; rows come from a parallel scan of each dataset.
    """
    out = None
    for name, schema in datasets.items():
        path = f"{landing_dir.rstrip('/')}/{name}"
        listing = (spark.read.format("binaryFile").option("pathGlobFilter", "*.csv")
                   .load(path).select("length"))
        files = listing.agg(F.count("*").alias("files"), F.sum("length").alias("bytes"))
        rows = read_csv(spark, path, schema).agg(F.count("*").alias("rows"))
        part = files.select(F.lit(name).alias("dataset"), F.col("files").cast("long"),
                            rows.scalar().cast("long").alias("rows"),
                            F.col("bytes").cast("long"))
        out = part if out is None else out.unionByName(part)
    return out
