"""Reading the input tables.

Each table is a Parquet dataset ``<tables_dir>/<name>.parquet``.  Some jobs
need the order in which rows were delivered; it is exposed as the pair
(``_file``, ``_row``): the file path and the row position inside that file,
both taken from Spark's file metadata, so no extra pass is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.session import fresh_folder

ORDER_COLS = ["_file", "_row"]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str,
               with_order: bool = False) -> DataFrame:
    """Read one table; with ``with_order`` add its delivery order columns."""
    df = spark.read.parquet(table_path(tables_dir, name))
    if with_order:
        df = df.select("*", F.col("_metadata.file_path").alias("_file"),
                       F.col("_metadata.row_index").alias("_row"))
    return df


def written(df: DataFrame, name: str, path: str | None = None, kind: str = "parquet",
            parts: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` to the new folder ``path`` and return it as read back.

    Without a path the folder is called after ``name`` and lies below the
    shared checkpoint folder.  ``parts`` are columns with a sub-folder per value.
    """
    path = path or fresh_folder(df.sparkSession, name)
    df.write.partitionBy(*parts).format(kind).save(path)
    return df.sparkSession.read.schema(df.schema).format(kind).load(path).select(*df.columns)


def no_rows(spark: SparkSession, schema: str | T.StructType) -> DataFrame:
    """An empty table, made without Python workers, which ``createDataFrame`` would start on each executor."""
    fields = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in fields])
