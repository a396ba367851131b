"""Row keys and intermediate tables shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.session import fresh_folder


def content_key(row_id: str = "doc_id", text: str = "text") -> Column:
    """64-bit key of a row's id and text.

    Rows that repeat in both share a key, which is right wherever the result
    of a row depends on its text alone.
    """
    return F.xxhash64(F.col(row_id), F.col(text), F.col(text).isNull())


def carrying(rows: T.StructType, columns: str) -> T.StructType:
    """The schema ``columns``, with ``_row`` in it of type ``rows``, whatever its names are."""
    fields = T.StructType.fromDDL(columns.replace("_row", "_row int")).fields
    return T.StructType([T.StructField(f.name, rows) if f.name == "_row" else f for f in fields])


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder below the shared checkpoint folder and read it back.

    Later steps start from the written files, also after executors were lost.
    """
    path = fresh_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
