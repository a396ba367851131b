"""Keyed upsert of window statistics into a result table.

A window already in the table keeps its id and gets the new measures, which
replace the old ones and are never added to them.  A new window gets an id no
other row uses.  Windows not in the batch stay as they are.

Two targets are offered:

* ``VersionedTable``: a Parquet table kept as numbered versions.  A version
  becomes visible only when its commit marker is written after all of its
  data, so a write stopped part way leaves the table as it was and a retry
  or a replay of the same batch gives the same table.
* ``jdbc_upsert``: a relational table; the batch goes to a staging table and
  one ``MERGE`` applies it in a single transaction.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.operators.logs import STATS_COLUMNS
from sluice.operators.scan import running_aggregate
from sluice.tables import no_rows

WINDOW_KEY = ["start_timestamp", "end_timestamp"]
MEASURES = ["request_count", "min_request_time", "max_request_time", "mean_request_time",
            "std_dev_request_time"]
RESULT_COLUMNS = ["id", *STATS_COLUMNS]

RESULT_SCHEMA = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("start_timestamp", T.TimestampType(), False),
    T.StructField("end_timestamp", T.TimestampType(), False),
    T.StructField("request_count", T.LongType(), False),
    T.StructField("min_request_time", T.DoubleType(), False),
    T.StructField("max_request_time", T.DoubleType(), False),
    T.StructField("mean_request_time", T.DoubleType(), False),
    T.StructField("std_dev_request_time", T.DoubleType(), False),
])


def merge_window_stats(old: DataFrame, new: DataFrame, key: Sequence[str] = WINDOW_KEY,
                       chunk: str = "1 day") -> DataFrame:
    """The table ``old`` after upserting the window rows ``new``.

    New windows are numbered after the largest old id in key order.  The
    numbering is a running count in two levels (per ``chunk`` of start time,
    then within it), so it needs no single-partition window.
    """
    key = list(key)
    new = new.select(*key, *MEASURES).dropDuplicates(key)
    old_ids = old.select(*key, "id")
    matched = new.join(old_ids, key, "left")
    fresh = matched.where(F.col("id").isNull()).drop("id")
    base = old.agg(F.max("id")).first()[0] or 0
    numbered = running_aggregate(
        fresh, [], key, chunk=F.window(key[0], chunk).start,
        value=F.lit(1).cast("long"), how="sum", out="_n", inclusive=True)
    fresh_rows = numbered.select((F.lit(base) + F.col("_n")).alias("id"), *key, *MEASURES)
    kept = old.join(new.select(*key), key, "left_anti").select(*RESULT_COLUMNS)
    updated = matched.where(F.col("id").isNotNull()).select(*RESULT_COLUMNS)
    return kept.unionByName(updated).unionByName(fresh_rows.select(*RESULT_COLUMNS))


class VersionedTable:
    """A Parquet table whose versions become visible only once committed.

    Layout under ``path``: ``data/v=<n>/`` holds the rows of version n and
    ``commits/v=<n>/`` its commit marker.  Readers take the highest committed
    version.  Old versions are kept, so a reader in progress is never cut off.
    One writer at a time: a stream's single sink, or a batch job.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType = RESULT_SCHEMA):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self._version: int | None = None
        self._known = False

    def _latest_commit(self) -> int | None:
        try:
            commits = self.spark.read.schema("version long").json(f"{self.path}/commits")
        except Exception as err:  # no commit written yet
            if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
                return None
            raise
        return commits.agg(F.max("version")).first()[0]

    def current_version(self) -> int | None:
        """The highest committed version (read once, then tracked by this writer)."""
        if not self._known:
            self._version, self._known = self._latest_commit(), True
        return self._version

    def read(self) -> DataFrame:
        version = self.current_version()
        if version is None:
            return no_rows(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/data/v={version}")

    def exists(self) -> bool:
        return self.current_version() is not None

    def stage(self, df: DataFrame) -> int:
        """Write the rows of the next version without making it visible."""
        version = (self.current_version() or 0) + 1
        df.select(*[f.name for f in self.schema]).write.mode("overwrite").parquet(
            f"{self.path}/data/v={version}")
        return version

    def commit(self, version: int) -> None:
        """Make a staged version visible by writing its marker after its data."""
        marker = self.spark.range(version, version + 1).toDF("version")
        marker.coalesce(1).write.mode("overwrite").json(f"{self.path}/commits/v={version}")
        self._version, self._known = version, True

    def replace(self, df: DataFrame, retries: int = 3) -> int:
        """Write ``df`` as the next version and commit it, retrying failed writes."""
        for attempt in range(retries + 1):
            try:
                version = self.stage(df)
                self.commit(version)
                return version
            except Exception:
                if attempt == retries:
                    raise
                time.sleep(min(2 ** attempt, 10))
        raise AssertionError("unreachable")

    def create_if_absent(self, initial: DataFrame | None = None) -> None:
        if not self.exists():
            rows = initial if initial is not None else no_rows(self.spark, self.schema)
            self.replace(rows)

    def upsert(self, new: DataFrame, retries: int = 3) -> int:
        """Apply one batch of window rows together; returns the committed version."""
        self.create_if_absent()
        old = self.read()
        # The merge reads the new rows several times; they are few, what they are computed from is not.
        new = new.persist()
        # The next version is written to its own folder, so reading the
        # current one while writing is safe.
        version = self.replace(merge_window_stats(old, new), retries=retries)
        new.unpersist()
        return version


def jdbc_upsert(new: DataFrame, url: str, table: str, properties: dict[str, str],
                run_sql: Callable[[str], None], retries: int = 3) -> None:
    """Upsert window rows into a relational table with one ``MERGE``.

    The batch is written to ``<table>_staging`` with Spark's JDBC writer and
    merged on (start_timestamp, end_timestamp) by ``run_sql``, a function
    that executes one statement in its own transaction (for example through
    the database's DB-API driver).  The database assigns ids of new rows.
    Both steps are retried up to ``retries`` times; the merge is idempotent,
    so replaying a batch changes nothing.
    """
    staging = f"{table}_staging"
    cols = [*WINDOW_KEY, *MEASURES]
    merge_sql = (
        f"MERGE INTO {table} t USING {staging} s "
        "ON t.start_timestamp = s.start_timestamp AND t.end_timestamp = s.end_timestamp "
        f"WHEN MATCHED THEN UPDATE SET {', '.join(f'{m} = s.{m}' for m in MEASURES)} "
        f"WHEN NOT MATCHED THEN INSERT ({', '.join(cols)}) "
        f"VALUES ({', '.join('s.' + c for c in cols)})")
    for attempt in range(retries + 1):
        try:
            new.select(*cols).write.mode("overwrite").jdbc(url, staging, properties=properties)
            run_sql(merge_sql)
            return
        except Exception:
            if attempt == retries:
                raise
            time.sleep(min(2 ** attempt, 10))
