"""The warehouse store: dimension runs, fact partitions and the run log.

Layout below one root folder (on shared storage):

* ``dims/<table>/run_id=<id>/``  -- the whole history of a dimension as written
  by one run.  A run writes every table it loads under its own id and logs
  ``END`` last; readers use the newest run that has an ``END`` row.  A run
  never overwrites the folder it reads.
* ``facts/<table>/date_id=<key>/`` -- daily facts, partitioned by date key.
* ``etl_log/`` -- the append-only run log (one small file per row written).
* ``quarantine/<table>/run_id=<id>/`` -- source rows set aside by a run.
* ``progress/<job>/`` -- finished units of resumable jobs (backfills).

Parquet files are immutable, so every update is a function from the old
table to a new one, written to a new place or to whole date partitions.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

LOG_SCHEMA = ("process_name string, execution_date timestamp, records_processed bigint, "
              "status string, error_message string, details string, created_at timestamp, "
              "run_id string")
LOG_COLUMNS = ("process_name", "execution_date", "records_processed", "status",
               "error_message", "details", "created_at", "run_id")
PROGRESS_SCHEMA = "day date, records bigint, run_id string, finished_at timestamp"

DIMENSION_LOAD = "ETL LOAD"


def now_utc() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def new_run_id() -> str:
    return now_utc().strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]


def by_day(rows: DataFrame) -> DataFrame:
    """Group a fact's rows by day before a partitioned write: few files per day.

    The rebalance hint lets adaptive execution split a day that is too large
    for one task, so a hot day does not end up in a single writer.
    """
    return rows.hint("rebalance", "date_id")


class Warehouse:
    """Tables of one warehouse below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # paths -------------------------------------------------------------
    def dim_path(self, table: str, run_id: str | None = None) -> str:
        base = f"{self.root}/dims/{table}"
        return base if run_id is None else f"{base}/run_id={run_id}"

    def fact_path(self, table: str) -> str:
        return f"{self.root}/facts/{table}"

    @property
    def log_path(self) -> str:
        return f"{self.root}/etl_log"

    def exists(self, path: str) -> bool:
        """Whether a path exists on the warehouse's file system."""
        jvm = self.spark.sparkContext._jvm
        hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
        fs = hadoop_path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return bool(fs.exists(hadoop_path))

    # run log -----------------------------------------------------------
    def log(self, process_name: str, status: str, records: int = 0, error_message=None,
            details=None, run_id: str | None = None, execution_date=None,
            created_at=None) -> dict:
        """Append one row to the run log; returns the row written."""
        row = {"process_name": process_name,
               "execution_date": execution_date or now_utc(),
               "records_processed": int(records), "status": status,
               "error_message": error_message, "details": details,
               "created_at": created_at, "run_id": run_id}
        self.log_rows([row])
        return row

    def log_rows(self, rows: Iterable[dict]) -> None:
        rows = list(rows)
        if rows:
            (self.spark.createDataFrame([tuple(r[c] for c in LOG_COLUMNS) for r in rows],
                                        LOG_SCHEMA)
             .coalesce(1).write.mode("append").parquet(self.log_path))

    def read_log(self) -> DataFrame:
        if not self.exists(self.log_path):
            return self.spark.createDataFrame([], LOG_SCHEMA)
        return self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path)

    def committed_runs(self) -> list[str]:
        """Dimension runs that logged ``END``, oldest first."""
        rows = (self.read_log()
                .where((F.col("process_name") == DIMENSION_LOAD) & (F.col("status") == "END"))
                .select("run_id", "created_at").collect())
        return [r["run_id"] for r in sorted(rows, key=lambda r: (r["created_at"], r["run_id"]))]

    def latest_run(self) -> str | None:
        runs = self.committed_runs()
        return runs[-1] if runs else None

    # dimensions --------------------------------------------------------
    def read_dim(self, table: str, run_id: str | None = None) -> DataFrame | None:
        """A dimension as a given run wrote it, by default the newest committed run that did.

        A run may cover some tables only; the others keep their earlier state.
        None if no such run wrote the table.
        """
        for run in [run_id] if run_id else reversed(self.committed_runs()):
            if self.exists(self.dim_path(table, run)):
                return self.spark.read.parquet(self.dim_path(table, run))
        return None

    def write_dim(self, table: str, rows: DataFrame, run_id: str,
                  open_col: str | None = "valid_until") -> tuple[int, int]:
        """Write a dimension's whole history for a run; returns (total, open) counts."""
        metrics = [F.count(F.lit(1)).alias("total")]
        if open_col is not None:
            metrics.append(F.count(F.when(F.col(open_col) == F.lit(dt.date(9999, 12, 31)),
                                          F.lit(1))).alias("open"))
        obs = Observation(f"{table}-{run_id}")
        # A merge unions closed, surviving, expired and inserted rows; without
        # rebalancing, the partition (and file) count would grow with every run.
        (rows.hint("rebalance").observe(obs, *metrics)
         .write.mode("error").parquet(self.dim_path(table, run_id)))
        got = obs.get
        total = int(got["total"])
        return total, (int(got["open"]) if open_col is not None else total)

    def write_quarantine(self, table: str, rows: DataFrame, run_id: str) -> int:
        obs = Observation(f"quarantine-{table}-{run_id}")
        (rows.observe(obs, F.count(F.lit(1)).alias("rows"))
         .write.mode("error").parquet(f"{self.root}/quarantine/{table}/run_id={run_id}"))
        return int(obs.get["rows"])

    def read_quarantine(self, table: str, run_id: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/quarantine/{table}/run_id={run_id}")

    # facts -------------------------------------------------------------
    def read_fact(self, table: str, schema: StructType | str | None = None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.fact_path(table))

    def append_fact(self, table: str, rows: DataFrame) -> int:
        """Append rows (no duplicate check), partitioned by ``date_id``."""
        obs = Observation(f"append-{table}-{uuid.uuid4().hex[:6]}")
        (by_day(rows).observe(obs, F.count(F.lit(1)).alias("rows"))
         .write.mode("append").partitionBy("date_id").parquet(self.fact_path(table)))
        return int(obs.get["rows"])

    def replace_fact_day(self, table: str, rows: DataFrame, date_id: int) -> int:
        """Replace exactly one day: the day's folder is overwritten, even with no rows."""
        obs = Observation(f"replace-{table}-{date_id}-{uuid.uuid4().hex[:6]}")
        (rows.drop("date_id").hint("rebalance").observe(obs, F.count(F.lit(1)).alias("rows"))
         .write.mode("overwrite").parquet(f"{self.fact_path(table)}/date_id={date_id}"))
        return int(obs.get["rows"])

    def replace_fact_days(self, table: str, rows: DataFrame) -> int:
        """Replace the days present in ``rows``; days without rows are left as they are."""
        obs = Observation(f"replace-{table}-{uuid.uuid4().hex[:6]}")
        (by_day(rows).observe(obs, F.count(F.lit(1)).alias("rows"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("date_id").parquet(self.fact_path(table)))
        return int(obs.get["rows"])

    # progress of resumable jobs -----------------------------------------
    def progress_path(self, job: str) -> str:
        return f"{self.root}/progress/{job}"

    def finished_days(self, job: str) -> set[dt.date]:
        if not self.exists(self.progress_path(job)):
            return set()
        rows = self.spark.read.schema(PROGRESS_SCHEMA).parquet(self.progress_path(job))
        return {r["day"] for r in rows.select("day").distinct().collect()}

    def mark_finished(self, job: str, day_counts: dict, run_id: str) -> None:
        if not day_counts:
            return
        stamp = now_utc()
        data = [(d, int(n), run_id, stamp) for d, n in sorted(day_counts.items())]
        (self.spark.createDataFrame(data, PROGRESS_SCHEMA).coalesce(1)
         .write.mode("append").parquet(self.progress_path(job)))
