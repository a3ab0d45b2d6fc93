"""The quality store: raw and curated layers plus append-only history, as Parquet.

Layout under one root::

    raw/<table>                 replaced in full by each ingest
    curated/<table>/slot_a|b    two slots per table; each build overwrites the slot not live
    curated/_live               appended pointer rows naming the live slot of each table
    history/<name>/run_bucket=  appended: run events, verdicts, metric points, anomalies
    history/_compacted          appended pointer rows naming the folder of each compacted history table

History written earlier elsewhere can be attached read-only as ``history_base``;
reads return both. Parquet has no UPDATE, so a run is logged as events (start,
then finish) and folded back to one row per run on read.
"""

from __future__ import annotations

import datetime as dt
import zlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vetline.operators.curation import CURATED_DDL
from vetline.sources import tables

HISTORY_DDL = {
    "validation_runs": "run_id string, started_at timestamp_ntz, finished_at timestamp_ntz, dataset string, status string",
    "check_results": (
        "id bigint, run_id string, table_name string, column_name string, dimension string, check_name string, "
        "passed boolean, total_rows bigint, failed_rows bigint, failure_rate double, threshold double, "
        "severity string, message string"
    ),
    "metrics_timeseries": "run_id string, table_name string, metric_name string, metric_value double, captured_at timestamp_ntz",
    "anomalies": (
        "id bigint, run_id string, table_name string, metric_name string, observed_value double, "
        "expected_low double, expected_high double, z_score double, detected_at timestamp_ntz"
    ),
}
RUN_EVENT_DDL = HISTORY_DDL["validation_runs"] + ", event int"
# Appended history is partitioned by a bucket of the run id, so reading one run's rows
# (restart checks, read-back after a write) prunes to 1/RUN_BUCKETS of the history.
RUN_BUCKETS = 64
BUCKET = "run_bucket"


def run_bucket(run_id: str) -> int:
    return zlib.crc32(run_id.encode("utf-8")) % RUN_BUCKETS


def _columns(ddl: str) -> list[str]:
    return [c.split(" ")[0] for c in ddl.split(", ")]
RAW_DDL = {
    t: ", ".join(f"{c} string" for c in cols) + ", _loaded_at timestamp_ntz"
    for t, cols in {
        "customers": ("customer_id", "name", "email", "signup_date", "country"),
        "products": ("product_id", "product_name", "category", "price"),
        "transactions": (
            "transaction_id",
            "customer_id",
            "product_id",
            "quantity",
            "unit_price",
            "total_amount",
            "transaction_ts",
            "payment_method",
            "status",
        ),
    }.items()
}


class QualityStore:
    def __init__(self, spark: SparkSession, root: str, history_base: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.history_base = history_base

    # ------------------------------------------------------------------ paths
    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def _read(self, path: str, ddl: str) -> DataFrame | None:
        try:
            return self.spark.read.schema(ddl).parquet(path)
        except AnalysisException as e:
            if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
                return None
            raise

    def _empty(self, ddl: str) -> DataFrame:
        return self.spark.createDataFrame([], ddl)

    # ---------------------------------------------------------------- history
    def history(self, name: str) -> DataFrame:
        """A history table: the attached base (if any) plus everything appended here."""
        ddl = HISTORY_DDL[name]
        parts = []
        folder = self._history_folder(name)
        if self.history_base and folder == name:  # a compacted table holds what was attached
            base = self._read(tables.table_path(self.history_base, name), ddl)
            if base is not None:
                parts.append(base)
        if name == "validation_runs":
            events = self._read(self.path("history", "run_events"), f"{RUN_EVENT_DDL}, {BUCKET} int")
            if events is not None:
                parts.append(fold_runs(events))
        else:
            mine = self._read(self.path("history", folder), f"{ddl}, {BUCKET} int")
            if mine is not None:
                parts.append(mine.select(*_columns(ddl)))
        if not parts:
            return self._empty(ddl)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def runs(self) -> DataFrame:
        return self.history("validation_runs")

    def run_rows(self, name: str, run_id: str) -> DataFrame:
        """Rows this store appended for ``run_id`` (one bucket partition is read)."""
        ddl = RUN_EVENT_DDL if name == "run_events" else HISTORY_DDL[name]
        df = self._read(self.path("history", self._history_folder(name)), f"{ddl}, {BUCKET} int")
        if df is None:
            return self._empty(ddl)
        return df.where((F.col(BUCKET) == run_bucket(run_id)) & (F.col("run_id") == run_id)).select(*_columns(ddl))

    def append(self, name: str, df: DataFrame, run_id: str) -> None:
        """Append rows of one run to history table ``name``."""
        out = df.select(*_columns(HISTORY_DDL[name])).withColumn(BUCKET, F.lit(run_bucket(run_id)))
        out.write.mode("append").partitionBy(BUCKET).parquet(self.path("history", self._history_folder(name)))

    COMPACTED_DDL = "name string, version bigint"

    def _compactions(self, name: str) -> int:
        done = self._read(self.path("history", "_compacted"), self.COMPACTED_DDL)
        return 0 if done is None else int(done.where(F.col("name") == name).agg(F.max("version")).first()[0] or 0)

    def _history_folder(self, name: str) -> str:
        version = self._compactions(name)
        return f"{name}-{version}" if version else name

    def replace_history(self, name: str, df: DataFrame) -> None:
        """Replace history table ``name``, the attached base included, by ``df``.

        The rows go to a new folder, which one pointer append makes live; until then, and after a
        failure, readers see the old history. No run may append to the table meanwhile.
        """
        version = self._compactions(name) + 1
        bucket = F.pmod(F.crc32(F.col("run_id").cast("binary")), F.lit(RUN_BUCKETS)).cast("int")
        out = df.select(*_columns(HISTORY_DDL[name])).withColumn(BUCKET, bucket).repartition(BUCKET)
        out.write.mode("overwrite").partitionBy(BUCKET).parquet(self.path("history", f"{name}-{version}"))
        self.spark.createDataFrame([(name, version)], self.COMPACTED_DDL).coalesce(1).write.mode("append").parquet(
            self.path("history", "_compacted")
        )

    def log_run_event(
        self,
        run_id: str,
        dataset: str,
        status: str,
        started_at: dt.datetime,
        finished_at: dt.datetime | None = None,
    ) -> None:
        event = 0 if finished_at is None else 1
        row = [(run_id, started_at, finished_at, dataset, status, event, run_bucket(run_id))]
        self.spark.createDataFrame(row, f"{RUN_EVENT_DDL}, {BUCKET} int").coalesce(1).write.mode("append").partitionBy(
            BUCKET
        ).parquet(self.path("history", "run_events"))

    ID_LEDGER_DDL = "name string, run_id string, last_id bigint"

    def max_id(self, name: str) -> int:
        """Largest id of ``check_results`` or ``anomalies`` taken so far (0 if none).

        Ids are reserved in a small ledger before rows are appended, so after the
        first run this reads a few rows per run, not the whole history.
        """
        ledger = self._read(self.path("history", "_ids"), self.ID_LEDGER_DDL)
        if ledger is not None:
            v = ledger.where(F.col("name") == name).agg(F.max("last_id")).first()[0]
            if v is not None:
                return int(v)
        v = self.history(name).agg(F.max("id")).first()[0]
        return int(v or 0)

    def reserve_ids(self, name: str, run_id: str, count: int) -> int:
        """Reserve ``count`` ids for a run; returns the first. A crash leaves a gap, never a clash."""
        first = self.max_id(name) + 1
        row = [(name, run_id, first + count - 1)]
        self.spark.createDataFrame(row, self.ID_LEDGER_DDL).coalesce(1).write.mode("append").parquet(
            self.path("history", "_ids")
        )
        return first

    def has_run_rows(self, name: str, run_id: str) -> bool:
        """Whether this store already appended rows of ``run_id`` to history table ``name``.

        For ``validation_runs`` this means the run's finish event.
        """
        if name == "validation_runs":
            return not self.run_rows("run_events", run_id).where(F.col("event") == 1).isEmpty()
        return not self.run_rows(name, run_id).isEmpty()

    # ----------------------------------------------------------------- layers
    def write_raw(self, table: str, df: DataFrame) -> None:
        """Replace a raw table; each row is stored with its input position."""
        tables.with_row_order(df).write.mode("overwrite").parquet(self.path("raw", table))

    def raw(self, table: str) -> DataFrame | None:
        return self._read(self.path("raw", table), f"{RAW_DDL[table]}, {tables.POSITION_DDL}")

    def raw_all(self) -> dict[str, DataFrame]:
        out = {}
        for t in ("customers", "products", "transactions"):
            df = self.raw(t)
            if df is None:
                raise FileNotFoundError(f"raw table {t} has not been landed in {self.root}")
            out[t] = df
        return out

    # Curated tables live in two slots each; a tiny append-only pointer table names the
    # live slot. A build writes into the other slot, is checked there, and goes live for
    # all tables at once with one pointer append -- readers never see a half-built table.
    POINTER_DDL = "table_name string, slot string, version bigint"

    def _pointer(self) -> DataFrame | None:
        return self._read(self.path("curated", "_live"), self.POINTER_DDL)

    def live_slots(self) -> dict[str, str]:
        ptr = self._pointer()
        if ptr is None:
            return {}
        # one row per curated table
        rows = ptr.groupBy("table_name").agg(F.max_by("slot", "version").alias("slot")).collect()
        return {r.table_name: r.slot for r in rows}

    def _slot_path(self, table: str, slot: str) -> str:
        return self.path("curated", table, f"slot_{slot}")

    def stage_curated(self, table: str, df: DataFrame) -> str:
        """Write ``df`` into the slot of ``table`` that is not live; returns that slot."""
        slot = "b" if self.live_slots().get(table) == "a" else "a"
        df.write.mode("overwrite").parquet(self._slot_path(table, slot))
        return slot

    def staged(self, table: str, slot: str) -> DataFrame:
        return self.spark.read.schema(CURATED_DDL[table]).parquet(self._slot_path(table, slot))

    def publish_curated(self, slots: dict[str, str]) -> None:
        """Make the given slots live, all in one append to the pointer table."""
        ptr = self._pointer()
        version = 1 + int((ptr.agg(F.max("version")).first()[0] if ptr is not None else 0) or 0)
        rows = [(t, s, version) for t, s in slots.items()]
        self.spark.createDataFrame(rows, self.POINTER_DDL).coalesce(1).write.mode("append").parquet(
            self.path("curated", "_live")
        )

    def write_curated(self, table: str, df: DataFrame) -> None:
        self.publish_curated({table: self.stage_curated(table, df)})

    def curated(self, table: str) -> DataFrame:
        slot = self.live_slots().get(table)
        if slot is None:
            return self._empty(CURATED_DDL[table])
        return self.staged(table, slot)


def fold_runs(events: DataFrame) -> DataFrame:
    """One row per run: the latest event's fields (finish after start)."""
    b = events.groupBy("run_id").agg(
        F.max_by(F.struct("started_at", "finished_at", "dataset", "status"), F.col("event")).alias("b")
    )
    return b.select("run_id", "b.started_at", "b.finished_at", "b.dataset", "b.status")
