"""Tables on shared storage that readers only ever see complete.

Parquet folders cannot be updated in place: overwriting a folder while a
job reads it loses data, and a writer that stops midway leaves part files
behind. A VersionedTable therefore never rewrites data. Every write goes to
a new folder under the table root, and becomes visible only when a one-row
entry is appended to the table's commit log (root/_commits) after the data
write has finished. Readers take the latest 'replace' entry plus the
'append' entries after it. A writer that stops before its log entry leaves
an unreferenced folder that no reader looks at; running the same write
again simply writes another folder. Nothing is deleted.

A version may also be a set of partition folders ('parts' entries): a job
that changes only some partitions writes just those and carries the folders
of the others over from the previous version, so an upsert rewrites the
months it touches instead of the whole table.

Append entries may carry a token (a file path, a stream batch id); an append
whose token is already committed is skipped, which makes re-running a load
after a stop safe. The log assumes one writer at a time.
"""

from __future__ import annotations

import datetime as _dt
import json
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_LOG_SCHEMA = (
    "version long, kind string, location string, schema_json string, token string, "
    "rows long, committed_at timestamp"
)


def work_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run, inside the session's checkpoint directory.

    The checkpoint directory (spark.checkpoint.dir) is the shared storage a
    cluster names for lineage cuts; every executor can reach it.
    """
    base = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{base.rstrip('/')}/staylens/{name}-{stamp}-{uuid.uuid4().hex[:8]}"


class VersionedTable:
    """A Parquet table published through an append-only commit log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_path = f"{self.root}/_commits"
        # The writer's own view of the log: read once, then extended by its
        # own commits, so a long stream does not re-read every entry per batch.
        self._entries: list | None = None

    # --- reading -------------------------------------------------------------------------

    def log(self) -> list:
        """Committed entries, oldest first (one small row per commit, read on the driver)."""
        if self._entries is None:
            try:
                rows = self.spark.read.schema(_LOG_SCHEMA).parquet(self.log_path).collect()
            except AnalysisException as error:
                if error.getCondition() != "PATH_NOT_FOUND":
                    raise
                rows = []
            self._entries = sorted((r.asDict() for r in rows), key=lambda r: r["version"])
        return list(self._entries)

    def refresh_log(self) -> None:
        """Forget the cached log, so the next read sees commits of other writers."""
        self._entries = None

    def exists(self) -> bool:
        return bool(self.log())

    def _live(self) -> list:
        # The latest replace and the appends after it; a table only ever
        # appended to is all of its appends.
        entries = self.log()
        last = max((i for i, r in enumerate(entries) if r["kind"] in ("replace", "parts")), default=0)
        return [e for e in entries[last:] if e["kind"] != "mark"]

    def read(self) -> DataFrame:
        """The current table; raises FileNotFoundError when nothing was published."""
        live = self._live()
        if not live:
            raise FileNotFoundError(self.root)
        schema = StructType.fromJson(json.loads(live[0]["schema_json"]))
        # One scan over every live folder, however many appends there were.
        folders = [f for r in live for f in self._folders(r)]
        return self.spark.read.schema(schema).parquet(*folders)

    @staticmethod
    def _folders(entry) -> list:
        if entry["kind"] == "parts":
            folders = list(json.loads(entry["location"]).values())
            return folders or [entry["location"]]
        return [entry["location"]]

    def parts(self) -> dict | None:
        """partition value -> folder of the current version, or None if it is not partitioned."""
        live = self._live()
        if len(live) != 1 or live[0]["kind"] != "parts":
            return None
        return json.loads(live[0]["location"])

    def read_parts(self, values: list) -> DataFrame | None:
        """Rows of the current version in the given partitions (None when it has none of them)."""
        mapping = self.parts() or {}
        folders = [mapping[v] for v in values if v in mapping]
        if not folders:
            return None
        schema = StructType.fromJson(json.loads(self._live()[0]["schema_json"]))
        return self.spark.read.schema(schema).parquet(*folders)

    def committed_tokens(self) -> set:
        return {r["token"] for r in self.log() if r["token"] is not None}

    # --- writing -------------------------------------------------------------------------

    def _commit(self, kind: str, location: str, schema: StructType, token: str | None, rows: int | None) -> int:
        entries = self.log()
        version = (entries[-1]["version"] + 1) if entries else 1
        values = (version, kind, location, schema.json(), token, rows,
                  _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None))
        columns = [c.split() for c in _LOG_SCHEMA.split(", ")]
        entry = self.spark.range(0, 1, 1, 1).select(*[F.lit(v).cast(kind).alias(c) for v, (c, kind) in zip(values, columns)])
        entry.write.mode("append").parquet(self.log_path)
        self._entries = entries + [dict(zip(entry.columns, values))]
        return version

    def _write(self, df: DataFrame, partition_by: list | None = None) -> tuple[str, int]:
        location = f"{self.root}/data-{uuid.uuid4().hex}"
        counter = F.count(F.lit(1)).alias("rows")
        obs = Observation()
        writer = df.observe(obs, counter).write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(location)
        return location, int(obs.get.get("rows", 0))

    def replace(self, df: DataFrame, partition_by: list | None = None, token: str | None = None) -> int:
        """Publish df as the whole new table; returns the rows written.

        With a token already committed nothing is written (0 rows).
        """
        if token is not None and token in self.committed_tokens():
            return 0
        location, rows = self._write(df, partition_by)
        self._commit("replace", location, df.schema, token, rows)
        return rows

    def append(self, df: DataFrame, token: str | None = None) -> int:
        """Add df's rows to the table; skipped (0 rows) when token was already committed."""
        if token is not None and token in self.committed_tokens():
            return 0
        location, rows = self._write(df)
        self._commit("append", location, df.schema, token, rows)
        return rows

    def share(self, other: VersionedTable, token: str) -> None:
        """Add the rows that `other` was given under a token, without writing them again."""
        if token not in self.committed_tokens():
            entry = next(e for e in other.log() if e["token"] == token)
            schema = StructType.fromJson(json.loads(entry["schema_json"]))
            self._commit("append", entry["location"], schema, token, entry["rows"])

    def mark(self, token: str) -> None:
        """Commit a token without a change, for work that turned out to have nothing to write."""
        if token not in self.committed_tokens():
            self._commit("mark", "", StructType(), token, 0)

    def read_token(self, token: str) -> DataFrame:
        """The rows that were appended under a token."""
        entry = next(e for e in self.log() if e["token"] == token)
        return self.spark.read.schema(StructType.fromJson(json.loads(entry["schema_json"]))).parquet(entry["location"])

    def replace_parts(
        self, df: DataFrame, part_col: str, touched: list, keep: dict, token: str | None = None
    ) -> int:
        """Publish a partitioned version: df holds the rows of the `touched` partitions
        (part_col names each row's partition; values must be plain folder-safe text);
        `keep` maps the untouched partitions to their existing folders."""
        if token is not None and token in self.committed_tokens():
            return 0
        location = f"{self.root}/data-{uuid.uuid4().hex}"
        obs = Observation()
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").partitionBy(
            part_col
        ).parquet(location)
        mapping = dict(keep)
        mapping.update({v: f"{location}/{part_col}={v}" for v in touched})
        schema = df.drop(part_col).schema
        self._commit("parts", json.dumps(mapping, sort_keys=True), schema, token, int(obs.get.get("rows", 0)))
        return int(obs.get.get("rows", 0))

    def adopt(self, location: str, schema: StructType) -> None:
        """Register an existing Parquet location as the current version, without copying it."""
        self._commit("replace", location, schema, None, None)

    def ensure(self, schema: StructType) -> bool:
        """Create the table empty with `schema` when absent; returns True if it was created."""
        if self.exists():
            return False
        self.replace(self.spark.createDataFrame([], schema))
        return True
