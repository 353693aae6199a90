"""Stored tables made of named parts, of which a write replaces only some.

Each write puts its parts into a new folder, then a small manifest that names
the folder of every current part. Only a complete manifest counts, so a write
that stops half way leaves the table as it was, and readers never see a mix of
old and new. Replaced files stay until someone clears them. One job at a time
may write to a table.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlens.session import COMPRESSION, landed

PART = "part"


def hash_part(key: str, buckets: int) -> Column:
    """Names one of ``buckets`` parts by the hash of ``key``."""
    return F.concat(F.lit("b"), F.pmod(F.xxhash64(key), F.lit(buckets)).cast("string"))


def month_part(ts: str) -> Column:
    """Names a part by the month of a time; rows without a time are in the part ``none``."""
    return F.coalesce(F.date_format(ts, "'m'yyyy-MM"), F.lit("none"))


class PartedTable:
    """The table stored under ``folder``; its rows carry the name of their part in the column ``part``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def _children(self, folder: str) -> list[str]:
        """Names under a folder; of written tables only the complete ones."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{folder}")
        files = path.getFileSystem(self.spark._jsc.hadoopConfiguration())
        return [status.getPath().getName() for status in files.listStatus(path)] if files.exists(path) else []

    def _manifest(self) -> tuple[int, dict]:
        """The newest complete manifest and its number (0 before the first write)."""
        for name in sorted(self._children("manifests"), reverse=True):
            if "_SUCCESS" in self._children(f"manifests/{name}"):
                return int(name), json.loads(self.spark.read.text(f"{self.folder}/manifests/{name}", wholetext=True).first().value)
        return 0, {"schema": None, "parts": {}, "sources": {}}

    def parts(self) -> dict[str, int]:
        """The current parts, each with the number of the write that made it."""
        return self._manifest()[1]["parts"]

    def sources(self) -> dict[str, int]:
        """What the last ``replace`` was told about the sources of this table."""
        return self._manifest()[1]["sources"]

    def read(self, parts: Collection[str] | None = None) -> DataFrame | None:
        """The rows of the named parts, or of all; only their files are opened. None before the first write."""
        about = self._manifest()[1]
        if about["schema"] is None:
            return None
        schema = StructType.fromJson(about["schema"])
        paths = [f"{self.folder}/data/v={version:08d}/{PART}={part}" for part, version in about["parts"].items() if parts is None or part in parts]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", f"{self.folder}/data").parquet(*paths).select(*schema.names)

    def replace(self, rows: DataFrame, parts: Collection[str] | None, sources: Mapping[str, int] | None = None) -> set[str]:
        """Put ``rows`` in the place of the named parts (None: of all); a part without rows is gone afterwards. Returns the parts with rows."""
        number, about = self._manifest()
        target = f"data/v={number + 1:08d}"
        rows.hint("rebalance", PART).write.mode("overwrite").option("compression", COMPRESSION).partitionBy(PART).parquet(f"{self.folder}/{target}")
        written = {name.split("=", 1)[1] for name in self._children(target) if name.startswith(f"{PART}=")}
        if parts is None:
            parts = written | about["parts"].keys()
        if not written <= set(parts):
            raise ValueError(f"rows of other parts than those to replace: {sorted(written - set(parts))}")
        kept = {part: version for part, version in about["parts"].items() if part not in parts}
        about = {"schema": rows.schema.jsonValue(), "parts": kept | dict.fromkeys(sorted(written), number + 1), "sources": dict(sources or {})}
        manifest = self.spark.createDataFrame([(json.dumps(about),)], "value string").coalesce(1)
        manifest.write.mode("overwrite").text(f"{self.folder}/manifests/{number + 1:08d}")
        return written

    def fold(self, batch: DataFrame, keys: list[str], merge: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
             gone: DataFrame | None = None, also: Collection[str] = ()) -> list[str]:
        """Let the rows of ``batch`` replace all stored rows with the same ``keys``; return the parts that changed.

        ``merge`` makes the new rows of these keys from the stored ones and
        the batch (by default they are the batch). Keys in ``gone`` lose their
        stored rows even without new ones. Stored rows are looked for in the
        parts of the batch and those in ``also``. Parts that come out as they
        were are not written, so folding a batch in again writes nothing.
        """
        if self._manifest()[1]["schema"] is None:
            return sorted(self.replace(batch, None) | set(also))
        batch = landed(batch)
        touched = {row[PART] for row in batch.select(PART).distinct().collect()} | set(also)
        stored = self.read(touched)
        ids = batch.select(*keys).union(gone.select(*keys)).distinct() if gone is not None else batch.select(*keys).distinct()
        ids = landed(ids.toDF(*(f"_{key}" for key in keys)))
        same = [F.col(key).eqNullSafe(F.col(f"_{key}")) for key in keys]
        before = landed(stored.join(ids, same, "left_semi"))
        after = landed(merge(before, batch).select(*batch.columns)) if merge else batch
        differs = after.exceptAll(before).select(PART).union(before.exceptAll(after).select(PART))
        changed = sorted(row[PART] for row in differs.distinct().collect())
        if changed:
            rest = self.read(changed).join(ids, same, "left_anti")
            self.replace(rest.unionByName(after.where(F.col(PART).isin(changed))), changed)
        return changed
