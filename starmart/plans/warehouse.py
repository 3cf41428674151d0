"""A folder of star tables, published all or nothing by one small pointer file.

A write never touches what readers see: it puts rows into a new folder below the
table's. Then `current.json` is replaced by one that names the folders which now
make up each table, several tables at once. A folder that it does not name (of a
stopped or failed write) is never read. Spark writes and reads the tables; the
pointer goes through the cluster's Hadoop file system, so the root can be any
shared file system that the cluster reaches. One writer at a time is assumed.
Append-only logs (quarantine, audit) are written as new files per run.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Iterable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

class Files:
    """Small-file access through the cluster's Hadoop file system.

    Used only for the store's pointer file and the watermark: writing them with
    Spark would cost a job each. Files are written under another name and renamed
    into place, so readers never see half a file.
    """

    def __init__(self, spark: SparkSession):
        self._jvm = spark._jvm
        self._gateway = spark.sparkContext._gateway
        self._conf = spark._jsc.hadoopConfiguration()

    def _fs(self, path: str):
        p = self._jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self._conf), p

    def exists(self, path: str) -> bool:
        fs, p = self._fs(path)
        return bool(fs.exists(p))

    def write_text(self, path: str, text: str) -> None:
        fs, p = self._fs(path)
        tmp = self._jvm.org.apache.hadoop.fs.Path(p.getParent(), f"_tmp-{uuid.uuid4().hex}")
        out = fs.create(tmp, False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        if not fs.rename(tmp, p):
            fs.delete(tmp, False)
            raise OSError(f"could not publish {path}")

    def replace_text(self, path: str, text: str) -> None:
        """Put a file in the place of an older one, in one step where the file system can.

        Where it cannot, a stop between its two steps leaves the complete new file as `<path>.next`.
        """
        fs, new = self._fs(f"{path}.next")
        out = fs.create(new, True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        hadoop = self._jvm.org.apache.hadoop.fs
        rename = getattr(hadoop, "Options$Rename")
        how = self._gateway.new_array(rename, 1)
        how[0] = rename.OVERWRITE
        new = fs.makeQualified(new)
        hadoop.FileContext.getFileContext(new.toUri(), self._conf).rename(new, fs.makeQualified(hadoop.Path(path)), how)

    def read_text(self, path: str) -> str:
        fs, p = self._fs(path)
        stream = fs.open(p)
        try:
            reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()

    def delete_tree(self, path: str) -> None:
        """Delete a folder. Callers pass only folders they made in the same run."""
        fs, p = self._fs(path)
        if fs.exists(p):
            fs.delete(p, True)

    def list_names(self, path: str) -> list[str]:
        fs, p = self._fs(path)
        if not fs.exists(p):
            return []
        return sorted(str(st.getPath().getName()) for st in fs.listStatus(p))


def part_of(folder: str) -> str:
    """The partition value of a folder that was staged by a column, else an empty text."""
    return folder.rpartition("/")[2].partition("=")[2]


class TableStore:
    """Tables named by one pointer file, and append-only logs, under one root folder."""

    def __init__(self, spark: SparkSession, root: str, new: bool = False):
        """`new` says the root was just made for this store, so nothing is published yet."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.files = Files(spark)
        self._tables: dict[str, dict] | None = {} if new else None

    # ---- the pointer file --------------------------------------------------
    def _current(self) -> dict[str, dict]:
        """Table name to its `schema` and `folders`."""
        if self._tables is None:
            pointer = f"{self.root}/current.json"
            found = next((p for p in (pointer, f"{pointer}.next") if self.files.exists(p)), None)
            self._tables = json.loads(self.files.read_text(found)) if found else {}
        return self._tables

    def point(self, folders: Mapping[str, Iterable[str]], schemas: Mapping[str, T.StructType] | None = None) -> None:
        """Make each named table consist of the given folders, all in one step.

        A table keeps its schema unless a new one is given.
        """
        tables = dict(self._current())
        for name, own in folders.items():
            schema = schemas[name].jsonValue() if schemas and name in schemas else tables[name]["schema"]
            tables[name] = {"schema": schema, "folders": sorted(own)}
        self.files.replace_text(f"{self.root}/current.json", json.dumps(tables, indent=1))
        self._tables = tables

    def create_if_absent(self, schemas: Mapping[str, str]) -> None:
        """Create empty tables (name -> DDL schema) that do not exist."""
        missing = {n: T.StructType.fromDDL(s) for n, s in schemas.items() if not self.exists(n)}
        if missing:
            self.point({n: () for n in missing}, missing)

    # ---- tables ------------------------------------------------------------
    def exists(self, name: str) -> bool:
        return name in self._current()

    def folders(self, name: str) -> list[str]:
        """The folders, below the table's own, that make up a table."""
        return list(self._current().get(name, {}).get("folders", ()))

    def read(self, name: str, folders: Iterable[str] | None = None) -> DataFrame | None:
        """A published table, or None if there is none; only some folders (staged ones too) if named."""
        if not self.exists(name):
            return None
        schema = T.StructType.fromJson(self._current()[name]["schema"])
        paths = [f"{self.root}/{name}/{f}" for f in (self.folders(name) if folders is None else folders)]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def stage(self, name: str, df: DataFrame, by: str | None = None) -> list[str]:
        """Write rows to a new folder that no reader sees yet; return the folders to `point` to.

        With `by` there is one folder for each value of that column, which is left out
        of the files. Rows are rebalanced by it first: Spark then writes a few files of a
        sensible size for each value, and splits one that holds a large share of the rows.
        """
        version = f"v{dt.datetime.now(dt.UTC):%Y%m%d%H%M%S%f}-{uuid.uuid4().hex[:12]}"
        path = f"{self.root}/{name}/{version}"
        if by is None:
            df.write.parquet(path)
            return [version]
        df.hint("rebalance", by).write.partitionBy(by).parquet(path)
        return [f"{version}/{n}" for n in self.files.list_names(path) if n.startswith(f"{by}=")]

    def discard(self, name: str, folders: Iterable[str]) -> None:
        """Delete folders that this run has staged and does not publish."""
        for folder in folders:
            self.files.delete_tree(f"{self.root}/{name}/{folder}")

    def publish(self, name: str, df: DataFrame) -> None:
        """Write `df` as the new content of a table, all or nothing."""
        self.point({name: self.stage(name, df)}, {name: df.schema})

    # ---- append-only logs --------------------------------------------------
    def log_path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a log table (new files; existing files are untouched)."""
        df.write.mode("append").parquet(self.log_path(name))

    def append_run(self, name: str, run_id: str, df: DataFrame) -> None:
        """Append one run's rows to a log kept as one folder per run."""
        df.write.mode("errorifexists").parquet(f"{self.log_path(name)}/run={run_id}")

    def read_log(self, name: str) -> DataFrame | None:
        if not self.files.exists(self.log_path(name)):
            return None
        try:
            return self.spark.read.parquet(self.log_path(name))
        except AnalysisException as e:
            if e.getCondition() == "UNABLE_TO_INFER_SCHEMA":  # a folder without files
                return None
            raise
