"""Where jobs keep the tables they write between steps.

Intermediate and output tables go under the cluster's shared checkpoint
folder (``spark.checkpoint.dir``), never a machine-local temporary folder,
so a lost executor or a restarted job finds them again.
"""

from __future__ import annotations

import uuid

from pyspark.errors import UnsupportedOperationException
from pyspark.sql import DataFrame, SparkSession


# Buffer for copying files.
COPY_BYTES = 4 << 20


def shared_folder(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Read from the context's checkpoint folder or ``spark.checkpoint.dir``.
    When neither is set, a ``_checkpoints`` folder under the SQL warehouse
    folder is used and set as the context's checkpoint folder, so
    ``DataFrame.checkpoint`` works too; a warehouse on the machine's own disk
    serves a local master only, and a cluster then gets an error.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir()
    if not folder:
        folder = sc.getConf().get("spark.checkpoint.dir", None)
        if not folder:
            warehouse = spark.conf.get("spark.sql.warehouse.dir")
            own_disk = warehouse.startswith(("/", "file:")) or ":" not in warehouse
            if own_disk and not sc.master.startswith("local"):
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            folder = f"{warehouse.rstrip('/')}/_checkpoints"
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job under the shared folder."""
    return f"{shared_folder(spark)}/starmart/{job}-{uuid.uuid4().hex[:12]}"


class Scratch:
    """Tables that one run writes between its steps, in a fresh shared folder."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = run_folder(spark, job)

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as a table of this run and read it back, which cuts its lineage."""
        path = f"{self.folder}/{name}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def remove(self, name: str) -> None:
        """Remove a table that this run saved and no longer reads."""
        remove_own(self.spark, f"{self.folder}/{name}")


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller itself made in this run."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def _file_system(spark: SparkSession, path: str):
    """(file system, Hadoop path) of a path."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Paths of the folders in ``folder``, none if it doesn't exist."""
    fs, path = _file_system(spark, folder)
    return sorted(s.getPath().toString() for s in fs.listStatus(path) if s.isDirectory()) if fs.exists(path) else []


def mark(spark: SparkSession, path: str) -> None:
    """Write an empty file."""
    fs, hpath = _file_system(spark, path)
    fs.create(hpath, True).close()


def part_files(spark: SparkSession, folder: str, with_data: bool = False) -> list[str]:
    """Paths of the files that Spark wrote to ``folder``, in order of their names; if wanted without empty ones."""
    fs, path = _file_system(spark, folder)
    return sorted(s.getPath().toString() for s in fs.listStatus(path)
                  if s.getPath().getName().startswith("part-") and (s.getLen() or not with_data))


def folder_bytes(spark: SparkSession, folder: str) -> int:
    """Total size of the files in ``folder``."""
    fs, path = _file_system(spark, folder)
    return fs.getContentSummary(path).getLength()


def _joined_in_place(spark: SparkSession, fs, target, parts: list) -> bool:
    """Let the file system move the blocks of ``parts`` to the end of ``target``; False if it can't."""
    sources = spark.sparkContext._gateway.new_array(spark.sparkContext._jvm.org.apache.hadoop.fs.Path, len(parts))
    for i, part in enumerate(parts):
        sources[i] = part
    try:
        fs.concat(target, sources)
    except UnsupportedOperationException:
        return False
    return True


def join_files(spark: SparkSession, parts: list[str], target: str, head: str) -> None:
    """Write ``head`` and then the files ``parts``, which are used up, to one file.

    File systems such as HDFS join files themselves. Others can't; there the bytes pass
    a small buffer in this process.
    """
    hadoop = spark.sparkContext._jvm.org.apache.hadoop
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    (fs, path), sources = _file_system(spark, target), [hadoop.fs.Path(p) for p in parts]
    out = fs.create(path, True)
    try:
        out.write(bytearray(head.encode()))
    finally:
        out.close()
    if not parts or _joined_in_place(spark, fs, path, sources):
        return
    out = fs.create(path, True)
    try:
        out.write(bytearray(head.encode()))
        for part in sources:
            data = part.getFileSystem(conf).open(part)
            try:
                hadoop.io.IOUtils.copyBytes(data, out, COPY_BYTES, False)
            finally:
                data.close()
    finally:
        out.close()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def latest_version(spark: SparkSession, folder: str, below: str | None = None) -> str | None:
    """The newest complete version folder ``folder/v...`` (names sort by version).

    A version counts once its ``_SUCCESS`` marker exists; with ``below``, only
    versions whose name sorts before it are considered.
    """
    jvm = spark.sparkContext._jvm
    base = jvm.org.apache.hadoop.fs.Path(folder)
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(base):
        return None
    names = sorted(
        (s.getPath().getName() for s in fs.listStatus(base) if s.isDirectory()),
        reverse=True,
    )
    for name in names:
        if not name.startswith("v") or (below is not None and name >= below):
            continue
        if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}/_SUCCESS")):
            return f"{folder}/{name}"
    return None
