"""Where jobs keep intermediate and derived tables."""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``).

    Jobs that must survive executor loss write intermediate tables and
    streaming progress under it. Only a local session that names none gets a
    new temporary folder, for as long as it lives.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local["):
        root = tempfile.mkdtemp(prefix="fieldbook-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared, durable folder")
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/fieldbook/{name}/{uuid.uuid4().hex}"


#: Derived tables are read often and kept long, so they are packed tighter than Spark does by default.
_PACKED = {"compression": "zstd"}


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet and read back: it is computed once and its size is known to later joins."""
    path = scratch_path(df.sparkSession, name)
    df.write.options(**_PACKED).parquet(path)
    return df.sparkSession.read.parquet(path)


def _file_system(spark: SparkSession, path: str):
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()), target


def path_exists(spark: SparkSession, path: str) -> bool:
    system, target = _file_system(spark, path)
    return system.exists(target)


def data_files(spark: SparkSession, path: str) -> dict[str, str]:
    """The files of a table: a digest of each one's name, size and time, and its path."""
    system, target = _file_system(spark, path)
    files, found = system.listFiles(target, True), {}
    while files.hasNext():
        file = files.next()
        if not file.getPath().getName().startswith(("_", ".")):
            stamp = f"{file.getPath()}:{file.getLen()}:{file.getModificationTime()}"
            found[hashlib.sha256(stamp.encode()).hexdigest()[:32]] = file.getPath().toString()
    return found


def files_stamp(spark: SparkSession, *paths: str) -> str:
    """A digest of the names, sizes and times of the tables' files; it changes when files are added or replaced."""
    found = sorted(stamp for path in paths for stamp in data_files(spark, path))
    return hashlib.sha256("\n".join(found).encode()).hexdigest()[:32]


def grown_table(spark: SparkSession, home: str, files: dict[str, str], build: Callable[[list[str], DataFrame | None], DataFrame]) -> list[str]:
    """The folders of a table that grows with its input files; only files that are new are handed to ``build``.

    ``build`` gets their paths and the table so far, if there is one, and returns the
    rows to add. ``home`` also holds the list of files that each folder was made from;
    rows count once they are in it. When a file was replaced or removed, all are read anew.
    """
    listed = published(spark, f"{home}/files")
    made = {r["file"]: r["part"] for r in listed.collect()} if listed is not None else {}
    if not made.keys() <= files.keys():
        made = {}
    if new := sorted(files.keys() - made.keys()):
        part = f"{home}/parts/{uuid.uuid4().hex}"
        earlier = spark.read.parquet(*sorted(set(made.values()))) if made else None
        build([files[file] for file in new], earlier).write.options(**_PACKED).parquet(part)
        made |= dict.fromkeys(new, part)
        publish(spark.createDataFrame(sorted(made.items()), "file string, part string"), f"{home}/files")
    return sorted(set(made.values()))


def derived_table(spark: SparkSession, name: str, sources: tuple[str, ...], build: Callable[[], DataFrame]) -> DataFrame:
    """The table ``name`` derived from the files at ``sources``: read if it is there, else built and written.

    It lies under the checkpoint root by the stamp of its sources, so later jobs and
    sessions share it, and new or changed files lead to a new one. It appears under
    its name only when it is complete.
    """
    return written_once(spark, f"{checkpoint_root(spark)}/fieldbook/{name}/{files_stamp(spark, *sources)}", build)


def written_once(spark: SparkSession, path: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The table at ``path``, which is built and written if it isn't there; it appears only when it is complete."""
    if not path_exists(spark, path):
        fresh = f"{path}-unfinished-{uuid.uuid4().hex}"
        build().write.options(**_PACKED).parquet(fresh)
        system, target = _file_system(spark, path)
        system.rename(spark._jvm.org.apache.hadoop.fs.Path(fresh), target)
    return spark.read.parquet(path)


def _versions(spark: SparkSession, path: str) -> list[int]:
    system, target = _file_system(spark, path)
    if not system.exists(target):
        return []
    return sorted(int(f.getPath().getName()) for f in system.listStatus(target) if f.getPath().getName().isdigit())


def published(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """The newest complete version of a table that :func:`publish` writes, if there is one; with ``before``, of those below it."""
    found = [v for v in _versions(spark, path) if before is None or v < before]
    return spark.read.parquet(f"{path}/{found[-1]}") if found else None


def newest(spark: SparkSession, path: str) -> str | None:
    """The folder of the newest complete version that :func:`publish` or :func:`publish_folder` wrote, if there is one."""
    found = _versions(spark, path)
    return f"{path}/{found[-1]}" if found else None


def publish_folder(spark: SparkSession, path: str, fill: Callable[[str], object]) -> str:
    """A new version of everything that ``fill`` writes into a folder; readers see the old version until all of it is there."""
    fresh = f"{path}/unfinished-{uuid.uuid4().hex}"
    fill(fresh)
    version = (_versions(spark, path) or [0])[-1] + 1
    system, target = _file_system(spark, f"{path}/{version}")
    # Another job may have published meanwhile; its version stays, and this one comes after it.
    while system.exists(target):
        version += 1
        system, target = _file_system(spark, f"{path}/{version}")
    if not system.rename(spark._jvm.org.apache.hadoop.fs.Path(fresh), target):
        raise RuntimeError(f"could not publish {path}")
    return target.toString()


def publish(df: DataFrame, path: str, kind: str = "parquet", partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Replaces a table as a whole: readers see the old version until the new one is complete."""
    spark = df.sparkSession
    done = publish_folder(spark, path, lambda fresh: df.write.partitionBy(*partition_by).format(kind).save(fresh))
    return spark.read.format(kind).load(done)


def table_home(spark: SparkSession, name: str, source: str) -> str:
    """The lasting folder of the table ``name`` that belongs to the input at ``source``."""
    return f"{checkpoint_root(spark)}/fieldbook/{name}/{hashlib.sha256(source.encode()).hexdigest()[:32]}"
