"""File metadata operations through Hadoop's FileSystem API.

File stream sources take new files oldest modification time first. When a
job writes a set of files in parallel and wants them streamed in a given
order (CSV chunks in chunk order), it stamps their modification times in
that order. These are metadata calls from the Spark driver, one per file;
no file content passes through the driver. Object stores that cannot set
modification times keep their upload order.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def list_files(spark: SparkSession, pattern: str) -> list[tuple[str, int]]:
    """Files matching a glob pattern, with modification times in epoch ms, by path."""
    fs, hpath = _filesystem(spark, pattern)
    statuses = fs.globStatus(hpath) or []
    found = [(s.getPath().toString(), s.getModificationTime()) for s in statuses if s.isFile()]
    return sorted(found)


def set_modification_times(spark: SparkSession, times_ms: list[tuple[str, int]]) -> None:
    """Set each file's modification time (epoch milliseconds)."""
    for path, ms in times_ms:
        fs, hpath = _filesystem(spark, path)
        fs.setTimes(hpath, int(ms), -1)


def stamp_in_order(spark: SparkSession, paths: list[str], start_ms: int, step_ms: int = 1000) -> None:
    """Give ``paths`` increasing modification times in the listed order."""
    set_modification_times(spark, [(p, start_ms + i * step_ms) for i, p in enumerate(paths)])


def move_files(spark: SparkSession, moves: list[tuple[str, str, int]]) -> None:
    """Move files on one file system: source, destination and the modification time (epoch ms) that it gets there."""
    if not moves:
        return
    # Looked up once: finding a class by its name costs more calls to the JVM than moving a file.
    new_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs, _ = _filesystem(spark, moves[0][0])

    def move(file: tuple[str, str, int]) -> None:
        source, destination, ms = file
        moved = new_path(destination)
        if not fs.rename(new_path(source), moved):
            raise OSError(f"could not move {source} to {destination}")
        fs.setTimes(moved, int(ms), -1)

    with ThreadPoolExecutor(16) as pool:
        list(pool.map(move, moves))


def list_dirs(spark: SparkSession, pattern: str) -> list[str]:
    """Directories matching a glob pattern, by path."""
    fs, hpath = _filesystem(spark, pattern)
    statuses = fs.globStatus(hpath) or []
    return sorted(s.getPath().toString() for s in statuses if s.isDirectory())


def read_folder(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The Parquet files under ``path``; no rows if nothing was written there yet."""
    if not list_dirs(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents."""
    fs, hpath = _filesystem(spark, path)
    fs.mkdirs(hpath)
