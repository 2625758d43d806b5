"""File and directory utilities for any Hadoop-compatible file system."""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

SUCCESS_MARKER = "_SUCCESS"

# By default a file stream ignores files more than a week older than the newest one, which can skip copied files.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return [entry.getPath().getName() for entry in entries]


def get_modification_time(spark: SparkSession, path: str) -> int | None:
    """Return the modification time of ``path`` in epoch milliseconds, or None if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return (
        fs.getFileStatus(hadoop_path).getModificationTime()
        if fs.exists(hadoop_path)
        else None
    )


def get_commit_time(spark: SparkSession, path: str) -> int | None:
    """Return the commit time of the table at ``path``, or None if it is missing or uncommitted."""
    return get_modification_time(spark, f"{path}/{SUCCESS_MARKER}")


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small binary file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(content)


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file."""
    write_bytes(spark, path, text.encode())


def overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return a writer that overwrites the table at ``path`` and writes a success marker.

    Raises if the directory contains anything other than Spark output, so a mistyped path cannot delete unrelated files.
    """
    spark = df.sparkSession
    unexpected_entries = [
        name
        for name in list_dir(spark, path)
        if not name.startswith(("part-", "_", ".")) and "=" not in name
    ]
    if unexpected_entries:
        raise FileExistsError(
            f"Not replacing {path}: it holds {unexpected_entries[0]!r}, which is no part of a written table."
        )
    return df.write.mode("overwrite").options(
        **{
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
            "partitionOverwriteMode": "static",
        }
    )


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and read it back."""
    overwrite_writer(df, path).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
