"""Hadoop FileSystem helpers for operations the DataFrame API lacks. They work on any storage Spark can access."""

from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def list_folders_containing(
    spark: SparkSession, parent: str, file_name: str
) -> list[str]:
    """Return the names of the immediate subdirectories of ``parent`` that contain ``file_name``."""
    fs, pattern = resolve_path(spark, f"{parent}/*/{file_name}")
    return [
        status.getPath().getParent().getName()
        for status in fs.globStatus(pattern) or []
    ]


def glob_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted basenames of all paths that match a glob pattern."""
    fs, hadoop_path = resolve_path(spark, pattern)
    return sorted(
        status.getPath().getName() for status in fs.globStatus(hadoop_path) or []
    )


def move_into(spark: SparkSession, path: str, target_dir: str) -> None:
    """Move a file or directory into ``target_dir`` on the same file system, keeping its name."""
    (fs, source), (_, parent) = resolve_path(spark, path), resolve_path(
        spark, target_dir
    )
    fs.mkdirs(parent)
    if not fs.rename(
        source, resolve_path(spark, f"{target_dir}/{source.getName()}")[1]
    ):
        raise OSError(f"Could not move {path} into {target_dir}.")


def folder_size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file. Fails if the file already exists."""
    fs, hadoop_path = resolve_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
