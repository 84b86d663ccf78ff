"""File system operations that DataFrame readers and writers don't provide."""

from pyspark.sql import SparkSession


def join_path(base_dir: str, *parts: str) -> str:
    """Join path components onto a base directory."""
    return "/".join([str(base_dir).rstrip("/"), *parts])


def get_filesystem_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether a path is a single file rather than a directory or glob pattern."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def check_not_overwritten(
    spark: SparkSession, protected_path: str, *output_paths: str
) -> None:
    """Raise ``ValueError`` if overwriting any of ``output_paths`` would delete ``protected_path``."""

    def qualify_path(path: str) -> str:
        fs, hadoop_path = get_filesystem_and_path(spark, path)
        return fs.makeQualified(hadoop_path).toString().rstrip("/") + "/"

    for output_path in output_paths:
        if qualify_path(protected_path).startswith(qualify_path(output_path)):
            raise ValueError(f"Writing to {output_path} would remove {protected_path}.")


def count_glob_matches(spark: SparkSession, pattern: str) -> int:
    """Count the files and directories that match a glob pattern."""
    fs, hadoop_path = get_filesystem_and_path(spark, pattern)
    return len(fs.globStatus(hadoop_path) or ())


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    fs.create(hadoop_path, False).close()
