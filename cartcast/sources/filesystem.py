"""Hadoop FileSystem helpers for file operations that the DataFrame API doesn't provide."""

from contextlib import closing
from uuid import uuid4

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession

CLAIM_FILE = "claim"


def _get_java_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark._jvm, name)


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify a path with its scheme and authority so that equivalent paths compare equal."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it doesn't exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    if not statuses:
        return []
    # Fetch all paths as one "{path,path}" string; a Py4J call per entry would be much slower.
    paths = _get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    listing = _get_java_class(spark, "org.apache.commons.lang3.ArrayUtils").toString(
        paths
    )
    parent = paths[0].getParent().toString().rstrip("/")
    return sorted(f",{listing[1:-1]}".split(f",{parent}/")[1:])


def get_total_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def make_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named directory that is deleted when the application exits."""
    folder = f"{parent}/{prefix}{uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a directory created by this application."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.delete(hadoop_path, True)


def claim(spark: SparkSession, path: str, text: str) -> bool:
    """Atomically write ``text`` under ``path`` if absent, and return whether the claim succeeded.

    The text is written to a staging directory, which is then renamed. Renaming a file may overwrite
    the target, but a directory never overwrites a non-empty one: it fails or is moved inside it.
    """
    fs, hadoop_path = _get_fs_and_path(spark, path)
    staging_dir = f"{path}.{uuid4().hex}.draft"
    with closing(
        fs.create(_get_fs_and_path(spark, f"{staging_dir}/{CLAIM_FILE}")[1], False)
    ) as stream:
        stream.write(text.encode())
    fs.rename(_get_fs_and_path(spark, staging_dir)[1], hadoop_path)
    return read_claim(spark, path) == text


def read_claim(spark: SparkSession, path: str) -> str:
    """Return the text that ``claim`` wrote under ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, f"{path}/{CLAIM_FILE}")
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()
