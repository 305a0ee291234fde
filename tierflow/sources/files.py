"""File system operations not covered by the DataFrame API. Paths may be any Hadoop URI."""

import atexit
from collections.abc import Iterable
from contextlib import closing, suppress
from urllib.parse import urlsplit
from uuid import uuid4

from py4j.java_gateway import JavaClass, JavaObject
from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tierflow.errors import TierflowError

_GLOB_CHARS = "*?[]{}\\"


def generate_unique_name() -> str:
    """Generate a unique directory name to avoid collisions between writes."""
    return uuid4().hex[:16]


def dataset_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_dataset(
    spark: SparkSession, data_dir: str, name: str, schema: StructType | None = None
) -> DataFrame:
    """Read the Parquet dataset ``name`` from ``data_dir``, inferring the schema unless one is given."""
    return spark.read.load(dataset_path(data_dir, name), "parquet", schema)


def input_bytes(df: DataFrame) -> int:
    """Estimate the total input size of ``df`` in bytes from plan statistics, without running a job."""
    leaves = df._jdf.queryExecution().withCachedData().collectLeaves()
    return sum(
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def glob(spark: SparkSession, root: str, pattern: str) -> list[str]:
    """Return the paths under ``root`` that match ``pattern``, relative to ``root``."""
    if set(root) & set(_GLOB_CHARS):
        raise TierflowError(
            f"Spark would read {root} as a pattern; choose a folder without any of {_GLOB_CHARS}"
        )
    file_system, hadoop_path = _resolve_hadoop_path(spark, f"{root}/{pattern}")
    if not (statuses := file_system.globStatus(hadoop_path)):
        return []
    paths = _get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    qualified_root = paths[0].toString().rsplit("/", pattern.count("/") + 1)[0]
    # Fetch all paths in one Py4J call, as "{first,second}", to avoid two round trips per path.
    joined_paths = _get_java_class(
        spark, "org.apache.commons.lang3.ArrayUtils"
    ).toString(paths)
    return (
        joined_paths.removeprefix(f"{{{qualified_root}/")
        .removesuffix("}")
        .split(f",{qualified_root}/")
    )


def write_file_atomically(
    spark: SparkSession, directory: str, name: str, content: bytes
) -> None:
    """Atomically create a small file by writing to a hidden temporary path and then renaming it."""
    file_system, temp_path = _resolve_hadoop_path(spark, f"{directory}/_{name}.partial")
    with closing(file_system.create(temp_path, False)) as stream:
        stream.write(content)
    rename(spark, f"{directory}/_{name}.partial", f"{directory}/{name}")


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    file_system, source = _resolve_hadoop_path(spark, path)
    if not file_system.rename(
        source, _get_java_class(spark, "org.apache.hadoop.fs.Path")(new_path)
    ):
        raise OSError(f"could not create {new_path}")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified path, including its file system scheme."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def is_read_from(df: DataFrame, directory: str) -> bool:
    """Return whether ``df`` has input files and all of them are under ``directory``."""
    file_system, hadoop_path = _resolve_hadoop_path(df.sparkSession, directory)
    root = urlsplit(file_system.makeQualified(hadoop_path).toUri().toString())
    files = list(map(urlsplit, df.inputFiles()))
    return bool(files) and all(
        file[:2] == root[:2] and file.path.startswith(f"{root.path}/") for file in files
    )


class OwnedPathRegistry:
    """Tracks the directories and files created by this process. The library never deletes any others."""

    def __init__(self) -> None:
        self._made: set[str] = set()

    def add(self, paths: Iterable[str]) -> None:
        self._made.update(paths)

    def remove(self, spark: SparkSession, paths: Iterable[str]) -> list[str]:
        """Delete the ``paths`` that this process created and return those that were skipped."""
        requested = set(paths)
        owned = self._made & requested
        for path in owned:
            file_system, hadoop_path = _resolve_hadoop_path(spark, path)
            if not file_system.delete(hadoop_path, True) and file_system.exists(
                hadoop_path
            ):
                raise OSError(f"could not delete {path}")
            self._made.discard(path)
        return sorted(requested - owned)


owned_paths = OwnedPathRegistry()


def create_temp_dir(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named directory in ``parent`` that is deleted recursively on process exit."""
    temp_dir = f"{parent.rstrip('/')}/tierflow-{generate_unique_name()}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, temp_dir)
    if not file_system.mkdirs(hadoop_path):
        raise OSError(f"could not create {temp_dir}")

    @atexit.register
    def remove_temp_dir() -> None:
        # The JVM may already have shut down, in which case cleanup is no longer possible.
        with suppress(Py4JError, ConnectionError):
            file_system.delete(hadoop_path, True)

    return temp_dir


def _get_java_class(spark: SparkSession, class_name: str) -> JavaClass:
    return getattr(spark._jvm, class_name)


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
