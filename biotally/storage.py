"""Shared storage utilities: file system operations, working directories and intermediate tables."""

import json
import logging
import posixpath
import tempfile
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from biotally.session import PARQUET_SETTINGS, with_defaults

logger = logging.getLogger(__name__)

# Shuffle files are not reused once a table is materialized, so clean them up without waiting on GC.
_SCRATCH_SETTINGS = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


class FileSystem:
    """Wrapper for metadata operations on the Hadoop file system containing ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._gateway = spark.sparkContext._gateway
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = self._hadoop.Path
        self._fs = self._path(path).getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._fs.isFile(self._path(path))

    def _listing(self, directory: str) -> list:
        return (
            list(self._fs.listStatus(self._path(directory)))
            if self.exists(directory)
            else []
        )

    def children(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        return sorted(status.getPath().getName() for status in self._listing(directory))

    def newest_file(self, directory: str, suffix: str) -> str | None:
        """Return the name of the last modified file ending in ``suffix``, breaking ties by name."""
        candidates = [
            (status.getModificationTime(), name)
            for status in self._listing(directory)
            if status.isFile() and (name := status.getPath().getName()).endswith(suffix)
        ]
        return max(candidates)[1] if candidates else None

    def count_matches(self, pattern: str) -> int:
        """Count the files and directories matching a glob pattern."""
        return len(self._fs.globStatus(self._path(pattern)) or ())

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def write_text(self, path: str, text: str) -> None:
        stream = self._fs.create(self._path(path))
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory, failing if ``target`` already exists."""
        if self.exists(target) or not self._fs.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(f"Could not move {source} to {target}")

    def overwrite(self, source: str, target: str) -> None:
        """Atomically replace the file ``target`` with the file ``source``."""
        if not self.exists(target):
            self.move(source, target)
            return
        options = self._gateway.new_array(self._hadoop.Options.Rename, 1)
        options[0] = self._hadoop.Options.Rename.OVERWRITE
        file_context = self._hadoop.FileContext.getFileContext(
            self._fs.getUri(), self._conf
        )
        file_context.rename(self._path(source), self._path(target), options)

    def remove_empty_folder(self, path: str) -> None:
        self._fs.delete(self._path(path), False)

    def make_temporary_folder(self, parent: str) -> str:
        """Create a unique directory under ``parent`` that is deleted on application exit."""
        path = f"{parent}/biotally-scratch-{uuid.uuid4().hex}"
        self.make_folder(path)
        self._fs.deleteOnExit(self._path(path))
        return path

    def remove_temporary_folder(self, path: str) -> None:
        """Delete a ``make_temporary_folder`` directory before exit. Other paths are ignored."""
        if self._fs.cancelDeleteOnExit(self._path(path)):
            self._fs.delete(self._path(path), True)


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="biotally-"))
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, chosen: str | None) -> str:
    """Return ``chosen`` if set, otherwise a unique output path under the shared directory."""
    output_dir = chosen or f"{shared_folder(spark)}/biotally-output-{uuid.uuid4().hex}"
    logger.info("Output goes to %s", output_dir)
    return output_dir


def write_parquet(rows: DataFrame, path: str, **options: str) -> None:
    """Write a Parquet table, passing ``options`` to ``DataFrameWriter.save``."""
    with with_defaults(rows.sparkSession, PARQUET_SETTINGS):
        rows.write.save(path, "parquet", **options)


def save_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``rows`` and read it back."""
    write_parquet(rows, path, mode="overwrite")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class Scratch:
    """Manage a computation's intermediate tables in the shared directory.

    Materializing a table truncates its lineage, protects it from executor loss and gives the
    optimiser size statistics. Tables are deleted on release, at the end of the ``with`` block, or
    on application exit.
    """

    def __init__(self, spark: SparkSession):
        self._root = shared_folder(spark)
        self._files = FileSystem(spark, self._root)
        self._folders: dict[DataFrame, str] = {}

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info) -> None:
        self.release(*self._folders)

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` as a temporary table and read it back."""
        temp_dir = self._files.make_temporary_folder(self._root)
        with with_defaults(rows.sparkSession, _SCRATCH_SETTINGS):
            table = save_table(rows, f"{temp_dir}/rows")
        self._folders[table] = temp_dir
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete tables stored by this instance. They must not be read afterwards."""
        for table in tables:
            self._files.remove_temporary_folder(self._folders.pop(table))


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` until application exit, for tables that a returned result depends on."""
    return Scratch(rows.sparkSession).store(rows)


class PartFolder(FileSystem):
    """A Parquet table appended to in named subdirectories (parts), each written exactly once."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._root = path
        self._written: set[str] = set()

    def create(self) -> "PartFolder":
        """Create the root directory if missing, so the table is readable while empty."""
        self.make_folder(self._root)
        return self

    def part(self, name: str) -> str:
        return f"{self._root}/{name}"

    def has(self, name: str) -> bool:
        return self.exists(self.part(name))

    def names(self) -> list[str]:
        return self.children(self._root)

    def add(self, rows: DataFrame, name: str, **options: str) -> None:
        """Write ``rows`` as the part ``name``, unless it already exists.

        Files are written to a hidden staging directory that is then renamed, so the write is
        atomic for readers and idempotent when retried after a crash.
        """
        if self.has(name):
            # A replayed micro-batch must still be fully consumed for Spark to commit its state.
            rows.write.format("noop").mode("append").save()
            return
        staging_dir = self.part(f"_staging-{uuid.uuid4().hex}")
        write_parquet(rows, staging_dir, **options)
        self.make_folder(posixpath.dirname(self.part(name)))
        self.move(staging_dir, self.part(name))
        self._written.add(name)

    def discard_own_parts(self, keep: Iterable[str]) -> None:
        """Delete the parts written by this instance, except those in ``keep``."""
        for name in self._written.difference(keep):
            self._fs.delete(self._path(self.part(name)), True)
            self._written.remove(name)


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimiser recognises as an empty relation."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = (
        F.lit(None).cast(field.dataType).alias(field.name) for field in struct_type
    )
    return spark.range(0).select(*columns).limit(0)


def create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from a literal in the plan, so reading it needs no Python worker."""
    column_names = StructType.fromDDL(schema).names
    text = json.dumps([dict(zip(column_names, row)) for row in rows])
    parsed = F.from_json(
        F.lit(text), ArrayType(StructType.fromDDL(schema)), {"mode": "FAILFAST"}
    )
    return spark.range(0, 1, 1, 1).select(F.inline(parsed))
