"""Merge-on-read upserts on plain Parquet."""

from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from biotally.storage import PartFolder, create_empty_df

MergeFunction = Callable[[DataFrame], DataFrame]
Partitions = Sequence[int] | None


class _Segment(NamedTuple):
    """A folder containing loads ``first`` through ``last``, at compaction level ``merges``."""

    first: int
    last: int
    merges: int = 0

    @property
    def name(self) -> str:
        return f"loads_{self.first}_{self.last}_{self.merges}"


class KeyedTable:
    """A single-writer table with one row per key, updated by loads with increasing IDs.

    Each load appends a segment containing only its own rows, so its cost is independent of table
    size. Reads merge the segments by key, keeping the latest row unless an associative ``fold``
    function is given to combine them. Loads are atomic, and repeating a load ID is a no-op.

    Every ``merge_every`` segments at one level are compacted into one segment at the next, so the
    segment count and write amplification grow only logarithmically with the number of loads.

    If ``partition_by`` names an integer key column, each segment is partitioned by it. When reading
    specific ``partitions``, Spark prunes the others: their files are listed but not opened.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: list[str],
        fold: MergeFunction | None = None,
        merge_every: int = 10,
        partition_by: str | None = None,
    ):
        self._spark = spark
        self._keys = keys
        self._merge_every = merge_every
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._fold = fold or self._latest
        self._partition_by = partition_by
        self._folder = PartFolder(spark, path)

    def upsert(self, df: DataFrame, load_id: int) -> None:
        """Upsert ``df`` as load ``load_id``. The input must have at most one row per key."""
        self._merge_parts(before=load_id)
        self._write(df, _Segment(load_id, load_id))

    def last_load(self) -> int | None:
        """Return the ID of the latest committed load, or ``None`` if there is none."""
        return max((segment.last for segment in self._listing()), default=None)

    def has_load(self, load_id: int) -> bool:
        """Return whether this load or a later one has been committed."""
        last_load_id = self.last_load()
        return last_load_id is not None and load_id <= last_load_id

    def read(self, partitions: Partitions = None) -> DataFrame:
        """Read the current snapshot of the table."""
        return self._folded(self._parts(), partitions)

    def rows_of(self, load_id: int) -> DataFrame:
        """Return the rows written by the latest load, ``load_id``."""
        return self._scan([_Segment(load_id, load_id)]).drop("_load")

    def rows_before(self, load_id: int, partitions: Partitions = None) -> DataFrame:
        """Return unmerged rows from before the latest load, ``load_id``. Keys may be duplicated."""
        return self._scan(self._parts(before=load_id), partitions).drop("_load")

    def superseded(self) -> list[str]:
        """Return the paths of segments superseded by compaction.

        A running writer cleans up its own segments. Those from earlier runs are left for the
        table's owner to remove.
        """
        active_segments = self._parts()
        return [
            self._folder.part(s.name)
            for s in self._listing()
            if s not in active_segments
        ]

    def _listing(self) -> list[_Segment]:
        split_names = (name.split("_") for name in self._folder.names())
        return [
            _Segment(*map(int, fields))
            for prefix, *fields in split_names
            if prefix == "loads"
        ]

    def _parts(self, before: int | None = None) -> list[_Segment]:
        """Return the segments not superseded by compaction, oldest first."""
        active_segments: list[_Segment] = []
        for segment in sorted(self._listing(), key=lambda s: (s.first, -s.last)):
            is_superseded = active_segments and segment.last <= active_segments[-1].last
            if not is_superseded and (before is None or segment.last < before):
                active_segments.append(segment)
        return active_segments

    def _scan(
        self, segments: list[_Segment], partitions: Partitions = None
    ) -> DataFrame:
        file_schema = StructType([*self._schema, StructField("_load", LongType())])
        paths = [self._folder.part(segment.name) for segment in segments]
        if not paths:
            return create_empty_df(self._spark, file_schema)
        if not self._partition_by:
            return self._spark.read.schema(file_schema).parquet(*paths)
        partitioned_schema = StructType(
            [*file_schema, StructField("partition", LongType())]
        )
        # Partition discovery supports only one root path at a time.
        segment_dfs = (
            self._spark.read.schema(partitioned_schema).parquet(path) for path in paths
        )
        df = reduce(DataFrame.unionByName, segment_dfs)
        if partitions is not None:
            df = df.filter(F.col("partition").isin(list(partitions)))
        return df.drop("partition")

    def _folded(
        self, segments: list[_Segment], partitions: Partitions = None
    ) -> DataFrame:
        df = self._scan(segments, partitions)
        return (self._fold(df) if len(segments) > 1 else df).select(*self._schema.names)

    def _latest(self, df: DataFrame) -> DataFrame:
        values = F.struct(
            *(name for name in self._schema.names if name not in self._keys)
        )
        latest_df = df.groupBy(*self._keys).agg(
            F.max_by(values, "_load").alias("_latest")
        )
        return latest_df.select(*self._keys, "_latest.*")

    def _write(self, df: DataFrame, segment: _Segment) -> None:
        load_col = F.lit(segment.last).cast("long").alias("_load")
        df = df.select(*self._schema.names, load_col)
        options = {}
        if self._partition_by:
            output_df = df.withColumn("partition", F.col(self._partition_by))
            df = output_df.hint("rebalance", "partition")
            options = {"partitionBy": "partition"}
        self._folder.add(df, segment.name, **options)

    def _merge_parts(self, before: int) -> None:
        segments = self._parts(before)
        for start in range(len(segments) - self._merge_every + 1):
            group = segments[start : start + self._merge_every]
            if group[0].merges == group[-1].merges:
                # Cleanup of the previous compaction is deferred until now so readers can finish.
                self._folder.discard_own_parts(
                    keep=(segment.name for segment in self._parts())
                )
                merged_segment = _Segment(
                    group[0].first, group[-1].last, group[0].merges + 1
                )
                self._write(self._folded(group).orderBy(*self._keys), merged_segment)
                return
