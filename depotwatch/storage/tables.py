"""Plain Parquet tables with idempotent writes, so retrying after a failure neither duplicates nor loses rows."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from depotwatch.storage.folders import Folder, get_shared_folder

CombineFn = Callable[[DataFrame, DataFrame], DataFrame]
MaterializeFn = Callable[[DataFrame], DataFrame]

PARTS_PER_COMPACTION = 16


def overwrite_table(rows: DataFrame, folder: Folder) -> DataFrame:
    """Overwrite the table at ``folder`` with ``rows`` and read it back."""
    rows.write.mode("overwrite").parquet(folder.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in the shared folder to truncate lineage and survive executor loss."""
    return overwrite_table(
        rows, (get_shared_folder(rows.sparkSession) / "steps").fresh("step")
    )


@contextmanager
def passing_steps(spark: SparkSession) -> Iterator[MaterializeFn]:
    """Yield a function like :func:`materialize` for intermediate results that are deleted when the block succeeds."""
    with (get_shared_folder(spark) / "steps").scratch("passing") as temp_dir:
        yield lambda rows: overwrite_table(rows, temp_dir.fresh("step"))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across actions within the block, and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def shard_column(num_shards: int) -> Column:
    """Hash the warehouse ID into a deterministic ``shard`` column, for tables with no date to partition by."""
    return pmod(xxhash64("gudang_id"), lit(num_shards)).cast("int").alias("shard")


class Table:
    """A partitioned Parquet table with an explicit schema. Reads return no rows until the first write."""

    def __init__(
        self, folder: Folder, schema: StructType | str, *partition_by: str
    ) -> None:
        self.folder = folder
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition_by = partition_by

    def read(self) -> DataFrame:
        """Read the current contents of the table."""
        if self.folder.exists():
            return self._load(self.folder)
        null_exprs = [f"null as `{name}`" for name in self.schema.names]
        return self.conform(self.folder.spark.range(0).selectExpr(*null_exprs)).limit(0)

    def conform(self, rows: DataFrame) -> DataFrame:
        """Select, reorder and cast the columns of ``rows`` to match the table schema."""
        return rows.selectExpr(
            *[
                f"cast(`{field.name}` as {field.dataType.simpleString()})"
                for field in self.schema
            ]
        )

    def replace(self, rows: DataFrame, *, compact: bool = False) -> None:
        """Overwrite only the partitions present in ``rows``. Empty input writes no files.

        ``compact`` adds a shuffle to produce evenly sized files; adaptive query execution splits large partitions.
        """
        self._writer(rows, compact).mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).save(self.folder.path)

    def replace_covered(self, rows: DataFrame, scope_df: DataFrame) -> None:
        """Like :meth:`replace`, but also truncate existing partitions that are in ``scope_df`` but not in ``rows``."""
        files_before = {}
        if self.folder.exists():
            path_cols = [
                concat(lit(f"{name}="), col(name).cast("string"))
                for name in self.partition_by
            ]
            partitions = (
                self.folder / "/".join(segments)
                for segments in scope_df.select(*path_cols).distinct().collect()
            )
            files_before = {partition: partition.names() for partition in partitions}
        self.replace(rows, compact=True)
        for partition, files in files_before.items():
            if files and partition.names() == files:
                overwrite_table(
                    self.conform(rows).drop(*self.partition_by).limit(0), partition
                )

    def _load(self, folder: Folder) -> DataFrame:
        return self.conform(folder.spark.read.schema(self.schema).parquet(folder.path))

    def _writer(self, rows: DataFrame, compact: bool):
        rows = self.conform(rows)
        if compact:
            rows = rows.hint("rebalance", *self.partition_by)
        return rows.write.format("parquet").partitionBy(*self.partition_by)


class MergeTable(Table):
    """A table with exactly-once upserts that rewrite only the affected partitions.

    Overwriting a merge's input files in place would lose data in a crash. The new partitions are therefore
    fully staged before being copied over the old ones, and the next merge completes any interrupted copy.
    Staging data and commit markers are kept in folders that Parquet readers ignore. Supports only a single writer.
    """

    def __init__(
        self, folder: Folder, schema: StructType | str, partition_by: str
    ) -> None:
        super().__init__(folder, schema, partition_by)
        self._partition = partition_by

    def has_merged(self, merge_id: str) -> bool:
        """Complete any interrupted commit, then return whether ``merge_id`` has been committed."""
        for name in (self.folder / "_staged").names():
            staging_dir = self.folder / "_staged" / name
            staged_id = name.rpartition(".")[0]
            if (
                _merge_marker_path(staging_dir, staged_id).exists()
                and not _merge_marker_path(self.folder, staged_id).exists()
            ):
                self._publish(staging_dir, staged_id)
        return _merge_marker_path(self.folder, merge_id).exists()

    def merge(
        self,
        updates_df: DataFrame,
        combine: CombineFn,
        merge_id: str | None = None,
        select_related: CombineFn | None = None,
    ) -> None:
        """Overwrite the partitions present in ``updates_df`` with ``combine(existing_df, updates_df)``.

        Pass ``merge_id`` as an idempotency key if the merge must not be applied twice, such as when adding to sums.
        ``select_related(existing_df, updates_df)`` selects existing rows whose partitions must also be merged.
        """
        merge_id = merge_id or uuid.uuid4().hex
        if self.has_merged(merge_id):
            return
        if not self.folder.exists():
            with self.folder.parent.scratch("first-load") as staging_dir:
                self._stage(
                    combine(self.read(), updates_df), staging_dir, merge_id, touched=[]
                )
                staging_dir.move_to(self.folder)
            return
        with cached(updates_df), (self.folder / "_staged").scratch(
            merge_id
        ) as staging_dir:
            existing_df = self.read()
            affected_df = updates_df.select(self._partition)
            if select_related:
                affected_df = affected_df.union(
                    select_related(existing_df, updates_df).select(self._partition)
                )
            affected_partitions = partition_values(affected_df, self._partition)
            if affected_partitions:
                merged_df = combine(
                    existing_df.filter(col(self._partition).isin(affected_partitions)),
                    updates_df,
                )
                self._stage(merged_df, staging_dir, merge_id, affected_partitions)
                self._publish(staging_dir, merge_id)

    def _stage(
        self, rows: DataFrame, staging_dir: Folder, merge_id: str, touched: list
    ) -> None:
        self._writer(rows, compact=True).save(staging_dir.path)
        for value in touched:
            (staging_dir / f"{self._partition}={value}").create()
        _merge_marker_path(staging_dir, merge_id).create()

    def _publish(self, staging_dir: Folder, merge_id: str) -> None:
        staged_df = self._load(staging_dir)
        self.replace(staged_df)
        for name in staging_dir.names():
            if (
                name.startswith(f"{self._partition}=")
                and not (staging_dir / name).names()
            ):
                staged_df.drop(self._partition).limit(0).write.mode(
                    "overwrite"
                ).parquet((self.folder / name).path)
        _merge_marker_path(self.folder, merge_id).create()


class PartialAggregateTable:
    """A streaming aggregate stored as per-batch partial aggregates (parts) that are merged on read.

    Each batch writes only its own rows, regardless of their age. Every ``PARTS_PER_COMPACTION`` consecutive parts
    are compacted into one, recursively, so readers open few files. Each part is named after its first and last
    batch ID; parts superseded by a compacted part are no longer read and can be expired.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType,
        combine: MaterializeFn,
        finish: MaterializeFn = lambda rows: rows,
    ) -> None:
        self.folder = folder
        self._schema = schema
        self._combine = combine
        self._finish = finish

    def add(self, partial_df: DataFrame, batch_id: int) -> None:
        """Write a batch's partial aggregate unless it already exists, and compact parts when due."""
        self._write(partial_df, batch_id, batch_id)
        num_batches = PARTS_PER_COMPACTION
        while (batch_id + 1) % num_batches == 0:
            self._write(
                self._combined(batch_id + 1 - num_batches),
                batch_id + 1 - num_batches,
                batch_id,
            )
            num_batches *= PARTS_PER_COMPACTION

    def read(self) -> DataFrame:
        """Return the aggregate over all batches so far."""
        return self._finish(self._combined(0))

    def part(self, batch_id: int) -> DataFrame:
        """Read the partial aggregate of a single batch."""
        return self.folder.spark.read.schema(self._schema).parquet(
            self._place(batch_id, batch_id).path
        )

    def other_parts(self, batch_id: int) -> DataFrame:
        """Read all parts except this batch's, without merging them. A compacted part may still include the batch."""
        paths = [
            path
            for path in self._paths(0)
            if path != self._place(batch_id, batch_id).path
        ]
        return self.folder.spark.read.schema(self._schema).parquet(*paths)

    def _place(self, first_batch: int, last_batch: int) -> Folder:
        return self.folder / f"batches-{first_batch}-{last_batch}"

    def _write(self, rows: DataFrame, first_batch: int, last_batch: int) -> None:
        part_dir = self._place(first_batch, last_batch)
        if not part_dir.exists():
            with self.folder.scratch("_staged") as staging_dir:
                rows.write.parquet(staging_dir.path)
                staging_dir.move_to(part_dir)

    def _combined(self, from_batch: int) -> DataFrame:
        return self._combine(
            self.folder.spark.read.schema(self._schema).parquet(
                *self._paths(from_batch)
            )
        )

    def _paths(self, from_batch: int) -> list[str]:
        batch_ranges = [
            tuple(map(int, name.split("-")[1:]))
            for name in self.folder.names()
            if name.startswith("batches-")
        ]
        paths = []
        for first_batch, last_batch in sorted(
            batch_ranges, key=lambda bounds: (bounds[0], -bounds[1])
        ):
            if first_batch >= from_batch:
                paths.append(self._place(first_batch, last_batch).path)
                from_batch = last_batch + 1
        return paths


def partition_values(rows: DataFrame, column: str) -> list[str]:
    """Collect a partition column's distinct values as strings. The result size is bounded by the partition count."""
    return sorted(
        row[0]
        for row in rows.select(column)
        .distinct()
        .select(col(column).cast("string"))
        .collect()
    )


def _merge_marker_path(folder: Folder, merge_id: str) -> Folder:
    return folder / "_merged" / merge_id
