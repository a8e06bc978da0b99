"""Partitioned Parquet tables supporting full overwrites and partition-level updates."""

import json
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from peakrisk.schemas import TableSpec, to_ddl
from peakrisk.storage import Location, ManagedFolder, save

# Characters that Spark escapes in partition folder names, and its placeholder for null or empty values.
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Partitions under the same parent folder are written by one task, unless their total row count exceeds this.
SMALL_FOLDER_ROWS = 100_000

# On a local or mounted disk, Hadoop would write a checksum file next to every file and spawn a process to set the
# permissions of each. Use Parquet page checksums instead, which are verified on read.
_WRITE_OPTIONS = {
    "compression": "snappy",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
    "parquet.page.write-checksum.enabled": "true",
}
VERIFY_CHECKSUM_OPTION = "parquet.page.verify-checksum.enabled"


class Table:
    """A Parquet table defined by ``spec`` and stored at ``root/layer/name``. Concurrent writers are not supported."""

    def __init__(self, root: Location, spec: TableSpec):
        self.spark = root.spark
        self.root = root
        self.spec = spec
        self.location = root / f"{spec.layer}/{spec.name}"
        self.rows_written = 0
        self._listed: DataFrame | None = None

    def is_published(self) -> bool:
        """Return True if a write has completed."""
        return (self.location / "_SUCCESS").exists()

    def read(self) -> DataFrame:
        """Read the table with its declared schema, so ``mes=01`` stays a string. A missing table reads as empty."""
        return self._with_blanks(self.scan())

    def scan(self) -> DataFrame:
        """Like :meth:`read`, but leave empty strings in ``may_be_blank`` columns as null to allow partition pruning."""
        if self._listed is not None:
            return self._listed
        spec = self.spec
        columns = {
            **spec.columns,
            **{_empty_flag_name(name): "boolean" for name in spec.may_be_blank},
        }
        if not self.location.exists():
            return self.spark.range(0).select(
                *(
                    F.lit(None).cast(dtype).alias(name)
                    for name, dtype in columns.items()
                )
            )
        stored_df = (
            self.spark.read.schema(to_ddl(columns))
            .option(VERIFY_CHECKSUM_OPTION, True)
            .parquet(self.location.uri)
        )
        non_nullable_columns = [
            name for name in spec.partition_by if name in spec.key + spec.required
        ]
        return (
            stored_df.fillna("", non_nullable_columns)
            if non_nullable_columns
            else stored_df
        )

    @contextmanager
    def listed_once(self) -> Iterator[None]:
        """Cache the table's file listing for all reads until the block exits or the next write."""
        self._listed = self.recover().scan()
        try:
            yield
        finally:
            self._listed = None

    def _with_blanks(self, scanned_df: DataFrame) -> DataFrame:
        restored_columns = {
            name: F.coalesce(name, F.when(F.col(_empty_flag_name(name)), ""))
            for name in self.spec.may_be_blank
        }
        return scanned_df.withColumns(restored_columns).select(*self.spec.columns)

    def written_at(self) -> int | None:
        """Return the completion time of the last write, or None if no write has completed."""
        return (
            (self.location / "_SUCCESS").modified_at() if self.is_published() else None
        )

    def partitions_of(
        self, rows: DataFrame, partition_by: Sequence[str] | None = None
    ) -> DataFrame:
        """Read the partitions that match ``rows`` on ``partition_by`` (all partition columns by default).

        Dynamic partition pruning skips all other files, but requires a filter on the broadcast side of the join.
        That side has one row per folder, comparable to the listing Spark already holds to read or write them.
        """
        partition_by = partition_by or self.spec.partition_by
        partition_ids_df = (
            rows.groupBy(*partition_by)
            .count()
            .where("count > 0")
            .select(_partition_id(partition_by).alias("_wanted"))
        )
        pruned_df = self.scan().join(
            F.broadcast(partition_ids_df),
            _partition_id(partition_by) == F.col("_wanted"),
            "left_semi",
        )
        return self._with_blanks(pruned_df)

    def overwrite(self, rows: DataFrame, like: DataFrame | None = None) -> "Table":
        """Overwrite the whole table, removing stale partitions.

        ``like`` is a cheap-to-read DataFrame with similar row counts per partition. It only affects how rows are
        distributed across tasks, and makes writing many small partitions much cheaper.
        """
        self._write(rows, "static", like)
        return self

    def overwrite_partitions(self, rows: DataFrame) -> None:
        """Overwrite the partitions present in ``rows``, which is evaluated twice and must not be derived from them."""
        self._write(rows, "dynamic", rows)

    def upsert(self, rows: DataFrame) -> None:
        """Upsert ``rows``, matching on the key and partition columns. ``rows`` is evaluated more than once."""
        self.replace(
            rows.select(*dict.fromkeys(self.spec.partition_by + self.spec.key)),
            rows,
            may_empty=False,
        )

    def replace(
        self, scope: DataFrame, rows: DataFrame, may_empty: bool = True
    ) -> None:
        """Delete the stored rows that match ``scope`` on all of its columns, then insert ``rows``.

        ``scope`` must include the partition columns and cover ``rows``, and is evaluated more than once. Only its
        partitions are rewritten. Swapping partition folders is not atomic, so the new data is first staged as a
        pending change, which :meth:`recover` applies if this run is interrupted.
        """
        if not self.location.exists():
            self.overwrite(rows, like=scope)
            return
        self.recover()
        if scope.isEmpty():
            return
        values = (
            _partition_value(name) if name in self.spec.partition_by else F.col(name)
            for name in scope.columns
        )
        join_key = F.struct(
            *(value.alias(name) for value, name in zip(values, scope.columns))
        )
        delete_keys_df = scope.select(join_key.alias("_replaced"))
        retained_df = self.partitions_of(scope).join(
            delete_keys_df, join_key == F.col("_replaced"), "left_anti"
        )
        staging_folder = ManagedFolder(self.location / "_pending", "change")
        staged_df = save(
            retained_df.unionByName(rows.select(*self.spec.columns)),
            staging_folder / "rows",
        )
        if may_empty:
            partition_by = self.spec.partition_by
            before_df, after_df = (
                df.select(*partition_by).distinct().select(_partition_id(partition_by))
                for df in (scope, staged_df)
            )
            before_df.subtract(after_df).write.text((staging_folder / "emptied").uri)
        (staging_folder / "state").write_text("pending")
        self._apply(staging_folder)
        staging_folder.remove()

    def recover(self) -> "Table":
        """Apply pending changes left by an interrupted run. Call this before reading the table for an update."""
        for staging_folder in (self.location / "_pending").children():
            state_file = staging_folder / "state"
            if state_file.exists() and state_file.read_text() == "pending":
                self._apply(staging_folder)
        return self

    def _apply(self, staging_folder: Location) -> None:
        staged_df = self.spark.read.schema(to_ddl(self.spec.columns)).parquet(
            (staging_folder / "rows").uri
        )
        self.overwrite_partitions(staged_df)
        # Dynamic overwrite skips partitions that are now empty, and Spark can only clear those one at a time.
        if (staging_folder / "emptied").exists():
            empty_df = staged_df.drop(*self.spec.partition_by).limit(0)
            for (partition_id,) in self.spark.read.text(
                (staging_folder / "emptied").uri
            ).toLocalIterator():
                empty_df.write.parquet(
                    self._partition_folder(partition_id).uri, "overwrite"
                )
        (self.location / "_SUCCESS").write_text("")
        (staging_folder / "state").write_text("applied")

    def _write(
        self, rows: DataFrame, overwrite_mode: str, like: DataFrame | None = None
    ) -> None:
        spec, self._listed = self.spec, None
        # Empty strings and nulls share a partition. If sorted separately, a task would open the same file twice.
        encoded_columns = {
            name: F.nullif(name, F.lit(""))
            for name in spec.partition_by
            if spec.columns[name] == "string"
        }
        encoded_columns |= {
            _empty_flag_name(name): F.col(name) == "" for name in spec.may_be_blank
        }
        balanced_df = _repartition_for_write(
            rows.select(*spec.columns).withColumns(encoded_columns),
            spec.partition_by,
            like,
        )
        # The writer sorts by partition anyway. Also sorting by key shrinks files and lets readers aggregate earlier.
        sorted_df = balanced_df.sortWithinPartitions(
            *dict.fromkeys(spec.partition_by + spec.key)
        )
        options = _WRITE_OPTIONS | {"partitionOverwriteMode": overwrite_mode}
        # Count rows in the write stage, where Spark does not double-count retried tasks.
        write_metrics = Observation()
        writer = sorted_df.observe(
            write_metrics, F.count("*").alias("rows")
        ).write.options(**options)
        writer.parquet(self.location.uri, "overwrite", list(spec.partition_by))
        self.rows_written = write_metrics.get["rows"]

    def _partition_folder(self, partition_id: str) -> Location:
        values = (
            _PARTITION_ESCAPE_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", value)
            for value in json.loads(partition_id)
        )
        segments = (
            f"{name}={value or _HIVE_DEFAULT_PARTITION}"
            for name, value in zip(self.spec.partition_by, values)
        )
        return self.location / "/".join(segments)


def _repartition_for_write(
    rows: DataFrame, partition_by: Sequence[str], like: DataFrame | None
) -> DataFrame:
    """Rebalance rows by partition to minimize the file count, splitting large partitions across tasks.

    Each task creates the full directory path for its files, and the commit merges those trees folder by folder.
    Colocating a parent's small partitions lets the parent folder be created once and moved as a whole.
    """
    if like is None or len(partition_by) < 3:
        return rows.hint("rebalance", *partition_by)
    *parent_columns, leaf_column = partition_by
    parent_hash = F.xxhash64(*map(_partition_value, parent_columns))
    large_parents_df = (
        like.groupBy(parent_hash.alias("_large"))
        .count()
        .where(F.col("count") > SMALL_FOLDER_ROWS)
        .select("_large")
    )
    flagged_df = rows.join(
        F.broadcast(large_parents_df), parent_hash == F.col("_large"), "left"
    )
    keyed_df = flagged_df.select(
        *rows.columns,
        F.when(F.col("_large").isNotNull(), F.col(leaf_column)).alias("_apart"),
    )
    return keyed_df.hint("rebalance", *parent_columns, "_apart").drop("_apart")


def _empty_flag_name(name: str) -> str:
    return f"_{name}_is_empty"


def _partition_value(name: str) -> Column:
    """Cast a partition column to string, treating null and empty as equal, as partition folder names do."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def _partition_id(names: Sequence[str]) -> Column:
    """Serialize a row's partition values as a JSON array."""
    return F.to_json(F.array(*map(_partition_value, names)))
