"""Run checkpointed streaming queries that write to tables and can stop and resume at any point."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peakrisk.errors import MissingInputError
from peakrisk.schemas import Columns, TableSpec
from peakrisk.sources.catalog import register
from peakrisk.sources.tables import Table
from peakrisk.storage import Location, scratch_scope

# Applies one micro-batch to the tables. Must be idempotent, because Spark retries interrupted batches.
BatchHandler = Callable[[DataFrame, int], object]


def run_stream(
    stream: DataFrame,
    step: BatchHandler,
    tables: Sequence[Table],
    name: str,
    every: str | None,
) -> None:
    """Run ``step`` on each micro-batch to update ``tables``, resuming from the checkpoint of job ``name``.

    The tables and all their partitions are registered in the catalog after each batch. Returns once the files available
    at startup are processed, unless ``every`` sets a trigger interval (such as ``"5 minutes"``) to keep polling.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            step(batch_df, batch_id)
        for table in tables:
            register(table)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    checkpoint = tables[0].root / f"streams/{name}/checkpoint"
    writer = stream.writeStream.foreachBatch(process_batch).trigger(**trigger)
    writer.start(checkpointLocation=checkpoint.uri).awaitTermination()


def week_start(date_column: str) -> Column:
    return F.trunc(F.to_date(date_column), "week")


def create_state_table(
    root: Location,
    name: str,
    columns: Columns,
    key: tuple[str, ...],
    *week_columns: str,
) -> Table:
    """Define a stream's state table at ``streams/NAME``, with one row per key.

    Late data can affect any earlier row, so state is never evicted and grows too large for Spark's state store. The
    table is partitioned by the added ``week_columns``: a batch reads and rewrites only the affected weeks without
    accumulating per-batch files, and years of history still produce few partitions to list.
    """
    return Table(
        root,
        TableSpec(
            "streams",
            name,
            {**columns, **dict.fromkeys(week_columns, "date")},
            key,
            week_columns,
        ),
    )


def recall(state_table: Table, batch_id: int) -> Table:
    """Recover and return the state table written by earlier batches. Raise if it is missing after the first batch."""
    if batch_id > 0 and not state_table.location.exists():
        raise MissingInputError(
            f"The stream cannot go on without {state_table.location}. Start it in a new output."
        )
    return state_table.recover()
