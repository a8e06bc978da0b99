"""Incrementally update the Silver load table as JSON files arrive."""

from pyspark.sql import DataFrame, SparkSession

from peakrisk.jobs import job
from peakrisk.lake import Lake
from peakrisk.plans.incremental import plan_load_merge
from peakrisk.plans.silver_load import get_quarantine_records
from peakrisk.schemas import SILVER_LOAD
from peakrisk.sources.files import spread
from peakrisk.sources.lineage import bringing_up_to_date
from peakrisk.sources.load_json import select_load_records, parse_load_files
from peakrisk.sources.tables import Table
from peakrisk.storage import materialize, resolve_output_folder, save
from peakrisk.streaming.runner import run_stream

QUARANTINE_FOLDER = f"quarantine/{SILVER_LOAD.name}_stream"


@job
def stream_load_silver(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert load files into Silver as they arrive, quarantining invalid input instead of failing.

    Versions are ordered by ingestion time, so a late-arriving file never overwrites newer records.
    """
    files_df = Lake(spark, source, files_per_batch).load_files(streaming=True)
    root = resolve_output_folder(spark, output)
    silver_table = Table(root, SILVER_LOAD)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = materialize(parse_load_files(spread(batch_df)))
        save(
            get_quarantine_records(parsed_df),
            root / f"{QUARANTINE_FOLDER}/batch_id={batch_id}",
        )
        silver_table.upsert(
            plan_load_merge(silver_table, select_load_records(parsed_df))
        )

    with bringing_up_to_date(root, SILVER_LOAD):
        run_stream(files_df, process_batch, [silver_table], "load_silver", every)
    return silver_table.read().drop("record_no")
