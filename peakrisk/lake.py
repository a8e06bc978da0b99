"""Unified access to the datasets in a source directory, regardless of which layers it contains."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, DataFrameReader, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from peakrisk.errors import DataQualityError, MissingInputError
from peakrisk.functions.paths import file_name
from peakrisk.functions.temporal import format_ingestion_timestamp
from peakrisk.jobs import log
from peakrisk.operators.daily import (
    demand_by_day,
    repartition_by_area_day,
    repartition_by_station_day,
    join_days,
    weather_by_day,
)
from peakrisk.operators.readings import current_load, current_weather
from peakrisk.operators.scoring import score_days
from peakrisk.rules import HEADER_RULES, STATE_AREAS, HeaderRule, StationRules
from peakrisk.schemas import (
    GOLD_DEMAND,
    GOLD_JOINED,
    GOLD_SCORED,
    GOLD_WEATHER,
    INPUT_SCHEMAS,
    LOAD_FOLDER,
    LOAD_READINGS_SCHEMA,
    SILVER_LOAD,
    SILVER_WEATHER,
    WEATHER_FOLDER,
    WEATHER_READINGS_SCHEMA,
    TableSpec,
    to_ddl,
)
from peakrisk.session import configure_session, scale_shuffle_partitions
from peakrisk.sources.files import (
    create_file_stream_reader,
    scan_files,
    spread,
    stream_files,
)
from peakrisk.sources.lineage import Lineage
from peakrisk.sources.load_json import select_load_records, parse_load_files
from peakrisk.sources.snapshots import get_latest_snapshot_files
from peakrisk.sources.station_csv import parse_station_files, select_weather_readings
from peakrisk.sources.tables import Table
from peakrisk.storage import Location, save, create_scratch_folder

DOWNLOAD_FOLDER = "downloads"

# Rule tables are inlined into the query plan, so tables with more rows than this are rejected.
MAX_RULES = 1_000

_READINGS_BY_TABLE = {
    SILVER_LOAD.name: "load_readings",
    SILVER_WEATHER.name: "weather_readings",
}


class Lake:
    """Data access layer through which jobs read datasets from a source directory.

    A dataset is read from its published table if its inputs have not changed since publication. Otherwise it is
    derived from the upstream layer, in the order: landed files, readings, current series, daily tables, scores. The
    same report can therefore run on raw files or, far more cheaply, on prebuilt Gold tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        files_per_batch: int | None = None,
        rebuild: bool = False,
    ):
        """``files_per_batch`` limits the number of files per micro-batch for streaming reads.

        ``rebuild`` recomputes datasets from the readings tables, falling back to Silver, even if already published.
        """
        self.spark = configure_session(spark)
        self.root = Location(spark, source)
        self.lineage = Lineage(self.root)
        self._files_per_batch = files_per_batch
        self._rebuild = rebuild

    def has(self, name: str) -> bool:
        return (self.root / f"{name}.parquet").exists()

    def table(self, name: str, streaming: bool = False) -> DataFrame:
        """Read an input table with its declared schema. In streaming mode, files are picked up as they arrive."""
        if not self.has(name):
            raise MissingInputError(f"There is no table {name}.parquet in {self.root}.")
        self.fit_shuffles(name)
        # The streaming file source rejects a single-file path but accepts a glob that matches one file.
        path = (
            f"{self.root}/{{{name}.parquet}}"
            if streaming
            else f"{self.root}/{name}.parquet"
        )
        return self._reader(streaming).schema(to_ddl(INPUT_SCHEMAS[name])).parquet(path)

    def fit_shuffles(self, name: str, *other_sessions: SparkSession) -> None:
        """Scale shuffle partitions in this session and ``other_sessions`` to an input table's size, if it exists.

        Micro-batches run in a session cloned when the streaming query starts, while the table keeps growing.
        """
        if self.has(name):
            _scale_shuffle_partitions(
                self.root / f"{name}.parquet", self.spark, *other_sessions
            )

    def load_files(self, streaming: bool = False) -> DataFrame:
        """Return the ``file_path``, ``body`` and ``size_bytes`` of the landed load responses."""
        if self.has("load_files"):
            return self._packed_files("load_files", "body", streaming)
        return self.landed_load_files(streaming)

    def landed_load_files(self, streaming: bool = False) -> DataFrame:
        read_files = (
            partial(stream_files, self._reader(streaming)) if streaming else scan_files
        )
        files_df = read_files(self.root, LOAD_FOLDER)
        return files_df.select(
            "file_path", F.col("content").cast("string").alias("body"), "size_bytes"
        )

    def station_files(self) -> DataFrame:
        """Return the ``file_path``, ``content`` and ``size_bytes`` of files extracted from weather archives."""
        if self.has("station_files"):
            return self._packed_files("station_files", "content")
        return self.landed_station_files()

    def landed_station_files(self) -> DataFrame:
        return scan_files(self.root, WEATHER_FOLDER).drop("modified_at")

    def weather_archives(self) -> DataFrame:
        """Return weather archives with their target Bronze paths.

        For downloaded files, the year comes from the file name and the ingestion timestamp from the modification
        time, which makes ingestion idempotent.
        """
        if self.has("weather_archives"):
            return self._packed_files("weather_archives", "content")
        name = file_name(F.col("file_path"))
        year = F.regexp_extract(name, "[0-9]{4}", 0)
        ingestion_ts = format_ingestion_timestamp(F.col("modified_at"))
        path = F.format_string(
            f"{WEATHER_FOLDER}/ano=%s/ingestion_timestamp=%s/%s",
            year,
            ingestion_ts,
            name,
        )
        downloads_df = scan_files(self.root, DOWNLOAD_FOLDER).where(
            F.lower(name).endswith(".zip")
        )
        return downloads_df.select(path.alias("file_path"), "content")

    def header_rules(self) -> tuple[HeaderRule, ...]:
        if not self.has("header_rules"):
            return HEADER_RULES
        sorted_rows = sorted(
            self._rule_rows("header_rules"), key=lambda row: row.rule_no
        )
        return tuple(
            HeaderRule(*(row[name] for name in HeaderRule._fields))
            for row in sorted_rows
        )

    def state_areas(self) -> dict[str, str]:
        if not self.has("state_areas"):
            return STATE_AREAS
        return {row.uf: row.area_carga for row in self._rule_rows("state_areas")}

    def station_rules(self) -> StationRules:
        """Load rules from the source directory, using the built-in defaults for any missing rule table."""
        return StationRules(self.header_rules(), self.state_areas())

    def load_readings(self, streaming: bool = False) -> DataFrame:
        """Return typed, uncleaned load records from all ingestion runs."""
        if self.has("load_readings"):
            return self.table("load_readings", streaming)
        records_df = select_load_records(parse_load_files(self.load_files(streaming)))
        return records_df if streaming else self._parsed_once(records_df)

    def weather_readings(self, streaming: bool = False) -> DataFrame:
        """Return typed, uncleaned station records. Streaming requires a table, as snapshots supersede each other."""
        if streaming or self.has("weather_readings"):
            return self.table("weather_readings", streaming)
        return self.station_lines(get_latest_snapshot_files(self.station_files()))

    def station_lines(self, files_df: DataFrame) -> DataFrame:
        """Parse station files into typed records using this source's rules, and materialize the result."""
        return self._parsed_once(
            select_weather_readings(parse_station_files(files_df, self.station_rules()))
        )

    def load(self, by_day: bool = False) -> DataFrame:
        """Return one valid load record per area and timestamp. ``by_day`` colocates each area-day, as in Silver."""

        def derive() -> DataFrame:
            load_df = current_load(self.load_readings())
            return repartition_by_area_day(load_df) if by_day else load_df

        return self.stored_or(SILVER_LOAD, derive).select(*LOAD_READINGS_SCHEMA)

    def weather(self, by_day: bool = False) -> DataFrame:
        """Return one cleaned record per station and timestamp. ``by_day`` colocates each station-day, as in Silver."""

        def derive() -> DataFrame:
            weather_df = current_weather(self.weather_readings())
            return repartition_by_station_day(weather_df) if by_day else weather_df

        return self.stored_or(SILVER_WEATHER, derive).select(*WEATHER_READINGS_SCHEMA)

    def daily_demand(self) -> DataFrame:
        return self.stored_or(
            GOLD_DEMAND, lambda: demand_by_day(self.load(by_day=True))
        )

    def daily_weather(self) -> DataFrame:
        return self.stored_or(
            GOLD_WEATHER, lambda: weather_by_day(self.weather(by_day=True))
        )

    def joined_days(self) -> DataFrame:
        return self.stored_or(
            GOLD_JOINED, lambda: join_days(self.daily_demand(), self.daily_weather())
        )

    def scored_days(self) -> DataFrame:
        return self.stored_or(GOLD_SCORED, lambda: score_days(self.joined_days()))

    def stored_or(self, spec: TableSpec, derive: Callable[[], DataFrame]) -> DataFrame:
        """Read the published table if it is up to date or its inputs are missing; otherwise return ``derive()``."""
        table = Table(self.root, spec)
        force_rebuild = self._rebuild and (
            spec.name not in _READINGS_BY_TABLE
            or self.has(_READINGS_BY_TABLE[spec.name])
        )
        if not force_rebuild and self.lineage.is_current(table):
            return self._published(table)
        try:
            return derive()
        except MissingInputError as error:
            if not table.is_published():
                raise
            log.warning("%s is read as it stands. %s", table.location, error)
            return self._published(table)

    def current_table(
        self, spec: TableSpec, fallback_root: Location | None = None
    ) -> Table | None:
        """Find an up-to-date table in this source, or else one built from this source under ``fallback_root``."""
        if self.lineage.is_current(source_table := Table(self.root, spec)):
            return source_table
        fallback = fallback_root and Table(fallback_root, spec)
        return (
            fallback
            if fallback
            and self.lineage.is_current(fallback)
            and Lineage(fallback_root).is_current(fallback)
            else None
        )

    def _reader(self, streaming: bool) -> DataFrameReader | DataStreamReader:
        return (
            create_file_stream_reader(self.spark, self._files_per_batch)
            if streaming
            else self.spark.read
        )

    def _packed_files(
        self, name: str, content_col: str, streaming: bool = False
    ) -> DataFrame:
        files_df = self.table(name, streaming).withColumn(
            "size_bytes", F.octet_length(content_col).cast("bigint")
        )
        return files_df if streaming else spread(files_df)

    def _parsed_once(self, readings_df: DataFrame) -> DataFrame:
        """Materialize parsed readings in a scratch table and scale shuffle partitions to its size, as for inputs."""
        scratch_dir = create_scratch_folder(self.spark)
        materialized_df = save(readings_df, scratch_dir)
        _scale_shuffle_partitions(scratch_dir, self.spark)
        return materialized_df

    def _published(self, table: Table) -> DataFrame:
        _scale_shuffle_partitions(table.location, self.spark)
        return table.read()

    def _rule_rows(self, name: str) -> list[Row]:
        rows = self.table(name).take(MAX_RULES + 1)
        if len(rows) > MAX_RULES:
            raise DataQualityError(
                f"The rule table {name} has more than {MAX_RULES} rows."
            )
        return rows


def _scale_shuffle_partitions(location: Location, *sessions: SparkSession) -> None:
    _, size_bytes = location.files_and_bytes()
    for spark in sessions:
        scale_shuffle_partitions(spark, size_bytes)
