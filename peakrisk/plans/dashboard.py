"""Dashboard tables: the daily dataset, filter options, and metrics computed for many slices at once.

A slice is a filter selection of one area, a set of months (in any year) and a set of risk levels. It is therefore a
union of at most 36 cells, where a cell is one (area, month, level) combination. Daily rows are pre-aggregated per cell
before the join to slices, so the cost of a hot area scales with its slices plus its days rather than their product.

The slice jobs process every row of the ``report_slices`` table, or only ``selection`` if it is given.
"""

from collections.abc import Callable
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from peakrisk.functions.stats import correlation_from_moments
from peakrisk.functions.text import ordinal
from peakrisk.jobs import job, run_concurrently
from peakrisk.lake import Lake
from peakrisk.operators.dedup import top_per_key
from peakrisk.operators.joins import salted_join
from peakrisk.operators.ranking import with_range_bucket, with_running_total
from peakrisk.operators.scoring import (
    count_high_risk_days,
    severity_sort_key,
    score_days,
)
from peakrisk.plans.reports import TOP_DAY_COLUMNS
from peakrisk.plans.serving import gold_sql
from peakrisk.rules import RISK_LEVELS, RISK_SIGNALS
from peakrisk.schemas import AREA_DAY_KEY, AREA_MONTH_KEY, GOLD_SCORED, MONTH_KEY
from peakrisk.storage import materialize, resolve_output_folder, save, scratch_scope

CELL_KEY = ("area_carga", "mes", "nivel_risco")
MONTHS = tuple(f"{month:02d}" for month in range(1, 13))


class Slices(NamedTuple):
    """The slices table and, for a single slice, a cell predicate that avoids a join and is pushed down to the scan."""

    table: DataFrame
    only_cells: Column | None = None


def prepare_dashboard_days(scored_days: DataFrame) -> DataFrame:
    """Drop the threshold and flag columns and add the sort order of the risk level."""
    days_df = scored_days.drop(
        *(name for signal in RISK_SIGNALS for name in (signal.threshold, signal.flag))
    )
    return days_df.select(*days_df.drop(*MONTH_KEY).columns, _level_order(), *MONTH_KEY)


def get_filter_options(scored_days: DataFrame) -> DataFrame:
    """Return the distinct values of each filter, numbered from 1 in display order."""
    area = F.col("area_carga")
    global_scope = F.lit("")
    filters = {
        "area": (global_scope, area, area),
        "month": (area, F.col("mes"), F.col("mes")),
        "level": (global_scope, F.col("nivel_risco"), _level_order().cast("string")),
    }
    values = (
        value
        for dimension, columns in filters.items()
        for value in (F.lit(dimension), *columns)
    )
    stacked = F.stack(F.lit(len(filters)), *values).alias(
        "dimension", "scope", "choice", "sort_key"
    )
    options_df = scored_days.select(stacked).distinct()
    # The list of areas grows with the data, so number the options in parallel using range buckets.
    key = ["dimension", "scope"]
    numbered_df = with_running_total(
        with_range_bucket(options_df, *key, "sort_key"),
        key,
        "sort_key",
        band=F.col("range_no"),
    )
    return numbered_df.select(
        *key, "choice", F.col("running_total").cast("int").alias("sort_no")
    )


def get_selected_cells(slices: DataFrame) -> DataFrame:
    """Return one row per slice and selected cell, ignoring null, duplicate and unknown entries."""
    months_df = slices.withColumn(
        "mes", F.explode(F.array_intersect("meses", F.lit(list(MONTHS))))
    )
    cells_df = months_df.withColumn(
        "nivel_risco", F.explode(F.array_intersect("niveis", F.lit(list(RISK_LEVELS))))
    )
    return cells_df.select("slice_id", *CELL_KEY)


def expand_by_slice(df: DataFrame, slices: Slices) -> DataFrame:
    """Replicate daily rows or cell aggregates for every slice that selects them."""
    if slices.only_cells is not None:
        return df.where(slices.only_cells).withColumn(
            "slice_id", F.lit(1).cast("bigint")
        )
    return salted_join(get_selected_cells(slices.table), df, CELL_KEY, "slice_id")


def time_series(scored_days: DataFrame, slices: Slices) -> DataFrame:
    metric_cols = (
        "carga_media_mwmed",
        "temperatura_media_c",
        "risk_score",
        "nivel_risco",
    )
    return (
        expand_by_slice(scored_days, slices)
        .select("slice_id", *AREA_DAY_KEY, *metric_cols)
        .orderBy("slice_id", "data_referencia")
    )


def _weighted_mean(cell_mean: Column) -> Column:
    """Aggregate per-cell means into an overall mean, weighted by day count."""
    return F.sum(F.col("qtd_dias") * cell_mean) / F.sum("qtd_dias")


def _cell_aggregates() -> list[Column]:
    return [
        F.count("*").alias("qtd_dias"),
        F.sum("risk_score").alias("score_total"),
        F.max("risk_score").alias("maior_risco"),
        F.avg("carga_media_mwmed").alias("load"),
        F.avg("temperatura_media_c").alias("heat"),
    ]


def _risk_rollup_aggregates() -> list[Column]:
    return [
        (F.sum("score_total") / F.sum("qtd_dias")).alias("risco_medio"),
        F.max("maior_risco").alias("maior_risco"),
    ]


def headline_figures(scored_days: DataFrame, slices: Slices) -> DataFrame:
    """Compute KPIs per slice: total and high-risk day counts, mean and max score, and load-temperature correlation."""
    cells_df = scored_days.groupBy(*CELL_KEY).agg(
        *_cell_aggregates(),
        count_high_risk_days(),
        F.var_pop("carga_media_mwmed").alias("load_variance"),
        F.var_pop("temperatura_media_c").alias("heat_variance"),
        F.covar_pop("carga_media_mwmed", "temperatura_media_c").alias("covariance"),
    )

    # Law of total variance: a slice's variance is the mean within-cell variance plus the variance of the cell means.
    def mean_center(mean_col: str) -> Column:
        window = Window.partitionBy("slice_id")
        return F.col(mean_col) - F.sum(F.col("qtd_dias") * F.col(mean_col)).over(
            window
        ) / F.sum("qtd_dias").over(window)

    load_deviation = F.col("load_offset")
    temperature_deviation = F.col("heat_offset")
    correlation = correlation_from_moments(
        _weighted_mean(F.col("covariance") + load_deviation * temperature_deviation),
        _weighted_mean(F.col("load_variance") + load_deviation**2),
        _weighted_mean(F.col("load")),
        _weighted_mean(F.col("heat_variance") + temperature_deviation**2),
        _weighted_mean(F.col("heat")),
    )
    kpis_df = (
        expand_by_slice(cells_df, slices)
        .withColumns(
            {"load_offset": mean_center("load"), "heat_offset": mean_center("heat")}
        )
        .groupBy("slice_id")
        .agg(
            F.sum("qtd_dias").alias("qtd_dias"),
            F.sum("dias_risco_alto").alias("dias_risco_alto"),
            *_risk_rollup_aggregates(),
            correlation.alias("correlacao_carga_temperatura"),
        )
    )
    return (
        slices.table.select("slice_id")
        .join(kpis_df, "slice_id", "left")
        .fillna(0, ["qtd_dias", "dias_risco_alto"])
    )


def level_distribution(scored_days: DataFrame, slices: Slices) -> DataFrame:
    """Count days per risk level, returning three rows per slice, including zero counts."""
    cells_df = scored_days.groupBy(*CELL_KEY).agg(F.count("*").alias("days"))
    counts_df = (
        expand_by_slice(cells_df, slices)
        .groupBy("slice_id")
        .agg(
            *(
                F.sum(F.when(F.col("nivel_risco") == level, F.col("days"))).alias(level)
                for level in RISK_LEVELS
            )
        )
    )
    wide_df = (
        slices.table.select("slice_id")
        .join(counts_df, "slice_id", "left")
        .fillna(0, list(RISK_LEVELS))
    )
    levels_df = wide_df.unpivot(
        "slice_id", list(RISK_LEVELS), "nivel_risco", "qtd_dias"
    )
    return levels_df.select(
        "slice_id", "nivel_risco", _level_order(), "qtd_dias"
    ).orderBy("slice_id", "nivel_ordem")


def monthly_summary(scored_days: DataFrame, slices: Slices) -> DataFrame:
    """Aggregate day count, risk, mean load and mean temperature per slice, year and month."""
    cells_df = scored_days.groupBy(*CELL_KEY, "ano").agg(*_cell_aggregates())
    by_month = expand_by_slice(cells_df, slices).groupBy("slice_id", *AREA_MONTH_KEY)
    summary_df = by_month.agg(
        F.sum("qtd_dias").alias("qtd_dias"),
        *_risk_rollup_aggregates(),
        _weighted_mean(F.col("load")).alias("carga_media_mensal_mwmed"),
        _weighted_mean(F.col("heat")).alias("temperatura_media_mensal_c"),
    )
    return summary_df.withColumn("ano_mes", F.concat_ws("-", *MONTH_KEY)).orderBy(
        "slice_id", *MONTH_KEY
    )


def top_days(scored_days: DataFrame, slices: Slices, top: int) -> DataFrame:
    """Return each slice's most critical days. Only the top days of each cell can qualify, so only those are joined."""
    candidates_df = top_per_key(scored_days, CELL_KEY, severity_sort_key(), top).drop(
        "rank_no"
    )
    ranked_df = top_per_key(
        expand_by_slice(candidates_df, slices), ["slice_id"], severity_sort_key(), top
    )
    return ranked_df.select("slice_id", "rank_no", *TOP_DAY_COLUMNS, "qtd_estacoes")


def _level_order() -> Column:
    return ordinal(F.col("nivel_risco"), RISK_LEVELS).alias("nivel_ordem")


def parse_slice(spark: SparkSession, selection: str) -> Slices:
    """Parse an ``AREA:MONTHS:LEVELS`` slice, such as ``SECO:01,02:ALTO``. An omitted list selects all values."""
    area, months, levels = (selection + "::").split(":")[:3]
    months = months.split(",") if months else list(MONTHS)
    levels = levels.split(",") if levels else list(RISK_LEVELS)
    slice_df = spark.range(1, 2).select(
        F.col("id").alias("slice_id"), F.lit(area).alias("area_carga")
    )
    return Slices(
        slice_df,
        (F.col("area_carga") == area)
        & F.col("mes").isin(months)
        & F.col("nivel_risco").isin(levels),
    )


def _read_days_and_slices(
    spark: SparkSession, source: str, selection: str | None
) -> tuple[DataFrame, Slices]:
    lake = Lake(spark, source)
    slices = (
        parse_slice(spark, selection)
        if selection
        else Slices(lake.table("report_slices"))
    )
    return prepare_dashboard_days(lake.scored_days()), slices


def _build_overview(slices: DataFrame, reports: dict[str, DataFrame]) -> DataFrame:
    """Combine key metrics from the saved reports into one row per slice."""
    day = F.col("data_referencia")
    level_count_cols = {f"dias_risco_{level.lower()}": level for level in RISK_LEVELS}
    aggs_by_report = {
        "slice_level_distribution": [
            F.sum(F.when(F.col("nivel_risco") == level, F.col("qtd_dias"))).alias(name)
            for name, level in level_count_cols.items()
        ],
        "slice_series": [F.min(day).alias("first_day"), F.max(day).alias("last_day")],
        "slice_monthly_summary": [F.count("*").alias("month_count")],
        "slice_top_days": [F.min_by(day, "rank_no").alias("top_day")],
    }
    month_counts_df = (
        reports["filter_domains"]
        .where("dimension = 'month'")
        .groupBy(F.col("scope").alias("area_carga"))
        .count()
    )
    option_counts_df = slices.join(month_counts_df, "area_carga", "left").select(
        "slice_id", F.col("count").alias("month_choices")
    )
    summary_dfs = [
        reports[name].groupBy("slice_id").agg(*aggregates)
        for name, aggregates in aggs_by_report.items()
    ]
    kpis_df = reports["slice_kpis"].drop("dias_risco_alto")
    overview_df = reduce(
        lambda acc, df: acc.join(df, "slice_id", "left"),
        [*summary_dfs, option_counts_df],
        kpis_df,
    )
    return overview_df.fillna(0, ["month_count", "month_choices"])


@job
def dashboard_refresh(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    selection: str | None = None,
    top: int = 20,
) -> DataFrame:
    """Write all six dashboard reports from a single read of the scored days and return an overview per slice.

    Each report overwrites the folder dashboard/NAME under output, where NAME is the name of its standalone job.
    """
    root = resolve_output_folder(spark, output) / "dashboard"
    builders = {
        "filter_domains": lambda days_df, _: get_filter_options(days_df),
        "slice_series": time_series,
        "slice_kpis": headline_figures,
        "slice_level_distribution": level_distribution,
        "slice_monthly_summary": monthly_summary,
        "slice_top_days": partial(top_days, top=top),
    }
    with scratch_scope():
        days_df, slices = _read_days_and_slices(spark, source, selection)
        materialized_df = materialize(days_df)

        def write_report(
            name: str, build: Callable[[DataFrame, Slices], DataFrame]
        ) -> DataFrame:
            return save(build(materialized_df, slices), root / name)

        report_dfs = run_concurrently(
            spark, *(partial(write_report, *report) for report in builders.items())
        )
    return _build_overview(slices.table, dict(zip(builders, report_dfs)))


@job
def dashboard_dataset(
    spark: SparkSession, source: str, *, text: str | None = None
) -> DataFrame:
    """Return the scored days in date order, dropping thresholds and flags and adding the risk level sort order.

    text is an optional SQL query over the registered Gold tables that selects which scored days to return. Unpublished
    days are scored once and materialized, so any number of reports can reuse the result.
    """
    lake = Lake(spark, source)
    if text:
        days_df = gold_sql(spark, source, text=text)
    else:
        days_df = lake.stored_or(
            GOLD_SCORED, lambda: materialize(score_days(lake.joined_days()))
        )
    return prepare_dashboard_days(days_df).orderBy("data_referencia", "area_carga")


@job
def filter_domains(spark: SparkSession, source: str) -> DataFrame:
    """List the dashboard filter options with their display order: areas, months per area, and risk levels."""
    return get_filter_options(Lake(spark, source).scored_days())


@job
def slice_series(
    spark: SparkSession, source: str, *, selection: str | None = None
) -> DataFrame:
    """Return a daily time series of load, temperature and risk for each dashboard slice."""
    return time_series(*_read_days_and_slices(spark, source, selection))


@job
def slice_kpis(
    spark: SparkSession, source: str, *, selection: str | None = None
) -> DataFrame:
    """Compute the five KPIs for each dashboard slice; empty slices get zero counts."""
    return headline_figures(*_read_days_and_slices(spark, source, selection))


@job
def slice_level_distribution(
    spark: SparkSession, source: str, *, selection: str | None = None
) -> DataFrame:
    """Count days per risk level for each dashboard slice, ordered by level."""
    return level_distribution(*_read_days_and_slices(spark, source, selection))


@job
def slice_monthly_summary(
    spark: SparkSession, source: str, *, selection: str | None = None
) -> DataFrame:
    """Summarize each dashboard slice by month."""
    return monthly_summary(*_read_days_and_slices(spark, source, selection))


@job
def slice_top_days(
    spark: SparkSession, source: str, *, selection: str | None = None, top: int = 20
) -> DataFrame:
    """List the most critical days of each dashboard slice."""
    return top_days(*_read_days_and_slices(spark, source, selection), top)
