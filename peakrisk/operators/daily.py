"""Aggregation of the load and weather series to one row per area and day."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from peakrisk.functions.temporal import month_partition_columns
from peakrisk.operators.checks import compute_metrics
from peakrisk.schemas import AREA_DAY_KEY, GOLD_JOINED, MONTH_KEY


def repartition_by_area_day(load: DataFrame) -> DataFrame:
    """Repartition load by area and feed day. See :func:`repartition_by_station_day` for the weather equivalent."""
    return load.repartition(*AREA_DAY_KEY)


def demand_by_day(load: DataFrame) -> DataFrame:
    """Aggregate load by area and feed day (the feed's own date, in UTC-3). Incomplete days are kept."""
    global_load = F.col("carga_global_mwmed")
    days = load.groupBy(*AREA_DAY_KEY).agg(
        F.count("*").alias("qtd_medicoes"),
        F.min("referencia_utc").alias("primeira_medicao_utc"),
        F.max("referencia_utc").alias("ultima_medicao_utc"),
        F.avg(global_load).alias("carga_media_mwmed"),
        F.min(global_load).alias("carga_minima_mwmed"),
        F.max(global_load).alias("carga_maxima_mwmed"),
        (F.max(global_load) - F.min(global_load)).alias("amplitude_carga_mwmed"),
        F.avg("carga_mmgd_mwmed").alias("carga_mmgd_media_mwmed"),
        F.avg("carga_supervisionada_mwmed").alias("carga_supervisionada_media_mwmed"),
        F.avg("carga_nao_supervisionada_mwmed").alias(
            "carga_nao_supervisionada_media_mwmed"
        ),
    )
    return days.withColumns(month_partition_columns("data_referencia"))


def repartition_by_station_day(weather: DataFrame) -> DataFrame:
    """Repartition observations by station and UTC day.

    Deduplication spreads a day's timestamps across all partitions, so grouping right after it needs an aggregation
    buffer for nearly every row. After repartitioning, each day needs one buffer regardless of its row count.
    """
    return weather.repartition("codigo_estacao", F.to_date("data_hora_utc"))


def filter_area_temperatures(weather: DataFrame) -> DataFrame:
    """Keep observations with a non-null area and air temperature."""
    return weather.where(
        F.col("area_carga").isNotNull() & F.col("temperatura_ar_c").isNotNull()
    )


def total_precipitation() -> Column:
    return F.coalesce(F.sum("precipitacao_total_mm"), F.lit(0.0))


def weather_by_day(weather: DataFrame) -> DataFrame:
    """Aggregate weather by area and UTC day, weighting all observations equally.

    Observations with a null air temperature are excluded entirely, even from precipitation totals and station counts.
    """
    air_temp = F.col("temperatura_ar_c")
    grouped = filter_area_temperatures(weather).groupBy(
        "area_carga", F.to_date("data_hora_utc").alias("data_referencia")
    )
    return grouped.agg(
        F.count("*").alias("qtd_observacoes_horarias"),
        F.count_distinct("codigo_estacao").alias("qtd_estacoes"),
        F.avg(air_temp).alias("temperatura_media_c"),
        F.max(air_temp).alias("temperatura_max_observada_c"),
        F.min(air_temp).alias("temperatura_min_observada_c"),
        F.avg("temperatura_max_c").alias("temperatura_max_media_estacoes_c"),
        F.avg("temperatura_min_c").alias("temperatura_min_media_estacoes_c"),
        F.avg("umidade_relativa_pct").alias("umidade_media_pct"),
        total_precipitation().alias("precipitacao_total_mm"),
        F.avg("radiacao_global_kj_m2").alias("radiacao_media_kj_m2"),
        F.avg("vento_velocidade_ms").alias("vento_velocidade_media_ms"),
    ).withColumns(month_partition_columns("data_referencia"))


def join_daily_tables(
    demand: DataFrame, weather: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join the two daily tables on area and date, keeping all columns. Dates are matched without a time zone shift."""
    joined = demand.drop(*MONTH_KEY).join(
        weather.drop(*MONTH_KEY), list(AREA_DAY_KEY), how
    )
    return joined.withColumns(month_partition_columns("data_referencia"))


def join_days(demand: DataFrame, weather: DataFrame) -> DataFrame:
    """Inner-join daily load and weather, and add the load per degree (null at 0 degrees Celsius)."""
    # Temperatures that cancel out can leave a mean of 1e-17 instead of 0, depending on the order of summation.
    nonzero_temp = F.when(
        F.abs("temperatura_media_c") > 1e-12, F.col("temperatura_media_c")
    )
    derived_cols = {
        "qtd_medicoes_demanda": F.col("qtd_medicoes"),
        "qtd_observacoes_clima": F.col("qtd_observacoes_horarias"),
        "carga_por_grau_mwmed": F.col("carga_media_mwmed") / nonzero_temp,
    }
    return (
        join_daily_tables(demand, weather)
        .withColumns(derived_cols)
        .select(*GOLD_JOINED.columns)
    )


def filter_to_area_days(df: DataFrame, area_days: DataFrame) -> DataFrame:
    """Keep rows whose area and date appear in ``area_days``, which is read twice.

    A date range filter is applied first so that Parquet statistics can skip most of a large table.
    """
    date_range = compute_metrics(
        area_days, first=F.min("data_referencia"), last=F.max("data_referencia")
    )
    filtered = df.where(
        F.col("data_referencia").between(date_range["first"], date_range["last"])
    )
    return filtered.join(area_days, list(AREA_DAY_KEY), "left_semi")


def dated_before(cutoff: str) -> Column:
    return F.col("data_referencia") < F.lit(cutoff).cast("date")


def calendar_day_window(start: int, end: int) -> WindowSpec:
    """Return a per-area range window from ``start`` to ``end`` calendar days relative to the current row.

    Missing days do not extend the frame. Each area has one row per date regardless of its number of readings, so the
    partition size is bounded by the number of dates.
    """
    return (
        Window.partitionBy("area_carga")
        .orderBy(F.unix_date("data_referencia"))
        .rangeBetween(start, end)
    )


def lag_by_days(column: Column | str, days: int) -> Column:
    """Return the value of ``column`` exactly ``days`` days earlier in the same area, or null if that day is missing."""
    return F.first(column).over(calendar_day_window(-days, -days))
