"""Clustering of daily load curves, normalized so that area size does not affect the result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peakrisk.jobs import job, log_stage_metrics
from peakrisk.lake import Lake
from peakrisk.models.kmeans import fit_clusters, assign_cluster
from peakrisk.operators.dedup import top_per_key
from peakrisk.rules import READINGS_PER_DAY
from peakrisk.schemas import AREA_DAY_KEY
from peakrisk.storage import materialize


def build_daily_shapes(load: DataFrame) -> DataFrame:
    """Return complete days with a positive mean load, adding ``shape``: the time-ordered loads divided by the mean."""
    # One extra reading is enough to detect a day with too many, so cap the readings collected per day there.
    readings = top_per_key(load, AREA_DAY_KEY, ["referencia_utc"], READINGS_PER_DAY + 1)
    load_curve = F.sort_array(
        F.collect_list(F.struct("rank_no", "carga_global_mwmed"))
    )["carga_global_mwmed"]
    complete_days = (
        readings.groupBy(*AREA_DAY_KEY)
        .agg(load_curve.alias("loads"))
        .where(F.size("loads") == READINGS_PER_DAY)
    )
    mean_load = F.col("carga_media_mwmed")
    total_load = F.aggregate("loads", F.lit(0.0), lambda acc, value: acc + value)
    valid_days = complete_days.withColumn(
        "carga_media_mwmed", total_load / READINGS_PER_DAY
    ).where(mean_load > 0)
    return valid_days.select(
        *AREA_DAY_KEY,
        mean_load,
        F.transform("loads", lambda value: value / mean_load).alias("shape")
    )


def cluster_shapes(shapes: DataFrame, clusters: int) -> DataFrame:
    """Add ``cluster_no`` (1 is the largest cluster) and ``shape_distance``, the distance to the cluster centroid."""
    days = materialize(shapes)
    if days.isEmpty():
        assignment = F.lit(None).cast("struct<cluster_no int, distance double>")
    else:
        model = fit_clusters(days, AREA_DAY_KEY, "shape", clusters)
        log_stage_metrics(
            "load shapes", cluster_sizes=sorted(model.sizes.tolist(), reverse=True)
        )
        assignment = assign_cluster(model, F.col("shape"))
    return days.withColumns(
        {
            "cluster_no": assignment["cluster_no"],
            "shape_distance": assignment["distance"],
        }
    )


@job
def load_shape_clusters(
    spark: SparkSession, source: str, *, clusters: int = 4
) -> DataFrame:
    """Cluster the complete days of all areas by the shape of their load curve."""
    return cluster_shapes(
        build_daily_shapes(Lake(spark, source).load()), clusters
    ).drop("shape")
