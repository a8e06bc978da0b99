"""Spark sessions and the settings that the jobs depend on."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

REQUIRED_SETTINGS = {
    # Day and month boundaries are in UTC, and timestamps without a time zone are interpreted as UTC.
    "spark.sql.session.timeZone": "UTC",
    # Keep the last value of a duplicate JSON key instead of failing the whole file.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Unlike the default INT96, this encoding has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # The JVM does not JIT-compile larger methods, which makes wide stages such as station line parsing far slower.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Registering partitions in the catalog would otherwise list all their files to gather unused statistics.
    "spark.sql.hive.gatherFastStats": "false",
}

# Upper limits on task input size; smaller session values are preserved. A reading is about 20x larger during a sort
# than in Parquet, so one of Spark's default 128 MB splits would expand to gigabytes.
TASK_SIZE_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": 8 << 20,
    # Scaled down proportionally, so each task still reads the same number of small files.
    "spark.sql.files.openCostInBytes": 256 << 10,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 32 << 20,
}

STORED_BYTES_PER_SHUFFLE_PARTITION = 2 << 20
SHUFFLE_PARTITIONS_PER_TASK = 3
MAX_SHUFFLE_PARTITIONS = 20_000
_INITIAL_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)
_MIN_PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.minPartitionNum"
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the required settings and task input size limits to an existing session."""
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    parse_byte_size = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    for name, max_bytes in TASK_SIZE_SETTINGS.items():
        if parse_byte_size(spark.conf.get(name)) > max_bytes:
            spark.conf.set(name, max_bytes)
    cores = spark.sparkContext.defaultParallelism
    # Spark would otherwise launch one listing task per partition folder, and task startup would dominate the runtime.
    spark.conf.set(
        _LISTING_PARALLELISM_SETTING,
        min(int(spark.conf.get(_LISTING_PARALLELISM_SETTING)), max(32, 2 * cores)),
    )
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalescing."""
    return int(
        spark.conf.get(_INITIAL_PARTITIONS_SETTING, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    )


def scale_shuffle_partitions(spark: SparkSession, stored_bytes: int) -> None:
    """Raise the shuffle partition count to suit the table size, since Spark never splits a partition for a window sort.

    Also raise the minimum task count: AQE coalesces by compressed size, which could otherwise give one task millions
    of narrow rows. A smaller advisory size would prevent that too, but would produce more output files.
    """
    target_partitions = min(
        stored_bytes // STORED_BYTES_PER_SHUFFLE_PARTITION, MAX_SHUFFLE_PARTITIONS
    )
    if target_partitions > get_shuffle_partitions(spark):
        spark.conf.set(_INITIAL_PARTITIONS_SETTING, target_partitions)
    min_tasks = target_partitions // SHUFFLE_PARTITIONS_PER_TASK
    if min_tasks > int(
        spark.conf.get(_MIN_PARTITIONS_SETTING, None)
        or spark.sparkContext.defaultParallelism
    ):
        spark.conf.set(_MIN_PARTITIONS_SETTING, min_tasks)


def create_cluster_session(app_name: str = "peakrisk") -> SparkSession:
    """Create a session for a submitted application, leaving master and memory to the cluster configuration."""
    return configure_session(SparkSession.builder.appName(app_name).getOrCreate())


def create_local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a session tuned for a single machine. ``settings`` overrides the local defaults."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.shuffle.partitions": str(cores),
        # Allow files and shuffles of only a few megabytes to be read in parallel.
        "spark.sql.files.openCostInBytes": "256k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
        # Jobs share many stages, so their generated code is worth caching.
        "spark.sql.codegen.cache.maxEntries": "2000",
        # Recording the Python call site of every column expression doubles the time to build a plan.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("peakrisk")
    return configure_session(
        builder.config(map={**defaults, **(settings or {})}).getOrCreate()
    )
