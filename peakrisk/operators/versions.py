"""SCD Type 2 histories: one numbered version per period in which the tracked columns of a series are unchanged.

Both functions return ``key``, ``version_no``, ``value_cols``, ``valid_from``, ``valid_to`` (null for the latest
version) and ``row_count``. Comparisons are null-safe, reverting to an earlier value starts a new version, and
timestamps must be unique within a key.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peakrisk.operators.ranking import with_running_total
from peakrisk.operators.series import collapse_runs, find_runs
from peakrisk.storage import materialize


def build_version_history(
    df: DataFrame, key: Sequence[str], time_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Build the version history for series of any length."""
    runs_df = materialize(find_runs(df, key, time_col, value_cols))
    return with_running_total(
        runs_df, key, "run_start", band=F.to_date("run_start")
    ).select(
        *key,
        F.col("running_total").cast("int").alias("version_no"),
        *value_cols,
        F.col("run_start").alias("valid_from"),
        F.col("next_start").alias("valid_to"),
        "row_count",
    )


def build_short_series_history(
    df: DataFrame, key: Sequence[str], time_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Build the version history in a single shuffle. Each series must fit in one task."""
    window = Window.partitionBy(*key).orderBy(time_col)
    values = F.struct(*value_cols)
    # 0.0 and -0.0 compare equal. Add zero to normalize the sign, so the output does not depend on which came first.
    normalized_cols = {
        name: F.col(name) + F.lit(0).cast(dtype)
        for name, dtype in df.dtypes
        if dtype in ("float", "double")
    }
    return collapse_runs(
        df.withColumns(normalized_cols),
        time_col,
        values == F.lag(values).over(window),
        window,
    ).select(
        *key,
        F.col("run_no").alias("version_no"),
        *value_cols,
        F.col(time_col).alias("valid_from"),
        F.col("next_start").alias("valid_to"),
        "row_count",
    )
