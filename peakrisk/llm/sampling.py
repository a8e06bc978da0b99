"""Size-bounded sampling for classifier training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_by_hash(df: DataFrame, key: str, target_rows: int) -> DataFrame:
    """Sample approximately ``target_rows`` rows by hashing ``key``; return all rows if there are at most that many.

    Follow this with a limit to enforce a strict bound. The limit then gathers few rows regardless of table size.
    """
    return df.where(
        F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(max(df.count(), 1)))
        < target_rows
    )
