"""A salted many-to-many join that distributes its output evenly across partitions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REQUESTS_PER_TASK = 100_000


def salted_join(
    requests: DataFrame, df: DataFrame, join_key: Sequence[str], request_id_col: str
) -> DataFrame:
    """Inner-join ``requests`` with ``df``, salting the join key to handle keys with very many requests.

    Spark's skew join optimization looks at input size, so it misses keys with small input but large output. Salting
    spreads each key's requests across all partitions and replicates its ``df`` rows only for the salts in use.
    """
    num_partitions = max(
        requests.count() // REQUESTS_PER_TASK,
        requests.sparkSession.sparkContext.defaultParallelism,
    )
    salted_key = [*join_key, "_salt"]
    salt = F.pmod(F.xxhash64(request_id_col), F.lit(num_partitions))
    # An explicit partition count prevents AQE from coalescing the small partitions.
    salted_requests = requests.withColumn("_salt", salt).repartition(
        num_partitions, *salted_key
    )
    replicated = df.join(
        salted_requests.select(*salted_key).distinct(), list(join_key)
    ).repartition(num_partitions, *salted_key)
    return salted_requests.join(replicated, salted_key).drop("_salt")
