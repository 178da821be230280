"""Province enrichment: a many-to-one lookup of province names by code."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargeflow.operators.events import UNKNOWN_PROVINCE


def attach_province(events: DataFrame, dimension: DataFrame, code: str = "province_code",
                    strict: bool = False) -> DataFrame:
    """Add ``province``: the name for ``code`` compared exactly, or ``UNKNOWN``.

    The dimension has one row per code, so no event row is multiplied.  The join
    carries no hint: Spark broadcasts the dimension if its bytes allow.  A
    missing code is unknown.  In strict mode an unknown code fails the job.
    """
    dim = dimension.select(F.col("code").alias("_dim_code"), F.col("name").alias("_dim_name"))
    joined = events.join(dim, events[code] == dim["_dim_code"], "left")
    if strict:
        msg = F.concat_ws(" ", F.lit("unknown province code:"), F.col(code))
        joined = joined.where(F.assert_true(F.col("_dim_code").isNotNull(), msg).isNull())
    return (joined.withColumn("province", F.coalesce(F.col("_dim_name"), F.lit(UNKNOWN_PROVINCE)))
            .drop("_dim_code", "_dim_name"))
