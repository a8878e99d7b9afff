"""SQL over named relations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def query(spark: SparkSession, sql: str, **tables: DataFrame) -> DataFrame:
    """Bind each DataFrame to a temporary view of its keyword name, then run ``sql``.

    A name bound again is replaced; the view keeps the plan it was given, so
    rebinding a name to a query over itself does not refer to itself.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)
