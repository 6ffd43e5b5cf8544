"""Database connector: read landing tables from, and publish star tables to, a JDBC database.

Reads are split on the numeric id column so every executor pulls its own
range in parallel; the bounds come from one MIN/MAX query that the database
answers. Writes go to a new staging table and are swapped in by the database's own
tooling, so readers never see a half-written table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from koinonia.sources.landing import SCHEMAS


def read_database(spark: SparkSession, url: str, table: str, properties: dict | None = None,
                  partitions: int = 64, id_column: str | None = None) -> DataFrame:
    """Read one landing table over JDBC, split on its id column, cast to the declared schema."""
    props = dict(properties or {})
    column = id_column or (SCHEMAS[table].fields[0].name if table in SCHEMAS else None)
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in props.items():
        reader = reader.option(k, v)
    if column is not None and partitions > 1:
        bounds = (spark.read.format("jdbc").option("url", url)
                  .option("query", f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}")
                  .options(**props).load().first())
        if bounds is not None and bounds["lo"] is not None:
            reader = (reader.option("partitionColumn", column).option("lowerBound", str(bounds["lo"]))
                      .option("upperBound", str(int(bounds["hi"]) + 1)).option("numPartitions", str(partitions)))
    df = reader.load()
    if table in SCHEMAS:
        df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS[table].fields])
    return df


def publish(df: DataFrame, url: str, table: str, properties: dict | None = None,
            batch_size: int = 10000) -> str:
    """Write ``df`` to a new staging table ``<table>_staging_<id>`` and return its name.

    The staging table is created by this call and never replaces an existing
    one; swapping it in for ``table`` is left to the database's own tooling.
    """
    staging = f"{table}_staging_{uuid.uuid4().hex[:8]}"
    writer = (df.write.format("jdbc").option("url", url).option("dbtable", staging)
              .option("batchsize", str(batch_size)).mode("errorifexists"))
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()
    return staging
