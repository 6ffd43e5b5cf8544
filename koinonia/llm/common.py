"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from koinonia.session import new_run_dir

# The white space that separates words: space and the control characters U+0009 to U+000D.
SPACES = " \t\n\x0b\x0c\r"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def written(df: DataFrame, label: str) -> DataFrame:
    """Write a result as Parquet under the shared folder and read it back.

    This cuts the lineage: a lost executor costs only the tasks it ran, never
    the work before the write.
    """
    spark = df.sparkSession
    path = f"{new_run_dir(spark, label)}/table"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


# Bits of a bitmap, and bits spent on each id that bitmaps hold.
BITMAP, BITS = 32_768, 16


def flagged(rows: DataFrame, key: str, ids: DataFrame, count: int, into: str) -> DataFrame:
    """Add a column that is false where a row's key is surely not among the ``count`` ids of the only column of ``ids``.

    Every task gets the ids as bitmaps of their hashes, two bytes an id. About
    one other row in sixteen is flagged too, so an exact join must follow, but
    it need not shuffle the rest.
    """

    def place(number: Column) -> Column:
        return F.pmod(F.xxhash64(number.cast("bigint")), F.lit(BITS * max(1, count)))

    held = ids.select(place(F.col(ids.columns[0])).alias("place"))
    bitmap, spot = free_name(rows, "bitmap"), place(F.col(key))
    bitmaps = held.groupBy(F.floor(F.col("place") / BITMAP).alias("part")).agg(F.bitmap_construct_agg(F.col("place") % BITMAP).alias(bitmap))
    byte = F.substring(F.col(bitmap), (F.floor(spot % BITMAP / 8) + 1).cast("int"), F.lit(1))
    found = F.getbit(F.conv(F.hex(byte), 16, 10).cast("bigint"), (spot % 8).cast("int")) == 1
    joined = rows.join(F.broadcast(bitmaps), F.floor(spot / BITMAP) == F.col("part"), "left")
    return joined.select(*[rows[f"`{c}`"] for c in rows.columns], F.coalesce(found, F.lit(False)).alias(into))


def free_name(df: DataFrame, wish: str) -> str:
    """A column name like the wished one that the frame does not use."""
    taken = {c.lower() for c in df.columns}
    while wish.lower() in taken:
        wish += "_"
    return wish


def let(value: Column, body) -> Column:
    """Evaluate an array expression once and use it several times in ``body``."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words of a text as an array; no text or only white space gives an empty array."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[ \t-\r]+"))
