"""What changed between two states of the catalog, and between two weeks of measurements."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qanat.functions import text as tx

#: Buckets of keys in a table's digest. One that differs is compared row by row.
BUCKETS = 4096

#: Size of a quantile sketch; its rank error is about 0.3 %.
SKETCH = 1000
#: Quantiles of each distribution by which two of them are compared.
POINTS = 1000


def _bucket(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int").alias("bucket")


def bucket_digests(rows: DataFrame, key: str) -> DataFrame:
    """A digest of each bucket of keys: equal when the buckets hold the same rows, in any order.

    It can be stored with an export, so that the next comparison reads the old rows of few buckets only.
    """
    def over_rows(seed: int) -> Column:
        # A null adds nothing to a hash, so the hash also covers which columns are null.
        nulls = [F.col(c).isNull() for c in rows.columns]
        return F.bit_xor(F.xxhash64(F.lit(seed), *nulls, *rows.columns))

    return rows.groupBy(_bucket(key)).agg(F.count(F.lit(1)).alias("n"), over_rows(1).alias("d1"), over_rows(2).alias("d2"))


def version_diff(old: DataFrame, new: DataFrame, key: str = "id") -> DataFrame:
    """Rows that were inserted, removed or changed from ``old`` to ``new``: key, change, changed_columns.

    Both versions have the same columns and each key once. Values compare exactly, and null equals
    null. ``changed_columns`` are in ascending order, and null for inserted and removed rows.
    """
    a, b = bucket_digests(old, key), bucket_digests(new, key)
    same = a.join(b, ["bucket", "n", "d1", "d2"]).select("bucket")
    differ = a.select("bucket").union(b.select("bucket")).distinct().join(same, "bucket", "left_anti")

    def suspects(rows: DataFrame) -> DataFrame:  # the row's values in one column, so that no names clash
        return (rows.select(F.col(key), _bucket(key), F.struct(*rows.columns).alias("row"))
                .join(F.broadcast(differ), "bucket", "left_semi").drop("bucket"))  # 4,096 small rows at most

    both = suspects(old).withColumnRenamed("row", "old").join(suspects(new).withColumnRenamed("row", "new"), key, "full")
    columns = F.array_compact(F.array(*[
        F.when(~F.col("old")[c].eqNullSafe(F.col("new")[c]), F.lit(c)) for c in sorted(old.columns)]))
    change = (F.when(F.col("old").isNull(), "inserted").when(F.col("new").isNull(), "removed")
              .when(F.size(columns) > 0, "changed"))
    return (both.select(key, change.alias("change"), F.when(change == "changed", columns).alias("changed_columns"))
            .filter("change is not null"))


def weekly_values(catalog: DataFrame, chunks: DataFrame) -> DataFrame:
    """(measure, week_start, value): file sizes, and the mean chunk length of each document, by week of insertion."""
    weeks = catalog.select("id", tx.week_start("created_at").alias("week_start"), tx.parse_number("file_size_kb").alias("size"))
    lengths = chunks.groupBy(F.col("doc_id").cast("long").alias("id")).agg(F.avg(F.char_length("text")).alias("value"))
    return (weeks.select(F.lit("file_size_kb").alias("measure"), "week_start", F.col("size").alias("value"))
            .unionByName(lengths.join(weeks, "id").select(F.lit("chunk_length").alias("measure"), "week_start", "value"))
            .filter("value is not null and week_start is not null"))


def shift_check(values: DataFrame) -> DataFrame:
    """How far each week's distribution of a measure is from the latest one before it.

    ``values`` has measure, week_start and value. ``distance`` is the greatest difference between the
    shares of values up to any point (Kolmogorov-Smirnov), from mergeable quantile sketches, with an error of 0.02
    at most. ``shifted`` is true beyond the 5 % significance limit. A measure's first week has no row.
    """
    weeks = values.groupBy("measure", "week_start").agg(
        F.count(F.lit(1)).alias("n_values"), F.kll_sketch_agg_double("value", SKETCH).alias("sketch"))
    before = Window.partitionBy("measure").orderBy("week_start")
    pairs = (weeks.withColumn("last", F.lag("sketch").over(before)).withColumn("n_last", F.lag("n_values").over(before))
             .filter("last is not null"))
    # Each quantile stands for an equal share of its week: it is a step up for this week and one down for the last.
    def step(by: int):
        return lambda x: F.struct(x.alias("x"), F.lit(by).alias("by"))

    ranks = F.array(*[F.lit((i + 0.5) / POINTS) for i in range(POINTS)])
    steps = F.concat(*[F.transform(F.kll_sketch_get_quantile_double(sketch, ranks), step(by))
                       for sketch, by in (("sketch", 1), ("last", -1))])
    week = ["measure", "week_start", "n_values", "n_last"]
    rising = Window.partitionBy("measure", "week_start").orderBy("x")
    distance = (pairs.select(*week, F.inline(steps)).groupBy(*week, "x").agg(F.sum("by").alias("by"))
                .withColumn("apart", F.abs(F.sum("by").over(rising)))
                .groupBy(*week).agg((F.max("apart") / POINTS).alias("distance")))
    n, m = F.col("n_values"), F.col("n_last")
    return distance.select("measure", "week_start", "n_values", "distance",
                           (F.col("distance") > 1.36 * F.sqrt((n + m) / (n * m))).alias("shifted"))
