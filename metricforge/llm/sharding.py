"""Shards of near-equal bytes that keep similar documents together.

A k-d tree over the documents' metadata: each node is cut at its weighted
median along the dimension in which its documents spread widest, until there is
one leaf for each shard. Medians are read off histograms that Spark adds up, so
no task ever holds a node. All of it runs in Spark's own expressions.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricforge.session import ensure_checkpoint_dir

#: Steps of a histogram; a dimension has as many different values.
STEPS = 1 << 12


def shards_for(docs: DataFrame, target_bytes: int, text: str = "text") -> int:
    """How many shards of about ``target_bytes`` hold the texts."""
    total = docs.agg(F.sum(text_size(F.col(text)))).first()[0] or 0
    return max(1, math.ceil(total / target_bytes))


def text_size(text: Column) -> Column:
    """UTF-8 bytes of a text and one for its end; 1 for a null text."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def _cut(rows: DataFrame, digits: list[Column]) -> DataFrame:
    """The weighted median of every node as ``cut0``, ``cut1``, ...: values of
    ``digits``, the parts of a sort key from the most significant on. ``want``
    is the number of bytes that belong below the cut."""
    cuts = rows.groupBy("node", "leaves").agg(F.sum("size").alias("want")).select(
        "node", (F.col("want") * F.floor(F.col("leaves") / 2) / F.col("leaves")).alias("want"))
    for i, digit in enumerate(digits):
        at = F.lit(True)
        for j in range(i):
            at = at & (digits[j] == F.col(f"cut{j}"))
        upto = F.sum("size").over(Window.partitionBy("node").orderBy("step"))
        steps = (rows.join(F.broadcast(cuts), "node").where(at)
                 .groupBy("node", digit.alias("step")).agg(F.sum("size").alias("size"), F.first("want").alias("want"),
                                                          *[F.first(f"cut{j}").alias(f"cut{j}") for j in range(i)])
                 .withColumn("below", upto - F.col("size")))
        # The step in which the cut falls; one that stays small on either side goes where it fits better.
        cuts = (steps.where("below <= want")
                .groupBy("node").agg(F.max_by(F.struct("step", "below", "size", "want", *[f"cut{j}" for j in range(i)]), "step").alias("s"))
                .select("node", *[f"s.cut{j}" for j in range(i)], F.col("s.step").alias(f"cut{i}"),
                        (F.col("s.want") - F.col("s.below")).alias("want"), F.col("s.size").alias("size")))
        cuts = cuts.checkpoint()
        last = cuts.select("node", *[f"cut{j}" for j in range(i)],
                           (F.col(f"cut{i}") + (F.col("want") > F.col("size") / 2).cast("int")).alias(f"cut{i}"))
        cuts = cuts.drop("size")
    return last


def shard_documents(docs: DataFrame, shards: int, dimensions: Mapping[str, Column], text: str = "text", key: str = "doc_id") -> DataFrame:
    """``doc_id``, ``size`` (bytes and one), ``text_crc32``, ``shard`` (from 0)
    and ``slot`` (its place in the shard, gapless from 0) for every row.

    ``dimensions`` are numeric expressions over ``docs``. Documents that agree
    in the dimension that is cut are parted by their texts' checksums, then by
    id, so equal texts mostly share a shard, yet a large group of them can be
    parted. Null and empty texts have size 1, a null dimension counts as the
    lowest value. Only rows that agree in everything can't be parted. An empty
    table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    names = [f"x{i}" for i in range(len(dimensions))]
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(key).cast("long").alias("doc_id"), text_size(F.col(text)).alias("size"),
                       F.crc32(body).alias("text_crc32"),
                       *[c.cast("double").alias(n) for n, c in zip(names, dimensions.values())]).checkpoint()
    ends = rows.agg(*[f(n).alias(f.__name__ + n) for n in names for f in (F.min, F.max)]).first()

    def grid(n: str) -> Column:
        low, high = ends["min" + n], ends["max" + n]
        place = (F.col(n) - F.lit(low)) * F.lit((STEPS - 1) / (high - low)) if low is not None and high > low else F.lit(0)
        return F.coalesce(F.floor(place), F.lit(0)).cast("int").alias(n)

    rows = rows.select("doc_id", "size", "text_crc32", F.pmod(F.xxhash64("doc_id"), F.lit(STEPS)).cast("int").alias("mixed"),
                       *map(grid, names), F.lit(0).alias("node"), F.lit(shards).alias("leaves"))
    for _ in range(math.ceil(math.log2(shards)) if shards > 1 else 0):
        spread = F.array(*[F.struct((F.max(n) - F.min(n)).alias("width"), F.lit(-i).alias("axis")) for i, n in enumerate(names)])
        axis = F.broadcast(rows.groupBy("node").agg((-F.array_max(spread)["axis"]).alias("axis")).checkpoint())
        on_axis = rows.join(axis, "node").withColumn("x", F.get(F.array(*names), F.col("axis")))
        digits = [F.col("x"), F.shiftright("text_crc32", 20).cast("int"), F.col("mixed")]
        cuts = _cut(on_axis.where("leaves > 1"), digits)
        low = F.struct(*[d.alias(f"d{i}") for i, d in enumerate(digits)]) < F.struct(*[F.col(f"cut{i}").alias(f"d{i}") for i in range(3)])
        half = F.floor(F.col("leaves") / 2).cast("int")
        rows = (on_axis.join(F.broadcast(cuts), "node", "left")
                .withColumn("low", F.col("cut0").isNull() | low)
                .withColumn("half", F.when(F.col("leaves") > 1, half).otherwise(F.col("leaves")))
                .withColumn("node", F.when(F.col("low"), F.col("node")).otherwise(F.col("node") + F.col("half")))
                .withColumn("leaves", F.when(F.col("low"), F.col("half")).otherwise(F.col("leaves") - F.col("half")))
                .drop("x", "axis", "low", "half", "cut0", "cut1", "cut2").checkpoint())
    # Slots: small parts of each shard are numbered apart and moved on by the sizes of those before.
    before = F.sum("n").over(Window.partitionBy("node").orderBy("mixed")) - F.col("n")
    parts = rows.groupBy("node", "mixed").agg(F.count("*").alias("n")).select("node", "mixed", before.alias("before"))
    place = F.row_number().over(Window.partitionBy("node", "mixed").orderBy("doc_id", "text_crc32"))
    return (rows.withColumn("place", place).join(parts, ["node", "mixed"])
            .select("doc_id", "size", "text_crc32", F.col("node").alias("shard"), (F.col("before") + F.col("place") - 1).alias("slot")))
