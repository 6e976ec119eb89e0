"""Balanced shards of a document collection from global byte-size prefix sums."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanbook.llm.storage import stored

#: Blocks of the global order whose totals give every row its prefix sum.
BLOCKS = 4096
#: A group of equal texts larger than this part of a shard is added up in several blocks.
GROUP_PART = 0.01


def balanced_shards(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Cut all documents into contiguous shards of nearly equal bytes.

    ``docs``: doc_id, text; other columns are ignored, and repeated rows are
    placed each. Documents stand in an order of text hashes, so equal texts are
    neighbours. Every block's total gives the bytes before it, rows add up
    within their block, and the order is cut at equal targets. Equal texts lie
    in one shard, that of their middle byte, so shards differ from the target by
    half a group at each end at most.

    Returns doc_id, size (UTF-8 bytes and 1; null text: 1), text_crc32, law
    (``bytes``), shard, slot (place in the shard, from 0) and grown_shard
    (null: a further shard moves all cuts). An empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stored(
        docs.select(
            "doc_id",
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("hash"),
        )
    )
    total = rows.agg(F.sum("size")).first()[0] or 0
    most = max(1.0, total / shards * GROUP_PART)
    # Fewer groups than shards / GROUP_PART can be this large. Each has blocks of its own.
    large = rows.groupBy("hash").agg(F.sum("size").alias("bytes")).where(F.col("bytes") > most)
    large = F.broadcast(large.select("hash", F.col("hash").alias("alone"), F.ceil(F.col("bytes") / most).alias("parts")))
    place = ["block", "alone", "part"]
    placed = rows.join(large, "hash", "left").select(
        *rows.columns,
        F.pmod("hash", F.lit(BLOCKS)).alias("block"),
        F.coalesce("alone", F.lit(0)).alias("alone"),
        F.coalesce(F.pmod(F.xxhash64("doc_id"), F.col("parts")), F.lit(-1)).alias("part"),
    )

    before = Window.orderBy(*place).rowsBetween(Window.unboundedPreceding, -1)
    blocks = placed.groupBy(*place).agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    blocks = blocks.select(*place, "bytes", *(F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in ("bytes", "rows")))
    group = Window.partitionBy("block", "alone", F.col("part") >= 0)
    middle = F.when(F.col("part") >= 0, F.min("bytes_before").over(group) + F.sum("bytes").over(group) / 2)
    blocks = F.broadcast(blocks.withColumn("middle", middle))  # at most BLOCKS and the parts of large groups
    order = Window.partitionBy(*place).orderBy("hash", "doc_id")
    running = placed.withColumns(
        {
            "own_bytes": F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"),
            "own_row": F.row_number().over(order) - 1,
        }
    )
    equal = Window.partitionBy(*place, "hash")
    own_middle = F.col("bytes_before") + F.min("own_bytes").over(equal) + F.sum("size").over(equal) / 2
    cut = running.join(blocks.drop("bytes"), place).select(
        "doc_id",
        "size",
        "text_crc32",
        F.least(F.floor(F.coalesce("middle", own_middle) * shards / F.lit(max(total, 1))), F.lit(shards - 1)).cast("int").alias("shard"),
        (F.col("own_row") + F.col("rows_before")).alias("row"),
    )
    cut = stored(cut)
    first = F.broadcast(cut.groupBy("shard").agg(F.min("row").alias("first")))
    return cut.join(first, "shard").select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        (F.col("row") - F.col("first")).cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
