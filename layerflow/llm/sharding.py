"""Put linked documents into the same shard while all shards stay equal in rows.

Balanced label propagation: documents start spread over all shards; in each
round every document wants to join the shard that holds most of its linked
neighbours. As many may move from one shard to another as move back, plus what
room the target has below its quota. Unlinked documents then fill the room that
is left. At the end all documents are put in order of shard and link and cut
into equal parts, unlinked documents at the borders, so counts differ by one
row at most and few links are cut.

Documents that share a ``link`` value are linked; a NULL link links nothing. A
group too large for one shard fills several. Rounds exchange counts per (link,
shard), never pairs, so a group may hold any share of all rows. Only DataFrame
operations are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layerflow.llm.tables import read_table, staged

SHARDS = 8
ROUNDS = 4


def _propagated(rows: DataFrame, shards: int, quota: float, turn: int) -> DataFrame:
    """One round: (…, shard, linked) after the moves that quotas allow."""
    votes = rows.filter("link is not null").groupBy("link", "shard").agg(F.count("*").alias("votes"))
    favourite = F.max_by("shard", F.struct("votes", F.xxhash64("link", "shard")))
    wishes = staged(
        votes.groupBy("link").agg(favourite.alias("wish"), F.sum("votes").alias("members")).filter("members > 1"), "sharding"
    )
    wanted = staged(
        rows.drop("linked")
        .join(wishes.drop("members"), "link", "left")
        .withColumn("linked", F.col("wish").isNotNull())
        .withColumn("wish", F.coalesce("wish", "shard")),
        "sharding",
    )
    flow = {(r.shard, r.wish): r.n for r in wanted.filter("linked").groupBy("shard", "wish").agg(F.count("*").alias("n")).collect()}
    load = [sum(n for (start, _), n in flow.items() if start == shard) for shard in range(shards)]
    share = {}
    for (start, end), n in flow.items():
        if start != end:
            coming = sum(m for (a, b), m in flow.items() if b == end and a != end)
            share[start, end] = (min(n, flow.get((end, start), 0)) + max(0.0, quota - load[end]) * n / coming) / n
    chance = F.lit(0.0)
    for (start, end), part in share.items():
        chance = F.when((F.col("shard") == start) & (F.col("wish") == end), min(1.0, part)).otherwise(chance)
    draw = F.pmod(F.xxhash64("doc_id", F.lit(turn)), F.lit(1_000_000)) / 1_000_000
    return staged(wanted.withColumn("shard", F.when(draw < chance, F.col("wish")).otherwise(F.col("shard"))).drop("wish"), "sharding")


def balanced_shards(docs: DataFrame, shards: int = SHARDS, rounds: int = ROUNDS) -> DataFrame:
    """Rows of (doc_id, link, …) with ``shard`` and ``slot``, a gapless number from 0 within the shard."""
    start = F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int")
    rows = staged(docs.withColumn("shard", start).withColumn("linked", F.lit(False)), "sharding")
    total = rows.count()
    for turn in range(rounds):
        rows = _propagated(rows, shards, total / shards, turn)
    linked = {r["shard"]: r["count"] for r in rows.filter("linked").groupBy("shard").count().collect()}
    room = [max(0.0, total / shards - linked.get(shard, 0)) for shard in range(shards)]
    draw = F.pmod(F.xxhash64("doc_id", F.lit("room")), F.lit(1_000_000)) / 1_000_000 * sum(room)
    filler = F.lit(shards - 1)
    for shard in reversed(range(shards - 1)):
        filler = F.when(draw < sum(room[: shard + 1]), shard).otherwise(filler)
    rows = rows.withColumn("shard", F.when(F.col("linked"), F.col("shard")).otherwise(filler))
    border = F.when(F.col("linked"), 1).otherwise(2 * F.pmod(F.xxhash64("doc_id", F.lit("border")), F.lit(2)))
    order = ["shard", "border", "link", "doc_id"]
    ordered = staged(
        rows.withColumn("border", border)
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("place", F.monotonically_increasing_id())
        .withColumn("part", F.shiftright("place", 33)),
        "sharding",
    )
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = ordered.groupBy("part").agg(F.count("*").alias("n")).select("part", F.coalesce(before, F.lit(0)).alias("before"))
    rank = F.col("before") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1))
    return (
        ordered.join(F.broadcast(parts), "part")
        .withColumn("rank", rank)
        .withColumn("shard", F.expr(f"rank * {shards} div {max(total, 1)}").cast("int"))
        .withColumn("slot", F.col("rank") - F.expr(f"(shard * {total}L + {shards - 1}) div {shards}"))
        .drop("part", "place", "before", "rank", "border", "linked")
    )


def sharded_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its shard and its place there; equal texts are linked."""
    text = F.col("text")
    docs = read_table(spark, sf_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.when(text.isNotNull(), F.xxhash64(text, F.octet_length(text))).alias("link"),
    )
    return balanced_shards(docs).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
