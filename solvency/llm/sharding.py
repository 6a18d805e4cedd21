"""Even shards that keep linked documents together.

Documents with equal texts are linked.  Balanced label propagation starts from
shards by hash: each group moves to the shard that holds most of it or, where it
doesn't fit there, to the one with most room.  Groups too large for any shard
fill one after another.  As links join only equal texts, one round settles every
group.  Unlinked documents, then whole small groups, make room and even out the
sizes.

Decisions are made on the large groups and on sums per shard and hash bucket,
tables whose sizes depend only on the number of shards, so no task ever orders a
whole shard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from solvency.session import run_path

#: Rows move in so many buckets per shard.
BUCKETS = 512
#: The share of a shard that large groups leave to others where they can, to even out its size.
SPARE = 0.05
#: What ties a document to its shard: nothing, its whole group, or part of a group too large to stay whole.
FREE, WHOLE, CUT = 0, 1, 2
BALANCING_ROUNDS = 4
#: Slots are numbered within parts of about so many rows.
ROWS_PER_PART = 100_000


def _saved(df: DataFrame, folder: str, name: str) -> DataFrame:
    """The rows written to shared storage: later steps don't depend on earlier executors."""
    df.write.parquet(f"{folder}/{name}")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/{name}")


def _bucket(salt: int):
    """Whole groups move as one, other documents by their ids."""
    unit = F.when(F.col("tie") == WHOLE, F.xxhash64("link")).otherwise(F.xxhash64("doc_id"))
    return F.pmod(F.xxhash64(unit, F.lit(salt)), F.lit(BUCKETS)).cast("int")


def _loads(state: DataFrame, shards: int) -> DataFrame:
    """Each shard's bytes and the mean over all shards; one row per shard."""
    every = state.sparkSession.range(shards).select(F.col("id").cast("int").alias("shard"))
    loads = state.groupBy("shard").agg(F.sum("size").alias("bytes"))
    return (F.broadcast(every).join(loads, "shard", "left").na.fill(0, ["bytes"])
            .withColumn("mean", F.sum("bytes").over(Window.partitionBy(F.lit(0))) / shards))


def place(groups: list[tuple[str, int, int]], shards: int, room: float) -> list[tuple[str, float, float, int, int]]:
    """Shards for groups of ``link``, bytes and preferred shard, the largest first.

    Returns ``link``, the part of the group from one share to another, its shard
    and its tie.  A group is cut only where no shard has room for all of it.
    """
    free, placed = [room] * shards, []
    for link, size, home in sorted(groups, key=lambda g: (-g[1], g[0])):
        if free[home] < size:
            home = max(range(shards), key=free.__getitem__)
        if free[home] >= size:
            free[home] -= size
            placed.append((link, 0.0, 1.0, home, WHOLE))
            continue
        done = 0.0
        for shard in sorted(range(shards), key=lambda i: -free[i]):
            part = min(size - done, free[shard])
            placed.append((link, done / size, (done + part) / size, shard, CUT))
            free[shard] -= part
            done += part
            if done >= size or free[shard] > 0:
                break
        placed[-1] = (*placed[-1][:2], 1.0, *placed[-1][3:])
    return placed


def propagate(base: DataFrame, shards: int, folder: str) -> DataFrame:
    """Moves linked documents to their groups' shards and adds ``tie``."""
    votes = base.where("link is not null").groupBy("link", "shard").agg(F.sum("size").alias("votes"), F.count("*").alias("n"))
    groups = votes.groupBy("link").agg(
        F.sum("votes").alias("bytes"), F.sum("n").alias("n"),
        F.max(F.struct("votes", F.xxhash64("link", "shard").alias("hash"), "shard")).alias("best"))
    groups = _saved(groups.where("n > 1").select("link", "bytes", F.col("best.shard").alias("home")), folder, "groups")
    mean = (base.agg(F.sum("size")).first()[0] or 0) / shards
    is_large = F.col("bytes") > mean / BUCKETS
    large = [tuple(g) for g in groups.where(is_large).collect()]
    room = max(mean * (1 - SPARE), sum(g[1] for g in large) / shards)
    places = base.sparkSession.createDataFrame(
        place(large, shards, room), "group string, from double, upto double, target int, held int")
    at = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    state = base.withColumn("at", at).join(F.broadcast(places), (F.col("link") == F.col("group")) & (
        F.col("at") >= F.col("from")) & (F.col("at") < F.col("upto")), "left")
    # Documents that are placed or have no text look for no group: a key of their own spreads them evenly.
    key = F.when(F.col("target").isNull() & F.col("link").isNotNull(), F.col("link")).otherwise(F.col("row").cast("string"))
    small = groups.where(~is_large).select(F.col("link").alias("key"), "home")
    return state.withColumn("key", key).join(small, "key", "left").select(
        *(c for c in base.columns if c != "shard"), F.coalesce("target", "home", "shard").alias("shard"),
        F.coalesce("held", F.when(F.col("home").isNotNull(), WHOLE), F.lit(FREE)).alias("tie"))


def balance(state: DataFrame, shards: int, salt: int) -> DataFrame:
    """One round: whole buckets go from shards above the mean to those below it."""
    loads = _loads(state, shards)
    units = (state.groupBy("shard", "tie", _bucket(salt).alias("bucket")).agg(F.sum("size").alias("weight"))
             .join(F.broadcast(loads), "shard").where("bytes > mean"))
    order = Window.partitionBy("shard").orderBy("tie", "weight", "bucket")
    given = units.withColumn("sum", F.sum("weight").over(order)).where("sum <= bytes - mean")
    everything = Window.partitionBy(F.lit(0))
    given = given.withColumn("at", (F.sum("weight").over(everything.orderBy("shard", "tie", "bucket"))
                                    - F.col("weight") / 2) / F.sum("weight").over(everything))
    need = loads.where("bytes < mean").withColumn("need", F.col("mean") - F.col("bytes"))
    need = need.withColumn("upto", F.sum("need").over(everything.orderBy("shard")) / F.sum("need").over(everything))
    need = need.withColumn("from", F.lag("upto", 1, 0.0).over(everything.orderBy("shard")))
    plan = (given.join(F.broadcast(need.select(F.col("shard").alias("target"), "from", "upto")),
                       F.col("at").between(F.col("from"), F.col("upto")))
            .groupBy("shard", "tie", "bucket").agg(F.min("target").alias("target")))
    return (state.withColumn("bucket", _bucket(salt)).join(F.broadcast(plan), ["shard", "tie", "bucket"], "left")
            .withColumn("shard", F.coalesce("target", "shard")).select(*state.columns))


def numbered(state: DataFrame, rows: int, shards: int) -> DataFrame:
    """Adds ``slot``, a gapless number from 0 within each shard."""
    parts = -(-rows // (ROWS_PER_PART * shards)) or 1
    parted = state.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(parts)).cast("int"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (parted.groupBy("shard", "part").count()
               .select("shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset")))
    place = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id", "row"))
    return parted.withColumn("place", place).join(offsets, ["shard", "part"]).withColumn(
        "slot", F.col("offset") + F.col("place") - 1)


def assign(docs: DataFrame, shards: int = 40) -> DataFrame:
    """Each document's shard and slot; the shards' sizes in bytes are near equal.

    A document's size is its text's UTF-8 bytes plus 16 for its id and length.
    A missing text has none and is linked with nothing; rows with equal ids stay
    rows of their own.  Columns: doc_id, size, text_crc32,
    law (``bytes``), shard, slot, and grown_shard (null: a further shard would
    change the shards of all).
    """
    folder = run_path(docs.sparkSession, "sharding")
    text = F.encode(F.coalesce(F.col("text").cast("string"), F.lit("")), "UTF-8")
    base = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), (F.length(text) + F.lit(16)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.when(F.col("text").isNotNull(), F.md5(text)).alias("link"),
        F.monotonically_increasing_id().alias("row"),
        F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(shards)).cast("int").alias("shard"))
    base = _saved(base, folder, "documents")
    rows = base.count()
    state = _saved(propagate(base, shards, folder), folder, "propagation")
    for n in range(BALANCING_ROUNDS):
        state = _saved(balance(state, shards, 100 + n), folder, f"balance-{n}")
    return numbered(state, rows, shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))
