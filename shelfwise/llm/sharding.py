"""K-d tree sharding: documents split into shards of near-equal bytes that are compact in their metadata."""

from __future__ import annotations

import bisect
import functools
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.store import saved, utf8_size
from shelfwise.tables import read_table

DIGIT_BITS = 12
DIGITS = 3
LARGE_PART = 8
SPARE_POINTS = 32
ROWS_PER_RANGE = 20_000


def shard_documents(docs: DataFrame, shards: int = 16, dimensions: dict[str, str] | None = None) -> DataFrame:
    """One row per document with its shard and its slot in the shard.

    ``dimensions`` names numeric metadata expressions over the documents; by
    default the logarithm of the size, the share of non-ASCII bytes and the
    mean line length.  A point of the tree is one distinct text, weighted by
    the bytes of all its copies, so copies stay together; only a text whose
    copies do not fit into one shard is spread over several points.  Every inner
    node is cut at the exact weighted quantile of its widest dimension, found by
    three passes of digit histograms, so that only counts travel and no row is
    sorted.  Texts of over 1/8 of a shard are few; they are dealt to the two
    sides first.  At last some points change shards to even out what is left.

    ``shards`` may be any number: a node with an odd number of leaves is cut
    in that proportion.  A null text is empty and has size 1, like an empty
    one.  Repeated rows are separate rows with separate slots.  An empty table
    gives no rows.  Extra columns are ignored.

    Columns: doc_id, size (UTF-8 bytes + 1), text_crc32, shard, slot (from 0
    without gaps in each shard).
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    dimensions = dimensions or {
        "log_size": "ln(octet_length(text) + 1)",
        "non_ascii": "1 - char_length(text) / (octet_length(text) + 1)",
        "line_length": "ln(octet_length(text) / (1 + char_length(text) - char_length(replace(text, '\\n', ''))) + 1)",
    }
    names = [f"d{i}" for i in range(len(dimensions))]
    rows = saved(
        docs.select("doc_id", text.alias("text"))
        .select(
            "doc_id",
            (utf8_size(F.col("text")) + 1).alias("size"),
            F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
            F.xxhash64("text").alias("point"),
            *[F.expr(e).cast("double").alias(n) for n, e in zip(names, dimensions.values())],
        )
        .withColumn("row", F.monotonically_increasing_id()),
        "shard-rows",
    )
    total = rows.agg(F.sum("size")).first()[0]
    if total is None:
        return rows.select("doc_id", "size", "text_crc32", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))
    fair = total / shards
    weights = rows.groupBy("point").agg(F.sum("size").alias("w"), F.count("*").alias("copies"), *[F.min(n).alias(n) for n in names])
    weights = weights.withColumn("parts", F.least(F.ceil(F.col("w") / fair), "copies").cast("int"))
    points = (
        weights.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("point", "part", "parts", (F.col("w") / F.col("parts")).alias("w"), *names)
        .withColumn("tie", F.xxhash64("point", "part").bitwiseAND((1 << 16) - 1))
    )
    leaf = _levelled(_cut_points(points, names, shards, fair / LARGE_PART), fair)
    whole = rows.join(leaf.where("parts = 1").select("point", "shard"), "point")
    # Copies of a heavy text are dealt to its parts in turn.
    spread = _numbered(rows.join(leaf.where("parts > 1").select("point", "parts").distinct(), "point"), "point").withColumn("part", F.expr("int(slot % parts)"))
    dealt = spread.join(leaf.select("point", "part", "shard"), ["point", "part"])
    columns = ["row", "doc_id", "size", "text_crc32", "shard"]
    placed = saved(whole.select(*columns).union(dealt.select(*columns)), "shard-placed")
    return _numbered(placed, "shard").select("doc_id", "size", "text_crc32", "shard", "slot")


def _key(dimension: str, lo: float, hi: float) -> F.Column:
    """A 36-bit order key: 20 bits of the scaled coordinate, then 16 of a hash of the text."""
    scaled = F.floor((F.col(dimension) - lo) / max(hi - lo, 1e-12) * ((1 << 20) - 1))
    return F.shiftleft(scaled.cast("long"), 16) + F.col("tie")


def _either(conditions: list[F.Column]) -> F.Column:
    return functools.reduce(lambda a, b: a | b, conditions)


def dealt(weights: list[float], room: list[float]) -> tuple[list[int], list[float]]:
    """The side of each weight, largest first to where more room is left, and the room that remains."""
    sides, room = [0] * len(weights), list(room)
    for k in sorted(range(len(weights)), key=lambda k: -weights[k]):
        sides[k] = int(room[1] > room[0])
        room[sides[k]] -= weights[k]
    return sides, room


def _cut_points(points: DataFrame, names: list[str], shards: int, large: float) -> DataFrame:
    """The points with the shard of their leaf; the tree is cut level by level.

    A node is named by the first shard of its subtree.  Points above the weight
    ``large``, of which a shard holds eight at most, come to the driver.
    """
    limits = [f(n).alias(f"{k}_{n}") for n in names for k, f in (("lo", F.min), ("hi", F.max))]
    spread = points.agg(*limits).first()
    whole = {n: max(spread[f"hi_{n}"] - spread[f"lo_{n}"], 1e-12) for n in names}
    leaves = {0: shards}
    points = points.withColumn("shard", F.lit(0))
    while max(leaves.values()) > 1:
        keys, target, prefix = F.lit(None).cast("long"), {}, {}
        for r in points.groupBy("shard").agg(F.sum("w").alias("w"), *limits).collect():
            node = r["shard"]
            if leaves[node] > 1:
                widest = max(names, key=lambda n: (r[f"hi_{n}"] - r[f"lo_{n}"]) / whole[n])
                keys = F.when(F.col("shard") == node, _key(widest, r[f"lo_{widest}"], r[f"hi_{widest}"])).otherwise(keys)
                target[node], prefix[node] = r["w"] * (leaves[node] // 2) / leaves[node], 0
        keyed = saved(points.withColumn("key", keys), "shard-level")
        big: dict[int, list] = {}
        for r in keyed.where((F.col("w") > large) & F.col("key").isNotNull()).select("shard", "key", "point", "part", "w").orderBy("key", "point", "part").collect():
            big.setdefault(r["shard"], []).append(r)
        to_left = []
        for node, rows in big.items():
            weight = target[node] * leaves[node] / (leaves[node] // 2)
            sides, room = dealt([r["w"] for r in rows], [target[node], weight - target[node]])
            to_left += [(r["point"], r["part"]) for r, side in zip(rows, sides) if side == 0]
            target[node] = room[0]
        for d in range(DIGITS - 1, -1, -1):
            inside = _either([(F.col("shard") == node) & (F.shiftright("key", DIGIT_BITS * (d + 1)) == p) for node, p in prefix.items()])
            digit = F.shiftright("key", DIGIT_BITS * d).bitwiseAND((1 << DIGIT_BITS) - 1)
            counts: dict[int, list] = {node: [(0, 0)] for node in prefix}
            for r in keyed.where(inside & (F.col("w") <= large)).groupBy("shard", digit.alias("digit")).agg(F.sum("w").alias("w")).collect():
                counts[r["shard"]].append((r["digit"], r["w"]))
            for node, bins in counts.items():
                bins.sort()
                for value, w in bins:
                    if target[node] <= w or value == bins[-1][0]:
                        break
                    target[node] -= w
                # The last digit names one point, which goes to the side that leaves the cut nearer to its target.
                prefix[node] = (prefix[node] << DIGIT_BITS) + value - (d == 0 and target[node] <= w / 2)
        left = F.lit(False)
        for node, threshold in prefix.items():
            left = F.when(F.col("shard") == node, F.col("key") <= threshold).otherwise(left)
        if big:
            chosen = [(F.col("point") == p) & (F.col("part") == q) for p, q in to_left]
            left = F.when(F.col("w") > large, _either(chosen) if chosen else F.lit(False)).otherwise(left)
        moves = F.lit(0)
        for node in prefix:
            half = leaves[node] // 2
            leaves |= {node: half, node + half: leaves[node] - half}
            moves = F.when((F.col("shard") == node) & ~left, half).otherwise(moves)
        points = keyed.withColumn("shard", F.col("shard") + moves).drop("key")
    return points


def levelling_moves(loads: dict[int, float], spare: dict[int, list[tuple[float, int]]], close: float) -> dict[int, int]:
    """Which spare points (weight, number) change shards so that all loads are within ``close``, as far as they allow.

    Each step evens out two shards, one of them the fullest or the emptiest: one
    point moves, or two are exchanged, whose weight comes nearest to half of the
    difference.
    """
    loads, spare, moves = dict(loads), {k: sorted(spare.get(k, [])) for k in loads}, {}

    def exchange(full: int, empty: int) -> tuple | None:
        gap, found = loads[full] - loads[empty], None
        nearest = gap / 2
        for one in spare[full]:
            k = bisect.bisect(spare[empty], (one[0] - gap / 2, 0))
            for other in (None, *spare[empty][max(k - 1, 0) : k + 1]):
                off = abs(one[0] - (other[0] if other else 0) - gap / 2)
                if off < nearest:
                    nearest, found = off, ((one, full, empty), (other, empty, full))
        return found

    for _ in range(100 * len(loads)):
        order = sorted(loads, key=loads.__getitem__)
        if loads[order[-1]] - loads[order[0]] <= close:
            break
        pairs = [(order[-1], k) for k in order[:-1]] + [(k, order[0]) for k in order[:0:-1]]
        found = next(filter(None, (exchange(*pair) for pair in pairs)), None)
        if not found:
            break
        for point, source, goal in found:
            if point:
                spare[source].remove(point)
                bisect.insort(spare[goal], point)
                loads[source] -= point[0]
                loads[goal] += point[0]
                moves[point[1]] = goal
    return moves


def _levelled(points: DataFrame, fair: float) -> DataFrame:
    """The points with some moved to other shards; up to 32 of each shard and order of magnitude are on offer."""
    points = saved(points, "shard-leaves")
    loads = {r["shard"]: r["w"] for r in points.groupBy("shard").agg(F.sum("w").alias("w")).collect()}
    ranked = points.selectExpr("shard", "point", "part", "w", "row_number() over (partition by shard, int(log2(w)) order by tie, point, part) as place")
    offered = ranked.where(F.col("place") <= SPARE_POINTS).orderBy("shard", "w", "point", "part").collect()
    spare: dict[int, list[tuple[float, int]]] = {}
    for k, r in enumerate(offered):
        spare.setdefault(r["shard"], []).append((r["w"], k))
    moves = levelling_moves(loads, spare, fair / 1000)
    if not moves:
        return points
    moved = points.sparkSession.createDataFrame([(offered[k]["point"], offered[k]["part"], goal) for k, goal in moves.items()], "point long, part int, goal int")
    return points.join(F.broadcast(moved), ["point", "part"], "left").withColumn("shard", F.coalesce("goal", "shard")).drop("goal")


def _numbered(rows: DataFrame, group: str) -> DataFrame:
    """``rows`` with a slot, counted from 0 in each group, in ranges of bounded size instead of one task per group."""
    ranges = max(1, math.ceil(rows.count() / ROWS_PER_RANGE))
    dealt = rows.withColumn("range", F.pmod(F.xxhash64("row"), F.lit(ranges)).cast("int"))
    before = dealt.groupBy(group, "range").count().selectExpr(group, "range", f"sum(count) over (partition by {group} order by range) - count as before")
    numbered = dealt.selectExpr("*", f"row_number() over (partition by {group}, range order by row) - 1 as place")
    return numbered.join(before, [group, "range"]).withColumn("slot", F.expr("cast(before + place as bigint)")).drop("range", "before", "place")


def balanced_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 16 shards of near-equal bytes."""
    return shard_documents(read_table(spark, root, "documents"), 16).selectExpr(
        "doc_id", "size", "text_crc32", "'bytes' as law", "shard", "slot", "cast(null as int) as grown_shard"
    )
