"""Removal of long repeated passages with suffix arrays.

A passage of 400 bytes that occurs twice also shares every shorter piece, so
pieces chosen by content alone (anchors) find where repeats can be.  Only the
text around shared anchors is compared, with longest-previous-factor arrays.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.store import saved
from shelfwise.llm.textbytes import blocks, prefix_sums, span_values, text_buffer
from shelfwise.tables import read_table

CELL_SYMBOLS = 1_500_000
GROUP_PIECES = 4096


def suffix_order(symbols: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes that share their first ``length`` symbols with another one, in suffix order, with a name for those symbols.

    Prefix doubling: names of longer prefixes come from sorting pairs of names
    of shorter ones.  A suffix whose prefix is already unique has no match of
    the full length and leaves the sort.
    """
    n, done = len(symbols), 1
    name = np.unique(symbols, return_inverse=True)[1].astype(np.int64) + 1
    base = int(name.max(initial=0)) + 1
    # Pairs of small names still fit into one number and need no sorting.
    while done < length and base < 1 << 31:
        step = min(done, length - done)
        pair = name * base
        pair[: max(n - step, 0)] += name[step:]
        name, done, base = pair, done + step, base * base
    at = np.arange(n)
    while True:
        order = np.argsort(name)
        at, name = at[order], name[order]
        new = np.append(True, name[1:] != name[:-1])[: len(name)]
        single = new & np.append(new[1:], True)[: len(name)]
        at, name = at[~single], np.cumsum(new)[~single]
        if done == length or not len(at):
            return at, name
        step = min(done, length - done)
        names = np.zeros(n + step, np.int64)
        names[at] = name
        ahead = names[at + step]
        at, name = at[ahead > 0], (name * (n + 1) + ahead)[ahead > 0]
        done += step


def nearest_smaller(values: np.ndarray) -> np.ndarray:
    """For each place the nearest earlier place with a smaller value, or -1, by pointer jumping."""
    back = np.arange(-1, len(values) - 1)
    left = np.arange(len(values))
    while len(left := left[(back[left] >= 0) & (values[back[left]] > values[left])]):
        back[left] = back[back[left]]
    return back


def has_factor(symbols: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the longest previous factor, and where the longest later one, is ``length`` or more.

    The longest earlier match of a suffix is with the nearest suffix before or
    after it in suffix order that starts earlier in the text (the previous or
    next smaller position); the longest later match is with the nearest that
    starts later.
    """
    at, name = suffix_order(symbols, length)
    out = []
    for place in (at, -at):
        found = np.zeros(len(symbols), bool)
        above, below = nearest_smaller(place), len(at) - 1 - nearest_smaller(place[::-1])[::-1]
        for near, known in ((above, above >= 0), (below, below < len(at))):
            found[at[known][name[known] == name[near[known]]]] = True
        out.append(found)
    return out[0], out[1]


def anchor_positions(sums: np.ndarray, offsets: np.ndarray, length: int, anchor: int) -> np.ndarray:
    """Positions of the pieces of ``anchor`` bytes that have the smallest hash in some passage of ``length`` bytes.

    The choice depends on the passage alone, so equal passages share an anchor
    at the same place.
    """
    n, span = len(sums) - 1, length - anchor + 1
    if n < length:
        return np.zeros(0, np.int64)
    at = np.arange(n - anchor + 1)
    least = (span_values(sums, at, at + anchor) & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
    width = 1
    while width < span:
        step = min(width, span - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    inside = np.zeros(len(least), bool)
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        inside[a : max(a, b - length + 1)] = True
    chosen = (least[inside] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    return chosen[np.append(True, chosen[1:] != chosen[:-1])] if len(chosen) else chosen


def _anchors(docs: DataFrame, length: int, anchor: int) -> DataFrame:
    """(row_key, at, piece, around): every anchor with hashes of itself and of all passages around it."""
    reach = length - anchor

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffer(batch.column("text"))
            keys = batch.column("row_key").to_numpy()
            for i, j in blocks(offsets):
                bounds = offsets[i : j + 1] - offsets[i]
                sums = prefix_sums(data[offsets[i] : offsets[j]])
                at = anchor_positions(sums, bounds, length, anchor)
                doc = np.searchsorted(bounds, at, "right") - 1
                low, high = np.maximum(at - reach, bounds[doc]), np.minimum(at + length, bounds[doc + 1])
                around = span_values(sums, low, high) ^ (at - low).astype(np.uint64)
                columns = [keys[i:j][doc], (at - bounds[doc]).astype(np.int32), span_values(sums, at, at + anchor).view(np.int64), around.view(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["row_key", "at", "piece", "around"])

    return docs.mapInArrow(find, "row_key long, at int, piece long, around long")


def _surroundings(docs: DataFrame, wanted: DataFrame, length: int, anchor: int) -> DataFrame:
    """The wanted anchors with a digest of themselves and the bytes on both sides."""
    reach = length - anchor
    names = ["row_key", "at", "piece", "around", "many", "left", "middle", "right"]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.bool_(), pa.binary(), pa.binary(), pa.binary()]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, text, anchors in zip(batch.column("row_key").to_pylist(), batch.column("text"), batch.column("anchors")):
                raw = text.as_buffer()
                for x in anchors.as_py():
                    at = x["at"]
                    middle = hashlib.blake2b(raw[at : at + anchor], digest_size=16).digest()
                    sides = bytes(raw[max(0, at - reach) : at]), middle, bytes(raw[at + anchor : at + length])
                    rows.append((key, at, x["piece"], x["around"], x["many"], *sides))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 8, types)], names=names)

    per_text = wanted.groupBy("row_key").agg(F.collect_list(F.struct("at", "piece", "around", "many")).alias("anchors"))
    schema = "row_key long, at int, piece long, around long, many boolean, left binary, middle binary, right binary"
    return docs.join(per_text, "row_key").select("row_key", "text", "anchors").mapInArrow(cut, schema)


def repeated_starts(left: list[bytes], middle: list[bytes], right: list[bytes], reach: int, earlier: bool) -> list[list[tuple[int, int]]]:
    """For each anchor the runs (first, last) of starts, relative to it, of repeated passages around it.

    The anchor counts as one symbol, and a symbol of its own follows each
    piece of text, so a match of ``reach`` + 1 symbols is a whole repeated
    passage.  ``earlier`` asks for passages with an earlier match only.
    """
    _, names = np.unique(np.frombuffer(b"".join(middle), "V16"), return_inverse=True)
    ends = np.cumsum(np.array([[len(a), 1, len(b), 1] for a, b in zip(left, right)]).ravel()).reshape(-1, 4)
    symbols = np.frombuffer(b"".join(x for a, b in zip(left, right) for x in (a, b"\0", b, b"\0")), np.uint8).astype(np.int64)
    symbols[ends[:, 0]] = 256 + names
    symbols[ends[:, 2]] = 256 + len(left) + np.arange(len(left))
    before, after = has_factor(symbols, reach + 1)
    hit = np.flatnonzero(before if earlier else before | after)
    owner = np.searchsorted(ends[:, 3], hit, "right")
    first = np.flatnonzero(np.append(True, (hit[1:] != hit[:-1] + 1) | (owner[1:] != owner[:-1]))[: len(hit)])
    last = np.append(first[1:], len(hit))[: len(first)] - 1
    at = hit - ends[owner, 0]
    out: list[list[tuple[int, int]]] = [[] for _ in left]
    for k, a, b in zip(owner[first].tolist(), at[first].tolist(), at[last].tolist()):
        out[k].append((a, b))
    return out


RUNS = "piece long, around long, runs array<struct<low: int, high: int>>"


def _compared(pieces: DataFrame, reach: int, earlier: bool) -> DataFrame:
    """Repeated starts by suffix order, over cells of bounded size that hold all surroundings of an anchor."""
    cells = 12 + 2 * pieces.count() * (2 * reach + 2) // CELL_SYMBOLS
    runs = pa.list_(pa.struct([("low", pa.int32()), ("high", pa.int32())]))

    def compare(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by([("row_key", "ascending"), ("at", "ascending")])
        found = repeated_starts(*(cell.column(c).to_pylist() for c in ("left", "middle", "right")), reach, earlier)
        return pa.table({"piece": cell.column("piece"), "around": cell.column("around"), "runs": pa.array([[{"low": a, "high": b} for a, b in x] for x in found], runs)})

    return pieces.withColumn("cell", F.pmod(F.xxhash64("piece"), F.lit(cells))).groupBy("cell").applyInArrow(compare, RUNS)


def _halved(pieces: DataFrame, reach: int, earlier: bool) -> DataFrame:
    """The same for anchors with too many different surroundings for one task.

    The range of starts around the anchor is halved again and again.  At each
    step a surrounding has a core, which every passage of the range holds, and
    an extent, which all of them make up.  Equal extents repeat as a whole and
    one of them goes on for all; a surrounding whose core no other extent
    shares is settled.  So each step moves a surrounding once or twice, and
    the number of steps is the logarithm of the range.
    """
    found = pieces.select("piece", "around").limit(0).selectExpr("piece", "around", "0 as low", "0 as high")
    alive = pieces.selectExpr("piece", "around", "struct(row_key, at) as place", "middle", "concat(left, right) as text", "length(left) as before", f"-{reach} as a", "0 as b")
    while not alive.isEmpty():
        ranged = alive.withColumns({"low": F.expr("greatest(a, -before)"), "high": F.expr(f"least(b, length(text) - {reach} - before)")}).where("low <= high")
        keyed = ranged.withColumns(
            {
                "core": F.expr(f"concat(middle, substring(text, b + before + 1, a + {reach} - b))"),
                "extent": F.expr(f"substring(text, low + before + 1, high + {reach} - low)"),
            }
        )
        group = ["piece", "a", "core", "low", "high", "extent"]
        extents = saved(keyed.groupBy(*group).agg(F.count("*").alias("n"), F.min(F.struct("place", "around", "middle", "text", "before", "b")).alias("one")), "extents")
        same = keyed.join(extents.where("n > 1").select(*group, F.col("one.place").alias("first")), group)
        same = same.where("place != first") if earlier else same
        found = found.union(saved(same.select("piece", "around", "low", "high"), "found"))
        shared = saved(extents.groupBy("piece", "a", "core").count().where("count > 1").drop("count"), "shared-cores")
        alive = saved(
            extents.where("a < one.b")
            .join(shared, ["piece", "a", "core"])
            .selectExpr("piece", "one.*", "a", "(a + one.b - 1) div 2 as middle_start")
            .selectExpr("piece", "around", "place", "middle", "text", "before", "explode(array(struct(a, int(middle_start) as b), struct(int(middle_start + 1) as a, b))) as half")
            .selectExpr("piece", "around", "place", "middle", "text", "before", "half.a", "half.b"),
            "halves",
        )
    return found.groupBy("piece", "around").agg(F.collect_list(F.struct("low", "high")).alias("runs"))


def _without(docs: DataFrame, length: int) -> DataFrame:
    """The documents without the passages that begin at ``starts``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            sizes, removed, spans, kept = [], [], [], []
            for text, starts in zip(batch.column("text"), batch.column("starts")):
                raw = text.as_buffer()
                runs: list[list[int]] = []
                for low, high in sorted((max(x["low"], 0), min(x["high"], len(raw) - length)) for x in starts.as_py() or []):
                    if low > high:
                        continue
                    if runs and low <= runs[-1][1]:
                        runs[-1][1] = max(runs[-1][1], high + length)
                    else:
                        runs.append([low, high + length])
                edges = [0, *(x for run in runs for x in run), len(raw)]
                sizes.append(len(raw))
                removed.append(sum(b - a for a, b in runs))
                spans.append([{"start": a, "end": b} for a, b in runs])
                kept.append(b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2])))
            columns = [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, spans_type), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_bytes", "n_removed", "spans", "kept_text"])

    return docs.mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, spans array<struct<start: long, end: long>>, kept_text binary")


def remove_repeats(docs: DataFrame, length: int = 400, keep: str = "first", anchor: int = 304) -> DataFrame:
    """Documents without the passages of ``length`` bytes or more that occur more than once.

    Texts are compared as UTF-8 bytes; matches never cross documents but may
    lie in one document and may overlap.  With ``keep="first"`` the first
    occurrence stays (the order of documents is that of a hash of id and text)
    and later ones go; with ``keep="none"`` every byte of a repeated passage
    goes.  Everything is judged on the input, not on what is left.

    Null texts are empty, and texts under ``length`` bytes stay whole.  Rows
    that repeat another row are copies of it: with ``"first"`` the row order
    cannot tell them apart, so all of them are treated like the first.  An
    empty table gives no rows, and extra columns are ignored.

    Columns: doc_id, n_bytes, n_removed, spans (array of start and end in
    bytes), kept_text (binary: what is left, which may cut a character).
    """
    reach, earlier = length - anchor, keep == "first"
    keyed = docs.selectExpr("cast(doc_id as bigint) as doc_id", "coalesce(text, '') as text").withColumn("row_key", F.xxhash64("doc_id", "text"))
    anchors = _anchors(keyed.select("row_key", "text"), length, anchor)
    # Stored first, so both sides of the join come straight from a shuffle and a piece with very many anchors can be split.
    shared = saved(anchors.groupBy("piece").count().where("count > 1").select("piece"), "shared-pieces")
    repeated = saved(anchors.join(shared, "piece"), "anchors")
    groups = saved(
        repeated.groupBy("piece", "around").agg(F.count("*").alias("n"), F.min(F.struct("row_key", "at")).alias("first")), "surroundings"
    )
    kinds = saved(groups.groupBy("piece").agg(F.count("*").alias("kinds")).where("kinds > 1"), "kinds")
    wanted = groups.join(kinds, "piece").selectExpr("first.row_key", "first.at", "piece", "around", f"kinds > {GROUP_PIECES} as many")
    pieces = saved(_surroundings(keyed.select("row_key", "text"), wanted, length, anchor), "pieces")
    starts = _compared(pieces.where("not many"), reach, earlier).union(_halved(pieces.where("many"), reach, earlier))
    # Where all surroundings of an anchor repeat, so do all passages around it.
    whole = repeated.join(groups.where("n > 1").select("piece", "around", "first"), ["piece", "around"])
    whole = whole.where("struct(row_key, at) != first") if earlier else whole
    partly = groups.where("true" if earlier else "n = 1").join(starts, ["piece", "around"]).selectExpr("first.row_key", "first.at", "runs")
    spans = whole.selectExpr("row_key", f"at - {reach} as low", "at as high").union(
        partly.select("row_key", "at", F.explode("runs").alias("run")).selectExpr("row_key", "at + run.low", "at + run.high")
    )
    per_text = spans.groupBy("row_key").agg(F.collect_set(F.struct("low", "high")).alias("starts"))
    return _without(keyed.join(per_text, "row_key", "left").select("doc_id", "text", "starts"), length)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """All documents without any passage of 400 bytes that occurs more than once."""
    return remove_repeats(read_table(spark, root, "documents"), 400, keep="none").selectExpr(
        "doc_id", "n_bytes", "n_removed", "cast(size(spans) as bigint) as n_spans", "sha2(kept_text, 256) as kept_sha256"
    )
