"""Cost-balanced packing of tokenised documents into training sequences of a fixed length."""

from __future__ import annotations

import base64
import functools
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from shelfwise.tables import read_table

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Runs of Unicode white space that are too long for the split pattern, which backtracks over them.
LONG_RUN = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")
WHOLE = r"(?s).+"
TAILS_PER_GROUP = 2048
END_ID = 0
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


@functools.lru_cache(maxsize=2)
def load_ranks(path: str, pattern: str = SPLIT_PATTERN):
    """The byte-level BPE tokenizer whose ranks the file lists; ``pattern`` cuts a text into the pieces it merges."""
    import tiktoken

    with open(path, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens=SPECIAL_TOKENS)


def token_ids(ranks_path: str, text: str) -> np.ndarray:
    """The ids of a text of any length.

    A very long run of white space is encoded by itself.  Its last character
    goes to what follows, as the split pattern would have it, unless that is a
    special token.
    """
    tokenizer = load_ranks(ranks_path)
    ids, at = [], 0
    for run in LONG_RUN.finditer(text):
        end = run.end() - (run.end() < len(text) and not text.startswith(tuple(SPECIAL_TOKENS), run.end()))
        ids.append(tokenizer.encode_to_numpy(text[at : run.start()], allowed_special="all"))
        ids.append(load_ranks(ranks_path, WHOLE).encode_to_numpy(text[run.start() : end], allowed_special="all"))
        at = end
    return np.concatenate([*ids, tokenizer.encode_to_numpy(text[at:], allowed_special="all")])


def attention_cost(length: float, sequence: int) -> float:
    """Work of a piece: linear layers plus attention within the piece, in token units."""
    return length + length * length / sequence


def balance(lengths: list[int], sequence: int) -> list[tuple[int, int, int, int, int]]:
    """Places pieces so that sequences cost about the same and are full.

    Longest first, each piece goes to the cheapest sequence with room for it.
    A piece that fits nowhere whole fills the roomiest sequence, and what is
    left of it is placed next.  There are only as many sequences as the tokens
    need, so under one sequence in all is padding.
    Returns (piece, start in the piece, length, sequence, offset) tuples.
    """
    count = -(-sum(lengths) // sequence)
    room, cost = np.full(count, sequence), np.zeros(count)
    placed = []
    for piece in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        start = 0
        while start < lengths[piece]:
            rest = lengths[piece] - start
            at = int(np.where(room >= rest, cost, np.inf).argmin())
            if room[at] < rest:
                at = int(room.argmax())
            take = min(rest, int(room[at]))
            placed.append((piece, start, take, at, sequence - int(room[at])))
            room[at] -= take
            cost[at] += attention_cost(take, sequence)
            start += take
    return placed


def pack_documents(docs: DataFrame, ranks_path: str, sequence: int = 1024) -> DataFrame:
    """One row per piece of a document in a packed sequence.

    Each document's ids are followed by one end id.  Whole sequences are cut
    off its front; the remaining tails are packed by :func:`balance` in groups
    of 2,048 within each input partition, so nothing is shuffled and a lost
    task repeats only its own partition.  Padding is under one sequence per
    group.  The string ``<|endoftext|>`` in a text is the vocabulary's one id for it.

    A null or empty text is the end id alone.  Repeated rows are packed
    separately; a null doc_id stays null.  An empty table gives no rows, and
    extra columns are ignored.

    Columns: doc_id, start (ids of the document before the piece), length,
    ids_crc32 (of the ids as little-endian 32-bit values), doc_tokens,
    sequence_id, offset (in the sequence).
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = TaskContext.get().partitionId() << 36
        rows: list[tuple] = []
        tails: list[tuple] = []

        def close_group() -> None:
            nonlocal next_id
            for i, start, length, at, offset in balance([len(t[1]) for t in tails], sequence):
                doc, ids, before, total = tails[i]
                rows.append((doc, before + start, length, zlib.crc32(ids[start : start + length].tobytes()), total, next_id + at, offset))
            next_id += -(-sum(len(t[1]) for t in tails) // sequence)
            tails.clear()

        def flush() -> pa.RecordBatch:
            names = [x.split()[0] for x in SCHEMA.split(", ")]
            out = pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * len(names))], names=names)
            rows.clear()
            return out

        for batch in batches:
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = np.append(token_ids(ranks_path, text.as_py() or ""), END_ID).astype("<u4")
                full = len(ids) // sequence * sequence
                for start in range(0, full, sequence):
                    rows.append((doc, start, sequence, zlib.crc32(ids[start : start + sequence].tobytes()), len(ids), next_id, 0))
                    next_id += 1
                if full < len(ids):
                    tails.append((doc, ids[full:].copy(), full, len(ids)))
                if len(tails) == TAILS_PER_GROUP:
                    close_group()
            yield flush()
        close_group()
        yield flush()

    return docs.selectExpr("cast(doc_id as bigint) as doc_id", "text").mapInArrow(pack, SCHEMA)


def default_ranks() -> str:
    """The rank file of the 50,257-entry byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 1,024 ids."""
    return pack_documents(read_table(spark, root, "documents"), default_ranks())
