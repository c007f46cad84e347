"""Quality rules by tokeniser fertility: how well a public vocabulary fits a text."""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.store import saved
from shelfwise.llm.textbytes import SPACE, blocks, mask_of, span_hashes, text_buffer, window_hashes, words_of
from shelfwise.tables import read_table

SYMBOL = mask_of(b"#*$%&|<>")
WINDOW = 8

# Values that no text of a script may leave, whatever the table holds: characters per token, share of tokens that are single
# bytes, and entropy of the tokens in bits relative to the most a text of that length can have.
BANDS = {
    "latin": ((1.2, 9.0), (0.0, 0.2), (0.3, 1.0)),
    "cyrillic": ((0.9, 9.0), (0.0, 0.3), (0.3, 1.0)),
    "cjk": ((0.3, 4.0), (0.0, 0.9), (0.3, 1.0)),
    "other": ((0.3, 9.0), (0.0, 0.95), (0.3, 1.0)),
}
SCRIPTS = list(BANDS)

# A text is unusual when a measure lies further from the median of texts of its kind than
# FENCE times their interquartile range.  The range counts as the given width at least.
FENCE = 2.5
LEAST_WIDTH = {"chars_per_token": 0.02, "byte_share": 0.08, "token_entropy": 0.02}
LEAST_TEXTS = 50

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_tokens", "n_byte_tokens"]
SCHEMA = ", ".join(["doc_id long", "lang string", *(f"{c} long" for c in COUNTS), "token_entropy double", "script string"])


@functools.lru_cache(maxsize=2)
def load_vocabulary(path: str):
    """The sentence-piece vocabulary in the file, and which of its ids stand for single bytes."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return model, np.array([model.is_byte(i) for i in range(model.vocab_size())])


def duplicate_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip(b" \t\n\x0b\x0c\r")]
    return len(lines) - len(set(lines))


def repeated_words(hashes: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """For each text, its words that lie in a window of eight words found twice or more in it."""
    n = len(texts) - 1
    windows = window_hashes(hashes, WINDOW)
    owner = np.repeat(np.arange(n), np.diff(texts))
    place = np.flatnonzero(owner[: len(windows)] == owner[WINDOW - 1 :]) if len(windows) else np.zeros(0, np.int64)
    keys = windows[place] ^ (owner[place].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    twice = np.zeros(len(place), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    change = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(change, place[twice], 1)
    np.add.at(change, place[twice] + WINDOW, -1)
    covered = np.concatenate(([0], np.cumsum(np.cumsum(change[:-1]) > 0)))
    return covered[texts[1:]] - covered[texts[:-1]]


def script_shares(data: np.ndarray, offsets: np.ndarray) -> list[str]:
    """The script of most letters of each text, by the first byte of each character."""
    kinds = np.zeros(256, np.int64)
    kinds[[*range(65, 91), *range(97, 123), *range(0xC3, 0xCA)]] = 1
    kinds[0xD0:0xD4] = 2
    kinds[0xE3:0xEE] = 3
    kinds[[*range(0xCA, 0xD0), *range(0xD4, 0xE3), *range(0xEE, 0xF5)]] = 4
    of = kinds[data[offsets[0] : offsets[-1]]]
    ends = offsets - offsets[0]
    totals = [np.concatenate(([0], np.cumsum(of == k)))[ends] for k in range(1, 5)]
    return [SCRIPTS[k] for k in np.stack([np.diff(t) for t in totals]).argmax(0)]


def token_measures(model, is_byte: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray, texts: np.ndarray) -> tuple:
    """Tokens, byte tokens and token entropy of each text.

    Pieces never cross white space, so each different word is tokenised once
    per block and its tokens are counted as often as the word occurs.
    """
    n = len(texts) - 1
    _, first, word = np.unique(hashes, return_index=True, return_inverse=True)
    raw = data.tobytes()
    pieces = model.encode([raw[a:b].decode("utf-8", "replace") for a, b in zip(starts[first].tolist(), ends[first].tolist())], num_threads=1)
    length = np.fromiter(map(len, pieces), np.int64, len(pieces))
    flat = np.fromiter((t for p in pieces for t in p), np.int64, int(length.sum()))
    begin = np.concatenate(([0], np.cumsum(length)))
    per_word = length[word]
    total = np.concatenate(([0], np.cumsum(per_word)))
    tokens = flat[np.repeat(begin[word] - total[:-1], per_word) + np.arange(total[-1])]
    bounds = total[texts]
    n_tokens = np.diff(bounds)
    n_bytes = np.diff(np.concatenate(([0], np.cumsum(is_byte[tokens])))[bounds])
    values, counts = np.unique(np.repeat(np.arange(n), n_tokens) * len(is_byte) + tokens, return_counts=True)
    weight = np.bincount(values // len(is_byte), weights=counts * np.log2(counts), minlength=n)
    entropy = np.where(n_tokens > 0, np.log2(np.maximum(n_tokens, 1)) - weight / np.maximum(n_tokens, 1), 0.0)
    return n_tokens, n_bytes, entropy


def measure_documents(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """One row per document with its word, line, symbol and token measures.

    Words are runs of characters other than ASCII white space.  Whole texts
    are measured; a null text has no words.  Every row is measured by itself,
    and an empty table gives no rows.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, is_byte = load_vocabulary(vocabulary_path)
        for batch in batches:
            data, offsets = text_buffer(batch.column("text"))
            columns: list[list] = [[] for _ in range(len(COUNTS) + 2)]
            for i, j in blocks(offsets):
                lo = offsets[i]
                part, at = data[lo : offsets[j]], offsets[i : j + 1] - lo
                starts, ends, texts = words_of(part, at, ~SPACE)
                hashes = span_hashes(part, starts, ends)
                chars = np.concatenate(([0], np.cumsum(~SPACE[part] & ((part & 0xC0) != 0x80))))
                symbols = np.concatenate(([0], np.cumsum(SYMBOL[part])))
                raw = part.tobytes()
                n_tokens, n_bytes, entropy = token_measures(model, is_byte, part, starts, ends, hashes, texts)
                for column, values in zip(
                    columns,
                    [
                        np.diff(texts),
                        np.diff(chars[at]),
                        np.diff(symbols[at]),
                        [duplicate_lines(raw[a:b]) for a, b in zip(at[:-1].tolist(), at[1:].tolist())],
                        repeated_words(hashes, texts),
                        n_tokens,
                        n_bytes,
                        entropy,
                        script_shares(part, at),
                    ],
                ):
                    column.extend(values)
            types = [*[pa.int64()] * len(COUNTS), pa.float64(), pa.string()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("lang"), *[pa.array(c, t) for c, t in zip(columns, types)]], names=["doc_id", "lang", *COUNTS, "token_entropy", "script"])

    lang = "coalesce(cast(lang as string), '') as lang" if "lang" in docs.columns else "'' as lang"
    return docs.selectExpr("cast(doc_id as bigint) as doc_id", lang, "text").mapInArrow(measure, SCHEMA)


def within_bands(bands: dict) -> Column:
    """Whether a measured text lies within its script's bands."""
    measures = [F.col("chars_per_token"), F.col("byte_share"), F.col("entropy_share")]
    verdict = F.lit(False)
    for script, limits in bands.items():
        inside = F.lit(True)
        for value, (low, high) in zip(measures, limits):
            inside = inside & value.between(low, high)
        verdict = F.when(F.col("script") == script, inside).otherwise(verdict)
    return verdict


def within_fences(measured: DataFrame) -> DataFrame:
    """``measured`` with the column usual: whether the measures are those of most texts of the same kind.

    Texts are of one kind when script, language and length (by powers of two
    of their tokens) agree, because all three move the measures.  A kind with
    under 50 texts is judged by script and length alone, and is usual if these
    are too few as well.  Medians and quartiles hold as long as most texts of
    a kind are clean.
    """
    measured = measured.withColumn("size_class", F.floor(F.log2(F.greatest("n_tokens", F.lit(1)))))
    out = measured
    for name, kind in (("near", ["script", "lang", "size_class"]), ("far", ["script", "size_class"])):
        quartiles = [F.percentile_approx(c, [0.25, 0.5, 0.75], 1000).alias(f"{name}_{c}") for c in LEAST_WIDTH]
        usual = measured.where("not base_failed").groupBy(*kind).agg(F.count("*").alias("texts"), *quartiles).where(F.col("texts") >= LEAST_TEXTS)
        out = out.join(F.broadcast(usual.drop("texts")), kind, "left")
    verdict = F.lit(True)
    for c, least in LEAST_WIDTH.items():
        q = F.coalesce(f"near_{c}", f"far_{c}")
        verdict = verdict & (F.abs(F.col(c) - q[1]) <= FENCE * F.greatest(q[2] - q[0], F.lit(least)))
    return out.select(*measured.columns, F.coalesce(verdict, F.lit(True)).alias("usual")).drop("size_class")


def judge_fertility(docs: DataFrame, vocabulary_path: str, bands: dict | None = None) -> DataFrame:
    """One row per document with its measures and the verdict.

    A text fails the base rules with under 20 words, or with over 30% of its
    words in repeated eight-word windows.  Others are kept when characters per
    token, the share of byte-fallback tokens and the token entropy lie in the
    bands of the text's main script and are usual among the given texts of its
    kind (see :func:`within_fences`).  A null or empty text fails.

    The measures are stored once, so texts are tokenised once.  A column lang
    is used if there is one.
    """
    tokens = F.greatest("n_tokens", F.lit(1))
    measured = (
        saved(measure_documents(docs, vocabulary_path), "fertility")
        .withColumn("chars_per_token", F.col("word_chars") / tokens)
        .withColumn("byte_share", F.col("n_byte_tokens") / tokens)
        .withColumn("entropy_share", F.col("token_entropy") / F.greatest(F.log2(F.least(tokens, F.lit(4096))), F.lit(1.0)))
        .withColumn("entropy_share", F.least("entropy_share", F.lit(1.0)))
        .withColumn("base_failed", (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words")))
    )
    return within_fences(measured).withColumn("kept", ~F.col("base_failed") & within_bands(bands or BANDS) & F.col("usual"))


def default_vocabulary() -> str:
    """The byte-fallback vocabulary of 32,000 pieces in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """The quality measures and verdict of every document."""
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judge_fertility(read_table(spark, root, "documents"), default_vocabulary()).select(*first, "script", "chars_per_token", "byte_share", "entropy_share")
