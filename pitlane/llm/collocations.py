"""Phrases whose words belong together, counted without loss in quotient filters.

A phrase is two or three neighbouring words. A corpus has nearly as many
different ones as words, so they are counted in a compact form: each word has a
number of a few bytes, a phrase is its numbers side by side, and an invertible
step spreads these keys evenly. The first bits of a key, its quotient, say in
which part of the filter it lies; the part holds the remainders, sorted, each
with a counter. Every block of text fills a filter of its own; parts with the
same quotient are then merged. Nothing is rounded or left out, so the counts
are exact.

Numbers are cut from hashes of the words, so no task needs a dictionary. The few
words that would share a number with a frequent one are found beforehand.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitlane.llm.text_blocks import LOWER, Texts, Words, blocks, hash_spans, mix, texts_of, words_of
from pitlane.operators.sizing import local_if_small
from pitlane.session import fresh_folder, ship_package

MIN_COUNT = 10
#: A phrase goes if a longer one has at least this percentage of its occurrences.
ABSORBED_PERCENT = 50
TOP_PHRASES = 2000
RANK_SHARES = 64
NO_LANGUAGE = "und"

BLANK = np.isin(np.arange(256), [0x20, 0x09])
ENDS_PIECE = np.isin(np.arange(256), np.frombuffer(b".,;:!?\n\x0b\x0c\r", np.uint8))
WORD = ~(BLANK | ENDS_PIECE)

#: Text bytes whose phrases are counted together, and phrases per merged part of the filter.
FILTER_BYTES = 12 << 20
PART_KEYS = 1 << 20
#: At most so many words are expected to need a number of their own; more make the numbers a byte longer.
MAX_EXCEPTIONS = 1 << 14


def words_with_language(texts: Texts, languages: pa.Array, seed: int) -> tuple[Words, np.ndarray]:
    """The words of some texts, hashed with their language, and whether each stands in the piece of the word before it."""
    words = words_of(texts, WORD, lower=True)
    name = texts_of(languages)
    words.hashes = mix(words.hashes + hash_spans(name.data, name.bounds[:-1], name.bounds[1:], seed + 1)[words.text])
    piece = np.cumsum(ENDS_PIECE[texts.data], dtype=np.int64)[words.start]
    follows = np.zeros(len(words), bool)
    follows[1:] = (words.text[1:] == words.text[:-1]) & (piece[1:] == piece[:-1])
    return words, follows


def spans_as_strings(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """The byte spans ``data[start:end]`` as an Arrow array."""
    bounds = np.append(0, np.cumsum(end - start))
    at = np.arange(bounds[-1]) + np.repeat(start - bounds[:-1], end - start)
    return pa.LargeStringArray.from_buffers(len(start), pa.py_buffer(bounds), pa.py_buffer(data[at])).cast(pa.string())


def count_words(docs: DataFrame, seed: int) -> DataFrame:
    """Every word of every language: (lang, word, hash, n)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in blocks(batches, "text"):
            texts, languages = texts_of(part.column("text")), part.column("lang")
            words, _ = words_with_language(texts, languages, seed)
            hashes, first, n = np.unique(words.hashes, return_index=True, return_counts=True)
            names = spans_as_strings(LOWER[texts.data], words.start[first], words.end[first])
            yield pa.record_batch(
                [languages.take(pa.array(words.text[first])), names, pa.array(hashes.view(np.int64)), pa.array(n)],
                ["lang", "word", "hash", "n"],
            )

    found = docs.mapInArrow(run, "lang string, word string, hash bigint, n bigint")
    return found.groupBy("lang", "word", "hash").agg(F.sum("n").alias("n"))


def number_of(hashes: np.ndarray, width: int, exceptions: dict[str, np.ndarray]) -> np.ndarray:
    """Word numbers of ``width`` bytes: a one and the first bits of the hash, or what ``exceptions`` says."""
    out = (hashes >> np.uint64(65 - 8 * width)) | np.uint64(1 << (8 * width - 1))
    known = exceptions["hash"]
    if len(known):
        at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
        out = np.where(known[at] == hashes, exceptions["number"][at], out)
    return out


def spread(numbers: list[np.ndarray], width: int) -> np.ndarray:
    """What to exclusive-or with a phrase's first number: a hash of the others, so the same call also takes it back."""
    mixed = np.zeros(len(numbers[0]), np.uint64)
    for n in numbers[1:]:
        mixed = mix(mixed + n + np.uint64(1))
    return mixed >> np.uint64(64 - 8 * width)


def sorted_counts(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different rows of ``keys`` (low and high 64 bits) in order, with the sums of their counts."""
    low, high = keys[:, 0], keys[:, 1]
    order = np.lexsort((low, high)) if high.any() else np.argsort(low)
    low, high = low[order], high[order]
    new = np.flatnonzero(np.append(True, (low[1:] != low[:-1]) | (high[1:] != high[:-1]))[: len(low)])
    sums = np.add.reduceat(counts[order], new) if len(new) else counts[:0]
    return np.stack([low[new], high[new]], 1), sums


def packed(numbers: list[np.ndarray], width: int) -> np.ndarray:
    """The numbers of phrases side by side in 128-bit keys, the first one on top."""
    out = np.zeros((len(numbers[0]), 16), np.uint8)
    for k, n in enumerate(reversed(numbers)):
        out[:, k * width : (k + 1) * width] = np.ascontiguousarray(n).view(np.uint8).reshape(-1, 8)[:, :width]
    return out.view(np.uint64)


def unpacked(keys: np.ndarray, n_words: int, width: int) -> list[np.ndarray]:
    """The numbers that :func:`packed` put into keys."""
    source, out = np.ascontiguousarray(keys).view(np.uint8).reshape(-1, 16), []
    for k in reversed(range(n_words)):
        number = np.zeros((len(keys), 8), np.uint8)
        number[:, :width] = source[:, k * width : (k + 1) * width]
        out.append(number.view(np.uint64)[:, 0])
    return out


def filter_parts(numbers: np.ndarray, follows: np.ndarray, n_words: int, width: int, bits: int) -> list[tuple]:
    """The filter of all phrases of ``n_words`` words: (quotient, remainders, counters) of each part in use."""
    n = max(0, len(numbers) - n_words + 1)
    inside = np.ones(n, bool)
    for k in range(n_words):
        # Number 0 is for words that are in no frequent phrase.
        inside &= (numbers[k : k + n] != 0) & (follows[k : k + n] if k else True)
    at = np.flatnonzero(inside)
    phrase = [numbers[at + k] for k in range(n_words)]
    phrase[0] = phrase[0] ^ spread(phrase, width)
    keys, counts = sorted_counts(packed(phrase, width), np.ones(len(at), np.int64))
    quotient = unpacked(keys, n_words, width)[0] >> np.uint64(8 * width - bits)
    starts = np.flatnonzero(np.append(True, quotient[1:] != quotient[:-1])[: len(quotient)])
    raw = keys.view(np.uint8).reshape(-1, 16)[:, : n_words * width]
    counts = counts.astype(np.uint32)
    return [
        (int(quotient[a]), raw[a:b].tobytes(), counts[a:b].tobytes())
        for a, b in zip(starts, np.append(starts[1:], len(quotient)), strict=True)
    ]


def merge_parts(parts: pa.Table, n_words: int, width: int, least: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Numbers and counts of the phrases that parts with the same quotient hold ``least`` times or more."""
    raw = np.frombuffer(b"".join(parts.column("remainders").to_pylist()), np.uint8).reshape(-1, n_words * width)
    keys = np.zeros((len(raw), 16), np.uint8)
    keys[:, : n_words * width] = raw
    counts = np.frombuffer(b"".join(parts.column("counters").to_pylist()), np.uint32).astype(np.int64)
    keys, counts = sorted_counts(keys.view(np.uint64), counts)
    phrase = unpacked(keys[counts >= least], n_words, width)
    phrase[0] = phrase[0] ^ spread(phrase, width)
    return phrase, counts[counts >= least]


def count_phrases(docs: DataFrame, width: int, exceptions: dict[str, np.ndarray], total: int, seed: int, least: int) -> DataFrame:
    """Phrases of two and three words that occur ``least`` times or more: (n_words, a, b, c, n) with word numbers."""
    sent = docs.sparkSession.sparkContext.broadcast(exceptions)
    bits = min(max(0, (total // PART_KEYS).bit_length()), 8 * width - 1)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in blocks(batches, "text", FILTER_BYTES):
            words, follows = words_with_language(texts_of(part.column("text")), part.column("lang"), seed)
            numbers = number_of(words.hashes, width, sent.value)
            for n_words in (2, 3):
                for quotient, remainders, counters in filter_parts(numbers, follows, n_words, width, bits):
                    row = [[n_words], [quotient], [remainders], [counters]]
                    yield pa.record_batch(row, schema=layout)

    layout = pa.schema([("n_words", pa.int32()), ("quotient", pa.int64()), ("remainders", pa.binary()), ("counters", pa.binary())])
    result = pa.schema([("n_words", pa.int32()), *[(c, pa.int64()) for c in "abcn"]])

    def merge(parts: pa.Table) -> pa.Table:
        n_words = parts.column("n_words")[0].as_py()
        phrase, counts = merge_parts(parts, n_words, width, least)
        columns = [pa.array(p.view(np.int64)) for p in phrase] + [pa.nulls(len(counts), pa.int64())] * (3 - n_words)
        return pa.table([pa.array(np.full(len(counts), n_words, np.int32)), *columns, pa.array(counts)], schema=result)

    filters = docs.mapInArrow(fill, "n_words int, quotient bigint, remainders binary, counters binary")
    return filters.groupBy("n_words", "quotient").applyInArrow(merge, "n_words int, a bigint, b bigint, c bigint, n bigint")


def usual_number(width: int) -> Column:
    """The number that :func:`number_of` gives a word which is no exception."""
    return F.shiftrightunsigned("hash", 65 - 8 * width).bitwiseOR(F.lit(1 << (8 * width - 1)))


def shared_numbers(words: DataFrame, width: int, least: int) -> pa.Table:
    """Words that share a number with a frequent one: (hash, number), with a new number, or 0 for rare words.

    Raises ``ValueError`` if two of them have the same hash.
    """
    numbered = words.select("hash", usual_number(width).alias("shared"), (F.col("n") >= least).alias("frequent"))
    groups = numbered.groupBy("shared").agg(F.count("*").alias("words"), F.max("frequent").alias("frequent"))
    clashes, _ = local_if_small(groups.where("words > 1 and frequent").select("shared"))
    found = numbered.join(clashes, "shared").select("hash", "frequent").toArrow().sort_by("hash")
    hashes, frequent = found.column("hash").to_numpy(), found.column("frequent").to_numpy()
    if (hashes[1:] == hashes[:-1]).any():
        raise ValueError("two words have the same hash")
    return pa.table({"hash": hashes, "number": np.where(frequent, np.cumsum(frequent), 0).astype(np.int64)})


def number_width(n_words: int, n_frequent: int) -> int:
    """Bytes per word number, so that few words are expected to share one with a frequent word."""
    return next((w for w in (3, 4) if n_words * n_frequent >> (8 * w - 1) <= MAX_EXCEPTIONS), 5)


def phrase_counts(docs: DataFrame, least: int = MIN_COUNT) -> tuple[DataFrame, DataFrame]:
    """Exact counts over (text, lang): all words, and phrases of two and three words found ``least`` times or more.

    Words have lang, word, number and n; phrases have n_words, the word numbers a, b and c, and n.
    """
    spark = docs.sparkSession
    ship_package(spark)
    for seed in count():
        folder = fresh_folder(spark, "word_counts")
        count_words(docs, seed).write.parquet(folder)
        words = spark.read.parquet(folder)
        size = words.agg(F.count("*").alias("words"), F.count_if(F.col("n") >= least).alias("frequent"), F.sum("n").alias("n")).first()
        width = number_width(size["words"], size["frequent"])
        try:
            shared = shared_numbers(words, width, least)
        except ValueError:
            continue  # With other hashes the two words differ.
        break
    hashes = shared.column("hash").to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    exceptions = {"hash": hashes[order], "number": shared.column("number").to_numpy().view(np.uint64)[order]}
    folder = fresh_folder(spark, "phrase_counts")
    count_phrases(docs, width, exceptions, size["n"] or 0, seed, least).write.parquet(folder)
    own = spark.createDataFrame(shared, "hash bigint, number bigint")
    numbered = words.join(F.broadcast(own), "hash", "left").withColumn("number", F.coalesce("number", usual_number(width)))
    return numbered.select("lang", "word", "number", "n"), spark.read.parquet(folder)


def collocations(
    docs: DataFrame,
    lang: str = "lang",
    text: str = "text",
    least: int = MIN_COUNT,
    absorbed_percent: int = ABSORBED_PERCENT,
    top: int = TOP_PHRASES,
) -> DataFrame:
    """The best phrases of each language: (lang, rank, phrase, a, l, r, n, score).

    A-Z is lower-cased; phrases don't cross punctuation or line ends. ``a``
    counts a phrase, ``l`` and ``r`` its two parts and ``n`` all words of the
    language; the score is a * a / (l * r) in millionths, rounded down, where
    the phrase is cut so that it is lowest. Equal scores go by count, then by
    the phrase. A phrase that mostly occurs inside a longer one is left out. A
    missing language is ``und``, a null text has no words, and repeated rows
    count each time.
    """
    own = docs.select(F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"), F.coalesce(F.col(f"`{lang}`"), F.lit(NO_LANGUAGE)).alias("lang"))
    words, phrases = phrase_counts(own, least)
    frequent = words.where(F.col("n") >= least)
    word = lambda place: frequent.select(
        F.col("number").alias(place), F.col("word").alias(f"word_{place}"), F.col("n").alias(f"n_{place}"),
        *([F.col("lang")] if place == "a" else []),
    )
    pairs = phrases.where("n_words = 2").select("a", "b", "n").join(word("a"), "a").join(word("b"), "b")

    triples = phrases.where("n_words = 3").select("a", "b", "c", "n")
    first = pairs.select("a", "b", "lang", "word_a", "word_b", "n_a", F.col("n").alias("n_ab"))
    last = pairs.select(F.col("a").alias("b"), F.col("b").alias("c"), F.col("word_b").alias("word_c"), F.col("n_b").alias("n_c"), F.col("n").alias("n_bc"))
    longer = triples.join(first, ["a", "b"]).join(last, ["b", "c"])

    inside = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("c").alias("b")))).alias("pair")
    most = triples.select("n", inside).groupBy("pair.a", "pair.b").agg(F.max("n").alias("n_longer"))
    free = pairs.join(most, ["a", "b"], "left").where(
        F.col("n_longer").isNull() | (100 * F.col("n_longer") < absorbed_percent * F.col("n"))
    )

    wide = lambda c: F.col(c).cast("decimal(16,0)")
    score = lambda l, r: F.call_function("div", wide("n") * wide("n") * F.lit(1_000_000), wide(l) * wide(r))
    cut = lambda k, l, r: F.struct(score(l, r).alias("score"), F.lit(k).alias("k"), F.col(l).alias("l"), F.col(r).alias("r"))
    scored = free.select("lang", F.concat_ws(" ", "word_a", "word_b").alias("phrase"), F.col("n").alias("a"), cut(1, "n_a", "n_b").alias("cut"))
    scored = scored.unionByName(
        longer.select(
            "lang", F.concat_ws(" ", "word_a", "word_b", "word_c").alias("phrase"), F.col("n").alias("a"),
            F.least(cut(1, "n_a", "n_bc"), cut(2, "n_ab", "n_c")).alias("cut"),
        )
    )
    # Each share of a language's phrases sends on its best ones, so no task has to rank them all.
    share = F.pmod(F.xxhash64("phrase"), F.lit(RANK_SHARES)).alias("share")
    order = [F.desc("cut.score"), F.desc("a"), "phrase"]
    ranked = scored.select("*", share)
    for keys in (["lang", "share"], ["lang"]):
        ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= top)
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 best phrases of every language of the documents."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("text", "lang")
    return collocations(docs).withColumn("rank", F.col("rank").cast("bigint"))
