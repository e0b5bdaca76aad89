"""Benchmark decontamination with suffix arrays over the training texts.

Training texts are taken in shards. A shard's words are sorted into a suffix
array, and every suffix of the benchmark is looked up in it by binary search,
which gives all places where the benchmark's text occurs word for word. The
array lives only while its shard is searched, so nothing is shuffled and no
task holds more than a shard and a block of the benchmark.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitlane.llm.text_blocks import ALPHANUMERIC, blocks, per_text, texts_of, words_of
from pitlane.session import ship_package

#: Consecutive words that make a match; a shorter item must match as a whole.
WINDOW = 13
#: Benchmark text sent to the tasks at once. A larger benchmark is searched block by block.
BENCHMARK_BLOCK_BYTES = 32 << 20

FOUND = "n_words bigint, spans array<struct<first_word: int, n_words: int>>, items array<string>"


@dataclass
class Windows:
    """The different windows of a block of benchmark items, and the items that hold each."""

    words: np.ndarray
    start: np.ndarray
    length: np.ndarray
    item_first: np.ndarray
    items: np.ndarray
    names: np.ndarray


def benchmark_windows(ids: list[str | None], texts: list[str | None]) -> Windows:
    """Cut items into their windows, each different window once."""
    words = words_of(texts_of(pa.array(texts, pa.large_string())), ALPHANUMERIC, lower=True)
    start, keys = words.windows(WINDOW)
    counts = words.counts()
    short = np.flatnonzero((counts > 0) & (counts < WINDOW))
    length = np.full(len(start), WINDOW)
    for size in np.unique(counts[short]):
        own = words.first[:-1][short[counts[short] == size]]
        at, hashes = words.windows(int(size))
        start, length = np.append(start, own), np.append(length, np.full(len(own), size))
        keys = np.append(keys, hashes[np.searchsorted(at, own)] + np.uint64(size))
    named = np.array([i is not None for i in ids], bool)
    item = words.text[start]
    _, one, window = np.unique(keys, return_index=True, return_inverse=True)
    pairs = np.unique(np.stack([window, item], 1)[named[item]], axis=0) if len(item) else np.zeros((0, 2), np.int64)
    return Windows(
        words.hashes, start[one], length[one], np.searchsorted(pairs[:, 0], np.arange(len(one) + 1)), pairs[:, 1],
        np.array([i or "" for i in ids], object),
    )


def suffix_array(codes: np.ndarray, depth: int) -> np.ndarray:
    """Order all suffixes of a sequence of small non-negative integers by their first ``depth`` entries.

    Several entries are packed into one sort key; then only suffixes still
    tied are sorted again, by the rank of what follows the part compared.
    """
    n = len(codes)
    bits = max(1, int(codes.max()).bit_length()) if n else 1
    packed = min(63 // bits, max(n, 1))
    key = np.zeros(n, np.int64)
    for k in range(packed):
        key <<= bits
        key[: n - k] |= codes[k:]
    order = np.argsort(key, kind="stable")
    ordered = key[order]
    opens = np.append(True, ordered[1:] != ordered[:-1])[:n]
    compared = packed
    while compared < depth:
        group = np.maximum.accumulate(np.where(opens, np.arange(n), 0))
        rank = np.empty(n + 1, np.int64)
        rank[order], rank[n] = group, -1
        tied = np.flatnonzero(~opens | ~np.append(opens[1:], True))
        if not len(tied):
            break
        suffixes = order[tied]
        follows = rank[np.minimum(suffixes + compared, n)]
        again = np.lexsort((follows, group[tied]))
        order[tied] = suffixes[again]
        follows, own = follows[again], group[tied]
        opens[tied] = np.append(True, (follows[1:] != follows[:-1]) | (own[1:] != own[:-1]))
        compared *= 2
    return order


def _bisect(values, low: np.ndarray, high: np.ndarray, wanted: np.ndarray, after: bool) -> np.ndarray:
    """First place in [low, high) whose value is at least (or, with ``after``, beyond) the wanted one."""
    low, high = low.copy(), high.copy()
    while (open_ := low < high).any():
        middle = (low + high) >> 1
        found = values(np.where(open_, middle, 0))
        right = open_ & ((found <= wanted) if after else (found < wanted))
        low = np.where(right, middle + 1, low)
        high = np.where(open_ & ~right, middle, high)
    return low


def find_windows(hashes: np.ndarray, text: np.ndarray, wanted: Windows) -> tuple[np.ndarray, np.ndarray]:
    """Every occurrence of the benchmark's windows in a shard: first word, and number of the window."""
    none = np.zeros(0, np.int64), np.zeros(0, np.int64)
    if not len(hashes) or not len(wanted.start):
        return none
    vocabulary, ranks = np.unique(hashes, return_inverse=True)
    at = np.minimum(np.searchsorted(vocabulary, wanted.words), len(vocabulary) - 1)
    known = vocabulary[at] == wanted.words
    missing = np.append(0, np.cumsum(~known))
    window = np.flatnonzero(missing[wanted.start + wanted.length] == missing[wanted.start])
    if not len(window):
        return none
    # A zero after each text keeps matches inside it; words count from 1.
    place = np.arange(len(hashes)) + text
    codes = np.zeros(place[-1] + 2, np.int64)
    codes[place] = ranks + 1
    order = suffix_array(codes, WINDOW)
    low, high = np.zeros(len(window), np.int64), np.full(len(window), len(order))
    starts, ends, found = [], [], []
    for k in range(WINDOW + 1):
        whole = wanted.length[window] == k
        starts.append(low[whole]), ends.append(high[whole]), found.append(window[whole])
        window, low, high = window[~whole], low[~whole], high[~whole]
        if not len(window):
            break
        code = at[wanted.start[window] + k] + 1
        value = lambda i, k=k: codes[np.minimum(order[i] + k, len(codes) - 1)]  # the last code is 0
        low, high = _bisect(value, low, high, code, False), _bisect(value, low, high, code, True)
        some = low < high
        window, low, high = window[some], low[some], high[some]
    low, high, found = np.concatenate(starts), np.concatenate(ends), np.concatenate(found)
    count = high - low
    if not count.sum():
        return none
    run = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    places = order[np.repeat(low, count) + run]
    word = np.searchsorted(place, places)
    return word, np.repeat(found, count)


def _search(part: pa.RecordBatch, wanted: Windows, before: pa.StructArray | None) -> pa.StructArray:
    words = words_of(texts_of(part.column("text")), ALPHANUMERIC, lower=True)
    n_texts = part.num_rows
    word, window = find_windows(words.hashes, words.text, wanted)
    end = word + wanted.length[window]
    text = words.text[word]
    held = wanted.item_first[window + 1] - wanted.item_first[window]
    run = np.arange(held.sum()) - np.repeat(np.cumsum(held) - held, held)
    item = wanted.items[np.repeat(wanted.item_first[window], held) + run]
    pairs = np.unique(np.stack([np.repeat(text, held), item], 1), axis=0) if len(item) else np.zeros((0, 2), np.int64)
    names, owner = wanted.names[pairs[:, 1]], pairs[:, 0]
    if before is not None:  # join what earlier blocks of the benchmark have found
        spans, items = before.field(1), before.field(2)
        own = np.repeat(np.arange(n_texts), np.asarray(spans.value_lengths()))
        first = words.first[own] + np.asarray(spans.flatten().field(0), np.int64)
        word, end = np.append(word, first), np.append(end, first + np.asarray(spans.flatten().field(1), np.int64))
        names = np.append(names, np.array(items.flatten().to_pylist(), object))
        owner = np.append(owner, np.repeat(np.arange(n_texts), np.asarray(items.value_lengths())))
    listed = sorted(set(zip(owner.tolist(), names.tolist(), strict=True)))
    change = np.bincount(word, minlength=len(words) + 1) - np.bincount(end, minlength=len(words) + 1)
    hit = np.append(np.cumsum(change)[:-1] > 0, False)
    edge = np.append(False, hit[:-1]) != hit
    edge[words.first[:-1][words.counts() > 0]] |= hit[words.first[:-1][words.counts() > 0]]
    span_start = np.flatnonzero(hit & edge)
    text_end = words.first[words.text[span_start] + 1] if len(span_start) else span_start
    stop = np.append(np.flatnonzero(~hit), len(hit))
    span_end = np.minimum(stop[np.searchsorted(stop, span_start)], text_end)
    span_text = words.text[span_start]
    lists = lambda owners: pa.array(np.append(0, np.cumsum(np.bincount(owners, minlength=n_texts))), pa.int32())
    spans = pa.StructArray.from_arrays(
        [
            pa.array(span_start - words.first[span_text], pa.int32()),
            pa.array(span_end - span_start, pa.int32()),
        ],
        names=["first_word", "n_words"],
    )
    return pa.StructArray.from_arrays(
        [
            pa.array(words.counts(), pa.int64()),
            pa.ListArray.from_arrays(lists(span_text.astype(np.int64)), spans),
            pa.ListArray.from_arrays(
                lists(np.array([o for o, _ in listed], np.int64)), pa.array([i for _, i in listed], pa.string())
            ),
        ],
        names=["n_words", "spans", "items"],
    )


def _benchmark_blocks(benchmark: DataFrame, item_id: str, text: str) -> Iterator[Windows]:
    ids: list[str | None] = []
    texts: list[str | None] = []
    held = 0
    rows = benchmark.select(F.col(item_id).cast("string"), F.col(text)).toLocalIterator()
    for own_id, own_text in rows:
        ids.append(own_id), texts.append(own_text)
        held += len(own_text or "")
        if held >= BENCHMARK_BLOCK_BYTES:
            yield benchmark_windows(ids, texts)
            ids, texts, held = [], [], 0
    yield benchmark_windows(ids, texts)


def match_benchmark(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """Every document as ``row`` with the benchmark text it repeats as ``found``.

    A-Z is lower-cased; words are runs of digits, letters and characters
    beyond ASCII. ``found.spans`` are the longest stretches of the document
    covered by verbatim matches of 13 words (or of a whole shorter item),
    ``found.items`` the ids, as sorted strings, of the items matched. Rows
    stay where they are: repeated rows are searched each, a null or empty
    text has no words, an item without words matches nothing, and one without
    an id counts in the spans but has no name to list. The benchmark is sent
    to the tasks in blocks of bounded size, each a further pass.
    """
    spark = docs.sparkSession
    ship_package(spark)
    packed = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"))
    at = docs.columns.index(text)
    schema = T.StructType([packed.schema["row"], T.StructField("found", T.StructType.fromDDL(FOUND), False)])

    def search(sent):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                columns = [*batch.columns, batch.column(0).field(at)]
                whole = pa.record_batch(columns, [*batch.schema.names, "text"])
                for part in blocks(iter([whole]), "text"):
                    before = part.column("found") if "found" in part.schema.names else None
                    found = _search(part, sent.value, before)
                    yield pa.record_batch([part.column("row"), found], ["row", "found"])

        return run

    out = packed
    for block in _benchmark_blocks(benchmark, item_id, item_text):
        out = out.mapInArrow(search(spark.sparkContext.broadcast(block)), schema)
    return out


def contaminated(found: F.Column) -> F.Column:
    """True where matches cover at least a twentieth of a document's words."""
    hit = F.aggregate(found["spans"], F.lit(0).cast("bigint"), lambda n, s: n + s["n_words"])
    return (hit > 0) & (20 * hit >= found["n_words"])


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The documents that don't repeat the benchmark, with their own columns."""
    return match_benchmark(docs, benchmark, text).where(~contaminated(F.col("found"))).select("row.*")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how much of it repeats the benchmark, which items, and whether it must go."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    matched = match_benchmark(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    found = F.col("found")
    return matched.select(
        F.col("row.doc_id").alias("doc_id"),
        found["n_words"].alias("n_words"),
        F.aggregate(found["spans"], F.lit(0).cast("bigint"), lambda n, s: n + s["n_words"]).alias("n_hit"),
        F.size(found["items"]).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(found["items"], ","), 256).alias("items_sha256"),
        contaminated(found).alias("contaminated"),
        found["spans"].alias("spans"),
    )
