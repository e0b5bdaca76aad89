"""SimHash near-duplicates with bit-sliced comparison.

Every text gets a 64-bit fingerprint; texts whose fingerprints differ in few
bits are linked, and linked texts form a group. Fingerprints are compared 64
at a time: bit b of 64 fingerprints lies in one machine word, and the number
of differing bits is counted for all of them at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.llm.components import connected_components
from pitlane.llm.text_blocks import LOWER, NOT_SPACE, Texts, measure_rows, words_of
from pitlane.session import fresh_folder, ship_package

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42

#: Comparisons (a fingerprint with 64 others) held at once.
CHUNK = 1 << 17
#: Fingerprints of a bucket compared directly; larger buckets are split first.
LARGE_BUCKET = 1 << 13
_ONE = np.uint64(1)


def fingerprints(texts: Texts, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """SimHash of each text over the XXH64 of its word shingles, repeats included."""
    words = words_of(texts, NOT_SPACE, lower=True)
    out = np.zeros(len(texts), np.uint64)
    n_words = words.counts()
    if not len(words):
        return out
    # The words again, with one space after each, so that a shingle is a slice.
    length = words.end - words.start + 1
    end = np.cumsum(length)
    spaced = np.full(end[-1], 0x20, np.uint8)
    letters = np.ones(end[-1], bool)
    letters[end - 1] = False
    spaced[letters] = LOWER[texts.data[NOT_SPACE[texts.data]]]
    n_shingles = np.where(n_words > 0, np.maximum(n_words - shingle_words + 1, 1), 0)
    first = np.cumsum(n_shingles) - n_shingles
    text = np.repeat(np.arange(len(texts)), n_shingles)
    from_word = words.first[text] + np.arange(len(text)) - first[text]
    to_word = np.minimum(from_word + shingle_words, words.first[text + 1]) - 1
    joined, digest = spaced.tobytes(), xxhash.xxh64_intdigest
    spans = zip((end - length)[from_word].tolist(), (end - 1)[to_word].tolist(), strict=True)
    hashes = np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in spans), np.uint64, len(text))
    filled = np.flatnonzero(n_shingles)
    for bit in range(64):
        is_set = (hashes >> np.uint64(bit)) & _ONE
        votes = np.add.reduceat(is_set, first[filled], dtype=np.int64)
        out[filled] |= (2 * votes > n_shingles[filled]).astype(np.uint64) << np.uint64(bit)
    return out


def _bit_planes(values: np.ndarray) -> np.ndarray:
    """Transpose 64-bit values: planes[b, w] holds bit b of values 64w to 64w + 63."""
    padded = np.zeros(-len(values) % 64 + len(values), np.uint64)
    padded[: len(values)] = values
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 64, 8), axis=2, bitorder="little")
    planes = np.packbits(bits.transpose(2, 0, 1), axis=2, bitorder="little")
    return np.ascontiguousarray(planes).view(np.uint64)[:, :, 0]


def near_pairs(values: np.ndarray, query: np.ndarray, block: np.ndarray, max_bits: int) -> Iterator[tuple]:
    """Pairs within ``max_bits`` among chosen (value, block of 64 values) comparisons.

    A carry-save counter per lane, itself bit-sliced, adds up the differing
    bits of 64 values; a block is given up once every lane is beyond the limit.
    """
    planes = _bit_planes(values)
    n_counters = max_bits.bit_length()
    for at in range(0, len(query), CHUNK):
        q, w = query[at : at + CHUNK], block[at : at + CHUNK]
        counters = np.zeros((n_counters, len(q)), np.uint64)
        beyond = np.zeros(len(q), np.uint64)
        for bit in range(64):
            own = np.uint64(0) - ((values[q] >> np.uint64(bit)) & _ONE)
            carry = planes[bit, w] ^ own
            for c in counters:
                carry, c[:] = c & carry, c ^ carry
            beyond |= carry
            # Lanes whose counter exceeds the limit: compare with it from the highest bit down.
            more, equal = np.zeros_like(beyond), ~np.zeros_like(beyond)
            for k in reversed(range(n_counters)):
                if max_bits >> k & 1:
                    equal = equal & counters[k]
                else:
                    more |= equal & counters[k]
                    equal = equal & ~counters[k]
            beyond |= more
            if bit % 8 == 7:
                alive = ~beyond != 0
                if not alive.all():
                    q, w, beyond, counters = q[alive], w[alive], beyond[alive], counters[:, alive]
        near = ~beyond
        pair, lane = np.nonzero(np.unpackbits(near.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
        other = 64 * w[pair] + lane
        real = other < len(values)
        yield q[pair][real], other[real]


def _roots(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the groups of a and b; every entry then points at the smallest entry of its group."""
    while True:
        low, high = np.minimum(parent[a], parent[b]), np.maximum(parent[a], parent[b])
        apart = low != high
        if not apart.any():
            return parent
        np.minimum.at(parent, high[apart], low[apart])
        while (up := parent[parent]).tobytes() != parent.tobytes():
            parent = up


def _split_bucket(parent: np.ndarray, members: np.ndarray, values: np.ndarray, max_bits: int) -> np.ndarray:
    """Join the near values of a large bucket by way of smaller buckets.

    The bits in which the members differ are cut into ``max_bits + 1`` parts;
    near values agree in one of them, and meet in the bucket of that part.
    """
    own = values[members]
    varied = int(np.bitwise_or.reduce(own ^ own[0]))
    bits = [1 << b for b in range(64) if varied >> b & 1]
    for k in range(max_bits + 1):
        part = own & np.uint64(sum(bits[k :: max_bits + 1]))
        order = np.argsort(part, kind="stable")
        a, b = bucket_links(part[order], own[order], max_bits)
        by_value = np.argsort(own)
        place = lambda x, s=by_value: members[s[np.searchsorted(own, x, sorter=s)]]
        parent = _roots(parent, place(a), place(b))
    return parent


def bucket_links(keys: np.ndarray, values: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all near values of each bucket, at most one for each value.

    ``keys`` are sorted; values with equal keys form a bucket and differ.
    """
    opens = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    size = np.diff(np.append(opens, len(keys)))
    parent = np.arange(len(values))
    for at, n in zip(opens[size > LARGE_BUCKET], size[size > LARGE_BUCKET], strict=True):
        parent = _split_bucket(parent, np.arange(at, at + n), values, max_bits)
    compared = (size > 1) & (size <= LARGE_BUCKET)
    start, size = opens[compared], size[compared]
    # Each value meets the blocks of 64 from its own to the last of its bucket.
    member = np.repeat(start, size) + np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    last = np.repeat(start + size - 1, size) // 64
    per_step = max(1, CHUNK // 4)
    for at in range(0, len(member), per_step):
        m, end = member[at : at + per_step], last[at : at + per_step]
        blocks = end - m // 64 + 1
        query = np.repeat(m, blocks)
        block = np.repeat(m // 64, blocks) + np.arange(len(query)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
        for a, b in near_pairs(values, query, block, max_bits):
            parent = _roots(parent, a, b)
    joined = np.flatnonzero(parent != np.arange(len(values)))
    return values[joined], values[parent[joined]]


def link_fingerprints(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``max_bits`` bits of each other.

    The 64 bits are cut into ``max_bits + 3`` parts. Two fingerprints that
    near agree in at least three parts, so they meet in the bucket of those
    three. A bucket holds different fingerprints only, at most as many as the
    other parts can spell, and returns no more links than it has members.
    """
    ship_package(distinct.sparkSession)
    n_parts = max_bits + 3
    edges = [64 * k // n_parts for k in range(n_parts + 1)]
    parts = [((1 << edges[k + 1]) - (1 << edges[k])) for k in range(n_parts)]
    masks = [sum(c) for c in combinations(parts, 3)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keyed = distinct.select(
        "fingerprint",
        F.explode(
            F.array(*[F.struct(F.lit(i).alias("part"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits"))
                      for i, m in enumerate(signed)])
        ).alias("k"),
    ).select("k.part", "k.bits", "fingerprint")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compares whole buckets; the last bucket of a batch waits for the next."""
        held_keys, held = np.zeros((0, 2), np.int64), np.zeros(0, np.uint64)

        def links(keys: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
            new = np.append(True, (keys[1:] != keys[:-1]).any(axis=1))[: len(keys)]
            a, b = bucket_links(np.cumsum(new), values, max_bits)
            return pa.record_batch([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        waiting: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = np.stack([batch.column(0).to_numpy().astype(np.int64), batch.column(1).to_numpy()], 1)
            values = batch.column(2).to_numpy().view(np.uint64)
            if waiting and (keys[-1] == waiting[0][0][0]).all():
                waiting.append((keys, values))
                continue
            cut = int(np.flatnonzero((keys != keys[-1]).any(axis=1))[-1]) + 1 if (keys != keys[-1]).any() else 0
            if waiting or cut:
                waiting.append((keys[:cut], values[:cut]))
                yield links(np.concatenate([k for k, _ in waiting]), np.concatenate([v for _, v in waiting]))
            waiting = [(keys[cut:], values[cut:])]
        held_keys = np.concatenate([k for k, _ in waiting]) if waiting else held_keys
        held = np.concatenate([v for _, v in waiting]) if waiting else held
        if len(held):
            yield links(held_keys, held)

    grouped = keyed.repartition("part", "bits").sortWithinPartitions("part", "bits")
    return grouped.mapInArrow(run, "a bigint, b bigint")


def _grouped_fingerprints(
    docs: DataFrame, id_column: str, text: str, shingle_words: int, max_bits: int
) -> tuple[DataFrame, DataFrame]:
    """Fingerprints of all rows with ``id`` and hashes of the row's text, and the ``group`` of each fingerprint."""
    spark = docs.sparkSession
    measured = measure_rows(
        docs, text, "simhash", "fingerprint bigint",
        lambda texts: [pa.array(fingerprints(texts, shingle_words).view(np.int64))],
    )
    # Written once: the texts are not read again for each step below.
    folder = fresh_folder(spark, "simhash")
    own_id, own_text = F.col(f"row.`{id_column}`"), F.col(f"row.`{text}`")
    measured.select(own_id.alias("id"), *_row_hashes(own_id, own_text), "simhash.fingerprint").write.parquet(folder)
    prints = spark.read.parquet(folder)
    distinct = prints.select("fingerprint").distinct()
    components = connected_components(link_fingerprints(distinct, max_bits))
    groups = distinct.join(components, distinct["fingerprint"] == components["node"], "left").select(
        "fingerprint", F.coalesce("component", "fingerprint").alias("group")
    )
    return prints, groups


def _row_hashes(own_id: Column, text: Column) -> list[Column]:
    """What tells a row from others with its id, or without one."""
    return [F.xxhash64(text).alias("text_hash"), F.xxhash64(own_id.isNull(), own_id, text).alias("row_hash")]


def near_duplicate_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """The ``id``, ``fingerprint`` (bigint) and ``component`` of every document.

    A-Z is lower-cased; words are runs without ASCII white space. A text with
    fewer words than a shingle is one shingle; an empty or null text has
    fingerprint zero and is linked like any other. ``component`` is the
    smallest id of the group, ignoring null ids (null if a group has no other).
    Repeated rows and equal texts share a fingerprint and so a group.
    """
    prints, groups = _grouped_fingerprints(docs, id_column, text, shingle_words, max_bits)
    least = prints.groupBy("fingerprint").agg(F.min("id").alias("least")).join(groups, "fingerprint")
    component = least.groupBy("group").agg(F.min("least").alias("component"))
    placed = least.join(component, "group").select("fingerprint", "component")
    return prints.select("fingerprint", "id").join(placed, "fingerprint")


def keep_one_of_each_group(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """One document of every near-duplicate group, with its own columns.

    It is the one with the smallest id, then the smallest text hash; rows
    without an id come last. Different documents that share an id, or have
    none, are in different groups and all stay.
    """
    prints, groups = _grouped_fingerprints(docs, id_column, text, shingle_words, max_bits)
    rank = F.struct(F.col("id").isNull().alias("unnamed"), "id", "text_hash", "row_hash")
    first = prints.groupBy("fingerprint").agg(F.min(rank).alias("first")).join(groups, "fingerprint")
    kept = first.groupBy("group").agg(F.min("first").alias("first")).select("first.text_hash", "first.row_hash")
    # Own columns travel in a struct, so none of them can clash with the hashes.
    packed = docs.select(
        F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"),
        *_row_hashes(docs[f"`{id_column}`"], docs[f"`{text}`"]),
    )
    keys = ["text_hash", "row_hash"]
    return packed.join(kept, keys, "left_semi").dropDuplicates(keys).select("row.*")


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return near_duplicate_groups(docs).select(
        F.col("id").alias("doc_id"),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )
