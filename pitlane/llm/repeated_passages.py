"""Substring deduplication: passages that an earlier document already has, to the exact word.

Texts are cut into units, about a sentence each: at paragraph and sentence
ends, in long sentences at words chosen by their hash, so that equal passages
are cut alike wherever they stand. The digests of all units are grouped. Of
equal units the one in the document with the smallest id stays. Runs of the
others are then compared word by word with the place that stays, beyond both
ends, and reported as spans of their original text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitlane.llm.text_blocks import ALPHANUMERIC, Texts, Words, blocks, mix, texts_of, words_of
from pitlane.session import fresh_folder, ship_package

#: Words in a row that must repeat before they are removed.
MIN_PASSAGE_WORDS = 25
#: A unit opens at the word that ranks first among so many words on either side of it.
REACH = 4


def unit_openings(texts: Texts, words: Words) -> np.ndarray:
    """The numbers of the words that open a unit; each text's first word does."""
    data, n = texts.data, len(words)
    if not n:
        return np.zeros(0, np.int64)
    mark = np.isin(data, np.frombuffer(b".!?", np.uint8))
    mark[1:] |= (data[1:] == 10) & (data[:-1] == 10)
    marks = np.append(0, np.cumsum(mark))
    after_mark = np.append(True, marks[words.start[1:]] > marks[words.end[:-1]])
    following = np.append(words.hashes[1:], np.uint64(0))
    following[np.append(words.text[1:] != words.text[:-1], True)] = 0
    # Words after a mark rank before all others.
    rank = (mix(words.hashes + mix(following)) >> np.uint64(1)) | (~after_mark).astype(np.uint64) << np.uint64(63)
    first = np.ones(n, bool)
    for k in range(1, min(REACH, n - 1) + 1):
        near = words.text[k:] == words.text[:-k]
        first[k:] &= ~near | (rank[k:] < rank[:-k])
        first[:-k] &= ~near | (rank[:-k] < rank[k:])
    first[words.first[:-1][words.counts() > 0]] = True
    return np.flatnonzero(first)


def text_units(texts: Texts) -> dict[str, np.ndarray]:
    """All units: their text, first word, number of words and digest."""
    words = words_of(texts, ALPHANUMERIC, lower=True, characters=True)
    opens = unit_openings(texts, words)
    n_words = np.diff(np.append(opens, len(words)))
    place = np.arange(len(words)) - np.repeat(opens, n_words)
    digest = np.add.reduceat(mix(words.hashes + mix(place.astype(np.uint64))), opens) if len(opens) else np.zeros(0, np.uint64)
    text = words.text[opens]
    return {"text": text, "word": opens - words.first[text], "n_words": n_words, "digest": mix(digest).view(np.int64)}


def surroundings(texts: Texts, text: np.ndarray, edge: np.ndarray, reach: int) -> tuple[pa.Array, pa.Array]:
    """Hashes of up to ``reach`` words beyond each edge, and where a span ends that takes none, one, two... of them.

    An edge is twice the number of a word, plus one if it is the end of a
    span that stops before that word instead of the start of one.
    """
    words = words_of(texts, ALPHANUMERIC, lower=True, characters=True)
    characters = np.append(0, np.cumsum((texts.data & 0xC0) != 0x80, dtype=np.int64))
    low, high = words.first[text], words.first[text + 1]
    at, ends = low + (edge >> 1), (edge & 1).astype(bool)
    step = np.where(ends, 1, -1)
    # The word at the edge inside the span, then those beyond it.
    seen = (at - ends)[:, None] + step[:, None] * np.arange(reach + 1)
    inside = (seen >= low[:, None]) & (seen < high[:, None])
    seen, side = seen[inside], np.broadcast_to(ends[:, None], inside.shape)[inside]
    border = characters[np.where(side, words.end[seen], words.start[seen])]
    size = inside.sum(axis=1)
    border -= np.repeat(characters[texts.bounds[text]], size)
    beyond = np.ones(len(seen), bool)
    beyond[(np.cumsum(size) - size)[size > 0]] = False
    lists = lambda values, n: pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(n)), pa.int32()), pa.array(values.astype(np.int32))
    )
    hashes = (words.hashes[seen[beyond]] & np.uint64(0xFFFFFFFF)).astype(np.uint32).view(np.int32)
    return lists(hashes, np.maximum(size - 1, 0)), lists(border, size)


def _units(source: DataFrame) -> DataFrame:
    """Digest, place (id, text checksum, first word) and number of words of all units."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in blocks(batches, "text"):
            found = text_units(texts_of(part.column("text")))
            own = part.select(["id", "crc"]).take(pa.array(found["text"]))
            columns = [*own.columns, *(pa.array(found[c]) for c in ("word", "n_words", "digest"))]
            yield pa.record_batch(columns, ["id", "crc", "word", "n_words", "digest"])

    kind = source.schema["id"].dataType.simpleString()
    units = source.mapInArrow(run, f"id {kind}, crc bigint, word bigint, n_words bigint, digest bigint")
    # Checksum and word share a number: rows are moved twice, and narrow ones take less space.
    place = F.struct("id", F.shiftleft("crc", 32).bitwiseOR(F.col("word")).alias("at"))
    return units.select("digest", place.alias("place"), F.col("n_words").cast("int").alias("n_words"))


def _surplus_runs(source: DataFrame) -> DataFrame:
    """Units in a row that an earlier place has in a row as well, joined: own and earlier place, number of words."""
    units = _units(source)
    # Partial minima keep units that are found everywhere from meeting in one task.
    earliest = units.groupBy("digest").agg(F.min("place").alias("kept"), F.count("*").alias("n")).where("n > 1").drop("n")
    surplus = units.join(earliest, "digest").where("place > kept")
    crc, word = (lambda c: F.shiftrightunsigned(c, 32)), (lambda c: F.col(c).bitwiseAND(F.lit(0xFFFFFFFF)))
    flat = surplus.select(
        F.col("place.id").alias("id"), crc("place.at").alias("crc"), word("place.at").alias("word"), "n_words",
        F.col("kept.id").alias("kept_id"), crc("kept.at").alias("kept_crc"), word("kept.at").alias("kept_word"),
    )
    in_order = Window.partitionBy("id", "crc").orderBy("word")
    before = F.lag(F.struct("kept_id", "kept_crc", (F.col("word") - F.col("kept_word")).alias("shift"), "word", "n_words")).over(in_order)
    same = (
        (F.col("before.kept_id") == F.col("kept_id")) & (F.col("before.kept_crc") == F.col("kept_crc"))
        & (F.col("before.shift") == F.col("word") - F.col("kept_word"))
        # A repeated row brings each of its units again.
        & F.col("word").isin(F.col("before.word"), F.col("before.word") + F.col("before.n_words"))
    )
    runs = flat.withColumn("before", before).withColumn("opens", F.when(same, 0).otherwise(1))
    runs = runs.withColumn("run", F.sum("opens").over(in_order))
    return runs.groupBy("id", "crc", "run").agg(
        F.min("word").alias("word"), F.max(F.col("word") + F.col("n_words")).alias("end_word"),
        F.first("kept_id").alias("kept_id"), F.first("kept_crc").alias("kept_crc"), F.min("kept_word").alias("kept_word"),
    )


def _written(df: DataFrame, purpose: str) -> DataFrame:
    folder = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _surroundings(source: DataFrame, edges: DataFrame, reach: int) -> DataFrame:
    """What lies beyond each edge of a run, in its own text and at the earlier place."""
    asked = edges.select("id", "crc", "edge").union(edges.select("kept_id", "kept_crc", "kept_edge")).distinct()
    # As many edges as a text has units, at most.
    asked = asked.groupBy("id", "crc").agg(F.collect_list("edge").alias("edges"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in blocks(batches, "text"):
            edges = part.column("edges")
            text = edges.value_parent_indices().to_numpy()
            edge = edges.flatten()
            hashes, borders = surroundings(texts_of(part.column("text")), text, edge.to_numpy(), reach)
            own = part.select(["id", "crc"]).take(pa.array(text))
            yield pa.record_batch([*own.columns, edge, hashes, borders], ["id", "crc", "edge", "hashes", "borders"])

    kind = source.schema["id"].dataType.simpleString()
    found = source.join(asked, ["id", "crc"]).select("id", "crc", "text", "edges").mapInArrow(
        run, f"id {kind}, crc bigint, edge bigint, hashes array<int>, borders array<int>"
    )
    return found.dropDuplicates(["id", "crc", "edge"])


def repeated_passages(
    docs: DataFrame, id_column: str = "doc_id", text: str = "text", min_words: int = MIN_PASSAGE_WORDS
) -> DataFrame:
    """Spans (id, start, end) to remove, as all their words occur earlier; ``kept_in`` has the first document.

    A-Z is lower-cased, and only letters and digits count. ``start`` and
    ``end`` count characters of the original text from 0. A passage has
    ``min_words`` words or more. In scripts without spaces each character is a
    word, and a passage has twice as many. A passage's earliest occurrence is
    in the document with the smallest id, there at its first place. Equal rows
    count as one document; ``text_crc32`` tells different texts that share an
    id apart. Rows without an id have no rank and are left alone; null and
    empty texts have no passages. Up to four words said over and over are one
    unit, which repeats only as a whole. A copy can be missed where its
    sentences end at other words than in the earlier place.
    """
    ship_package(docs.sparkSession)
    source = docs.select(F.col(id_column).alias("id"), F.crc32(F.col(text).cast("binary")).alias("crc"), F.col(text).alias("text"))
    source = source.where("id is not null and text is not null")
    runs = _written(_surplus_runs(source), "passage-runs")
    shift = F.col("word") - F.col("kept_word")
    sides = F.explode(F.array(2 * F.col("word"), 2 * F.col("end_word") + 1))
    edges = runs.withColumn("edge", sides).withColumn("kept_edge", F.col("edge") - 2 * shift)
    near = _written(_surroundings(source, edges, min_words), "passage-edges")
    kept = near.select(
        F.col("id").alias("kept_id"), F.col("crc").alias("kept_crc"), F.col("edge").alias("kept_edge"), F.col("hashes").alias("kept_hashes")
    )
    differs = F.array_position(F.zip_with("hashes", "kept_hashes", lambda a, b: a.eqNullSafe(b)), False)
    compared = (
        edges.join(kept, ["kept_id", "kept_crc", "kept_edge"]).join(near, ["id", "crc", "edge"])
        .withColumn("more", F.when(differs == 0, F.size("hashes")).otherwise(differs - 1))
    )
    side = lambda c, end: F.first(F.when(F.col("edge") % 2 == end, F.col(c)), ignorenulls=True)
    whole = compared.groupBy("id", "crc", "run").agg(
        *[F.first(c).alias(c) for c in ("word", "end_word", "kept_id", "kept_crc", "kept_word")],
        side("more", 0).alias("left"), side("more", 1).alias("right"),
        side("borders", 0).alias("starts"), side("borders", 1).alias("ends"),
    )
    # In one and the same text, a passage stops where it would meet its earlier place.
    own = (F.col("id") == F.col("kept_id")) & (F.col("crc") == F.col("kept_crc"))
    room = F.when(own, shift - (F.col("end_word") - F.col("word")))
    whole = whole.withColumn("right", F.least("right", room)).withColumn("left", F.least("left", room - F.col("right")))
    spans = whole.select(
        "id", "crc", "kept_id", (F.col("word") - F.col("left")).alias("word"), (F.col("end_word") + F.col("right")).alias("end_word"),
        F.get("starts", F.col("left").cast("int")).alias("start"), F.get("ends", F.col("right").cast("int")).alias("end"),
    )
    # Words with spaces between them always take as many characters.
    spans = spans.where((F.col("end_word") - F.col("word") >= min_words) & (F.col("end") - F.col("start") >= 2 * min_words - 1))
    in_order = Window.partitionBy("id", "crc").orderBy("word", "end_word")
    covered = F.max("end_word").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.when(F.col("word") <= covered, 0).otherwise(1)
    merged = spans.withColumn("apart", apart).withColumn("run", F.sum("apart").over(in_order))
    return merged.groupBy("id", F.col("crc").alias("text_crc32"), "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end"),
        (F.max("end_word") - F.min("word")).alias("n_words"), F.min("kept_id").alias("kept_in"),
    ).drop("run")


def remove_passages(docs: DataFrame, spans: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without the given spans, with their own columns."""
    cuts = spans.groupBy(F.col("id").alias("cut_id"), F.col("text_crc32").alias("cut_crc")).agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("cuts")
    )
    # Own columns travel in a struct, so none of them can clash with the spans'.
    packed = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"))
    whole = F.col(f"row.`{text}`")
    ends = F.concat(F.transform("cuts", lambda c: c["start"]), F.array(F.char_length(whole)))
    starts = F.concat(F.array(F.lit(0)), F.transform("cuts", lambda c: c["end"]))
    kept = F.zip_with(starts, ends, lambda a, b: F.substring(whole, a + 1, b - a))
    here = (F.col(f"row.`{id_column}`") == F.col("cut_id")) & (F.crc32(whole.cast("binary")) == F.col("cut_crc"))
    joined = packed.join(cuts, here, "left")
    shortened = F.when(F.col("cuts").isNull(), whole).otherwise(F.array_join(kept, ""))
    return joined.select(*[(shortened if c == text else F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def repeated_document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every passage of the documents that an earlier document already has."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return repeated_passages(docs).withColumnRenamed("id", "doc_id")
