"""Mix sources to target weights by weighted fair queueing.

Every source sends its documents, in a shuffled order and again once all are
sent, into one mix. A document's virtual finish time is the number of words its
source has sent up to its end, divided by the source's target. Sorted by that
time, the sources advance at the same pace towards their targets, so any
beginning of the mix has the wanted proportions. As the targets add up to the
budget, it is used up at time 1; the document that a source is sending then is
cut there, and each source gets its target to the word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitlane.session import fresh_folder

WORD = r"[^\x20\x09-\x0D]+"
#: Weights of the sources in the order of their names, repeating.
SOURCE_WEIGHTS = (5, 2, 1)
#: Words of the mix, as a multiple of all words, and how often a document may be in it.
BUDGET = 1.5
MAX_COPIES = 2
#: A source's shuffled order is cut into so many stretches, which tasks add up side by side.
STRETCHES = 1 << 12
SEED = 20


def source_targets(
    sizes: DataFrame, weights: tuple[int, ...] = SOURCE_WEIGHTS, budget: float = BUDGET, max_copies: int = MAX_COPIES
) -> DataFrame:
    """The words each source should give, from one row (source, source_size) per source.

    The budget is shared by weight. No source gives more than ``max_copies``
    times its size; what it can't give is shared among the others, again by
    weight. A missing source name comes last.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    limit = F.col("source_size") * max_copies
    weighed = sizes.withColumn("weight", weight.cast("double")).withColumn("limit", limit)
    # Sources meet their limits in this order as the words per weight rise; the level where they stop is the highest.
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier, rest = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = budget * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(earlier), F.lit(0))
    levels = weighed.withColumn("level", left / F.sum("weight").over(rest))
    target = F.least(F.col("limit").cast("double"), F.max("level").over(everything) * F.col("weight"))
    return levels.select("source", "source_size", target.alias("target"))


def _in_round(k: int | Column) -> Column:
    """Words that the mix takes of a document when its source sends it for the k-th time, from 0."""
    left = F.round("target").cast("bigint") - k * F.col("source_size") - F.col("sent")
    return F.greatest(F.lit(0), F.least("size", left))


def _draw(id_column: str, text: str) -> Column:
    """A document's place in the shuffled order of its source."""
    return F.xxhash64(F.lit(SEED), F.col(f"`{id_column}`"), F.col(f"`{text}`"))


def mix_plan(docs: DataFrame, id_column: str = "doc_id", source: str = "source", text: str = "text", **shares) -> DataFrame:
    """What the mix takes of every document, in the order of the mix.

    Returns id, source, ``size`` (words), ``source_size``, ``target``,
    ``sent`` (words of the source before the document in its first round),
    ``taken`` (words in the mix, repeats counted) and ``finish``, the virtual
    time at which the document is sent for the first time; null where its
    source has no target. The order depends on ids and texts only, so
    reruns agree; equal rows may swap places. Null and empty texts have no
    words and take none. Rows without a source form a source of their own.
    """
    spark = docs.sparkSession
    folder = fresh_folder(spark, "mix_sizes")
    # The texts are read once; everything after works on a few numbers per document.
    docs.select(
        F.col(f"`{id_column}`").alias("id"),
        F.col(f"`{source}`").alias("source"),
        F.coalesce(F.regexp_count(f"`{text}`", F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"),
        _draw(id_column, text).alias("draw"),
    ).write.parquet(folder)
    sized = spark.read.parquet(folder).withColumn("stretch", F.pmod("draw", F.lit(STRETCHES)))

    # One task adds up one stretch of a source, so a source with most of the documents is spread out.
    in_order = Window.partitionBy("source", "stretch").orderBy("draw", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    stretches = sized.groupBy("source", "stretch").agg(F.sum("size").alias("words"))
    before = Window.partitionBy("source").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    starts = stretches.select("source", "stretch", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("offset"))
    targets = source_targets(stretches.groupBy("source").agg(F.sum("words").alias("source_size")), **shares)
    starts = starts.alias("s").join(targets.alias("t"), F.expr("s.source <=> t.source")).select("s.*", "source_size", "target")

    placed = sized.withColumn("before", F.coalesce(F.sum("size").over(in_order), F.lit(0))).alias("d").join(
        starts.alias("s"), F.expr("d.stretch = s.stretch and d.source <=> s.source")
    ).select("d.id", "d.draw", "d.source", "d.size", "source_size", "target", (F.col("offset") + F.col("before")).alias("sent"))
    taken = sum((_in_round(k) for k in range(1, shares.get("max_copies", MAX_COPIES))), _in_round(0))
    finish = F.try_divide(F.col("sent") + F.col("size"), F.col("target"))
    return placed.select("*", taken.cast("bigint").alias("taken"), finish.alias("finish")).orderBy("finish", "source", "sent")


def mix_documents(
    docs: DataFrame, id_column: str = "doc_id", source: str = "source", text: str = "text", **shares
) -> DataFrame:
    """The mix itself: id, source, text and words of every document sent, in the order of the mix.

    A document that is sent twice has two rows. The last one of a source is cut after its last word that fits.
    """
    plan = mix_plan(docs, id_column, source, text, **shares)
    rounds = F.sequence(F.lit(0), F.lit(shares.get("max_copies", MAX_COPIES) - 1))
    sent = plan.where("taken > 0").withColumn("round", F.explode(rounds)).withColumn("words", _in_round(F.col("round")))
    finish = (F.col("round") * F.col("source_size") + F.col("sent") + F.col("size")) / F.col("target")
    # Equal rows have the same text, so one of them serves all.
    texts = docs.select(F.col(f"`{text}`").alias("text"), _draw(id_column, text).alias("draw")).dropDuplicates(["draw"])
    whole = sent.where("words > 0").withColumn("finish", finish).join(texts, "draw")
    first_words = F.slice(F.regexp_extract_all("text", F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0)), F.lit(1), F.col("words").cast("int"))
    cut = F.when(F.col("words") < F.col("size"), F.array_join(first_words, "")).otherwise(F.col("text"))
    return whole.orderBy("finish", "source", "sent").select("id", "source", cut.alias("text"), "words")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of one and a half times all words takes."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "source", "text")
    return mix_plan(docs).select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken", "source", "finish")
