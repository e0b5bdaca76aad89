"""Line deduplication with a log-template tree.

Headers, notices and generated lines recur in many documents with small
changes. Every line is parsed down a tree of fixed depth: first by its number
of tokens, then by its leading tokens, and at the leaf by its remaining text
with the variable fields left open. Lines that end at the same leaf share a
template; a template found in many documents is kept where it first occurs
and dropped everywhere else. Lines equal word for word need fewer documents.
Everything runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.session import fresh_folder

#: Documents that must hold a template before its lines are dropped.
MIN_DOCUMENTS = 10
#: Documents that must hold a line word for word before its copies are dropped from a corpus.
MIN_COPIES = 2
#: Leading tokens that lines of one template share.
TREE_DEPTH = 2
#: Shorter lines say too little to tell a template from chance, and stay.
MIN_TOKENS = 3
#: As many characters as so few tokens have, in scripts without spaces between words.
_UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}\p{IsTibetan}"
LONG_UNSPACED = rf"(?:[{_UNSPACED}][^{_UNSPACED}]*+){{6}}"
#: Lines of at least this many tokens may differ in one third of those after the leading ones.
MIN_OPEN_TOKENS = 6

#: Words without a digit that a template needs, besides more than half of its tokens: rows of numbers share none.
MIN_FIXED_WORDS = 4

#: A token with a digit is a variable field. Possessive, so linear in the length of a token.
VARIABLE_FIELD = r"(?<!\S)[^\s0-9]*+[0-9]\S*+"
THIRDS = 3

#: Endings of the hashes of a tree's leaf and of a line's wording.
LEAF, WORDING = 0, 2


def template_keys(line: Column, open_words: bool = True) -> Column:
    """Hashes of the line itself and of the tree's leaves it reaches; none for a short line.

    The two lowest bits tell them apart: the line's own hash is odd, a leaf's
    ends in ``LEAF``. A longer line reaches one leaf for each third of its later
    tokens, with that third open: two lines meet if they differ only there.
    Without ``open_words`` a line with variable fields also has a hash of its
    wording, all words around those fields, that ends in ``WORDING``.
    """
    tokens = F.filter(F.split(F.regexp_replace(line, VARIABLE_FIELD, "<*>"), r"\s+"), lambda t: t != "")

    copy = F.xxhash64(F.trim(line)).bitwiseOR(F.lit(1))

    def leaves(t: Column, *fixed: Column, ending: int = LEAF) -> Column:
        """Hashes of the fixed tokens, where they are enough to tell a template."""
        words = lambda f: F.size(F.array_remove(f, "<*>"))
        enough = lambda f: (words(f) >= MIN_FIXED_WORDS) & (2 * words(f) > F.size(t))
        return F.array_compact(
            F.transform(
                F.array(*fixed), lambda f, k: F.when(enough(f), F.shiftleft(F.xxhash64(F.size(t), k, f), 2).bitwiseOR(F.lit(ending)))
            )
        )

    def without_third(t: Column, third: int) -> Column:
        return F.filter(t, lambda _, i: (i < TREE_DEPTH) | (i % THIRDS != third))

    def parsed(t: Column) -> Column:
        reached = F.when(F.size(t) < MIN_OPEN_TOKENS, leaves(t, t)).otherwise(
            leaves(t, *[without_third(t, k) for k in range(THIRDS)])
        )
        if open_words:
            return reached
        return F.when(F.array_contains(t, "<*>"), F.concat(leaves(t, t, ending=WORDING), reached)).otherwise(reached)

    # One array in, one array out: the tokens are made once per line.
    return F.flatten(
        F.transform(
            F.array(tokens),
            lambda t: F.when(
                F.size(t) < MIN_TOKENS,
                F.when(line.rlike(LONG_UNSPACED), F.array(copy)).otherwise(F.array().cast("array<bigint>")),
            )
            .otherwise(F.concat(F.array(copy), parsed(t))),
        )
    )


def recurring_lines(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    min_documents: int = MIN_DOCUMENTS,
    min_copies: int | None = None,
    open_words: bool = True,
) -> DataFrame:
    """Every document as ``row`` with ``dropped``, the numbers of its lines that repeat a template.

    Lines end at line feeds and count from 0. A template recurs in
    ``min_documents`` documents, a line word for word in ``min_copies``
    (``min_documents`` if not given). Without ``open_words`` a line of a recurring template
    goes only if an earlier document has the same words around its variable fields,
    so all wordings stay. The first holder of a template (or wording)
    is the document with the smallest id, then the smallest text hash; it
    keeps its lines. A null text has no lines (``dropped`` is null); rows equal
    in id and text are treated alike; rows without an id come first.
    """
    spark = docs.sparkSession
    packed = docs.select(
        F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"),
        docs[f"`{id_column}`"].alias("id"),
        F.xxhash64(docs[f"`{text}`"]).alias("text_hash"),
    )
    # Hashes of all lines, written once: texts are parsed one time only.
    folder = fresh_folder(spark, "line_templates")
    packed.select(
        "id", "text_hash", F.transform(F.split(F.col(f"row.`{text}`"), "\n"), lambda x: template_keys(x, open_words)).alias("lines")
    ).write.parquet(folder)
    parsed = spark.read.parquet(folder)

    holder = F.struct("id", "text_hash")
    copies = min_documents if min_copies is None else min_copies
    ending = F.col("template").bitwiseAND(F.lit(3))
    needed = F.when(ending.isin(LEAF, WORDING), F.when(ending == WORDING, MIN_COPIES).otherwise(min_documents)).otherwise(copies)
    templates = (
        parsed.select(F.explode(F.array_distinct(F.flatten("lines"))).alias("template"), holder.alias("holder"))
        .groupBy("template")
        .agg(F.count("*").alias("documents"), F.min("holder").alias("first"))
        .where(F.col("documents") >= needed)
        .select("template", "first")
    )
    # Read from files, the recurring templates are either few enough to be broadcast or shuffled on their own,
    # and then Spark can split the lines of a very common one over many tasks.
    folder = fresh_folder(spark, "recurring_templates")
    templates.write.parquet(folder)
    templates = spark.read.schema(templates.schema).parquet(folder)
    found = (
        parsed.select("id", "text_hash", F.posexplode("lines").alias("line", "templates"))
        .select("id", "text_hash", "line", F.explode("templates").alias("template"))
        .join(templates, "template")
        .withColumn("later", ~holder.eqNullSafe(F.col("first")))
    )
    lines = lambda condition: F.collect_set(F.when(condition, F.col("line")))
    if open_words:
        found, gone = found.where("later"), F.collect_set("line")
    else:
        # Lines of recurring templates whose wording an earlier document has, and plain copies.
        renumbered = F.array_intersect(lines(ending == LEAF), lines((ending == WORDING) & F.col("later")))
        gone = F.array_union(lines(~ending.isin(LEAF, WORDING) & F.col("later")), renumbered)
    repeated = found.groupBy(F.col("id").alias("own_id"), F.col("text_hash").alias("own_hash")).agg(
        F.sort_array(gone).alias("dropped")
    )
    same = packed["id"].eqNullSafe(repeated["own_id"]) & (packed["text_hash"] == repeated["own_hash"])
    none = F.when(F.col(f"row.`{text}`").isNotNull(), F.array().cast("array<int>"))
    return packed.join(repeated, same, "left").select("row", F.coalesce("dropped", none).alias("dropped"))


def remaining_text(text: Column, dropped: Column) -> Column:
    """A text without the lines of the given numbers."""
    kept = F.filter(F.split(text, "\n"), lambda _, i: ~F.array_contains(dropped, i))
    return F.when(F.size(dropped) > 0, F.array_join(kept, "\n")).otherwise(text)


def drop_recurring_lines(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    min_documents: int = MIN_DOCUMENTS,
    min_copies: int | None = None,
    open_words: bool = True,
    min_words: int = 1,
) -> DataFrame:
    """The documents without lines that repeat a template, with their own columns.

    A document goes when dropped lines leave fewer than ``min_words`` words of
    it; documents that lose no line stay, however short. The dropped text is
    kept in the documents that held those lines first.
    """
    found = recurring_lines(docs, id_column, text, min_documents, min_copies, open_words)
    left = found.withColumn("left", remaining_text(F.col(f"row.`{text}`"), F.col("dropped")))
    words = F.regexp_count("left", F.lit(r"[^\x20\x09-\x0D]+"))
    scraps = F.when(F.size("dropped") > 0, words < min_words)
    return left.where(~F.coalesce(scraps, F.lit(False))).select(
        *[F.col("left").alias(c) if c == text else F.col(f"row.`{c}`").alias(c) for c in docs.columns]
    )


def recurring_template_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the numbers of its dropped lines and the text that remains."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return recurring_lines(docs, min_copies=MIN_COPIES, open_words=False).select(
        F.col("row.doc_id").alias("doc_id"),
        F.col("dropped").alias("dropped_lines"),
        remaining_text(F.col("row.text"), F.col("dropped")).alias("text"),
    )
