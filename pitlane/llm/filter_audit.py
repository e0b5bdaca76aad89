"""What each filter of a cleaning chain removes, in every order, and its fair share of the removals.

Filters overlap: what one removes, a later one would have removed too. The
texts are judged once, each with one bit per failed filter. From the counts of
the bit patterns follows what every coalition of filters removes together, and
everything else follows from that table:

* a step of an order removes the difference between two coalitions;
* the Shapley value of a filter is its removals averaged over all orders. It is
  the solution of a least-squares problem over the coalitions, weighted by the
  Shapley kernel, whose values must add up to what all filters remove. Its
  normal equations are solved in rational numbers, so the result is exact.
"""

from __future__ import annotations

import string
from fractions import Fraction
from itertools import permutations
from math import comb, factorial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitlane.session import fresh_folder

#: Counted per part and bit pattern: all documents, good ones and toxic ones.
WEIGHTS = ("n", "good", "toxic")


def solve(matrix: list[list[Fraction]], right: list[list[Fraction]]) -> list[list[Fraction]]:
    """The solution of linear equations with several right-hand sides, by elimination in rational numbers."""
    rows = [[*a, *b] for a, b in zip(matrix, right, strict=True)]
    size = len(rows)
    for i in range(size):
        pivot = next(r for r in range(i, size) if rows[r][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for r in range(size):
            if r != i and rows[r][i]:
                rows[r] = [x - rows[r][i] * y for x, y in zip(rows[r], rows[i], strict=True)]
    return [row[size:] for row in rows]


def shapley_coefficients(n_filters: int) -> list[list[int]]:
    """By which number each coalition's removals count towards each filter's sum over all orders.

    The normal equations are the same for every table of removals, so they are
    solved once, for all tables: entry [i][s] belongs to filter i and the
    coalition whose members are the bits of s. Sums over all orders are n!
    times the Shapley values, and whole numbers.
    """
    full = (1 << n_filters) - 1
    kernel = {
        s: Fraction(n_filters - 1, comb(n_filters, k := s.bit_count()) * k * (n_filters - k)) for s in range(1, full)
    }
    has = lambda s, i: s >> i & 1
    filters = range(n_filters)
    # One more unknown, the Lagrange multiplier, makes the values add up to the full coalition.
    matrix = [[sum((w for s, w in kernel.items() if has(s, i) and has(s, j)), Fraction(0)) for j in filters] + [Fraction(1)]
              for i in filters]
    matrix.append([Fraction(1)] * n_filters + [Fraction(0)])
    right = [[kernel.get(s, Fraction(0)) * has(s, i) for s in range(full + 1)] for i in filters]
    right.append([Fraction(s == full) for s in range(full + 1)])
    scaled = [[x * factorial(n_filters) for x in row] for row in solve(matrix, right)[:n_filters]]
    if any(x.denominator != 1 for row in scaled for x in row):
        raise ArithmeticError("the sums over all orders are not whole numbers")
    return [[int(x) for x in row] for row in scaled]


def _earlier_copy(ledger: DataFrame, bit: int) -> DataFrame:
    """The bit patterns with ``bit`` set for rows whose text a smaller id has, counted by part.

    Only the rows with a text's smallest id lack the bit. Spark keeps just these
    of each task before it moves any, so a text that a third of all rows share
    doesn't meet in one task.
    """
    by_part = lambda df: df.groupBy("part", "failures").agg(
        F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")
    )
    smallest = F.rank().over(Window.partitionBy("text_digest").orderBy("id"))
    first = ledger.where("id is not null").withColumn("place", smallest).where("place = 1").drop("place")
    unique = by_part(first.unionByName(ledger.where("id is null")))
    flagged = lambda f: F.col("failures").bitwiseOR(F.lit(f))
    minus = unique.select("part", flagged(bit).alias("failures"), *[(-F.col(c)).alias(c) for c in WEIGHTS])
    everything = by_part(ledger).withColumn("failures", flagged(bit))
    return everything.unionByName(minus).unionByName(unique)


def failure_patterns(
    docs: DataFrame, labels: DataFrame, filters: list[Column], part: str = "source", id_column: str = "doc_id", text: str = "text"
) -> DataFrame:
    """How many documents, good and toxic ones fail which filters, per part: (part, failures, n, good, toxic).

    ``filters`` are failure conditions over ``text`` (never null there); one
    more filter follows them, which removes texts that a smaller id has too.
    ``labels`` has id, quality and toxic: a document is good (toxic) if any of
    its labels says 1. Rows without an id have no label, and no smaller or
    larger id. A null text is an empty one, a null part the empty string.
    """
    folder = fresh_folder(docs.sparkSession, "filter_failures")
    own = docs.select(
        F.col(f"`{id_column}`").alias("id"),
        F.coalesce(F.col(f"`{part}`").cast("string"), F.lit("")).alias("part"),
        F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"),
    )
    failures = F.lit(0)
    for i, failed in enumerate(filters):
        failures = failures.bitwiseOR(F.when(failed, F.lit(1 << i)).otherwise(F.lit(0)))
    judged = own.select("id", "part", failures.alias("failures"), F.unhex(F.sha2("text", 256)).alias("text_digest"))
    known = labels.groupBy(F.col(id_column).alias("id")).agg(
        (F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic")
    )
    # Written once, without the texts: two counts read it.
    judged.join(known, "id", "left").write.parquet(folder)
    counted = _earlier_copy(docs.sparkSession.read.parquet(folder), 1 << len(filters))
    return counted.groupBy("part", "failures").agg(*[F.sum(c).alias(c) for c in WEIGHTS])


def audit_orders(patterns: DataFrame, n_filters: int) -> DataFrame:
    """One row per part, order of the filters and step, from the counts of :func:`failure_patterns`.

    Filters are named A, B, C... by their bits. ``kept``, ``removed``,
    ``good_lost`` and ``toxic_lost`` belong to the step; ``redundant`` documents
    fail its filter but are gone before, ``unique_fails`` fail no other filter.
    ``shapley`` is what the filter removes, summed over all orders.
    """
    coalitions = range(1 << n_filters)
    removed_by = lambda c: F.array(
        *[F.sum(F.when(F.col("failures").bitwiseAND(F.lit(s)) != 0, F.col(c)).otherwise(F.lit(0))) for s in coalitions]
    )
    tables = patterns.groupBy("part").agg(F.sum("n").alias("total"), *[removed_by(c).alias(c) for c in WEIGHTS])
    shares = F.array(
        *[
            sum((F.col("n")[s] * F.lit(c) for s, c in enumerate(row) if c), F.lit(0).cast("bigint"))
            for row in shapley_coefficients(n_filters)
        ]
    )
    names = string.ascii_uppercase[:n_filters]
    orders = F.array(*[F.lit("".join(p)) for p in permutations(names)])
    steps = tables.withColumn("shares", shares).withColumn("filter_order", F.explode(orders))
    steps = steps.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(n_filters))))
    number = lambda letter: F.ascii(letter) - F.lit(ord("A"))
    at = lambda k: number(F.substring("filter_order", k, F.lit(1)))
    coalition = lambda last: F.aggregate(
        F.slice(F.sequence(F.lit(1), F.lit(n_filters)), F.lit(1), last), F.lit(0),
        lambda s, k: s + F.call_function("shiftleft", F.lit(1), at(k)),
    )
    steps = steps.select(
        "*", at(F.col("step")).alias("filter"), coalition(F.col("step") - 1).alias("before"), coalition(F.col("step")).alias("after")
    )
    alone = F.call_function("shiftleft", F.lit(1), F.col("filter"))
    everyone = F.lit(len(coalitions) - 1)
    lost = lambda c: F.col(c)[F.col("after")] - F.col(c)[F.col("before")]
    return steps.select(
        "part",
        "filter_order",
        "step",
        (F.col("total") - F.col("n")[F.col("after")]).alias("kept"),
        lost("n").alias("removed"),
        (F.col("n")[alone] - lost("n")).alias("redundant"),
        (F.col("n")[everyone] - F.col("n")[everyone - alone]).alias("unique_fails"),
        lost("good").alias("good_lost"),
        lost("toxic").alias("toxic_lost"),
        F.col("shares")[F.col("filter")].alias("shapley"),
    )


def text_filters() -> list[Column]:
    """Failure conditions over ``text``: short, repetitive, many capitals, symbols of markup or code."""
    words = F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda w: w != "")
    counts = F.transform(F.array(words), lambda w: F.struct(F.size(w).alias("words"), F.size(F.array_distinct(w)).alias("distinct")))[0]
    capitals = F.char_length("text") - F.char_length(F.translate("text", string.ascii_uppercase, ""))
    return [
        counts["words"] < 50,
        100 * counts["distinct"] < 65 * counts["words"],
        100 * capitals > 5 * F.char_length("text"),
        F.col("text").rlike(r"[#$%&*|]"),
    ]


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of four text filters and exact deduplication, for every source and order."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "source", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    filters = text_filters()
    return audit_orders(failure_patterns(docs, labels, filters), len(filters) + 1)
