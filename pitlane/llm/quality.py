"""Quality rules: evaluate every rule once, keep the outcomes as bits, decide later.

``quality_ledger`` measures each document and stores which rules it fails as
one bit each. Policies (named, versioned sets of rules) read only the bits,
so a new policy or an ablation never touches the texts again.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.llm.text_blocks import NOT_SPACE, Texts, measure_rows, mix, per_text, unspaced_characters, words_of

REPEAT_WINDOW = 8
MIN_WORDS = 20
SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
NOT_NEWLINE = np.arange(256) != 0x0A

MEASURES = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_lines bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, longest_word bigint, n_bytes bigint, n_unspaced bigint"
)


@dataclass(frozen=True)
class Rule:
    """A condition over the measures that marks a bad document. The bit never changes once used."""

    bit: int
    name: str
    fails: str


RULES = (
    Rule(0, "few_words", f"n_words < {MIN_WORDS}"),
    Rule(1, "repeated_windows", "100 * n_repeat_words > 30 * n_words"),
    Rule(2, "symbols", "10 * n_symbols > n_words"),
    Rule(3, "repeated_lines", "n_dup_lines > 2 and 10 * n_dup_lines > 3 * n_lines"),
    Rule(4, "short_words", "word_chars < 2 * n_words"),
    Rule(5, "long_words", "word_chars - n_unspaced - longest_word > 20 * n_words"),
    Rule(6, "endless_word", "longest_word > 1000 and 2 * longest_word > n_bytes"),
)


@dataclass(frozen=True)
class Policy:
    """Documents failing more than ``tolerated`` of the named rules are rejected."""

    name: str
    version: int
    rules: tuple[str, ...]
    tolerated: int = 0

    @property
    def mask(self) -> int:
        return sum(1 << r.bit for r in RULES if r.name in self.rules)


BASE = Policy("base", 1, ("few_words", "repeated_windows"))
STANDARD = Policy("standard", 2, tuple(r.name for r in RULES))
POLICIES = (BASE, STANDARD)


def _repeats(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(twice, keys), len(twice) - 1)
    return twice[at] == keys


def _measure(texts: Texts) -> list[pa.Array]:
    data, bounds = texts.data, texts.bounds
    words = words_of(texts, NOT_SPACE)
    n_words = words.counts()

    characters = NOT_SPACE[data] & ((data & 0xC0) != 0x80)
    start, hashes = words.windows(REPEAT_WINDOW)
    again = start[_repeats(mix(hashes + words.text[start].astype(np.uint64)))]
    change = np.bincount(again, minlength=len(words) + 1) - np.bincount(again + REPEAT_WINDOW, minlength=len(words) + 1)
    repeated = np.cumsum(change)[: len(words)] > 0

    lines = words_of(texts, NOT_NEWLINE)
    filled = np.searchsorted(words.start, lines.end) > np.searchsorted(words.start, lines.start)
    line_text = lines.text[filled]
    n_lines = np.bincount(line_text, minlength=len(texts))
    keys = mix(lines.hashes[filled] + line_text.astype(np.uint64))
    distinct = np.bincount(line_text[np.unique(keys, return_index=True)[1]], minlength=len(texts))

    unspaced = unspaced_characters(data)
    single = words_of(texts, NOT_SPACE, characters=True) if unspaced.any() else words
    longest = np.zeros(len(texts), np.int64)
    np.maximum.at(longest, single.text, single.end - single.start)
    return [
        pa.array(x.astype(np.int64))
        for x in (
            n_words,
            texts.count(characters),
            texts.count(SYMBOLS[data]),
            n_lines,
            n_lines - distinct,
            per_text(repeated, words.first),
            longest,
            texts.count(NOT_SPACE[data]),
            texts.count(unspaced),
        )
    ]


def quality_ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """Every document as ``row``, its measures and its failed rules as ``quality``.

    Words are runs without ASCII white space. ``word_chars`` counts their code
    points, ``n_symbols`` the characters ``#*$%&|<>`` of the text, ``n_lines``
    the lines with a word, ``n_dup_lines`` those equal to an earlier one,
    ``n_repeat_words`` the words inside 8-word windows that the text has twice
    or more. ``n_bytes`` is the size of all words, ``longest_word`` that of the
    longest, and ``n_unspaced`` the number of characters of scripts without
    spaces, each of which is a word of its own for ``longest_word``. Word-length
    rules leave such characters out, and one endless word counts against a
    text only if it is most of it. ``quality.failures`` has bit b set
    when the rule with that bit fails. A null or empty text has no words and
    fails ``few_words``. Rows are neither moved nor merged, so repeated rows
    and rows with null ids each get their own entry.
    """
    ledger = measure_rows(docs, text, "quality", MEASURES, _measure)
    m = F.col("quality")
    names = [f.name for f in ledger.schema["quality"].dataType.fields]
    failures: Column = F.lit(0).cast("bigint")
    for rule in RULES:
        failed = F.expr(_on(rule.fails, names))
        failures = failures.bitwiseOR(F.when(failed, F.lit(1 << rule.bit)).otherwise(F.lit(0)).cast("bigint"))
    return ledger.withColumn("quality", F.struct(*[m[n].alias(n) for n in names], failures.alias("failures")))


def _on(condition: str, names: list[str]) -> str:
    return " ".join(f"quality.{w}" if w in names else w for w in condition.split())


def verdict(policy: Policy, failures: Column) -> Column:
    """True where a policy keeps a document, given its failure bits."""
    return F.bit_count(failures.bitwiseAND(F.lit(policy.mask).cast("bigint"))) <= policy.tolerated


def ablations(ledger: DataFrame, policies: tuple[Policy, ...] = POLICIES) -> DataFrame:
    """What each rule does in each policy: documents failing it, and documents only it rejects.

    Works on the distinct failure patterns with their counts, of which there
    are at most two to the power of the number of rules.
    """
    patterns = ledger.groupBy(F.col("quality.failures").alias("failures")).agg(F.count("*").alias("n"))
    cases = F.array(
        *[
            F.struct(
                F.lit(p.name).alias("policy"),
                F.lit(p.version).alias("version"),
                F.lit(p.tolerated).alias("tolerated"),
                F.lit(p.mask).cast("bigint").alias("mask"),
                F.lit(r.name).alias("rule"),
                F.lit(1 << r.bit).cast("bigint").alias("bit"),
            )
            for p in policies
            for r in RULES
            if r.name in p.rules
        ]
    )
    failed = F.col("failures").bitwiseAND(F.col("mask"))
    return (
        patterns.select("failures", "n", F.explode(cases).alias("c"))
        .select("failures", "n", "c.*")
        .groupBy("policy", "version", "rule")
        .agg(
            F.sum(F.when(failed.bitwiseAND(F.col("bit")) != 0, F.col("n")).otherwise(0)).alias("failed"),
            F.sum(
                F.when(
                    (F.bit_count(failed) == F.col("tolerated") + 1) & (failed.bitwiseAND(F.col("bit")) != 0), F.col("n")
                ).otherwise(0)
            ).alias("rejected_by_it_alone"),
        )
    )


def keep_good_documents(docs: DataFrame, policy: Policy = STANDARD, text: str = "text") -> DataFrame:
    """The documents that a policy keeps, with their own columns."""
    return quality_ledger(docs, text).where(verdict(policy, F.col("quality.failures"))).select("row.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures, failure bits and verdict of the standard policy for every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    q = F.col("quality")
    failures = q["failures"]
    return quality_ledger(docs).select(
        F.col("row.doc_id").alias("doc_id"),
        *[q[n].alias(n) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        (~verdict(BASE, failures)).alias("base_failed"),
        (verdict(BASE, failures) & verdict(STANDARD, failures)).alias("kept"),
        failures.alias("failures"),
        q["n_lines"].alias("n_lines"),
        q["longest_word"].alias("longest_word"),
    )
