"""Secret scans: wide candidate patterns, and a random forest that removes false positives.

Long unbroken runs of letters and digits are candidates, and so is whatever is
assigned to a word like password. Most are harmless:
ordinary long words, card numbers, identifiers. A forest trained on labelled
findings tells them apart by their length, the transitions between kinds of
characters, how much of them a dictionary covers, where the text comes from,
and the words around them. Everything runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.session import fresh_folder

#: A candidate: at least so many characters of the kinds that keys are made of.
CANDIDATE = r"[A-Za-z0-9+/_\-]{16,}"
#: Labelled findings of each class that the forest is fitted on, at most.
MAX_LABELLED = 10_000
NEIGHBOURS = 3

#: Words that name a credential.
CREDENTIAL_WORDS = "password|passwd|pwd|secret|token|api|apikey|key|auth|bearer|credential|credentials|private"
#: A value of any length and kind assigned to such a word, at the end of some words.
ASSIGNED = rf"(?i)(?<![a-z])(?:{CREDENTIAL_WORDS})[\"']?\s*[=:]\s*[\"']?"
ASSIGNED_VALUE = ASSIGNED + r"([^\s\"']*[^\s\"',;.=:])[\"',;.)]*$"
#: Hashes and UUIDs.
IDENTIFIER = r"^([0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{64}|[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12})$"
#: Words that name harmless identifiers or examples.
HARMLESS_WORDS = "example|sample|test|dummy|hash|sha|commit|uuid|checksum|card|phone|order|isbn|page"
#: Frequent words and word parts of identifiers that people write.
DICTIONARY = (
    "example|sample|default|function|version|number|string|value|index|image|table|class|error|return|service|"
    "message|request|response|config|project|package|license|the|and|ing|tion|ent|ion|ver|sch|ment|que"
)
#: Kinds of places where findings are mostly harmless.
HARMLESS_PATHS = "test|example|sample|fixture|mock|docs?/"

FEATURES = [
    "length", "digits", "capitals", "letter_digit", "case_changes", "distinct", "hex_only", "dictionary",
    "harmless_path", "credential_near", "harmless_near", "assigned",
]


def find_candidates(docs: DataFrame, id_column: str = "doc_id", text: str = "text", path: str = "source") -> DataFrame:
    """Every candidate in every whole text, with its word number and the words around it.

    Null and empty texts have none. A null path counts as an empty one.
    Repeated rows give repeated findings.
    """
    words = F.split(F.col("text"), r"\s+")
    numbered = F.transform("words", lambda w, i: F.struct(i.alias("word"), w.alias("token")))
    upto = lambda i, token: F.concat_ws(" ", F.get("words", i - 2), F.get("words", i - 1), token)
    follows = lambda i, token: token.rlike("[=:].") | F.get("words", i - 1).rlike("[=:][\"']?$")
    candidate = lambda x: ((F.length(x["token"]) >= 16) & x["token"].rlike(CANDIDATE)) | (
        F.coalesce(follows(x["word"], x["token"]), F.lit(False)) & upto(x["word"], x["token"]).rlike(ASSIGNED_VALUE)
    )
    source = docs.select(
        F.col(id_column).alias("id"), F.coalesce(F.col(path), F.lit("")).alias("path"), F.col(text).alias("text")
    ).where(F.col("text").rlike(CANDIDATE) | F.col("text").rlike(ASSIGNED))
    found = source.select("id", "path", words.alias("words")).select(
        "id", "path", "words",
        F.explode(F.filter(numbered, candidate)).alias("x"),
    )
    at = F.col("x.word")
    near = lambda start, n: F.lower(F.array_join(F.slice("words", start, n), " "))
    before = near(F.greatest(at - NEIGHBOURS + 1, F.lit(1)), F.least(at, F.lit(NEIGHBOURS)))
    # An assigned value is one finding as a whole, also where it holds a long run.
    named = found.withColumn("assigned", F.regexp_extract(upto(at, F.col("x.token")), ASSIGNED_VALUE, 1))
    is_named = F.col("assigned") != ""
    runs = F.regexp_extract_all(F.col("x.token"), F.lit(f"({CANDIDATE})"))
    ahead = F.when(is_named, F.expr("substring(x.token, 1, locate(assigned, x.token) - 1)")).otherwise(
        F.regexp_replace("x.token", CANDIDATE, " ")
    )
    return named.select(
        "id", "path", at.alias("word"),
        F.explode(F.when(is_named, F.array("assigned")).otherwise(runs)).alias("value"),
        F.concat_ws(" ", before, F.lower(ahead)).alias("before"),
        near(at + 2, F.lit(1)).alias("after"),
    )


def with_features(findings: DataFrame) -> DataFrame:
    """Add the numbers that the forest decides by."""
    value, length = F.col("value"), F.length("value").cast("double")
    share = lambda pattern: F.regexp_count(value, F.lit(pattern)) / length
    flag = lambda c: c.cast("double")
    word = lambda words: rf"(?<![a-z])({words})(?![a-z])"
    around = F.concat_ws(" ", "before", "after")
    return findings.select(
        "*",
        length.alias("length"),
        share("[0-9]").alias("digits"),
        share("[A-Z]").alias("capitals"),
        share("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])").alias("letter_digit"),
        share("[a-z](?=[A-Z])|[A-Z](?=[a-z])").alias("case_changes"),
        (F.size(F.array_distinct(F.split(value, ""))) / F.least(length, F.lit(64.0))).alias("distinct"),
        flag(value.rlike("^[0-9a-f]+$")).alias("hex_only"),
        (1 - F.length(F.regexp_replace(F.lower(value), DICTIONARY, "")) / length).alias("dictionary"),
        flag(F.lower("path").rlike(HARMLESS_PATHS)).alias("harmless_path"),
        flag(around.rlike(word(CREDENTIAL_WORDS))).alias("credential_near"),
        flag(around.rlike(word(HARMLESS_WORDS))).alias("harmless_near"),
        flag(F.col("before").rlike(r"[=:]\s*[\"']?\s*$")).alias("assigned"),
    )


def label_by_format(findings: DataFrame) -> DataFrame:
    """Label the findings whose format leaves no doubt, and leave out all others.

    Keys with an issuer's prefix, and mixed values assigned to the name of a
    credential, are secrets (1). Plain words, also in capitals, plain numbers, and
    hashes and UUIDs that the words around them call harmless are not (0).
    """
    value = F.col("value")
    issued = value.rlike("^(AKIA|ASIA)[A-Z0-9]{16}$|^gh[pousr]_[A-Za-z0-9]{36}$|^xox[bap]-|^sk_live_[A-Za-z0-9]{16,}$")
    mixed = value.rlike("[0-9]") & value.rlike("[A-Za-z]") & (F.length(value) >= 8)
    named = F.col("before").rlike(rf"{ASSIGNED}\s*$")
    around = F.concat_ws(" ", "before", "after")
    said = lambda words: around.rlike(rf"(?<![a-z])({words})(?![a-z])")
    identifier = value.rlike(IDENTIFIER) & said(HARMLESS_WORDS) & ~said(CREDENTIAL_WORDS)
    plain = value.rlike("^[A-Za-z]?[a-z]+$|^[A-Z]+$|^[0-9]+$|^[-_/+]+$")
    label = F.when(issued | (mixed & named), 1.0).when(plain | identifier, 0.0)
    return findings.withColumn("label", label).where("label is not null")


def fit_forest(labelled: DataFrame, max_labelled: int = MAX_LABELLED, seed: int = 7) -> PipelineModel | None:
    """Fit a random forest on findings with a ``label`` of 0 or 1, at most ``max_labelled`` of each.

    The sample is chosen by the hash of the value, so it doesn't depend on
    the order of rows. Returns None where a class has no finding: there is
    nothing to tell apart.
    """
    sample = None
    for label in (0.0, 1.0):
        part = labelled.where(F.col("label") == label).orderBy(F.xxhash64("value", "id", "word")).limit(max_labelled)
        sample = part if sample is None else sample.unionByName(part)
    folder = fresh_folder(labelled.sparkSession, "labelled_findings")
    with_features(sample).select("label", *FEATURES).write.parquet(folder)
    rows = labelled.sparkSession.read.parquet(folder)
    if rows.select("label").distinct().count() < 2:
        return None
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    forest = RandomForestClassifier(numTrees=40, maxDepth=8, seed=seed, featureSubsetStrategy="sqrt")
    return PipelineModel([assembler, forest.fit(assembler.transform(rows))])


def remove_false_positives(findings: DataFrame, model: PipelineModel | None) -> DataFrame:
    """The findings that the forest takes for secrets, with its vote; all of them without a forest."""
    if model is None:
        return findings.withColumn("vote", F.lit(None).cast("double"))
    vote: Column = F.element_at(F.col("votes"), 2)
    judged = model.transform(with_features(findings))
    return judged.withColumn("votes", vector_to_array("probability")).withColumn("vote", vote).where(
        F.col("prediction") == 1
    ).select(*findings.columns, "vote")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every secret in the documents: its word number, value and the forest's vote."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "source")
    folder = fresh_folder(spark, "secret_candidates")
    find_candidates(docs).write.parquet(folder)
    candidates = spark.read.parquet(folder)
    model = fit_forest(label_by_format(candidates))
    return remove_false_positives(candidates, model).select(
        F.col("id").alias("doc_id"), "word", "value", "before", "vote"
    )
