"""Reading chunk files as they lie in a positional store folder.

A car's folder in the positional layout holds one JSON Lines file per
chunk (``telemetry/<acronym>/chunk_NNN.json``, zero bytes when the chunk was
empty). These readers take folders, read the ``*.json`` files directly
inside them with Spark's JSON source (schema inferred over all records in
one distributed pass, or given), and report the files behind the scan.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitlane.functions.json_types import CORRUPT_COLUMN, parse_record, value_kind
from pitlane.functions.paths import CHUNK_PATH_PATTERN
from pitlane.functions.timestamps import parse_instant
from pitlane.operators.store_checks import infer_schema
from pitlane.sources.tables import CHANNELS

# Fields of a stored sample record and the types a typed table gives them.
RECORD_FIELDS = ("session_key", "driver_number", "date", *CHANNELS, "meeting_key")


def _globs(folders: str | Iterable[str]) -> list[str]:
    if isinstance(folders, str):
        folders = [folders]
    return [f"{f.rstrip('/')}/*.json" for f in folders]


def normalize_path(c):
    """'file:///x' and 'file:/x' name the same file; bring both to 'file:/x'."""
    return F.regexp_replace(c, r"^file:/+", "file:/")


def _normalize_text(p: str) -> str:
    return re.sub(r"^file:/+", "file:/", p)


def _qualified(path: str) -> str:
    """A folder as Spark's file metadata spells it ('/x' -> 'file:/x')."""
    has_scheme = re.match(r"^[A-Za-z][A-Za-z0-9+.-]*:", path) is not None
    return _normalize_text(path if has_scheme else "file:" + path)


def read_samples_json(spark: SparkSession, folders: str | Iterable[str], schema: T.StructType | str | None = None) -> DataFrame:
    """All ``*.json`` files directly inside the folders as one table, one row per line.

    Without ``schema`` the schema is inferred over every record, by the rules
    of :mod:`pitlane.functions.json_types`. A line that is not a JSON object (a
    blank one, an array, a cut-off record) becomes a row whose only non-null
    column is ``_corrupt_record``; an inferred schema has that column when there
    is such a line. Raises ``FileNotFoundError`` when a folder holds no ``.json`` file.
    """
    try:
        lines = spark.read.text(_globs(folders)).withColumnRenamed("value", "line")
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
            raise FileNotFoundError(f"no telemetry files in {folders}") from e
        raise
    is_record = parse_record("line").isNotNull()
    if schema is None:
        found = sorted((r["column_name"], r["data_type"]) for r in infer_schema(lines).collect())
        schema = T.StructType([T.StructField(name, T.DataType.fromDDL(kind)) for name, kind in found if name != CORRUPT_COLUMN])
        if not lines.where(~is_record).isEmpty():
            schema = schema.add(CORRUPT_COLUMN, "string")
    elif isinstance(schema, str):
        schema = T.StructType.fromDDL(schema)
    known = T.StructType([f for f in schema if f.name != CORRUPT_COLUMN])
    rows = lines.select("line", is_record.alias("ok"), F.when(is_record, F.from_json("line", known)).alias("record"))
    corrupt = F.when(~F.col("ok"), F.col("line"))
    return rows.select(*[(corrupt if f.name == CORRUPT_COLUMN else F.col("record")[f.name]).alias(f.name) for f in schema])


def source_files(spark: SparkSession, folders: str | Iterable[str]) -> DataFrame:
    """The files behind a scan of the folders: path, size_bytes and n_lines, empty files included.

    File names come from the scan's file list (so zero-byte files appear);
    sizes and line counts come from two column-pruned scans.
    """
    globs = _globs(folders)
    try:
        files = spark.read.text(globs).inputFiles()
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
            raise FileNotFoundError(f"no telemetry files in {folders}") from e
        raise
    names = spark.createDataFrame([(_normalize_text(f),) for f in files], "path string")
    sizes = (
        spark.read.format("binaryFile")
        .load(globs)
        .select(normalize_path(F.col("path")).alias("path"), F.col("length").alias("size_bytes"))
    )
    lines = (
        spark.read.text(globs)
        .select(normalize_path(F.col("_metadata.file_path")).alias("path"))
        .groupBy("path")
        .agg(F.count("*").alias("n_lines"))
    )
    return names.join(sizes, "path", "left").join(lines, "path", "left").select(
        "path",
        F.coalesce(F.col("size_bytes"), F.lit(0)).cast("bigint").alias("size_bytes"),
        F.coalesce(F.col("n_lines"), F.lit(0)).cast("bigint").alias("n_lines"),
    )


def chunk_file_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line of every chunk file under a positional store root: path (relative), line_no, line.

    Only files named like ``<year>/<slug>/race/telemetry/<acronym>/chunk_<digits>.json``
    are read. Each file is read whole (a chunk file holds one car's
    samples of one chunk, so it is small by construction) and split into
    numbered lines, blank ones too; a final newline ends the last line rather than starting
    an empty one.
    """
    root = root.rstrip("/")
    glob = f"{root}/*/*/race/telemetry/*/chunk_*.json"
    try:
        whole = spark.read.text(glob, wholetext=True)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
            return spark.createDataFrame([], "path string, line_no bigint, line string")
        raise
    full = normalize_path(F.col("_metadata.file_path"))
    prefix = _qualified(root) + "/"
    rel = F.when(full.startswith(prefix), F.substring(full, len(prefix) + 1, 1 << 30)).otherwise(full)
    body = F.regexp_replace(F.col("value"), r"\n\z", "")
    x = whole.where(F.length("value") > 0).select(rel.alias("path"), body.alias("body"))
    x = x.where(F.col("path").rlike(CHUNK_PATH_PATTERN))
    return x.select("path", F.posexplode(F.split("body", "\n")).alias("pos", "line")).select(
        "path", (F.col("pos") + 1).cast("bigint").alias("line_no"), "line"
    )


def whole_number(value) -> F.Column:
    """A VARIANT value as bigint when it is a whole number, else null."""
    return F.when(value_kind(value) == "int", F.try_variant_get(value, "$", "bigint"))


def typed_sample_lines(lines: DataFrame) -> DataFrame:
    """Parse chunk-file lines into typed samples plus the store keys of their path.

    Returns rows with path, line_no, ``ok`` (the line is a JSON object) and
    the typed fields: year, meeting_slug, name_acronym, chunk_number from
    the path; the ten record fields as bigint (a value that is not a whole
    number becomes null), with date as an instant. Unknown fields are dropped.
    """
    p = F.col("path")
    rec = parse_record("line")
    x = lines.select("path", "line_no", "line", rec.alias("record"))

    def field(name: str):
        return F.variant_get(F.col("record"), f"$['{name}']", "variant")

    typed = [
        parse_instant(F.try_variant_get(F.col("record"), "$['date']", "string")).alias("date")
        if f == "date"
        else whole_number(field(f)).alias(f)
        for f in RECORD_FIELDS
    ]

    def part(i: int):
        return F.regexp_extract(p, CHUNK_PATH_PATTERN, i)

    return x.select(
        "path",
        "line_no",
        "line",
        F.col("record").isNotNull().alias("ok"),
        part(1).cast("bigint").alias("year"),
        part(2).alias("meeting_slug"),
        part(3).alias("name_acronym"),
        part(4).cast("bigint").alias("chunk_number"),
        *typed,
    )
