"""The partitioned sample store with its manifest of completed chunks.

Layout under one root folder (any Hadoop-compatible file system)::

    samples/run_id=<r>/year=<y>/meeting_slug=<s>/name_acronym=<a>/part-*
    manifest/part-*.parquet     one row per completed chunk task
    catalog/meeting_key=<k>/part-*.json   one row per race, with its records whole

A download run writes its samples under a new ``run_id`` partition first
and appends its manifest rows second. Readers only see samples of runs
present in the manifest, so a run that fails between the two writes leaves
no visible rows, and the chunks it fetched are fetched again by the next
run: every stored row is visible exactly once. One writer at a time is
assumed.
"""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.operators.sizing import broadcast_if_small
from pitlane.sources.tables import CHANNELS

PARTITION_COLUMNS = ("year", "meeting_slug", "name_acronym")

SAMPLE_KEYS = "session_key bigint, driver_number bigint, chunk_number bigint, date timestamp"
PARTITION_SCHEMA = "year bigint, meeting_slug string, name_acronym string, run_id string"
#: What a stored sample holds beside its keys, unless the store is told otherwise.
CHANNEL_SCHEMA = ", ".join(f"{c} bigint" for c in CHANNELS)

MANIFEST_SCHEMA = (
    "session_key bigint, driver_number bigint, name_acronym string, chunk_number bigint, "
    "chunk_start timestamp, chunk_end timestamp, year bigint, meeting_slug string, "
    "n_records bigint, run_id string"
)
TASK_KEYS = ["session_key", "driver_number", "chunk_number"]

CATALOG_SCHEMA = (
    "meeting_name string, session_key bigint, date_start string, date_end string, "
    "roster array<struct<driver_number:bigint,name_acronym:string>>, year bigint, meeting_slug string, run_number bigint, "
    "records array<struct<kind:string,fields:array<struct<name:string,value:string>>>>, meeting_key bigint"
)

# JSON Lines form of stored instants: microseconds and an explicit offset.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"


def _exists(spark: SparkSession, reader) -> DataFrame | None:
    try:
        return reader()
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            return None
        raise


class ChunkStore:
    """A sample store rooted at ``root``; ``fmt`` is 'parquet' (default) or 'json' (JSON Lines).

    ``records`` is the schema of what a sample holds beside its keys.
    """

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet", records: str = CHANNEL_SCHEMA):
        if fmt not in ("parquet", "json"):
            raise ValueError("fmt must be 'parquet' or 'json'")
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt
        self.schema = f"{SAMPLE_KEYS}, {records}, {PARTITION_SCHEMA}"

    @property
    def samples_path(self) -> str:
        return f"{self.root}/samples"

    @property
    def manifest_path(self) -> str:
        return f"{self.root}/manifest"

    @property
    def catalog_path(self) -> str:
        return f"{self.root}/catalog"

    # -- reading ---------------------------------------------------------
    def manifest(self) -> DataFrame:
        """Completed chunk tasks (empty when nothing is stored yet)."""
        df = _exists(self.spark, lambda: self.spark.read.schema(MANIFEST_SCHEMA).parquet(self.manifest_path))
        return df if df is not None else self.spark.createDataFrame([], MANIFEST_SCHEMA)

    def raw_samples(self, run_id: str | None = None) -> DataFrame:
        """Every written sample row, also of runs that never completed; or only one run's, from its own folder."""
        reader = self.spark.read.schema(self.schema).option("basePath", self.samples_path)
        reader = reader.format(self.fmt).option("timestampFormat", JSON_TIMESTAMP_FORMAT)
        folder = self.samples_path if run_id is None else f"{self.samples_path}/run_id={run_id}"
        df = _exists(self.spark, lambda: reader.load(folder))
        return df if df is not None else self.spark.createDataFrame([], self.schema)

    def samples(self) -> DataFrame:
        """Visible samples: rows of runs recorded in the manifest.

        The run list has one row per download batch, so after its size
        check the semi-join is a broadcast, and filters on the partition
        columns still prune the scan.
        """
        runs = broadcast_if_small(self.manifest().select("run_id").distinct())
        return self.raw_samples().join(runs, "run_id", "left_semi")

    def catalog(self) -> DataFrame:
        df = _exists(self.spark, lambda: self.spark.read.schema(CATALOG_SCHEMA).json(self.catalog_path))
        return df if df is not None else self.spark.createDataFrame([], CATALOG_SCHEMA)

    # -- writing ---------------------------------------------------------
    def write_samples(self, rows: DataFrame, run_id: str) -> None:
        """Write one run's rows under its own run_id partition.

        Rows are clustered by car folder before the write. Adaptive execution
        then joins small folders in one task and cuts a busy car's folder into
        several, so files are neither tiny nor huge.
        """
        out = (
            rows.withColumn("run_id", F.lit(run_id))
            .hint("rebalance", *PARTITION_COLUMNS)
            .sortWithinPartitions(*PARTITION_COLUMNS, "session_key", "driver_number", "chunk_number", "date")
            .write.mode("append")
            .partitionBy("run_id", *PARTITION_COLUMNS)
        )
        if self.fmt == "json":
            out.option("ignoreNullFields", "false").option("timestampFormat", JSON_TIMESTAMP_FORMAT).json(
                self.samples_path
            )
        else:
            out.parquet(self.samples_path)

    def append_manifest(self, rows: DataFrame) -> None:
        """Append completed tasks; written as one small file per run."""
        cols = [c.split(" ")[0] for c in MANIFEST_SCHEMA.split(", ")]
        rows.select(*cols).repartition(1).write.mode("append").parquet(self.manifest_path)

    def write_catalog(self, races: DataFrame) -> None:
        """Replace the stored catalog rows of the given races; other races keep theirs.

        A race is one row in a folder named by its key, so it is replaced as a
        whole, also when its meeting was renamed or moved to another year.
        """
        cols = [c.split(" ")[0] for c in re.split(r", (?=\w+ )", CATALOG_SCHEMA)]
        (
            races.select(*cols)
            .repartition("meeting_key")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .option("ignoreNullFields", "false")
            .partitionBy("meeting_key")
            .json(self.catalog_path)
        )
