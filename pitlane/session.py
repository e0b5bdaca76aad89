"""Session settings and shared scratch space.

Operators never create or stop a SparkSession: the caller owns it. The
helpers here read what the session says about where durable intermediate
data may live (``spark.checkpoint.dir``) and hand out fresh folders there.
"""

from __future__ import annotations

import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Raises when the session names none: durable intermediates must live on
    storage every executor can reach, so there is no silent local fallback.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_DIR_KEY} is not set; point it at shared storage (e.g. an HDFS or object-store folder)"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the checkpoint root, for one run of one job."""
    return f"{checkpoint_root(spark)}/pitlane/{purpose}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to the shared checkpoint folder (reliable checkpoint).

    Used where a plan re-reads an intermediate several times, or where the
    intermediate comes from side effects that must not run twice.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of the session's executors.

    Jobs that run Python on executors call this first. The package is zipped
    on the Spark driver, once per application, and handed out with
    ``addPyFile``, as ``--py-files`` would; Spark's own file service brings it
    to every executor, whatever storage the cluster uses.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package = Path(__file__).resolve().parent
    target = Path(tempfile.mkdtemp(prefix="pitlane-")) / "pitlane.zip"
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in sorted(package.rglob("*.py")):
            archive.write(source, source.relative_to(package.parent))
    sc.addPyFile(str(target))
    _SHIPPED.add(sc.applicationId)
