"""Session settings and the shared work folder.

Jobs that write tables (stores, snapshots, models, message sinks) put them
under one work folder. On a cluster it lives in the shared folder named by
``spark.checkpoint.dir`` (or ``spark.fieldsense.workDir`` when set), so every
executor sees it and lineage can be cut by writing there. Only when neither
is set, as in a local test session, a fresh private folder is made and
registered as the checkpoint folder.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

WORK_DIR_CONF = "spark.fieldsense.workDir"

# Settings a session needs for the library's semantics: UTC instants and
# adaptive execution (coalescing tiny shuffles, splitting skewed joins).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def builder(master: str | None = None, app_name: str = "fieldsense", shuffle_partitions: int | None = None):
    """A ``SparkSession.Builder`` with the settings the library relies on."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in RECOMMENDED_CONF.items():
        b = b.config(k, v)
    b = b.config("spark.ui.enabled", "false")
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return b


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC; all instants are UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder; one is made only when none is configured."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if spark.sparkContext.master.split("[")[0] != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        path = tempfile.mkdtemp(prefix="fieldsense-checkpoint-")
        spark.sparkContext.setCheckpointDir(path)
        path = spark.sparkContext.getCheckpointDir() or path
    return path.rstrip("/")


def work_dir(spark: SparkSession) -> str:
    """Root folder for tables the jobs write."""
    path = spark.conf.get(WORK_DIR_CONF, None)
    if not path:
        path = checkpoint_dir(spark) + "/fieldsense-work"
        spark.conf.set(WORK_DIR_CONF, path)
    return path.rstrip("/")


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """Stable folder of one job over one input folder.

    Re-running a job over the same input reuses it, which is what makes
    stores idempotent and models reusable.
    """
    digest = hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{work_dir(spark)}/{job}/{digest}"


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for a single run (scratch sinks, checkpoints of a replay)."""
    return f"{work_dir(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def read_parquet_or_none(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """Read a Parquet folder, or ``None`` when it does not exist yet."""
    try:
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)
    except AnalysisException:
        return None


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder (reliable checkpoint).

    Used by iterative jobs (tree growth, clustering rounds, hierarchy walks)
    so plans stay short and a lost executor never forces a replay of every
    earlier round.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per context).

    Operators that run NumPy inside tasks (``mapInPandas``,
    ``applyInPandasWithState``) pickle functions of this package by
    reference. When the application was not submitted with the package in
    ``--py-files``, the driver zips it once and hands it to ``addPyFile``,
    which serves it to every executor.
    """
    import os
    import zipfile

    import fieldsense

    sc = spark.sparkContext
    if getattr(sc, "_fieldsense_shipped", False):
        return
    if "fieldsense" in (sc.getConf().get("spark.submit.pyFiles") or ""):
        # submitted with --py-files: the executors have it already
        sc._fieldsense_shipped = True
        return
    pkg_dir = os.path.dirname(os.path.abspath(fieldsense.__file__))
    zip_path = os.path.join(tempfile.mkdtemp(prefix="fieldsense-pyfiles-"), "fieldsense.zip")
    with zipfile.ZipFile(zip_path, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith((".py", ".sql")):
                    full = os.path.join(base, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(zip_path)
    sc._fieldsense_shipped = True
