"""Session helpers: building a session for local runs and locating the shared store.

Every job that writes a book, a model or a score table writes it under the *store*:
``riskbook.store.dir`` when the session sets it, otherwise a ``riskbook`` folder inside
the cluster's shared ``spark.checkpoint.dir``.  Jobs never fall back to a machine-local
temporary folder: on a cluster the checkpoint directory names shared storage.
"""

from __future__ import annotations

import hashlib
import os
import re
import tempfile

from pyspark.sql import SparkSession

STORE_CONF = "riskbook.store.dir"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(app_name: str = "riskbook", cores: int = 8, shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """A local session tuned for small data; on a cluster use the cluster's own session."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if checkpoint_dir:
        builder = builder.config(CHECKPOINT_CONF, checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir:
        ensure_checkpoint_dir(spark, checkpoint_dir)
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint directory the session names, if any."""
    value = spark.conf.get(CHECKPOINT_CONF, None)
    if value:
        return value
    value = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def ensure_checkpoint_dir(spark: SparkSession, default: str | None = None) -> str:
    """Return the session's checkpoint directory, setting ``default`` only when none is set."""
    current = checkpoint_dir(spark)
    if current:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(current)
        return current
    if default is None:
        raise RuntimeError(
            f"no {CHECKPOINT_CONF} is set; configure a shared directory for checkpoints and outputs")
    spark.conf.set(CHECKPOINT_CONF, default)
    spark.sparkContext.setCheckpointDir(default)
    return default


def store_dir(spark: SparkSession) -> str:
    """Root folder for books, models, scores and stream state.

    ``riskbook.store.dir`` when set, else a ``riskbook`` folder in ``spark.checkpoint.dir``.  A
    local-mode session without either gets its own temporary checkpoint folder; a cluster
    session must name shared storage.
    """
    explicit = spark.conf.get(STORE_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    base = checkpoint_dir(spark)
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {STORE_CONF} or {CHECKPOINT_CONF} to shared storage before writing books or models")
        base = tempfile.mkdtemp(prefix="riskbook-")
    base = ensure_checkpoint_dir(spark, base)
    return base.rstrip("/") + "/riskbook"


def dataset_store(spark: SparkSession, source_dir: str) -> str:
    """Store folder of one input dataset, so books of different inputs never mix."""
    address = source_dir if re.match(r"[A-Za-z][A-Za-z0-9+.-]*:", source_dir) else os.path.abspath(source_dir)
    tag = hashlib.sha1(address.encode()).hexdigest()[:12]
    name = os.path.basename(os.path.normpath(source_dir)) or "data"
    return f"{store_dir(spark)}/{name}-{tag}"


def derived_store(spark: SparkSession, source_dir: str) -> str:
    """Store folder of what follows from the input tables alone: books, base tables and prepared features.

    Its name holds the tables' names, sizes and times of change, so new data gets a new folder and
    nothing derived from older data is reused.
    """
    folder = spark._jvm.org.apache.hadoop.fs.Path(source_dir)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    facts = []
    for table in files.listStatus(folder):
        content = files.getContentSummary(table.getPath())
        facts.append((table.getPath().getName(), table.getModificationTime(), content.getLength(), content.getFileCount()))
    return f"{dataset_store(spark, source_dir)}/data-{hashlib.sha1(repr(sorted(facts)).encode()).hexdigest()[:12]}"
