"""Session settings, the shared working folder and broadcast guards."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest row count a side may have to be broadcast by the helpers below:
# narrow lookup tables (a word and an id) may have this many rows; tables of
# vectors use VECTOR_BROADCAST_ROWS (100 floats a row, about 80 MB at most).
DEFAULT_BROADCAST_ROWS = 2_000_000
VECTOR_BROADCAST_ROWS = 200_000


def build_session(app_name: str = "crisisflow", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE, Arrow, no UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names storage every executor can reach.  When it
    is unset and Spark runs in local mode (tests, a laptop), a private folder
    is created once and registered as the checkpoint directory.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
        if root:
            # SparkContext appends a per-application sub-folder; use its parent.
            root = root.rstrip("/").rsplit("/", 1)[0]
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        root = tempfile.mkdtemp(prefix="crisisflow-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def _join(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/")] + [p.strip("/") for p in parts if p])


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder (not created)."""
    return _join(checkpoint_root(spark), "crisisflow", *parts)


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, unique path under the shared folder for one run's outputs."""
    return work_path(spark, *parts, uuid.uuid4().hex)


def written(df: DataFrame, *name: str) -> DataFrame:
    """``df`` as a table under the shared folder.  What follows reads the
    table, so nothing is computed twice and a lost executor costs little."""
    path = fresh_path(df.sparkSession, *name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def fingerprint(*values: object) -> str:
    """Short stable digest of the inputs and parameters of a saved artifact."""
    text = "\x1f".join(str(v) for v in values)
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:16]


def input_signature(spark: SparkSession, path: str) -> str:
    """Size and modification time of a file or folder (top level), so saved
    artifacts are refitted when their input changes."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(conf)
    if not fs.exists(hpath):
        return "missing"
    parts = [f"{st.getPath().getName()}:{st.getLen()}:{st.getModificationTime()}"
             for st in fs.listStatus(hpath)]
    return fingerprint(*sorted(parts))


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its (possibly remote) file system."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(conf).exists(hpath)


def publish(spark: SparkSession, write, path: str) -> None:
    """Write an artifact to a private sibling folder with ``write(folder)``,
    then rename it to ``path`` in one step, so readers never see a partly
    written artifact.  If another run published ``path`` first, that copy is
    kept and this run's folder is removed."""
    tmp = f"{path}.part-{uuid.uuid4().hex}"
    write(tmp)
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    src, dst = jvm.org.apache.hadoop.fs.Path(tmp), jvm.org.apache.hadoop.fs.Path(path)
    fs = src.getFileSystem(conf)
    if fs.exists(dst) or not fs.rename(src, dst):
        fs.delete(src, True)


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` only after counting it under ``max_rows``.

    Above the bound the DataFrame is returned unchanged and the join is left to
    the planner (sort-merge with adaptive skew handling).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
