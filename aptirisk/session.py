"""Session settings and the shared work folder.

Jobs that cut lineage, save models or write result tables put their files under
the folder the cluster names in ``spark.checkpoint.dir``. That folder must be on
shared storage on a cluster; only a local-mode session without the setting gets a
private temporary folder (tests and single-machine runs).
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

# Tables that saved results are made from; models and bundles depend on the labelled ones only.
SAVED_FROM = ("a_sittings", "b_sittings", "train_labels", "score_requests")
TRAINED_FROM = ("a_sittings", "b_sittings", "train_labels")

# Settings a job session should carry: adaptive execution re-plans joins and
# coalesces shuffle partitions at runtime and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "aptirisk",
                  extra: dict | None = None) -> SparkSession:
    """A session with the recommended settings (for local runs and tests)."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Uses ``spark.checkpoint.dir`` (or the context's checkpoint folder) when set.
    A local-mode session without it gets a fresh temporary folder; any other
    session without it is an error, because a machine-local folder is not
    visible to the other executors.
    """
    cached = spark.conf.get("aptirisk.work.root", None)
    if cached:
        return cached
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        jdir = sc._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="aptirisk-ckpt-")
    if sc._jsc.sc().getCheckpointDir().isEmpty():
        sc.setCheckpointDir(root)
    root = root.rstrip("/")
    spark.conf.set("aptirisk.work.root", root)
    return root


def work_path(spark: SparkSession, *parts: str, key: str | None = None) -> str:
    """A library-owned folder under the checkpoint root.

    ``key`` (for example the input folder) gives each input its own folder, so
    results of different inputs never overwrite each other.
    """
    root = checkpoint_root(spark)
    segs = ["aptirisk", *parts]
    if key is not None:
        segs.append(hashlib.sha1(key.encode()).hexdigest()[:12])
    return "/".join([root] + segs)


def _file_system(spark: SparkSession, path: str):
    """The Hadoop path and its file system; a path without a scheme lies in the cluster's default one."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop file system."""
    hpath, fs = _file_system(spark, path)
    return fs.exists(hpath)


def input_key(spark: SparkSession, data_dir: str, tables=SAVED_FROM) -> str:
    """The input folder with the names, sizes and times of its files of ``tables``.

    Saved tables and models carry it in their path, so new or changed input
    files never meet results of the old ones.
    """
    hpath, fs = _file_system(spark, data_dir)
    found = []
    for table in fs.listStatus(hpath):
        if table.getPath().getName().rpartition(".")[0] in tables:
            # A folder of part files counts by its files.
            files = fs.listStatus(table.getPath()) if table.isDirectory() else [table]
            found += [f"{table.getPath().getName()}/{f.getPath().getName()} {f.getLen()} {f.getModificationTime()}" for f in files]
    return "\n".join([data_dir, *sorted(found)])


def reliable_checkpoint(df):
    """Cut the lineage of ``df`` with a reliable checkpoint in the shared folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
