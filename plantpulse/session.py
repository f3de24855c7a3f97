"""Session helpers: recommended settings and the shared working folder."""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings a job of this package expects; applied by ``build_session`` and
# checked by nothing else, so a cluster's own configuration always wins.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def build_session(app_name: str = "plantpulse", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A path under the cluster's shared checkpoint folder.

    Jobs that must write intermediate tables, models or stream checkpoints put
    them under ``spark.checkpoint.dir`` so that every executor sees them and a
    lost executor never takes them along.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        base = _scratch_checkpoint_dir(spark)
    return os.path.join(base, "plantpulse", *parts)


def _scratch_checkpoint_dir(spark: SparkSession) -> str:
    """A scratch checkpoint folder, set only when the session names none.

    That happens in local runs and tests. A cluster sets
    ``spark.checkpoint.dir`` to shared storage, and then this is never used.
    """
    import tempfile
    if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    folder = tempfile.mkdtemp(prefix="plantpulse-checkpoints-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir() or folder


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a folder to write to."""
    shared_dir(spark)


def table_path(folder: str, name: str) -> str:
    """Path of a table stored as ``<folder>/<name>.parquet``."""
    return os.path.join(folder, f"{name}.parquet")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the file system that holds it (local, HDFS, object store)."""
    store, hpath = _store(spark, path)
    return bool(store.exists(hpath))


def _store(spark: SparkSession, path: str):
    """The Hadoop file system that holds a path, and the path as it takes it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder, sorted; none if it does not exist."""
    store, hpath = _store(spark, path)
    return sorted(s.getPath().getName() for s in store.listStatus(hpath)) if store.exists(hpath) else []


def file_states(spark: SparkSession, path: str) -> list[str]:
    """Path, size and modification time of a file or of all files of a folder, sorted."""
    store, hpath = _store(spark, path)
    states, files = [], store.listFiles(hpath, True) if store.exists(hpath) else None
    while files is not None and files.hasNext():
        f = files.next()
        states.append(f"{f.getPath()}:{f.getLen()}:{f.getModificationTime()}")
    return sorted(states)


def folder_bytes(spark: SparkSession, path: str) -> int:
    """Size of all files below a folder."""
    store, hpath = _store(spark, path)
    return store.getContentSummary(hpath).getLength()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small new file that appears with its whole content at once; fails if it exists."""
    store, hpath = _store(spark, path)
    draft = hpath.suffix(f".{uuid.uuid4().hex}.tmp")
    out = store.create(draft, False)
    out.write(bytearray(text.encode()))
    out.close()
    if store.exists(hpath) or not store.rename(draft, hpath):
        raise FileExistsError(path)


def read_text(spark: SparkSession, path: str) -> str:
    """The whole content of a small file."""
    store, hpath = _store(spark, path)
    stream = store.open(hpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def drop_table(spark: SparkSession, path: str) -> None:
    """Delete a table that the caller itself wrote."""
    store, hpath = _store(spark, path)
    store.delete(hpath, True)


def stage_table(df: DataFrame, label: str, keep: bool = False) -> DataFrame:
    """Write a frame once to the shared folder and read it back.

    Cuts the lineage like ``checkpoint``, but as compressed Parquet, so later
    passes read only the columns they need and Spark knows the table's size.
    The folder is new for every call, so frames returned earlier stay valid. It is
    deleted when the session's JVM ends, unless ``keep`` marks a result to keep;
    ``kept_table`` then finds the newest table of that label.
    """
    spark = df.sparkSession
    version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    path = shared_dir(spark, "tables", label, version) if keep else shared_dir(spark, "stage", f"{label}-{version}")
    if not keep:
        store, hpath = _store(spark, path)
        store.deleteOnExit(hpath)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def kept_table(spark: SparkSession, label: str) -> DataFrame:
    """The newest complete table that a job kept under a label, such as ``landing_quarantine``."""
    folder = shared_dir(spark, "tables", label)
    versions = (os.path.join(folder, name) for name in reversed(list_names(spark, folder)))
    newest = next((path for path in versions if path_exists(spark, os.path.join(path, "_SUCCESS"))), None)
    if newest is None:
        raise FileNotFoundError(f"no table is kept as {label}")
    return spark.read.parquet(newest)


def ship_packages(spark: SparkSession, *packages) -> str | None:
    """Zip the given Python packages and add them to every executor's path.

    Needed when the package is not installed on the executors, since
    grouped-map and stateful Python functions are unpickled there. The zip is
    written once per session under the shared folder.
    """
    import importlib
    import zipfile

    names = sorted(p if isinstance(p, str) else p.__name__ for p in packages) or ["plantpulse"]
    flag = "spark.plantpulse.shipped." + "_".join(names)
    if spark.conf.get(flag, None):
        return None
    folder = shared_dir(spark, "pyfiles", uuid.uuid4().hex[:12])
    if "://" in folder and not folder.startswith("file:"):
        # addPyFile ships a file from the driver, as --py-files does.
        import tempfile
        local = tempfile.mkdtemp(prefix="plantpulse-pyfiles-")
    else:
        local = folder[len("file:"):] if folder.startswith("file:") else folder
    os.makedirs(local, exist_ok=True)
    target = os.path.join(local, "_".join(names) + ".zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for name in names:
            pkg_dir = os.path.dirname(importlib.import_module(name).__file__)
            parent = os.path.dirname(pkg_dir)
            for root, _, files in os.walk(pkg_dir):
                for f in files:
                    if f.endswith(".py") or f.endswith(".sql"):
                        full = os.path.join(root, f)
                        zf.write(full, os.path.relpath(full, parent))
    spark.sparkContext.addPyFile(target)
    spark.conf.set(flag, "true")
    return target
