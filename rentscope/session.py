"""Session helpers: where jobs may write their intermediate tables."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str | None:
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    return jdir.get() if jdir.isDefined() else None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster that setting must name shared storage and is used as is.  Only
    a local session without the setting gets a fresh folder of its own."""
    d = checkpoint_dir(spark)
    if d is None:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        d = tempfile.mkdtemp(prefix="rentscope-ckpt-")
    spark.sparkContext.setCheckpointDir(d)
    return d


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder path under the checkpoint folder for one job run."""
    base = ensure_checkpoint_dir(spark)
    return os.path.join(base, "jobs", f"{name}-{uuid.uuid4().hex[:12]}")


def finished_job(spark: SparkSession, name: str, inputs: list[str], run: Callable[[], str]) -> str:
    """The output folder of the job ``name`` for inputs that have not changed since it ran.

    ``run`` writes the output and returns its folder, which is noted under the
    checkpoint folder once it is complete.  Inputs are told apart by path, size, number of
    files and time of change; one that is missing counts too."""
    base = os.path.join(ensure_checkpoint_dir(spark), "jobs")
    new_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    seen = [name]
    for text in inputs:
        path = new_path(text)
        fs = path.getFileSystem(conf)
        size = fs.getContentSummary(path) if fs.exists(path) else None
        seen.append(f"{text} {size and (size.getLength(), size.getFileCount(), fs.getFileStatus(path).getModificationTime())}")
    note = new_path(os.path.join(base, f"{name}-{hashlib.sha256(repr(seen).encode()).hexdigest()[:24]}.finished"))
    fs = note.getFileSystem(conf)
    if fs.exists(note):
        file = fs.open(note)
        folder = file.readUTF()
        file.close()
        if fs.exists(new_path(folder)):
            return folder
    folder = run()
    file = fs.create(note, True)
    file.writeUTF(folder)
    file.close()
    return folder
