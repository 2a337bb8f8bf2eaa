"""The shared working folder: checkpoints, written tables and model bundles.

On a cluster every executor must see the folder, so it comes from the
session's ``spark.checkpoint.dir`` (or ``wardline.output.dir`` for written
outputs). Only a local-mode session without one gets a fresh scratch folder.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
from functools import cache
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

OUTPUT_CONF = "wardline.output.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, setting a scratch one only for local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if conf_dir:
        sc.setCheckpointDir(conf_dir)
        return sc.getCheckpointDir() or conf_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that every executor can read"
        )
    scratch = tempfile.mkdtemp(prefix="run-")
    sc.setCheckpointDir(scratch)
    return sc.getCheckpointDir() or scratch


def output_root(spark: SparkSession) -> str:
    """Root folder for written tables: ``wardline.output.dir`` or a folder beside the checkpoints."""
    configured = spark.conf.get(OUTPUT_CONF, None)
    if configured:
        return configured.rstrip("/")
    checkpoint_root(spark)
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not base:
        base = os.path.dirname(spark.sparkContext.getCheckpointDir().rstrip("/"))
    return base.rstrip("/") + "/wardline"


def dataset_folder(spark: SparkSession, input_dir: str, *parts: str) -> str:
    """A stable output folder for results derived from ``input_dir``."""
    norm = input_dir.rstrip("/")
    tag = os.path.basename(norm) + "-" + hashlib.sha1(norm.encode()).hexdigest()[:10]
    return "/".join([output_root(spark), tag, *parts])


def run_folder(spark: SparkSession, *parts: str) -> str:
    """A fresh folder for one run, never shared with another run."""
    return "/".join([output_root(spark), "runs", uuid.uuid4().hex, *parts])


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared folder and read it back.

    The result no longer depends on the tasks that made it, so a lost executor
    costs only the tasks that were running, and later steps don't repeat work.
    They read only the columns they need, in as many tasks as there are cores.
    """
    spark = df.sparkSession
    folder = run_folder(spark, name)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


@cache
def code_tag() -> str:
    """A short tag that changes with the library's code, for results that are kept from run to run."""
    digest = hashlib.sha1()

    def add(folder) -> None:
        for item in sorted(folder.iterdir(), key=lambda i: i.name):
            if item.is_dir():
                add(item)
            elif item.name.endswith(".py"):
                digest.update(item.read_bytes())

    add(resources.files("wardline"))
    return digest.hexdigest()[:12]
