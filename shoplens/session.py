"""Spark session settings and the shared working folder used by jobs that write.

Jobs that persist intermediate or final tables write under the folder the cluster
names in ``spark.checkpoint.dir``: it is shared by every executor, unlike a
machine-local temporary folder, so a lost executor never loses committed output.
"""

from __future__ import annotations

import tempfile
import time
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from types import ModuleType

from pyspark import cloudpickle
from pyspark.sql import SparkSession

# Settings every shop job relies on: instants are interpreted in UTC, the adaptive
# planner re-plans joins and aggregates from runtime sizes (broadcasting a join side
# only once its measured size is under the threshold) and splits skewed join
# partitions.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "shoplens", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the shop defaults plus ``conf`` overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must be present. Only a local session (tests, a
    laptop) without the setting gets a fresh folder of its own.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
    local = tempfile.mkdtemp(prefix="shoplens-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never reused folder for one run of ``job`` under the shared folder."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{shared_dir(spark)}/shoplens/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def ship_by_value(module: ModuleType) -> None:
    """Send ``module``'s functions to Python workers by value.

    Functions handed to ``mapInPandas`` or ``applyInPandas`` are then usable on
    executors that do not have this package installed; on a cluster the package
    can equally be shipped with ``--py-files``.
    """
    cloudpickle.register_pickle_by_value(module)


def in_parallel(tasks: Sequence[Callable[[], object]], max_workers: int = 8) -> list:
    """Run independent Spark actions as concurrent jobs; results in task order.

    Each task submits its own job, so small jobs share the executors instead of
    waiting for one another. The first failure is raised after all tasks finish.
    """
    with ThreadPoolExecutor(max_workers=max(1, min(max_workers, len(tasks)))) as pool:
        futures = [pool.submit(task) for task in tasks]
        return [future.result() for future in futures]
