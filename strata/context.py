"""Run context and scratch space.

A run carries its ids, user and clock so that lineage columns and history rows can be
reproduced. Scratch folders live under the session's ``spark.checkpoint.dir``, which on a
cluster must name shared storage; only a local-mode session gets a private default.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def _now() -> dt.datetime:
    return dt.datetime.now().replace(microsecond=0)


@dataclass(frozen=True)
class RunContext:
    """Identity and clock of one pipeline run."""

    job_id: str = "job"
    run_id: str = "run"
    correlation_id: str = "corr"
    user: str = "TR_strata"
    layer: str = "bronze"
    entry_point: str = "strata"
    run_time: dt.datetime = field(default_factory=_now)
    intervention_reason: str | None = None

    def ts(self) -> Column:
        """The run time as a timestamp literal (one value for the whole run)."""
        return F.lit(self.run_time).cast("timestamp")

    @property
    def load_type_name(self) -> str:
        return "Pipeline" if self.user.startswith("TR_") else "Manual"

    def with_layer(self, layer: str) -> "RunContext":
        return RunContext(
            self.job_id, self.run_id, self.correlation_id, self.user, layer,
            self.entry_point, self.run_time, self.intervention_reason,
        )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local-mode session without the setting gets a fresh private folder; any other
    session must be configured, because executors need storage they all see.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
        elif sc.master.startswith("local"):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="strata-ckpt-"))
        else:
            raise RuntimeError("spark.checkpoint.dir must name a shared folder")
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run's files."""
    return f"{checkpoint_root(spark)}/strata/{name}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[tuple[int, str]] = set()


def ship_package(spark: SparkSession, package) -> None:
    """Makes a pure-Python package importable in Python tasks.

    Python UDFs and ``mapInPandas`` functions are pickled by module reference, so the
    executors must be able to import the package that defines them. Where it is not
    installed there (no wheel, no ``--py-files``), a zip of it is added to the context
    once; Spark copies it to every executor.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    pkg_dir = os.path.dirname(os.path.abspath(package.__file__))
    key = (id(sc._jsc), pkg_dir)
    if key in _SHIPPED:
        return
    top = os.path.basename(pkg_dir)
    out = os.path.join(tempfile.mkdtemp(prefix="strata-pkg-"), f"{top}.zip")
    with zipfile.ZipFile(out, "w") as z:
        for base, dirs, files in os.walk(pkg_dir):
            dirs[:] = [d for d in dirs if d != "__pycache__" and d != "tests"]
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(base, f)
                    z.write(full, os.path.join(top, os.path.relpath(full, pkg_dir)))
    sc.addPyFile(out)
    _SHIPPED.add(key)


def ship_library(spark: SparkSession) -> None:
    """Ships the ``strata`` package itself (see ``ship_package``)."""
    import strata

    ship_package(spark, strata)


def side_by_side(work: Callable, items: Iterable) -> list:
    """The results of ``work`` for each item, in order. The items' Spark jobs run at the same time, so
    that short ones don't leave the cluster waiting. All end before an error of one is raised."""
    items = list(items)
    with ThreadPoolExecutor(max(1, len(items))) as pool:
        return [f.result() for f in [pool.submit(work, item) for item in items]]


@contextmanager
def listing_files(spark: SparkSession) -> Iterator[None]:
    """While it lasts, scans of many files list them in a few tasks per core. Spark's default is a
    task per file, which takes longer than the listing itself."""
    name = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(name)
    spark.conf.set(name, str(min(int(before), 4 * spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def materialize(df, name: str = "stage"):
    """Writes ``df`` once to a new Parquet folder under the checkpoint root and returns it
    read back: later actions reuse the written rows instead of re-evaluating the plan,
    and non-deterministic columns keep one value. The lineage is cut, so a lost executor
    does not force recomputation from the sources."""
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)
