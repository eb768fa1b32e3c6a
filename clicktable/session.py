"""Session-level helpers: shared work folders and lineage cuts.

Jobs that write intermediate files (record shards, vocabularies, manifests)
need a folder every executor can reach.  The cluster names one in
``spark.checkpoint.dir``; this module reads it from the session and makes a
fresh sub-folder per run, so a job never writes into, or removes, anything it
did not create.  Only on a local master with no such setting does it create
its own folder (as tests do).
"""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from clicktable.sources.files import make_folder


def _to_local(path: str) -> str:
    """Strip a ``file:`` scheme so Python code can open the path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def shared_root(spark: SparkSession) -> str:
    """Return the shared work folder of this session, as the URI it was set to.

    Reads ``spark.checkpoint.dir``.  When it is unset and the master is
    local, a folder is created and registered as the checkpoint folder; on a
    cluster an unset value is an error, because a machine-local folder is not
    visible to other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="clicktable-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared work folder as a plain path, for code that opens files itself."""
    return _to_local(shared_root(spark))


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet into a fresh shared folder and return the table read back.

    This cuts the lineage: a lost executor costs a reread, not a rerun, and
    whatever is random or order-dependent in ``df`` is fixed from here on.
    Spark also knows the written size, so it broadcasts only small tables.
    """
    spark = df.sparkSession
    path = f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def new_work_dir(spark: SparkSession, name: str) -> str:
    """Create and return a fresh folder ``<checkpoint root>/<name>-<uuid>``."""
    path = f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    make_folder(path)
    return path


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the shared checkpoint folder and return it.

    Uses a reliable checkpoint (never a local one) so that a lost executor
    does not force a recomputation of the whole upstream plan.
    """
    if not df.sparkSession.sparkContext.getCheckpointDir():
        df.sparkSession.sparkContext.setCheckpointDir(shared_root(df.sparkSession))
    return df.checkpoint(eager=True)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in executor Python workers (once per session).

    Code that runs Python on executors refers to this package by module path.
    The package is zipped on the machine that submits the job and handed to
    ``addPyFile``, which sends it to every executor, the same as ``--py-files``.
    """
    sc = spark.sparkContext
    if getattr(sc, "_clicktable_shipped", False):
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    if os.path.isdir(package_dir):
        base = os.path.join(os.path.realpath(tempfile.mkdtemp(prefix="clicktable-code-")), "clicktable")
        sc.addPyFile(shutil.make_archive(base, "zip", root_dir=os.path.dirname(package_dir), base_dir="clicktable"))
    sc._clicktable_shipped = True


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the cluster when it arrives in too few partitions.

    A large input made of many files already has enough partitions and is
    returned unchanged; a single-file input (one Parquet row group is one
    task) is spread so that CPU-heavy parsing runs on every core.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
