"""Where jobs keep what they write: stores, models, checkpoints and quarantines.

Jobs that persist intermediate or final tables put them under one shared root,
taken from the session's ``spark.checkpoint.dir``.  On a cluster that setting
must name shared storage (HDFS, an object store); only a local-mode session
without it gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_CONF_KEY = "spark.checkpoint.dir"


_LOCAL_ROOTS: dict[str, str] = {}


def storage_root(spark: SparkSession) -> str:
    """The shared folder for this session's written tables and checkpoints."""
    sc = spark.sparkContext
    root = (spark.conf.get(_CONF_KEY, None) or sc.getCheckpointDir()
            or _LOCAL_ROOTS.get(sc.applicationId))
    if not root:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                f"{_CONF_KEY} is not set; a cluster session needs shared storage for "
                "checkpoints and written tables")
        root = tempfile.mkdtemp(prefix="estately-")
        _LOCAL_ROOTS[sc.applicationId] = root
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder under the storage root for one run of a job."""
    return f"{storage_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


#: Bytecode bytes of the largest method that the JVM compiles; larger ones it only interprets.
COMPILED_BYTES = 8000


@contextmanager
def small_methods(spark: SparkSession) -> Iterator[None]:
    """Run jobs over rows with many computed columns as compiled code.

    Spark fuses all steps of a stage into one method, which gets too large for the JVM to
    compile when many columns are computed. Such stages run step by step here.
    """
    name = "spark.sql.codegen.hugeMethodLimit"
    before = spark.conf.get(name)
    spark.conf.set(name, COMPILED_BYTES)
    try:
        yield
    finally:
        spark.conf.set(name, before)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers of a local session.

    Workers unpickle functions that live in the package, so they need its
    code. A cluster deployment ships it with ``--py-files`` (or an installed
    wheel); a local session gets a zip of it through ``addPyFile``, once.
    """
    import os
    import shutil

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED or not sc.master.startswith("local"):
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    base = tempfile.mkdtemp(prefix="estately-code-")
    archive = shutil.make_archive(os.path.join(base, "estately"), "zip",
                                  root_dir=os.path.dirname(pkg), base_dir=os.path.basename(pkg))
    sc.addPyFile(archive)
    _SHIPPED.add(app)
