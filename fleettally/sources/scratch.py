"""Intermediate data, stored in the shared folder set by ``spark.checkpoint.dir``.

Nothing is stored only on executors, so intermediate results survive executor loss.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from fleettally.sources.folder import OwnFolder


def get_shared_location(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to a temp folder in local mode only."""
    sc = spark.sparkContext
    location = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if location is None:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        location = OwnFolder(spark, tempfile.gettempdir(), "fleettally").location
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(location)
    return location


def create_scratch_folder(spark: SparkSession, prefix: str) -> OwnFolder:
    """Create a shared temp folder, removed when its ``with`` block or the application ends."""
    return OwnFolder(spark, get_shared_location(spark), prefix)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint rows and truncate their lineage, for results that are read many times."""
    get_shared_location(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist rows for reuse within the ``with`` block; lost cache blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
