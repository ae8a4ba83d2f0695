"""Jobs for inspecting collections and other stored tables."""

from pyspark.sql import DataFrame, SparkSession

from fleettally.operators.documents import get_earliest_document, filter_by_device
from fleettally.schemas import DOCUMENT
from fleettally.sources.folder import Folder
from fleettally.sources.parquet import RETIRED, load


def run_sql(
    spark: SparkSession, collection: str, statement: str, view: str = "c"
) -> DataFrame:
    """Run a Spark SQL statement against a temporary view of all documents, named c by default."""
    load(spark, collection, DOCUMENT).createOrReplaceTempView(view)
    return spark.sql(statement)


def fetch_device(spark: SparkSession, collection: str, device: str) -> DataFrame:
    """Fetch all documents for a device; the filter is pushed down to the file scan."""
    return filter_by_device(load(spark, collection, DOCUMENT), device)


def fetch_first(spark: SparkSession, collection: str) -> DataFrame:
    """Fetch the oldest document to check that the collection is readable."""
    return get_earliest_document(load(spark, collection, DOCUMENT))


def fetch_table(spark: SparkSession, location: str) -> DataFrame:
    """Read any Parquet output."""
    return spark.read.parquet(location)


def list_retired(spark: SparkSession, location: str) -> list[str]:
    """List the directories of an output's superseded data, which are safe to delete at any time."""
    retired_folder = Folder(spark, f"{location}/{RETIRED}")
    return [retired_folder / name for name in retired_folder.names()]
