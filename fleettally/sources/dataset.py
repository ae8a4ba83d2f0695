"""Input readers: load any table by location, or one of a dataset's six tables by name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleettally import schemas
from fleettally.sources.parquet import load

TABLES = {
    "hub_messages": schemas.ARRIVAL,
    "send_log": schemas.SEND_LOG,
    "window_docs": schemas.DOCUMENT,
    "doc_exports": schemas.DUMP_LINE,
    "device_registry": schemas.REGISTERED_DEVICE,
    "reading_draws": schemas.READING_DRAW,
}


def get_table_location(data_dir: str, table: str) -> str:
    """Return the path of a table in a dataset folder."""
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from a dataset folder using its declared schema."""
    reader = load_for_parsing if table in ("hub_messages", "doc_exports") else load
    return reader(spark, get_table_location(data_dir, table), TABLES[table])


def load_for_parsing(
    spark: SparkSession, location: str, schema: StructType
) -> DataFrame:
    """Load a table of JSON strings with enough partitions to parse it in parallel.

    Parsing costs far more than reading, so a table with too few partitions to use most cores is
    repartitioned by its first column, which must be the row ID. Larger tables are left unchanged.
    """
    df = load(spark, location, schema)
    num_cores = spark.sparkContext.defaultParallelism
    if 2 * df.rdd.getNumPartitions() > num_cores:
        return df
    return df.repartition(num_cores, schema.names[0])
