"""Collection read and maintenance queries. Changes are applied to a scratch copy of the input."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from fleettally.jobs import dumps, inspection, upkeep
from fleettally.operators import documents
from fleettally.operators.expected import build_expected_documents
from fleettally.operators.messages import get_valid_messages
from fleettally.operators.rollup import roll_up
from fleettally.plans import shared_sql as sql
from fleettally.plans.rollups import WINDOW_ROLLUP_SQL
from fleettally.plans.senders import SHAPE_DOCUMENTS_SQL
from fleettally.schemas import DOCUMENT
from fleettally.sources.collection import Collection
from fleettally.sources.dataset import read_table, get_table_location
from fleettally.sources.scratch import materialize, create_scratch_folder


def _create_scratch_collection(spark: SparkSession, data_dir: str) -> Collection:
    location = create_scratch_folder(spark, "copy") / "collection"
    upkeep.load_documents(spark, get_table_location(data_dir, "window_docs"), location)
    return Collection(spark, location)


def scan_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the input into a scratch collection and read back all documents."""
    return _create_scratch_collection(spark, data_dir).read()


SCAN_COLLECTION_SQL = (
    f"SELECT * REPLACE ({sql.utc('stored_at')} AS stored_at) FROM window_docs"
)


def first_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest stored document."""
    return inspection.fetch_first(spark, get_table_location(data_dir, "window_docs"))


FIRST_DOCUMENT_SQL = f"{SCAN_COLLECTION_SQL} ORDER BY stored_at, doc_id LIMIT 1"


def filter_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all documents for the device with the most recently stored document."""
    stored_docs = read_table(spark, data_dir, "window_docs")
    latest_row = (
        stored_docs.dropna(subset="di")
        .orderBy(desc("stored_at"), "di")
        .select("di")
        .first()
    )
    return documents.filter_by_device(
        stored_docs, latest_row.di if latest_row else None
    )


FILTER_DEVICE_SQL = f"""
{SCAN_COLLECTION_SQL}
WHERE di = (SELECT di FROM window_docs WHERE di IS NOT NULL ORDER BY stored_at DESC, di LIMIT 1)"""


def device_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all documents for the device with the highest document count."""
    device_id = documents.get_busiest_device(read_table(spark, data_dir, "window_docs"))
    return inspection.fetch_device(
        spark, get_table_location(data_dir, "window_docs"), device_id
    )


DEVICE_DOCUMENTS_SQL = f"""
{SCAN_COLLECTION_SQL}
WHERE di = (SELECT di FROM window_docs WHERE di IS NOT NULL
            GROUP BY di ORDER BY count(*) DESC, di LIMIT 1)"""


def collection_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a sample SQL query that totals the stream's documents per device and category."""
    collection_path = get_table_location(data_dir, "window_docs")
    return inspection.run_sql(spark, collection_path, _SENSOR_TOTALS, view="collection")


_SENSOR_TOTALS = """
SELECT di AS device_id, c AS category, count(*) AS documents, count(DISTINCT wt) AS labels,
       CAST(sum(sm1) AS BIGINT) AS m1_total, sum(sm2) AS m2_total,
       CAST(sum(nbevents) AS BIGINT) AS events
FROM collection WHERE sm1 IS NOT NULL GROUP BY di, c"""

COLLECTION_SQL_SQL = f"WITH collection AS (FROM window_docs) {_SENSOR_TOTALS}"


def union_document_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both kinds of sender documents with the rollup documents."""
    expected = build_expected_documents(read_table(spark, data_dir, "send_log"))
    window_sums = roll_up(
        get_valid_messages(read_table(spark, data_dir, "hub_messages"))
    )
    return documents.union_by_name(
        expected, documents.to_documents(window_sums, "downstream")
    )


UNION_DOCUMENT_KINDS_SQL = f"""
{SHAPE_DOCUMENTS_SQL}
UNION ALL BY NAME
SELECT * REPLACE ({sql.stream_label("wt")} AS wt) FROM ({WINDOW_ROLLUP_SQL})"""


def truncate_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents and devices after loading, truncating and reloading the stream documents."""
    collection = _create_scratch_collection(spark, data_dir)

    def snapshot_counts(stage: str) -> DataFrame:
        counts = materialize(documents.count_documents_and_devices(collection.read()))
        return counts.select(lit(stage).alias("stage"), "*")

    stages = [snapshot_counts("loaded")]
    upkeep.truncate(spark, collection.location)
    stages.append(snapshot_counts("truncated"))
    collection.append(
        read_table(spark, data_dir, "window_docs").filter(col("sm1").isNotNull())
    )
    stages.append(snapshot_counts("refilled"))
    return reduce(DataFrame.unionByName, stages)


TRUNCATE_COLLECTION_SQL = """
SELECT 'loaded' AS stage, count(*) AS documents, count(DISTINCT di) AS devices FROM window_docs
UNION ALL SELECT 'truncated', 0, 0
UNION ALL SELECT 'refilled', count(*), count(DISTINCT di) FROM window_docs WHERE sm1 IS NOT NULL"""


def normalize_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize all documents to one typed schema, with any validation error in ``problem``."""
    work_dir = create_scratch_folder(spark, "typed")
    collection_path = get_table_location(data_dir, "window_docs")
    valid, quarantined = upkeep.normalize(
        spark, collection_path, work_dir / "usable", work_dir / "quarantine"
    )
    return documents.union_by_name(valid, quarantined).select(
        "doc_id",
        "stored_at",
        *documents.DOCUMENT_KEY,
        "m1_sum",
        "m2_sum",
        "nbevents",
        "problem",
    )


NORMALIZE_COLLECTION_SQL = f"""
SELECT doc_id, stored_at, kind, window_end, di, c, m1_sum, m2_sum, nbevents, problem
FROM ({sql.typed_documents_sql("window_docs")})"""


def compact_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the collection and return the latest document per key, with its version count."""
    quarantine_dir = create_scratch_folder(spark, "compact") / "set_aside"
    return upkeep.compact(
        spark, _create_scratch_collection(spark, data_dir).location, quarantine_dir
    )


_KEYED = "kind, window_end, di, c, doc_id, stored_at, m1_sum, m2_sum, nbevents"

COMPACT_COLLECTION_SQL = (
    f"WITH {sql.DOCUMENTS} SELECT {_KEYED}, versions, conflicting FROM latest"
)


def expire_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply seven-day retention, purge disabled devices, and count deleted and kept documents."""
    registry_path = get_table_location(data_dir, "device_registry")
    return upkeep.expire(
        spark, _create_scratch_collection(spark, data_dir).location, registry_path
    )


EXPIRE_DOCUMENTS_SQL = f"""
WITH {sql.DOCUMENTS}
SELECT kind, outcome, count(*) AS documents, count(DISTINCT di) AS devices
FROM (SELECT kind, di,
             CASE WHEN di IN (SELECT di FROM device_registry WHERE disabled_at IS NOT NULL)
                  THEN 'disabled_device'
                  WHEN coalesce(window_end, stored_at) < max(stored_at) OVER () - INTERVAL 168 HOUR
                  THEN 'expired' ELSE 'kept' END AS outcome
      FROM typed)
GROUP BY 1, 2"""


def export_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the collection, verify the backup with a test restore, and return its lines."""
    work_dir = create_scratch_folder(spark, "export")
    source_path = _create_scratch_collection(spark, data_dir).location
    lines = dumps.export(spark, source_path, work_dir / "dump")
    dumps.restore(spark, work_dir / "dump", work_dir / "restored", source_path)
    return lines


def scan_collection_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line of a JSON Lines dump into a typed document, or flag it as rejected."""
    work_dir = create_scratch_folder(spark, "dump")
    dump_path = get_table_location(data_dir, "doc_exports")
    accepted, rejected = dumps.scan_dump(
        spark, dump_path, work_dir / "documents", work_dir / "quarantine"
    )
    return documents.union_by_name(accepted, rejected).select(
        "line_id", col("kind").isNotNull().alias("accepted"), "kind", *DOCUMENT.names
    )


SCAN_COLLECTION_EXPORT_SQL = f"""
WITH {sql.DUMP}
SELECT line_id, doc_id IS NOT NULL AS accepted,
       CASE WHEN doc_id IS NOT NULL THEN {sql.KIND} END AS kind, dumped.* EXCLUDE (line_id)
FROM doc_exports LEFT JOIN dumped USING (line_id)"""


def append_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a dump and return the document counts per kind and device before and after."""
    collection = _create_scratch_collection(spark, data_dir)
    dump_path = get_table_location(data_dir, "doc_exports")
    before_df = collection.read()
    quarantine_dir = create_scratch_folder(spark, "append") / "quarantine"
    dumps.append_dump(spark, dump_path, collection.location, quarantine_dir)
    return documents.compare_snapshots(before_df, collection.read())


APPEND_DOCUMENTS_SQL = f"""
WITH {sql.DUMP}
SELECT {sql.KIND} AS kind, di, count(*) FILTER (line_id IS NULL) AS documents_before,
       count(*) AS documents_after,
       sum(coalesce(sm1_inject_devicetime, sm1_inject_sendtime, sm1))::BIGINT AS m1_total
FROM ({SCAN_COLLECTION_SQL} UNION ALL BY NAME FROM dumped) GROUP BY 1, 2"""


def upsert_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a dump and return the current documents, each marked inserted, updated or kept."""
    work_dir = create_scratch_folder(spark, "merge")
    dump_path = get_table_location(data_dir, "doc_exports")
    dumps.create_merge_target(
        spark, get_table_location(data_dir, "window_docs"), work_dir / "target"
    )
    return dumps.merge_dump(
        spark, dump_path, work_dir / "target", work_dir / "quarantine"
    )


UPSERT_DOCUMENTS_SQL = f"""
WITH {sql.DOCUMENTS}, {sql.DUMP},
contenders AS (
    SELECT {_KEYED}, NULL AS line_id FROM latest
    UNION ALL SELECT {_KEYED}, line_id FROM ({sql.typed_documents_sql("dumped")}) WHERE problem IS NULL)
SELECT {_KEYED},
       CASE WHEN line_id IS NULL THEN 'kept'
            WHEN bool_or(line_id IS NULL) OVER same_key THEN 'updated' ELSE 'inserted' END AS action
FROM contenders WINDOW same_key AS (PARTITION BY kind, window_end, di, c)
QUALIFY row_number() OVER (same_key ORDER BY stored_at DESC, line_id DESC NULLS FIRST) = 1"""
