"""JSON Lines dumps of a collection: serializing, parsing and upserting documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    from_json,
    inline,
    lit,
    max_by,
    struct,
    timestamp_seconds,
    to_json,
    unix_seconds,
    when,
)

from fleettally.functions import strict_json
from fleettally.functions.times import SECOND_MS, YEAR_2100_MS
from fleettally.functions.values import let, evaluate_once
from fleettally.operators.documents import DOCUMENT_KEY, DOCUMENT_VALUES, document_kind
from fleettally.schemas import DOCUMENT_CONTENT, LONG, STRING, record

# Dumps store the document id in `id` and the write time in `_ts` (epoch seconds).
DUMPED_DOCUMENT = record(DOCUMENT_CONTENT, id=STRING, _ts=LONG)


def to_lines(documents: DataFrame) -> DataFrame:
    """Serialize each document to a single-line JSON object in ``line``, omitting null fields."""
    metadata_cols = col("doc_id").alias("id"), unix_seconds("stored_at").alias("_ts")
    fields = struct(*metadata_cols, *DOCUMENT_CONTENT.names)
    return documents.select(to_json(fields, {"ignoreNullFields": "true"}).alias("line"))


def from_lines(lines: DataFrame) -> DataFrame:
    """Deserialize the output of ``to_lines`` into document columns, without validation."""
    parsed = lines.select("line", inline(array(from_json("line", DUMPED_DOCUMENT))))
    stored_at = timestamp_seconds("_ts").alias("stored_at")
    return parsed.select(
        col("id").alias("doc_id"), "line", stored_at, *DOCUMENT_CONTENT.names
    )


def parse_dump(lines: DataFrame) -> DataFrame:
    """Parse each ``line``, adding ``accepted``, ``kind`` and the document's fields.

    A line is accepted if it is a single strict JSON object with a string ``id`` and an in-range
    ``_ts``. Any other field with the wrong JSON type is read as null. Invalid lines never raise.
    """
    document = let(strict_json.parse("line", DUMPED_DOCUMENT.names), _parse_document)
    return (
        lines.withColumn("_document", evaluate_once(document))
        .select(
            *lines.columns,
            col("_document").isNotNull().alias("accepted"),
            "_document.*",
        )
        .withColumn("kind", when(col("accepted"), document_kind()))
    )


def _parse_document(json_object: Column) -> Column:
    values = {
        field.name: strict_json.cast_raw_value(
            strict_json.field(json_object, field.name), field.dataType
        )
        for field in DUMPED_DOCUMENT
    }
    is_valid = values["id"].isNotNull() & values["_ts"].between(
        0, YEAR_2100_MS // SECOND_MS - 1
    )
    document = struct(
        values["id"].alias("doc_id"),
        timestamp_seconds(values["_ts"]).alias("stored_at"),
        *(values[name].alias(name) for name in DOCUMENT_CONTENT.names),
    )
    return when(is_valid, document)


def get_latest_per_key(usable_lines: DataFrame) -> DataFrame:
    """Return the latest dumped document per kind and window, by ``stored_at`` then ``line_id``."""
    latest = max_by(struct(*DOCUMENT_VALUES), struct("stored_at", "line_id"))
    grouped = usable_lines.groupBy(*DOCUMENT_KEY).agg(latest.alias("newest"))
    return grouped.select(*DOCUMENT_KEY, "newest.*")


def upsert_if_newer(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert incoming documents, replacing an existing one only with a strictly newer version.

    Both inputs must have one document per key. ``action`` is set to ``updated`` for replaced
    rows and is unchanged otherwise.
    """

    def pack_values(documents: DataFrame, name: str) -> DataFrame:
        return documents.select(
            *DOCUMENT_KEY, struct(*DOCUMENT_VALUES, "action").alias(name)
        )

    old, new = col("old"), col("new")
    is_newer = new["stored_at"] > old["stored_at"]
    updated = when(is_newer, new.withField("action", lit("updated")))
    return (
        pack_values(existing, "old")
        .join(pack_values(incoming, "new"), list(DOCUMENT_KEY), "full")
        .select(*DOCUMENT_KEY, coalesce(updated, old, new).alias("winner"))
        .select(*DOCUMENT_KEY, "winner.*")
    )
