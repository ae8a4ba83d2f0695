"""Hub traffic analysis: partition load, message schema profiling and device registry audits."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    map_keys,
    octet_length,
    struct,
    transform,
    unix_seconds,
    when,
)

from fleettally.functions import strict_json
from fleettally.functions.times import MINUTE_MS, period_start, utc_date
from fleettally.functions.values import let, zero_if_null
from fleettally.operators.documents import union_by_name
from fleettally.operators.messages import (
    decode,
    has_canonical_layout,
    deduplicate_arrivals,
)
from fleettally.partitioning.hot_keys import HotKeys
from fleettally.schemas import PAYLOAD, STRING, WIRE_MESSAGE


def compute_partition_load(arrivals: DataFrame) -> DataFrame:
    """Compute throughput, peak per-second rate and top sender per hub partition and minute."""
    group_keys = ["hub_partition", "minute_start"]
    deliveries = deduplicate_arrivals(
        arrivals,
        "hub_partition",
        "sender",
        period_start("enqueued_at", MINUTE_MS).alias("minute_start"),
        unix_seconds("enqueued_at").alias("second"),
        zero_if_null(octet_length("body")).alias("bytes"),
    )
    counts = deliveries.groupingSets(
        [[*group_keys, "sender"], [*group_keys, "second"]],
        *group_keys,
        "sender",
        "second"
    ).agg(count("*").alias("tally"), F.sum("bytes").alias("bytes"))

    is_sender_row = col("second").isNull()
    arrival_count = col("tally")
    total = F.sum(when(is_sender_row, arrival_count))
    load = counts.groupBy(group_keys).agg(
        total.alias("arrivals"),
        F.sum(when(is_sender_row, col("bytes"))).alias("body_bytes"),
        F.max(when(~is_sender_row, arrival_count)).alias("peak_per_second"),
        count_if(is_sender_row).alias("senders"),
        F.min(when(is_sender_row, struct(-arrival_count, "sender")))["sender"].alias(
            "top_sender"
        ),
        (F.max(when(is_sender_row, arrival_count)) / total).alias("top_sender_share"),
    )
    hub_total = F.sum("arrivals").over(Window.partitionBy("minute_start"))
    return load.withColumn("hub_share", col("arrivals") / hub_total)


def profile_fields(arrivals: DataFrame) -> DataFrame:
    """Profile the top-level body fields and their JSON types per day, including invalid messages.

    Each body is first reduced to its schema, a list of field names and types. A sender uses few
    distinct schemas, so they are aggregated before being exploded. Canonical bodies skip parsing.
    """
    is_canonical = has_canonical_layout()
    body_schemas = deduplicate_arrivals(
        arrivals,
        utc_date("enqueued_at").alias("arrival_date"),
        "sender",
        is_canonical.alias("usual"),
        when(~is_canonical, let(strict_json.parse("body"), _body_schema)).alias(
            "shape"
        ),
    )
    canonical_types = {
        f.name: "string" if f.dataType == STRING else "number" for f in WIRE_MESSAGE
    }
    canonical_schema = array(
        [_schema_entry(*map(lit, entry)) for entry in canonical_types.items()]
    )
    schema = when(col("usual"), canonical_schema).otherwise(col("shape"))
    return (
        body_schemas.groupBy("arrival_date", "sender", "usual", "shape")
        .count()
        .select("arrival_date", "sender", "count", inline(schema))
        .groupBy("arrival_date", "field_name", "json_type")
        .agg(
            F.sum("count").alias("arrivals"), count_distinct("sender").alias("senders")
        )
        .withColumn("known", col("field_name").isin(*PAYLOAD))
    )


def _body_schema(fields: Column) -> Column:
    def to_entry(name: Column) -> Column:
        return _schema_entry(
            strict_json.cast_raw_value(name, STRING),
            strict_json.type_name(fields[name]),
        )

    return transform(array_distinct(map_keys(fields)), to_entry)


def _schema_entry(name: Column, json_type: Column) -> Column:
    return struct(name.alias("field_name"), json_type.alias("json_type"))


def audit_registry(arrivals: DataFrame, registry: DataFrame) -> DataFrame:
    """Classify devices as ``unregistered``, ``silent`` or ``active`` and count suspicious arrivals.

    An arrival is suspicious if it falls outside the period in which the device was enabled, or if
    the device ID in the message does not match the sender.
    """
    id_mismatch = (col("di") != col("sender")).alias("foreign")
    deliveries = deduplicate_arrivals(
        decode(arrivals), "sender", "enqueued_at", id_mismatch
    )
    enabled_periods = registry.select(
        col("di").alias("sender"), "registered_at", "disabled_at"
    )
    joined = HotKeys.find(arrivals, ["sender"]).join(deliveries, enabled_periods)
    status = (
        when(count("registered_at") == 0, "unregistered")
        .when(count("arrival_id") == 0, "silent")
        .otherwise("active")
    )
    return (
        union_by_name(joined, enabled_periods)
        .groupBy(col("sender").alias("di"))
        .agg(
            status.alias("status"),
            count("arrival_id").alias("arrivals"),
            F.max("enqueued_at").alias("last_seen"),
            count_if(col("enqueued_at") < col("registered_at")).alias(
                "before_registration"
            ),
            count_if(col("enqueued_at") >= col("disabled_at")).alias("after_disabling"),
            count_if("foreign").alias("foreign_identity"),
        )
    )
