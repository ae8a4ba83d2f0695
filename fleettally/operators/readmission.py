"""Repairing rejected arrivals and classifying them as recovered, duplicate or unrepairable."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from fleettally.operators.documents import union_by_name
from fleettally.operators.messages import repair_messages
from fleettally.partitioning.hot_keys import HotKeys
from fleettally.schemas import PAYLOAD
from fleettally.sources.scratch import materialize

RECOVERED = "recovered"
DUPLICATE = "duplicate"
UNREPAIRABLE = "unrepairable"

_MESSAGE_KEY = ["di", "id"]


def classify_rejected_arrivals(rejected: DataFrame, valid: DataFrame) -> DataFrame:
    """Return each distinct rejected arrival with its ``reason``, ``outcome`` and repaired fields.

    The earliest repairable arrival per device and id is recovered, unless a valid message already
    has that key. All other repairable arrivals are duplicates.
    """
    repaired = materialize(repair_messages(rejected).drop("body").distinct())
    repairable = repaired.filter(col("id").isNotNull())
    first_arrivals = (
        repairable.groupBy(_MESSAGE_KEY)
        .agg(F.min(struct("enqueued_at", "arrival_id"))["arrival_id"].alias("first"))
        .join(valid.select(_MESSAGE_KEY).distinct(), _MESSAGE_KEY, "anti")
    )
    outcome = (
        when(col("id").isNull(), UNREPAIRABLE)
        .when(col("first") == col("arrival_id"), RECOVERED)
        .otherwise(DUPLICATE)
    )
    joined = HotKeys.find(repairable, _MESSAGE_KEY).join(repairable, first_arrivals)
    all_rejected = union_by_name(joined, repaired.filter(col("id").isNull()))
    return all_rejected.select(
        "arrival_id", "reason", outcome.alias("outcome"), *PAYLOAD
    )
