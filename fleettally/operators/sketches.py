"""Sketch-based estimates for metrics that are too expensive to compute exactly."""

import math
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_entries,
    percentile_approx,
    pmod,
    sequence,
    shiftright,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from fleettally.functions.times import DAY_MS, HOUR_MS, period_start, utc_date
from fleettally.functions.values import zero_if_null
from fleettally.operators.messages import (
    arrival_lag_ms,
    deduplicate_arrivals,
    get_valid_messages,
)

# 2**14 registers take 8 kB and give a standard error of 0.8%.
_HLL_LOG_REGISTERS = 14

# The rank error is at most 1/10,000 of a group's size.
_QUANTILE_ACCURACY = 10_000
_LAG_QUANTILES = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99, "p999_ms": 0.999}

# An id sets five bits in each of two words of one shard of the Bloom filter.
_BITS_PER_ID = 16
_WORDS_PER_ID = 2
_SHARD_WORDS = 64


def build_hourly_sketches(arrivals: DataFrame) -> DataFrame:
    """Count valid rows per hour and build HyperLogLog sketches of their devices and ids."""
    return (
        get_valid_messages(arrivals)
        .groupBy(period_start("enqueued_at", HOUR_MS).alias("hour"))
        .agg(
            count("*").alias("deliveries"),
            hll_sketch_agg(xxhash64("di"), _HLL_LOG_REGISTERS).alias("devices"),
            hll_sketch_agg(xxhash64("di", "id"), _HLL_LOG_REGISTERS).alias(
                "message_ids"
            ),
        )
    )


def estimate_distinct_traffic(sketches: DataFrame) -> DataFrame:
    """Estimate distinct devices and ids per hour, per day and overall.

    Requires only the output of ``build_hourly_sketches``.
    """
    resolution = (
        when(col("hour").isNotNull(), "hour")
        .when(col("day").isNotNull(), "day")
        .otherwise("all")
    )
    sketch_cols = ("devices", "message_ids")
    return (
        sketches.withColumn("day", period_start("hour", DAY_MS))
        .rollup("day", "hour")
        .agg(
            F.sum("deliveries").alias("deliveries"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in sketch_cols
            ),
        )
        .filter(col("deliveries") > 0)
        .select(
            resolution.alias("resolution"),
            coalesce("hour", "day").alias("period_start"),
            "deliveries",
            *sketch_cols,
        )
    )


def estimate_lag_quantiles(arrivals: DataFrame) -> DataFrame:
    """Compute approximate percentiles and the exact maximum of arrival lag per day and category."""
    lags = deduplicate_arrivals(
        get_valid_messages(arrivals),
        utc_date("enqueued_at").alias("arrival_date"),
        "c",
        arrival_lag_ms().alias("lag_ms"),
    )
    quantiles = percentile_approx(
        "lag_ms", list(_LAG_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return lags.groupBy("arrival_date", "c").agg(
        count("*").alias("arrivals"),
        *(quantiles[i].alias(name) for i, name in enumerate(_LAG_QUANTILES)),
        F.max("lag_ms").alias("max_ms"),
    )


def find_heavy_senders(arrivals: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find senders with at least ``min_share`` of a day's rows, using a frequent-items sketch.

    The sketch is sized to keep the error below 10% of that threshold for any row order. Reporting
    estimates of at least 75% of the threshold therefore gives no false negatives, and excludes
    every sender below 50% of it.
    """
    if not 0 < min_share <= 1:
        raise ValueError(f"the share must be above 0 and at most 1, got {min_share}")
    top_k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(40 / min_share)
    return (
        arrivals.groupBy(utc_date("enqueued_at").alias("arrival_date"))
        .agg(
            expr(f"approx_top_k(sender, {top_k}, {max_items_tracked})").alias("top"),
            count("*").alias("day_rows"),
        )
        .select(
            "arrival_date", inline("top").alias("sender", "estimated_rows"), "day_rows"
        )
        .filter(col("estimated_rows") >= col("day_rows") * (0.75 * min_share))
    )


def build_arrival_bloom_filter(arrivals: DataFrame, num_shards: int) -> DataFrame:
    """Build a Bloom filter of received ids, as rows of ``shard`` and its 64-bit ``words``."""
    shard, probes = _bloom_probes(num_shards)
    words_by_index = map_from_entries(collect_list(struct("word", "bits")))
    word_indices = sequence(lit(0), lit(_SHARD_WORDS - 1))
    words = transform(
        word_indices, lambda index: zero_if_null(try_element_at("by_place", index))
    )
    return (
        get_valid_messages(arrivals)
        .select(shard.alias("shard"), inline(array(probes)))
        .groupBy("shard", "word")
        .agg(bit_or("bits").alias("bits"))
        .groupBy("shard")
        .agg(words_by_index.alias("by_place"))
        .select("shard", words.alias("words"))
    )


def find_lost_messages(
    log: DataFrame, arrivals: DataFrame, least_shards: int = 1024
) -> DataFrame:
    """Find logged ids that never arrived, using a Bloom filter with two bytes per arrival.

    A received id always matches the filter, so it is never reported as lost. False positives hide
    about 0.1% of lost ids. The filter stays sharded, so it need not fit on one executor.
    """
    num_shards = max(
        least_shards, math.ceil(arrivals.count() * _BITS_PER_ID / (64 * _SHARD_WORDS))
    )
    shard, probes = _bloom_probes(num_shards)
    probe_misses = [
        get("words", p["word"]).bitwiseAND(p["bits"]) != p["bits"] for p in probes
    ]
    return (
        log.withColumn("shard", shard)
        .join(build_arrival_bloom_filter(arrivals, num_shards), "shard", "left")
        .filter(reduce(or_, probe_misses, col("words").isNull()))
        .groupBy("di", "id")
        .agg(count("*").alias("transmissions"), F.min("st").alias("first_sent_ms"))
    )


def _bloom_probes(num_shards: int) -> tuple[Column, list[Column]]:
    """Return an id's shard and its probes, each a ``word`` index and a ``bits`` mask."""
    id_hash, probes = xxhash64("di", "id"), []
    for probe_index in range(_WORDS_PER_ID):
        probe_hash = xxhash64(id_hash, lit(probe_index))
        word_index, *bit_positions = (
            shiftright(probe_hash, 6 * n).bitwiseAND(63).cast("int") for n in range(6)
        )
        bits = (
            call_function("shiftleft", lit(1).cast("long"), position)
            for position in bit_positions
        )
        mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
        probes.append(struct(word_index.alias("word"), mask.alias("bits")))
    return pmod(id_hash, lit(num_shards)), probes
