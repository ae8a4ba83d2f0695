"""Builders for small test datasets.

All devices, messages and deliberately malformed texts here are synthetic.
"""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleettally.operators.documents import SUM_FIELDS
from fleettally.schemas import PAYLOAD
from fleettally.sources.dataset import TABLES, get_table_location

# 2025-03-09 00:00 UTC, a day on which the tests' session time zone has a DST transition.
MIDNIGHT_MS = 1_741_478_400_000

DEVICES = [
    "busy",
    "Busy",
    "busy ",
    "büsy",
    "busy-1",
    "",
    'q"\\\n,}',
    "a.*",
    "～",
    "\U0001f600",
]
CATEGORIES = ["cat-1", "cat-1", "cat-1", "CAT-1", "cat-1 ", "cät-1", ""]

# Delays at and around every tolerance and horizon that the queries use.
DELAY_THRESHOLDS_MS = [
    0,
    5_000,
    30_000,
    60_000,
    120_000,
    300_000,
    600_000,
    3_600_000,
    86_400_000,
]
BOUNDARY_DELAYS_MS = [
    sign * ms + delta
    for ms in DELAY_THRESHOLDS_MS
    for sign in (1, -1)
    for delta in (-1, 0, 1)
]


def to_naive_utc(epoch_ms: int) -> datetime:
    """Convert epoch milliseconds to a naive UTC datetime, the form used in query results."""
    return datetime(1970, 1, 1) + timedelta(milliseconds=epoch_ms)


def to_arrow_table(schema: StructType, records: list[dict]) -> pa.Table:
    """Convert records with naive UTC datetimes to an Arrow table; missing fields are null."""
    tz_aware_records = [
        {
            k: v.replace(tzinfo=UTC) if isinstance(v, datetime) else v
            for k, v in record.items()
        }
        for record in records
    ]
    return pa.Table.from_pylist(tz_aware_records, to_arrow_schema(schema))


def create_dataframe(
    spark: SparkSession, schema: StructType, records: list[dict]
) -> DataFrame:
    """Create a DataFrame from records with the given schema."""
    return spark.createDataFrame(to_arrow_table(schema, records), schema)


def write_dataset(folder: Path, **tables: list[dict]) -> str:
    """Write a dataset folder; omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in TABLES.items():
        pq.write_table(
            to_arrow_table(schema, tables.get(name, [])),
            get_table_location(str(folder), name),
        )
    return str(folder)


def make_transmission(
    id: str, dt: int, st: int | None = None, **overrides: object
) -> dict:
    """Build a send-log row from times given as offsets from ``MIDNIGHT_MS``."""
    defaults = {
        "di": id.rpartition("-")[0],
        "c": "cat-1",
        "m1": 1,
        "m2": 1.0,
        "pattern": "",
    }
    times = {"dt": MIDNIGHT_MS + dt, "st": MIDNIGHT_MS + (dt if st is None else st)}
    return {"id": id, **defaults, **times, **overrides}


def serialize_message(message: dict, **json_options: object) -> str:
    """Serialize a message to JSON in the format that senders use."""
    fields = {name: message[name] for name in PAYLOAD} | {"dt": str(message["dt"])}
    return json.dumps(
        fields, **{"separators": (", ", ":"), "ensure_ascii": False, **json_options}
    )


def arrival(arrival_id: int, sent: dict, transit_ms: int = 0) -> dict:
    """Build the hub message row for a transmission."""
    return {
        "arrival_id": arrival_id,
        "enqueued_at": to_naive_utc(sent["st"] + transit_ms),
        "hub_partition": len(sent["di"]) % 3,
        "sender": sent["di"],
        "body": serialize_message(sent),
    }


def make_document(
    doc_id: str, kind: str, end_s: int, m1: int | None, **overrides: object
) -> dict:
    """Build a document for the window that ends ``end_s`` seconds after ``MIDNIGHT_MS``."""
    end = to_naive_utc(MIDNIGHT_MS + end_s * 1000)
    m1_field, m2_field = SUM_FIELDS[kind]
    label = (
        f"{end:%Y-%m-%dT%H:%M:%SZ}"
        if kind == "downstream"
        else f"{end:%Y-%m-%d %H:%M:%S}"
    )
    defaults = {
        "doc_id": doc_id,
        "stored_at": end,
        "wt": label,
        "di": "a",
        "c": "cat-1",
    }
    return defaults | {m1_field: m1, m2_field: 1.0} | overrides


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate tables with ties, duplicates, boundary values and malformed records.

    The data is skewed: about a third of the rows belong to one device.
    """
    rng = random.Random(seed)
    send_log = _generate_send_log(rng)
    documents = _generate_documents(rng)
    return {
        "send_log": send_log,
        "hub_messages": _generate_arrivals(rng, send_log),
        "window_docs": documents,
        "doc_exports": _generate_dump(rng, documents),
        "device_registry": _generate_registry(rng),
        "reading_draws": _generate_draws(rng),
    }


def _pick_device(rng: random.Random) -> str:
    return DEVICES[0] if rng.random() < 0.3 else rng.choice(DEVICES)


def _pick_or_default(
    rng: random.Random, probability: float, choices: list, default: object
) -> object:
    return rng.choice(choices) if rng.random() < probability else default


def _generate_send_log(rng: random.Random) -> list[dict]:
    send_log = []
    for _ in range(900):
        device = _pick_device(rng)
        edge_case_numbers = ["007", "x", "", "9" * 18, "9" * 19, "٣"]
        number = _pick_or_default(rng, 0.05, edge_case_numbers, rng.randrange(200))
        st = (
            rng.choice([0, 0, 86_400_000])
            + 2_500 * rng.randrange(-50, 50)
            - rng.randrange(2)
        )
        skewed_m2 = 10.0 + rng.random() ** 60 * 489
        send_log.append(
            make_transmission(
                f"{device}-{number}",
                dt=st - _pick_or_default(rng, 0.2, BOUNDARY_DELAYS_MS, 0),
                st=st,
                di=device,
                c=rng.choice(CATEGORIES),
                m1=7 if device == "Busy" else rng.choice([0, 1, 2, 50, 99]),
                m2=_pick_or_default(
                    rng, 0.1, [None], 0.1 if device == "büsy" else skewed_m2
                ),
                pattern=_pick_or_default(
                    rng, 0.3, [None, "late", "re", "RE", "re "], ""
                ),
            )
        )
    send_log.append(make_transmission("ancient-0", dt=-MIDNIGHT_MS, st=0, m2=None))
    send_log.append(
        make_transmission("ahead-0", dt=4_102_444_799_999 - MIDNIGHT_MS, st=0)
    )
    for original in rng.choices(send_log, k=150) + [send_log[0]] * 150:
        resend_ms = original["st"] + abs(rng.choice(BOUNDARY_DELAYS_MS))
        send_log.append(
            rng.choice([original, original | {"st": resend_ms, "pattern": "re"}])
        )
    return send_log


def _generate_arrivals(rng: random.Random, send_log: list[dict]) -> list[dict]:
    arrivals = []
    for sent in rng.sample(send_log, len(send_log) * 9 // 10):
        valid_body = serialize_message(sent)
        edge_case_bodies = [
            serialize_message(sent, ensure_ascii=True, sort_keys=True, indent=1),
            valid_body.replace(f'"{sent["dt"]}"', str(sent["dt"])),
            valid_body[:-1]
            + ', "DT":1, "x":{"m1":[true, null]}, "\\u00e9":"s", "":[], "ok":false}',
            serialize_message(sent | {"m1": None}),
            serialize_message(sent | {"m1": -(2**31)}),
            serialize_message(sent | {"m1": 2**31}),
            serialize_message(sent | {"m1": 1.0}),
            serialize_message(sent | {"m2": "1.5"}),
            serialize_message(sent | {"m2": float("nan")}),
            serialize_message(sent | {"di": "stranger"}),
            serialize_message(sent | {"c": 1}),
            serialize_message(sent | {"dt": -1}),
            valid_body[: len(valid_body) // 2],
            valid_body + valid_body,
            f"[{valid_body}]",
            "",
            None,
        ]
        transit_ms = _pick_or_default(rng, 0.3, BOUNDARY_DELAYS_MS, rng.randrange(100))
        arrivals.append(arrival(len(arrivals), sent, transit_ms))
        arrivals[-1]["body"] = _pick_or_default(rng, 0.25, edge_case_bodies, valid_body)
    return arrivals + rng.choices(arrivals, k=40) + [arrivals[1]] * 40


def _generate_documents(rng: random.Random) -> list[dict]:
    documents = []
    for _ in range(500):
        device = _pick_device(rng)
        end_s = 5 * rng.randrange(-80, 80)
        end_s += rng.choice([0, 0, 0, 900, 86_400, 2 * 86_400, 7 * 86_400, 8 * 86_400])
        key = {"di": device, "c": rng.choice(CATEGORIES)}
        m1 = rng.randrange(3)
        for kind in rng.sample(list(SUM_FIELDS), rng.choice([2, 3, 3, 3])) * rng.choice(
            [1, 2]
        ):
            tz_offset_s = 19_800 if device == "büsy" and kind != "downstream" else 0
            sum_m1 = _pick_or_default(rng, 0.15, [m1 - 1, m1 + 1, None], m1)
            doc_id = f"{rng.choice(DEVICES)}{len(documents)}#"
            document = make_document(doc_id, kind, end_s + tz_offset_s, sum_m1)
            day = document["wt"][:10]
            time = document["wt"][11:19]
            labels = [
                f"{day}T{time}.000Z",
                f"{day} {time}Z",
                f"{day} {time}.5",
                f" {day} {time}",
            ]
            labels += [
                f"{day} {time}\n",
                f"{day} 24:00:00",
                "2025-02-30 00:00:00",
                "",
                None,
            ]
            mutations = [{"wt": label} for label in labels] + [
                {"di": None},
                {"c": None},
            ]
            mutations += [{"sm1": m1}, {"sm2": None}, {"sm2": 1.0000001}, {"sm2": 1.1}]
            stored_s = end_s + rng.choice([0, 0, 1, 1_800, 1_801])
            document |= key | {"stored_at": to_naive_utc(MIDNIGHT_MS + stored_s * 1000)}
            document |= {"nbevents": rng.choice([None, 1, 2])} | _pick_or_default(
                rng, 0.2, mutations, {}
            )
            documents.append(document)
    return documents


def _generate_dump(rng: random.Random, documents: list[dict]) -> list[dict]:
    lines = []
    for document in rng.choices(documents, k=400):
        stored_s = int((document["stored_at"] - to_naive_utc(0)).total_seconds())
        stored_s += rng.choice([-1, 0, 1, 9999])
        fields = {k: v for k, v in document.items() if k not in ("doc_id", "stored_at")}
        fields |= {"id": f"dumped-{rng.randrange(300)}", "_ts": stored_s}
        mutations = [
            {"id": 5},
            {"id": None},
            {"_ts": "1"},
            {"_ts": -1},
            {"_ts": 1.0},
            {"_ts": 0},
        ]
        mutations += [{"_ts": 4_102_444_800}, {"_ts": 2**62}]
        mutations += [{"sm1": "3"}, {"sm1": 2**63}, {"c": "new"}]
        mutations += [
            {"sm1": 3.0},
            {"sm2": 4},
            {"wt": {"a": 1}},
            {"di": 7},
            {"x": {"sm1": 1}},
        ]
        line = json.dumps(fields | _pick_or_default(rng, 0.4, mutations, {}))
        lines.append(
            _pick_or_default(rng, 0.1, [None, "", line[:-1], line + "]", "null"], line)
        )
    return [{"line_id": i, "line": line} for i, line in enumerate(lines + lines[:20])]


def _generate_registry(rng: random.Random) -> list[dict]:
    return [
        {
            "di": device,
            "registered_at": to_naive_utc(MIDNIGHT_MS + rng.choice([-86_400_000, 0])),
            "disabled_at": _pick_or_default(
                rng,
                0.3,
                [to_naive_utc(MIDNIGHT_MS), to_naive_utc(MIDNIGHT_MS + 5_000)],
                None,
            ),
            "site": rng.choice([None, "hall", "Hall", "hall "]),
            "firmware": rng.choice([None, "1.0", "2.0"]),
        }
        for device in [*DEVICES[:-2], "silent"]
    ]


def _generate_draws(rng: random.Random) -> list[dict]:
    boundary_values = [
        0.0,
        0.009999999999999998,
        0.01,
        0.04999999999999999,
        0.05,
        0.9999999999999999,
    ]
    return [
        {
            "draw_id": draw_id,
            "di": _pick_device(rng),
            "msgid": rng.randrange(-3, 40),
            "sent_at": to_naive_utc(MIDNIGHT_MS + rng.randrange(50)),
            "measure1": rng.randrange(100),
            "catr": rng.randrange(1, 5),
            **{
                name: _pick_or_default(rng, 0.3, boundary_values, rng.random())
                for name in ("m2r", "r1", "r2")
            },
        }
        for draw_id in rng.sample(range(-500, 500), 400)
    ]
