"""Tests for message encoding and decoding. The corrupt message bodies are synthetic."""

import json
import math
import random
import re

from pyspark.sql.functions import col, unix_millis

from fleettally.operators.messages import decode, encode
from fleettally.operators.traffic import profile_fields
from fleettally.plans.messages import encode_messages, publish_messages
from fleettally.schemas import ARRIVAL, PAYLOAD, SEND_LOG
from fleettally.sources.dataset import read_table
from tests.datasets import (
    MIDNIGHT_MS,
    to_naive_utc,
    create_dataframe,
    make_transmission,
)
from tests.support import collect_records, rows


def make_body(**overrides: str | None) -> str:
    """Build a standard message body with raw JSON field overrides; None omits a field."""
    defaults = dict(
        id='"a-0"', di='"a"', dt='"1741593601000"', c='"x"', m1="1", m2="1.5"
    )
    fields = [
        f'"{name}":{text}'
        for name, text in (defaults | overrides).items()
        if text is not None
    ]
    return "{" + ", ".join(fields) + "}"


def nest_in_lists(value: str, depth: int) -> str:
    """Wrap ``value`` in ``depth`` nested JSON arrays."""
    return "[" * depth + value + "]" * depth


def decode_bodies(spark, bodies):
    arrivals_df = create_dataframe(spark, ARRIVAL, [{"body": text} for text in bodies])
    return {row["body"]: row for row in collect_records(decode(arrivals_df))}


BODIES_BY_REJECT_REASON = {
    None: [
        make_body(),
        f" \n{make_body()}\t\r",
        make_body(dt="1741593601000"),
        make_body(dt="0"),
        make_body(dt='"4102444799999"'),
        make_body(dt='"' + "0" * 30 + '7"'),
        make_body(dt=r'"\u0031"'),
        make_body(id='""'),
        make_body(c=r'"a\"b\\"'),
        make_body(m1="null", m2=None),
        make_body(m1="-2147483648"),
        make_body(m1="-0", m2="-1e-400"),
        make_body(m2="1" + "0" * 40),
        make_body(x='{"m1":"n/a", "k":1, "k":2}', end='""'),
        make_body(x='"' + r"\"" * 50_000 + '"'),
        make_body()[:-1] + ', "m1":1}',
        make_body(dt="0", x='{"dt":-0.5}'),
        make_body(x="9" * 1_100, m2="0." + "5" * 1_100),
        make_body(x="[" + "1," * 50_000 + "1]"),
        *(
            make_body(x=nest_in_lists("", depth))
            for depth in (498, 499, 997, 998, 999, 1_100, 20_000)
        ),
        make_body(x='{"é]":[1,' * 1_100 + r'"\"}"' + "]}" * 1_100),
        make_body(
            x=nest_in_lists(
                nest_in_lists("1", 700) + "," + nest_in_lists("{}", 700), 498
            )
        ),
    ],
    "malformed": [
        None,
        "",
        "null",
        "7",
        '"text"',
        f"[{make_body()}]",
        make_body()[:-1],
        make_body() + "x",
        make_body() + "]}",
        make_body() + "," + make_body(),
        make_body() + ',{"end":""}]}',
        make_body()[:-1] + ",}",
        make_body().replace('"', "'"),
        "\ufeff" + make_body(),
        make_body(c='"tab\there"'),
        make_body(c='"tab\t'),
        make_body(c=r'"\q"'),
        make_body(m1="01"),
        make_body(m1="+1"),
        make_body(m2="1."),
        make_body(m2=".5"),
        make_body(m2="NaN"),
        make_body(x="Infinity"),
        make_body(x="1 /* note */"),
        make_body(x="{1:2}"),
        *(
            make_body(x=nest_in_lists(inner, 1_600))
            for inner in ("1,", "[", "]", "{]", "01", "\x01", r'"\q"')
        ),
        *(
            make_body(x=nest_in_lists(extra + nest_in_lists("", 700), 498))
            for extra in ("1", "[]", "\x01")
        ),
        make_body(x=nest_in_lists("{" + nest_in_lists("", 700) + ":1}", 497)),
        make_body(x=nest_in_lists("", 1_100)) + "x",
    ],
    "bad_key": [
        "{}",
        make_body(id="7"),
        make_body(di=None, DI='"a"'),
        make_body(c="null"),
        make_body(c=nest_in_lists('"s"', 1_100)),
        make_body(c='["s"]', dt=None),
    ],
    "bad_time": [
        make_body(dt=raw_dt, m1='"n/a"')
        for raw_dt in [None, "null", '""', '"-1"', "-1", "-0", "1.0", "1e3"]
        + ['" 1"', r'"1\n"', '"٣"']
        + ['"4102444800000"', "9" * 25, "true", '["1"]', '"s1"']
    ]
    + [make_body(dt=None, **{r"\u0064t": "-0"})],
    "bad_measure": [
        make_body(m1=m1)
        for m1 in ['"1"', "1.0", "1e1", "2147483648", "true", "[1]", '""']
    ]
    + [
        make_body(m2=m2)
        for m2 in ['"1.5"', '"n1"', '"NaN"', "1e999", "9" * 400, "false", "{}"]
    ],
}


def test_decode_assigns_first_matching_reject_reason(spark):
    expected = {
        text: reason
        for reason, texts in BODIES_BY_REJECT_REASON.items()
        for text in texts
    }
    decoded = decode_bodies(spark, expected)
    assert {text: row["reason"] for text, row in decoded.items()} == expected
    assert all(
        row[name] is None
        for row in decoded.values()
        if row["reason"]
        for name in PAYLOAD
    )


def decode_in_python(text):
    """Apply the decoding rules using the standard library JSON parser, as a reference for Spark."""

    class IntLiteral(str):
        pass

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        fields = json.loads(text, parse_int=IntLiteral, parse_constant=reject_constant)
    except ValueError:
        return "malformed"
    if not isinstance(fields, dict):
        return "malformed"
    id, di, dt, c, m1, m2 = map(fields.get, PAYLOAD)
    if any(type(key) is not str for key in (id, di, c)):
        return "bad_key"
    if not (
        isinstance(dt, str)
        and re.fullmatch("[0-9]+", dt)
        and int(dt) < 4_102_444_800_000
    ):
        return "bad_time"
    if m1 is not None and not (type(m1) is IntLiteral and -(2**31) <= int(m1) < 2**31):
        return "bad_measure"
    if m2 is not None and not (
        type(m2) in (IntLiteral, float) and math.isfinite(float(m2))
    ):
        return "bad_measure"
    return id, di, int(dt), c, m1 and int(m1), m2 and float(m2)


def test_decode_matches_python_reference_on_fuzzed_bodies(spark):
    rng, bodies = random.Random(5), set()
    fragments = [
        *'"\\{}[],: \n\t-+.0019eEs',
        "null",
        "true",
        r"\n",
        r"\u00e9",
        "é",
        ', "x":[]',
        "",
    ]
    while len(bodies) < 30_000:
        text = rng.choice(
            [make_body(), make_body(dt="17", m2="2e3", x='{"y":[1, "z"]}')]
        )
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(text) + 1)
            text = text[:pos] + rng.choice(fragments) + text[pos + rng.randrange(3) :]
        bodies.add(text)
    for text, row in decode_bodies(spark, bodies).items():
        assert (row["reason"] or tuple(row[n] for n in PAYLOAD)) == decode_in_python(
            text
        ), text


def test_published_messages_match_send_log(spark, data):
    published_df = publish_messages(spark, data)
    log_df = read_table(spark, data, "send_log").withColumn(
        "dt", col("dt").cast("string")
    )
    assert rows(published_df, "message_key", *PAYLOAD) == rows(log_df, "di", *PAYLOAD)
    for message in collect_records(published_df):
        assert "\n" not in message["body"]
        assert list(json.loads(message["body"]).items()) == [
            (n, message[n]) for n in PAYLOAD
        ]


def test_encode_decode_round_trip(spark, data):
    messages_df = decode(encode_messages(spark, data)).withColumn(
        "st", unix_millis("enqueued_at")
    )
    log_df = read_table(spark, data, "send_log")
    assert rows(messages_df, *PAYLOAD, "st") == rows(log_df, *PAYLOAD, "st")


def test_doubles_round_trip_without_precision_loss(spark):
    values = [
        0.0,
        5e-324,
        1e-7,
        0.1 + 0.2,
        499.99999999999994,
        1e15,
        1.7976931348623157e308,
    ]
    log_df = create_dataframe(
        spark, SEND_LOG, [make_transmission("a-0", 0, m2=value) for value in values]
    )
    assert rows(decode(encode(log_df)), "m2") == [(value,) for value in values]


def test_duplicate_field_is_profiled_once(spark):
    text = r'{"a":1, "a":2, "b":{"c":1, "c":2}, "big":1e999, "\u0069d":"7"}'
    arrivals_df = create_dataframe(
        spark,
        ARRIVAL,
        [{"enqueued_at": to_naive_utc(MIDNIGHT_MS), "sender": "a", "body": text}],
    )
    assert rows(
        profile_fields(arrivals_df), "field_name", "json_type", "arrivals", "known"
    ) == [
        ("a", "number", 1, False),
        ("b", "object", 1, False),
        ("big", "number", 1, False),
        ("id", "string", 1, True),
    ]
