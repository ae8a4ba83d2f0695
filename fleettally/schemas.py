"""Schemas for the library's input and output records.

Field names follow the devices' wire format: ``id`` (message), ``di`` (device),
``dt`` (device time in epoch milliseconds), ``c`` (category), ``m1`` and ``m2`` (measures).
``st`` is the send time and ``wt`` is the window end.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def record(*bases: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of ``bases`` followed by ``fields``, all nullable."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in fields.items()]
    )


# Two messages are duplicates when all six of these fields are equal.
MESSAGE = record(id=STRING, di=STRING, dt=LONG, c=STRING, m1=LONG, m2=DOUBLE)
PAYLOAD = tuple(MESSAGE.names)

SENSOR = ("di", "c")
WINDOW_KEY = ("wt", "di", "c")

# A delivery from the message hub. Rows with the same arrival_id are duplicates.
ARRIVAL = record(
    arrival_id=LONG,
    enqueued_at=TIMESTAMP,
    hub_partition=INT,
    sender=STRING,
    body=STRING,
)

# A sender's log entry for one transmission; pattern is 'late', 're' (resend), empty or null.
SEND_LOG = record(
    id=STRING, di=STRING, dt=LONG, st=LONG, c=STRING, m1=LONG, m2=DOUBLE, pattern=STRING
)

# A message body as serialized by senders, with the device time as a string.
WIRE_MESSAGE = record(id=STRING, di=STRING, dt=STRING, c=STRING, m1=LONG, m2=DOUBLE)

# A published message body with its sending device and send timestamp.
PUBLISHED_MESSAGE = record(sender=STRING, enqueued_at=TIMESTAMP, body=STRING)

WINDOW_SUMS = record(
    wt=TIMESTAMP, di=STRING, c=STRING, sm1=LONG, sm2=DOUBLE, nbevents=LONG
)

# The combined fields of all three document kinds; each kind leaves the others' sums null.
DOCUMENT_CONTENT = record(
    wt=STRING,
    di=STRING,
    c=STRING,
    sm1_inject_devicetime=LONG,
    sm2_inject_devicetime=DOUBLE,
    sm1_inject_sendtime=LONG,
    sm2_inject_sendtime=DOUBLE,
    sm1=LONG,
    sm2=DOUBLE,
    nbevents=LONG,
)
DOCUMENT = record(record(doc_id=STRING, stored_at=TIMESTAMP), DOCUMENT_CONTENT)

# One line of a JSON Lines dump of a collection.
DUMP_LINE = record(line_id=LONG, line=STRING)

REGISTERED_DEVICE = record(
    di=STRING,
    registered_at=TIMESTAMP,
    disabled_at=TIMESTAMP,
    site=STRING,
    firmware=STRING,
)

# The random values used to generate one load-test reading; r1 and r2 control fault injection.
READING_DRAW = record(
    draw_id=LONG,
    di=STRING,
    msgid=LONG,
    sent_at=TIMESTAMP,
    measure1=LONG,
    catr=INT,
    m2r=DOUBLE,
    r1=DOUBLE,
    r2=DOUBLE,
)
