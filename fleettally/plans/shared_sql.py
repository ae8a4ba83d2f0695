"""DuckDB SQL fragments shared by the reference queries."""

PAYLOAD = "id, di, dt, c, m1, m2"
SUMS = "sum(m1)::BIGINT AS sm1, sum(m2) AS sm2, count(*) AS nbevents"
KIND = """CASE WHEN sm1_inject_devicetime IS NOT NULL THEN 'devicetime'
               WHEN sm1_inject_sendtime IS NOT NULL THEN 'sendtime'
               WHEN sm1 IS NOT NULL THEN 'downstream' ELSE 'other' END"""


def utc(timestamp: str) -> str:
    """Return SQL converting a zoned timestamp to naive UTC, regardless of session time zone."""
    return f"epoch_ms(epoch_ms({timestamp}))"


def window_end(epoch_ms: str) -> str:
    """Return SQL for the end of the 5-second window containing a non-negative epoch time."""
    return f"epoch_ms(({epoch_ms}) // 5000 * 5000 + 5000)"


def sender_label(timestamp: str) -> str:
    """Return SQL formatting a timestamp in the senders' label format."""
    return f"strftime({timestamp}, '%Y-%m-%d %H:%M:%S')"


def stream_label(timestamp: str) -> str:
    """Return SQL formatting a timestamp in the stream's ISO 8601 label format."""
    return f"strftime({timestamp}, '%Y-%m-%dT%H:%M:%SZ')"


def strict_json_object(text: str) -> str:
    """Return SQL yielding the text if it is a strictly valid JSON object, otherwise NULL.

    DuckDB's own validation accepts NaN and trailing commas.
    """
    masked = rf"""regexp_replace({text}, '"([^"\\]|\\.)*"', '""', 'g')"""
    return rf"""CASE WHEN json_valid({text}) AND regexp_matches({text}, '^\s*\{{')
                      AND NOT regexp_matches({masked}, '(?i)nan|inf|,\s*[\]}}]') THEN {text} END"""


def json_string(name: str) -> str:
    """Return SQL extracting a field from JSON object ``j`` if it is a string."""
    return f"CASE WHEN json_type(j, '$.{name}') = 'VARCHAR' THEN j ->> '$.{name}' END"


def json_integer(name: str, sql_type: str = "BIGINT") -> str:
    """Return SQL extracting an integer field from JSON object ``j`` if it fits ``sql_type``."""
    return f"""CASE WHEN json_type(j, '$.{name}') IN ('BIGINT', 'UBIGINT')
                    THEN try_cast(j ->> '$.{name}' AS {sql_type})::BIGINT END"""


def json_number(name: str) -> str:
    """Return SQL extracting a field from JSON object ``j`` if it is a finite number."""
    value = f"try_cast(j ->> '$.{name}' AS DOUBLE)"
    return f"""CASE WHEN json_type(j, '$.{name}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                     AND isfinite({value}) THEN {value} END"""


def rollup_sql(messages: str) -> str:
    """Return SQL that deduplicates a table or subquery of messages and sums it by window."""
    return f"""SELECT {window_end("dt")} AS wt, di, c, {SUMS}
               FROM (SELECT DISTINCT {PAYLOAD} FROM {messages}) GROUP BY 1, 2, 3"""


# `decoded` contains every row of hub_messages; `valid` contains the deduplicated valid deliveries.
MESSAGES = f"""
bodies AS (
    SELECT arrival_id, {utc("enqueued_at")} AS enqueued_at, hub_partition, sender, body,
           {strict_json_object("body")} AS j
    FROM hub_messages),
fields AS (
    SELECT *, {json_string("id")} AS id, {json_string("di")} AS di,
           CASE WHEN regexp_full_match(j ->> '$.dt', '[0-9]+')
                THEN try_cast(j ->> '$.dt' AS BIGINT) END AS dt,
           {json_string("c")} AS c, {json_integer("m1", "INTEGER")} AS m1,
           {json_number("m2")} AS m2
    FROM bodies),
decoded AS (
    SELECT *, epoch_ms(enqueued_at) - dt AS lag_ms,
           CASE WHEN j IS NULL THEN 'malformed'
                WHEN id IS NULL OR di IS NULL OR c IS NULL THEN 'bad_key'
                WHEN dt IS NULL OR dt >= 4102444800000 THEN 'bad_time'
                WHEN m1 IS NULL AND json_type(j, '$.m1') <> 'NULL'
                  OR m2 IS NULL AND json_type(j, '$.m2') <> 'NULL' THEN 'bad_measure' END AS reason
    FROM fields),
valid AS (
    SELECT DISTINCT arrival_id, enqueued_at, hub_partition, sender, lag_ms, {PAYLOAD}
    FROM decoded WHERE reason IS NULL),
timely AS (SELECT * FROM valid WHERE abs(lag_ms) <= 600000)"""


def typed_documents_sql(documents: str) -> str:
    """Return SQL adding the kind, window end, sums and validation error to a document table."""
    return rf"""
    SELECT *, CASE WHEN kind = 'other' THEN 'no_kind' WHEN window_end IS NULL THEN 'bad_label'
                   WHEN di IS NULL OR c IS NULL THEN 'missing_key' END AS problem,
           coalesce(sm1_inject_devicetime, sm1_inject_sendtime, sm1) AS m1_sum,
           CASE kind WHEN 'devicetime' THEN sm2_inject_devicetime
                     WHEN 'sendtime' THEN sm2_inject_sendtime
                     WHEN 'downstream' THEN sm2 END AS m2_sum
    FROM (SELECT * REPLACE ({utc("stored_at")} AS stored_at), {KIND} AS kind,
                 CASE WHEN wt NOT LIKE '0000%' AND regexp_full_match(
                          wt, '\d{{4}}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:[0-5][05](\.0+)?Z?')
                      THEN try_cast(left(wt, 19) AS TIMESTAMP) END AS window_end
          FROM {documents})"""


# `latest` keeps the latest document per key; `windows` pivots by kind; `expected` flags mismatches.
DOCUMENTS = f"""
typed AS ({typed_documents_sql("window_docs")}),
usable AS (SELECT * FROM typed WHERE problem IS NULL),
latest AS (
    SELECT *, count(*) OVER same_key AS versions,
           min(m1_sum) OVER same_key <> max(m1_sum) OVER same_key AS conflicting
    FROM usable
    WINDOW same_key AS (PARTITION BY kind, window_end, di, c)
    QUALIFY row_number() OVER (same_key ORDER BY stored_at DESC, doc_id DESC) = 1),
windows AS (
    SELECT window_end, di, c,
           max(m1_sum) FILTER (kind = 'devicetime') AS m1_devicetime,
           max(m1_sum) FILTER (kind = 'sendtime') AS m1_sendtime,
           max(m1_sum) FILTER (kind = 'downstream') AS m1_downstream,
           max(m2_sum) FILTER (kind = 'devicetime') AS m2_devicetime,
           max(m2_sum) FILTER (kind = 'downstream') AS m2_downstream
    FROM latest GROUP BY 1, 2, 3),
deltas AS (SELECT *, coalesce(m1_devicetime, 0) - coalesce(m1_downstream, 0) AS delta FROM windows),
expected AS (
    SELECT *, m1_devicetime IS DISTINCT FROM m1_downstream AS is_exception
    FROM deltas WHERE m1_devicetime IS NOT NULL)"""

# `dumped` contains the parsed document for each valid line of doc_exports.
DUMP = f"""
dumped AS (
    SELECT line_id, {json_string("id")} AS doc_id, epoch_ms(ts * 1000) AS stored_at,
           {json_string("wt")} AS wt, {json_string("di")} AS di, {json_string("c")} AS c,
           {json_integer("sm1_inject_devicetime")} AS sm1_inject_devicetime,
           {json_number("sm2_inject_devicetime")} AS sm2_inject_devicetime,
           {json_integer("sm1_inject_sendtime")} AS sm1_inject_sendtime,
           {json_number("sm2_inject_sendtime")} AS sm2_inject_sendtime,
           {json_integer("sm1")} AS sm1, {json_number("sm2")} AS sm2,
           {json_integer("nbevents")} AS nbevents
    FROM (SELECT *, {json_integer("_ts")} AS ts
          FROM (SELECT line_id, {strict_json_object("line")} AS j FROM doc_exports))
    WHERE json_type(j, '$.id') = 'VARCHAR' AND ts BETWEEN 0 AND 4102444799)"""
