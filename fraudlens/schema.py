"""Column names and table schemas.

Payment fields keep the Portuguese names used in producer payloads.
"""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

AMOUNT = "valor_pix"
HOUR = "hora_transacao"
ACCOUNT_SCORE = "score_conta_origem"
KEY_TYPE = "tipo_chave"
LABEL = "is_fraude"
EVENT_TIME = "event_time"

FEATURES = (AMOUNT, HOUR, ACCOUNT_SCORE, KEY_TYPE)
TRAINING_COLUMNS = (*FEATURES, LABEL)
PAYMENT_FIELDS = (*FEATURES, LABEL, EVENT_TIME)
REQUIRED_FIELDS = (AMOUNT, KEY_TYPE, EVENT_TIME)
HEADERS = ("txn_id", "account_id", "pay_key")
HISTORY_COLUMNS = (*HEADERS, *PAYMENT_FIELDS)

INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
STRING = StringType()
BINARY = BinaryType()
TIMESTAMP = TimestampType()


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by nullable ``columns``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


HEADER_SCHEMA = build_schema(txn_id=LONG, account_id=LONG, pay_key=STRING)
FEATURE_SCHEMA = build_schema(
    valor_pix=DOUBLE, hora_transacao=INT, score_conta_origem=INT, tipo_chave=INT
)
HISTORY_SCHEMA = build_schema(
    HEADER_SCHEMA, FEATURE_SCHEMA, is_fraude=INT, event_time=TIMESTAMP
)
ARCHIVE_SCHEMA = build_schema(build_schema(msg_id=LONG), HISTORY_SCHEMA)
MESSAGE_SCHEMA = build_schema(
    build_schema(
        msg_id=LONG, topic_partition=INT, topic_offset=LONG, appended_at=TIMESTAMP
    ),
    HEADER_SCHEMA,
    payload=BINARY,
)
REQUEST_SCHEMA = build_schema(
    build_schema(request_id=LONG, received_at=TIMESTAMP),
    HEADER_SCHEMA,
    body=STRING,
    latency_ms=DOUBLE,
)
REPORT_SCHEMA = build_schema(
    report_id=LONG, txn_id=LONG, is_fraude=INT, reported_at=TIMESTAMP
)
COUNTER_WRITE_SCHEMA = build_schema(
    write_id=LONG,
    written_at=TIMESTAMP,
    store_key=STRING,
    store_value=STRING,
    window_start=TIMESTAMP,
)
