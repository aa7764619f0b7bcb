"""Schemas for the event record and related tables."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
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

STRING = StringType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE, TIMESTAMP = DateType(), TimestampType()


def struct(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Merge ``base_schemas`` and then ``columns`` into one schema in which every column is nullable."""
    column_types = {
        field.name: field.dataType for schema in base_schemas for field in schema
    } | columns
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return a schema with only the named fields, in the order given."""
    return StructType([schema[name] for name in names])


# The event record, with fields in serialisation order. Both timestamps are epoch milliseconds.
EVENT = StructType(
    [
        StructField("event_id", STRING, nullable=False),
        StructField("magnitude", DOUBLE),
        StructField("place", STRING),
        StructField("event_time", LONG, nullable=False),
        StructField("updated_time", LONG, nullable=False),
        StructField("tz", INT),
        StructField("felt", INT),
        StructField("cdi", DOUBLE),
        StructField("mmi", DOUBLE),
        StructField("alert", STRING),
        StructField("status", STRING),
        StructField("tsunami", INT, nullable=False),
        StructField("significance", INT, nullable=False),
        StructField("network", STRING),
        StructField("code", STRING),
        StructField("ids", STRING),
        StructField("sources", STRING),
        StructField("types", STRING),
        StructField("nst", INT),
        StructField("dmin", DOUBLE),
        StructField("rms", DOUBLE),
        StructField("gap", DOUBLE),
        StructField("magnitude_type", STRING),
        StructField("event_type", STRING),
        StructField("title", STRING),
        StructField("longitude", DOUBLE, nullable=False),
        StructField("latitude", DOUBLE, nullable=False),
        StructField("depth", DOUBLE, nullable=False),
    ]
)
REQUIRED_FIELDS = tuple(field.name for field in EVENT if not field.nullable)

# Record schemas keyed by the schema id in the message header. The newer version adds location errors in km.
EVENT_SCHEMA_ID = 7
EVENT_WITH_ERRORS_SCHEMA_ID = 8
RECORD_SCHEMAS = {
    EVENT_SCHEMA_ID: EVENT,
    EVENT_WITH_ERRORS_SCHEMA_ID: StructType(
        [*EVENT, *struct(horizontal_error=DOUBLE, depth_error=DOUBLE)]
    ),
}

# Maximum string lengths that the raw table accepts, in Unicode code points.
TEXT_LIMITS = {
    "event_id": 50,
    "alert": 20,
    "status": 20,
    "network": 20,
    "code": 50,
    "magnitude_type": 20,
    "event_type": 50,
}

# The values that the warehouse accepts for an event's status and tsunami flag.
STATUSES = ("automatic", "reviewed", "deleted")
TSUNAMI_FLAGS = (0, 1)

RAW_EVENT = struct(
    EVENT,
    event_time=TIMESTAMP,
    updated_time=TIMESTAMP,
    year=INT,
    month=INT,
    day=INT,
    hour=INT,
    country=STRING,
    region=STRING,
)
REPORT = struct(struct(report_id=LONG, received_at=TIMESTAMP), EVENT)
RESPONSE = struct(
    response_id=LONG,
    window_start=DATE,
    window_end=DATE,
    fetched_at=TIMESTAMP,
    http_status=INT,
    body=STRING,
)
MESSAGE = struct(
    msg_offset=LONG,
    msg_partition=INT,
    topic=STRING,
    produced_at=TIMESTAMP,
    msg_key=BINARY,
    msg_value=BINARY,
)
MANIFEST = struct(batch_id=LONG, written_at=TIMESTAMP, manifest=STRING)

# Nested arrays of polygons, rings (exterior first, then holes) and vertices; x is longitude, y is latitude.
GEOMETRY = ArrayType(ArrayType(ArrayType(struct(x=DOUBLE, y=DOUBLE))))
COUNTRY_LAYER = struct(feature_id=LONG, country=STRING, geometry=GEOMETRY)
REGION_LAYER = struct(feature_id=LONG, country=STRING, region=STRING, geometry=GEOMETRY)
NAMED_FILE = struct(file_name=STRING, content=BINARY)
