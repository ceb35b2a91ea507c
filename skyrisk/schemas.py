"""Explicit schemas for all records and input tables. Schema inference is never used.

Units are metres, metres per second, degrees, degrees Celsius, hectopascals and millimetres.
Integer timestamps are epoch seconds.
"""

from collections.abc import Collection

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

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()


def record(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by the nullable `fields`."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(base_fields + [StructField(*field) for field in fields.items()])


# State vector fields, in the order the position service sends them.
STATE_VECTOR = record(
    icao24=TEXT,
    callsign=TEXT,
    origin_country=TEXT,
    time_position=LONG,
    last_contact=LONG,
    longitude=DOUBLE,
    latitude=DOUBLE,
    baro_altitude=DOUBLE,
    on_ground=BOOLEAN,
    velocity=DOUBLE,
    true_track=DOUBLE,
    vertical_rate=DOUBLE,
    sensors=ArrayType(INT),
    geo_altitude=DOUBLE,
    squawk=TEXT,
    spi=BOOLEAN,
    position_source=INT,
)
POINT = record(latitude=DOUBLE, longitude=DOUBLE)
MEASURES = record(
    temperature=DOUBLE,
    humidity=INT,
    pressure=DOUBLE,
    surface_pressure=DOUBLE,
    wind_speed=DOUBLE,
    wind_direction=INT,
    wind_gusts=DOUBLE,
    clouds=INT,
    precipitation=DOUBLE,
    rain=DOUBLE,
    snowfall=DOUBLE,
    weather_code=INT,
)

# JSON wire format schemas, where `fetch_time` is an ISO 8601 string in UTC.
FLIGHT_RECORD = record(STATE_VECTOR, timestamp=LONG, fetch_time=TEXT)
WEATHER_RECORD = record(
    POINT, MEASURES, weather_main=TEXT, weather_description=TEXT, fetch_time=TEXT
)
ASSESSMENT = record(
    risk_level=TEXT, risk_factors=ArrayType(TEXT), delay_probability=DOUBLE
)
ENRICHED_RECORD = record(
    FLIGHT_RECORD, weather=WEATHER_RECORD, delay_assessment=ASSESSMENT
)

MESSAGE = record(
    msg_offset=LONG,
    msg_partition=LONG,
    msg_time=TIMESTAMP,
    msg_key=BinaryType(),
    msg_value=BinaryType(),
)
_HTTP_RESPONSE = record(fetch_time=TIMESTAMP, http_status=INT, payload=TEXT)
_STORED_STATE = record(
    record(snapshot_id=LONG, pos=LONG),
    STATE_VECTOR,
    snapshot_time=LONG,
    fetch_time=TIMESTAMP,
)
_FLIGHT = record(icao24=TEXT, callsign=TEXT, flight_date=DATE)
_DELAY_REPORT = record(
    record(report_id=LONG), _FLIGHT, delay_minutes=INT, reported_at=TIMESTAMP
)

TABLES = {
    "flight_states": _STORED_STATE,
    "tracked_states": _STORED_STATE,
    "state_payloads": record(record(poll_id=LONG), _HTTP_RESPONSE),
    "weather_observations": record(
        record(observation_id=LONG), POINT, MEASURES, fetch_time=TIMESTAMP
    ),
    "weather_payloads": record(record(request_id=LONG), POINT, _HTTP_RESPONSE),
    "flight_messages": MESSAGE,
    "enriched_messages": MESSAGE,
    "archive_files": record(file_name=TEXT, file_text=TEXT),
    "flight_plans": record(
        record(plan_id=LONG),
        _FLIGHT,
        origin_id=LONG,
        destination_id=LONG,
        scheduled_departure=TIMESTAMP,
        scheduled_arrival=TIMESTAMP,
        filed_at=TIMESTAMP,
    ),
    "delay_reports": _DELAY_REPORT,
    "service_reports": _DELAY_REPORT,
    "airports": record(record(airport_id=LONG, airport_name=TEXT), POINT),
}


def prune_schema(schema: StructType, field_names: Collection[str]) -> StructType:
    """Keep only the named fields of `schema`, or all of them if `field_names` is empty.

    A name that is not a top-level field is looked up in the nested structs.
    """
    if not field_names:
        return schema
    unresolved_names = set(field_names) - set(schema.names)
    selected_fields = {}
    for field in schema:
        if field.name in field_names:
            selected_fields[field.name] = field.dataType
        if isinstance(field.dataType, StructType):
            nested_schema = StructType(
                [child for child in field.dataType if child.name in unresolved_names]
            )
            unresolved_names -= set(nested_schema.names)
            if nested_schema.fields:
                selected_fields.setdefault(field.name, nested_schema)
    if unresolved_names:
        raise ValueError(f"unknown fields: {', '.join(sorted(unresolved_names))}")
    return record(**selected_fields)
