"""Builders for input table rows with sensible defaults. All data is synthetic."""

import json
import os
from collections.abc import Iterable
from datetime import datetime, timedelta
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from skyrisk.schemas import TABLES
from skyrisk.sources.messages import ARRIVAL_ORDER

# Midnight UTC on 1 March 2025. Test times are offsets in seconds from this timestamp.
T0 = 1_740_787_200

CALM_WEATHER = {
    "temperature": 10.0,
    "humidity": 50,
    "pressure": 1013.0,
    "surface_pressure": 1000.0,
    "wind_speed": 3.0,
    "wind_direction": 270,
    "wind_gusts": 5.0,
    "clouds": 10,
    "precipitation": 0.0,
    "rain": 0.0,
    "snowfall": 0.0,
    "weather_code": 0,
}
CRUISING_FLIGHT = {
    "icao24": "a00001",
    "callsign": "TST1",
    "origin_country": "Testland",
    "time_position": T0,
    "last_contact": T0,
    "longitude": -100.5,
    "latitude": 40.5,
    "baro_altitude": 9000.0,
    "on_ground": False,
    "velocity": 200.0,
    "true_track": 90.0,
    "vertical_rate": 0.0,
    "sensors": None,
    "geo_altitude": 9100.0,
    "squawk": "0420",
    "spi": False,
    "position_source": 0,
}


def at(seconds: float) -> datetime:
    """Return the UTC datetime `seconds` after `T0`."""
    return datetime(2025, 3, 1) + timedelta(seconds=seconds)


def state(seconds: int = 0, pos: int = 0, **changes) -> dict:
    """Build a flight state row, using `seconds` as the snapshot ID."""
    times = {
        "snapshot_time": T0 + seconds,
        "time_position": T0 + seconds,
        "fetch_time": at(seconds),
    }
    return {"snapshot_id": seconds, "pos": pos, **CRUISING_FLIGHT, **times, **changes}


def observation(observation_id: int, seconds: float = 0, **changes) -> dict:
    """Build a calm weather observation in the default flight's grid cell."""
    metadata = {"latitude": 40.5, "longitude": -100.5, "fetch_time": at(seconds)}
    return {"observation_id": observation_id, **metadata, **CALM_WEATHER, **changes}


def airport(airport_id: int, latitude: float = 40.5, longitude: float = -100.5) -> dict:
    """Build an airport row with a name derived from its ID."""
    coords = {"latitude": latitude, "longitude": longitude}
    return {"airport_id": airport_id, "airport_name": f"Field {airport_id}", **coords}


def plan(plan_id: int, departure: int = 0, **changes) -> dict:
    """Build a one-hour flight plan from airport 1 to airport 2 for the default flight."""
    flight = {
        "icao24": "a00001",
        "callsign": "TST1",
        "flight_date": at(departure).date(),
    }
    times = {
        "scheduled_departure": at(departure),
        "scheduled_arrival": at(departure + 3600),
    }
    metadata = {"plan_id": plan_id, "filed_at": at(departure - 20_000)}
    return {
        **metadata,
        **flight,
        "origin_id": 1,
        "destination_id": 2,
        **times,
        **changes,
    }


def report(report_id: int, minutes: int | None, seconds: float = 0, **changes) -> dict:
    """Build an arrival delay report, issued at `seconds`, for the default flight on day one."""
    flight = {"icao24": "a00001", "callsign": "TST1", "flight_date": at(0).date()}
    fields = {
        "report_id": report_id,
        "delay_minutes": minutes,
        "reported_at": at(seconds),
    }
    return {**fields, **flight, **changes}


def flight_record(seconds: int = 0, **changes) -> dict:
    """Build a flight record in its JSON message format."""
    times = {"timestamp": T0 + seconds, "fetch_time": at(seconds).isoformat()}
    return {**CRUISING_FLIGHT, **times, **changes}


def enriched_record(
    seconds: int = 0, level: str | None = "LOW", measures: dict | None = None, **changes
) -> dict:
    """Build an enriched record with the given risk `level`, regardless of its weather."""
    weather = {
        **CALM_WEATHER,
        "weather_main": "Clear",
        "weather_description": "Clear sky",
    }
    assessment = {"risk_level": level, "risk_factors": [], "delay_probability": 0.1}
    nested_fields = {
        "weather": weather | (measures or {}),
        "delay_assessment": assessment,
    }
    return flight_record(seconds, **(nested_fields | changes))


def vector(**changes) -> list:
    """Build a state vector."""
    return list({**CRUISING_FLIGHT, **changes}.values())


def poll(
    poll_id: int, payload: object, seconds: float = 0, status: int | None = 200
) -> dict:
    """Build a poll row, serializing the payload as JSON unless it is a string or None."""
    text = (
        payload if payload is None or isinstance(payload, str) else json.dumps(payload)
    )
    return {
        "poll_id": poll_id,
        "fetch_time": at(seconds),
        "http_status": status,
        "payload": text,
    }


def message(offset: int, value: object, seconds: float = 0, partition: int = 0) -> dict:
    """Build a message row, serializing the value as JSON unless it is bytes or None."""
    if value is not None and not isinstance(value, bytes):
        value = json.dumps(value).encode()
    metadata = {
        "msg_offset": offset,
        "msg_partition": partition,
        "msg_time": at(seconds),
    }
    return {**metadata, "msg_key": b"key", "msg_value": value}


def messages(*values: object) -> list[dict]:
    """Build messages that arrive one second apart."""
    return [message(offset, value, offset) for offset, value in enumerate(values)]


def in_arrival_order(rows: Iterable[dict]) -> list[dict]:
    """Sort messages into the order a consumer receives them."""
    return sorted(rows, key=itemgetter(*ARRIVAL_ORDER))


def archive(epoch: int, records: object) -> dict:
    """Build an enriched archive row, serializing non-string content as indented JSON."""
    text = records if isinstance(records, str) else json.dumps(records, indent=2)
    return {"file_name": f"enriched_flights_{epoch}.json", "file_text": text}


def arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    """Create an Arrow table with the schema of the input table `name`."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLES[name]))


def create_dataframe(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with the schema of the input table `name`."""
    return spark.createDataFrame(arrow_table(name, rows), TABLES[name])


def add_file(folder: Path, name: str, rows: Iterable[dict]) -> str:
    """Append one Parquet file to the table `name` under `folder` and return the table's path."""
    table_dir = folder / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    temp_path = table_dir / "_unfinished"
    pq.write_table(arrow_table(name, rows), temp_path)
    # File streams order by modification time, so set it explicitly to avoid ties between writes.
    os.utime(temp_path, (T0 + file_index, T0 + file_index))
    temp_path.rename(table_dir / f"part-{file_index}.parquet")
    return str(table_dir)


def write_tables(folder: Path, files: int = 1, **tables: list[dict]) -> str:
    """Write each table's rows round-robin across `files` files; omitted tables are empty."""
    for name in TABLES:
        for index in range(files):
            add_file(folder, name, tables.get(name, [])[index::files])
    return str(folder)
