"""Filters and projections of flight records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from skyrisk.functions.flights import is_airborne, is_locatable_airborne
from skyrisk.functions.geo import BoundingBox
from skyrisk.functions.units import metres_to_feet, ms_to_mph
from skyrisk.operators import filter_not_null
from skyrisk.operators.picking import keep_min_by

RECORD_KEYS = ("snapshot_id", "pos")
AIRCRAFT_KEYS = ("icao24",)
# Distinguishes aircraft that share an ICAO address, provided they transmit a callsign.
AIRCRAFT_CALLSIGN_KEYS = ("icao24", "callsign")
FLIGHT_KEYS = (*AIRCRAFT_CALLSIGN_KEYS, "flight_date")


def filter_by_bbox(flights: DataFrame, bbox: BoundingBox | None) -> DataFrame:
    """Keep the flights inside `bbox`, or all flights if it is None."""
    return flights if bbox is None else flights.filter(bbox.contains())


def filter_airborne(flights: DataFrame) -> DataFrame:
    """Keep the flights that report being airborne."""
    return flights.filter(is_airborne())


def filter_locatable_airborne(flights: DataFrame) -> DataFrame:
    """Keep the airborne flights with a position usable for a weather lookup."""
    return flights.filter(is_locatable_airborne())


def with_imperial_units(flights: DataFrame) -> DataFrame:
    """Add `altitude_ft` and `speed_mph`."""
    return flights.withColumns(
        {
            "altitude_ft": metres_to_feet("baro_altitude"),
            "speed_mph": ms_to_mph("velocity"),
        }
    )


def deduplicate_records(states: DataFrame, *columns: str) -> DataFrame:
    """Select `RECORD_KEYS` and `columns` from stored states, dropping duplicate records."""
    return states.select(*RECORD_KEYS, *columns).distinct()


def deduplicate_by_aircraft_time(
    states: DataFrame,
    *columns: str,
    time: str = "snapshot_time",
    keys: Sequence[str] = AIRCRAFT_KEYS
) -> DataFrame:
    """Select `columns` from the first stored record for each aircraft and `time`.

    This also bounds the row count per time window for an ICAO address shared by many aircraft.
    """
    selected = dict.fromkeys((*keys, time, *RECORD_KEYS, *columns))
    return keep_min_by(
        filter_not_null(states, *keys, time).select(*selected),
        [*keys, time],
        RECORD_KEYS,
    )
