"""Column layout of the racing-results data model.

The flat result row is the unit every stage works on: the extract produces it
from nested API pages, the snapshot store keeps it per month, and the star
schema and the analyses read it.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    StringType,
    StructField,
    StructType,
)

# Flat result columns in file order, with their Spark SQL types.
FLAT_COLUMNS: list[tuple[str, str]] = [
    ("series", "string"),
    ("season", "int"),
    ("round", "int"),
    ("race_name", "string"),
    ("circuit_id", "string"),
    ("circuit_name", "string"),
    ("latitude", "double"),
    ("longitude", "double"),
    ("locality", "string"),
    ("country", "string"),
    ("race_date", "date"),
    ("driver_number", "int"),
    ("position", "int"),
    ("position_text", "string"),
    ("points", "double"),
    ("driver_id", "string"),
    ("permanent_number", "int"),
    ("code", "string"),
    ("given_name", "string"),
    ("family_name", "string"),
    ("date_of_birth", "date"),
    ("driver_nationality", "string"),
    ("constructor_id", "string"),
    ("constructor_name", "string"),
    ("constructor_nationality", "string"),
    ("grid", "int"),
    ("laps", "int"),
    ("status", "string"),
    ("millis", "bigint"),
    ("race_time", "string"),
    ("fastest_lap_rank", "int"),
    ("fastest_lap", "int"),
    ("fastest_lap_time", "string"),
    ("units", "string"),
    ("average_speed", "double"),
]
FLAT_NAMES: list[str] = [name for name, _ in FLAT_COLUMNS]
FLAT_TYPES: dict[str, str] = dict(FLAT_COLUMNS)

# A snapshot row is a flat row stamped with the month of the extract.
SNAPSHOT_NAMES: list[str] = ["snapshot_month", *FLAT_NAMES]

# Columns a result may lack: the car number and the fields the source only
# sends for some drivers, finishers or seasons.
OPTIONAL_NAMES: list[str] = [
    "driver_number",
    "permanent_number",
    "code",
    "millis",
    "race_time",
    "fastest_lap_rank",
    "fastest_lap",
    "fastest_lap_time",
    "units",
    "average_speed",
]
REQUIRED_NAMES: list[str] = [n for n in FLAT_NAMES if n not in OPTIONAL_NAMES]

# Within one snapshot month these columns identify an entry; rows equal in them
# are exact copies (a page landed twice).
ENTRY_KEY: list[str] = ["series", "season", "round", "position"]
RACE_KEY: list[str] = ["series", "season", "round"]

STRING_NAMES: list[str] = [n for n, t in FLAT_COLUMNS if t == "string"]


def _strings(*names: str) -> list[StructField]:
    return [StructField(n, StringType()) for n in names]


# One API response. Every leaf is text: the source quotes its numbers, and a
# typed schema would turn "7" into null, so leaves are cast after flattening.
RESULT_SCHEMA = StructType(
    _strings("number", "position", "positionText", "points", "grid", "laps", "status")
    + [
        StructField(
            "Driver",
            StructType(
                _strings(
                    "driverId",
                    "permanentNumber",
                    "code",
                    "givenName",
                    "familyName",
                    "dateOfBirth",
                    "nationality",
                )
            ),
        ),
        StructField(
            "Constructor", StructType(_strings("constructorId", "name", "nationality"))
        ),
        StructField("Time", StructType(_strings("millis", "time"))),
        StructField(
            "FastestLap",
            StructType(
                _strings("rank", "lap")
                + [
                    StructField("Time", StructType(_strings("time"))),
                    StructField("AverageSpeed", StructType(_strings("units", "speed"))),
                ]
            ),
        ),
    ]
)

RACE_SCHEMA = StructType(
    _strings("season", "round", "raceName", "date")
    + [
        StructField(
            "Circuit",
            StructType(
                _strings("circuitId", "circuitName")
                + [
                    StructField(
                        "Location",
                        StructType(_strings("lat", "long", "locality", "country")),
                    )
                ]
            ),
        ),
        StructField("Results", ArrayType(RESULT_SCHEMA)),
    ]
)

PAGE_SCHEMA = StructType(
    [
        StructField(
            "MRData",
            StructType(
                _strings("series", "limit", "offset", "total")
                + [
                    StructField(
                        "RaceTable",
                        StructType([StructField("Races", ArrayType(RACE_SCHEMA))]),
                    )
                ]
            ),
        )
    ]
)

# Where each flat column lives in a page: ``race`` is an element of
# MRData.RaceTable.Races and ``res`` an element of its Results.
JSON_PATHS: dict[str, str] = {
    "season": "race.season",
    "round": "race.round",
    "race_name": "race.raceName",
    "circuit_id": "race.Circuit.circuitId",
    "circuit_name": "race.Circuit.circuitName",
    "latitude": "race.Circuit.Location.lat",
    "longitude": "race.Circuit.Location.long",
    "locality": "race.Circuit.Location.locality",
    "country": "race.Circuit.Location.country",
    "race_date": "race.date",
    "driver_number": "res.number",
    "position": "res.position",
    "position_text": "res.positionText",
    "points": "res.points",
    "driver_id": "res.Driver.driverId",
    "permanent_number": "res.Driver.permanentNumber",
    "code": "res.Driver.code",
    "given_name": "res.Driver.givenName",
    "family_name": "res.Driver.familyName",
    "date_of_birth": "res.Driver.dateOfBirth",
    "driver_nationality": "res.Driver.nationality",
    "constructor_id": "res.Constructor.constructorId",
    "constructor_name": "res.Constructor.name",
    "constructor_nationality": "res.Constructor.nationality",
    "grid": "res.grid",
    "laps": "res.laps",
    "status": "res.status",
    "millis": "res.Time.millis",
    "race_time": "res.Time.time",
    "fastest_lap_rank": "res.FastestLap.rank",
    "fastest_lap": "res.FastestLap.lap",
    "fastest_lap_time": "res.FastestLap.Time.time",
    "units": "res.FastestLap.AverageSpeed.units",
    "average_speed": "res.FastestLap.AverageSpeed.speed",
}
