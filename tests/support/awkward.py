"""A small synthetic dataset covering the edge cases that the table schemas allow.

It includes hot keys, heavy duplication, ties, values on every threshold, 64-bit IDs, widespread nulls, and
towns on the antimeridian, at a pole and at antipodal points. All malformed text is synthetic.
"""

import math
import random
from datetime import datetime, timedelta

from tests.support.tables import at, station, write_tables

TOWNS = {
    "Datum": (-23.41, 179.999),
    "Mirror": (23.41, -0.001),
    "Nórth": (89.995, 10.0),
    "Zero": (0.0, 0.0),
}
IDS = [0, -7, 2**62, -(2**63), 2**63 - 1, 2**53 + 1, *range(10, 60)]
UNREGISTERED_IDS = {0, 13, 27}
STATION_NAMES = [
    "Quay",
    "QUAY ",
    "qu ay",
    'The "Arms", Old',
    "Åby",
    "åby",
    "Aby",
    "",
    " ",
    "two\r\nlines",
    "\\N",
    "😀",
    "￮",
]
RAW_COORDINATES = [
    *(
        None,
        "",
        "  ",
        "n/a",
        "NaN",
        "Infinity",
        "1,5",
        "1.5°",
        "1.5d",
        "0x1p2",
        "1.2.3",
        "1e",
        ".",
        "+",
        "\t1",
        "1\n",
    ),
    *(
        "٣",
        "90.0000001",
        "-180.5",
        "1e999",
        " 1.5 ",
        "+1.50",
        "15e-1",
        ".5",
        "5.",
        "-0",
        "0",
        "90",
        "-90",
        "1E+1",
    ),
]
BAD_FIELDS = [
    *("", '""', '"7"', " 7", "+7", "7.0", "-0", "007", "٧", str(2**63), str(-(2**63))),
    *('a"b', '"a"b', '"open', '"a""b"', '""""', '","', '"x,y"', "x,y"),
    *("01/01/0000 00:00", "01/02/2024 10:60", "01/13/2024 10:00", '"01/02/2024 10:00"'),
    *(
        "30/02/2024 10:00",
        "29/02/2024 23:59",
        "1/02/2024 10:00",
        "01/02/2024 24:00",
        "10/03/2024 02:30",
    ),
]


def write_edge_case_tables(output_dir, seed=7):
    rng = random.Random(seed)
    stations = _generate_stations(rng)
    return write_tables(
        output_dir,
        stations=stations,
        trips=_generate_trips(rng),
        station_changes=_generate_station_changes(rng, stations),
        trip_lines=_generate_trip_lines(rng),
        dock_events=_generate_dock_events(rng),
        gps_rides=_generate_gps_rides(rng),
    )


def _random_point_near(rng, town, spread=0.004):
    latitude, longitude = TOWNS[town]
    longitude += (
        rng.uniform(-180, 180) if latitude > 89 else rng.uniform(-spread, spread)
    )
    return (
        min(latitude + rng.uniform(-spread, spread), 90.0),
        (longitude + 180) % 360 - 180,
    )


def _get_station_town(station_id):
    return list(TOWNS)[IDS.index(station_id) % len(TOWNS)]


def _inject_nulls(rng, row, *excluded_columns, null_rate=0.04):
    return {
        name: (
            None if name not in excluded_columns and rng.random() < null_rate else value
        )
        for name, value in row.items()
    }


def _skewed_choice(rng, values):
    """Return the first value with probability 1/3, otherwise sample uniformly from all values."""
    return values[0] if rng.random() < 1 / 3 else rng.choice(values)


def _generate_stations(rng):
    rows = []
    for station_id in [i for i in IDS if i not in UNREGISTERED_IDS] + rng.sample(
        IDS[30:], 8
    ):
        town = _get_station_town(station_id)
        point = (
            (0.0, 0.0)
            if town == "Zero" and rng.random() < 0.5
            else _random_point_near(rng, town)
        )
        name = (
            rng.choice(STATION_NAMES) if rng.random() < 0.3 else f"Stand {station_id}"
        )
        row = station(
            station_id,
            *point,
            station_name=name,
            town=town,
            district=rng.choice("AB"),
            docks_count=rng.randint(0, 4),
        )
        rows.append(_inject_nulls(rng, row, "latitude", "longitude"))
    return rows + rows[:5] + [{**rows[6], "town": "Other"}, station(None, 1.0, 1.0)]


def _generate_trips(rng):
    rows = []
    for index in range(2400):
        start_station_id = _skewed_choice(rng, IDS[1:] + IDS[:1])
        same_town_ids = [
            i
            for i in IDS
            if _get_station_town(i) == _get_station_town(start_station_id)
        ]
        start_time = at(
            days=rng.choice([-21, -7, -6, 0, 5, 6, 6, 7, 13]),
            minutes=5 * rng.randrange(288),
        )
        start_time += timedelta(microseconds=rng.choice([0, 0, 0, 1, 999_999]))
        seconds = rng.choice(
            [
                300,
                300,
                600,
                900,
                rng.randrange(1, 3000),
                rng.choice([0, -300, 60, 7200, 90_000]),
            ]
        )
        end_time = (
            start_time + timedelta(seconds=seconds)
            if rng.random() < 0.98
            else datetime(1970, 1, 1)
        )
        row = {
            "rental_id": 2**60 + (index if rng.random() < 0.9 else rng.randrange(20)),
            "start_station_id": start_station_id,
            "end_station_id": rng.choice(same_town_ids if rng.random() < 0.96 else IDS),
            "start_date": start_time,
            "end_date": end_time,
            "duration": (
                seconds + rng.choice([0] * 8 + [60, 61, -61]) if index % 400 else 2**62
            ),
            "bike_id": _skewed_choice(rng, range(-1, 12)),
            "bike_model": rng.choice(["classic", "electric", "Classic"]),
            "start_station_name": rng.choice(
                [*STATION_NAMES, f"STAND{start_station_id}", f"STAND{start_station_id}"]
            ),
            "end_station_name": rng.choice([*STATION_NAMES, " stand 21"]),
            "loaded_at": start_time
            + timedelta(hours=rng.choice([0, 1, 1, 1, 24, 24.001, 50, -1])),
        }
        rows.append(_inject_nulls(rng, row, "rental_id", "loaded_at"))
    corrections = [
        {**row, "end_station_id": rng.choice([None, 11])}
        for row in rng.sample(rows, 60)
    ]
    duplicate_row = next(row for row in rows[1:] if None not in row.values())
    rows += corrections + [duplicate_row] * 1000
    return rng.sample(rows, len(rows))


def _generate_station_changes(rng, stations):
    rows = []
    for index in range(300):
        station_id = _skewed_choice(rng, IDS[1:30] + [0, 999, None])
        registered_coords = [
            (s["latitude"], s["longitude"]) for s in stations if s["id"] == station_id
        ]
        raw_coords = [
            repr(value)
            for value in rng.choice(
                [*registered_coords, (1.5, 1.5), _random_point_near(rng, "Datum")]
            )
        ]
        if rng.random() < 0.4:
            raw_coords[rng.randrange(2)] = rng.choice(RAW_COORDINATES)
        rows.append(
            {
                "change_id": 3 * index - 100,
                "station_id": station_id,
                "change_kind": rng.choice(["put"] * 7 + ["delete", "delete", "PUT"]),
                "changed_at": at(
                    days=rng.choice([-7, 0, 6, 7]), hours=rng.randrange(12)
                ),
                "latitude": raw_coords[0],
                "longitude": raw_coords[1],
                "station_name": rng.choice([*STATION_NAMES, None]),
            }
        )
    return rows


def _generate_trip_lines(rng):
    valid_fields = [
        "5",
        "60",
        "3",
        "01/02/2024 10:01",
        "1",
        '"Quay, ""Old"""',
        "01/02/2024 10:00",
        "2",
        " Åby ",
    ]
    long_name = '"' + 'ab""' * 20_000 + '"'
    lines = [
        None,
        "",
        " ",
        "rental_id,duration",
        "rental_id",
        "," * 8,
        "," * 9,
        ",".join([*valid_fields[:8], long_name]),
    ]
    lines += [
        ",".join([*valid_fields[:i], field, *valid_fields[i + 1 :]])
        for i in range(9)
        for field in BAD_FIELDS
    ]
    lines += [",".join(valid_fields)[: rng.randrange(80)] for _ in range(30)]
    return [
        {"line_id": index, "file_name": "made_up.csv", "raw_line": line}
        for index, line in enumerate(lines)
    ]


def _generate_dock_events(rng):
    rows = []
    for index in range(1200):
        event_time = at(
            days=5,
            hours=12,
            minutes=5 * rng.randrange(360),
            microseconds=rng.choice([0, 0, 0, 1]),
        )
        row = {
            "event_id": rng.getrandbits(40) * 2000 + index,
            "rental_id": _skewed_choice(rng, range(300)),
            "bike_id": _skewed_choice(rng, range(150)),
            "station_id": _skewed_choice(rng, IDS[1:9] + [0]),
            "kind": rng.choice(["undock"] * 4 + ["dock"] * 3 + ["fault", "Dock"]),
            "event_time": event_time,
            "received_at": event_time
            + timedelta(hours=rng.choice([0, 0, 0.1, 3, 6, 6, 6.001, 30, -0.1])),
        }
        rows.append(_inject_nulls(rng, row, "event_id", "received_at"))
    return rows + rng.sample(rows, 100) + rows[:5] * 100


def _generate_gps_rides(rng):
    edge_cases = [
        (None, 1.0),
        (1.0, None),
        (math.nan, 0.0),
        (0.0, math.inf),
        (999.0, 0.0),
        (90.0, 5.0),
        (-90.0, 0.0),
    ]
    edge_cases += [
        (0.0, 0.0),
        (0.0, 180.0),
        (0.0, 179.7),
        (-23.41, 539.999),
        (40.0, 40.0),
        (40.0, 40.0),
        (40.0, 400.0),
    ]

    def random_point(town):
        return (
            rng.choice(edge_cases)
            if rng.random() < 0.2
            else _random_point_near(rng, town, spread=0.012)
        )

    def random_waypoint(town):
        return (
            None
            if rng.random() < 0.1
            else dict(zip(("latitude", "longitude"), random_point(town)))
        )

    rows = []
    for index in range(500):
        town = rng.choice(list(TOWNS))
        endpoints = dict(
            zip(
                ("start_latitude", "start_longitude", "end_latitude", "end_longitude"),
                random_point(town) + random_point(town),
            )
        )
        waypoints = (
            None
            if rng.random() < 0.2
            else [random_waypoint(town) for _ in range(rng.randrange(5))]
        )
        rows.append(
            {
                "ride_id": 2**61 - 7 * index,
                "started_at": at(hours=index),
                **endpoints,
                "waypoints": waypoints,
            }
        )
    return rows
