"""Synthetic edge-case tables with many ties, duplicates, boundary values, nulls and deliberately malformed text."""

import datetime as dt
import math
import random
from pathlib import Path

from tests.rows import DEC, FEB, JAN, MAR, NOV, ZONES, cleaned_trip, trip, write_dataset
from tripsieve.schema import CLEANED_TYPES, CORE_TYPES

EDGE_CASE_ZONES = [
    *ZONES,
    (4, "north", ' Pier "4\\5", Upper '),
    (5, "North", "NA"),
    (5, "South", "null"),
    (6, "", "Côte 港"),
    (6, "", "Côte 港"),
    (8, "South", "Never Used"),
]

# Pickups cluster in ranges covering the Unix epoch, a year boundary, a leap day and both New York DST transitions.
_TIME_RANGE_STARTS = [
    "1969-12-31 22:30",
    "2023-11-05 00:30",
    "2023-12-31 22:00",
    "2024-02-29 06:30",
    "2024-03-10 01:00",
]


def _random_trips(rng: random.Random, count: int, months: list[dt.date]) -> list[dict]:
    return [
        trip(
            dt.datetime.fromisoformat(rng.choice(_TIME_RANGE_STARTS))
            + dt.timedelta(days=rng.choice([0, 0, 1, 7]), minutes=5 * rng.randrange(40))
            + dt.timedelta(microseconds=rng.choice([0, 0, 0, 1, -1, 900_000])),
            rng.choice([128, 640, 600, 600, 660, 720, 900.2, 1800, 3600, 21600]),
            file_month=rng.choice(months),
            vendorid=rng.choice([1, 1, 2]),
            passenger_count=rng.choice([0, 1, 1, 2, 5, None]),
            trip_distance=rng.choice([0.01, 0.23, 1.5, 2.0, 7.77, 30.0]),
            pulocationid=rng.choice([1, 1, 1, 2, 3, 4, 5, 6, 7]),
            dolocationid=rng.choice([1, 1, 2, 2, 3, 5, 6, 9]),
            payment_type=rng.choice([1, 2]),
            fare_amount=rng.choice([0.0, -0.0, 10.0, 10.0, 52.5]),
        )
        for _ in range(count)
    ]


def _edge_case_trips() -> list[dict]:
    edge_values = [math.nan, math.inf, -math.inf, -0.01, 0.0, -0.0]
    numeric_columns = ["trip_distance", "fare_amount", "total_amount"]
    return [
        *(trip(**{name: None}) for name in CORE_TYPES),
        *(trip(**{name: value}) for name in numeric_columns for value in edge_values),
        *(
            trip(lasting=seconds)
            for seconds in [-60, 0, 0.5, 1, 10800, 10801, 21600, 21601, 86400, 86401]
        ),
        *(
            trip(lasting=3600, trip_distance=miles)
            for miles in [70.0, 100.0, 100.00001, 150.0, 150.1]
        ),
        *(
            trip(lasting=21600, trip_distance=miles)
            for miles in [0.0001, 199.99, 200.0, 399.0, 400.0]
        ),
        *(
            trip("2024-01-09 09:00", file_month=month)
            for month in [JAN] * 40 + [FEB, FEB, MAR]
        ),
        *(trip("2024-02-02 09:00", file_month=month) for month in [JAN, FEB, FEB]),
        *(
            trip("2024-01-10 09:00", file_month=month, fare_amount=-1.0)
            for month in [FEB, MAR, MAR]
        ),
        *(trip("2024-01-11 09:00", payment_type=code) for code in [1, 2]),
        *(
            trip(
                "2024-01-11 09:00",
                payment_type=code,
                fare_amount=-10.0,
                total_amount=-12.0,
            )
            for code in [3, 4, 4, 0]
        ),
        trip("2024-01-12 09:00", fare_amount=0.0),
        trip("2024-01-12 09:00", fare_amount=0.0, total_amount=-12.0),
        *(trip(f"2024-01-13 09:00:{second:02d}") for second in [0, 5, 10, 16, 21, 59]),
        *(
            trip(time, vendorid=3)
            for time in [
                "2024-01-14 00:00",
                "2024-01-14 02:00",
                "2024-01-14 04:00:00.000001",
            ]
        ),
        trip("2071-08-17 23:59:59", vendorid=2**62 + 1, passenger_count=2**53 + 1),
        trip("2071-08-18 00:09:59", vendorid=2**62, passenger_count=2**53),
        *(
            trip(f"2024-01-{day} {hour}:10", 1800, pulocationid=4)
            for day, hour in [(20, 23), (21, "00"), (21, "01")]
        ),
    ]


def _legacy_trips(rng: random.Random) -> list[dict]:
    passenger_counts = [
        1.0,
        1.9,
        -1.9,
        0.4,
        math.nan,
        math.inf,
        -math.inf,
        1e30,
        2.0**63,
        -(2.0**62),
    ]
    return [
        *_random_trips(rng, 300, [NOV, DEC]),
        *(
            trip("2023-12-03 08:00", file_month=DEC, passenger_count=count)
            for count in passenger_counts
        ),
        trip("2024-01-09 09:00", file_month=DEC),
        trip("2024-01-15 09:00", file_month=JAN),
    ]


def _zone_files() -> list[tuple]:
    file_date = dt.date(2024, 2, 1)
    return [
        (
            "b.csv",
            file_date,
            'zone,LOCATIONID,Borough\r\n"Two\r\nLines, ""Old""",7,East\r\n\r\nFirst,5,N/A\r\nLast,5,',
        ),
        (
            "a.csv",
            file_date,
            "LocationID,Borough,Zone,more\n 7 ,West,Back\\slash,x\n2,NA\nx,Bad,Id\n1.5,Bad,Id\n,,\n",
        ),
        (
            "c.csv",
            dt.date(2024, 1, 1),
            '\n"LocationID","Borough","Zone"\n"2","Old",""\n"10"," Far ","Edge"\n',
        ),
        ("no_zone.csv", file_date, "LocationID,Borough\n1,Lost\n"),
        ("blank.csv", file_date, ""),
    ]


def _export_trips(rng: random.Random) -> list[dict]:
    base = [
        cleaned_trip(),
        cleaned_trip(),
        cleaned_trip(fare_amount=0.0, pickup_hour=11),
        cleaned_trip(total_amount=math.nan, pickup_date="2024-01-08", pickup_dow=2),
        cleaned_trip(
            pickup_zone=None, dropoff_zone="Market", pickup_date=None, pickup_hour=None
        ),
    ]
    malformed_dates = [
        "2024-1-7",
        "2024-02-30",
        " 2024-01-07",
        "2024-01-07T10",
        "2024-01-07\n",
        "",
    ]
    speeds = [math.nan, math.inf, 12.00005, -12.00005, 1e20, math.nextafter(12.0, 13)]
    exports = {
        3: base,
        4: [
            row | ({"fare_amount": -0.0} if row["fare_amount"] == 0 else {})
            for row in reversed(base)
        ],
        5: [cleaned_trip(vendorid=2), cleaned_trip(vendorid=2), *base[2:]],
        6: [*base[:4], base[4] | {"pickup_zone": "Market", "dropoff_zone": None}],
        7: [
            *(cleaned_trip(**{name: None}) for name in CLEANED_TYPES),
            *(cleaned_trip(pickup_date=date_str) for date_str in malformed_dates),
            *(
                cleaned_trip(avg_speed_mph=speed, pickup_hour=hour)
                for hour, speed in enumerate(speeds)
            ),
            *(cleaned_trip(duration_sec=seconds) for seconds in [0, -5, 21601]),
            cleaned_trip(pickup_hour=24),
            cleaned_trip(pickup_dow=7),
            cleaned_trip(pickup_zone="Harbour "),
            cleaned_trip(
                dolocationid=6,
                dropoff_borough="",
                dropoff_zone="Co\N{COMBINING CIRCUMFLEX ACCENT}te 港",
            ),
            cleaned_trip(dolocationid=5, dropoff_borough="North", dropoff_zone="null"),
        ],
    }
    rows = [
        {"export_id": export_id} | row
        for export_id, rows in exports.items()
        for row in rows
    ]
    return rng.sample(rows, len(rows))


def _export_hourly() -> list[tuple]:
    correct_rows = [(10, 3, 12.0), (11, 1, 12.0), (None, 1, 12.0)]
    exports = {
        2: [(10, 3, 12.0), (11, 1, math.nan), (None, 1, 0.0)],
        3: correct_rows,
        4: correct_rows[::-1],
        5: [*correct_rows, correct_rows[0]],
        6: [
            (10, 3, math.nextafter(12.0, 0)),
            (11, 1, math.nan),
            (None, 1, -0.0),
            (12, None, None),
        ],
        7: [
            (0, 1, 0.0),
            (1, 1, None),
            (2, 1, 12.0001),
            (3, 1, -12.0001),
            (4, 1, 1e20),
            (5, None, 12.0),
        ],
    }
    return [(export_id, *row) for export_id, rows in exports.items() for row in rows]


def _resource_logs(rng: random.Random) -> list[tuple]:
    nodes = ["a", "a", "a", "b", "A", " a", ""]
    cpu_usage = [
        "49.99%",
        "50%",
        " 75.5%\t",
        "310.25%",
        "0%",
        "--",
        "5.%",
        ".5%",
        "-3%",
        "1e2%",
        "7 %",
        "٣%",
        "9%\n",
    ]
    mem_usage = [
        "900MiB",
        "0.9GiB",
        "800MiB",
        "850MiB",
        "799.9MiB",
        "1024000KiB",
        "5B",
        "1TiB",
        "9MB",
        "1gib",
        "--",
    ]
    mem_limits = [" / 1000MiB"] * 5 + [
        "/1000MiB\r",
        " / 0B",
        "",
        " / ",
        " / 1GiB / 2GiB",
        " / 1000MiB,more",
    ]
    lines = [
        (
            log,
            i * step,
            f"{rng.choice(nodes)},{rng.choice(cpu_usage)},{rng.choice(mem_usage)}{rng.choice(mem_limits)}",
        )
        for log, step in [("dense.csv", 1), ("sparse.csv", 9_000)]
        for i in range(-20, 300)
    ]
    malformed_lines = [
        "",
        "a",
        "a,",
        "error, with, many, commas " * 200,
        "b,0%",
        "a,0.0%,",
        "c,--,1GiB",
    ]
    return lines + [("idle.csv", i, text) for i, text in enumerate(malformed_lines)]


def write(output_dir: Path) -> str:
    rng = random.Random(7)
    legacy = _legacy_trips(rng)
    current = _random_trips(rng, 900, [JAN, FEB, MAR]) + _edge_case_trips()
    december = [row for row in legacy[:300] if row["file_month"] == DEC]
    current += [
        row | {"file_month": rng.choice([JAN, MAR])}
        for row in rng.sample(current, 60) + december[:30]
    ]
    reissued = [
        *december[15:],
        *(row | {"total_amount": 13.0} for row in december[:5]),
        *(row | {"file_month": DEC} for row in current[:20]),
        *_random_trips(rng, 30, [DEC, dt.date(2024, 6, 1)]),
    ]
    return write_dataset(
        output_dir,
        trips=current,
        trips_legacy=legacy,
        trips_reissued=reissued[:50] + reissued[70:],
        zones=EDGE_CASE_ZONES,
        zone_files=_zone_files(),
        export_trips=_export_trips(rng),
        export_hourly=_export_hourly(),
        resource_logs=_resource_logs(rng),
    )


def write_empty_dataset(output_dir: Path) -> str:
    return write_dataset(output_dir)
