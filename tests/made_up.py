"""A small, hostile copy of every table. All of it is made up for the tests, the damage included.

Zone 1 is ordinary. Zones 2 and 3 have exactly 60 and 59 complete days. Zone 4 never varies.
Zone 5 has holes and is missing from the zones table. Zone 6 is listed but has no history.
"""

import json
import math
import random
from datetime import date, datetime, time, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from tests.helpers import utc
from thermcast.queries.common import TODAY
from thermcast.sources import schemas

WRITTEN_AT = utc(2025, 2, 10, 12)
EARLIER = WRITTEN_AT - timedelta(hours=1)
LATER = WRITTEN_AT + timedelta(hours=1)
HISTORY_DAYS = {1: 230, 2: 60, 3: 59, 4: 75, 5: 150}


def day(offset):
    return TODAY + timedelta(days=offset)


def at(offset, hour=0):
    return datetime.combine(day(offset), time(hour))


def compact_date(offset):
    return f"{day(offset):%Y%m%d}"


def _generate_history():
    chance = random.Random(7)
    readings = []
    weather = []
    for zone, days in HISTORY_DAYS.items():
        for offset in range(-days, 0):
            cold = round(9 + 8 * math.sin(offset / 9) + chance.gauss(0, 1), 2)
            wind = round(chance.uniform(1, 9), 2)
            demand = 40 * zone + 6 * max(0, 15.5 - cold) + wind + chance.gauss(0, 2)
            values = {
                "actual_demand": round(demand - 8 * (day(offset).weekday() > 4), 3),
                "demand_forecast": round(demand + chance.gauss(0, 4), 3),
                "total_supply": round(demand + chance.gauss(0, 3), 3),
                "linepack": round(1e6 + chance.gauss(0, 2), 3),
            }
            if zone == 4:
                cold, wind, values = 20.0, 4.0, dict.fromkeys(values, 12.3)
            if zone == 5:
                values = {
                    item: None if chance.random() < 0.1 else value
                    for item, value in values.items()
                }
                if offset < -145 or -30 < offset < -12:
                    del values["linepack"]
                if offset == -9:
                    values["actual_demand"] = 0.0
                if offset in (-70, -69):
                    values = {"Actual_Demand": 1.0} if offset == -70 else {}
            readings += [
                (zone, at(offset), item, value, "mcm/d", WRITTEN_AT)
                for item, value in values.items()
            ]
            if zone != 5 or offset % 40:
                blank = zone == 5 and offset == -55
                weather += [
                    (
                        zone,
                        compact_date(offset),
                        place,
                        0,
                        None if blank else cold + shift,
                        wind,
                        0.0,
                        None,
                        WRITTEN_AT,
                    )
                    for place, shift in (("north", -1.5), ("Süd ", 1.5))
                ]
    return readings, weather


def gas_readings():
    return _generate_history()[0] + [
        (1, at(-3, 9), "actual_demand", -5.0, None, WRITTEN_AT),
        (1, at(0, 23), "linepack", None, None, WRITTEN_AT),
        (1, at(0, 6), "linepack", 1e6 - 3, None, WRITTEN_AT),
        (1, at(0, 2), "linepack", 1e6 + 9, None, WRITTEN_AT),
        (1, at(1), "linepack", 7.0, None, WRITTEN_AT),
        (1, at(-2), "linepack ", 8.0, None, WRITTEN_AT),
        (7, at(3), "actual_demand", 1.0, None, WRITTEN_AT),
    ]


def weather():
    def run(zone, offset, steps, warmth=4.0):
        return [
            (
                zone,
                compact_date(offset),
                "north",
                step,
                warmth and warmth + step / 50,
                3.25,
                None,
                1000.0,
                WRITTEN_AT,
            )
            for step in steps
        ]

    unreadable = [
        "20250230",
        "2025021",
        "2025-02-10",
        " 20250210",
        "20250210\n",
        "99999999",
        "",
    ]
    return [
        *_generate_history()[1],
        *run(1, 0, range(6, 220, 6)),
        *run(1, -1, range(24, 200, 24), 9.0),
        *run(1, -20, range(12, 200, 12)),
        *run(1, 1, [24], -9.0),
        *run(2, 0, range(24, 100, 24), None),
        *run(3, -30, range(24, 100, 24)),
        *run(4, -1, [23, 24, 47, 48]),
        *run(5, 0, [24, 72]),
        *run(5, 0, [96], None),
        *[
            (1, text, "north", step, 1.0, 1.0, None, None, WRITTEN_AT)
            for text in unreadable
            for step in (0, 24)
        ],
    ]


def zones():
    def places(*names):
        return [
            {"location": name, "lat": 50.0 + i, "lon": -1.0}
            for i, name in enumerate(names)
        ]

    return [
        (
            1,
            "One",
            date(2024, 11, 15),
            day(-1),
            places("north", "Süd ", "north", None) + [None],
        ),
        (2, None, date(2025, 2, 10), date(2025, 2, 5), places("north")),
        (3, "Three", date(2025, 2, 10), date(2025, 1, 5), []),
        (4, "Four", date(2025, 1, 1), None, None),
        (6, "Six", date(2024, 1, 31), date(2024, 3, 1), places("east")),
    ]


def make_gas_body(*records, publication="PUBOB637"):
    listed = [{"applicableFor": when, "value": value} for when, value in records]
    return json.dumps(
        [{"publicationId": publication, "publications": listed, "note": {"a": [1]}}]
    )


def gas_payloads():
    known, other = str(day(-5)), str(day(-6))
    values = [
        " 12.50 ",
        0,
        "-1e+2",
        ".5",
        "5.",
        "+7",
        "",
        "n/a",
        "NaN",
        "Infinity",
        "1,5",
        "1e999",
        "5d",
        None,
    ]
    dates = [
        "",
        None,
        "2025-02-30",
        "14/02/2025",
        "2025-2-3",
        f"{known}T24:00:00",
        f"{known}T06:00",
        f"{known}\n",
    ]
    nested = [
        None,
        {"publications": None},
        {"publications": [None, {"applicableFor": f"{known}T06:30:00", "value": 2}]},
        {
            "publicationId": "pubob637",
            "publications": [{"applicableFor": known, "value": 3}, {}],
        },
    ]
    broken = [
        None,
        "",
        "null",
        "{}",
        "[] []",
        "[1]",
        '[{"publications": 5}]',
        "<html>",
        make_gas_body((known, 1))[:-9],
    ]
    february = (date(2025, 2, 1), day(-1))
    january = (date(2025, 1, 1), date(2025, 1, 31))
    december = (date(2024, 12, 1), date(2024, 12, 31))
    rows = [
        (1, *february, 429, EARLIER, "slow down"),
        (
            1,
            *february,
            200,
            WRITTEN_AT,
            make_gas_body((known, 1), (known, 2), (other, 3), (str(day(0)), 4)),
        ),
        (1, *february, 200, WRITTEN_AT, make_gas_body((known, 90))),
        (1, *january, 200, EARLIER, make_gas_body((str(day(-20)), 5))),
        *[(1, *december, 429, EARLIER, None)] * 5,
        (1, *december, 200, LATER, "[]"),
        (2, date(2025, 2, 1), date(2025, 2, 5), None, LATER, None),
        (
            5,
            *january,
            200,
            LATER,
            make_gas_body((str(day(-25)), 1e6), publication="PUBOB693"),
        ),
        (
            6,
            *february,
            200,
            LATER,
            make_gas_body(*[(other, value) for value in values]),
        ),
        (
            6,
            *february,
            200,
            LATER,
            make_gas_body(*[(when, 1) for when in dates], ("", None), ("x", None)),
        ),
        (6, *february, 200, LATER, json.dumps(nested)),
        (6, *february, 206, LATER, make_gas_body((known, 1))),
        *[
            (6, date(2024, 2, 1), date(2024, 2, 29), 200, LATER, body)
            for body in broken
        ],
    ]
    numbered = [(number, *row) for number, row in enumerate(rows, start=1)]
    return numbered + numbered[:3]


def make_weather_body(first, days, warmth=5.0, **changes):
    times = [
        f"{day(first + i)}T{hour:02d}:00" for i in range(days) for hour in (0, 1, 1, 13)
    ]
    hourly = {
        "time": times,
        "temperature_2m": [warmth and warmth + i / 8 for i in range(len(times))],
        "windspeed_10m": [None if i % 3 == 0 else i for i in range(len(times))],
        "precipitation": [warmth and 0.25] * len(times),
    }
    return json.dumps({"elevation": 9, "hourly": {**hourly, **changes}})


def weather_payloads():
    yesterday = utc(2025, 2, 13, 23, 59)
    today = utc(2025, 2, 14, 23, 59)
    tomorrow = utc(2025, 2, 15)
    bad_times = [None, "2025-02-30T00:00", f"{day(-2)} 05:00", f"{day(-2)}T05:00"]
    rows = [
        (1, "north", "archive", 200, WRITTEN_AT, make_weather_body(-3, 4)),
        (1, "north", "archive", 200, WRITTEN_AT, make_weather_body(-3, 1, None)),
        (1, "Süd ", "archive", 200, EARLIER, make_weather_body(-3, 2)),
        (6, "east", "archive", 200, LATER, make_weather_body(-2, 1, time=bad_times)),
        (
            6,
            "east",
            "archive",
            200,
            LATER,
            make_weather_body(-2, 1, precipitation=None),
        ),
        (6, "east", "archive", 200, LATER, make_weather_body(-2, 1, windspeed_10m=[1])),
        (
            6,
            "east",
            "archive",
            200,
            LATER,
            make_weather_body(-2, 1, windspeed_10m=[1, 2, "calm", 4]),
        ),
        (6, "east", "archive", 200, LATER, make_weather_body(-2, 1)[:-1]),
        (6, "east", "archive", 200, LATER, f"[{make_weather_body(-2, 1)}]"),
        (6, "east", "archive", 200, LATER, make_weather_body(-2, 0)),
        (6, "east", "archive", None, LATER, make_weather_body(-2, 1)),
        (6, "east", "Archive", 200, LATER, make_weather_body(-2, 1, precipitation=[1])),
        (1, "north", "forecast", 200, today, make_weather_body(0, 8)),
        (2, "north", "forecast", 200, yesterday, make_weather_body(-1, 8, 1.0)),
        (
            2,
            "north",
            "forecast",
            200,
            today,
            make_weather_body(0, 10, precipitation=None),
        ),
        (2, "north", "forecast", 500, tomorrow, None),
        (2, "west", "forecast", 200, yesterday, make_weather_body(2, 2, 11.0)),
        (3, "north", "forecast", 200, today, make_weather_body(0, 8)),
        (3, "west", "forecast", 200, yesterday, make_weather_body(0, 8)),
        (3, "west", "forecast", 200, today, "{}"),
        (6, "east", "forecast", 200, today, make_weather_body(5, 9)),
    ]
    numbered = [
        (number, zone, place, kind, date(2024, 11, 15), day(-1), *answer)
        for number, (zone, place, kind, *answer) in enumerate(rows, start=1)
    ]
    return numbered + numbered[::2]


def outages():
    flags = [
        ("ACTIVE ", "no"),
        ("active", ""),
        (" Active", "No"),
        ("Active", None),
        ("Active", "YES "),
        (None, "No"),
    ]
    spans = [
        (at(-9, 23), at(-9, 1)),
        (at(-8), at(-10)),
        (None, at(0)),
        (at(-400), None),
        (at(-6), datetime.max),
    ]
    capacities = [0.1, 0.2, 0.2, None, None, -3.0, 0.0, 1e9, 0.2000001, 12.25]
    rows = [
        *[(2, *flag, 50.0, at(-5), at(-4), "Terminal", "a\nb") for flag in flags],
        *[(5, "Active", "No", 0.1, *span, None, None) for span in spans],
        *[
            (1, "Active", "No", size, at(-30 + i), at(-20), "🔥é" * 20, "")
            for i, size in enumerate(capacities)
        ],
        (4, "Active", "No", None, at(-3), None, "", None),
    ]
    numbered = [(f"n{number % 9}", *row) for number, row in enumerate(rows)]
    return numbered + numbered[-3:]


def forecasts():
    chance = random.Random(3)
    past = [
        (
            zone,
            day(offset),
            model,
            round(chance.uniform(40, 260), 2),
            3.0,
            4.0,
            utc(2025, 2, 12) + timedelta(offset),
        )
        for zone in (1, 5)
        for offset in range(-70, 9, zone // 2 + 1)
        for model in ("linear", "gbm")
    ]
    newest = utc(2025, 2, 20, 23, 59, 59, 999999)
    return past + [
        (1, day(2), "rf", 80.0, None, None, newest),
        (1, day(2), "Rf", 80.0, 1.0, 1.0, newest),
        (1, day(3), "rf", None, 1.0, 1.0, newest),
        (1, day(-1), "rf", 70.0, 1.0, 1.0, newest),
        (4, day(-2), "linear", 12.3, 0.0, 4.0, EARLIER),
    ]


def forecast_runs():
    stored_at = utc(2025, 2, 12)
    rows = [
        (1, day(0), "linear", 1.0, None, 1.0, stored_at),
        (1, day(0), "gbm", 2.0, 1.0, 1.0, stored_at - timedelta(microseconds=1)),
        (1, day(-1), "gbm", None, 1.0, None, stored_at),
        *[
            (
                2,
                day(-2),
                'a "new" one',
                value,
                0.1,
                1e-7,
                stored_at + timedelta(hours=hours),
            )
            for hours, value in ((30, 3.0), (-1, 4.5), (5, 7.0), (40, None))
        ],
    ]
    return rows + rows[::2]


def evaluations():
    rows = [
        (1, "linear", 9.0, 7.0, 5.0, None, None, None, utc(2025, 1, 1), 100, 25),
        (1, "linear", 10.0, 8.0, 6.0, 5.0, 14.805, 2.0, utc(2025, 2, 1), 100, 25),
        (1, "linear", 11.0, 8.0, 6.0, 5.0, 14.8, None, utc(2025, 2, 1), 100, 25),
        (
            1,
            "gbm",
            10.0,
            8.0,
            6.0,
            4.99,
            1234.5,
            0.0,
            utc(2025, 2, 1, 0, 0, 1),
            None,
            None,
        ),
        (1, "rf", None, None, None, 1.0, None, None, utc(2025, 1, 20), 1, 1),
        (5, "gbm", 0.0, 0.0, 0.0, None, None, None, utc(2024, 12, 24, 8), 1, 1),
        (5, "gbm", None, 0.0, 0.0, None, None, None, utc(2025, 1, 24, 8), 1, 1),
    ]
    return rows + rows[3:5]


def model_files():
    def split(feature, threshold, low, high):
        return {"feature": feature, "threshold": threshold, "low": low, "high": high}

    def term(feature, scale=2.0):
        return {"feature": feature, "mean": 3.0, "scale": scale, "coef": 1.5}

    one, two = {"leaf": 1.0}, {"leaf": 2.5}
    whole = [
        split("hdd", 9.0, 2, 1),
        split("day_of_week", 3.0, 3, 4),
        one,
        two,
        {"leaf": -4.0},
    ]
    weekdays_only = {
        1: [split("is_weekend", 0.0, 1, None), one],
        2: [split("is_weekend", 0.0, 1, 9), one],
        3: [split("is_weekend", 0.0, 1, 2), one, None],
        4: [split("is_weekend", 0.0, 1, 2), one, split("avg_t2m", 1.0, 3, 3), two],
        5: [split("is_weekend", 0.0, 1, 2), one, split("hdd", None, 3, 3), two],
    }
    names = [
        "gbm_20250101T000000.pkl.tmp",
        "GBM_20250101T000000.pkl",
        "gbm_2025.pkl",
        "lstm.pkl",
        "Linear.pkl",
    ]
    names += [
        f"gbm_202501{number // 2:02d}T00000{number}.pkl" for number in range(2, 7)
    ]
    rows = [
        (1, "linear.pkl", 50.0, [term("month"), term("hdd"), term("hdd")], None),
        (2, "linear.pkl", 50.0, [term("hdd"), term("month", 0.0)], None),
        (3, "linear.pkl", 50.0, [], None),
        (4, "linear.pkl", 50.0, [term("hdd"), None], None),
        (5, "linear.pkl", 50.0, [term("avg_t2m")], None),
        *[
            (zone, "gbm.pkl", 30.0, None, [whole, tree])
            for zone, tree in weekdays_only.items()
        ],
        (6, "gbm.pkl", None, None, [whole]),
        (1, "rf.pkl", None, None, [whole, whole, [two]]),
        (2, "rf.pkl", 99.0, None, [whole]),
        (3, "rf.pkl", None, None, []),
        (4, "rf.pkl", None, None, [whole, None]),
        (5, "rf.pkl", None, None, [[], whole]),
        (6, "rf.pkl", None, None, None),
        *[(1, name, 1.0, [term("hdd")], None) for name in names],
    ]
    return [(zone, name, WRITTEN_AT, *content) for zone, name, *content in rows]


def tuning_trials():
    chance = random.Random(5)
    rows = [
        (
            study,
            1,
            "rf",
            trial,
            fold,
            None if chance.random() < 0.03 else chance.randrange(8, 14) / 2,
            f"{{{trial}}}",
        )
        for study, trials in ((1, 40), (2, 4), (3, 25))
        for trial in range(1, trials + 1)
        for fold in range(0, 7)
        if chance.random() > 0.02
    ]
    rows += rows[::5] + [(4, 1, "gbm", 1, 2, 1.0, "{}")]
    return chance.sample(rows, len(rows))


def queue_messages():
    gas = "/queue/gas.national"
    outage = "/queue/gas.entsog"
    weather_queue = "/queue/gas.weather"
    rows = [
        (1, gas, utc(2025, 1, 26, 5), None),
        (1, gas, utc(2025, 2, 13, 23, 59, 59), "{broken"),
        (1, gas, utc(2025, 2, 14, 0, 0), ""),
        (1, gas, utc(2025, 2, 14, 0, 59), ""),
        (1, gas, utc(2025, 2, 14, 4, 0), ""),
        (2, outage, utc(2025, 2, 13, 9), ""),
        (2, weather_queue, utc(2025, 2, 14, 9), ""),
        (3, weather_queue, utc(2025, 2, 13, 9), ""),
        (5, "/queue/GAS.weather", utc(2025, 2, 14, 9), ""),
        (5, None, utc(2025, 2, 14, 9), ""),
        (8, gas, utc(2025, 2, 14, 9), ""),
    ]
    numbered = [(number, *row) for number, row in enumerate(rows)]
    return numbered + numbered[1:4]


TABLES = [
    (schemas.ZONES, zones),
    (schemas.GAS_PAYLOADS, gas_payloads),
    (schemas.WEATHER_PAYLOADS, weather_payloads),
    (schemas.GAS_READINGS, gas_readings),
    (schemas.WEATHER, weather),
    (schemas.OUTAGES, outages),
    (schemas.FORECASTS, forecasts),
    (schemas.FORECAST_RUNS, forecast_runs),
    (schemas.EVALUATIONS, evaluations),
    (schemas.MODEL_FILES, model_files),
    (schemas.TUNING_TRIALS, tuning_trials),
    (schemas.QUEUE_MESSAGES, queue_messages),
]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
}


def _to_arrow_type(kind):
    outer, _, inner = kind.partition("<")
    if outer == "array":
        return pa.list_(_to_arrow_type(inner[:-1]))
    if outer == "struct":
        fields = dict(field.split(":") for field in inner[:-1].split(","))
        return pa.struct({name: _to_arrow_type(part) for name, part in fields.items()})
    return _ARROW_TYPES[kind]


def write_rows(path, spec, rows):
    """One Parquet file with as many of the table's columns as the rows have values."""
    columns = zip(spec.columns.items(), zip(*rows))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.table(
            {
                name: pa.array(values, _to_arrow_type(kind))
                for (name, kind), values in columns
            }
        ),
        path,
    )


def write_tables(folder):
    for spec, rows in TABLES:
        write_rows(folder / f"{spec.name}.parquet", spec, rows())
