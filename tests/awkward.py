"""Generate a synthetic dataset in which nearly every row is an edge case.

The malformed JSON, corrupt CSV lines and unusual titles are intentional.
"""

import json
from random import Random

from tests.building import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    T0,
    ms_to_datetime,
    make_point,
    make_response,
    make_sensor,
    session,
    stored,
)

SENSORS = ["a", "B", "c,d", "é", "_e", "f/g", "unregistered"]
TITLES = [
    None,
    "",
    " ",
    "Roof a b",
    "\tRoof a b\xa0",
    '../x, "y"',
    "50% + *",
    "屋上" * 20,
]
COORDINATE_VALUES = [
    None,
    "",
    "4,6",
    " -7.5 deg",
    "0",
    "n/a",
    "1e1",
    "12.123456785",
    "45",
    "99.999999995",
    ".5",
]
READING_VALUES = [
    None,
    0.0,
    1.005,
    -1.005,
    2.675,
    0.001,
    4.0,
    4.0,
    9.5,
    17.0,
    999999.994,
    999999.995,
    1e300,
]
TIME_OFFSETS_MS = [
    0,
    0,
    0,
    1,
    -1,
    999,
    30 * SECOND,
    -30 * SECOND,
    30 * SECOND + 1,
    MINUTE,
    MINUTE - 1,
    10 * MINUTE,
]
HOUR_OFFSETS = [0, 1, 2, 4, 12, 13, 24, 25, 29, 30, 36, 48, 49]
SLOT_VALUES = [
    None,
    0,
    1.5,
    -3,
    "",
    " 7",
    "1,5",
    "1e",
    "-Infinity",
    "infinity",
    "NaN",
    ".5x",
    "0x10",
    True,
    [1],
    {},
]
JSON_DATE_VALUES = [
    None,
    "",
    " ",
    "0",
    0,
    0.0,
    False,
    True,
    "false",
    1741000000000,
    "2025-03-01T00:00:00Z",
    [],
    {"a": 1},
]
STORED_DATES = [
    None,
    "2025-03-09T02:30:00.25Z",
    "2025-02-30T00:00:00Z",
    "1741000000000",
    "174100000000",
    "x",
]
MALFORMED_BODIES = [
    None,
    "",
    "null",
    "[]",
    "{}",
    "[] x",
    "{} {}",
    "[NaN",
    '[{"time":1',
    "<html>",
    "7",
    '"[]"',
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    sessions = _generate_sessions(rng)
    streams = _generate_streams(rng, sessions)
    node_keys = [f"{prefix}{suffix}" for prefix in "-0AZ_azñ" for suffix in range(90)]
    return {
        "sensors": [
            make_sensor(sensor_id, layout=layout)
            for sensor_id, layout in zip(
                SENSORS,
                ["current", None, "humidity_first", "legacy", "Legacy", "current"],
            )
        ]
        + [make_sensor("idle", layout="humidity_first")],
        "sessions": sessions,
        "session_streams": streams,
        "measurements": _generate_points(rng, sessions, streams),
        "api_responses": _generate_responses(rng, sessions, streams),
        "download_progress": [
            {
                "session_id": row["session_id"],
                "sensor_id": row["sensor_id"],
                "next_start_ms": _random_time_ms(rng),
            }
            for row in rng.sample(sessions, 14)
        ],
        "station_readings": _generate_station_rows(rng),
        "archive_lines": _generate_archive_lines(rng),
        "nodes": [
            {"node_key": key, "payload": _generate_payload_json(rng)}
            for key in rng.sample(node_keys, 700)
        ],
        "node_exports": _generate_exports(rng, node_keys),
        "readings": [
            {
                "node_key": key,
                "observed_at": rng.choice(STORED_DATES),
                "pm25": rng.choice(READING_VALUES),
            }
            for key in rng.sample(node_keys, 150)
        ],
        "sync_cursor": [{"id": 9, "last_key": None}, {"id": 4, "last_key": "A50"}],
    }


def _random_time_ms(rng: Random, hours=HOUR_OFFSETS) -> int:
    return T0 + rng.choice(hours) * HOUR + rng.choice(TIME_OFFSETS_MS)


def _random_point_time_ms(rng: Random) -> int | None:
    return (
        _random_time_ms(rng)
        if rng.random() < 0.95
        else rng.choice([None, 0, 1, T0 + 4000 * DAY])
    )


def _generate_sessions(rng: Random) -> list[dict]:
    start_times = [
        "2025-03-08T00:00:00Z",
        "2025-03-08T01:00:00.001Z",
        "2024-12-31T00:00:00Z",
        T0 - DAY,
        T0,
        "pending",
    ]
    end_times = ["2025-03-10T01:00:00.000Z", T0 + 48 * HOUR, T0 + 36 * HOUR] * 3 + [
        "2025-02-30T00:00:00Z",
        T0 - 99 * DAY,
    ]
    return [
        session(
            10 * sensor_index + session_index,
            sensor_id,
            rng.choice(start_times),
            rng.choice(end_times),
            list_pos=3 - session_index,
            title=rng.choice(TITLES),
            username=rng.choice(["owner"] * 7 + ["Owner", None]),
            latitude=rng.choice(COORDINATE_VALUES),
            longitude=rng.choice(COORDINATE_VALUES),
        )
        for sensor_index, sensor_id in enumerate(SENSORS)
        for session_index in range(4)
    ]


def _generate_streams(rng: Random, sessions: list[dict]) -> list[dict]:
    sensor_names = [
        None,
        "",
        "Kit-PM1",
        "kit-pm2.5 ",
        "PM10",
        "x-y-F",
        "Kit-RH",
        "Kit-PM1\t",
        'a,"b"',
        "two\nlines",
    ]

    def make_embedded_point() -> dict:
        fields = {
            name: rng.choice(READING_VALUES)
            for name in ("val", "latitude", "longitude")
        }
        return {"time_ms": _random_point_time_ms(rng), **fields}

    return [
        {
            "session_id": session_id,
            "slot": slot,
            "stream_id": rng.choice([100 * session_id + slot] * 12 + [None, 0, 7]),
            "sensor_name": rng.choice(sensor_names),
            "measurement_type": rng.choice([None, "PM", "pm"]),
            "sensor_unit": rng.choice([None, "", "µg/m³"]),
            "points": rng.choice(
                [None, [], [make_embedded_point() for _ in range(25)]]
            ),
        }
        for session_id in [row["session_id"] for row in sessions] + [999]
        for slot in range(1, rng.choice([0, 2, 5, 5, 5, 5, 7, 7]) + 1)
    ]


def _generate_points(
    rng: Random, sessions: list[dict], streams: list[dict]
) -> list[dict]:
    sensor_by_session = {row["session_id"]: row["sensor_id"] for row in sessions}
    points = []
    for seq in range(6000):
        stream = rng.choice(streams)
        sensor_id = (
            sensor_by_session.get(stream["session_id"], "a")
            if rng.random() < 0.97
            else rng.choice(SENSORS)
        )
        stream_id = stream["stream_id"] or 5555
        fetched_ms = T0 + seq // 1500 * 12 * HOUR
        points.append(
            make_point(
                seq,
                stream_id,
                _random_point_time_ms(rng),
                rng.choice(READING_VALUES),
                sensor_id,
                fetched_ms,
            )
        )
    points += rng.sample(points, 300)
    rng.shuffle(points)
    return points


def _generate_responses(
    rng: Random, sessions: list[dict], streams: list[dict]
) -> list[dict]:
    def sample_fields(**choices) -> dict:
        return {
            name: rng.choice(values)
            for name, values in choices.items()
            if rng.random() < 0.93
        }

    def make_array(make_element) -> list:
        return [
            make_element() if rng.random() < 0.9 else rng.choice([None, 3, []])
            for _ in range(rng.randrange(9))
        ]

    time_bounds = [
        T0,
        str(T0),
        -5,
        1.5,
        None,
        "2025-03-08T00:00:00.1239Z",
        "2025-13-01T00:00:00Z",
        "2025-03-08T00:00:00",
    ]
    text_values = ["x", "", None]
    array_values = [[], [1, None], None, {"a": 1}]

    def make_session_entry() -> dict:
        return sample_fields(
            id=[1, "2", 2.5],
            title=[*text_values, 5],
            start_datetime=time_bounds,
            end_datetime=time_bounds,
            streams=array_values,
        )

    body_factories = {
        "measurements": lambda: make_array(
            lambda: sample_fields(
                time=[_random_point_time_ms(rng)] * 8 + [str(T0), 1.5],
                value=READING_VALUES + ["4", "NaN", True, 7],
            )
        ),
        "sessions": lambda: sample_fields(
            sessions=[None] + [make_array(make_session_entry)] * 5
        ),
        "streams": lambda: sample_fields(
            username=text_values,
            latitude=[*COORDINATE_VALUES, 3.25, True],
            longitude=COORDINATE_VALUES,
            streams=[
                make_array(
                    lambda: sample_fields(
                        stream_id=[None, 0, 8],
                        sensor_name=text_values,
                        measurements=array_values,
                    )
                )
            ],
        ),
    }
    sensor_by_session = {row["session_id"]: row["sensor_id"] for row in sessions}
    rows = []
    for response_id in range(500):
        endpoint = rng.choice(["measurements"] * 4 + list(body_factories))
        body = (
            json.dumps(body_factories[endpoint](), indent=1)
            if rng.random() < 0.6
            else rng.choice(MALFORMED_BODIES)
        )
        stream = rng.choice(streams[:24] + streams[-8:])
        request = {"sensor_id": sensor_by_session.get(stream["session_id"], "a")}
        if endpoint == "measurements":
            start_ms = T0 + rng.randrange(16) * 20 * MINUTE
            end_ms = start_ms + rng.randrange(4) * 20 * MINUTE
            request |= sample_fields(
                session_id=[stream["session_id"]], stream_id=[stream["stream_id"]]
            )
            request |= sample_fields(start_ms=[start_ms], end_ms=[end_ms])
        rows.append(
            make_response(
                response_id,
                body,
                endpoint,
                rng.choice([200] * 8 + [500, None]),
                **request,
            )
        )
    return rows


def _generate_station_rows(rng: Random) -> list[dict]:
    rows = []
    for sensor_index, sensor_id in enumerate(SENSORS[1:]):
        times = {
            _random_time_ms(rng, HOUR_OFFSETS[: 3 + 2 * sensor_index])
            for _ in range(60)
        }
        times |= {
            T0 - hour * HOUR + rng.choice(TIME_OFFSETS_MS) for hour in range(1, 40)
        }
        times |= {T0 - rng.randrange(3 * HOUR) for _ in range(40 * sensor_index)}
        pm1_level = 5
        for row_index, time_ms in enumerate(sorted(times)):
            pm1_level = (
                pm1_level if rng.random() < 0.88 else rng.choice([-1, 0, 5, 6.25])
            )
            rows.append(
                stored(
                    3 * (len(times) - row_index),
                    time_ms,
                    sensor_id,
                    rng.choice(["one", "one", "One"]),
                    latitude=rng.choice([None, 0, 60 + sensor_index / 200, 95]),
                    longitude=rng.choice([None, 0, 179.999, -179.999]),
                    pm25=rng.choice([None, 0, -2, 4, 5, 5, 6, 7, 10, 10.01, 900]),
                    pm1=rng.choice([pm1_level] * 4 + [None]),
                    pm10=round(rng.paretovariate(1.2), 2),
                    humidity=rng.choice([None, -1, 100, 100.01]),
                    temperature=None if sensor_index == 1 else 70,
                )
            )
    return rows


def _generate_archive_lines(rng: Random) -> list[dict]:
    def make_data_line() -> str:
        timestamp = ms_to_datetime(_random_time_ms(rng, HOUR_OFFSETS[:6])).strftime(
            "%Y-%m-%dT%H:%M:%S.000"
        )
        timestamp_values = [timestamp] * 12 + [
            f'"{timestamp}"',
            f" {timestamp}",
            "",
            '""',
            "Timestamp",
            "2025-02-30T00:00:00.000",
            "junk",
        ]
        numeric_values = [
            "",
            "0",
            "1.005",
            '"2"',
            "-3e2",
            "5.",
            " 6",
            "n/a",
            '"4,6"',
            "1e7",
            "+.5",
            "NaN",
        ]
        fields = [
            rng.choice(["7", "007", "-1", '"8"', '"8,9"', "9" * 20, ""]),
            rng.choice(["Roof", "", '"a,""b"""', 'in"side']),
            rng.choice(timestamp_values),
            *rng.choices(numeric_values, k=9),
        ]
        return ",".join(fields[: rng.choice([0, 2, 3, 4, 7, 10, 10, 12])])

    rows = []
    for sensor_id in SENSORS:
        for title in rng.sample(
            ["SinTitulo", "", "Roof_a_b", '../x,_"y"', "50%_+_*", "屋上" * 20], 3
        ):
            header = [
                ",,,,," + rng.choice(['a,,"b,c"', "d,e,f,g,h", ""]) for _ in range(9)
            ]
            header[1] = rng.choice([f',,,,,"{sensor_id}",x'] * 6 + [",,,,,", ",,"])
            lines = header + [make_data_line() for _ in range(rng.choice([0, 30, 60]))]
            rows += [
                {
                    "file_name": f"{sensor_id}_{title}.csv",
                    "line_no": line_no,
                    "line": line,
                }
                for line_no, line in enumerate(lines, 1)
            ]
    return rows


def _generate_payload(rng: Random):
    array_payload = [
        *rng.choices(SLOT_VALUES, k=6),
        rng.choice(JSON_DATE_VALUES),
        "extra",
    ][: rng.choice([3, 7, 7, 7, 8])]
    object_payload = {
        str(slot): value
        for slot, value in enumerate(array_payload)
        if rng.random() < 0.9
    }
    return rng.choice(
        [array_payload] * 6 + [object_payload] * 4 + ["abcdefgh", 5, None]
    )


def _generate_payload_json(rng: Random) -> str:
    return json.dumps(_generate_payload(rng)) + rng.choice([""] * 20 + [" ", "]"])


def _generate_exports(rng: Random, node_keys: list[str]) -> list[dict]:
    valid_bodies = [
        json.dumps({key: _generate_payload(rng) for key in rng.sample(node_keys, 200)})
        for _ in range(4)
    ]
    return [
        {"export_id": export_id, "exported_at": ms_to_datetime(T0), "body": body}
        for export_id, body in enumerate(valid_bodies + MALFORMED_BODIES)
    ]
