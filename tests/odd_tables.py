"""Small input tables covering edge cases. All data, including the malformed text, is synthetic."""

import json
import math

from tests.support import (
    Inputs,
    make_entry,
    make_full_days,
    hour,
    model,
    make_readings,
    make_response_body,
    make_sheet,
    make_zip,
)

NAN, INF = math.nan, math.inf
MAX_BIGINT_ID = 2**63 - 1
PAIR_HEADER = "a,b,c,d,e,f,class\n"

SHEETS = [
    make_sheet("time,Port Velmora,B", (1, 1, 2), (2, 3, 4), (2.5, 5, 6)),
    "\ufeff"
    + make_sheet(
        'time,"B, Old",B,B, b,',
        (2, 1, " 7 ", "NaN", "1e3", ".5"),
        (2, '"8"', 9, "", "1e999", "+1."),
    ),
    make_sheet("time,Port Velmora", (2, "?"), (3, 1, 2)).replace("\n", "\r\n\r\n")
    + "2024-02-30 00:00:00,1\ntime,x",
    None,
    "",
    "time,Port Velmora\n",
    make_sheet("time", (5,)),
    "<html>\n<body>Sorry, closed</body>",
    make_sheet("time,B,Port Velmora", (1, 2.0, -0.0), (4, "inf", 4)),
]


def add_edge_case_tables(inputs: Inputs) -> str:
    wave = [round(10 + 5 * math.sin(i / 3) + (i * 7 % 5) / 3, 2) for i in range(130)]
    readings = make_readings(
        {
            ("A", "temperature"): wave,
            ("A", "humidity"): [*wave[:40], None, NAN, INF, *wave[43:100]],
            ("a ", "temperature"): [3.1] * 60,
            ("a ", "humidity"): [3.1] * 59 + [4.0],
            ("Port Velmora", "pressure"): [1013 + value / 100 for value in wave],
            ("", "temperature"): [1.0],
            ("", "humidity"): [2.0, -INF],
            ("Empty", "humidity"): [None, NAN],
        }
    )
    readings = [row for row in readings if not 60 <= row[0] < 90]
    readings += readings[:3] + [
        (MAX_BIGINT_ID, "A", "temperature", hour(2.99), NAN, hour(200)),
        (-5, "A", "temperature", hour(3.5), 99.0, hour(-30)),
        (9000, "Undated", "temperature", None, 1.0, hour(0)),
        (9001, "A", "Temperature", hour(-500_000.5), 1.0, hour(0)),
    ]
    inputs.add("readings", readings)
    updates = [(1, 2, 1e20, 30), (2, 2.5, 4.0, 60), (0, 2, 5.0, 90), (3, 3, NAN, 27)]
    updates += [(4, 4, wave[4], 60), (5, 999, INF, 0)]
    updates = [
        (i, "A", "temperature", hour(observed), value, hour(delivered))
        for i, observed, value, delivered in updates
    ]
    inputs.add(
        "later_readings",
        [*updates, *updates[:2], (6, "A", "temperature", None, 1.0, hour(2000))],
    )

    deliveries = [
        (i, 1, "temperature", hour(24 * i), body) for i, body in enumerate(SHEETS)
    ]
    deliveries += [
        (20 + i, 1, "humidity", hour(24 * i), body)
        for i, body in enumerate(SHEETS[::-1])
    ]
    deliveries += [
        (40, 2, "temperature", hour(0), SHEETS[5]),
        (41, 2, "humidity", hour(0), SHEETS[2]),
    ]
    deliveries += [
        (42, 3, "temperature", hour(0), SHEETS[1]),
        (43, 3, "humidity", hour(0), SHEETS[1]),
    ]
    inputs.add(
        "weather_files",
        [*deliveries, (MAX_BIGINT_ID, 2, "pressure", hour(0), SHEETS[0])],
    )
    archives = [
        (*row[:4], row[4] and make_zip({"a.csv": row[4]}) or None) for row in deliveries
    ]
    inputs.add("weather_archives", archives)

    bodies = [
        '5\n1\n""\n"2"\n3,5\n\n 4 \r\n"1,5"\nNA',
        "x\n" + "\n".join(map(str, wave)),
        None,
        "x\n",
        "x\n1\n1",
    ]
    inputs.add(
        "series_files",
        [(i, "ABCDD"[i], "humidity", body) for i, body in enumerate(bodies)],
    )
    inputs.add("series_files", [(MAX_BIGINT_ID, "B", "temperature", bodies[0])])

    inputs.add(
        "arima_models",
        [
            model(1, ar=[0.5], tail_values=[10.0, 8.0, 99.0]),
            model(
                2,
                d=2,
                ar=[0.1] * 5,
                ma=[0.3, 0.2],
                tail_values=wave[:7],
                tail_residuals=[1.0, -1.0],
            ),
            model(3, ar=[None], tail_values=[1.0, 1.0]),
            model(
                4,
                measure="humidity",
                d=0,
                intercept=5.0,
                tail_values=[],
                last_hour=hour(-200),
                sigma2=None,
            ),
            model(5, "B", last_hour=hour(0.0001)),
            model(6, "B", d=3),
            model(7, "B", d=None),
            model(8, "B", ma=None),
            model(9, "B", intercept=NAN),
            model(10, "B", tail_values=[]),
            model(11, "B", tail_residuals=[INF]),
            model(12, "", trained_at=hour(5)),
            model(MAX_BIGINT_ID, "", "humidity", last_hour=hour(500)),
        ],
    )

    invalid_entries = [
        None,
        3,
        {},
        {"time": 5, "temp_c": "1", "humidity": True},
        {**make_entry(1), "time": "2024-02-30 00:00"},
    ]
    bodies = [
        make_response_body(*make_full_days(3)),
        make_response_body(
            None, {"hour": 3}, "day", [make_entry(1.5), make_entry(1.5, 2)]
        ),
        make_response_body(
            [
                *invalid_entries,
                {**make_entry(2), "temp_c": [1], "humidity": {"a": 1}},
                {"Time": "x"},
            ]
        ),
        make_response_body(),
        make_response_body(make_full_days(1)[0][::-1]),
        make_response_body([*make_full_days(1)[0][:23], make_entry(23, None)]),
        make_response_body(
            [
                *make_full_days(1)[0][:23],
                {**make_entry(23), "time": "2024-03-10 23:00:00"},
            ]
        ),
        json.dumps(
            json.loads(make_response_body(*make_full_days(1, 2.5e-3))), indent=2
        ),
        make_response_body(*make_full_days(1))[:-2],
        make_response_body(*make_full_days(1)) + " trailing",
        f"[{make_response_body(*make_full_days(1))}]",
        '{"error": {"code": 1}}',
        '{"error": null, "forecast": {"forecastday": "[]"}}',
        '{"Forecast": {"forecastday": []}}',
        "",
        None,
    ]
    responses = [
        (i, "A", hour(0.01 * (i % 3)), 24, body) for i, body in enumerate(bodies)
    ]
    responses += [
        (100 + i, "A", hour(1), periods, bodies[0])
        for i, periods in enumerate([72, 47, 23, -30])
    ]
    inputs.add(
        "provider_responses",
        [*responses, (MAX_BIGINT_ID, "", hour(-1), 2**31 - 1, bodies[1])],
    )

    calls = [
        ("A", 24, 0),
        ("A", 48, 1),
        ("A", 72, 0.5),
        ("A", 24, 25),
        ("", 24, 4),
        ("", 72, 5),
        ("", 48, -0.5),
    ]
    calls += [
        (None, 24, 2),
        ("A", None, 2),
        ("A", -24, 2),
        ("A", 2**31 - 1, 2),
        ("B", 24, 2),
        ("a", 24, 2),
    ]
    requests = [
        (100 * service_idx + i, city, service, periods, hour(request_hour))
        for service_idx, service in enumerate(["model", "provider", "Model", None])
        for i, (city, periods, request_hour) in enumerate(calls)
    ]
    inputs.add("forecast_requests", requests * 2)

    bodies = [
        'a,a,B.c,\n007, 1 ,"x\r\n""y"", z\\",\n1,2\n-2147483649,,TRUE,\n',
        "a,when,big\n1.5,2024-03-10 02:00,9223372036854775808\n,2024-03-10 02:00:59,1",
        "a,flag\n",
        "a,b\n1\n",
        None,
        'flag\nfalse\n""\n True \n',
        "district,address,latitude,call.type,longitude,address\n1.0,é,7,b, 1e1 ,x\n2,Z,?,b,-0,x\n0,Z\n-0,,7,a,1,x\n",
        "longitude,call.type,latitude,address,district\n3, ,7.0,é,x\n3,a,7,z,\n",
    ]
    inputs.add(
        "import_files", [(i, "xxxyYzvw"[i], body) for i, body in enumerate(bodies)]
    )

    categories = ["z", "z", "b", "", "é", "é", "Z", None]
    pairs = [
        (7 * i - 20, i % 5, i % 3 - 1, 4, -i, categories[i % 8], i % 2, int(i % 3 == 0))
        for i in range(60)
    ]
    pairs += [
        (1000, None, 1, 1, 1, "z", 1, 0),
        (1001, 1, 1, 1, 1, "new", 1, None),
        (MAX_BIGINT_ID, 1, 1, 1, 1, "z", 1, 2),
    ]
    inputs.add("residue_pairs", pairs)

    well_formed_csv = "".join(
        ",".join(str(cell or 0) for cell in pair[1:]) + "\n" for pair in pairs
    )
    malformed_csv = (
        '1,2\n"1", 2 ,1.0,1e0," x",,1\n1,2,3,?,x,6,0\n1,2,3,4,,6,0.5\n1,2,3,4,x,6,1,8\n1, ,3,4,x,6,0\n'
        + PAIR_HEADER
    )
    inputs.add(
        "pair_files",
        enumerate(
            [
                PAIR_HEADER + well_formed_csv,
                PAIR_HEADER + malformed_csv,
                "short\n1,2,3,4,x,6,1",
                None,
                "",
            ]
        ),
    )

    labels = [
        0.0,
        1.0,
        0.9999999,
        0.5,
        -0.5,
        -0.4,
        1.5,
        2.0,
        NAN,
        None,
        0.49999999999999994,
    ]
    scores = [0.0, -0.0, 0.5, 0.5, NAN, None, INF, 1e-300, -7.0]
    runs = enumerate("AaÄ", 1)
    score_rows = [
        (i, run, labels[i % 11], labels[i * k % 7], scores[i * k % 9])
        for k, run in runs
        for i in range(40)
    ]
    inputs.add(
        "holdout_scores",
        [
            *score_rows,
            *score_rows[:9],
            (1, "one class", 0.0, 0.0, 0.3),
            (1, "unusable", 2.0, 0.0, 0.3),
        ],
    )
    return inputs.dir
