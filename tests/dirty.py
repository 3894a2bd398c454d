"""Generate a small synthetic test dataset with far more data quality issues than real data.

Timestamps fall on and near every threshold, the data is skewed towards one vessel and one
document, and vessels meet at the pole, on the antimeridian and at the grid origin.
"""

import random
from datetime import datetime, timedelta, timezone

from tests.builders import START
from tidelex.sources.positions import LOG_COLUMNS

# Deliberately corrupted values.
EDGE_CASE_NUMBERS = [
    *(None, "", " ", "NaN", "Infinity", "-inf", "1e999", "0x10", "5d", "7f"),
    *("12,5", "1_0", "\u0663"),
    *(
        ".5",
        "5.",
        "+3",
        "-0.0",
        "\t2\v",
        "2\u00a0",
        "\x012",
        "3.5E-1",
        "1e1",
        ".",
        "-",
        "4\u2028",
    ),
    *("102.3", "360", "360.5", "361", "511", "720", "-10", "91", "181", "90", "-180"),
]
EDGE_CASE_TIMESTAMPS = [
    *(None, "", "n/a", "2025-1-4"),
    *("2025-10-04", "2025-10-04\t", "2025-10-04\tx", "2025-10-04Tjunk"),
    *(
        "2025-02-29 10:00:00",
        "2024-02-29 10:00:00",
        "0000-01-01 00:00:00",
        "0001-01-02 00:00:00",
    ),
    *(
        "2025-10-04 24:00:00",
        "2025-10-04 23:59:60",
        "2025-10-04 12:00",
        "2025-10-04t12:00:00",
    ),
    *("2025-10-04 12:00:00.1234567", "2025-10-04 12:00:00.", "2025-10-04 12:00:00 Z"),
    *(
        "2025-10-04 12:00:00+18:00",
        "2025-10-04 12:00:00-18:01",
        "2025-10-04 12:00:00+0530",
    ),
    *(
        "1969-12-31 23:59:59.5",
        "1970-01-01 00:10:00",
        "1582-10-10 00:00:00",
        "9999-12-30 23:59:59",
    ),
]
EDGE_CASE_VALUES = {
    "timestamp": EDGE_CASE_TIMESTAMPS,
    "station": [
        *(None, "", "08006", " 8006", "+10003\f", "8006.0"),
        *("-7", "2147483648", 'a,"b', "null"),
    ],
    "mmsi": [
        None,
        "",
        "0",
        "20000001",
        "200000001 ",
        "0200000001",
        "\uff1200000001",
        "\U0001f6a2",
    ],
    "status": [
        None,
        "",
        "00",
        "5 ",
        "moored",
        "#x,y",
        '"',
        "\\",
        "null",
        "\uffff",
        "\U00010000",
    ],
}
HARBOURS = [(0.0, 0.0), (89.999, 10.0), (-20.0, 179.999)]
PAUSES_S = [
    0,
    0.000001,
    1,
    20,
    60,
    60,
    120,
    300,
    600,
    900,
    1800,
    1800.000001,
    7200,
    7200.000001,
]
DELAYS_S = [0, 60, 600, 600, 3600, 3600, 10800, 10800.000001, -1, 200_000]


def _format_timestamp_randomly(rng: random.Random, time: datetime) -> str:
    tz = timezone(timedelta(minutes=rng.choice([330, -180])))
    local_time = time.replace(tzinfo=timezone.utc).astimezone(tz)
    return rng.choice(
        [str(time), f"{time.isoformat()}Z", local_time.isoformat(), f" {time}\t"]
    )


def _generate_voyage(
    rng: random.Random, vessel_index: int, n_reports: int
) -> list[dict]:
    latitude, longitude = HARBOURS[vessel_index % len(HARBOURS)]
    time = START
    is_moving = True
    status = "0"
    log = []
    for step in range(n_reports):
        time += timedelta(
            seconds=rng.choice(PAUSES_S if step > 15 and step % 2 else PAUSES_S[:8])
        )
        is_moving ^= rng.random() < 0.1
        status = rng.choice("01578") if rng.random() < 0.2 else status
        max_delta_deg = 0.04 if is_moving and step > 25 else 0.002
        latitude = min(90.0, latitude + rng.uniform(-max_delta_deg, max_delta_deg))
        longitude = (
            longitude + rng.uniform(-max_delta_deg, max_delta_deg) + 180
        ) % 360 - 180
        for station in rng.sample(["8006", "10003", "7001"], rng.choice([1, 1, 2])):
            row = {
                "timestamp": _format_timestamp_randomly(rng, time),
                "station": station,
                "mmsi": str(200000000 + vessel_index),
                "longitude": f"{longitude:.5f}",
                "latitude": f"{latitude:.5f}",
                "speedoverground": str(
                    rng.choice([1, 2, 3, 9.5] if is_moving else [0, 0.9])
                ),
                "courseoverground": f"{rng.uniform(0, 365):.1f}",
                "heading": str(rng.randrange(365)),
                "status": status,
            }
            for name in LOG_COLUMNS:
                if rng.random() < 0.04:
                    row[name] = rng.choice(
                        EDGE_CASE_VALUES.get(name, EDGE_CASE_NUMBERS)
                    )
            for _ in range(rng.choice([1, 1, 1, 1, 2, 3])):
                log.append(
                    {
                        **row,
                        "delivered_at": time + timedelta(seconds=rng.choice(DELAYS_S)),
                    }
                )
    return log


def _generate_backfill(rng: random.Random, log: list[dict]) -> list[dict]:
    records = []
    for file_no in range(5):
        columns = rng.sample([*LOG_COLUMNS, "remark", "heading"], rng.choice([10, 11]))
        header = ",".join(
            rng.choice([name, name.upper(), f'"{name}"']) for name in columns
        )
        lines = [header, "", " \t", header, ",", "x"]
        for row in rng.choices(log[:150], k=60):
            row = {**row, "remark": "weak, mended", "heading": str(rng.randrange(360))}
            row["station"] = rng.choice([row["station"], "7002"])
            values = [(row[name] or "").replace('"', "") for name in columns]
            fields = [
                f'"{text}"' if "," in text or rng.random() < 0.1 else text
                for text in values
            ]
            lines.append(",".join([*fields, "surplus"][: rng.choice([7, 11, 11, 12])]))
        records += [
            {
                "file_name": f"resend_{file_no * 4}.csv",
                "line_no": file_no + 1 + 2 * i,
                "line": line,
            }
            for i, line in enumerate(lines)
        ]
    rng.shuffle(records)
    return records


def _generate_corpus(rng: random.Random) -> dict[str, list[str]]:
    branches = [
        ["A", "A1", "A11"],
        ["A", "A1"],
        ["A", "A2"],
        ["B", "B;1"],
        ["B"],
        ["a"],
    ]
    weights = [
        ":0.5",
        ":0.25",
        ":1e-3",
        ":2",
        ":0",
        ":-1",
        ":",
        "",
        ":NaN",
        ":1:2",
        ":.5",
    ]
    assignments = ["", " ", "A", "\tlonely "]
    vectors = ["", "77", " 78 \t"]
    for i in range(160):
        doc_id = rng.choice([str(i), str(i), f"0{i}", str(2**40 + i)])
        topic = rng.randrange(len(branches))
        if i % 11:
            lines = (
                rng.choice([" ", "\t", " \v "]).join([c, doc_id])
                for c in branches[topic]
            )
            assignments += [line + rng.choice([" 1", "", " x y "]) for line in lines]
        terms = [str(100 * topic + term) for term in range(8) if rng.random() < 0.7]
        terms += [
            str(rng.randrange(900, 960)) for _ in range(rng.choice([1, 3, 3, 40]))
        ]
        terms += [f"link{i // 2 + offset}" for offset in range(3)] + rng.choice(
            [[], [], [""]]
        )
        entries = [term + rng.choice(weights) for term in terms]
        if i % 13:
            split = rng.choice([len(entries), len(entries), 3])
            vectors += [
                f" {doc_id}  {' '.join(part)}\f"
                for part in (entries[:split], entries[split:])
            ]
    assignments += rng.sample(assignments, 20) + ["A 500 1"] * 150 + ["Z 501", "Z 501"]
    vectors += (
        rng.sample(vectors, 10)
        + ["500 0:1 900:1"] * 100
        + ["501 z:1 z:1", "506 unheard:1"]
    )
    stems = ["", "alone", "zed z", 'q"; 1', "\u00e9 2", "e\u0301 2", "no\u00a0break 3"]
    stems += ["; 4", "; 4"]
    stems += [f"stem{term // 3} {term} 1.5" for term in range(5, 950)]
    return {"category_lines": assignments, "vector_lines": vectors, "stem_lines": stems}


def generate_dirty_tables(seed: int) -> dict[str, list[dict]]:
    """Generate records for all five raw tables."""
    rng = random.Random(seed)
    log = [row for i in range(15) for row in _generate_voyage(rng, i, 70 if i else 500)]
    corpus = {
        table: [
            {"file_name": f"part_{rng.randrange(3)}", "line": line} for line in lines
        ]
        for table, lines in _generate_corpus(rng).items()
    }
    return {
        "position_log": log,
        "backfill_lines": _generate_backfill(rng, log),
        **corpus,
    }
