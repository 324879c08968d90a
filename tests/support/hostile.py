"""Generate a small, synthetic test dataset of edge-case rows."""

import json
import math
import random
import shutil
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from oddbeat.settings import MAX_BROADCAST_GROUPS, MAX_GROUP_ROWS

# These limits let a few dozen rows trigger the code paths for large, skewed groups.
TIGHT_LIMITS = {
    MAX_GROUP_ROWS.key: 25,
    MAX_BROADCAST_GROUPS.key: 2,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}

START = datetime(2025, 3, 2)
FILE_NAMES = (
    "007",
    "a b=c%.json.gz",
    "dir/Zürich",
    "hot.json.gz",
    "Hot.json.gz",
    "_hidden",
)
EDGE_CASE_TIMESTAMPS = (
    None,
    "",
    "soon",
    "2025-02-30 10:00:00.000000",
    "2025-03-02 24:00:00.000000",
    "2025-03-02T10:00:00.000000",
    "2025-03-02 10:00:00",
    "2025-03-02 10:00:00.1234567",
    " 2025-03-02 10:00:00.5",
    "2025-03-02 10:00:00.5",
    "1969-12-31 23:59:59.500000",
    "1500-01-01 00:00:00.000001",
    "2041-01-01 00:00:00.000000",
)
EDGE_CASE_VALUES = (None, math.nan, math.inf, -math.inf, 0.0, -1.0, 1e30)
# Lines that are deliberately malformed or simulate schema drift.
EDGE_CASE_LINES = (
    "",
    " \t ",
    "{}",
    "[1, 2]",
    "null",
    "upload resumed",
    '{"device_id":1,',
    '{"device_id":1} trailing',
    '{"device_id":1}{"device_id":2}',
    '{"device_id":5.0,"anomaly":"-1","signal_3":"12.7","timestamp":17}',
    '{"device_id":9223372036854775808,"signal_3":2147483648,"signal_1":"NaN","signal_2":"2,75"}',
    '{"Signal_1":1.5,"signal_1":true,"":"no name","a.b":[1,{"c":"}"}],"note":"say \\"ok\\" 🔋"}',
    '{ "signal_2" :\t2.5 , "anomaly" : null , "_corrupt_record" : "a key" , "line_id" : 3 }',
)


def write_data_folder(output_dir: Path, source_dir: str, empty: bool = False) -> str:
    """Write all tables, copying the saved models from `source_dir` with a subset of their trees."""
    rng = random.Random(7)
    builders = {
        "raw_readings": _generate_raw_readings,
        "labelled_readings": _generate_labelled_readings,
        "landing_lines": _generate_landing_lines,
        "bus_messages": _generate_bus_messages,
        "series_points": _generate_series_points,
    }
    for name, build in builders.items():
        rows = [] if empty else build(rng)
        rng.shuffle(rows)
        schema = pq.read_schema(f"{source_dir}/{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    for name in ("model_versions", "dense_layers"):
        shutil.copyfile(f"{source_dir}/{name}.parquet", output_dir / f"{name}.parquet")
    nodes = pq.read_table(
        f"{source_dir}/forest_nodes.parquet", filters=[("tree_no", "<", 40)]
    )
    pq.write_table(nodes, output_dir / "forest_nodes.parquet")
    return str(output_dir)


def _generate_readings(rng: random.Random) -> list[dict]:
    """Generate readings with skew (half from one device), 10% burst anomalies and duplicates."""
    readings = []
    for _ in range(700):
        steps, is_anomaly = rng.randrange(2000, 12000), rng.random() < 0.1
        minutes = rng.uniform(0, 150 if is_anomaly else 20_000)
        readings.append(
            {
                "timestamp": f"{START + timedelta(minutes=minutes):%Y-%m-%d %H:%M:%S.%f}",
                "device_id": rng.choice([1, 1, 1, 1, -2, 2**62, 4, None]),
                "signal_1": steps * (0.4 if is_anomaly else rng.uniform(0.048, 0.052)),
                "signal_2": steps
                * (0.00001 if is_anomaly else rng.uniform(0.00048, 0.00052)),
                "signal_3": 65535 if is_anomaly else steps,
                "anomaly": rng.choice([-1 if is_anomaly else 1] * 20 + [None, 0]),
            }
        )
    overrides = [{"timestamp": timestamp} for timestamp in EDGE_CASE_TIMESTAMPS]
    overrides += [
        {signal: value}
        for signal in ("signal_1", "signal_2")
        for value in EDGE_CASE_VALUES
    ]
    overrides += [{"signal_3": steps} for steps in (None, 0, -5, 2**40)] + [
        {"device_id": 99}
    ]
    return (
        readings
        + readings[:50]
        + readings[:1] * 60
        + [a | b for a, b in zip(readings, overrides)]
    )


def _assign_ids_and_files(
    rng: random.Random, rows: list[dict], id_col: str
) -> list[dict]:
    file_names = rng.choices(FILE_NAMES, [2, 2, 1, 12, 2, 1], k=len(rows))
    return [
        {id_col: 1000 * i - 5000, "source_file": file_name, **row}
        for i, (file_name, row) in enumerate(zip(file_names, rows))
    ]


def _generate_labelled_readings(rng: random.Random) -> list[dict]:
    return _assign_ids_and_files(rng, _generate_readings(rng), "reading_id")


def _generate_raw_readings(rng: random.Random) -> list[dict]:
    column_mapping = {
        "signal_1": "calories_burnt",
        "signal_2": "miles_walked",
        "signal_3": "num_steps",
    }
    return [
        {column_mapping.get(key, key): value for key, value in row.items()}
        | {"user_id": rng.choice([8, None]), "diagnostics": 'a\n"b"'}
        for row in _generate_labelled_readings(rng)
    ]


def _generate_lines(rng: random.Random) -> list[str]:
    def to_json(reading: dict) -> str:
        floats = {
            key: value for key, value in reading.items() if isinstance(value, float)
        }
        quoted = {
            key: str(value) for key, value in floats.items() if not abs(value) < 1e9
        }
        shuffled = dict(rng.sample(list((reading | quoted).items()), len(reading)))
        return json.dumps(
            shuffled, separators=rng.choice([(",", ":"), (", ", ": "), (" ,", " :")])
        )

    return [*map(to_json, _generate_readings(rng)), *EDGE_CASE_LINES * 3]


def _generate_landing_lines(rng: random.Random) -> list[dict]:
    lines = _assign_ids_and_files(
        rng, [{"line_text": text} for text in _generate_lines(rng)], "line_id"
    )
    lines.append({"line_id": 1, "source_file": "only blank", "line_text": "  "})
    offset_hours = dict(
        zip(FILE_NAMES, (70, 23.9, 23.9, 24, 100, 47)), **{"only blank": 130}
    )
    arrival_times = {
        name: START + timedelta(hours=offset) for name, offset in offset_hours.items()
    }
    return [row | {"landed_at": arrival_times[row["source_file"]]} for row in lines]


def _generate_bus_messages(rng: random.Random) -> list[dict]:
    bodies = [
        *(line.encode() for line in _generate_lines(rng)),
        None,
        b"\xff\xfe",
        b'{"note":"\xc3"}',
    ]
    messages = [
        {
            "sequence_no": i // 3,
            "shard": i % 3,
            "enqueued_at": START + timedelta(seconds=rng.randrange(500)),
            "body": body,
        }
        for i, body in enumerate(bodies)
    ]
    return messages + messages[-40:] + messages[:1] * 100


def _generate_series_points(rng: random.Random) -> list[dict]:
    def make_point(series_id, step: int, value) -> dict:
        delay_seconds = rng.choice([0, 0, 0, 0, 7, 500])
        return {
            "series_id": series_id,
            "measured_at": START + timedelta(seconds=step // 2),
            "value": value,
            "received_at": START + timedelta(seconds=step // 3 + delay_seconds),
        }

    series_lengths = {1: 400, 2: 1, 3: 10, 4: 11, 5: 51, -6: 55, None: 30}
    points = [
        make_point(
            series_id,
            step,
            math.sin(step / 15) + rng.gauss(0, 0.5) + 9 * (rng.random() < 0.04),
        )
        for series_id, length in series_lengths.items()
        for step in range(length)
    ]
    constant_series = [make_point(7, 0, 5.0)] * 120
    invalid_points = [make_point(1, 5, value) for value in EDGE_CASE_VALUES[:4]]
    return (
        points
        + points[:20]
        + constant_series
        + invalid_points
        + [points[0] | {"measured_at": None}]
    )
