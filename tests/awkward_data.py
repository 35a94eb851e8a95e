"""Generators for a small test dataset with skew and edge cases in every table.

All readings, captures and corrupt cells are synthetic.
"""

import math
from itertools import count
from pathlib import Path
from random import Random

from skyproof.columns import MEASUREMENT_HEADERS, MODEL_INPUTS, RAW_NAMES, SIGNALS
from tests.support import MIDNIGHT, to_utc_datetime, make_observation, write_tables

INVALID_NUMBERS = [
    None,
    "",
    " \t",
    "NaN",
    "ERR",
    "17d",
    "0x1p3",
    "1_0",
    "４２",
    "1e",
    ".",
    "1\x00",
    "CN0",
]
EDGE_CASE_NUMBERS = [
    "inf",
    "-Infinity",
    "+INF",
    "0",
    "-0.0",
    "-1e-9",
    " 12\t",
    "1.",
    ".5",
    "+4E1\n",
]
REMARKS = [
    None,
    "",
    " padded ",
    'say "go", twice',
    "two\nlines",
    "cr\r\nlf",
    "lone\rcr",
    "øst \\",
]

# Receiver time at the start of each session; the second crosses midnight and a three-hour boundary.
SESSION_STARTS = (100, 86_392, 97_200, 250_000)
SKEWED_RECEIVER_ID = 1

# Receivers 1 to 3 form a chain of neighbours, 4 and 5 are on opposite sides of the date line, 6 and
# 7 have invalid positions, 8 never reports, and 9 reports but is missing from this table.
RECEIVERS = [
    (1, 10, -0.0004, -5.0),
    (2, 10, 0.001, -5.0),
    (3, 10, 0.0025, -5.0),
    (4, 10, 35.0, 179.9995),
    (5, 20, 35.0, -179.9995),
    (6, 20, 95.0, 10.0),
    (7, None, math.nan, None),
    (8, 30, 90.0, 0.0),
]
REPORTING_RECEIVER_IDS = (1, 2, 3, 4, 5, 6, 7, 9)


def write_awkward_tables(folder: Path, seed: int = 1) -> str:
    rng = Random(seed)
    test_obs = generate_observations(rng, receivers=(1, 2, 6, 9))
    return write_tables(
        folder,
        train_obs=generate_observations(rng, receivers=(1, 2, 3)),
        test_obs=test_obs,
        verdict_template=template(rng, test_obs),
        log_files=uploads(rng),
        score_archive=scores(rng),
        receivers=[
            dict(zip(("receiver_id", "site_id", "lat", "lon"), row))
            for row in RECEIVERS
        ],
        iono_maps=generate_ionosphere_maps(rng),
        **generate_models(rng),
        ephemerides=generate_ephemerides(rng),
    )


def write_empty_tables(folder: Path) -> str:
    """Write a dataset in which only the released detector model tables are populated."""
    return write_tables(folder, **generate_models(Random(1)))


def measurements(rng: Random, prn: int, rx_time: float, delayed: bool = False) -> dict:
    doppler = 300.0 * (prn - 4) + rng.uniform(-2, 2)
    distance = 2.1e7 + 1e5 * prn + 0.1903 * 300.0 * (prn - 4) * (rx_time % 50)
    return {
        "carrier_doppler_hz": round(doppler, 3),
        "pseudorange_m": round(distance + rng.uniform(-1, 1), 3),
        "rx_time": rx_time,
        "tow": round(rx_time - distance / 299_792_458 - 4e-6 * delayed, 9),
        "carrier_phase": round(
            doppler * (rx_time % 50) + rng.choice([0, 0, 0, 900]), 3
        ),
        **{
            name: round(rng.uniform(2000, 4000), 1)
            for name in ("ec", "lc", "pc", "pip")
        },
        "pqp": round(rng.uniform(-500, 500), 1),
        "tcd": round(rng.uniform(1, 3), 1),
        "cn0": round(rng.uniform(43, 45) + (15 if rng.random() < 0.05 else 0), 1),
    }


def corrupt_cells(rng: Random, cells: dict) -> dict:
    for values, probability in (
        (INVALID_NUMBERS, 0.04),
        (INVALID_NUMBERS, 0.02),
        (EDGE_CASE_NUMBERS, 0.12),
    ):
        if rng.random() < probability:
            cells = cells | {rng.choice(list(RAW_NAMES.values())): rng.choice(values)}
    return cells


def random_arrival_time(rng: Random, step: int) -> float:
    """Sample an arrival time, usually just after ``step``.

    Some arrivals are barely on time, barely late, days late, or earlier than the logger's clock.
    """
    return step + rng.choice([0.25] * 20 + [3, 590, 600.9, 601, 200_000, -5000])


def sometimes_null(rng: Random, value):
    return None if rng.random() < 0.03 else value


def generate_observations(rng: Random, receivers: tuple[int, ...]) -> list[dict]:
    rows = []
    for receiver in receivers:
        is_skewed = receiver == SKEWED_RECEIVER_ID
        for start in SESSION_STARTS if is_skewed else rng.sample(SESSION_STARTS, 1):
            offsets = (
                [0, 0.5, 1, 1, 2, 7, 8, 9, 14.5, 15, 16, 17]
                if is_skewed
                else [0, 1, 2, 9]
            )
            for offset, prn in (
                (offset, prn) for offset in offsets for prn in (0, *range(8))
            ):
                cells = measurements(rng, prn, start + offset, delayed=offset >= 9)
                if prn == 0:
                    cells = dict.fromkeys(cells, 0) | {
                        "cn0": rng.choice([0, 0, cells["cn0"]])
                    }
                    cells["rx_time"] = rng.choice(["0", "-0.0"])
                step = MIDNIGHT + int(start + offset)
                fields = {
                    "receiver_id": receiver,
                    "time_step": sometimes_null(rng, step),
                    "channel": sometimes_null(rng, prn),
                    "prn": sometimes_null(rng, prn),
                    "spoofed": sometimes_null(rng, int(offset >= 15)),
                    **corrupt_cells(rng, cells),
                }
                for _ in range(rng.choice([1] * 15 + [2, 3])):
                    rows.append(
                        fields
                        | {
                            "received_at": to_utc_datetime(
                                random_arrival_time(rng, step)
                            )
                        }
                    )
    ids = rng.sample(range(-50, 10**6), len(rows))
    return [
        make_observation(row_id, **fields)
        for row_id, fields in zip(ids, rows, strict=True)
    ]


def template(rng: Random, test_obs: list[dict]) -> list[dict]:
    step_keys = [
        (row["receiver_id"], row["time_step"]) for row in rng.sample(test_obs, 60)
    ]
    step_keys += [(1, None), (1, 0), (1, 5), (8, MIDNIGHT), (8, None)]
    return [
        {
            "line_id": 1000 - 7 * i,
            "receiver_id": receiver,
            "time_step": step,
            "remark": REMARKS[i % len(REMARKS)],
            "spoofed": rng.choice([None, 1]),
            "confidence": rng.choice([None, math.nan, 0.7]),
        }
        for i, (receiver, step) in enumerate(step_keys)
    ]


def scores(rng: Random) -> list[dict]:
    rows = []
    steps = [
        MIDNIGHT + start + second for start in SESSION_STARTS for second in range(24)
    ]
    for step, receiver in (
        (step, receiver) for step in [-7, *steps] for receiver in REPORTING_RECEIVER_IDS
    ):
        is_attacked = step % 16 < 5 or (
            receiver == SKEWED_RECEIVER_ID and step < MIDNIGHT + 1000
        )
        for _ in range(
            4 if receiver == SKEWED_RECEIVER_ID else rng.choice([0, 1, 1, 1])
        ):
            typical = round(
                rng.uniform(0.3, 1) if is_attacked else rng.uniform(0, 0.52), 2
            )
            edge_case = rng.choice([None, math.nan, -0.1, 1.5, 0.0, -0.0, 0.5, 1.0])
            rows.append(
                {
                    "score_id": 3 * len(rows),
                    "receiver_id": receiver,
                    "time_step": sometimes_null(rng, step),
                    "prn": sometimes_null(rng, rng.randrange(5)),
                    "fold": sometimes_null(rng, rng.randint(1, 5)),
                    "spoofed": sometimes_null(rng, int(is_attacked and receiver != 7)),
                    "proba": rng.choices(
                        [typical, rng.random(), edge_case], [16, 1, 2]
                    )[0],
                    "anomaly": rng.choice(
                        [None, math.inf] + [-0.3 - rng.random() / 3] * 20
                    ),
                    "received_at": to_utc_datetime(
                        random_arrival_time(rng, max(step, MIDNIGHT))
                    ),
                }
            )
    return rows


def uploads(rng: Random) -> list[dict]:
    base_header = ["time", "channel", "PRN", *MEASUREMENT_HEADERS.values()]
    aliased_header = [
        {"TOW_at_current_symbol_s": "TOW"}.get(name, name) for name in base_header
    ]
    headers = [
        base_header,
        [*reversed(aliased_header), "target", "Label"],
        ["Carrier_phase", *base_header, "note", "Spoofed"],
        [name for name in base_header if name not in ("time", "channel")],
        [
            name
            for name in base_header
            if name not in ("PRN", "CN0", "Carrier_Doppler_hz")
        ]
        + ["label"],
        [name.replace("EC", " EC") for name in base_header],
    ]
    texts = [
        None,
        "",
        "\r\n\n",
        ",".join(base_header),
        "\n" + ",".join(aliased_header) + "\r\n",
    ]
    texts += [
        generate_capture(rng, header, n_lines)
        for header in headers
        for n_lines in (3, 12)
    ]
    texts.append(generate_capture(rng, base_header, 150))
    rows = [
        {
            "file_id": 500 - i,
            "receiver_id": rng.choice([1, 1, 2]),
            "file_name": rng.choice(["a.csv", "A.csv", "b.csv"]),
            "uploaded_at": to_utc_datetime(MIDNIGHT + rng.choice([-1, 0, 0, 90_000])),
            "csv_text": text,
        }
        for i, text in enumerate(texts)
    ]
    return rows + rows[::4]


def generate_capture(rng: Random, header: list[str], n_lines: int) -> str:
    lines = [",".join(header)]
    for i in range(n_lines):
        cells = corrupt_cells(rng, measurements(rng, 1 + i % 3, 500 + i // 3))
        record = {
            column: cells[RAW_NAMES[name]]
            for name, column in MEASUREMENT_HEADERS.items()
        }
        record |= {"TOW": cells["tow"], "time": MIDNIGHT + i // 6, "PRN": 1 + i % 3}
        if rng.random() < 0.15:
            record[rng.choice(["time", "PRN"])] = rng.choice(
                [" +7 ", "7.0", "", "9" * 12]
            )
        values = [record.get(column, i % 2) for column in header]
        line = ",".join(
            "" if value is None else str(value).replace("\n", "") for value in values
        )
        lines += rng.choice(
            [[line]] * 12 + [[line + ",1"], [line[:-9]], ["", lines[0], line]]
        )
    return rng.choice(["\n", "\r\n"]).join(lines) + rng.choice(["", "\n", "\r"])


def generate_ionosphere_maps(rng: Random) -> list[dict]:
    cells = [(-5, -5), (0, -5), (35, 175), (95, 10)]
    times = [
        MIDNIGHT + offset for offset in (108, 86_400, 86_400, 97_200, 97_200, 300_000)
    ]
    entries = [(time, *cell) for cell in cells for time in times]
    return [
        {
            "entry_id": entry_id,
            "map_time": time,
            "cell_lat": lat,
            "cell_lon": lon,
            "tec": rng.choice(
                [None, math.nan, *(rng.uniform(5, 40) for _ in range(5))]
            ),
        }
        for entry_id, (time, lat, lon) in enumerate(rng.sample(entries, len(entries)))
    ]


def generate_ephemerides(rng: Random) -> list[dict]:
    """Generate ephemerides inconsistent with the readings; some are invalid, revised or extreme."""
    times = [start + offset for start in SESSION_STARTS for offset in (-55, 8, 8)]
    entries = [
        (receiver, prn, time)
        for receiver in (1, 6)
        for prn in range(9)
        for time in times
    ]
    state_columns = [f"{prefix}{axis}" for prefix in ("", "v", "a") for axis in "xyz"]

    def sample_value(name: str) -> float | None:
        typical = rng.uniform(-2e7, 2e7) if name in "xyz" else 0.0
        return rng.choices([typical, None, math.nan, 1e308], [200, 1, 1, 1])[0]

    return [
        {"state_id": state_id, "receiver_id": receiver, "prn": prn, "ref_time": time}
        | {name: sample_value(name) for name in state_columns}
        for state_id, (receiver, prn, time) in enumerate(entries)
    ]


def generate_models(rng: Random) -> dict[str, list[dict]]:
    """Generate two released model bundles of random trees, including single-leaf trees."""
    node_ids = count()

    def build_tree(
        bundle_id: int, tree_no: int, n_inputs: int, node_no: int = 0
    ) -> list[dict]:
        node = {"node_id": next(node_ids), "bundle_id": bundle_id, "tree_no": tree_no}
        node |= {
            "node_no": node_no,
            "n_samples": rng.choice([1, 2, 3, 40]),
            "leaf_value": 0.0,
        }
        if node_no > 6 or rng.random() < 0.2:
            leaf = {"left_no": -1, "right_no": -1, "feature_no": -1, "split_value": 0.0}
            return [node | leaf | {"leaf_value": rng.uniform(-0.4, 0.4)}]
        left, right = 2 * node_no + 2, 2 * node_no + 1
        split = {
            "left_no": left,
            "right_no": right,
            "feature_no": rng.randrange(n_inputs),
        }
        split["split_value"] = rng.choice([-0.3137, 0.0713, 0.5137, 44.0137, 3000.0])
        descendants = [
            row
            for child in (left, right)
            for row in build_tree(bundle_id, tree_no, n_inputs, child)
        ]
        return [node | split, *descendants]

    tables = {"model_bundles": [], "boost_nodes": [], "forest_nodes": []}
    for bundle_id, feature_names, n_boost_trees in (
        (12, MODEL_INPUTS, 30),
        (7, SIGNALS, 64),
    ):
        tables["model_bundles"].append(
            {
                "bundle_id": bundle_id,
                "released_at": to_utc_datetime(MIDNIGHT - bundle_id),
                "feature_names": rng.sample(feature_names, len(feature_names)),
                "phase_limit": 100.0 * bundle_id,
                "decision_threshold": 0.5 + bundle_id / 100,
                "stack_intercept": -4.5,
                "stack_w_proba": 5.0,
                "stack_w_anomaly": -2.0,
                "forest_sample": 64,
            }
        )
        for table, n_trees in (("boost_nodes", n_boost_trees), ("forest_nodes", 10)):
            for tree_no in range(1, n_trees + 1):
                tables[table] += build_tree(bundle_id, tree_no, len(feature_names))
    return tables
