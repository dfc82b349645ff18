"""Generate a small well dataset with a wide range of data quality issues at unrealistically high rates.

All wells, names and documents are synthetic test data, including the malformed JSON.
The samples are skewed toward one well, which also has a high-frequency burst, a repeated
timestamp and many duplicate rows.
"""

import json
import math
import random
from datetime import datetime, timedelta

from boreline.schemas import CHANNELS, HOLE_SECTIONS, METRIC_SECTIONS, METRIC_COLUMNS

WELL_NAMES = [
    "Ridge 1H",
    ' Cañón, "deep" 2H ',
    "Two\nlines\r\n3H",
    "",
    None,
    "TBD",
    "#7 \\ back",
    "ridge-1h",
    "Mesa 9H",
    "Mesa 10H",
    "Mesa 11H",
    "Mesa 12H",
    "Mesa 13H",
    "TBD",
]
SKEWED_WELL_ID = 2
INVALID_NUMBERS = [None, math.nan, math.inf, -math.inf, -999.25]


def make_edge_case_tables(seed=7):
    rng = random.Random(seed)
    tables = {
        name: []
        for name in ("traces", "well_info", "well_header", "well_job", "job_phase")
    }
    for well_id, name in enumerate(WELL_NAMES, start=1):
        # The last wells span the start of North American daylight saving time.
        spud_time = (
            datetime(2024, 1, 2) + timedelta(days=5 * well_id, minutes=7)
            if well_id < 12
            else datetime(2023, 3, 10, 20)
        )
        _add_well_records(tables, well_id, name, spud_time)
        tables["traces"] += _samples(rng, well_id, spud_time)
    tables["traces"] += _samples(rng, 99, datetime(2024, 2, 9))[:150]
    rng.shuffle(tables["traces"])
    return tables | _make_equipment_tables(rng)


def _add_well_records(tables, well_id, name, spud_time):
    api_number = f"90-001-{well_id:05d}"
    release_time = None if well_id in (3, 11) else spud_time + timedelta(days=4)
    tables["well_info"].append(
        (
            well_id,
            None if well_id == 6 else api_number,
            name,
            None if well_id == 5 else spud_time,
            release_time,
        )
    )
    tables["well_header"].append(
        (
            f"H{well_id}",
            name,
            api_number.replace("-", "") if well_id == 14 else api_number,
        )
    )
    tables["well_job"] += [
        (f"J{well_id}", f"H{well_id}", "DRILLING - ORIGINAL"),
        (f"X{well_id}", f"H{well_id}", "WORKOVER"),
    ]

    def add_phase(section, start, end, job_prefix="J", activity="DRILL"):
        timestamps = (
            None if hours is None else spud_time + timedelta(hours=hours)
            for hours in (start, end)
        )
        tables["job_phase"].append(
            (f"{job_prefix}{well_id}", section, activity, "DRILL", *timestamps)
        )

    for section, start, end in zip(
        HOLE_SECTIONS, (0, 8, 44, 54), (8, 44, 54, 90), strict=True
    ):
        if (well_id, section) != (8, "LATERAL"):
            add_phase(
                section,
                start,
                (
                    None
                    if (well_id, section) in ((11, "LATERAL"), (9, "SURFACE"))
                    else end
                ),
            )
    add_phase("CURVE", 1, 2, job_prefix="X")
    add_phase("INTERMEDIATE", 44, 43, activity="CASING")
    add_phase("lateral", None, 3)
    if well_id == 1:
        add_phase("INTERMEDIATE", -24, 50)
        tables["well_info"].append(
            (101, api_number, "Twin of 1H", spud_time + timedelta(days=3), None)
        )
    if well_id == SKEWED_WELL_ID:
        for hours in range(150):
            add_phase(
                "LATERAL",
                hours,
                hours + 1 + (hours % 7 == 0) - 2 * (hours % 11 == 0),
                activity="TRIP",
            )
    if well_id == 4:
        add_phase("CURVE", 44, 54)
        add_phase("INTERMEDIATE", None, 9)
    if well_id == 7:
        add_phase("INTERMEDIATE", -2000, -1990)
        tables["job_phase"].append((None,) * 6)


def _samples(rng, well_id, spud_time):
    interval_seconds = 90 if well_id == SKEWED_WELL_ID else 300
    offsets = list(range(0, 90 * 3600 + 1, interval_seconds))
    del offsets[200 : 200 + rng.choice([2, 3, 9, 10, 320])]
    if well_id == SKEWED_WELL_ID:
        offsets += [20 * 3600 + tick / 4 for tick in range(400)] + [60 * 3600] * 200
    base_weight = rng.uniform(15, 40)
    base_rpm = rng.uniform(40, 110)
    base_flow_rate = rng.uniform(450, 800)
    rows, depth, rig_state = [], 100.0 + well_id / 10, (1, 1)
    for i, offset in enumerate(sorted(offsets)):
        if rng.random() < (0.04 if rig_state == (1, 1) else 0.3):
            rig_state = rng.choice(
                [(1, 1), (1, 1), (1, 2), (1, 2), (2, 0), (2, 0), (3, 0), (4, 0), (5, 0)]
            )
        is_drilling = rig_state[0] == 1
        is_rotating = rig_state == (1, 1)
        depth = round(depth + is_drilling * rng.choice([0, 0.5, 1.5, 3, 6]), 1)
        weight_on_bit = is_drilling * base_weight * rng.uniform(0.7, 1.3)
        row = {
            "well_info_id": well_id,
            "timepoint": spud_time + timedelta(seconds=offset),
            "hole_depth": depth - (40 if 500 <= i < 540 or rng.random() < 0.01 else 0),
            "rop": round(
                weight_on_bit
                * (4 if is_rotating else 2)
                * rng.choice([1.0] * 90 + [3, 9])
                * rng.uniform(0.9, 1.1),
                1,
            ),
            "diff_press": round(weight_on_bit * rng.choice([10] * 60 + [2, 40])),
            "pressure": round(3 * base_flow_rate + rng.gauss(0, 30)),
            "pump_rate": round(base_flow_rate + rng.gauss(0, 5)),
            "ctor": (
                7.5
                if 600 <= i < 900 and is_rotating
                else round(is_rotating * rng.uniform(5, 9), 1)
            ),
            "wt_on_bit": round(weight_on_bit + rng.gauss(0, 0.5), 1),
            "rotary": round(is_rotating * base_rpm * rng.uniform(0.9, 1.1)),
            "rsup": rig_state[0],
            "rsub": rig_state[1],
            "loaded_at": spud_time
            + timedelta(seconds=offset, days=rng.choice([0] * 30 + [2, 9])),
        }
        if well_id == 3 and 640 <= i < 860:
            row["rop"] = 0.0
        if rng.random() < 0.02:
            row[rng.choice(CHANNELS)] = rng.choice(INVALID_NUMBERS)
        if rng.random() < 0.02:
            row[rng.choice(["hole_depth", "rsup", "rsub"])] = rng.choice(
                INVALID_NUMBERS[:4]
            )
        if 300 <= i < 315:
            row["pressure"] = None
        rows.append(row)
        if rng.random() < 0.04:
            correction = rng.choice(
                [{}, {"rop": 55.5}, {"rotary": None}, {"hole_depth": depth + 1}]
            )
            rows.append(
                row
                | correction
                | {"loaded_at": row["loaded_at"] + timedelta(days=rng.choice([0, 25]))}
            )
    if well_id == SKEWED_WELL_ID:
        rows += [next(row for row in rows[3500:] if row["rsub"] == 1)] * 300
    return rows


def _make_run_record(rng, run_id, start_depth):
    def maybe_corrupt(value):
        return (
            rng.choice([None, math.nan, math.inf, -5.0, 0.0, 150.0])
            if rng.random() < 0.15
            else value
        )

    section = list(METRIC_SECTIONS)[min(1 + int(start_depth) // 500, 4)]
    record = {
        "_id": run_id,
        "name": rng.choice(['BHA 1, 8.75" curve', "line\nbreak", "", None, " señal "]),
        "mdStart": maybe_corrupt(start_depth),
        "mdEnd": maybe_corrupt(
            rng.choice([start_depth + 450, start_depth + 450, start_depth + 600, 1e12])
        ),
        "sections": rng.choice([[section], [section, None, 'a,"b"'], [], None]),
    }
    for metric in METRIC_COLUMNS:
        base_value = (
            450.0 if metric == "footageDrilled" else float(rng.randrange(20, 26))
        )
        record[metric] = rng.choice(
            [
                {
                    "section": {
                        "all": maybe_corrupt(base_value),
                        section: maybe_corrupt(base_value),
                    }
                }
            ]
            * 9
            + [None, {}]
        )
    return record


def _make_equipment_tables(rng):
    wellbore_rows = [(None, "Mesa 9H", None)]
    bha_rows = [("stray", None, 8.5)]
    documents = []
    for well_id, name in enumerate(WELL_NAMES, start=1):
        uid, updated_at = f"u{well_id}", rng.choice(
            [None, datetime(2023, 5, 1), datetime(2023, 5, 1), datetime(2024, 1, 1)]
        )
        wellbore_rows += [(uid, name, updated_at)] * (
            9 if well_id == SKEWED_WELL_ID else 1
        )
        if well_id % 4 == 0:
            wellbore_rows.append((uid, f"{name} ST1", datetime(2023, 1, 1)))
        run_ids = [
            f"r{well_id}-{i}" for i in range(220 if well_id == SKEWED_WELL_ID else 5)
        ]
        bha_rows += [
            (
                run_id,
                uid,
                rng.choice([8.5] * 9 + [8.75, 6.75, 12.25, 0.0, None, math.nan]),
            )
            for run_id in run_ids
        ]
        records = [
            _make_run_record(rng, run_id, 90.0 + 450 * (i % 5) + i // 5)
            for i, run_id in enumerate(run_ids[1:])
        ]
        records += [
            None,
            records[0],
            _make_run_record(rng, rng.choice([None, "r1-1", "unlisted"]), 300.0),
        ]
        rng.shuffle(records)
        documents += [{"uid": uid, "bha": records}] * (2 if well_id == 3 else 1)
    documents += [
        {"uid": None, "bha": documents[0]["bha"]},
        {"uid": "u4", "bha": None},
        {"uid": "u20", "bha": []},
    ]
    return {
        "wellbore": wellbore_rows,
        "bha": bha_rows,
        "bha_docs": documents,
        "bha_doc_changes": _make_document_changes(rng, documents),
    }


def _make_document_changes(rng, documents):
    payloads = [
        json.dumps(document).replace("NaN", '"n/a"').replace("Infinity", '"12.5"')
        for document in documents
    ]
    payloads += [
        None,
        "",
        "not json",
        payloads[0][:-9],
        payloads[0] + " x",
        "[]",
        '{"bha": 3}',
        "{}",
        '{"bha": [1, null, {}]}',
    ]
    changes = []
    for change_id, payload in enumerate(payloads * 2):
        uid = rng.choice(
            [None, "u1", "u2", "u2", "u5", "u6", "u7", "u8", "u9", "u30", "u31"]
        )
        operation = rng.choice(["upsert"] * 6 + ["delete", "UPSERT"])
        changes += [
            (change_id, datetime(2024, 3, rng.randrange(1, 5)), uid, operation, payload)
        ] * rng.choice([1, 1, 2])
    rng.shuffle(changes)
    return changes
