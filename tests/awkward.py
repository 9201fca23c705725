"""Small input tables full of edge cases and invalid data. All data is synthetic."""

import math
import random
from itertools import product

from limnoflow.products import (
    MIXED,
    MIXED_BINARY,
    PHYSICAL_METRICS,
    STABILITY,
    THERMOCLINE,
)
from tests.support import (
    make_bathymetry_rows,
    day,
    make_ledger_row,
    make_timestamp,
    make_profile_rows,
)

_DEPTHS = {
    "alder": [0.0, 0.5, 1.0, 2.5, 4.0, 7.25],
    "Åsnes, upper ": [0.1, 0.3, 0.30000000000000004, 1.7, 2.0, 3.0],
    'the "tarn"': [-0.5, -0.0, 1.0, 2.0],
    "NA": [1.5],
    "no curve": [0.0, 1.0, 2.0],
    "unlisted": [0.0, 1.0],
}
_RESERVOIRS = {"alder": "ALD", "Åsnes, upper ": "ÅSN", 'the "tarn"': "ALD", "NA": "PND"}
_MODELS = {"GOTM": "ourGOTM", "glm/v1": "glm/v1 100%+", "007": "007"}
_ISSUES = [(0, 0), (1, 0), (1, 12), (3, 0), (4, 0), (8, 0), (10, 0)]
_INVALID_NUMBERS = [None, math.nan, math.inf, -math.inf]


def make_edge_case_tables():
    """Return deterministic rows for every input table, keyed by table name."""
    rng = random.Random(7)
    return {
        "forecast_archive": _make_archive_rows(rng),
        "published_forecasts": _make_ledger_rows(rng),
        "bathymetry": _make_bathymetry_rows(),
        "lake_sites": [
            {
                "site_id": site,
                "reservoir": _RESERVOIRS.get(site),
                "latitude": 60,
                "longitude": 10,
            }
            for site in [*_DEPTHS, "idle"]
            if site != "unlisted"
        ],
        "model_map": [
            {"model_id": a, "submission_model_id": b} for a, b in _MODELS.items()
        ],
        "buoy_readings": _make_buoy_rows(rng),
        "submission_files": _make_submission_files(rng),
        "bathymetry_files": _make_bathymetry_files(),
    }


def _make_temperature_profile(rng, site, day_offset):
    temp_diff = rng.choice([0.0, 0.3, 6.0, 12.0, -2.0]) * (1 - day_offset / 30)
    return {
        z: 8 + temp_diff / (1 + math.exp(z - 1.5)) + rng.gauss(0, 0.1)
        for z in _DEPTHS[site]
    }


def _corrupt_rows(rng, rows, null_cols, numeric_cols):
    """Randomly inject nulls and invalid numbers, and drop or duplicate some rows."""
    for row in rows:
        if rng.random() < 0.04:
            row = {**row, rng.choice(null_cols): None}
        if rng.random() < 0.05:
            row = {**row, rng.choice(numeric_cols): rng.choice(_INVALID_NUMBERS)}
        yield from [row] * rng.choice([1] * 15 + [0, 2, 3])


def _add_revisions(rng, rows):
    """Add revisions of some rows, with the same or a later publication time."""
    for row in rows:
        yield row
        if rng.random() < 0.08:
            issue_day = (row["reference_date"] - day(0)).days
            revised_at = make_timestamp(
                issue_day, rng.choice([6, 7, 8.01, 12, 30, 80, 220])
            )
            value = rng.choice([None, row["prediction"], 0.25, 55.0])
            yield {**row, "prediction": value, "pub_datetime": revised_at}


def _make_archive_rows(rng):
    rows = []
    for model, site, (issue_day, hour) in product([*_MODELS, "gotm"], _DEPTHS, _ISSUES):
        if rng.random() < 0.25 or (model, issue_day) == ("007", 10):
            continue
        variables = rng.choice(
            [["temperature"], ["Temp_C_mean"], ["temperature", "oxygen"]]
        )
        for member, lead, variable in product(
            [-1, 1, 2, 3, 10], [0.5, 1, 3], variables
        ):
            fields = {"model_id": model, "site_id": site, "parameter": member}
            fields["reference_datetime"] = make_timestamp(issue_day, hour)
            for name in (
                [variable, "Temp_C_mean"] if rng.random() < 0.05 else [variable]
            ):
                profile = _make_temperature_profile(rng, site, issue_day)
                rows += make_profile_rows(
                    profile, issue_day, lead, variable=name, **fields
                )
    keys = ["reference_datetime", "datetime", "parameter", "variable", "forecast"]
    return list(
        _corrupt_rows(rng, _add_revisions(rng, rows), keys, ["depth", "prediction"])
    )


def _make_ledger_rows(rng):
    rows = []
    models = [*_MODELS.values(), "GOTM", ""]
    variables = [STABILITY, THERMOCLINE, MIXED]
    members = ["1", "2", "3", "10"]
    for model, (issue_day, hour), variable in product(models, _ISSUES, variables):
        if rng.random() < 0.3:
            continue
        default_dist = (
            ("bernoulli", ["prob"]) if variable == MIXED else ("ensemble", members)
        )
        for site, lead in product(rng.sample(list(_DEPTHS), 4), [0.5, 1, 3]):
            family, parameters = rng.choice(
                [default_dist] * 5 + [("normal", ["mu", "sigma"])]
            )
            fields = {"model_id": model, "site_id": site, "family": family}
            fields["reference_datetime"] = make_timestamp(issue_day, hour)
            fields |= rng.choice(
                [{}] * 30 + [{"project_id": "trial"}, {"depth_m": 1.0}]
            )
            for parameter in parameters:
                value = rng.choice(
                    [0.0, 0.5, 1.0, -0.2, 35.0, rng.random(), rng.random()]
                )
                fields |= {"parameter": parameter, "prediction": value}
                rows.append(make_ledger_row(variable, issue_day, lead, **fields))
    keys = ["site_id", "reference_datetime", "datetime", "family", "parameter"]
    return list(_corrupt_rows(rng, _add_revisions(rng, rows), keys, ["prediction"]))


def _make_bathymetry_rows():
    return [
        *make_bathymetry_rows(
            {0: 900, 0.04: 880, 0.07: 890, 1.25: 500, 3: 520, 5.55: 120}
        ),
        *make_bathymetry_rows(
            {-0.0: 1000, 2: -999, 4: math.nan, None: 7, -1: 2000, math.inf: 1}
        ),
        *make_bathymetry_rows({0: 300, 0.3: 280, 2: 0}, "ÅSN"),
        *make_bathymetry_rows({0: 50}, "PND"),
        *make_bathymetry_rows({0: 0, 1: 10}, "ald"),
        *make_bathymetry_rows({0: 10}, None),
    ]


def _make_buoy_rows(rng):
    rows = []
    for site, day_offset in product(_DEPTHS, range(-8, 13)):
        profile = _make_temperature_profile(rng, site, day_offset)
        for (depth, value), hour in product(
            profile.items(), [0, 23.9] if day_offset % 7 else []
        ):
            rows.append(
                {
                    "reading_id": len(rows),
                    "site_id": site,
                    "datetime": make_timestamp(day_offset, hour),
                    "depth_m": depth + (0.25 if depth == 2.5 else 0),
                    "observation": rng.choice(
                        [value + rng.gauss(0, 0.02)] * 20 + [-9999]
                    ),
                    "flag": rng.choice([0] * 20 + [1, 2]),
                    "received_at": make_timestamp(
                        day_offset, hour + rng.choice([1] * 9 + [72, 73, 200])
                    ),
                }
            )
    return list(
        _corrupt_rows(rng, rows, ["datetime", "flag"], ["depth_m", "observation"])
    )


def _make_submission_files(rng):
    faults = [{}] * 60 + [
        {"prediction": "1e999"},
        {"prediction": "1.5"},
        {"datetime": "2024-02-30T00:00:00Z"},
        {"datetime": "2024-11-12T00:00:00Z"},
        {"site_id": ""},
        {"model_id": "other"},
        {"depth_m": " 1 "},
        {"family": "normal"},
    ]
    files = []
    for file_id in range(60):
        spec = rng.choice([PHYSICAL_METRICS, MIXED_BINARY])
        model = rng.choice(list(_MODELS.values()))
        issue_day = rng.choice([1, 2])
        header = rng.sample([*spec.csv_columns, "remark"], rng.choice([12] * 12 + [11]))
        lines = [",".join(header), ""]
        for site, target_day in product(
            rng.sample(["alder", '"a, ""b"""', "x"], 2), [11, 12]
        ):
            values = {
                "project_id": "lakecast",
                "model_id": model,
                "site_id": site,
                "reference_datetime": f"{day(issue_day)}T00:00:00Z",
                "datetime": f"{day(target_day)}T00:00:00Z",
                "duration": '"P1D"',
                "family": spec.family,
                "parameter": "prob",
                "variable": rng.choice(spec.variables),
                "prediction": rng.choice(["NA", "", "+.5", " 1e-1", "0"]),
                **rng.choice(faults),
            }
            lines += [",".join(values.get(name, "NA") for name in header)] * rng.choice(
                [1, 2]
            )
        text = rng.choice(["\n", "\r\n"]).join(lines)
        suffix = "csv" if file_id % 13 else "CSV"
        files.append(
            {
                "file_id": file_id,
                "file_name": f"{spec.name}-{day(issue_day)}-{model}.{suffix}",
                "received_at": make_timestamp(issue_day, rng.choice([1, 12, 40])),
                "csv_text": rng.choice([text] * 15 + [None, "", lines[0], text[:-60]]),
            }
        )
    return files


def _make_bathymetry_files():
    texts = [
        'a,b\r\n"ALD",0,800,NA,\r\n\r\nALD, 2.5 ,3e2,1,1\r\nALD,about 3,1,1,1\r\nALD,4,1\r\n',
        "\nheader\nALD,0,700,,\nALD,9,10,,\nALD,9,20,,\nÅSN,1,5,,\nNEW,0,5,,,\nNA,0,1,,",
        "header\nPND,0,0,,\nPND,1,-999,,\nNEW,-0,5,,\nALD,0,inf,,",
        "header only",
        None,
    ]
    return [
        {
            "file_id": file_id,
            "file_name": "depths.csv",
            "received_at": make_timestamp(1),
            "csv_text": text,
        }
        for file_id, text in enumerate(texts)
    ]
