"""Small test tables full of edge cases: nulls, NaN, ties, duplicates and skew toward one airport.

All data is synthetic, and the malformed documents are intentional.
"""

import json
import math
from datetime import timedelta
from random import Random

from tests.support import HOME, hours_after_start, document, raw_file

AIRPORTS = [
    HOME,
    {"airport_code": "TWIN", "lat": HOME["lat"], "lon": HOME["lon"]},
    {"airport_code": "NEAR", "lat": 53.7, "lon": -6.3},
    {"airport_code": "CHAIN", "lat": 54.1, "lon": -6.3},
    {"airport_code": "EAST", "lat": 10.0, "lon": 179.99},
    {"airport_code": "WEST", "lat": 10.0, "lon": -179.8},
    {"airport_code": "POLE", "lat": 89.99, "lon": 0.0},
    {"airport_code": "POLAR", "lat": 89.9, "lon": 170.0},
    {"airport_code": "IDLE", "lat": -30.0, "lon": 20.0},
    {"airport_code": "IDLER", "lat": -30.1, "lon": 20.0},
]

_POSITIONS = [
    *[(HOME["lat"], HOME["lon"])] * 8,
    *((airport["lat"], airport["lon"]) for airport in AIRPORTS[2:8]),
    (53.42, -6.27),
    (53.42130001, -6.2701),
    (10.0, -179.999),
    (89.99, -0.0),
    (90.0, 77.0),
    (0.0, 0.0),
    (95.0, 200.0),
    (None, 1.0),
    (math.nan, math.nan),
]
_CONDITIONS = [
    "Thunderstorm",
    "Snow",
    "Rain",
    "Fog",
    "Drizzle",
    "Clear",
    "rain",
    "Rain ",
    "",
    None,
]
_ZONES = [
    "Europe/Dublin",
    "Asia/Kolkata",
    "Asia/Kathmandu",
    "EST",
    "europe/dublin",
    "+01:00",
    None,
]
_WINDS = [
    0.0,
    2.5,
    6.99,
    7.0,
    9.0,
    10.0,
    12.5,
    14.0,
    31.5,
    -1.0,
    99.0,
    math.nan,
    math.inf,
    None,
]
_PERCENTAGES = [0, 40, 69, 70, 89, 90, 100, -5, 130, None]
_TEMPERATURES = [-90.0, -3.25, 0.0, 8.5, 17.0, 60.0, 281.5, math.nan, None]
_DESCRIPTIONS = ["light rain", 'a "fine"\nday', "brúscar ☂", "x" * 40_000, "", None]

_EDGE_CASE_DOCUMENTS = [
    "",
    "  ",
    "<html>Bad gateway</html>",
    document()[:-20],
    document() + " trailing",
    document() + document(),
    f"{document()},{document()}",
    "null",
    "42",
    "[]",
    "[1, 2]",
    f"[{document()}, null]",
    "{}",
    '{"lat": 1, "lon": 2, "hourly": null}',
    '{"lat": 1, "lon": 2, "hourly": {"dt": 1}}',
    '{"lat": "1", "lon": 2, "hourly": [{"dt": 1761350400}]}',
    '{"lat": 1, "lon": 2, "hourly": [7, null, {"dt": 1761350400.0, "temp": true}, "x", [1]]}',
    '{"lat": 1, "lon": 2, "hourly": [{"weather": ["Rain", {"main": "Snow"}], "clouds": 99.9}]}',
    '{"lon": 2, "hourly": [{"weather": {"main": "Rain"}, "a": {"b": [[{"c": null}]]}}]}',
    f"\n [ {document()} , {document(range(30, 32))} ]\n",
]

_EDGE_CASE_FILE_NAMES = [
    "HOME_20251025_120000.JSON",
    "HOME_20250230_120000.json",
    "HOME_20251025_240000.json",
    "home_20251025_120000.json",
    "HOME_20251025_120000 (1).json",
    "HOME_20251025_120000.json.tmp",
    "notes.txt",
    "_hidden.json",
    ".json",
    "_resent/day=1/HOME_20251025_120000.json",
    "12:30 a+b %41 100%.json",
    "[a]{b}*?#.json",
    "../escape.json",
    "double//slash.json",
    "Ünï☂.json",
]


class _EdgeCaseGenerator(Random):
    def time(self, start_hour: int, end_hour: int):
        return hours_after_start(
            self.randrange(start_hour, end_hour) + self.choice([0, 0, 0, 0, 0.5])
        )

    def readings(self, start_hour: int, end_hour: int) -> dict:
        lat, lon = self.choice(_POSITIONS)
        return {
            "lat": lat,
            "lon": lon,
            "timezone": self.choice(_ZONES),
            "temp_c": self.choice(_TEMPERATURES),
            "feels_like_c": self.choice(_TEMPERATURES),
            "humidity": self.choice(_PERCENTAGES),
            "wind_speed": self.choice(_WINDS),
            "clouds": self.choice(_PERCENTAGES),
            "weather_main": self.choice(_CONDITIONS),
            "weather_description": self.choices(_DESCRIPTIONS, [60, 9, 9, 1, 9, 9])[0],
            "obs_time_utc": (
                None if self.random() < 0.05 else self.time(start_hour, end_hour)
            ),
        }

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 5) + rows[:1] * (len(rows) // 2)
        self.shuffle(rows)
        return rows

    def served_hour(self) -> dict:
        return self.readings(0, 60) | {
            "data_source": self.choice(
                ["real_api"] * 5 + ["synthetic", "synthetic", "Real_api"]
            ),
            "airport_code": self.choice(
                [airport["airport_code"] for airport in AIRPORTS[:8]]
                + ["HOME"] * 4
                + ["UNK", "x "]
            ),
            "severity_score": self.choice([5, 30, 39, 40, 90]),
            "delay_minutes": self.choice([-3, 2, 14, 15, 29, 30, 57, 120]),
            "is_delayed": self.random() < 0.6,
            "delay_bucket": self.choice(["On-time", "15–29", "15-29", "30–59", "60+"]),
            "delay_source": "simulated",
        }

    def number(self, value: float | None) -> float | str | None:
        if value is None or not math.isfinite(value):
            return None
        return (
            str(value) if self.random() < 0.02 else self.choice([value, float(value)])
        )

    def entry(self) -> dict:
        row = self.readings(160, 175)
        obs_time = row["obs_time_utc"]
        weather = [
            {
                "main": self.choice(_CONDITIONS),
                "description": self.choice(_DESCRIPTIONS[:3]),
            }
            for _ in range(self.choice([0, 1, 1, 2, 3]))
        ]
        entry = {
            "dt": self.number(obs_time and int(obs_time.timestamp())),
            "temp": self.number(row["temp_c"]),
            "feels_like": self.number(row["feels_like_c"]),
            "humidity": self.number(row["humidity"]),
            "wind_speed": self.number(row["wind_speed"]),
            "clouds": self.number(row["clouds"]),
            "weather": weather,
        }
        return {key: value for key, value in entry.items() if self.random() < 0.95}

    def document(self) -> str:
        lat, lon = map(self.number, self.choice(_POSITIONS))
        content = {
            "lat": lat,
            "lon": lon,
            "timezone": self.choice(_ZONES),
            "current": self.entry(),
            "hourly": [self.entry() for _ in range(self.randrange(7))],
        }
        return json.dumps(
            content, indent=self.choice([None, 2]), ensure_ascii=self.random() < 0.5
        )


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for all six input tables, keyed by table name."""
    generator = _EdgeCaseGenerator(seed)
    contents = (
        _EDGE_CASE_DOCUMENTS
        + [generator.document() for _ in range(60)]
        + [document()] * 30
    )
    file_names = _EDGE_CASE_FILE_NAMES + [
        f"FILE_{index}.json" for index in range(len(contents))
    ]
    contents = [document()] * len(_EDGE_CASE_FILE_NAMES) + contents

    bodies = [None, *_EDGE_CASE_DOCUMENTS, *(generator.document() for _ in range(90))]
    responses = [
        {
            "fetch_id": fetch_id,
            "airport_code": generator.choice(
                ["HOME", "HOME", "NEAR", "EAST", "_odd code"]
            ),
            "fetched_at": hours_after_start(generator.choice([0, 12, 13, 30, 42, 70]))
            + timedelta(seconds=generator.choice([0, 0, 0.25, 1, fetch_id])),
            "http_status": generator.choice([200] * 8 + [304, 400, 503, None]),
            "body": body,
        }
        for fetch_id, body in enumerate(reversed(bodies))
    ]

    hours = []
    for forecast_id in range(-20, 280):
        fetched_at = hours_after_start(generator.choice(range(60, 130, 6)))
        lineage = {"forecast_id": forecast_id * 1_000_003, "fetched_at": fetched_at}
        hours += [
            generator.readings(100, 130) | lineage | {"hour_pos": pos}
            for pos in range(4)
        ]

    base_rows = [generator.served_hour() for _ in range(200)]
    runs = [
        row | {"run_ts": run_ts}
        for run_ts in ("20251001_000000", "20251002_235959", "20251010_120000")
        for row in generator.with_repeats(generator.sample(base_rows, 170))
    ]
    return {
        "airports": AIRPORTS,
        "api_responses": generator.with_repeats(responses),
        "landing_files": [
            raw_file(name, content, generator.time(150, 190))
            for name, content in zip(file_names, contents, strict=True)
        ],
        "weather_hours": generator.with_repeats(hours),
        "served_hours": generator.with_repeats(
            [generator.served_hour() for _ in range(1200)]
        ),
        "curated_runs": runs,
    }
