"""Small edge-case versions of all input tables. All values are synthetic.

Values are drawn from short lists, so ties, duplicates and nulls are common. The data is skewed:
one id, one title and one source file each account for about a third of the rows.
"""

import json
import math
from datetime import date, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from tests.support import make_arrow_table, parse_date, update
from worktrail.schemas import PLACEHOLDER_ID
from worktrail.sources.tables import SCHEMAS

IDS = [None, "", "P1", " p1", *(f"p{i}" for i in range(70))]
NAMES = [None, "", "Kim", "Kim", "kim", "Vale ", "Zoë", "Zoë", "～", "\U00020bb7"]
TITLES = [
    None,
    "",
    " ",
    "Clerk",
    " clerk\t",
    "clrek",
    "ｃlerk",
    "cook",
    "head cook",
    "head  cook",
    "nurse",
    "night nurse",
    "pilot",
    "\U0001f9d1 pilot",
    'a "quoted",\nback\\slashed title ' * 40,
]
LOCATIONS = [None, "", "Oslo", "oslo", "Lima", "Pune", "Graz", "\U00010400"]
SALARIES = [None, -1, 0, 17, 900, 1000, 1000, 1100, 1200, 1500, 2000, 3000, 3300, 2**33]
DAYS = [
    None,
    "1500-02-28",
    "1900-01-01",
    "1969-12-31",
    "2013-01-01",
    "2014-06-30",
    "2016-02-29",
    "2018-12-31",
    "2019-01-01",
    "2019-06-30",
    "2019-07-01",
    "2019-12-31",
    "2020-01-01",
    "2021-12-31",
    "2023-12-31",
    "2024-01-01",
    "9999-12-31",
]
# Deliberately corrupted lines and values.
BAD_LINES = ["", " \t", "not json", "{", '{"id": "p1"} and more', "{}", '{"id": 7}']
BAD_VALUES = {
    "salary": ["1000", "lots", 10.5, 2**70, True],
    "fromDate": [
        "14/03/2016",
        "2016-13-40",
        "2019-02-29",
        "2019-1-5",
        "2019",
        "",
        2019,
    ],
    "toDate": ["present", "2019-06-30T00:00:00", " 2019-06-30"],
    "location": [4021],
    "endDate": ["2020-01-01"],
    "Title": ["other case", {"nested": [1, None]}, [], False],
}


class _EdgeCaseGenerator(Random):
    def hot(self, hot_value, other_values):
        return hot_value if self.random() < 1 / 3 else self.choice(other_values)

    def person_id(self):
        return self.hot(PLACEHOLDER_ID, IDS)

    def names(self) -> dict:
        return {
            "firstName": self.hot("Kim", NAMES),
            "lastName": self.hot("Vale", NAMES),
        }

    def job(self) -> dict:
        start, end = parse_date(self.choice(DAYS)), parse_date(self.hot(None, DAYS))
        if self.random() < 0.4:
            start = date(2010, 1, 1) + timedelta(self.randrange(5100))
            end = self.hot(
                None, [start + timedelta(n) for n in (0, 364, 365, 729, 730, 2000)]
            )
        return {
            "title": self.hot("clerk", TITLES),
            "location": self.hot("Oslo", LOCATIONS),
            "salary": self.choice(
                [*SALARIES, *(self.randrange(800, 1600) for _ in range(6))]
            ),
            "fromDate": start,
            "toDate": end,
        }

    def profile(self) -> dict | None:
        history = [
            self.choice([None, *[self.job()] * 9]) for _ in range(self.randrange(5))
        ]
        history += history[: self.randrange(2)]
        profile = {**self.names(), "jobHistory": self.choice([None, *[history] * 12])}
        return self.choice([None, *[profile] * 12])

    def record(self) -> dict:
        return {"id": self.person_id(), "profile": self.profile()}

    def with_copies(self, rows: list) -> list:
        rows = rows + self.choices(rows, k=len(rows) // 8) + rows[:1] * 20
        return self.sample(rows, len(rows))

    def job_entries(self) -> list[dict]:
        rows = [
            {"id": self.person_id(), **self.names(), **self.job()} for _ in range(500)
        ]
        rekeyed_rows = [
            {**row, "id": self.choice(IDS)} for row in self.sample(rows, 90)
        ]
        return self.with_copies([*rows, *rekeyed_rows, {}, {"id": "idle"}])

    def line(self) -> str:
        record = self.record()
        for job in filter(None, (record["profile"] or {}).get("jobHistory") or []):
            if self.random() < 0.2:
                key = self.choice(list(BAD_VALUES))
                job[key] = self.choice(BAD_VALUES[key])
        json_options = {
            option: self.random() < 0.5 for option in ("ensure_ascii", "sort_keys")
        }
        text = json.dumps(record, default=date.isoformat, **json_options)
        return self.choice(
            [self.choice(BAD_LINES), text[: self.randrange(len(text))], *[text] * 8]
        )

    def profile_lines(self) -> list[tuple]:
        files = ["b.json", "c d+%41.json", "_e.json", "f/g=é.json"]
        lines = self.with_copies([self.line() for _ in range(300)])
        rows = [(i, self.hot("a.json", files), line) for i, line in enumerate(lines)]
        return [*rows, (-1, "blank.json", "")]

    def profile_updates(self) -> list[dict]:
        profiles = [self.profile() for _ in range(25)]
        return self.with_copies(
            [
                update(
                    update_id,
                    self.hot(PLACEHOLDER_ID, [*IDS[:25], "new1", "new2"]),
                    self.choice([0, 5000, 86_400, 140_000]) + 15 * self.randrange(30),
                    self.hot(profiles[0], profiles),
                    deleted=self.random() < 0.2,
                    delay=self.choice([-5, 0, 0, 60, 61, 100_000]),
                )
                for update_id in self.sample(range(-50, 1000), 240)
            ]
        )

    def id_reviews(self) -> list[tuple]:
        ids = [*IDS[:30], PLACEHOLDER_ID, "stranger"]
        return [
            (
                i,
                self.hot("p1", ids),
                self.choice(ids),
                self.choice([None, True, False, False]),
            )
            for i in range(200)
        ]


def tables() -> dict[str, list]:
    """Generate deterministic rows for each table, keyed by table name."""
    generator = _EdgeCaseGenerator(7)
    # Occupations 5, 6 and 7 form a cycle, 8 is its own parent, and the parent of 9 is unknown.
    parents = {1: None, 2: 1, 3: 2, 4: 2, 5: 7, 6: 5, 7: 6, 8: 8, 9: 99, 10: None}
    levels = [50.0, None, 60.0, math.nan, 0.0, 80.0, -1.0, 120.0, math.inf]
    labels = [
        ("clerk", 3),
        ("clerk", 4),
        ("clerk", 3),
        ("CLERK", 9),
        ("cook", 5),
        ("nurse", 8),
    ]
    labels += [
        ("pilot", 99),
        ("head cook", None),
        (None, 1),
        ("x", 9),
        ("night nurse", 9),
    ]
    return {
        "job_entries": generator.job_entries(),
        "person_profiles": generator.with_copies(
            [generator.record() for _ in range(130)]
        ),
        "profile_lines": generator.profile_lines(),
        "profile_updates": generator.profile_updates(),
        "occupations": [
            (node, parent, f"work {node % 4}") for node, parent in parents.items()
        ],
        "title_labels": labels,
        "price_index": [
            (date(2011 + n, 1 + 3 * (n % 4), 1), v) for n, v in enumerate(levels)
        ],
        "id_reviews": generator.id_reviews(),
    }


def write(output_dir: Path, *, empty: bool = False) -> str:
    """Write each table as three Parquet files, so that its groups span several tasks."""
    for name, rows in tables().items():
        table_dir = output_dir / f"{name}.parquet"
        table_dir.mkdir()
        for part in range(3):
            arrow_table = make_arrow_table(
                [] if empty else rows[part::3], SCHEMAS[name]
            )
            pq.write_table(arrow_table, table_dir / f"part-{part}.parquet")
    return str(output_dir)
