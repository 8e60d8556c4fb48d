"""Small input tables dense with edge cases: ties, boundaries, duplicates, nulls, blanks and extreme values.

All data, including the corrupted files and responses, is synthetic.
"""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from studypace.sources.tables import SCHEMAS, table_path
from studypace.vocabulary import (
    BYTE_ORDER_MARK,
    SCHEDULE_HEADER,
    STUDY_HEADER,
    SUBJECTS,
)
from tests.support import create_arrow_table, entry, hours, moment

LEARNERS = [-5, 0, 1, 1, 1, 1, 2, 3, 4, 2**62]
EDGE_CASE_CATEGORIES = [
    None,
    None,
    "",
    " ",
    "合計",
    "a.b",
    "`x`",
    'say "hi", ok',
    "math",
    "Math",
    "📘",
    "ｽｳｶﾞｸ",
    "week",
]
CATEGORIES = [*SUBJECTS * 4, *EDGE_CASE_CATEGORIES]
HOURS = [
    None,
    None,
    0,
    0,
    0.25,
    0.5,
    1,
    1,
    1.5,
    2,
    2,
    3,
    23,
    80,
    -1,
    "0.0001",
    "-0.04",
    24,
    "24.0001",
]
MALFORMED_DATES = [
    None,
    "",
    "2024/02/30",
    "2024/13/01",
    "0000/01/01",
    "2024/4/9 (火)",
    " 2024/4/9",
    "2024/4/9\n",
]
MALFORMED_DATES += [
    "２０２４/04/09",
    "2024/004/9",
    "24/04/09",
    "0001/01/01",
    "9999/12/31",
    "1924/04/03",
    "2124/04/05",
]
MALFORMED_DATES += ["2024/02/29", "2024/04/091"]
BOUNDARY_DATES = [
    "2023-04-01",
    "2024-03-31",
    "2024-04-01",
    "2024-04-29",
    "2024-11-03",
    "2024-12-31",
    "2025-02-01",
]
BOUNDARY_DATES += ["2025-03-04", "2025-03-31"]
TICK = timedelta(microseconds=1)


class EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def day(self) -> date:
        return date.fromisoformat(self.pick(BOUNDARY_DATES)) + timedelta(
            self.pick([0, 0, *range(-8, 9)])
        )

    def typed(self, day: date, separator: str) -> str:
        return self.pick(
            [f"{day:%Y/%m/%d}"] * 3 + [f"{day.year}/{day.month}/{day.day}"]
        ).replace("/", separator)

    def log_date(self, day: date) -> str | None:
        if self.random.random() < 0.06:
            return self.pick([*MALFORMED_DATES, day.isoformat()])
        return self.pick([self.typed(day, "/"), f"{day:%Y/%m/%d} (月)"])

    def arrival(self, day: date) -> datetime:
        delay = timedelta(
            days=self.pick([-2, 0, 0, 0, 1, 3, 7, 8, 14]),
            hours=self.pick([0, 0, 1, 2, 6, 18]),
        )
        return (
            datetime.combine(day, datetime.min.time())
            + delay
            + self.pick([-1, 0, 0, 1]) * TICK
        )

    def values(self, day: date) -> tuple:
        return (
            self.pick(LEARNERS),
            self.log_date(day),
            self.pick(CATEGORIES),
            *self.two_hours(),
        )

    def two_hours(self) -> tuple:
        return hours(self.pick(HOURS)), hours(self.pick(HOURS))

    def with_copies(self, rows: list[tuple]) -> list[tuple]:
        rows = rows + self.random.choices(rows, k=len(rows) // 8) + rows[:1] * 20
        return self.random.sample(rows, len(rows))

    def log(self) -> list[tuple]:
        days = [self.day() for _ in range(2500)]
        rows = [
            (entry_id, *self.values(day), self.arrival(day))
            for entry_id, day in enumerate(days)
        ]
        max_decimal = "99999999999999.9999"
        return rows + [
            entry(-i, 77, actual=max_decimal, target="0.0001") for i in range(1, 13)
        ]

    def edits(self, log_rows: list[tuple]) -> list[tuple]:
        rows = []
        for edit_id in range(300):
            entry_id, *_, received_at = self.pick(log_rows[:150])
            offset = self.pick(
                [
                    timedelta(days=14),
                    timedelta(hours=-1),
                    timedelta(0),
                    timedelta(days=200),
                ]
            )
            edited_at = received_at + offset + self.pick([-1, 0, 1]) * TICK
            operation = self.pick(
                [
                    "upsert",
                    "upsert",
                    "upsert",
                    "delete",
                    "delete",
                    "DELETE",
                    "draft",
                    None,
                ]
            )
            target_entry_id = self.pick([entry_id] * 8 + [entry_id + 9000])
            rows.append(
                (
                    edit_id,
                    target_entry_id,
                    operation,
                    *self.values(self.day()),
                    edited_at,
                )
            )
        return rows

    def start(self) -> str | None:
        edge_cases = [
            None,
            "",
            "2024/04/01",
            "2024-02-30",
            "2024-04-01 ",
            "2021-01-01",
            "9999-12-31",
        ]
        return (
            self.pick(edge_cases)
            if self.random.random() < 0.1
            else self.typed(self.day(), "-")
        )

    def changes(self, count: int, by_subject: bool) -> list[tuple]:
        rows = []
        for change_id in range(count):
            keys = [self.pick([*LEARNERS, *range(5, 12)])] + [
                self.pick(["国語", "数学", None, ""])
            ] * by_subject
            rows.append(
                (
                    change_id,
                    *keys,
                    self.start(),
                    *self.two_hours(),
                    self.arrival(self.day()),
                )
            )
        return rows

    def csv_field(self, value: object) -> str:
        text = "" if value is None else str(value)
        return (
            '"' + text.replace('"', '""') + '"'
            if '"' in text or self.random.random() < 0.1
            else text
        )

    def csv_line(self, fields: list) -> str:
        quoted = [self.csv_field(field) for field in fields]
        line = ",".join(quoted)
        truncated = ",".join(quoted[:-1])
        malformed = [
            "",
            line + ",",
            line + "h",
            '"' + line,
            line + '"',
            truncated,
            line + ".00001",
            line + "\r",
        ]
        return self.pick(malformed) if self.random.random() < 0.1 else line

    def files(self, header: str, make_fields) -> list[tuple]:
        texts = [
            None,
            "",
            header,
            header + "\r",
            BYTE_ORDER_MARK,
            BYTE_ORDER_MARK * 2 + header,
        ]
        texts += [" " + header, header + "\n\n"]
        for _ in range(25):
            lines = [
                self.csv_line(make_fields()) for _ in range(self.pick([1, 3, 12, 40]))
            ]
            newline = self.pick(["\n", "\r\n"])
            texts.append(
                self.pick(["", BYTE_ORDER_MARK])
                + newline.join([header, *lines])
                + self.pick(["", newline])
            )
        texts += self.random.choices(texts, k=15)
        self.random.shuffle(texts)
        return [
            (
                file_id,
                self.pick([*LEARNERS, *range(5, 15)]),
                datetime(2025, 4, self.pick([1, 2, 3, 4])),
                text,
            )
            for file_id, text in enumerate(texts)
        ]

    def responses(self) -> list[tuple]:
        def make_body() -> str:
            names = [
                "祝日",
                'a, "b"',
                " padded ",
                "two\nlines",
                "back\\slash",
                "",
                None,
                "週末",
            ]
            entries = [
                {"date": self.start(), "name": self.pick(names), "extra": [1]}
                for _ in range(40)
            ]
            return json.dumps(
                {"holidays": [*entries, {}, None, 7]}, indent=self.pick([None, 1])
            )

        malformed = [
            None,
            "",
            "{}",
            "<html>",
            make_body()[:-1],
            make_body() + " x",
            make_body() + "}",
            f"[{make_body()}]",
            '{"holidays": 3}',
        ]
        malformed += ["{'holidays': [{'date': '2024-04-02', 'name': 'x'}]}"]
        responses = [(year, 200, make_body()) for year in (2024, 2025)] + [
            (2024, 200, text) for text in malformed
        ]
        responses += [
            (2023, 200, make_body()),
            (2024, 200, make_body()),
            (2025, 200, make_body()),
            (2025, 500, make_body()),
        ]
        responses += [(2026, 200, None)]
        fetched_at = [
            moment("2025-02-01") + (i - len(responses) + 3) * TICK
            for i in range(len(responses))
        ]
        return [
            (i, year, status, fetched_at[i], text)
            for i, (year, status, text) in enumerate(responses)
        ]

    def requests(self) -> list[tuple]:
        def pick_date_bound(*extremes: str) -> str | None:
            return self.pick(
                [self.typed(self.day(), "/")] * 12
                + [None, "2024-04-01", "2024/04/01 (月)", *extremes]
            )

        return [
            (
                request_id,
                self.pick([*LEARNERS, 99]),
                pick_date_bound(),
                pick_date_bound("9999/12/31"),
                self.arrival(self.day()),
            )
            for request_id in range(80)
        ]

    def tables(self) -> dict[str, list[tuple]]:
        log_rows = self.log()
        return {
            "study_log": self.with_copies(log_rows),
            "log_edits": self.with_copies(self.edits(log_rows)),
            "study_files": self.files(
                STUDY_HEADER, lambda: self.values(self.day())[1:]
            ),
            "schedule_files": self.files(
                SCHEDULE_HEADER, lambda: (self.start(), *self.two_hours())
            ),
            "schedule_changes": self.with_copies(self.changes(120, by_subject=False)),
            "subject_schedules": self.with_copies(self.changes(200, by_subject=True)),
            "holiday_payloads": self.responses(),
            "report_requests": self.requests(),
            "learners": [
                (
                    learner_id,
                    self.pick([1, 1, 2, 3, 4, 9, None]),
                    self.pick([7, 8, None]),
                    self.pick([self.day(), None]),
                )
                for learner_id in [-5, 1, 2, 3, *range(5, 13), 2**62]
            ],
            "schools": [
                (
                    1,
                    "north",
                    "east",
                    1,
                    [5, 6, 6, None, 9],
                    ["数学", None, "数学", "math", ""],
                ),
                (2, "north", None, 13, [], []),
                (3, None, "east", None, None, None),
                (4, "south", "", 12, [None], [None]),
            ],
        }


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every input table under ``output_dir``; omitted tables are empty. Requires an active Spark session."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])),
            table_path(str(output_dir), name),
        )
    return str(output_dir)
