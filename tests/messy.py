"""A small data folder, made up for the tests, that is as dirty as the tables are allowed to be.

Values are drawn from tiny pools, so that ties, repeated keys and clashing versions are the rule.
"""

from __future__ import annotations

import json
from itertools import count
from pathlib import Path
from random import Random

from tests.builders import (
    API_BASE_URL,
    TARGET_SPECIFIC_COLUMNS,
    Tables,
    at,
    api_timestamp_at,
)

_SOURCE_ACTIVE_FLAGS = {
    "a/b: c%20": "Y",
    "007": "Y",
    "": "Y",
    "new": "Y",
    "quiet": "Y",
    "off": "y",
}
_LANDED_SOURCES = ["a/b: c%20", "007", "007", "", "new", "off", "unlisted"]
_STORED_SOURCES = ["a/b: c%20", "007", "007", "", "quiet", "off", "unlisted"]
_IDS = ["1", "2", "3", "4", "9", "10", "11", "9007199254740993"]
_MISSING_VALUES = [None, "", "None", "nan"]
_DIMENSIONS = ["company", "department", "location", "roles", "users", "reject_reasons"]
_TARGETS = {
    "job": "wh_jobs",
    "job_application": "wh_applications",
    "candidate": "wh_candidates",
    "stages": "wh_stages",
    "activities": "wh_activities",
}
_RELATIONSHIPS = {
    "job": ["department", "location", "role", "user"],
    "job_application": ["candidate", "job", "stage", "reject-reason"],
    "candidate": ["activities", "user"],
    "users": ["department", "location"],
    "activities": ["user"],
}
_INVALID_TIMESTAMPS = [
    *("2024-02-30T00:00:00.000Z", "2024-10-05T24:00:00.000Z", "2024-10-05T10:00:00Z"),
    *(
        "2024-10-05 10:00:00.000+00:00",
        "2024-10-05T10:00:00.000Z\n",
        "2030-01-01",
        "",
        None,
    ),
]
_TEXTS = {
    "referring_site": [
        "board.example",
        " Board.example ",
        "ÉTÉ",
        "0",
        "false",
        " ",
        "[]",
        "{}",
    ],
    "first_name": ["jean-luc", "ana  ", "éLODIE", "o'NEIL", "岚a", "x\ty"],
    "last_name": ["mcDONALD", " a3b", "van  der   berg", "🌿leaf"],
    "email": ["a@x.example", " A@X.example", "b@x.example", "c@x.example", "12", " "],
    "phone": ["+1 2", "12", "(3)", "45", "n/a"],
    "title": ["Clerk", "Senior Clerk", 'Head of "Fun"'],
    "human_status": ["published", "published", "Published", "archived"],
    "feed": ["public", "internal", "internal", "Public", "unlisted"],
    "code": ["stage", "stage", "stage", "Stage", "note"],
    "stage_type": ["inbox", "hired", "hired", "hired", "hired", "Hired"],
    "name": ["Sales", "It's \\ odd", "ÄÖ"],
    "internal_url": ["https://careers.example/1"],
    "tags": ["[]", '["a","a"]', '["🌿",null]', '["a"] x', '{"a":1}', '"a"', "[1,true]"],
}
_STATUSES = [200, 200, 200, 201, 404, 429, 429, 499, 500, 599, 600, None, None]
_SCHEMA_DRIFT_VALUES = [
    None,
    False,
    True,
    0,
    7,
    0.25,
    [],
    {},
    [{"z": 1, "a": None}],
    {"z": {"y": 2}, "a": 1},
]
# Response bodies that are deliberately malformed or contain no data.
_MALFORMED_BODIES = [
    *(
        None,
        "",
        " ",
        "<html></html>",
        "null",
        "[]",
        "{}",
        '{"data":null}',
        '{"data":"[]"}',
    ),
    *(
        '{"data":7}',
        '{"errors":[]}',
        '{"data":[]}]',
        '{"data":[{"id":"1"}],"meta":{"page-co',
    ),
]


def write_messy_tables(data_dir: Path, seed: int = 1) -> str:
    tables = Tables(data_dir)
    generator = _MessyDataGenerator(seed)
    tables.add(
        "cfg_sources",
        [generator.configured(*item) for item in _SOURCE_ACTIVE_FLAGS.items()],
    )
    for table in TARGET_SPECIFIC_COLUMNS:
        rows = [
            generator.stored(table)
            for _ in range(200 if table.endswith(("ions", "rows")) else 70)
        ]
        tables.add(table, rows + rows[:8])
    for table, entities, n_scans in [
        ("dim_pages", _DIMENSIONS, 60),
        ("fact_pages", ["job", "job_application", "job_application", "candidate"], 55),
        ("activity_pages", ["activities"], 70),
    ]:
        pages = [
            page
            for _ in range(n_scans)
            for page in generator.scan(generator.choice(entities))
        ]
        tables.add(table, generator.sample(pages, len(pages)))
    tables.add("link_responses", [generator.reply() for _ in range(900)])
    old_record = {
        "id": "7001",
        "candidate_id": "7001",
        "created_at": "2021-03-01T00:00:00.000Z",
    }
    for table in ("wh_candidates", "wh_candidates", "wh_applications"):
        tables.add_stored(table, old_record)
    return tables.path


class _MessyDataGenerator(Random):
    def __init__(self, seed: int):
        super().__init__(seed)
        self.serial = count(-20)

    def chance(self, probability: float) -> bool:
        return self.random() < probability

    def time(self, days: range) -> str | None:
        if self.chance(0.15):
            return self.choice(_INVALID_TIMESTAMPS)
        day = self.choice([-2000, -100, -31]) if self.chance(0.2) else self.choice(days)
        return api_timestamp_at(day, self.choice([0, 2, -9.5])).replace("+00:00", "Z")

    def fetched(self):
        minutes = self.choice([0, 0, 5, 10, 15, 15, 16, 21, 61])
        return at(26, minutes=minutes, microseconds=self.choice([0, 0, 0, 1, 999]))

    def configured(self, source: str, active_flag: str) -> dict:
        country = self.choice(["Aland", "Aland", None])
        return {
            "source": source,
            "country": country,
            "isactive": active_flag,
            "sort_order": 1,
        }

    def cell(self, column: str) -> str | None:
        if self.chance(0.6 if column == "rejected_at" else 0.2):
            return self.choice(_MISSING_VALUES)
        if column.endswith("_at"):
            return self.time(range(3))
        return self.choice(_TEXTS.get(column, _IDS))

    def stored(self, table: str) -> dict:
        entity = self.choice(list(_TARGETS) if table == "staged_rows" else _DIMENSIONS)
        columns = TARGET_SPECIFIC_COLUMNS[
            _TARGETS[entity] if table == "staged_rows" else table
        ]
        ids = _IDS if table == "staged_rows" else _IDS[2:]
        if table == "wh_applications" and self.chance(0.5):
            ids = [str(self.randrange(100, 200))]
        return {column: self.cell(column) for column in [*columns, "country"]} | {
            "id": self.choice(ids),
            "source": self.choice(_STORED_SOURCES),
            "entity": entity,
            "creation_dtm": self.choice(
                ["2024-01-01 00:00:00.000", "2024-02-01 00:00:00.000"]
            ),
        }

    def attribute(self, name: str):
        if self.chance(0.1):
            return self.choice(_SCHEMA_DRIFT_VALUES)
        if name.endswith("_at"):
            return self.time(range(1, 5))
        if name == "tags":
            return self.choice([[], ["a", "a"], ['say "hi"', "🌿", "é"]])
        return self.choice(_TEXTS.get(name, _IDS[:2]))

    def relationship(self, name: str, parent_id: str):
        ids = [*_IDS, None]
        ref, other_ref = ({"type": name, "id": self.choice(ids)} for _ in range(2))
        data = self.choice(
            [{"data": ref}] * 5 + [{"data": None}, {"data": [ref, other_ref]}, {}]
        )
        url = f"{API_BASE_URL}/{parent_id if name == 'activities' else self.choice(_IDS)}/{name}"
        links = self.choice([{"links": {"related": url}}] * 8 + [{"links": None}, {}])
        return None if self.chance(0.05) else links | data

    def record(self, entity: str, id: str | None = None) -> dict:
        id = id or self.choice(_IDS)
        attr_names = [
            c
            for c in TARGET_SPECIFIC_COLUMNS[_TARGETS.get(entity, "wh_stages")]
            if not c.endswith("_id")
        ]
        attr_names += ["job_id", "stage_type"] if entity == "activities" else ["extra"]
        fields = {
            "type": entity,
            "links": {"careersite-job-internal-url": self.attribute("internal_url")},
            "attributes": {
                name.replace("_", "-"): self.attribute(name)
                for name in attr_names
                if self.chance(0.9)
            },
            "relationships": {
                name: self.relationship(name, id)
                for name in _RELATIONSHIPS.get(entity, [])
                if self.chance(0.85)
            },
        }
        fields_with_nulls = {
            name: None if self.chance(0.03) else value for name, value in fields.items()
        }
        return {"id": id} | {
            name: value
            for name, value in fields_with_nulls.items()
            if self.chance(0.95)
        }

    def body(self, document: dict) -> str:
        return json.dumps(
            document, ensure_ascii=self.chance(0.5), indent=self.choice([None, 1])
        )

    def scan(self, entity: str) -> list[dict]:
        candidate_id = self.choice(_IDS[:-1])
        n_pages = self.choice([1, 1, 2, 4])
        source = self.choice(_LANDED_SOURCES)
        run_no = self.choice([1, 2, 5])
        url = (
            f"{API_BASE_URL}/{candidate_id}/activities"
            if entity == "activities"
            else f"{API_BASE_URL}/{entity}"
        )
        scan_metadata = {
            "source": source,
            "entity": entity,
            "scan_id": self.randrange(30),
            "url": url,
        }
        is_clean_scan = source == "new"

        def generate_page_body() -> str | None:
            if not is_clean_scan and self.chance(0.15):
                return self.choice(_MALFORMED_BODIES)
            # Each activity belongs to exactly one candidate, so its ID embeds the candidate ID.
            ids = [
                f"{self.choice([9, 10, 11, 12])}{candidate_id:0>2}"
                for _ in range(self.randrange(5))
            ]
            data = [
                self.record(entity, id if entity == "activities" else None)
                for id in ids
            ]
            if data and (entity == "company" or self.chance(0.1)):
                return self.body({"data": data[0]})
            meta = {
                "page-count": (
                    n_pages
                    if is_clean_scan
                    else n_pages + self.choice([0] * 8 + [-1, 1])
                )
            }
            return self.body(
                {"meta": meta, "included": [self.record("job")], "data": data}
            )

        copy_counts = [1] if is_clean_scan else [0, 1, 1, 1, 1, 1, 2, 2, 2, 3]
        return [
            scan_metadata
            | {
                "page_id": next(self.serial),
                "page": page,
                "run_no": run_no + self.chance(0.1),
            }
            | {"fetched_at": self.fetched(), "body": generate_page_body()}
            for page in range(1, n_pages + 1)
            for _ in range(self.choice(copy_counts))
        ]

    def reply(self) -> dict:
        entity = self.choice(["stages", "job", "candidate"])
        valid_body = self.body({"data": self.record(entity)})
        return {
            "response_id": next(self.serial),
            "run_no": 1,
            "source": self.choice(_LANDED_SOURCES),
            "url": f"{API_BASE_URL}/{self.choice(_IDS)}/{entity.removesuffix('s')}",
            "fetched_at": self.fetched(),
            "status": self.choice(_STATUSES),
            "body": self.choice(_MALFORMED_BODIES) if self.chance(0.25) else valid_body,
        }
