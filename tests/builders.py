"""Builders for small test input tables. All names, addresses and text are synthetic."""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta, timezone
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

API_BASE_URL = "https://ats.example/v1"
START_TIME = datetime(2024, 10, 1, tzinfo=timezone.utc)

TARGET_SPECIFIC_COLUMNS = {
    "wh_applications": """created_at updated_at rejected_at changed_stage_at referring_site
        candidate_id job_id stage_id reject_reason_id reject_reason_type""".split(),
    "wh_candidates": "created_at updated_at first_name last_name email phone tags".split(),
    "wh_jobs": """created_at updated_at title human_status feed department_id location_id role_id
        user_id internal_url""".split(),
    "wh_activities": "created_at candidate_id user_id code".split(),
    "wh_stages": ["name", "stage_type"],
    "wh_dimensions": "entity name department_id location_id".split(),
}
TARGET_SPECIFIC_COLUMNS["staged_rows"] = list(
    dict.fromkeys(sum(TARGET_SPECIFIC_COLUMNS.values(), ["entity"]))
)

_TEXT = pa.string()
_TIME = pa.timestamp("us", "UTC")
_PAGE_SCHEMA = {
    **{"page_id": pa.int64(), "run_no": pa.int32(), "scan_id": pa.int64()},
    **{"source": _TEXT, "entity": _TEXT, "url": _TEXT},
    **{"page": pa.int32(), "fetched_at": _TIME, "body": _TEXT},
}
_SCHEMAS = {
    "cfg_sources": {
        "source": _TEXT,
        "country": _TEXT,
        "isactive": _TEXT,
        "sort_order": pa.int32(),
    },
    "link_responses": {
        **{
            "response_id": pa.int64(),
            "run_no": pa.int32(),
            "source": _TEXT,
            "url": _TEXT,
        },
        **{"fetched_at": _TIME, "status": pa.int32(), "body": _TEXT},
    },
    "scan_bounds": {
        "run_no": pa.int32(),
        "source": _TEXT,
        "entity": _TEXT,
        "asked_from": _TIME,
    },
    **dict.fromkeys(["dim_pages", "fact_pages", "activity_pages"], _PAGE_SCHEMA),
    **{
        table: dict.fromkeys(
            ["id", "source", *columns, "country", "creation_dtm"], _TEXT
        )
        for table, columns in TARGET_SPECIFIC_COLUMNS.items()
    },
}
_LANDING_TABLE_BY_ENTITY = {
    **dict.fromkeys(["job", "job_application", "candidate"], "fact_pages"),
    "activities": "activity_pages",
}


def at(days: float = 0, **delta_kwargs: float) -> datetime:
    """Return a timestamp at the given offset from 2024-10-01 00:00 UTC."""
    return START_TIME + timedelta(days=days, **delta_kwargs)


def api_timestamp_at(
    days: float = 0, offset_hours: float = 0, **delta_kwargs: float
) -> str:
    """Return the :func:`at` timestamp in the API's ISO 8601 format."""
    tz = timezone(timedelta(hours=offset_hours))
    return at(days, **delta_kwargs).astimezone(tz).isoformat(timespec="milliseconds")


def record(
    id: int | str, related: Mapping[str, object] | None = None, **attributes
) -> dict:
    """Build an API record, replacing underscores in attribute names with hyphens."""
    api_attributes = {
        name.replace("_", "-"): value for name, value in attributes.items()
    }
    return {"id": str(id), "attributes": api_attributes} | (
        {"relationships": related} if related else {}
    )


def make_relationship(url: str | None = None, id: int | str | None = None) -> dict:
    data = None if id is None else {"type": "things", "id": str(id)}
    return {"links": {"related": url}, "data": data}


def make_list_body(records: Iterable[dict], page_count: int = 1) -> str:
    return json.dumps({"data": list(records), "meta": {"page-count": page_count}})


class Tables:
    """Builds a test data directory. Tables start empty; each write adds a file with a later mtime."""

    def __init__(self, folder: Path, without: Iterable[str] = ()):
        self.path = str(folder)
        self._folder = folder
        self._serial = count(1)
        for table in sorted(_SCHEMAS.keys() - without):
            (folder / f"{table}.parquet").mkdir(parents=True)
            self.add(table, [])

    def add(self, table: str, rows: Iterable[Mapping]) -> None:
        seq_no = next(self._serial)
        file = self._folder / f"{table}.parquet" / f"part-{seq_no:05d}.parquet"
        pq.write_table(
            pa.Table.from_pylist(list(rows), pa.schema(_SCHEMAS[table])), file
        )
        os.utime(file, (START_TIME.timestamp() + seq_no,) * 2)

    def add_sources(self, *sources: str, isactive: str | None = "Y") -> None:
        rows = (
            {"source": name, "country": name.title(), "isactive": isactive}
            for name in sources
        )
        self.add("cfg_sources", rows)

    def add_stored(self, table: str, *rows: Mapping) -> None:
        self.add(
            table,
            ({"source": "north", "creation_dtm": "earlier", **row} for row in rows),
        )

    def add_page(self, entity: str, body: str | list[dict] | None, **overrides) -> None:
        """Add a page to its landing table, by default with a new scan ID and a later fetch time."""
        seq_no = next(self._serial)
        page = {
            **{"page_id": seq_no, "run_no": 1, "scan_id": seq_no, "page": 1},
            **{"source": "north", "entity": entity, "url": f"{API_BASE_URL}/{entity}"},
            "fetched_at": at(30, seconds=seq_no),
            "body": make_list_body(body) if isinstance(body, list) else body,
        }
        self.add(_LANDING_TABLE_BY_ENTITY.get(entity, "dim_pages"), [page | overrides])

    def add_bound(self, entity: str, lower_bound: datetime, **overrides) -> None:
        bound = {
            "run_no": 1,
            "source": "north",
            "entity": entity,
            "asked_from": lower_bound,
        }
        self.add("scan_bounds", [bound | overrides])

    def add_reply(self, url: str, payload: dict | None, **overrides) -> None:
        seq_no = next(self._serial)
        response = {
            **{
                "response_id": seq_no,
                "run_no": 1,
                "source": "north",
                "url": url,
                "status": 200,
            },
            "fetched_at": at(30, seconds=seq_no),
            "body": json.dumps({"data": payload}),
        }
        self.add("link_responses", [response | overrides])
