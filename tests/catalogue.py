"""Builders for small test catalogues. All names, URLs and pages are synthetic."""

import json
from datetime import date, datetime, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

RUN_DATE = date(2024, 5, 1)
BASE_URL = "http://catalogue.test/v1"

_PAGE_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "uploaded_at": pa.int64(),
        "landed_at": pa.timestamp("us", "UTC"),
        "body": pa.string(),
    }
)
_METADATA_FIELDS = {"run_date": pa.date32(), "uploaded_at": pa.int64()}
_COUNT_FIELDS = {
    f"{kind}_available": pa.int64()
    for kind in ("comics", "events", "stories", "series")
}
_MEMBERS_TYPE = pa.list_(
    pa.struct({"character_name": pa.string(), "character_id": pa.string()})
)
_EVENT_TEXT_FIELDS = dict.fromkeys(
    ("title", "description", "start_at", "end_at"), pa.string()
)

SCHEMAS = {
    "character_pages": _PAGE_SCHEMA,
    "event_pages": _PAGE_SCHEMA,
    "member_pages": _PAGE_SCHEMA,
    "refetched_pages": _PAGE_SCHEMA,
    "silver_characters": pa.schema(
        {
            "id": pa.int64(),
            "name": pa.string(),
            "description": pa.string(),
            **_COUNT_FIELDS,
            **_METADATA_FIELDS,
        }
    ),
    "silver_events": pa.schema(
        {
            "id": pa.int64(),
            "characters": _MEMBERS_TYPE,
            **_EVENT_TEXT_FIELDS,
            **_METADATA_FIELDS,
        }
    ),
}


def write_tables(data_dir: Path, **rows: list[dict]) -> str:
    """Write all input tables to `data_dir` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table, schema in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(rows.get(table, []), schema),
            data_dir / f"{table}.parquet",
        )
    return str(data_dir)


def response(records, offset=0, total=None, **envelope) -> dict:
    total = len(records) if total is None else total
    data = {
        "offset": offset,
        "limit": 100,
        "total": total,
        "count": len(records),
        "results": records,
    }
    return {"code": 200, "status": "Ok", "etag": "tag", "data": data, **envelope}


def page(file_name: str, body, snapshot: int = 1, delay: float = 0) -> dict:
    """Build a page table row. `body` is a raw string, a full response or a list of records."""
    if isinstance(body, list):
        body = response(body)
    return {
        "file_name": file_name,
        "uploaded_at": snapshot,
        "landed_at": datetime.fromtimestamp(snapshot + delay, timezone.utc),
        "body": body if isinstance(body, str) else json.dumps(body, ensure_ascii=False),
    }


def character_record(character_id, name, comics=None, **fields) -> dict:
    return {"id": character_id, "name": name, "comics": {"available": comics}, **fields}


def link(name, resource_id, resource_type="characters") -> dict:
    return {"resourceURI": f"{BASE_URL}/{resource_type}/{resource_id}", "name": name}


def event_record(
    event_id, items, start=None, end=None, available=None, **fields
) -> dict:
    cast = {"available": len(items) if available is None else available, "items": items}
    return {"id": event_id, "start": start, "end": end, "characters": cast, **fields}


def character_row(character_id, name=None, comics=None, snapshot=1, **columns) -> dict:
    metadata = {"uploaded_at": snapshot, "run_date": RUN_DATE}
    return {
        "id": character_id,
        "name": name,
        "comics_available": comics,
        **metadata,
        **columns,
    }


def event_row(
    event_id, members, start="2000-01-01", end="2000-01-02", snapshot=1, **columns
) -> dict:
    """Build a silver events row. Each member is an id or a (name, id) tuple."""
    pairs = [
        member if isinstance(member, tuple) else (None, member)
        for member in members or []
    ]
    entries = [
        {"character_name": name, "character_id": member_id} for name, member_id in pairs
    ]
    return {
        "id": event_id,
        "characters": None if members is None else entries,
        "start_at": start,
        "end_at": end,
        "uploaded_at": snapshot,
        "run_date": RUN_DATE,
        **columns,
    }
