"""Generate a small random catalogue with a high rate of data quality issues.

All data, including the corrupted bodies and error responses, is synthetic.
"""

import json
from datetime import date, timedelta
from random import Random

from tests.catalogue import BASE_URL, character_row, event_row, page, response

_SECONDS_PER_DAY = 86_400
_SILVER_SNAPSHOTS = [1_712_700_000 + day * _SECONDS_PER_DAY for day in (0, 1, 3, 4, 5)]
_PAGE_SNAPSHOTS = [_SILVER_SNAPSHOTS[-1] + day * _SECONDS_PER_DAY for day in range(4)]

_CHARACTER_IDS = [*range(1, 41), 100, 1000]
_EVENT_IDS = [-3, *range(1, 70)]
_NAMES = [
    *(
        None,
        "",
        " ",
        "Ana",
        "ana",
        " Ana ",
        "Anna",
        "Ann",
        "An",
        "A",
        "B",
        "Unnamed Bystander",
    ),
    *("Zoë", "Zoë", "ZOË", "Zoe", "\U0001f9b8 Kid", "Ａ Kid", "Kid", "Tab\tKid"),
]
_TEXTS = [
    None,
    "",
    "  ",
    "plain",
    "two\nlines",
    '<b>"quoted"</b> \\ \U0001f600',
    "long " * 40,
    "long " * 40 + "tail",
]
_TITLES = [
    None,
    "",
    "Untitled Crossover",
    "Untitled Crossover",
    "Red War",
    "red war",
    "Blue Quest",
    "Last Siege ",
]
_BAD_DATES = [
    None,
    "",
    "TBA",
    "2001-02-30",
    "0000-00-00 00:00:00",
    "1999-1-5",
    " 1999-01-05",
    "1999",
]
_MODIFIED_TIMESTAMPS = [
    *(
        "2021-03-04T05:06:07-0500",
        "2021-03-04T10:06:07+0000",
        "2023-12-31T23:59:59+0530",
    ),
    *(
        "-0001-11-30T00:00:00-0500",
        "2021-02-30T00:00:00+0000",
        "2021-03-04T05:06:07",
        "",
        None,
    ),
]
_INVALID_INTEGERS = [None, "7", 1.5, True, [1], {"n": 1}, 2**70]
_THUMBNAILS = [
    None,
    "http://img.test/a.png",
    {"path": "http://img.test/b", "extension": "jpg"},
    {"path": "p"},
    5,
]
_URLS = [
    None,
    [],
    "none",
    [{"type": "wiki", "url": "w"}, {"type": "detail", "url": "d"}, {"type": "detail"}],
]


def generate_messy_catalogue(seed: int) -> dict[str, list[dict]]:
    """Return the generated rows of every input table, keyed by table name."""
    generator = _MessyDataGenerator(seed)
    overflow_event_ids = [*generator.sample(_EVENT_IDS[1:], 12), 999]
    return {
        "character_pages": [
            *generator.listing(
                "characters", generator.character_record, 4, _PAGE_SNAPSHOTS
            ),
            # Two snapshots that each contain only one page, with a nonstandard file name.
            page(
                "characters_0-retry.json",
                [generator.character_record()],
                _SILVER_SNAPSHOTS[0] - _SECONDS_PER_DAY,
            ),
            page(".notes.txt", "", _SILVER_SNAPSHOTS[0] - 2 * _SECONDS_PER_DAY),
        ],
        "event_pages": generator.listing(
            "events", generator.event_record, 5, _PAGE_SNAPSHOTS[:-1]
        ),
        "member_pages": [
            page_row
            for event_id in overflow_event_ids
            for page_row in generator.listing(
                f"char_events_{event_id}",
                generator.character_record,
                2,
                _PAGE_SNAPSHOTS[1:],
            )
        ],
        "silver_characters": generator.history(
            _CHARACTER_IDS, generator.character_row, _SILVER_SNAPSHOTS[1:]
        ),
        "silver_events": generator.history(
            _EVENT_IDS, generator.event_row, _SILVER_SNAPSHOTS[:-1]
        ),
        "refetched_pages": [
            {
                **page_row,
                "landed_at": page_row["landed_at"] + timedelta(days=2 * attempt),
            }
            for attempt in (1, 2)
            for prefix, make_record in {
                "characters": generator.character_record,
                "events": generator.event_record,
            }.items()
            for page_row in generator.listing(
                prefix, make_record, 6, [*_PAGE_SNAPSHOTS[1:3], 99]
            )
        ],
    }


class _MessyDataGenerator(Random):
    def mostly(self, default, *alternatives, odds=0.15):
        return self.choice(alternatives) if self.random() < odds else default

    def name_of(self, character_id):
        return self.mostly(
            f"Hero {character_id}", *_NAMES, odds=0.5 if character_id % 4 == 0 else 0.01
        )

    def interval(self):
        start = date(
            self.choice([1968, 1985, 1999, 2003, 2004, 2008, 2011, 2023, 2029]),
            self.randint(1, 12),
            1,
        )
        end = start + timedelta(self.choice([-400, -1, 0, 29, 30, 31, 200, 900]))
        return [
            self.mostly(f"{day}{self.choice([' 00:00:00', '', 'T?'])}", *_BAD_DATES)
            for day in (start, end)
        ]

    def cast(self):
        team_ids = self.choice(
            [[], [2, 3, 4], [5, 6, 7, 8, 9], [10, 11, 12, 13, 14, 15, 16, 17]]
        )
        extra_ids = self.choices(_CHARACTER_IDS, k=self.choice([0, 0, 1, 2]))
        return team_ids + extra_ids + self.choice([[], [1]])

    def history(self, ids, make_row, snapshots):
        """Generate rows for each snapshot, with occasional updates, duplicates and missing rows."""
        rows = []
        for row_id in ids:
            row = make_row(row_id)
            for snapshot in snapshots:
                for _ in range(self.mostly(1, 0, 0, 2, 3, odds=0.3)):
                    row = self.mostly(row, make_row(row_id), odds=0.25)
                    rows.append({**row, "uploaded_at": snapshot})
        return self.sample(rows, len(rows))

    def character_row(self, character_id):
        resource_types = ("comics", "events", "stories", "series")
        counts = {
            f"{resource_type}_available": self.mostly(self.randrange(12), None, -2)
            for resource_type in resource_types
        }
        return character_row(
            character_id,
            self.name_of(character_id),
            description=self.choice(_TEXTS),
            **counts,
        )

    def event_row(self, event_id):
        # The highest event IDs form a chain that is disconnected from the rest of the graph.
        member_ids = [200 + event_id, 201 + event_id] if event_id > 62 else self.cast()
        members = [
            (
                self.name_of(member_id),
                self.mostly(str(member_id), None, "", f"00{member_id}", odds=0.05),
            )
            for member_id in member_ids
        ]
        listed_members = self.mostly(members, None, [], members * 2, [(None, None)])
        start, end = self.interval()
        return event_row(
            event_id,
            listed_members,
            start,
            end,
            title=self.choice(_TITLES),
            description=self.choice(_TEXTS),
        )

    def integer(self, value):
        return self.mostly(value, *_INVALID_INTEGERS, odds=0.06)

    def resource_list(self, resource_type, resource_ids):
        def make_item(resource_id):
            uri = f"{BASE_URL}/{resource_type}/{resource_id}"
            malformed_uris = (
                None,
                f"{BASE_URL}/none",
                f"{BASE_URL}/{resource_type}/",
                f"{BASE_URL}/{resource_type}/00{resource_id}",
                f"{uri}/{resource_type}/5",
            )
            return self.thinned(
                {
                    "resourceURI": self.mostly(uri, *malformed_uris),
                    "name": self.name_of(resource_id),
                    "type": "",
                }
            )

        fields = {
            "available": self.integer(
                self.choice([len(resource_ids), len(resource_ids), 20, 21, 100, 150])
            ),
            "collectionURI": self.choice(
                [None, f"{BASE_URL}/a/{resource_type}", f"{BASE_URL}/b/{resource_type}"]
            ),
            "items": self.mostly(
                [make_item(resource_id) for resource_id in resource_ids],
                None,
                [],
                odds=0.1,
            ),
        }
        return self.mostly(self.thinned(fields), None, "none", odds=0.05)

    def thinned(self, fields):
        return {key: value for key, value in fields.items() if self.random() > 0.04}

    def character_record(self):
        character_id = self.choice(_CHARACTER_IDS)
        record = {
            "id": self.integer(character_id),
            "name": self.name_of(character_id),
            "description": self.choice(_TEXTS),
            "modified": self.choice(_MODIFIED_TIMESTAMPS),
            "thumbnail": self.choice(_THUMBNAILS),
            "urls": self.choice(_URLS),
            **self.mostly({}, {"ID": 1.5}, {"retired": True}, odds=0.02),
        }
        for resource_type in ("comics", "series", "stories", "events"):
            record[resource_type] = self.resource_list(
                resource_type, self.choices(_EVENT_IDS, k=self.randrange(4))
            )
        return self.thinned(record)

    def event_record(self):
        start, end = self.interval()
        record = {
            "id": self.integer(self.choice(_EVENT_IDS)),
            "title": self.choice(_TITLES),
            "description": self.choice(_TEXTS),
            "start": start,
            "end": end,
            "characters": self.resource_list("characters", self.cast()),
        }
        return self.thinned(record)

    def body(self, page_number, make_record):
        records = [
            self.mostly(make_record(), None, {}, odds=0.02)
            for _ in range(self.mostly(14, 0, 1))
        ]
        total = self.integer(self.choice([14, 99, 100, 130, 320, -5]))
        payload = response(
            records,
            self.integer(self.mostly(100 * page_number, 0)),
            total,
            etag=self.choice(["a", "b", None]),
        )
        payload["data"]["count"] = self.integer(self.mostly(len(records), 3))
        text = json.dumps(
            payload,
            ensure_ascii=self.random() < 0.5,
            indent=self.choice([None, None, 1]),
        )
        malformed_bodies = [
            "",
            " ",
            "null",
            "<html>Bad gateway</html>",
            text[:-1],
            text[: len(text) // 2],
            f"[{text}]",
        ]
        trailing_content_bodies = [f"{text} extra", text + text, f"\n{text}\n"]
        overrides = [
            {"status": "Partial"},
            {"code": "200"},
            {"code": 500},
            {"data": None},
            {"data": {"results": {}}},
        ]
        error_payloads = [{**payload, **override} for override in overrides] + [
            {"code": "Throttled", "message": "Slow down"}
        ]
        return self.mostly(
            text,
            *malformed_bodies,
            *trailing_content_bodies,
            *map(json.dumps, error_payloads),
            odds=0.3,
        )

    def listing(self, prefix, make_record, n_pages, snapshots):
        """Generate the pages of one paginated listing across snapshots, with some missing or misnamed."""
        names = {
            f"{prefix}_{page_number}.json": page_number
            for page_number in range(n_pages)
        }
        misnamed = {
            f"{prefix}_retry.json": 0,
            f"{prefix}_01.json": 1,
            f"old_{prefix}_0.json": 0,
            f"{prefix}_0.tmp": 0,
        }
        misnamed |= {
            f"{prefix}_0-retry.json": 0,
            f"{prefix}_1 (copy+%41).json": 1,
            f"{prefix}_0.bak/é.json": 0,
        }
        delays = [
            -1.5,
            0,
            10,
            300,
            600,
            900.5,
            7200,
            7201,
            _SECONDS_PER_DAY,
            _SECONDS_PER_DAY + 5,
        ]
        return [
            page(
                name, self.body(page_number, make_record), snapshot, self.choice(delays)
            )
            for snapshot in snapshots
            for name, page_number in {**names, **misnamed}.items()
            if self.random() < (0.9 if name in names else 0.15)
        ]
