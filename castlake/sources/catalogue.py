"""Catalogue dataset definitions and input table schemas."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Dataset:
    """A page type, defined by its landing folder, input table and file name prefix."""

    name: str
    table: str
    file_prefix: str

    @property
    def file_pattern(self) -> str:
        return f"{self.file_prefix}*.json"


CHARACTERS = Dataset("characters", "character_pages", "characters_")
EVENTS = Dataset("events", "event_pages", "events_")
OVERFLOW = Dataset("event_characters", "member_pages", "char_events_")
DATASETS = (CHARACTERS, EVENTS, OVERFLOW)

RESOURCE_LISTS = ("comics", "events", "stories", "series")
COUNT_COLUMNS = tuple(f"{resource}_available" for resource in RESOURCE_LISTS)
COUNTS_SCHEMA = ", ".join(f"{column} bigint" for column in COUNT_COLUMNS)
MEMBER_TYPE = "struct<character_name: string, character_id: string>"

PAGE_SCHEMA = "file_name string, uploaded_at bigint, landed_at timestamp, body string"
CHARACTER_SCHEMA = f"id bigint, name string, description string, {COUNTS_SCHEMA}"
EVENT_SCHEMA = f"id bigint, title string, description string, characters array<{MEMBER_TYPE}>, start_at string, end_at string"
SILVER_CHARACTER_SCHEMA = f"uploaded_at bigint, {CHARACTER_SCHEMA}, run_date date"
SILVER_EVENT_SCHEMA = f"uploaded_at bigint, {EVENT_SCHEMA}, run_date date"
