"""Registry of the library's jobs and streams, keyed by name.

A job is any public function in `plans` or `streaming` whose first parameters are `spark` and `data_dir`
and that returns a DataFrame. Jobs are discovered automatically for listing, running and testing.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from castlake import plans, streaming
from castlake.streaming.characters import LatestCharacters, SilverCharacters
from castlake.streaming.events import CharactersPerYear, EventCasts
from castlake.streaming.job import StreamJob
from castlake.streaming.monitors import (
    LandingBursts,
    ListingReadiness,
    PageErrorWindows,
)

Job = Callable[..., DataFrame]

STREAMS: Mapping[str, type[StreamJob]] = {
    "silver_characters": SilverCharacters,
    "latest_characters": LatestCharacters,
    "event_casts": EventCasts,
    "characters_per_year": CharactersPerYear,
    "listing_readiness": ListingReadiness,
    "page_error_windows": PageErrorWindows,
    "landing_bursts": LandingBursts,
}


def discover_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, ordered by the module that defines them."""
    modules = [
        importlib.import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        )
    ]
    return {
        name: func
        for module in modules
        for name, func in vars(module).items()
        if _is_job(func) and func.__module__ == module.__name__
    }


def _is_job(candidate: object) -> bool:
    if not inspect.isfunction(candidate) or candidate.__name__.startswith("_"):
        return False
    signature = inspect.signature(candidate)
    return (
        list(signature.parameters)[:2] == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )
