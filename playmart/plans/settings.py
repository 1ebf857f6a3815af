"""Deployment-specific configuration for the load jobs."""

import datetime as dt
from collections.abc import Mapping
from dataclasses import dataclass

from playmart.plans.retry import RetryPolicy
from playmart.quality.rules import Expectations
from playmart.warehouse.export import build_export_path

DAILY_EVENTS_KEY = "log_data/{date.year}/{date.month}/{date}-events.json"
EVENTS_PREFIX = "log_data"
RESENT_PREFIX = "log_resent"
SONGS_PREFIX = "song_data"


@dataclass(frozen=True)
class LoadSettings:
    """Settings for the load jobs.

    Locations are paths or URIs accessible to Spark; keys and prefixes are relative to them. Key
    templates are rendered with ``str.format`` using the run's ``date``. With ``multiline``, event
    and song records may span several lines or share a line.
    """

    input_location: str
    warehouse_location: str
    export_location: str | None = None
    daily_events_key: str = DAILY_EVENTS_KEY
    events_prefix: str = EVENTS_PREFIX
    songs_prefix: str = SONGS_PREFIX
    mapping_key: str = "log_json_path.json"
    export_key: str = "songpopularity_{date}"
    multiline: bool = False
    expectations: Expectations = Expectations()
    retry: RetryPolicy = RetryPolicy()

    @classmethod
    def from_dict(cls, config: Mapping) -> "LoadSettings":
        """Build settings from a JSON-style mapping with nested ``expectations`` and ``retry``."""
        nested = {
            "expectations": Expectations(**config.get("expectations", {})),
            "retry": RetryPolicy(**config.get("retry", {})),
        }
        return cls(**{**config, **nested})

    def events_key(self, day: dt.date, prefix: str | None = None) -> str:
        """Return the key prefix of a date's log files, or of those redelivered under ``prefix``."""
        key = self.daily_events_key.format(date=day)
        return (
            prefix.rstrip("/") + key.removeprefix(self.events_prefix) if prefix else key
        )

    @property
    def exports(self) -> str:
        """The export location for rankings; defaults to a subdirectory of the warehouse."""
        return self.export_location or f"{self.warehouse_location}/exports"

    def export_target(self, day: dt.date) -> str:
        """Return the export path for a date's ranking."""
        return build_export_path(self.exports, self.export_key, day)
