"""Configuration for an attribution run: dates, sites, shop section and attribution windows."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import date, datetime, timedelta, timezone
from typing import Any
from zoneinfo import ZoneInfo, ZoneInfoNotFoundError

# Maps each country site in the report to its local time zone.
SITE_ZONES = {
    "MLA": "America/Argentina/Buenos_Aires",
    "MLB": "America/Sao_Paulo",
    "MLM": "America/Mexico_City",
    "MCO": "America/Bogota",
}

# Maps a hit's app name to its platform.
APP_PLATFORMS = {"Shop iOS": "iOS", "Shop Android": "Android"}

# Maps the device dimension value to a platform for all other hits.
DEVICE_PLATFORMS = {
    "desktop": "Web Desktop",
    "tablet": "Web Desktop",
    "UNKNOWN": "Web Desktop",
    "forced_desktop": "Web Desktop",
    "mobile": "Web Mobile",
}


def today() -> date:
    return datetime.now(timezone.utc).date()


@dataclass(frozen=True)
class Settings:
    """Run settings, validated on construction so that invalid values fail before any data is read.

    Attributes:
        run_date: the run covers the ``lookback_days`` days before this date.
        sites: the site codes to report on, mapped to their time zones.
        business_unit: sessions and tracking rows from other business units are ignored.
        category_token, action_token: tokens required in a landing click's event category and action.
        label_tokens: a landing click's label must contain at least one of these tokens.
        supermarket_only: whether to include only orders flagged as supermarket items.
        windows: the attribution windows to report on, in whole hours from touch to purchase.
        device_dimension: the index of the custom dimension that holds the device type.
        bot_sessions: the session count above which a visitor ID is treated as a bot.
        shared_id_buyers: the buyer count above which a visitor ID is treated as shared beyond one household.
    """

    run_date: date = field(default_factory=today)
    lookback_days: int = 25
    sites: Mapping[str, str] = field(default_factory=SITE_ZONES.copy)
    business_unit: str = "ML"
    category_token: str = "LANDINGS"
    action_token: str = "SUPERMERCADO"
    label_tokens: tuple[str, ...] = ("DEAL", "_L1=", "_L2=", "_L3=")
    supermarket_only: bool = True
    windows: tuple[int, ...] = (24, 48, 72, 168)
    app_platforms: Mapping[str, str] = field(default_factory=APP_PLATFORMS.copy)
    device_platforms: Mapping[str, str] = field(default_factory=DEVICE_PLATFORMS.copy)
    device_dimension: int = 1
    bot_sessions: int = 50
    shared_id_buyers: int = 20

    def __post_init__(self) -> None:
        if self.lookback_days < 1:
            raise ValueError("lookback_days must be at least 1")
        if not self.windows:
            raise ValueError("at least one hour window is needed")
        if any(not isinstance(hours, int) or hours < 0 for hours in self.windows):
            raise ValueError(
                f"hour windows must be whole numbers from 0, got {self.windows}"
            )
        if len(set(self.windows)) < len(self.windows):
            raise ValueError(f"hour windows must differ, got {self.windows}")
        if not self.label_tokens:
            raise ValueError("at least one label token is needed")
        if not self.sites:
            raise ValueError("at least one site is needed")
        for site, zone in self.sites.items():
            if not zone:
                raise ValueError(f"site {site} has no time zone")
            try:
                ZoneInfo(zone)
            except (ZoneInfoNotFoundError, ValueError) as error:
                raise ValueError(
                    f"site {site} has an unknown time zone: {zone}"
                ) from error

    @classmethod
    def from_dict(
        cls, values: Mapping[str, Any], base: Settings | None = None
    ) -> Settings:
        """Apply JSON-decoded overrides to ``base`` or the defaults, parsing the date and converting lists to tuples."""
        parsers = {
            "run_date": date.fromisoformat,
            "windows": tuple,
            "label_tokens": tuple,
        }
        overrides = {
            name: parsers[name](value) if name in parsers else value
            for name, value in values.items()
        }
        return replace(base or cls(), **overrides)

    @property
    def first_day(self) -> date:
        return self.run_date - timedelta(days=self.lookback_days)

    @property
    def last_day(self) -> date:
        return self.run_date - timedelta(days=1)

    @property
    def days(self) -> list[date]:
        return days_between(self.first_day, self.last_day)

    @property
    def horizon(self) -> int:
        """The longest attribution window in hours. An older touch can be an order's last touch but gets no credit."""
        return max(self.windows)

    @property
    def horizon_micros(self) -> int:
        """The horizon's exclusive upper bound in microseconds. Hours are floored, so 168:59:59 is within 168."""
        return timedelta(hours=self.horizon + 1) // timedelta(microseconds=1)

    def on(self, run_date: date) -> Settings:
        return replace(self, run_date=run_date)


def days_between(start: date, end: date) -> list[date]:
    """Return the dates from ``start`` to ``end``, inclusive."""
    return [start + timedelta(days=offset) for offset in range((end - start).days + 1)]


# Named queries default to a fixed run date so that their results are reproducible.
PINNED_SETTINGS = Settings(run_date=date(2018, 11, 16))
