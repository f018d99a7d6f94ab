"""Registry of the package's queries and streaming jobs, keyed by name."""

from __future__ import annotations

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hearthline.streaming import home_monitors, live_readings, room_monitors, routing
from hearthline.streaming.job import StreamJob

Query = Callable[[SparkSession, str], DataFrame]

STREAM_JOBS: dict[str, type[StreamJob]] = {
    "route-messages": routing.MessageRouter,
    "clean-readings": live_readings.LiveReadings,
    "monthly-summary": live_readings.LiveMonthlySummary,
    "peak-days": live_readings.LivePeakDays,
    "latest-reading": live_readings.LatestReadings,
    "silent-homes": home_monitors.SilentHomes,
    "purifier-switches": home_monitors.PurifierSwitches,
    "sliding-air": room_monitors.SlidingAir,
    "heat-alerts": room_monitors.HeatAlerts,
}

_QUERY_PACKAGES = (
    "plans",
    "ingest",
    "analytics",
    "quality",
    "maintenance",
    "streaming",
    "models",
)
_QUERY_PREFIX = "query_"


def discover_queries() -> dict[str, Query]:
    """Return all ``query_<name>(spark, data_dir)`` functions, keyed by ``<name>``."""
    queries = {}
    for package in (
        importlib.import_module(f"hearthline.{name}") for name in _QUERY_PACKAGES
    ):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            members = vars(importlib.import_module(module_info.name))
            queries |= {
                name: query
                for name, query in members.items()
                if name.startswith(_QUERY_PREFIX)
            }
    return {name.removeprefix(_QUERY_PREFIX): query for name, query in queries.items()}
