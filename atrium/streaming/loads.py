"""Streaming jobs that reuse the batch load logic, which does not depend on arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame

from atrium.footfall.people_flow import apply_pages
from atrium.streaming.runner import StreamJob
from atrium.weather.load import apply_responses


def people_flow(pages: DataFrame) -> StreamJob:
    """Upsert people counts as pages arrive. A late page from an older run only inserts missing hours."""
    return StreamJob("people_flow_stream", pages, apply_pages)


def weather(responses: DataFrame) -> StreamJob:
    """Update the weather history and forecast as responses arrive. A run may span several micro-batches."""
    return StreamJob("weather_stream", responses, apply_responses)
