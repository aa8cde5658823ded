"""Predefined queries that stream a raw table until caught up and return the stored output.

Each stream processes the backlog and stops, then resumes to merge the last week's rows into its tables.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from atrium.business_day import LAST_WEEK
from atrium.footfall.people_flow import FLOW
from atrium.runs import run_concurrently
from atrium.sinks.warehouse import Warehouse
from atrium.sources.tables import read_table
from atrium.streaming import gates, loads, queue_state
from atrium.streaming.replay import replay_stream
from atrium.vehicles.today import compute_current_fact
from atrium.weather.load import history_and_forecast

# Arrival timestamp column of each raw table. These columns are never null.
_ARRIVAL_TIME_COLUMNS = {
    "landed_files": "modified_at",
    "gate_reads": "received_at",
    "plate_lookups": "fetched_at",
    "flow_pages": "run_at",
    "api_responses": "run_at",
}
