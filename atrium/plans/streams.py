"""Registry of streaming jobs and the raw and warehouse tables they read."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from atrium.sinks.warehouse import Table, Warehouse
from atrium.sources.tables import stream_table
from atrium.streaming import drops, gates, loads, queue_state
from atrium.streaming.runner import StreamJob
from atrium.vehicles.tables import FACT, PLATES


class StreamSpec(NamedTuple):
    build: Callable[..., StreamJob]
    raw_table: str
    stored_tables: tuple[Table, ...] = ()


STREAMS = {
    "dropped_files": StreamSpec(drops.dropped_files, "landed_files"),
    "people_flow": StreamSpec(loads.people_flow, "flow_pages"),
    "weather": StreamSpec(loads.weather, "api_responses"),
    "gate_counts": StreamSpec(gates.gate_counts, "gate_reads"),
    "new_plates": StreamSpec(gates.new_plates, "gate_reads", (PLATES,)),
    "enriched_entries": StreamSpec(gates.enriched_entries, "gate_reads", (FACT,)),
    "plate_states": StreamSpec(queue_state.plate_states, "plate_lookups", (PLATES,)),
}


def open_stream(
    name: str, warehouse: Warehouse, data_dir: str, files_per_batch: int | None = None
) -> StreamJob:
    """Build the named stream over its raw table. It uses the current snapshot of warehouse tables until restarted."""
    build, raw_table, stored_tables = STREAMS[name]
    return build(
        stream_table(warehouse.spark, data_dir, raw_table, files_per_batch),
        *map(warehouse.read, stored_tables),
    )
