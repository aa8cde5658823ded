"""Output sinks for warehouse tables, JSON exports and CSV exports."""
