"""Job orchestration: API fetching, daily loads and the vehicle pipeline."""
