"""CSV ingestion for mailing list snapshots and incremental file drops."""
