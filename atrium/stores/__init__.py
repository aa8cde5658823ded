"""Lease analytics: the store report, vacancy, benchmarks and ledger audits."""
