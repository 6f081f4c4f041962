"""Jobs that load tables across multiple run dates: the nightly entry point and change feed backfills."""
