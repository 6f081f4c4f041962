"""Generic, report-independent DataFrame operators with no built-in Spark equivalent."""
