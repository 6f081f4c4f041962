"""Product development, task hierarchy and staff performance reports."""
