"""Stock, warehouse and item master reports."""
