"""Sales results, targets, shelf presence and prices."""
