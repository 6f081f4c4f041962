"""Demand, supply and replenishment policy reports. Month offset 0 is the month of the run date."""
