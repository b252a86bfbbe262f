"""Loading, exporting, correcting and auditing the occupancy history."""
