"""Jobs: loads into the warehouse, extracts, dashboards and exports."""
