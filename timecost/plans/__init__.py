"""Jobs: loads of the time-tracking tables, billing, sheets, rates and costing."""
