"""The marketplace warehouse: staging, core tables, marts, dashboard measures, checks."""
