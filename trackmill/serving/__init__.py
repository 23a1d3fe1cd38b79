"""Serving layer for APIs and dashboards: paginated results and chart-ready DataFrames."""
