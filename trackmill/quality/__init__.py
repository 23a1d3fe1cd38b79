"""Reports on source data quality issues and their impact on the silver layer and the marts."""
