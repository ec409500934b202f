"""Quality gates that fail a load, and data quality reports for the source and the warehouse."""
