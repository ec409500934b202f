"""ETL jobs: loads, merges, revisions, exports and report refreshes."""
