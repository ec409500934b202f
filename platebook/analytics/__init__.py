"""Market analytics on the star schema: SQL views, measures and report datasets."""
