"""Load car registration files into a validated star schema and run market analytics on it."""
