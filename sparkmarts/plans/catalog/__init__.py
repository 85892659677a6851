"""Film and series catalogue: CSV ingestion, the typed table, marts and analyses."""
