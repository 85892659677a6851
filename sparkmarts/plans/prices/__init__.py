"""Daily stock prices: CSV ingestion, price history, marts and analyses."""
