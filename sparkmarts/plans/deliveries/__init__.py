"""Load-time validation of CSV deliveries for all feeds."""
