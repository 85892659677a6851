"""The storage study: an end-to-end run that loads, ingests, lays out and queries the datasets, saving every result."""
