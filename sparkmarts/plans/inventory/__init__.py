"""Warehouse file inventory: storage usage, savings, compaction and reclustering candidates, and merge lineage."""
