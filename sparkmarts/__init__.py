"""Typed tables, marts, streaming ingest and table-layout jobs on PySpark.

Each layer depends only on the layers listed before it:

* ``functions``: column expressions.
* ``operators``: dataset-agnostic DataFrame transformations.
* ``sources``: readers, writers, catalog tables and their physical layout.
* ``plans``: batch marts, reports and jobs, with one package per domain.
* ``streaming``: ingestion, and marts that are updated as files arrive.
* ``study``: the storage study, which runs batch and streaming jobs together.
* ``llm``: optional operators that prepare a text corpus for training.
"""
