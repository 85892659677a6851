"""Tests for refreshing marts from deliveries, quarantining rejected lines and recovering from interrupted runs."""

from dataclasses import replace

import pytest

from sparkmarts.plans.catalog import duckdb_sql as catalog_sql
from sparkmarts.plans.catalog import jobs
from sparkmarts.plans.catalog.marts import PUBLISHED_MARTS
from sparkmarts.plans.catalog.staging import type_titles
from sparkmarts.plans.deliveries import duckdb_sql, quarantine
from sparkmarts.plans.prices import duckdb_sql as prices_sql
from sparkmarts.plans.publishing import publish_marts
from sparkmarts.sources.datasets import PRICE_CSV_LINES, TITLE_CSV_LINES, TITLES_STAGING
from sparkmarts.sources.tables import Table
from tests.comparing import assert_matches_sql, assert_same_rows, rows


def inject_overwrite_failure(patch, table_name):
    original_overwrite = Table.overwrite

    def overwrite_or_fail(table, df):
        if table.name == table_name:
            raise InterruptedError
        return original_overwrite(table, df)

    patch.setattr(Table, "overwrite", overwrite_or_fail)


def test_refresh_recovers_from_interruption_and_is_idempotent(
    spark, sample_data, database, monkeypatch
):
    staging_df = TITLES_STAGING.read(spark, sample_data)
    lines_df = TITLE_CSV_LINES.read(spark, sample_data)
    jobs.initialize_master_table(
        staging_df, master_table := database.table(jobs.MASTER_TABLE)
    )
    publish_marts(jobs.load_titles(staging_df, database), PUBLISHED_MARTS)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_overwrite_failure(patch, "top_directors_movies")
        jobs.refresh_catalog(lines_df, database)
    assert not any(table.read().isEmpty() for table in database.tables())

    jobs.refresh_catalog(lines_df, database)
    for mart in PUBLISHED_MARTS:
        assert_same_rows(
            database.table(mart.__name__).read(), mart(type_titles(master_table.read()))
        )
    rerun_changes_df = jobs.refresh_catalog(lines_df, database).select(
        "added_cnt", "removed_cnt", "changed_cnt"
    )
    assert rows(rerun_changes_df) == [(0, 0, 0)] * 6


def test_every_line_is_loaded_or_quarantined_once(
    spark, awkward_data, database, monkeypatch
):
    titles = quarantine.TITLES_FEED
    prices = quarantine.PRICES_FEED
    deliveries = {
        titles: TITLE_CSV_LINES.read(spark, awkward_data),
        prices: PRICE_CSV_LINES.read(spark, awkward_data),
    }
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_overwrite_failure(patch, quarantine.QUARANTINE_TABLE)
        quarantine.load_checked(deliveries, database)
    assert_matches_sql(
        quarantine.load_checked(deliveries, database).read(),
        duckdb_sql.REJECTED_LINES,
        awkward_data,
    )
    assert_matches_sql(
        database.table(titles.table).read(), catalog_sql.TYPED_CSV_TITLES, awkward_data
    )
    assert_matches_sql(
        database.table(prices.table).read(), prices_sql.PRICES_CSV_LOAD, awkward_data
    )


def test_load_fails_when_row_counts_do_not_reconcile(spark, awkward_data, database):
    lossy_feed = replace(
        quarantine.TITLES_FEED, typed=lambda df: type_titles(df).limit(1)
    )
    with pytest.raises(RuntimeError, match="neither loaded nor quarantined"):
        quarantine.load_checked(
            {lossy_feed: TITLE_CSV_LINES.read(spark, awkward_data)}, database
        )
