"""Load CSV feeds, routing each line to its feed's typed table or to quarantine with a rejection reason."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, trim, when

from sparkmarts.functions.dates import parse_iso_date
from sparkmarts.functions.text import has_text
from sparkmarts.operators.aggregates import union_with_labels
from sparkmarts.plans.catalog import jobs as catalog
from sparkmarts.plans.catalog.staging import TITLE_CSV, type_titles
from sparkmarts.plans.prices import jobs as prices
from sparkmarts.plans.prices.staging import PRICE_CSV, type_prices
from sparkmarts.sources.csv import CsvFormat
from sparkmarts.sources.tables import Database, Table
from sparkmarts.workspace import Intermediates

QUARANTINE_TABLE = "quarantine"


@dataclass(frozen=True)
class Feed:
    """A feed's CSV format, validation rule, type conversion and target table.

    ``objection`` builds the rejection reason for a well-formed record, which is null if the record is valid.
    """

    name: str
    csv: CsvFormat
    objection: Callable[[], Column]
    typed: Callable[[DataFrame], DataFrame]
    table: str

    def judge(self, lines: DataFrame) -> DataFrame:
        """Parse numbered lines and add a rejection ``reason``. Only rejected rows retain the raw ``line``."""
        validated = self.csv.examine(lines).withColumn(
            "reason", coalesce("defect", self.objection())
        )
        return validated.withColumn("line", when(isnotnull("reason"), col("line")))


def _title_rejection_reason() -> Column:
    return when(col("show_id") == "show_id", "header").when(
        ~has_text("title"), "blank_title"
    )


def _price_rejection_reason() -> Column:
    return (
        when(trim("date") == "date", "header")
        .when(parse_iso_date(trim("date")).isNull(), "bad_date")
        .when(~has_text("name"), "no_name")
    )


TITLES_FEED = Feed(
    "titles", TITLE_CSV, _title_rejection_reason, type_titles, catalog.TYPED_TABLE
)
PRICES_FEED = Feed(
    "prices", PRICE_CSV, _price_rejection_reason, type_prices, prices.TYPED_TABLE
)


def load_checked(deliveries: Mapping[Feed, DataFrame], database: Database) -> Table:
    """Overwrite each feed's typed table with its valid rows and the quarantine table with the rejected lines.

    Each line is parsed once, and stored row counts are reconciled against the input. The load is idempotent.
    Return the quarantine table.
    """
    quarantine = database.table(QUARANTINE_TABLE)
    rejected_by_feed = {}
    with Intermediates(database.spark, "deliveries") as intermediates:
        for feed, lines in deliveries.items():
            validated = intermediates.materialize(feed.judge(lines))
            database.table(feed.table).overwrite(
                feed.typed(validated.filter("reason IS NULL").select(*feed.csv.columns))
            )
            rejected_by_feed[feed.name] = validated.filter("reason IS NOT NULL").select(
                "file_id", "line_no", "reason", "line"
            )
        quarantine.overwrite(union_with_labels(rejected_by_feed, "feed"))

    rejected_counts = dict(quarantine.read().groupBy("feed").count().collect())
    for feed, lines in deliveries.items():
        if (
            missing_count := lines.count()
            - database.table(feed.table).read().count()
            - rejected_counts.get(feed.name, 0)
        ):
            raise RuntimeError(
                f"{missing_count} lines of the feed {feed.name} were neither loaded nor quarantined"
            )
    return quarantine
