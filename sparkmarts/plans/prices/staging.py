"""Parse raw price CSV lines into typed rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import trim

from sparkmarts.functions.dates import parse_iso_date
from sparkmarts.functions.text import cast_matching
from sparkmarts.operators.aggregates import max_row_per_group
from sparkmarts.operators.filters import keep_non_blank
from sparkmarts.operators.reshape import with_non_null_column
from sparkmarts.sources.csv import CsvFormat
from sparkmarts.sources.datasets import PRICE_TYPE, STOCK_PRICES

PRICE_CSV = CsvFormat(tuple(STOCK_PRICES.columns), quote=None, exact_width=True)

DAY_KEY = ["name", "date"]
PRICE_COLUMNS = ("open", "high", "low", "close")
PRICE_SCALE = 4

# Match only prices and volumes that can be cast without rounding or overflow.
PRICE_PATTERN = r"-?[0-9]{1,14}(?:\.[0-9]{1,4})?"
VOLUME_PATTERN = "[0-9]{1,18}"


def type_prices(staging: DataFrame) -> DataFrame:
    """Cast the seven CSV string columns of a batch or streaming DataFrame, leaving other columns unchanged.

    Rows with an invalid date or a blank name are dropped, which also removes headers. Other invalid values become null.
    """
    typed_columns = {
        column: cast_matching(trim(column), PRICE_PATTERN, PRICE_TYPE)
        for column in PRICE_COLUMNS
    }
    typed_columns |= {
        "volume": cast_matching(trim("volume"), VOLUME_PATTERN, "bigint"),
        "name": trim("name"),
    }
    return with_non_null_column(
        keep_non_blank(staging, "name"), "date", parse_iso_date(trim("date"))
    ).withColumns(typed_columns)


def get_latest_daily_prices(lines: DataFrame) -> DataFrame:
    """Parse numbered CSV lines (batch or streaming) and return the latest record per company and date."""
    latest = max_row_per_group(
        type_prices(PRICE_CSV.parse(lines)), DAY_KEY, ["file_id", "line_no"]
    )
    return latest.select(*STOCK_PRICES.columns)
