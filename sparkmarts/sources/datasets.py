"""Input datasets and their explicit schemas. Each is stored as ``<name>.parquet`` in a data directory."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from sparkmarts.filesystem import Folder

# The built-in queries use this timestamp as the current time so that their results are reproducible.
AS_OF = datetime(2025, 12, 14)

UINT64 = "decimal(20,0)"
PRICE_TYPE = "decimal(18,4)"


def build_schema_ddl(columns: dict[str, str]) -> str:
    """Build a DDL schema string from column names and types."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


@dataclass(frozen=True)
class Dataset:
    """A Parquet dataset with an explicit schema, which avoids a schema inference job on read."""

    name: str
    columns: dict[str, str]

    @property
    def schema(self) -> str:
        return build_schema_ddl(self.columns)

    def path(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.path(data_dir))


def _numbered_columns(prefix: str, data_type: str) -> dict[str, str]:
    return {f"{prefix}_{number}": data_type for number in range(1, 6)}


# Text files stored as a table, one row per line. A higher file_id means the file arrived later.
LINE_COLUMNS = {"file_id": "bigint", "line_no": "bigint", "line": "string"}

TITLE_FIELDS = (
    "show_id",
    "type",
    "title",
    "director",
    "cast_list",
    "country",
    "date_added",
    "release_year",
    "rating",
    "duration",
    "listed_in",
    "description",
)

# Payload columns of a feed record, excluding its creation timestamp.
PAYLOAD_COLUMNS = (
    _numbered_columns("int", UINT64)
    | _numbered_columns("str", "string")
    | _numbered_columns("dt", "timestamp_ntz")
    | _numbered_columns("uuid", "string")
)

CORPUS_LINES = Dataset("corpus_lines", LINE_COLUMNS)
TITLE_CSV_LINES = Dataset("title_csv_lines", LINE_COLUMNS)
PRICE_CSV_LINES = Dataset("price_csv_lines", LINE_COLUMNS)
TITLES_STAGING = Dataset("titles_staging", dict.fromkeys(TITLE_FIELDS, "string"))
STOCK_PRICES = Dataset(
    "stock_prices",
    {
        "date": "date",
        "open": PRICE_TYPE,
        "high": PRICE_TYPE,
        "low": PRICE_TYPE,
        "close": PRICE_TYPE,
        "volume": "bigint",
        "name": "string",
    },
)
PERSONS = Dataset(
    "persons",
    {
        "id": UINT64,
        "region": "string",
        "date_birth": "date",
        "gender": "smallint",
        "is_marital": "smallint",
        "dt_create": "timestamp_ntz",
    },
)
METRIC_SAMPLES = Dataset(
    "metric_samples",
    {
        "int_val": "int",
        "uuid_val": "string",
        "dt_val": "timestamp_ntz",
        "str_val": "string",
    },
)
CONTRACT_COPIES = Dataset(
    "contract_copies",
    {
        "contractid": "bigint",
        "userid": "bigint",
        "ts": "timestamp_ntz",
        "host": "string",
    },
)
INGEST_ROWS = Dataset(
    "ingest_rows",
    {
        "batch_id": "bigint",
        "feed": "string",
        "dt_create": "timestamp_ntz",
        **PAYLOAD_COLUMNS,
    },
)
QUERY_LOG = Dataset(
    "query_log",
    {
        "query_id": "string",
        "event_time": "timestamp_ntz",
        "type": "string",
        "query": "string",
        "query_duration_ms": "bigint",
        "memory_usage": "bigint",
        "read_rows": "bigint",
        "read_bytes": "bigint",
    },
)
TABLE_FILES = Dataset(
    "table_files",
    {
        "file_id": "bigint",
        "db_name": "string",
        "table_name": "string",
        "month_key": "int",
        "active": "smallint",
        "rows_cnt": "bigint",
        "compressed_bytes": "bigint",
        "uncompressed_bytes": "bigint",
        "index_bytes": "bigint",
        "min_date": "date",
        "max_date": "date",
        "merged_into": "bigint",
    },
)

ALL_DATASETS = (
    CORPUS_LINES,
    TITLES_STAGING,
    TITLE_CSV_LINES,
    STOCK_PRICES,
    PRICE_CSV_LINES,
    PERSONS,
    METRIC_SAMPLES,
    CONTRACT_COPIES,
    INGEST_ROWS,
    QUERY_LOG,
    TABLE_FILES,
)


def register_views(spark: SparkSession, data_dir: str) -> None:
    """Register each dataset present in ``data_dir`` as a temporary view of the same name."""
    for dataset in ALL_DATASETS:
        if Folder(spark, dataset.path(data_dir)).exists():
            dataset.read(spark, data_dir).createOrReplaceTempView(dataset.name)
