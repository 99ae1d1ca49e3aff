"""Source tables, change feeds and the load schedule shared by the jobs."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from datetime import datetime
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tierforge.functions.basic import instant
from tierforge.functions.text_values import TIMESTAMP_SECONDS_PATTERN
from tierforge.jobs.replay import LandingReplay
from tierforge.operators.changes import ChangeSpec, get_current_rows
from tierforge.operators.columns import LOAD_COLUMNS, SYSTEM_COLUMNS
from tierforge.operators.history import END_AT, START_AT
from tierforge.plans.layers import BronzeLayer, SilverLayer
from tierforge.sources.files import FileSource, stream_parquet
from tierforge.sources.hints import schema_hints
from tierforge.sources.landing import LINE, filter_captured_lines

# Data is loaded at the end of each quarter: run 1 loads Q1 and run 2 loads Q2.
FIRST_QUARTER_END = datetime(2024, 4, 1)
SECOND_QUARTER_END = datetime(2024, 7, 1)
RUNS = (1, 2)

SYSTEM_TYPES = {
    name: data_type.simpleString() for name, data_type in SYSTEM_COLUMNS.items()
}
LANDING_TYPES = {"file_path": "string", "landed_at": "timestamp_ntz"}
VERSION_VALIDITY_COLUMNS = (
    f"{START_AT}.__timestamp AS start_at",
    f"{START_AT}.__sequence_number AS start_sequence",
    f"{END_AT}.__timestamp AS end_at",
    f"{END_AT}.__sequence_number AS end_sequence",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_bundled_config(name: str) -> str:
    """Return the text of a JSON config bundled with the jobs package."""
    return (resources.files(__package__) / "configs" / f"{name}.json").read_text(
        encoding="utf-8"
    )


def is_new_in_run(run_number: int, time_column: str = "landed_at") -> Column:
    """Return a predicate matching the rows that first become available in the given run."""
    in_first_quarter = F.col(time_column) < instant(FIRST_QUARTER_END)
    return in_first_quarter if run_number == RUNS[0] else ~in_first_quarter


def filter_landed_by_run(run_number: int, df: DataFrame) -> DataFrame:
    """Return the rows that have landed by the start of the given run."""
    return df.filter(is_new_in_run(run_number)) if run_number == RUNS[0] else df


def landing_month() -> Column:
    return F.trunc(F.to_date("landed_at"), "month")


def drop_ingestion_metadata(df: DataFrame) -> DataFrame:
    """Drop the landing and load metadata columns."""
    return df.drop(*LANDING_TYPES, *LOAD_COLUMNS)


@dataclass(frozen=True)
class Feed:
    """A change feed, recorded in ``table`` with each row's source file and landing time."""

    name: str
    table: str
    keys: tuple[str, ...]
    types: Mapping[str, str]

    @property
    def bronze_name(self) -> str:
        return f"{self.name}_bronze"

    @property
    def silver_name(self) -> str:
        return f"{self.name}_silver"

    @property
    def hints(self) -> StructType:
        return schema_hints(
            {"row_id": "bigint", **self.types, **SYSTEM_TYPES, **LANDING_TYPES}
        )

    @property
    def changes(self) -> ChangeSpec:
        return ChangeSpec(
            self.keys,
            ("__timestamp", "__sequence_number"),
            ("row_id",),
            "__operation_type = 'D'",
        )

    def path(self, data_dir: str) -> str:
        return table_path(data_dir, self.table)

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return spark.read.schema(self.hints).parquet(self.path(data_dir))

    def stream(self, spark: SparkSession, path: str) -> DataFrame:
        return stream_parquet(spark, path, self.hints)

    def current(
        self, spark: SparkSession, data_dir: str, run_number: int = RUNS[-1]
    ) -> DataFrame:
        """Compute the state of the feed's upserted silver table after the given run, without writing it."""
        return get_current_rows(
            filter_landed_by_run(run_number, self.read(spark, data_dir)), self.changes
        )

    def bronze(self, *paths: str, **options) -> BronzeLayer:
        """Return a bronze layer that reads the feed's files with its declared schema."""
        source = FileSource(paths, hints=self.hints, infer_schema=False)
        return replace(BronzeLayer(self.bronze_name, source), **options)

    def silver(self, mode: str, **options) -> SilverLayer:
        return replace(
            SilverLayer(self.silver_name, self.bronze_name, mode, self.changes),
            **options,
        )


ITEMS = Feed(
    "items",
    "order_item_changes",
    keys=("order_id", "item_no"),
    types={
        "order_id": "bigint",
        "item_no": "int",
        "material_id": "bigint",
        "plant": "string",
        "quantity": "decimal(13,3)",
        "net_value": "decimal(15,2)",
        "currency": "string",
        "delivery_date": "string",
        "item_status": "string",
        "deletion_flag": "string",
        "item_text": "string",
    },
)
ORDERS = Feed(
    "orders",
    "order_changes",
    keys=("order_id",),
    types={
        "order_id": "bigint",
        "customer_id": "bigint",
        "sales_org": "string",
        "order_type": "string",
        "order_date": "date",
        "order_status": "string",
    },
)
MATERIALS = Feed(
    "materials",
    "material_changes",
    keys=("material_id",),
    types={
        "material_id": "bigint",
        "parent_id": "bigint",
        "material_group": "string",
        "description": "string",
        "standard_price": "decimal(13,2)",
        "last_counted": "date",
    },
)
FEEDS = (ITEMS, ORDERS, MATERIALS)

# The text feeds specify timestamps with no "T" separator or fractional seconds, so any other format is malformed.
TIMESTAMP_PATTERNS = {"__timestamp": TIMESTAMP_SECONDS_PATTERN}
# Schema of the postings CSV feed, in field order. Document numbers are unsigned and have at most 18 digits.
POSTING_HINTS = schema_hints(
    {
        "doc_no": "bigint",
        "account": "string",
        "posting_date": "date",
        "amount": "decimal(15,2)",
        "memo": "string",
        "__timestamp": "timestamp_ntz",
        "__operation_type": "string",
    },
    patterns={"doc_no": "[0-9]{1,18}", **TIMESTAMP_PATTERNS},
)
# Schema of the business partners JSON feed.
PARTNER_TYPES = {
    "partner_id": "bigint",
    "name": "string",
    "country": "string",
    "credit_limit": "double",
    "blocked": "boolean",
    "/EXT/RATING": "int",
}
PARTNER_HINTS = schema_hints(PARTNER_TYPES | SYSTEM_TYPES, TIMESTAMP_PATTERNS)


def land_files_by_quarter(
    spark: SparkSession, data_dir: str, feed: Feed
) -> Iterator[tuple[int, str]]:
    """Land a feed's files quarter by quarter, yielding the run number and landing folder after each quarter."""
    delivery_run = F.when(is_new_in_run(RUNS[0]), RUNS[0]).otherwise(RUNS[1])
    replay = LandingReplay(read_table(spark, data_dir, feed.table), delivery_run)
    for run_number in RUNS:
        replay.deliver(run_number)
        yield run_number, replay.root


def land_files_by_month(recorded_df: DataFrame) -> Iterator[DataFrame]:
    """Land a feed's files month by month, yielding a stream over them after each month (once for an empty feed)."""
    replay = LandingReplay(recorded_df, landing_month())
    for month in replay.pending() or [None]:
        replay.deliver(month)
        yield stream_parquet(
            recorded_df.sparkSession,
            replay.root,
            drop_ingestion_metadata(recorded_df).schema,
        )


def read_recorded_lines(
    spark: SparkSession, data_dir: str, extension: str
) -> DataFrame:
    """Read the recorded lines of the CSV or JSON source files, excluding CSV headers."""
    return filter_captured_lines(
        read_table(spark, data_dir, "landing_lines"),
        extension,
        has_header=extension == "csv",
    )


def land_text_files(
    spark: SparkSession, data_dir: str, extension: str, root: str | None = None
) -> str:
    """Land the recorded CSV or JSON lines as text files, and return the landing folder.

    CSV headers are omitted because a large file is split into several part files.
    """
    replay = LandingReplay(
        read_recorded_lines(spark, data_dir, extension),
        keep_files=True,
        text_column=LINE,
        root=root,
    )
    replay.deliver()
    return replay.root


def prepare_text_source(
    spark: SparkSession, data_dir: str, extension: str
) -> FileSource:
    """Land the postings as CSV files or the partners as JSON files, and return the source that reads them."""
    hints = {"csv": POSTING_HINTS, "json": PARTNER_HINTS}[extension]
    landing_dir = land_text_files(spark, data_dir, extension)
    return FileSource(
        (landing_dir,),
        extension,
        hints,
        infer_schema=False,
        header=False,
        options={"lineSep": "\n"},
    )


def captured_partner_source(data_dir: str) -> FileSource:
    """Return a source for the partner feed's raw captured lines, each with an ID and a landing time."""
    path = table_path(data_dir, "landing_lines")
    return FileSource((path,), "json", PARTNER_HINTS, infer_schema=False, captured=True)
