"""Format-specific readers that stream a source's landing files and decode each batch into the bronze schema."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from functools import cached_property, reduce
from itertools import batched

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameReader, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tierforge.filesystem import FILE_STREAM_OPTIONS, FileSystem
from tierforge.operators.lookups import join_lookup
from tierforge.session import (
    create_local_dataframe,
    repartition_small_scan,
    clone_session,
)
from tierforge.sources.decoding import (
    decode_csv,
    decode_json,
    decode_typed,
    header_layout,
)
from tierforge.sources.files import SOURCE_FILE, FileSource, Flow, escape_glob
from tierforge.sources.hints import bronze_schema
from tierforge.sources.inference import (
    StoredSchema,
    profile_json,
    schema_from_headers,
    schema_from_profile,
)
from tierforge.tables.scratch import materialize

LINE = "line_text"
# Schema of the records that a collector writes for captured text file lines.
CAPTURED_LINES_SCHEMA = f"line_id bigint, file_path string, line_no int, {LINE} string, landed_at timestamp_ntz"
# Parquet files are read by explicit path, so cap the batch size. Later batches in the same run process the rest.
FILES_PER_BATCH = 50_000
_FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


class LandingReader(ABC):
    """Base reader for a file source, scoped to one run. ``schema`` is the bronze schema shared by all its flows."""

    def __init__(
        self, spark: SparkSession, source: FileSource, schema_store: StoredSchema
    ):
        self._spark = spark
        self._source = source
        self._options = {**FILE_STREAM_OPTIONS, **source.options}
        self.schema = self._resolve_schema(schema_store)

    @abstractmethod
    def stream(self, flow: Flow) -> DataFrame:
        """Return the flow's raw records as a streaming DataFrame."""

    def decode(self, batch: DataFrame) -> DataFrame:
        """Decode a batch of raw records into ``schema``, plus ``SOURCE_FILE`` and any rescued data."""
        return decode_typed(batch, self.schema, keep=[SOURCE_FILE])

    def _infer(self) -> StructType | None:
        """Infer the schema from existing files. Only called when at least one source path exists."""
        return None

    def _resolve_schema(self, schema_store: StoredSchema) -> StructType:
        hints = self._source.hints
        if not self._source.infer_schema:
            return bronze_schema(StructType(), hints)
        if saved_schema := schema_store.load():
            return saved_schema
        inferred_schema = self._infer() if self._present_paths else None
        schema = bronze_schema(inferred_schema or StructType(), hints)
        if inferred_schema:
            schema_store.save(schema)
        return schema

    @cached_property
    def _present_paths(self) -> list[str]:
        return [
            escape_glob(path)
            for path in self._source.paths
            if FileSystem(self._spark, path).exists(path)
        ]


class TextLandingReader(LandingReader):
    """Reader for CSV and JSON files. Parses line by line so that a malformed line cannot affect others."""

    def stream(self, flow: Flow) -> DataFrame:
        return self._lines(self._spark.readStream, flow.glob)

    def decode(self, batch: DataFrame) -> DataFrame:
        if self._source.format == "csv":
            return decode_csv(
                repartition_small_scan(batch),
                LINE,
                self.schema,
                separator=self._source.separator,
            )
        return decode_json(repartition_small_scan(batch), LINE, self.schema)

    def _infer(self) -> StructType | None:
        if self._source.format == "csv":
            return None
        lines_df = repartition_small_scan(
            self._lines(self._spark.read, self._present_paths)
        )
        return schema_from_profile(
            profile_json(lines_df, LINE, StructType()), StructType()
        )

    def _lines(
        self, reader: DataFrameReader | DataStreamReader, paths: str | list[str]
    ) -> DataFrame:
        source = self._source
        reader = reader.options(**self._options)
        if source.captured:
            records_df = _with_source_file(
                reader.format("parquet").schema(CAPTURED_LINES_SCHEMA).load(paths)
            )
            return filter_captured_lines(
                records_df,
                source.format,
                has_header=source.format == "csv" and source.header,
            )
        return _with_source_file(
            reader.format("text").schema(f"{LINE} string").load(paths)
        )


class HeaderCsvLandingReader(TextLandingReader):
    """Reader for CSV files with headers. Each file may have a different column order or additional columns."""

    def decode(self, batch: DataFrame) -> DataFrame:
        lines_df = batch.withColumn("_number", F.monotonically_increasing_id())
        layout = header_layout(F.col(LINE), self.schema, self._source.separator).alias(
            "_layout"
        )
        # Materialize the headers so Spark has size statistics to decide whether to broadcast them.
        headers_df = materialize(
            _get_first_lines(lines_df).select(SOURCE_FILE, "_header_number", layout)
        )
        records_df = join_lookup(lines_df, headers_df, [SOURCE_FILE]).filter(
            "_number IS DISTINCT FROM _header_number"
        )
        decoded_df = decode_csv(
            records_df, LINE, self.schema, F.col("_layout"), self._source.separator
        )
        return decoded_df.drop("_block", "_number", "_header_number", "_layout")

    def _infer(self) -> StructType | None:
        lines_df = self._lines(self._spark.read, self._present_paths).filter(
            "_block = 0"
        )
        headers_df = _get_first_lines(
            lines_df.withColumn("_number", F.monotonically_increasing_id())
        )
        return schema_from_headers(headers_df, LINE, self._source.separator)

    def _lines(
        self, reader: DataFrameReader | DataStreamReader, paths: str | list[str]
    ) -> DataFrame:
        lines_df = (
            reader.options(**self._options)
            .format("text")
            .schema(f"{LINE} string")
            .load(paths)
        )
        metadata_exprs = (
            f"_metadata.file_path AS {SOURCE_FILE}",
            "_metadata.file_block_start AS _block",
        )
        # Skip blank lines, as Spark's CSV reader does, so they are not treated as headers or records.
        return lines_df.selectExpr(LINE, *metadata_exprs).filter(F.trim(LINE) != "")


class FixedSchemaParquetLandingReader(LandingReader):
    """Reader for Parquet files known to match the schema hints. Does not read footers up front."""

    def stream(self, flow: Flow) -> DataFrame:
        return _with_source_file(
            self._spark.readStream.options(**self._options)
            .schema(self.schema)
            .parquet(flow.glob)
        )


class EvolvingParquetLandingReader(LandingReader):
    """Reader for Parquet files with schema evolution: added columns, or changes to a column's type or casing.

    The stream lists the new files, and only their footers are read, in Spark tasks. A single scan cannot read
    files with conflicting column types, so such a batch is split into groups with compatible schemas.
    """

    def stream(self, flow: Flow) -> DataFrame:
        has_rate_limit = any(
            name.lower().endswith("pertrigger") for name in self._options
        )
        reader = (
            self._spark.readStream.format("binaryFile")
            .schema(_FILE_LISTING_SCHEMA)
            .options(**self._options)
        )
        reader = (
            reader
            if has_rate_limit
            else reader.option("maxFilesPerTrigger", FILES_PER_BATCH)
        )
        return reader.load(flow.glob).select("modificationTime", "path")

    def decode(self, batch: DataFrame) -> DataFrame:
        decoded_dfs = [
            self._decode_group(*group)
            for group in self._agreeing_groups(sorted(batch.collect()))
        ]
        if not decoded_dfs:
            return super().decode(
                create_local_dataframe(self._spark, [], f"{SOURCE_FILE} string")
            )
        return reduce(DataFrame.unionByName, decoded_dfs)

    def _infer(self) -> StructType | None:
        listing_df = (
            self._spark.read.format("binaryFile")
            .options(**self._options)
            .load(self._present_paths)
        )
        file_batches = batched(
            listing_df.select("modificationTime", "path").toLocalIterator(True),
            FILES_PER_BATCH,
        )
        groups = (
            group
            for files in file_batches
            for group in self._agreeing_groups(sorted(files))
        )
        return StructType([field for _, df in groups for field in df.schema])

    @cached_property
    def _exact(self) -> SparkSession:
        return clone_session(self._spark, {"spark.sql.caseSensitive": "true"})

    def _agreeing_groups(self, files: list[Row]) -> list[tuple[list[str], DataFrame]]:
        """Recursively bisect ``files``, sorted by modification time, into groups with compatible schemas.

        A column's type changes at a point in time, so bisecting quickly separates conflicting files.
        """
        if not (paths := [escape_glob(file.path) for file in files]):
            return []
        df = _try_read_merged_schema(
            lambda: self._exact.read.parquet(*paths, mergeSchema=len(paths) > 1)
        )
        if df is None:
            return self._agreeing_groups(
                files[: len(files) // 2]
            ) + self._agreeing_groups(files[len(files) // 2 :])
        return [(paths, df)]

    def _decode_group(self, paths: list[str], df: DataFrame) -> DataFrame:
        if len({name.lower() for name in df.columns}) == len(df.columns):
            return super().decode(
                _with_source_file(self._spark.read.schema(df.schema).parquet(*paths))
            )
        # Rows must be materialized to move back to the main session, where the layer's rules are case-insensitive.
        return materialize(super().decode(_with_source_file(df)), reader=self._spark)


class DeltaLandingReader(LandingReader):
    """Reader for a Delta table. Requires the Delta Lake connector on the cluster."""

    def stream(self, flow: Flow) -> DataFrame:
        df = (
            self._spark.readStream.format("delta")
            .options(**self._source.options)
            .load(flow.read_path)
        )
        return df.withColumn(SOURCE_FILE, F.lit(flow.read_path))

    def _infer(self) -> StructType | None:
        return self._spark.read.format("delta").load(self._present_paths[0]).schema


def create_landing_reader(
    spark: SparkSession, source: FileSource, schema_store: StoredSchema
) -> LandingReader:
    if source.format == "csv" and source.header and not source.captured:
        return HeaderCsvLandingReader(spark, source, schema_store)
    if source.format == "parquet":
        return (
            EvolvingParquetLandingReader
            if source.infer_schema
            else FixedSchemaParquetLandingReader
        )(spark, source, schema_store)
    return (DeltaLandingReader if source.format == "delta" else TextLandingReader)(
        spark, source, schema_store
    )


def filter_captured_lines(
    records_df: DataFrame, extension: str, has_header: bool = False
) -> DataFrame:
    """Return the captured lines from files ending in ``extension``, dropping headers if ``has_header`` is set."""
    lines_df = records_df.filter(F.col("file_path").endswith(f".{extension}"))
    return lines_df.filter(F.col("line_no") != 1) if has_header else lines_df


def _get_first_lines(lines_df: DataFrame) -> DataFrame:
    """Return each file's first line and its row ID. IDs are deterministic when a task re-reads its blocks."""
    first_line = F.min(
        F.struct("_block", F.col("_number").alias("_header_number"), LINE)
    ).alias("first")
    return lines_df.groupBy(SOURCE_FILE).agg(first_line).select(SOURCE_FILE, "first.*")


def _try_read_merged_schema[Result](read: Callable[[], Result]) -> Result | None:
    try:
        return read()
    except Py4JJavaError as error:
        if "CANNOT_MERGE_SCHEMAS" not in str(error):
            raise
        return None


def _with_source_file(df: DataFrame) -> DataFrame:
    return df.select("*", F.col("_metadata.file_path").alias(SOURCE_FILE))
