"""File source configuration: landing paths and how they are grouped into streams."""

import posixpath
import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tierforge.filesystem import FILE_STREAM_OPTIONS
from tierforge.functions.basic import digest

FORMATS = ("parquet", "csv", "json", "delta")
# These two columns are available to column rules and expectations, but are not written to bronze.
SOURCE_FILE = "_source_file"
FLOW_NUMBER = "_flow_number"
# Name of the single flow used when all paths share a parent directory.
SHARED_FLOW = "landing"
# Spark file source options that control file selection and line splitting. Parser options would have no effect here.
FILE_OPTIONS = (
    "maxFilesPerTrigger",
    "maxBytesPerTrigger",
    "latestFirst",
    "pathGlobFilter",
    "ignoreMissingFiles",
    "ignoreCorruptFiles",
    "lineSep",
)


class Flow(NamedTuple):
    """A stream over ``folders`` in the same ``parent`` directory, checkpointed under its ``name``."""

    number: int
    name: str
    parent: str
    folders: tuple[str, ...]

    @property
    def glob(self) -> str:
        """Glob matching only this flow's folders. Unlike a plain path, it does not require them to exist yet."""
        return posixpath.join(
            escape_glob(self.parent),
            "{" + ",".join(map(escape_glob, self.folders)) + "}",
        )

    @property
    def read_path(self) -> str:
        return (
            self.parent
            if len(self.folders) > 1
            else posixpath.join(self.parent, self.folders[0])
        )


@dataclass(frozen=True)
class FileSource:
    """A source of landing files, discovered recursively under ``paths``.

    With ``infer_schema``, ``hints`` override the inferred types; without it, they define the full schema.
    If ``header`` is set, CSV files start with a header and fields are matched by name instead of by position.
    ``captured`` means that a collector delivers the CSV or JSON lines as Parquet records, whose other columns
    are retained in bronze. Captured CSV fields are always matched by position.
    ``options`` accepts the ``FILE_OPTIONS`` and, for CSV, ``sep``.
    """

    paths: tuple[str, ...]
    format: str = "parquet"
    hints: StructType = field(default_factory=StructType)
    infer_schema: bool = True
    header: bool = True
    captured: bool = False
    options: Mapping[str, str] = field(default_factory=dict)

    @property
    def location(self) -> str:
        return ",".join(self.paths)

    @property
    def separator(self) -> str:
        return self.options.get("sep", ",")

    def problems(self) -> list[str]:
        checks = {
            "has no source path": not self.paths,
            f"has the unknown format '{self.format}'": self.format not in FORMATS,
            "can capture only CSV and JSON lines": self.captured
            and self.format not in ("csv", "json"),
            "needs hints, as its schema is not inferred": not (
                self.infer_schema or len(self.hints)
            ),
            "needs a separator of one character other than a quote": len(self.separator)
            != 1
            or self.separator == '"',
        }
        supported_options = (
            (*FILE_OPTIONS, "sep") if self.format == "csv" else FILE_OPTIONS
        )
        for name in self.options if self.format != "delta" else ():
            checks[f"cannot honour the option '{name}'"] = name not in supported_options
        return [message for message, failed in checks.items() if failed]

    def flows(self) -> list[Flow]:
        """Return one shared flow if all paths have the same parent, otherwise one flow per path.

        Delta paths never share a flow. Paths nested under another path are skipped to avoid reading files twice.
        """
        paths = list(dict.fromkeys(path.rstrip("/") for path in self.paths))
        split_paths = [
            posixpath.split(path)
            for path in paths
            if not any(path.startswith(f"{other}/") for other in paths)
        ]
        parents = {parent for parent, _ in split_paths}
        if len(parents) == 1 and (self.format != "delta" or len(split_paths) == 1):
            return [
                Flow(
                    0,
                    SHARED_FLOW,
                    parents.pop(),
                    tuple(sorted(folder for _, folder in split_paths)),
                )
            ]
        return [
            Flow(index, f"landing-{digest([parent, folder])}", parent, (folder,))
            for index, (parent, folder) in enumerate(split_paths)
        ]


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a Parquet file or directory as a stream, leaving its columns unchanged."""
    (flow,) = FileSource((path,)).flows()
    return (
        spark.readStream.options(**FILE_STREAM_OPTIONS)
        .schema(schema)
        .parquet(flow.glob)
    )


def escape_glob(path: str) -> str:
    return re.sub(r"([\\*?\[\]{},])", r"\\\1", path)
