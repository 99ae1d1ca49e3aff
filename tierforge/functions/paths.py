"""Naming conventions for landing folders and config files."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from tierforge.functions.text_values import parse_text

CONFIG_FOLDER = "configs"
CONFIG_TIMESTAMP_FORMAT = "%Y%m%d_%H%M%S"
_CONFIG_TIMESTAMP_PATTERN = r"_([0-9]{8}_[0-9]{6})_config\.json\z"


def decode_path(uri: Column) -> Column:
    """Decode percent-encoding, as used in ``_metadata.file_path`` and partition folders, preserving plus signs."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def escape_path(path: Column) -> Column:
    """Escape a path built from data values to make it portable across file systems and prevent path traversal.

    Ordinary paths are unchanged. Special characters and leading dots and underscores are percent-encoded, and path
    segments that are too long are split into subfolders, marked by ``~/~``.
    """
    escaped_path = F.regexp_replace(F.url_encode(path), "(?<!^|%2F)%2F(?!$)", "/")
    for pattern, replacement in (
        (r"\*", "%2A"),
        (r"(?<=^|/)\.", "%2E"),
        ("(?<=^|/)_", "%5F"),
        ("[^/]{200}(?=[^/])", "$0~/~"),
    ):
        escaped_path = F.regexp_replace(escaped_path, pattern, replacement)
    return escaped_path


def unescape_path(escaped_path: Column) -> Column:
    """Reverse ``escape_path``. A path that cannot be decoded is returned unchanged."""
    return F.coalesce(
        F.try_url_decode(F.replace(escaped_path, F.lit("~/~"))), escaped_path
    )


def parent_folder(path: Column) -> Column:
    """Return the parent folder of ``path``, ignoring trailing slashes."""
    return F.regexp_replace(F.rtrim(path, F.lit("/")), r"/?[^/]*\z", "")


def file_name(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def table_folder(read_path: Column) -> Column:
    """Return a source table's root folder, given that folder or its ``initial`` or ``delta`` subfolder."""
    return F.regexp_replace(F.rtrim(read_path, F.lit("/")), r"/(initial|delta)\z", "")


def archive_folder(read_path: Column) -> Column:
    """Return the archive folder for ingested files. It is outside the table's folder, so recursive reads skip it."""
    folder = table_folder(read_path)
    return F.concat(
        F.regexp_replace(folder, r"[^/]*\z", ""),
        F.lit("_archive/"),
        file_name(folder),
        F.lit("/"),
    )


def config_path(timestamp: Column | datetime) -> Column:
    """Build the config file path from a row's ``pipeline_id`` and ``environment`` and the given ``timestamp``."""
    if isinstance(timestamp, datetime):
        timestamp = F.lit(timestamp.strftime(CONFIG_TIMESTAMP_FORMAT))
    path_template = f"{CONFIG_FOLDER}/%s/%s_%s_%s_config.json"
    return F.format_string(
        path_template, "pipeline_id", "pipeline_id", "environment", timestamp
    )


def extract_config_timestamp(path: Column) -> Column:
    """Extract the ``yyyyMMdd_HHmmss`` part of a config file name, or an empty string if it is missing."""
    return F.regexp_extract(path, _CONFIG_TIMESTAMP_PATTERN, 1)


def config_time(path: Column) -> Column:
    """Parse the timestamp in a config file name, returning null if it is missing or invalid."""
    timestamp_str = F.regexp_replace(
        extract_config_timestamp(path),
        r"(....)(..)(..)_(..)(..)(..)",
        "$1-$2-$3 $4:$5:$6",
    )
    return parse_text(timestamp_str, TimestampNTZType())
