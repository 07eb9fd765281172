"""Input schema validation, so that a job fails with a clear message before it writes anything."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructType

from waymarts.errors import InputError


def get_field_type(schema: StructType, path: str) -> DataType | None:
    """Return the type of a column or nested field such as ``event.datetime``, or None if absent."""
    current_type: DataType = schema
    for name in path.split("."):
        if not isinstance(current_type, StructType) or name not in current_type.names:
            return None
        current_type = current_type[name].dataType
    return current_type


def require_columns(
    rows: DataFrame, field_paths: Iterable[str], source_name: str
) -> None:
    """Raise an :class:`InputError` listing any missing columns or nested fields."""
    missing = [
        path for path in field_paths if get_field_type(rows.schema, path) is None
    ]
    if missing:
        raise InputError(f"missing from {source_name}: {', '.join(missing)}")
