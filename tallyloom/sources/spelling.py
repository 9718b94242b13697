"""Normalize camelCase and abbreviated column names in source exports."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import DataType, StructField, StructType

from tallyloom.sources.schemas import SCHEMAS

# Per table, maps the aliases used in exports to the declared column and nested field names.
COLUMN_ALIASES = {
    "match_events": {"event": "event_type", "en_position": "end_position"},
    "match_sheets": {
        "date": "match_date",
        "status": "match_status",
        "minute": "sub_minute",
    },
    "players": {"role": "player_role"},
    "sensor_readings": {"time": "unix_time"},
}
# Per table, SQL defaults for columns that one-off or single-site exports may omit.
OPTIONAL_COLUMNS = {
    "match_events": {"delivery_date": "CAST(NULL AS DATE)"},
    "sensor_readings": {"site_id": "0L"},
}


def normalize_column_names(df: DataFrame, table: str) -> DataFrame:
    """Convert column and nested field names to snake_case, resolve aliases and add defaults.

    A DataFrame that already uses the declared names is returned unchanged, so that defaults
    don't mask a missing column.
    """
    schema = _normalize_field_names(df.schema, COLUMN_ALIASES.get(table, {}))
    if not (set(schema.names) - set(df.columns)) & set(SCHEMAS[table].names):
        return df
    columns = (
        df[i].cast(field.dataType).alias(field.name) for i, field in enumerate(schema)
    )
    defaults = OPTIONAL_COLUMNS.get(table, {})
    default_columns = (
        expr(defaults[name]).alias(name)
        for name in defaults
        if name not in schema.names
    )
    return df.select(*columns, *default_columns)


def _normalize_field_names(data_type: DataType, aliases: Mapping[str, str]) -> DataType:
    if not isinstance(data_type, StructType):
        return data_type
    fields = []
    for field in data_type:
        snake_case = re.sub("(?<=[a-z0-9])(?=[A-Z])", "_", field.name).lower()
        name = aliases.get(snake_case, snake_case)
        field_type = _normalize_field_names(field.dataType, aliases)
        fields.append(
            StructField(field.name if name in data_type.names else name, field_type)
        )
    return StructType(fields)
