"""Schema definitions and schema validation for the input tables."""

from __future__ import annotations

from collections.abc import Collection, Iterator

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


class SchemaError(ValueError):
    """Raised when an input lacks a required column or has a type that can't be safely upcast."""


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_TEXT = StringType()
_POSITION_SCHEMA = _struct(x=_INT, y=_INT)
_SUBSTITUTION_SCHEMA = _struct(player_in=_LONG, player_out=_LONG, sub_minute=_INT)
_TEAM_DATA_SCHEMA = _struct(
    team=_TEXT,
    coach_id=_LONG,
    lineup=ArrayType(_LONG),
    bench=ArrayType(_LONG),
    substitution1=_SUBSTITUTION_SCHEMA,
    substitution2=_SUBSTITUTION_SCHEMA,
    substitution3=_SUBSTITUTION_SCHEMA,
)

SCHEMAS = {
    "match_events": _struct(
        event_id=_LONG,
        match_id=_LONG,
        competition=_TEXT,
        season=_TEXT,
        home_team=_TEXT,
        away_team=_TEXT,
        event_type=_TEXT,
        sub_event=_TEXT,
        event_team=_TEXT,
        event_player_id=_LONG,
        event_period=_TEXT,
        event_time=_DOUBLE,
        tags=ArrayType(_TEXT),
        start_position=_POSITION_SCHEMA,
        end_position=_POSITION_SCHEMA,
        delivery_date=DateType(),
    ),
    "match_sheets": _struct(
        match_id=_LONG,
        competition=_TEXT,
        season=_TEXT,
        round_id=_LONG,
        game_week=_INT,
        match_date=DateType(),
        match_status=_TEXT,
        home_team_data=_TEAM_DATA_SCHEMA,
        away_team_data=_TEAM_DATA_SCHEMA,
    ),
    "players": _struct(
        player_id=_LONG,
        first_name=_TEXT,
        last_name=_TEXT,
        birth_area=_TEXT,
        player_role=_TEXT,
    ),
    "game_sales_lines": _struct(line_id=_LONG, file_name=_TEXT, line_text=_TEXT),
    "image_meta_lines": _struct(line_text=_TEXT),
    "image_files": _struct(file_name=_TEXT, file_bytes=BinaryType()),
    "image_bitmaps": _struct(origin=_TEXT, n_channels=_INT, pixel_data=BinaryType()),
    "sensor_readings": _struct(
        site_id=_LONG,
        unix_time=_LONG,
        temperature=_DOUBLE,
        humidity=_DOUBLE,
        wind_speed=_DOUBLE,
        power_tenants=_DOUBLE,
        power_maintenance=_DOUBLE,
        power_solar_panels=_DOUBLE,
        electricity_price=_DOUBLE,
    ),
}

# For each declared type, the source types that can be upcast to it without loss.
_UPCASTABLE_TYPES = {
    "int": {"tinyint", "smallint"},
    "bigint": {"tinyint", "smallint", "int"},
    "double": {"tinyint", "smallint", "int", "float"},
}


def enforce_schema(
    df: DataFrame, table: str, required: Collection[str] = ()
) -> DataFrame:
    """Validate ``df`` against the table's declared schema and upcast narrower numeric types.

    Raises a single ``SchemaError`` listing every mismatch. Extra columns are kept. Declared columns
    may be missing unless ``required``; only the queries that reference them will then fail.
    """
    columns_to_check = {*df.columns, *required}
    expected = StructType(
        [field for field in SCHEMAS[table] if field.name in columns_to_check]
    )
    errors = list(_find_schema_errors(df.schema, expected, table))
    if errors:
        raise SchemaError("; ".join(errors))
    target_schema = StructType(
        [
            expected[field.name] if field.name in expected.names else field
            for field in df.schema
        ]
    )
    return (
        df
        if target_schema.simpleString() == df.schema.simpleString()
        else df.to(target_schema)
    )


def _find_schema_errors(
    actual: DataType, expected: DataType, path: str
) -> Iterator[str]:
    if isinstance(expected, StructType) and isinstance(actual, StructType):
        for field in expected:
            field_path = f"{path}.{field.name}"
            if field.name in actual.names:
                yield from _find_schema_errors(
                    actual[field.name].dataType, field.dataType, field_path
                )
            else:
                yield f"{field_path} is missing"
    elif isinstance(expected, ArrayType) and isinstance(actual, ArrayType):
        yield from _find_schema_errors(
            actual.elementType, expected.elementType, f"{path}[]"
        )
    else:
        actual_type = actual.simpleString()
        expected_type = expected.simpleString()
        if actual_type != expected_type and actual_type not in _UPCASTABLE_TYPES.get(
            expected_type, ()
        ):
            yield f"{path} is {actual_type}, not {expected_type}"
