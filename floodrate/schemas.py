"""Input table schemas and schema validation."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

Schema = Mapping[str, DataType]

POLICIES: Schema = {
    "id": LongType(),
    "policyEffectiveDate": DateType(),
    "policyTerminationDate": DateType(),
    "cancellationDate": DateType(),
    "originalNBDate": DateType(),
    "propertyState": StringType(),
    "censusTract": StringType(),
    "reportedZipCode": StringType(),
    "reportedCity": StringType(),
    "latitude": DecimalType(4, 1),
    "longitude": DecimalType(4, 1),
    "occupancyType": IntegerType(),
    "primaryResidenceIndicator": BooleanType(),
    "originalConstructionDate": DateType(),
    "elevationDifference": IntegerType(),
    "rateMethod": StringType(),
    "subsidizedRateType": StringType(),
    "ratedFloodZone": StringType(),
    "basicBuildingRate": DecimalType(7, 3),
    "additionalBuildingRate": DecimalType(7, 3),
    "basicContentsRate": DecimalType(7, 3),
    "AdditionalContentsRate": DecimalType(7, 3),
    "totalBuildingInsuranceCoverage": LongType(),
    "totalContentsInsuranceCoverage": LongType(),
    "policyCost": LongType(),
}

POLICY_UPDATES: Schema = {
    "update_id": LongType(),
    "released_at": TimestampNTZType(),
    "received_at": TimestampNTZType(),
    "withdrawn": BooleanType(),
    **POLICIES,
}

POLICY_DICTIONARY: Schema = {"field_name": StringType(), "field_type": StringType()}
HTML_PAGES: Schema = {"source": StringType(), "html": StringType()}
MANIFESTS: Schema = {"manifest_id": LongType(), "body": StringType()}
REMOTE_FILES: Schema = {
    "url": StringType(),
    "http_status": IntegerType(),
    "content": BinaryType(),
}
LANDED_FILES: Schema = {
    "filename": StringType(),
    "content": BinaryType(),
    "modified_at": TimestampNTZType(),
}

# Types in the same family are treated as compatible.
_TYPE_FAMILIES = ((NumericType,), (DateType, TimestampType, TimestampNTZType))


class SchemaError(ValueError):
    """Raised when a required column is missing or has an incompatible type."""


def to_struct_type(schema: Schema) -> StructType:
    """Convert a schema mapping to a Spark ``StructType``."""
    return StructType(
        [StructField(name, data_type) for name, data_type in schema.items()]
    )


def require_columns(
    df: DataFrame, schema: Schema, columns: Iterable[str] | None = None
) -> DataFrame:
    """Validate ``columns`` (default: all) against ``schema`` and return ``df``, or raise listing every error."""
    actual_types = {field.name: field.dataType for field in df.schema}
    errors = []
    for name in dict.fromkeys(schema if columns is None else columns):
        if name not in actual_types:
            errors.append(f"required column {name} is missing")
        elif not _is_compatible_type(actual_types[name], schema[name]):
            errors.append(
                f"column {name} is {actual_types[name].simpleString()}, not {schema[name].simpleString()}"
            )
    if errors:
        raise SchemaError("; ".join(errors))
    return df


def _is_compatible_type(actual: DataType, expected: DataType) -> bool:
    family = next(
        (family for family in _TYPE_FAMILIES if isinstance(expected, family)),
        type(expected),
    )
    return isinstance(actual, family)
