"""Helpers for writing and reading test data directories without Spark."""

from collections.abc import Mapping
from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from floodrate.schemas import to_struct_type
from floodrate.sources.tables import TABLE_SCHEMAS, table_path

# A synthetic base-year policy term that belongs to both cohorts.
DEFAULT_TERM = {
    "policyEffectiveDate": date(2021, 6, 1),
    "policyTerminationDate": date(2022, 6, 1),
    "originalNBDate": date(2010, 6, 1),
    "propertyState": "FL",
    "censusTract": "12000000001",
    "latitude": Decimal("27.0"),
    "longitude": Decimal("-81.0"),
    "occupancyType": 1,
    "rateMethod": "1",
    "subsidizedRateType": "N",
    "ratedFloodZone": "AE",
    "basicBuildingRate": Decimal("1.000"),
    "additionalBuildingRate": Decimal("0.200"),
    "basicContentsRate": Decimal("0.900"),
    "AdditionalContentsRate": Decimal("0.100"),
    "policyCost": 1000,
}


def terms(*row_overrides: dict) -> list[dict]:
    """Build one policy row from ``DEFAULT_TERM`` for each dict of overrides, with IDs starting at 1."""
    return [
        DEFAULT_TERM | {"id": row_id} | overrides
        for row_id, overrides in enumerate(row_overrides, start=1)
    ]


def make_year_overrides(policy_year: int, cost: int | None, **overrides) -> dict:
    """Return overrides for ``DEFAULT_TERM`` that set its policy year and cost."""
    return {
        "policyEffectiveDate": date(2021 + policy_year, 6, 1),
        "policyCost": cost,
    } | overrides


def to_decimals(record: dict) -> dict:
    """Return the record with floats converted to decimals to match the policy table schema."""
    return {
        name: Decimal(str(value)) if isinstance(value, float) else value
        for name, value in record.items()
    }


def write_table(path: Path | str, table_name: str, rows: list[dict]) -> None:
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            rows, to_arrow_schema(to_struct_type(TABLE_SCHEMAS[table_name]))
        ),
        path,
    )


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every source table to ``folder`` as Parquet. Omitted tables are written with no rows."""
    for table_name in TABLE_SCHEMAS:
        write_table(
            table_path(folder, table_name), table_name, tables.get(table_name, [])
        )
    return str(folder)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def write_files(folder: Path, files: Mapping[str, bytes]) -> str:
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


def read_files(folder: Path) -> dict[str, bytes]:
    return {
        path.relative_to(folder).as_posix(): path.read_bytes()
        for path in folder.rglob("*")
        if path.is_file()
    }
