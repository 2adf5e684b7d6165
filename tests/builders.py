"""Helpers for building small test tables."""

import uuid
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from statecourse.sources.tables import SCHEMAS

START_TIME = datetime(2024, 8, 11, 10)


def time_at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``START_TIME``."""
    return START_TIME + timedelta(seconds=seconds)


def sample(seconds: float = 0, **values) -> dict:
    """Build a sample record for an awake wild-type fish, with ``values`` overriding the defaults."""
    return {
        "sample_time": time_at(seconds),
        "track_id": 1,
        "dist_6s": 1.0,
        "genotype": "WT",
        "daytime": "day",
        "state": "wake",
        "experiment": "run1",
        "unique_track_id": "a",
        **values,
    }


def make_revision(
    revision_id: int, seconds: float = 0, days_later: float = 1, **values
) -> dict:
    """Build a revision record for the sample at ``seconds``."""
    received_at = START_TIME + timedelta(days=days_later)
    return {
        "revision_id": revision_id,
        "received_at": received_at,
        "retracted": False,
        **sample(seconds, **values),
    }


def make_arrow_table(rows: list, schema: str) -> pa.Table:
    """Build an Arrow table from dicts or tuples and a DDL schema. ``row_id`` defaults to the 1-based row number."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(
        [{"row_id": row_id, **row} for row_id, row in enumerate(records, 1)],
        arrow_schema,
    )


def table(spark: SparkSession, rows: list, schema: str = "observations") -> DataFrame:
    """Build a DataFrame from ``rows``. ``schema`` is a DDL string or the name of a study table."""
    return spark.createDataFrame(
        make_arrow_table(rows, schema), SCHEMAS.get(schema, schema)
    )


def write_tables(data_dir: Path, tables: dict[str, list], n_files: int = 1) -> str:
    """Append rows to the study tables in ``data_dir``, distributed round-robin over new Parquet files."""
    for name, rows in tables.items():
        arrow_table = make_arrow_table(rows, name)
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        for file_index in range(n_files):
            file_rows = arrow_table.take(
                pa.array(range(file_index, len(arrow_table), n_files), pa.int64())
            )
            pq.write_table(file_rows, table_dir / f"{uuid.uuid4().hex}.parquet")
    return str(data_dir)


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples in ascending order, nulls first."""
    return sorted(
        map(tuple, df.collect()), key=lambda row: [(v is not None, v) for v in row]
    )
