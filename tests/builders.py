"""Test data builders. All listings, hosts and restaurants are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from nightrate.runtime import create_small_df
from nightrate.settings import DEFAULTS, Boosting, Forest, SearchSpace
from nightrate.sources.schemas import LISTINGS, TABLES, to_ddl

CAPTURED_AT = datetime(2016, 1, 4, 9, 30)

# Small models for pipeline integration tests.
SMALL_CONFIG = replace(
    DEFAULTS,
    n_folds=2,
    forest=Forest(n_trees=3, depth=2),
    boosting=Boosting(iterations=4, depth=2, learning_rate=0.25),
    search=SearchSpace(
        (2, 3, 999), depths=(1, 2), learning_rates=(0.25,), iterations=(4,)
    ),
)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema."""
    columns = StructType.fromDDL(schema).names
    return create_small_df(spark, (dict(zip(columns, row)) for row in rows), schema)


def table(spark: SparkSession, name: str, records: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame with the schema of the input table ``name``."""
    return create_small_df(spark, records, to_ddl(TABLES[name]))


def append_input_file(data_dir: Path, name: str, records: Iterable[Mapping]) -> str:
    """Add a Parquet file to an input table and return the data directory."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(name, records),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )
    return str(data_dir)


def read_input_records(data_dir: str, name: str) -> list[dict]:
    """Read an input table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def make_listing(listing_id: int, **values) -> dict:
    """Build a raw listing with valid defaults, overridden by ``values``."""
    numeric_defaults = {
        name: 1 for name, data_type in LISTINGS.items() if data_type != "string"
    }
    return {
        **numeric_defaults,
        "id": listing_id,
        "last_scraped": "2016-01-04",
        "host_since": "2011-08-11",
        "host_response_time": "within an hour",
        "host_response_rate": "90%",
        "zipcode": "01001",
        "latitude": 47.62,
        "longitude": -122.33,
        "property_type": "House",
        "room_type": "Private room",
        "cancellation_policy": "strict",
        "price": "$100.00",
        "extra_people": "$0.00",
        **values,
    }


def make_calendar_row(
    listing_id: int, date: str | None, price: str | None, **values
) -> dict:
    """Build a raw calendar row, marked available by default unless ``price`` is None."""
    available = "f" if price is None else "t"
    row = {
        "listing_id": listing_id,
        "date": date,
        "available": available,
        "price": price,
    }
    return {**row, "scraped_at": CAPTURED_AT, **values}


def make_restaurant(name: str, **values) -> dict:
    """Build a restaurant record located near the default listing."""
    location = {"zipcode": "01001", "lat": 47.621, "lon": -122.331}
    return {"name": name, "rating": 4.0, "prices": 2, **location, **values}


def make_business(name: str | None, without: Sequence[str] = (), **values) -> dict:
    """Build a business entry for a search response, omitting the keys in ``without``."""
    business = {
        "name": name,
        "rating": 4.0,
        "price": "$$",
        "location": {"zip_code": "01001"},
        "coordinates": {"latitude": 47.621, "longitude": -122.331},
        **values,
    }
    return {key: value for key, value in business.items() if key not in without}


def make_search_response(page_id: int, body: str | list | None) -> dict:
    """Build a search response. A list ``body`` is serialized as the JSON ``businesses`` array."""
    body_text = json.dumps({"businesses": body}) if isinstance(body, list) else body
    metadata = {"search_city": "Testhaven", "page_offset": 0, "fetched_at": CAPTURED_AT}
    return {"page_id": page_id, **metadata, "body": body_text}


def _to_arrow_table(name: str, records: Iterable[Mapping]) -> pa.Table:
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in TABLES[name].items()}
    )
    return pa.Table.from_pylist(list(records), schema)
