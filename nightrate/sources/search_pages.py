"""Parse raw JSON responses from a restaurant search.

Bodies are parsed as variants because a struct cannot distinguish a missing key from a null
value. A missing key makes a business incomplete, whereas a null value usually does not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from nightrate.operators.columns import with_columns, project

BUSINESS_SCHEMA = """struct<
    name: string, rating: double, price: string, location: struct<zip_code: string>,
    coordinates: struct<latitude: double, longitude: double>>"""

# In addition to a non-null price, a business must have these keys. Their values may be null.
REQUIRED_KEYS = (
    "name",
    "rating",
    "location.zip_code",
    "coordinates.latitude",
    "coordinates.longitude",
)

_HAS_PRICE = "try_variant_get(business, '$.price', 'string') IS NOT NULL"
_IS_COMPLETE = " AND ".join(
    [
        _HAS_PRICE,
        *(f"try_variant_get(business, '$.{key}') IS NOT NULL" for key in REQUIRED_KEYS),
    ]
)


def extract_complete_businesses(pages: DataFrame) -> DataFrame:
    """Return one restaurant row per complete business on each valid page, keeping duplicates."""
    businesses = project(
        _parse_pages(pages), business="explode_outer(businesses)"
    ).filter(_IS_COMPLETE)
    typed_df = project(
        businesses, business=f"try_variant_get(business, '$', '{BUSINESS_SCHEMA}')"
    )
    return project(
        typed_df,
        name="business.name",
        rating="business.rating",
        zipcode="business.location.zip_code",
        prices="length(business.price)",
        lat="business.coordinates.latitude",
        lon="business.coordinates.longitude",
    )


def audit_pages(pages: DataFrame) -> DataFrame:
    """Return each page's parse status and its total, incomplete and unpriced business counts."""

    def count_where(condition: str) -> str:
        return f"bigint(coalesce(array_size(filter(businesses, business -> {condition})), 0))"

    return project(
        _parse_pages(pages),
        "page_id",
        status="""CASE WHEN body IS NULL THEN 'missing'
                       WHEN NOT well_formed THEN 'malformed'
                       WHEN businesses IS NULL THEN 'no_businesses'
                       ELSE 'ok' END""",
        n_businesses=count_where("true"),
        n_skipped=count_where(f"NOT ({_IS_COMPLETE})"),
        n_without_price=count_where(f"NOT ({_HAS_PRICE})"),
    )


def _parse_pages(pages: DataFrame) -> DataFrame:
    """Add a ``well_formed`` flag and a ``businesses`` array, which is null for invalid pages.

    The parser ignores anything after the first JSON value. To detect trailing content, the body
    is wrapped in an array with its checksum, which must then parse as the second element.

    JSON allows duplicate keys, in which case the last value is used. Spark only supports this
    through a session config, which is left enabled because it is read at query execution time.
    """
    pages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    parsed_df = with_columns(
        pages, sealed="try_parse_json(concat('[', body, ',', crc32(body), ']'))"
    )
    well_formed = "try_variant_get(sealed, '$[1]', 'bigint') = crc32(body)"
    businesses = "try_variant_get(sealed, '$[0].businesses', 'array<variant>')"
    return with_columns(
        parsed_df,
        well_formed=f"coalesce({well_formed}, false)",
        businesses=f"IF({well_formed}, {businesses}, NULL)",
    )
