"""Schemas of all input tables, with columns in storage order."""

from __future__ import annotations

from collections.abc import Mapping

Schema = Mapping[str, str]


def _parse_schema(ddl: str) -> Schema:
    return dict(column.split() for column in ddl.split(","))


def to_ddl(schema: Schema) -> str:
    """Format a schema as a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


LISTINGS = _parse_schema("""
    id bigint, listing_url string, scrape_id bigint, last_scraped string,
    name string, summary string, space string, description string, experiences_offered string,
    neighborhood_overview string, notes string, transit string,
    thumbnail_url string, medium_url string, picture_url string, xl_picture_url string,
    host_id bigint, host_url string, host_name string, host_since string, host_location string,
    host_about string, host_response_time string, host_response_rate string,
    host_acceptance_rate string, host_is_superhost string, host_thumbnail_url string,
    host_picture_url string, host_neighbourhood string, host_listings_count bigint,
    host_total_listings_count bigint, host_verifications string, host_has_profile_pic string,
    host_identity_verified string,
    street string, neighbourhood string, neighbourhood_cleansed string,
    neighbourhood_group_cleansed string, city string, state string, zipcode string,
    market string, smart_location string, country_code string, country string,
    latitude double, longitude double, is_location_exact string,
    property_type string, room_type string, accommodates bigint, bathrooms double,
    bedrooms double, beds double, bed_type string, amenities string, square_feet double,
    price string, weekly_price string, monthly_price string, security_deposit string,
    cleaning_fee string, guests_included bigint, extra_people string,
    minimum_nights bigint, maximum_nights bigint, calendar_updated string,
    has_availability string, availability_30 bigint, availability_60 bigint,
    availability_90 bigint, availability_365 bigint, calendar_last_scraped string,
    number_of_reviews bigint, first_review string, last_review string,
    review_scores_rating double, review_scores_accuracy double,
    review_scores_cleanliness double, review_scores_checkin double,
    review_scores_communication double, review_scores_location double,
    review_scores_value double,
    requires_license string, license string, jurisdiction_names string,
    instant_bookable string, cancellation_policy string, require_guest_profile_picture string,
    require_guest_phone_verification string, calculated_host_listings_count bigint,
    reviews_per_month double
""")

# A calendar CSV export is a single snapshot, so it has no scrape timestamp.
CALENDAR_EXPORT = _parse_schema(
    "listing_id bigint, date string, available string, price string"
)
CALENDAR = {**CALENDAR_EXPORT, "scraped_at": "timestamp_ntz"}

RESTAURANTS = _parse_schema(
    "name string, rating double, zipcode string, prices int, lat double, lon double"
)

RESTAURANT_PAGES = _parse_schema(
    "page_id bigint, search_city string, page_offset int, fetched_at timestamp_ntz, body string"
)

EXPORT_FILES = _parse_schema("file_id bigint, file_name string, csv_text string")

TABLES: Mapping[str, Schema] = {
    "listings": LISTINGS,
    "new_listings": LISTINGS,
    "calendar": CALENDAR,
    "restaurants": RESTAURANTS,
    "restaurant_pages": RESTAURANT_PAGES,
    "listing_files": EXPORT_FILES,
    "calendar_files": EXPORT_FILES,
}

CSV_TABLES: Mapping[str, Schema] = {
    "listings": LISTINGS,
    "new_listings": LISTINGS,
    "calendar": CALENDAR_EXPORT,
    "restaurants": RESTAURANTS,
}
