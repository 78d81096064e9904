"""Listing columns grouped by their role in the pipeline."""

from __future__ import annotations

from nightrate.sources.schemas import LISTINGS

# Columns excluded from the model, in schema order: free text, URLs, place names,
# near-constant or mostly null columns, and prices that leak the label.
UNUSED_COLUMNS = tuple("""
    listing_url scrape_id name summary space description experiences_offered
    neighborhood_overview notes transit thumbnail_url medium_url picture_url xl_picture_url
    host_id host_url host_name host_location host_about host_acceptance_rate host_thumbnail_url
    host_picture_url host_total_listings_count street neighbourhood_cleansed
    neighbourhood_group_cleansed city state market smart_location country_code country
    square_feet weekly_price monthly_price security_deposit cleaning_fee calendar_updated
    has_availability calendar_last_scraped first_review last_review requires_license license
    jurisdiction_names
    """.split())

# String columns that are parsed as numbers, grouped by format.
FLAG_COLUMNS = (
    "host_is_superhost",
    "host_has_profile_pic",
    "host_identity_verified",
    "is_location_exact",
    "instant_bookable",
    "require_guest_profile_picture",
    "require_guest_phone_verification",
)
MONEY_COLUMNS = ("price", "extra_people")
PERCENT_COLUMNS = ("host_response_rate",)

# Numeric columns after cleaning, excluding the id.
NUMERIC_COLUMNS = tuple(
    name
    for name, data_type in LISTINGS.items()
    if name not in ("id", *UNUSED_COLUMNS)
    and (
        data_type != "string"
        or name in (*FLAG_COLUMNS, *MONEY_COLUMNS, *PERCENT_COLUMNS)
    )
)

REVIEW_SCORE_COLUMNS = tuple(
    name for name in LISTINGS if name.startswith("review_scores_")
)

# Columns imputed with the training set mean and mode, respectively.
MEAN_IMPUTED_COLUMNS = (
    "host_response_rate",
    *REVIEW_SCORE_COLUMNS,
    "reviews_per_month",
)
MODE_IMPUTED_COLUMNS = (
    "host_response_time",
    "property_type",
    "bathrooms",
    "bedrooms",
    "beds",
)

# Ordinal categories, from lowest to highest.
ORDINAL_SCALES = {
    "host_response_time": (
        "a few days or more",
        "within a day",
        "within a few hours",
        "within an hour",
    ),
    "cancellation_policy": ("flexible", "moderate", "strict"),
}

# A known malformed zipcode, and the placeholder for a missing neighbourhood.
MALFORMED_ZIPCODE = "99\n98122"
MISSING_NEIGHBOURHOOD = "NA"
