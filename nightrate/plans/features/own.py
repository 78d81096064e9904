"""Row-level features derived from a raw or cleaned listing."""

from __future__ import annotations

from nightrate.functions.geo import bounding_box_flag, degree_distance
from nightrate.functions.parsing import leading_year
from nightrate.functions.text import list_length, keyword_flag
from nightrate.plans.listings.transforms import coalesce_neighbourhood
from nightrate.settings import Downtown, Settings

# Maps each amenity flag to the keyword it matches.
AMENITY_KEYWORDS = {
    "has_ac": "conditioning",
    "has_internet": "internet",
    "has_pool": "pool",
    "has_tv": "tv",
    "smoking_allowed": "smoking",
    "washer": "washer",
    "smoke_detector": "detector",
    "pet_allowed": "pet",
    "kitchen": "kitchen",
    "iron": "iron",
    "fireplace": "fireplace",
    "hot_tub": "tub",
    "heating": "heating",
    "gym": "gym",
    "parking": "parking",
    "elevator": "elevator",
    "doorman": "doorman",
    "breakfast": "breakfast",
}


def amenity_columns() -> dict[str, str]:
    """Return a flag expression per amenity. Matching is by substring: "washer" matches "dishwasher"."""
    return {
        name: keyword_flag("amenities", keyword)
        for name, keyword in AMENITY_KEYWORDS.items()
    }


def host_columns(scrape_year: int) -> dict[str, str]:
    """Return expressions for the host's verification count, tenure and same-neighbourhood flag."""
    host_area = coalesce_neighbourhood("host_neighbourhood")
    listing_area = coalesce_neighbourhood("neighbourhood")
    return {
        "num_conf": list_length("host_verifications"),
        "years_host": f"{scrape_year} - {leading_year('host_since')}",
        "same_neighbourhood": f"CAST({host_area} = {listing_area} AS INT)",
    }


def location_columns(downtown: Downtown) -> dict[str, str]:
    """Return expressions for the downtown flag and the distance in degrees to the city centre."""
    lat_bounds = (downtown.min_lat, downtown.max_lat)
    lon_bounds = (downtown.min_lon, downtown.max_lon)
    centre = (downtown.center_lat, downtown.center_lon)
    return {
        "is_downtown": bounding_box_flag(
            "latitude", "longitude", lat_bounds, lon_bounds
        ),
        "distance_to_downtown": degree_distance("latitude", "longitude", *centre),
    }


def listing_feature_columns(settings: Settings) -> dict[str, str]:
    """Return all amenity, host and location feature expressions."""
    return {
        **amenity_columns(),
        **host_columns(settings.scrape_year),
        **location_columns(settings.downtown),
    }
