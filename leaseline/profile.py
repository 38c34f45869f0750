"""What the engine needs to know about one listing site, as plain data.

The parser selects elements by tag and ``data-testid``, and fetch requests
are built from host names and a fixed search suffix.  Supporting another
site with the same page structure means passing another profile; no code
changes.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class SiteProfile:
    # data-testid values of the page elements that are read.
    summary_id: str = "summary"
    card_prefix: str = "listing-card-wrapper"
    price_id: str = "listing-details__listing-summary-title-name"
    features_wrapper_id: str = "property-features-wrapper"
    feature_id: str = "property-features-feature"
    tag_id: str = "listing-details__listing-tag"
    # Where fetch requests point, and the fixed parameters every search carries.
    site_host: str = "https://www.rentals.example"
    maps_host: str = "https://maps.example"
    geocoder_host: str = "https://geocode.example"
    location_query: str = "excludedeposittaken=1&page=1&ssubs=0"
    search_tail: str = "excludedeposittaken=1&ssubs=0&sort=dateupdated-desc"


DEFAULT_PROFILE = SiteProfile()
