"""Column expressions shared by the jobs.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation on the JVM.  ANSI mode is on in Spark 4, so casts of text that
may be malformed use ``try_cast`` and array access uses ``try_element_at``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pattern of the first dollar amount in a price element: a dollar sign, up to
# two digits, an optional thousands comma, then digits.
PRICE_PATTERN = r"\$\d{0,2},?\d+"

# A redirected map URL carries "-dd.d+,ddd.d+" after the place; the full-URL
# form must match before the first such pair is read.
MAP_URL_PATTERN = r"^.+-\d{2}\.\d+,\d{3}\.\d+.+$"
MAP_PAIR_PATTERN = r"(-\d{2}\.\d+),(\d{3}\.\d+)"
MAP_EMPTY_PLACE = "place//"

# National bounding box for stored coordinates (edges inside).
LATITUDE_RANGE = (-45.0, -10.0)
LONGITUDE_RANGE = (110.0, 155.0)

# A complete address has a digit, at least one more character, then a
# four-digit postcode at the very end.
# A suburb and one of the states.
LOCATION_PATTERN = r"^.*[^ ] (nsw|vic|qld|sa|wa|tas|nt|act)$"
COMPLETE_ADDRESS_PATTERN = r"\d.+\d{4}$"

# Spaces of any width, and the short forms of street types.
SPACES = r"[ \x{A0}\x{202F}]+"
STREET_TYPES = {
    "street": "st", "road": "rd", "avenue": "ave", "crescent": "cres",
    "court": "ct", "place": "pl", "drive": "dr", "terrace": "tce",
}

# Feature tokens: U+2212 MINUS SIGN stands for zero; tokens mentioning area
# (square metres or hectares) are not room counts.
FEATURE_ZERO = "−"
FEATURE_AREA_MARKS = ("m²", "ha")

HOST_PATTERN = r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]+"


def url_path(url: Column) -> Column:
    """Path of an absolute URL (``/`` included), or null if it has no host."""
    return F.when(
        url.rlike(HOST_PATTERN),
        F.regexp_extract(url, HOST_PATTERN + r"(/[^?#]*)?", 1),
    )


def query_param(url: Column, name: str) -> Column:
    """Raw value of a query parameter, as written; null when absent."""
    pattern = r"[?&]" + name + r"=([^&#]*)"
    return F.when(url.rlike(r"[?&]" + name + "="), F.regexp_extract(url, pattern, 1))


def detail_listing_id(url: Column) -> Column:
    """Listing id of a detail URL: the path after the host's ``/``."""
    pattern = HOST_PATTERN + r"/([^?#]*)"
    return F.when(url.rlike(pattern), F.regexp_extract(url, pattern, 1))


def search_location(url: Column) -> Column:
    """``LOCATION`` of a ``/rent/LOCATION/`` page, else null."""
    path = url_path(url)
    return F.when(
        path.rlike(r"^/rent/[^/]+/$"), F.regexp_extract(path, r"^/rent/([^/]+)/$", 1)
    )


def is_band_search(url: Column) -> Column:
    return F.coalesce(url_path(url) == F.lit("/rent/"), F.lit(False))


def band_bed_class(url: Column) -> Column:
    return query_param(url, "bedrooms")


def band_bounds(url: Column) -> tuple[Column, Column]:
    """The two integers of ``price=LO-HI``; both null when absent."""
    raw = query_param(url, "price")
    ok = raw.rlike(r"^\d+-\d+$")
    lower = F.when(ok, F.regexp_extract(raw, r"^(\d+)-", 1).try_cast("int"))
    upper = F.when(ok, F.regexp_extract(raw, r"-(\d+)$", 1).try_cast("int"))
    both = lower.isNotNull() & upper.isNotNull()
    return F.when(both, lower), F.when(both, upper)


def band_page(url: Column) -> Column:
    return query_param(url, "page").try_cast("int")


def map_geocode_key(url: Column) -> Column:
    """Text after ``/place/`` in a map URL, as written."""
    return F.when(
        url.contains("/place/"), F.regexp_extract(url, r"/place/(.*)$", 1)
    )


def geocoder_key(url: Column) -> Column:
    """The ``q`` parameter of a geocoder URL, as written (no decoding)."""
    return query_param(url, "q")


def price_from_text(text: Column, pattern: str = PRICE_PATTERN) -> Column:
    """First dollar amount as whole dollars; null on no match or overflow."""
    raw = F.regexp_extract(text, pattern, 0)
    return F.translate(raw, "$,", "").try_cast("int")


def leading_count(text: Column) -> Column:
    """Leading ASCII digits as an int; null if none or overflowing."""
    return F.regexp_extract(text, r"^([0-9]+)", 1).try_cast("int")


def feature_counts(features: Column) -> tuple[Column, Column, Column]:
    """Beds, baths and cars from feature tokens; nulls when tokens are null.

    Each token is lower-cased; tokens mentioning an area are skipped; the count
    is the text before the first newline (minus sign is zero, ASCII digits give
    their value, anything else skips the token); the kind is the first of bed,
    bath, car/park the token mentions.  The last token of a kind wins and a
    kind without a token is zero.
    """

    def parse(token: Column) -> Column:
        low = F.lower(token)
        area = low.contains(FEATURE_AREA_MARKS[0]) | low.contains(FEATURE_AREA_MARKS[1])
        head = F.substring_index(low, "\n", 1)
        count = F.when(head == F.lit(FEATURE_ZERO), F.lit(0)).when(
            head.rlike(r"^[0-9]+$"), head.try_cast("int")
        )
        kind = (
            F.when(area, F.lit(None))
            .when(low.contains("bed"), F.lit("beds"))
            .when(low.contains("bath"), F.lit("baths"))
            .when(low.contains("car") | low.contains("park"), F.lit("cars"))
        )
        return F.struct(kind.alias("kind"), count.alias("n"))

    parsed = F.transform(features, parse)

    def last_of(kind: str) -> Column:
        hits = F.filter(parsed, lambda p: (p["kind"] == kind) & p["n"].isNotNull())
        value = F.coalesce(F.try_element_at(hits, F.lit(-1))["n"], F.lit(0))
        return F.when(features.isNotNull(), value)

    return last_of("beds"), last_of("baths"), last_of("cars")


def availability_reason(
    h1s: Column, title: Column, final_url: Column, has_tag: Column
) -> Column:
    """First failing availability test, or null when the page is available."""
    h1 = F.try_element_at(h1s, F.lit(1))
    title_clean = F.replace(F.coalesce(title, F.lit("")), F.lit(","), F.lit(""))
    in_title = title_clean.contains(F.replace(h1, F.lit(","), F.lit("")))
    return (
        F.when(F.size(h1s) != 1, F.lit("h1_count"))
        .when(~F.coalesce(in_title, F.lit(False)), F.lit("title_mismatch"))
        .when(final_url.contains("property-profile"), F.lit("property_profile"))
        .when(F.coalesce(has_tag, F.lit(False)), F.lit("listing_tag"))
    )


def map_coordinates(final_url: Column, timed_out: Column) -> tuple[Column, Column]:
    """Latitude and longitude read from a redirected map URL."""
    ok = (
        ~F.coalesce(timed_out, F.lit(False))
        & F.coalesce(final_url.rlike(MAP_URL_PATTERN), F.lit(False))
        & ~final_url.contains(MAP_EMPTY_PLACE)
    )
    lat = F.regexp_extract(final_url, MAP_PAIR_PATTERN, 1).try_cast("double")
    lon = F.regexp_extract(final_url, MAP_PAIR_PATTERN, 2).try_cast("double")
    return F.when(ok, lat), F.when(ok, lon)


def in_box(lat: Column, lon: Column) -> Column:
    return lat.between(*LATITUDE_RANGE) & lon.between(*LONGITUDE_RANGE)


def validated(lat: Column, lon: Column) -> tuple[Column, Column]:
    """Both null outside the box; pairs with a null stay as they are."""
    keep = lat.isNull() | lon.isNull() | in_box(lat, lon)
    return F.when(keep, lat), F.when(keep, lon)


def _after_first_slash(text: Column) -> Column:
    return text.substr(F.instr(text, "/") + 1, F.length(text))


def geocode_key_map(address: Column) -> Column:
    """Map lookup key: text after the first ``/`` (if any), spaces as ``+``."""
    after = F.when(address.contains("/"), _after_first_slash(address)).otherwise(address)
    return F.replace(after, F.lit(" "), F.lit("+"))


def geocode_key_api(address: Column) -> Column:
    """Geocoder key: text after the first ``/``; else drop a leading unit number."""
    return (
        F.when(address.contains("/"), _after_first_slash(address))
        .when(address.rlike(r"^[0-9]+ [0-9]"), F.regexp_replace(address, r"^[0-9]+ ", ""))
        .otherwise(address)
    )


def address_location(address: Column) -> Column:
    """Suburb and state of an address as location pages are named (``mont-vale-nsw``), or null.

    They stand after the last comma, before the postcode if there is one.
    """
    last = F.when(address.contains(","), F.substring_index(address, ",", -1))
    words = F.trim(F.regexp_replace(last, SPACES, " "))
    name = F.lower(F.regexp_replace(words, r" [0-9]{4}$", ""))
    return F.when(name.rlike(LOCATION_PATTERN), F.translate(name, " ", "-"))


def dwelling_key(address: Column) -> Column:
    """An address in the one spelling that all ways of writing it share.

    Case, spacing, a leading "unit", the mark between unit and street number,
    and short or long street types are evened out; anything else that differs,
    such as a missing postcode, makes another dwelling.
    """
    text = F.trim(F.regexp_replace(F.lower(address), SPACES, " "))
    text = F.regexp_replace(text, r" ?/ ?", "/")
    text = F.regexp_replace(text, " ,", ",")
    text = F.regexp_replace(text, r"\Aunit ", "")
    text = F.regexp_replace(text, r"\A([0-9]+),? ([0-9]+) ", "$1/$2 ")
    for long, short in STREET_TYPES.items():
        text = F.regexp_replace(text, rf"(?<![^ ]){long}(?=,[^,]*\z)", short)
    return text


def is_complete_address(address: Column) -> Column:
    return address.rlike(COMPLETE_ADDRESS_PATTERN)


def md5_id(text: Column) -> Column:
    """Deterministic 60-bit id: the first 15 hex digits of the MD5 of the text."""
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("long")
