"""Flatten a listing's nested attributes and opening hours into one typed column per leaf field.

Both are read as maps, because two attribute keys differ only by case, which a struct cannot represent.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, from_json, when

from platecast.functions.records import (
    STRICT_JSON_OPTIONS,
    is_json_object,
    merge_flags,
    safe_name,
)

# Listing attribute keys grouped by value type, with the nested fields of the object-valued attributes.
FLAG_KEYS = (
    "Accepts Credit Cards",
    "BYOB",
    "By Appointment Only",
    "Caters",
    "Coat Check",
    "Corkage",
    "Delivery",
    "Dogs Allowed",
    "Drive-Thru",
    "Good For Dancing",
    "Good For Groups",
    "Good For Kids",
    "Happy Hour",
    "Has TV",
    "Open 24 Hours",
    "Order at Counter",
    "Outdoor Seating",
    "Take-out",
    "Takes Reservations",
    "Waiter Service",
    "Wheelchair Accessible",
)
STRING_KEYS = (
    "Ages Allowed",
    "Alcohol",
    "Attire",
    "BYOB/Corkage",
    "Noise Level",
    "Smoking",
    "Wi-Fi",
)
FLAG_OBJECTS = {
    "Good For": ("breakfast", "brunch", "dessert", "dinner", "latenight", "lunch"),
    "Dietary Restrictions": (
        "dairy-free",
        "gluten-free",
        "halal",
        "kosher",
        "soy-free",
        "vegan",
        "vegetarian",
    ),
    "Payment Types": ("amex", "cash_only", "discover", "mastercard", "visa"),
}
LABEL_OBJECTS = {
    "Ambience": (
        "casual",
        "classy",
        "divey",
        "hipster",
        "intimate",
        "romantic",
        "touristy",
        "trendy",
        "upscale",
    ),
    "Music": ("background_music", "dj", "jukebox", "karaoke", "live", "video"),
    "Parking": ("garage", "lot", "street", "valet", "validated"),
}
WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

HOURS = {
    safe_name(day, field): f"hours['{day}'].{field}"
    for day in WEEKDAYS
    for field in ("open", "close")
}


def with_hour_columns(listings: DataFrame) -> DataFrame:
    """Add the fourteen :data:`HOURS` columns, such as ``monday_open``, as unparsed strings."""
    return listings.selectExpr(
        "*", *(f"{path} as {name}" for name, path in HOURS.items())
    )


def with_attribute_columns(listings: DataFrame) -> DataFrame:
    """Add a column per known attribute and nested field, such as ``wi_fi`` and ``parking_lot``; null if unparseable."""
    attributes = col("attributes")
    nested_fields = FLAG_OBJECTS | LABEL_OBJECTS
    price = attributes["Price Range"]
    leaf_cols = {safe_name(key): _parse_flag(key) for key in FLAG_KEYS}
    leaf_cols["good_for_kids"] = merge_flags(
        leaf_cols["good_for_kids"], _parse_flag("Good for Kids")
    )
    leaf_cols.update({safe_name(key): attributes[key] for key in STRING_KEYS})
    leaf_cols["price_range"] = when(price.rlike(r"\A-?[0-9]+\z"), price.try_cast("int"))
    for key, fields in nested_fields.items():
        leaf_cols.update(
            {safe_name(key, field): col(f"`{key}`.`{field}`") for field in fields}
        )
    struct_cols = {
        key: _parse_flags_object(attributes[key], fields)
        for key, fields in nested_fields.items()
    }
    return listings.withColumns(struct_cols).withColumns(leaf_cols).drop(*struct_cols)


def _parse_flag(key: str) -> Column:
    return expr(
        f"case attributes['{key}'] when 'true' then true when 'false' then false end"
    )


def _parse_flags_object(json_col: Column, fields: tuple[str, ...]) -> Column:
    schema = ", ".join(f"`{field}` boolean" for field in fields)
    return when(
        is_json_object(json_col), from_json(json_col, schema, STRICT_JSON_OPTIONS)
    )
