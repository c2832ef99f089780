"""Schema and features for the monthly rent regression study."""

from __future__ import annotations

from tabwright.operators.schema import Features
from tabwright.plans.study import Study
from tabwright.sources.csv_records import Field

RENTALS = Study(
    fields=(
        Field("rental_id", "integer", "rental_id"),
        Field("bedrooms", "float", "bedrooms"),
        Field("bathrooms", "float", "bathrooms"),
        Field("floor_area_sqm", "float", "floorAreaSqM"),
        Field("living_rooms", "float", "livingRooms"),
        Field("latitude", "float", "latitude"),
        Field("longitude", "float", "longitude"),
        Field("tenure", "string", "tenure"),
        Field("property_type", "string", "propertyType"),
        Field("energy_rating", "string", "currentEnergyRating"),
        Field("outcode", "string", "outcode"),
        Field("rent", "float", "rentEstimate_currentPrice"),
        Field("rent_lower", "float", "rentEstimate_lowerPrice"),
        Field("rent_upper", "float", "rentEstimate_upperPrice"),
        Field("sale_lower", "float", "saleEstimate_lowerPrice"),
        Field("sale_price", "float", "saleEstimate_currentPrice"),
        Field("sale_upper", "float", "saleEstimate_upperPrice"),
        Field("sale_change", "float", "saleEstimate_valueChange.numericChange"),
        Field("sale_change_pct", "float", "saleEstimate_valueChange.percentageChange"),
    ),
    key="rental_id",
    target="rent",
    features=Features(
        numeric=(
            "bedrooms",
            "bathrooms",
            "floor_area_sqm",
            "living_rooms",
            "latitude",
            "longitude",
        ),
        categorical=("tenure", "property_type", "energy_rating", "outcode"),
    ),
    leakage=(
        "rent_lower",
        "rent_upper",
        "sale_lower",
        "sale_price",
        "sale_upper",
        "sale_change",
        "sale_change_pct",
    ),
    seed=42,
)
# Monthly rents above this threshold are reported as extreme.
EXTREME_RENT_THRESHOLD = 20_000
