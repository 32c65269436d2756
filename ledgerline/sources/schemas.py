"""Declared schemas of the raw tables.

Jobs read with these schemas instead of inferring them, so a file whose column
types drift fails at read time rather than silently changing results.
"""

from __future__ import annotations

from pyspark.sql import types as T

EPI_DEATHS = T.StructType(
    [
        T.StructField("iso_code", T.StringType()),
        T.StructField("continent", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("date", T.TimestampNTZType()),
        T.StructField("population", T.DoubleType()),
        T.StructField("total_cases", T.DoubleType()),
        T.StructField("new_cases", T.DoubleType()),
        T.StructField("total_deaths", T.StringType()),
        T.StructField("new_deaths", T.StringType()),
        T.StructField("last_updated", T.TimestampType()),
    ]
)

EPI_VACCINATIONS = T.StructType(
    [
        T.StructField("iso_code", T.StringType()),
        T.StructField("continent", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("date", T.TimestampNTZType()),
        T.StructField("new_vaccinations", T.StringType()),
        T.StructField("total_vaccinations", T.StringType()),
        T.StructField("last_updated", T.TimestampType()),
    ]
)

PARCEL_SALES = T.StructType(
    [
        T.StructField("UniqueID", T.LongType()),
        T.StructField("ParcelID", T.StringType()),
        T.StructField("LandUse", T.StringType()),
        T.StructField("PropertyAddress", T.StringType()),
        T.StructField("SaleDate", T.TimestampNTZType()),
        T.StructField("SalePrice", T.DoubleType()),
        T.StructField("LegalReference", T.StringType()),
        T.StructField("SoldAsVacant", T.StringType()),
        T.StructField("OwnerName", T.StringType()),
        T.StructField("OwnerAddress", T.StringType()),
        T.StructField("Acreage", T.DoubleType()),
        T.StructField("TaxDistrict", T.StringType()),
        T.StructField("LandValue", T.DoubleType()),
        T.StructField("BuildingValue", T.DoubleType()),
        T.StructField("TotalValue", T.DoubleType()),
        T.StructField("YearBuilt", T.DoubleType()),
        T.StructField("Bedrooms", T.DoubleType()),
        T.StructField("FullBath", T.DoubleType()),
        T.StructField("HalfBath", T.DoubleType()),
    ]
)


def _fields(kinds: dict[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind) for name, kind in kinds.items()])


_TEXT, _NUMBER = T.StringType(), T.DoubleType()

EPI_SOURCE = _fields(
    {
        **dict.fromkeys(("iso_code", "continent", "location"), _TEXT),
        "date": T.TimestampNTZType(),
        **dict.fromkeys(("population", "median_age", "total_cases", "new_cases"), _NUMBER),
        **dict.fromkeys(("total_deaths", "new_deaths"), _TEXT),
        **dict.fromkeys(("new_tests", "hosp_patients"), _NUMBER),
        **dict.fromkeys(("total_vaccinations", "new_vaccinations"), _TEXT),
        "last_updated": T.TimestampType(),
    }
)

ASSESSED_SALES = _fields(
    {
        "UniqueID": T.LongType(),
        **dict.fromkeys(("LandUse", "TaxDistrict", "PropertyCity"), _TEXT),
        "SaleDate": T.TimestampNTZType(),
        **dict.fromkeys(
            ("SalePrice", "Acreage", "LandValue", "BuildingValue", "YearBuilt", "Bedrooms", "FullBath", "HalfBath"), _NUMBER
        ),
    }
)

SCHEMAS = {
    "epi_source": EPI_SOURCE,
    "assessed_sales": ASSESSED_SALES,
    "epi_deaths": EPI_DEATHS,
    "epi_vaccinations": EPI_VACCINATIONS,
    "parcel_sales": PARCEL_SALES,
}
