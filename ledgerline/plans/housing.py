"""Property-sales cleaning.

The cleaning runs as one chain of transforms over the raw sales table; each
step sees the steps before it:

1. add the calendar date of each sale (:func:`with_sale_date`),
2. fill missing property addresses from another sale of the parcel
   (:func:`fill_address`),
3. split the property address into street and city, and the owner address
   into street, city and state (:func:`split_property`, :func:`split_owner`),
4. recode the sold-as-vacant flag (:func:`recode_vacant`),
5. remove duplicate sales, keeping the lowest record id (:func:`dedup`).

Nothing is changed in place: every step returns a new DataFrame and the jobs
write their results to folders of their own. Audits and previews
(:func:`missing_address`, :func:`fill_preview`, ...) let a reader check each
step before trusting it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.text import VACANT_FLAG_WORDS, recode, split_at_first, split_from_right
from ledgerline.operators.cleaning import delete_matching, fill_from_group, first_per_key
from ledgerline.operators.numbering import number_rows
from ledgerline.operators.relational import having_key_in, peer_pairs
from ledgerline.operators.repeats import apart, repeated_groups, sent_if_few
from ledgerline.session import run_folder
from ledgerline.sources.tables import publish_view, scan, store_table

RAW_COLUMNS = [
    "UniqueID", "ParcelID", "LandUse", "PropertyAddress", "SaleDate", "SalePrice", "LegalReference",
    "SoldAsVacant", "OwnerName", "OwnerAddress", "Acreage", "TaxDistrict", "LandValue", "BuildingValue",
    "TotalValue", "YearBuilt", "Bedrooms", "FullBath", "HalfBath",
]

# Columns that identify one sale: two rows equal in all of them are one sale entered twice.
SALE_KEY = ["ParcelID", "PropertyAddress", "SalePrice", "SaleDate", "LegalReference"]


def _sales(spark: SparkSession, root: str) -> DataFrame:
    return scan(spark, root, "parcel_sales")


# ---------------------------------------------------------------- the cleaning steps


def with_sale_date(raw: DataFrame) -> DataFrame:
    """Append SaleDateConverted: the sale's calendar date, its time of day dropped."""
    return raw.withColumn("SaleDateConverted", F.to_date("SaleDate"))


def fill_address(dated: DataFrame) -> DataFrame:
    """Fill a NULL PropertyAddress from the lowest-UniqueID sale of the parcel that has one."""
    return fill_from_group(dated, "PropertyAddress", "ParcelID", "UniqueID").select(*dated.columns)


def split_property(filled: DataFrame) -> DataFrame:
    """Append PropertySplitAddress and PropertySplitCity, split at the first comma."""
    street, city = split_at_first("PropertyAddress", ",")
    return filled.withColumns({"PropertySplitAddress": street, "PropertySplitCity": city})


def split_owner(df: DataFrame) -> DataFrame:
    """Append OwnerSplitAddress, OwnerSplitCity and OwnerSplitState, counted from the right.

    Commas and periods both separate parts, so ``ST.`` splits a street; an
    address of more than four parts gives three NULLs.
    """
    state, city, street = split_from_right("OwnerAddress", 3, "[,.]", 4)
    return df.withColumns({"OwnerSplitAddress": street, "OwnerSplitCity": city, "OwnerSplitState": state})


def recode_vacant(df: DataFrame) -> DataFrame:
    """Rewrite SoldAsVacant so single-letter flags read Yes and No; other values stay."""
    return df.withColumn("SoldAsVacant", recode("SoldAsVacant", VACANT_FLAG_WORDS))


def cleaned_working(raw: DataFrame) -> DataFrame:
    """The working table: date added, addresses filled and split, flag recoded (25 columns)."""
    return recode_vacant(split_owner(split_property(fill_address(with_sale_date(raw)))))


def dedup(working: DataFrame) -> DataFrame:
    """The first sale (lowest UniqueID) of each group of identical sales, with row_num = 1.

    The group key uses the filled, unsplit address and SaleDate with its hours;
    NULL equals NULL. Ordered by PropertyAddress.
    """
    return first_per_key(working, SALE_KEY, "UniqueID", "row_num").orderBy(
        F.col("PropertyAddress").asc_nulls_first()
    )


def numbered(working: DataFrame, out: str = "row_num") -> DataFrame:
    """Every row with its position 1, 2, ... among the identical sales, by UniqueID."""
    return number_rows(working, SALE_KEY, "UniqueID", out)


def duplicate_rows(working: DataFrame) -> DataFrame:
    """The rows that deduplication removes, each with its position in its group (2 or more)."""
    return numbered(working).filter(F.col("row_num") >= 2)


# ---------------------------------------------------------------- previews and audits


def missing_address(dated: DataFrame) -> DataFrame:
    """Distinct parcels with a sale lacking a property address, by ParcelID."""
    return (
        dated.filter(F.col("PropertyAddress").isNull())
        .select("ParcelID", "PropertyAddress")
        .distinct()
        .orderBy(F.col("ParcelID").asc_nulls_first())
    )


def address_donors(dated: DataFrame) -> DataFrame:
    """Distinct known addresses of parcels that also have a sale without one, by ParcelID."""
    lacking = dated.filter(F.col("PropertyAddress").isNull()).select("ParcelID")
    known = dated.filter(F.col("PropertyAddress").isNotNull()).select("ParcelID", "PropertyAddress")
    return having_key_in(known, lacking, "ParcelID").distinct().orderBy(F.col("ParcelID").asc_nulls_first())


def fill_preview(dated: DataFrame) -> DataFrame:
    """Each sale lacking an address beside every other sale of its parcel, and the value a fill would take.

    The output grows with the square of a parcel's sales; the left side is
    narrowed to the rows lacking an address before the join.
    """
    slim = dated.select("UniqueID", "ParcelID", "PropertyAddress")
    pairs = peer_pairs(slim, "ParcelID", "UniqueID", F.col("PropertyAddress").isNull())
    return pairs.select(
        F.col("a_ParcelID").alias("ParcelID"),
        F.col("a_PropertyAddress").alias("PropertyAddress"),
        F.col("b_ParcelID").alias("DonorParcelID"),
        F.col("b_PropertyAddress").alias("DonorAddress"),
        F.coalesce("a_PropertyAddress", "b_PropertyAddress").alias("FilledAddress"),
    )


def unfilled_audit(filled: DataFrame) -> DataFrame:
    """Sales still lacking a property address after the fill."""
    return filled.filter(F.col("PropertyAddress").isNull())


def vacant_preview(raw: DataFrame) -> DataFrame:
    """Each distinct sold-as-vacant value beside its recoded form."""
    return (
        raw.select("SoldAsVacant")
        .distinct()
        .withColumn("SoldAsVacantRecoded", recode("SoldAsVacant", VACANT_FLAG_WORDS))
    )


def vacant_values(raw: DataFrame) -> DataFrame:
    """The distinct sold-as-vacant values after the recode."""
    return raw.select(recode("SoldAsVacant", VACANT_FLAG_WORDS).alias("SoldAsVacant")).distinct()


def address_conflicts(raw: DataFrame) -> DataFrame:
    """Parcels whose known addresses disagree, so the fill's choice of donor matters.

    All four measures come from one grouping by parcel, which aggregates
    partially before the shuffle, so a parcel with a large share of the sales
    costs one row per task.
    """
    addr = F.col("PropertyAddress")
    return (
        raw.filter(F.col("ParcelID").isNotNull())
        .groupBy("ParcelID")
        .agg(
            F.count_distinct(addr).alias("n_addresses"),
            F.count(F.lit(1)).alias("n_sales"),
            F.count_if(addr.isNull()).alias("n_missing"),
            F.min_by(addr, F.when(addr.isNotNull(), F.col("UniqueID"))).alias("chosen_address"),
        )
        .filter(F.col("n_addresses") >= 2)
    )


def cleaning_report(raw: DataFrame) -> DataFrame:
    """One row counting what each cleaning step did.

    ``duplicates`` is ``rows_in - rows_out``: the number of identical-sale
    groups is counted once, by a distinct aggregation, instead of numbering
    every row.
    """
    marked = with_sale_date(raw).withColumn("__was_missing", F.col("PropertyAddress").isNull())
    filled = fill_from_group(marked, "PropertyAddress", "ParcelID", "UniqueID")
    recoded = filled.withColumn("__recoded", recode("SoldAsVacant", VACANT_FLAG_WORDS))
    counts = recoded.agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(F.col("__was_missing")).alias("missing_before"),
        F.count_if(F.col("__was_missing") & F.col("PropertyAddress").isNotNull()).alias("filled"),
        F.count_if(F.col("PropertyAddress").isNull()).alias("missing_after"),
        F.count_if(~F.col("__recoded").eqNullSafe(F.col("SoldAsVacant"))).alias("flags_recoded"),
        F.count_distinct(F.struct(*SALE_KEY)).alias("rows_out"),
    )
    return counts.select(
        "rows_in", "missing_before", "filled", "missing_after", "flags_recoded",
        (F.col("rows_in") - F.col("rows_out")).alias("duplicates"), "rows_out",
    )


# ---------------------------------------------------------------- stored tables

# (output name, working column, type to cast to or None)
CLEANED_COLUMNS = [
    ("UniqueID", "UniqueID", "double"),
    ("ParcelID", "ParcelID", None),
    ("LandUse", "LandUse", None),
    ("PropertyAddress", "PropertySplitAddress", None),
    ("PropertyCity", "PropertySplitCity", None),
    ("SaleDate", "SaleDateConverted", None),
    ("SalePrice", "SalePrice", None),
    ("LegalReference", "LegalReference", None),
    ("SoldAsVacant", "SoldAsVacant", None),
    ("OwnerName", "OwnerName", None),
    ("OwnerAddress", "OwnerSplitAddress", None),
    ("OwnerCity", "OwnerSplitCity", None),
    ("OwnerState", "OwnerSplitState", None),
    ("Acreage", "Acreage", None),
    ("TaxDistrict", "TaxDistrict", None),
    ("LandValue", "LandValue", None),
    ("BuildingValue", "BuildingValue", None),
    ("TotalValue", "TotalValue", None),
    ("YearBuilt", "YearBuilt", None),
    ("Bedrooms", "Bedrooms", None),
    ("FullBath", "FullBath", None),
    ("HalfBath", "HalfBath", None),
]


def _cleaned_columns(date_name: str = "SaleDate") -> list:
    out = []
    for name, src, cast in CLEANED_COLUMNS:
        c = F.col(src) if cast is None else F.col(src).cast(cast)
        out.append(c.alias(date_name if name == "SaleDate" else name))
    return out


def cleaned_rows(working: DataFrame) -> DataFrame:
    """The final 22-column shape: split parts take the plain names, the date replaces SaleDate."""
    survivors = first_per_key(working, SALE_KEY, "UniqueID")
    return survivors.select(_cleaned_columns())


def clean_in_place(raw: DataFrame) -> DataFrame:
    """The final rows of raw sales, where only those that may be repeats are shuffled as a whole.

    Identical sales agree in all that identifies them but the address even before addresses
    are filled. Which sales do so is found first and stored, in a job of its own.
    """
    keys = [c for c in SALE_KEY if c != "PropertyAddress"]
    groups = store_table(repeated_groups(raw, keys), run_folder(raw.sparkSession, "repeated_sales"), "groups")
    repeated, alone = apart(cleaned_working(raw), keys, sent_if_few(groups))
    return cleaned_rows(repeated).unionByName(alone.select(_cleaned_columns()))


def staging_rows(numbered_working: DataFrame) -> DataFrame:
    """The typed staging shape: ids and row numbers as doubles, SaleDate a date, its copy text."""
    out = []
    for c in numbered_working.columns:
        if c == "UniqueID":
            out.append(F.col(c).cast("double").alias(c))
        elif c == "SaleDate":
            out.append(F.to_date(c).alias(c))
        elif c == "SaleDateConverted":
            out.append(F.date_format(c, "yyyy-MM-dd").alias(c))
        elif c == "Row_Num":
            out.append(F.col(c).cast("double").alias(c))
        else:
            out.append(F.col(c))
    return numbered_working.select(out)


SLIM_DROPPED = ["OwnerAddress", "TaxDistrict", "PropertyAddress", "SaleDate", "Row_Num"]


def cleaning_job(spark: SparkSession, root: str, out_folder: str | None = None) -> DataFrame:
    """Clean the raw sales and store the cleaned table in a new folder; return the stored copy.

    The raw table is only read. A rerun writes a new copy from the same input
    and so yields the same table.
    """
    folder = out_folder or run_folder(spark, "housing_cleaning")
    stored = store_table(cleaned_rows(cleaned_working(_sales(spark, root))), folder, "cleaned_sales")
    return stored


def staging_job(spark: SparkSession, root: str, out_folder: str | None = None) -> DataFrame:
    """Store every working row numbered within its sale group, then a copy without the repeats.

    Mirrors a staging table loaded in full and then cleared of rows numbered
    above 1; returns the second stored copy read back.
    """
    folder = out_folder or run_folder(spark, "housing_staging")
    working = store_table(cleaned_working(_sales(spark, root)), folder, "working_sales")
    loaded = store_table(staging_rows(numbered(working, "Row_Num")), folder, "staged_sales")
    return store_table(loaded.filter(F.col("Row_Num") <= 1), folder, "staged_sales")


def staged_slim_job(spark: SparkSession, root: str, out_folder: str | None = None) -> DataFrame:
    """The staging table with its unused columns dropped, stored again."""
    folder = out_folder or run_folder(spark, "housing_staged_slim")
    staged = staging_job(spark, root, folder)
    return store_table(staged.drop(*SLIM_DROPPED), folder, "staged_sales_slim")


CLEANED_VIEW = "cleaned_sales_view"


def cleaned_view_job(spark: SparkSession, root: str, out_folder: str | None = None) -> DataFrame:
    """Publish the cleaned view over a stored working table and delete repeats through it.

    The working table is a copy of the cleaned rows, never the raw input. The view
    numbers identical sales whenever it is read. The rows that it numbers above 1 are
    removed from the working table, so it numbers every row 1 until repeats come in again.
    """
    folder = out_folder or run_folder(spark, "housing_cleaned_view")
    working = store_table(cleaned_working(_sales(spark, root)), folder, "working_sales")
    repeats = store_table(numbered_view(working).filter(F.col("Row_Num") > 1).select("UniqueID"), folder, "repeated_sales")
    return numbered_view(store_table(delete_matching(working, repeats, "UniqueID"), folder, "working_sales"))


def numbered_view(working: DataFrame) -> DataFrame:
    """Publish ``cleaned_sales_view``: the cleaned columns of a working table and each row's number among identical sales."""
    rows = numbered(working, "Row_Num")
    return publish_view(rows.select(*_cleaned_columns("SalesDate"), "Row_Num"), CLEANED_VIEW)


# ---------------------------------------------------------------- runners over a root folder


def run_sale_date(spark: SparkSession, root: str) -> DataFrame:
    return with_sale_date(_sales(spark, root))


def run_missing_address(spark: SparkSession, root: str) -> DataFrame:
    return missing_address(with_sale_date(_sales(spark, root)))


def run_address_donors(spark: SparkSession, root: str) -> DataFrame:
    return address_donors(with_sale_date(_sales(spark, root)))


def run_fill_preview(spark: SparkSession, root: str) -> DataFrame:
    return fill_preview(with_sale_date(_sales(spark, root)))


def run_fill_address(spark: SparkSession, root: str) -> DataFrame:
    return fill_address(with_sale_date(_sales(spark, root)))


def run_unfilled_audit(spark: SparkSession, root: str) -> DataFrame:
    return unfilled_audit(fill_address(with_sale_date(_sales(spark, root))))


def run_split_property(spark: SparkSession, root: str) -> DataFrame:
    return split_property(fill_address(with_sale_date(_sales(spark, root))))


def run_split_owner(spark: SparkSession, root: str) -> DataFrame:
    return split_owner(split_property(fill_address(with_sale_date(_sales(spark, root)))))


def run_vacant_preview(spark: SparkSession, root: str) -> DataFrame:
    return vacant_preview(_sales(spark, root))


def run_recode_vacant(spark: SparkSession, root: str) -> DataFrame:
    return cleaned_working(_sales(spark, root))


def run_vacant_values(spark: SparkSession, root: str) -> DataFrame:
    return vacant_values(_sales(spark, root))


def run_dedup(spark: SparkSession, root: str) -> DataFrame:
    return dedup(cleaned_working(_sales(spark, root)))


def run_duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Numbering reads its input twice, so the working table is stored first."""
    folder = run_folder(spark, "housing_duplicate_rows")
    return duplicate_rows(store_table(cleaned_working(_sales(spark, root)), folder, "working_sales"))


def run_address_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return address_conflicts(_sales(spark, root))


def run_cleaning_report(spark: SparkSession, root: str) -> DataFrame:
    return cleaning_report(_sales(spark, root))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_DATED_SQL = "SELECT *, CAST(SaleDate AS DATE) AS SaleDateConverted FROM parcel_sales"

_FILLED_SQL = f"""
SELECT s.* REPLACE (CASE WHEN s.PropertyAddress IS NULL AND s.ParcelID IS NOT NULL
                         THEN d.donor ELSE s.PropertyAddress END AS PropertyAddress)
FROM ({_DATED_SQL}) s
LEFT JOIN (SELECT ParcelID, arg_min(PropertyAddress, UniqueID) AS donor FROM parcel_sales
           WHERE PropertyAddress IS NOT NULL AND ParcelID IS NOT NULL GROUP BY ParcelID) d
  ON s.ParcelID = d.ParcelID
"""

_SPLIT_PROPERTY_SQL = f"""
SELECT *,
  CASE WHEN instr(PropertyAddress, ',') > 0 THEN substr(PropertyAddress, 1, instr(PropertyAddress, ',') - 1)
       ELSE PropertyAddress END AS PropertySplitAddress,
  CASE WHEN instr(PropertyAddress, ',') > 0
       THEN substr(PropertyAddress, instr(PropertyAddress, ',') + 1, length(rtrim(PropertyAddress))) END
       AS PropertySplitCity
FROM ({_FILLED_SQL})
"""

_OWNER_PARTS = "string_split_regex(OwnerAddress, '[,.]')"

_SPLIT_OWNER_SQL = f"""
SELECT *,
  CASE WHEN len({_OWNER_PARTS}) <= 4 THEN nullif({_OWNER_PARTS}[-3], '') END AS OwnerSplitAddress,
  CASE WHEN len({_OWNER_PARTS}) <= 4 THEN nullif({_OWNER_PARTS}[-2], '') END AS OwnerSplitCity,
  CASE WHEN len({_OWNER_PARTS}) <= 4 THEN nullif({_OWNER_PARTS}[-1], '') END AS OwnerSplitState
FROM ({_SPLIT_PROPERTY_SQL})
"""

_RECODE_SQL = (
    "CASE WHEN lower(rtrim(SoldAsVacant)) = 'y' THEN 'Yes' "
    "WHEN lower(rtrim(SoldAsVacant)) = 'n' THEN 'No' ELSE SoldAsVacant END"
)

_WORKING_SQL = f"SELECT * REPLACE ({_RECODE_SQL} AS SoldAsVacant) FROM ({_SPLIT_OWNER_SQL})"

_NUMBERED_SQL = f"""
SELECT *, row_number() OVER (
  PARTITION BY ParcelID, PropertyAddress, SalePrice, SaleDate, LegalReference ORDER BY UniqueID) AS row_num
FROM ({_WORKING_SQL})
"""

SALE_DATE_SQL = _DATED_SQL

MISSING_ADDRESS_SQL = """
SELECT DISTINCT ParcelID, PropertyAddress FROM parcel_sales WHERE PropertyAddress IS NULL
ORDER BY ParcelID NULLS FIRST
"""

ADDRESS_DONORS_SQL = """
SELECT DISTINCT ParcelID, PropertyAddress FROM parcel_sales
WHERE PropertyAddress IS NOT NULL
  AND ParcelID IN (SELECT ParcelID FROM parcel_sales WHERE PropertyAddress IS NULL AND ParcelID IS NOT NULL)
ORDER BY ParcelID NULLS FIRST
"""

FILL_PREVIEW_SQL = """
SELECT a.ParcelID, a.PropertyAddress, b.ParcelID AS DonorParcelID, b.PropertyAddress AS DonorAddress,
       coalesce(a.PropertyAddress, b.PropertyAddress) AS FilledAddress
FROM parcel_sales a JOIN parcel_sales b ON a.ParcelID = b.ParcelID AND a.UniqueID <> b.UniqueID
WHERE a.PropertyAddress IS NULL
ORDER BY a.ParcelID NULLS FIRST
"""

FILL_ADDRESS_SQL = _FILLED_SQL

UNFILLED_AUDIT_SQL = f"SELECT * FROM ({_FILLED_SQL}) WHERE PropertyAddress IS NULL"

SPLIT_PROPERTY_SQL = _SPLIT_PROPERTY_SQL

SPLIT_OWNER_SQL = _SPLIT_OWNER_SQL

VACANT_PREVIEW_SQL = f"""
SELECT SoldAsVacant, {_RECODE_SQL} AS SoldAsVacantRecoded FROM (SELECT DISTINCT SoldAsVacant FROM parcel_sales)
"""

RECODE_VACANT_SQL = _WORKING_SQL

VACANT_VALUES_SQL = f"SELECT DISTINCT {_RECODE_SQL} AS SoldAsVacant FROM parcel_sales"

DEDUP_SQL = f"SELECT * FROM ({_NUMBERED_SQL}) WHERE row_num = 1 ORDER BY PropertyAddress NULLS FIRST"

DUPLICATE_ROWS_SQL = f"SELECT * FROM ({_NUMBERED_SQL}) WHERE row_num >= 2"

ADDRESS_CONFLICTS_SQL = """
SELECT ParcelID, COUNT(DISTINCT PropertyAddress) AS n_addresses, COUNT(*) AS n_sales,
       COUNT(*) FILTER (WHERE PropertyAddress IS NULL) AS n_missing,
       arg_min(PropertyAddress, UniqueID) FILTER (WHERE PropertyAddress IS NOT NULL) AS chosen_address
FROM parcel_sales WHERE ParcelID IS NOT NULL GROUP BY ParcelID
HAVING COUNT(DISTINCT PropertyAddress) >= 2
"""

CLEANING_REPORT_SQL = f"""
WITH filled AS ({_FILLED_SQL}), numbered AS ({_NUMBERED_SQL})
SELECT (SELECT COUNT(*) FROM parcel_sales) AS rows_in,
       (SELECT COUNT(*) FROM parcel_sales WHERE PropertyAddress IS NULL) AS missing_before,
       (SELECT COUNT(*) FROM parcel_sales WHERE PropertyAddress IS NULL)
         - (SELECT COUNT(*) FROM filled WHERE PropertyAddress IS NULL) AS filled,
       (SELECT COUNT(*) FROM filled WHERE PropertyAddress IS NULL) AS missing_after,
       (SELECT COUNT(*) FROM parcel_sales WHERE ({_RECODE_SQL}) IS DISTINCT FROM SoldAsVacant) AS flags_recoded,
       (SELECT COUNT(*) FROM numbered WHERE row_num >= 2) AS duplicates,
       (SELECT COUNT(*) FROM numbered WHERE row_num = 1) AS rows_out
"""

_CLEANED_SELECT = """
CAST(UniqueID AS DOUBLE) AS UniqueID, ParcelID, LandUse, PropertySplitAddress AS PropertyAddress,
PropertySplitCity AS PropertyCity, SaleDateConverted AS {date}, SalePrice, LegalReference, SoldAsVacant,
OwnerName, OwnerSplitAddress AS OwnerAddress, OwnerSplitCity AS OwnerCity, OwnerSplitState AS OwnerState,
Acreage, TaxDistrict, LandValue, BuildingValue, TotalValue, YearBuilt, Bedrooms, FullBath, HalfBath
"""

CLEANING_JOB_SQL = f"SELECT {_CLEANED_SELECT.format(date='SaleDate')} FROM ({_NUMBERED_SQL}) WHERE row_num = 1"

CLEANED_VIEW_JOB_SQL = (
    f"SELECT {_CLEANED_SELECT.format(date='SalesDate')}, CAST(row_num AS BIGINT) AS Row_Num "
    f"FROM ({_NUMBERED_SQL}) WHERE row_num = 1"
)

STAGING_JOB_SQL = f"""
SELECT CAST(UniqueID AS DOUBLE) AS UniqueID, ParcelID, LandUse, PropertyAddress, CAST(SaleDate AS DATE) AS SaleDate,
       SalePrice, LegalReference, SoldAsVacant, OwnerName, OwnerAddress, Acreage, TaxDistrict, LandValue,
       BuildingValue, TotalValue, YearBuilt, Bedrooms, FullBath, HalfBath,
       strftime(SaleDateConverted, '%Y-%m-%d') AS SaleDateConverted, PropertySplitAddress, PropertySplitCity,
       OwnerSplitAddress, OwnerSplitCity, OwnerSplitState, CAST(row_num AS DOUBLE) AS Row_Num
FROM ({_NUMBERED_SQL}) WHERE row_num = 1
"""

STAGED_SLIM_SQL = f"""
SELECT * EXCLUDE (OwnerAddress, TaxDistrict, PropertyAddress, SaleDate, Row_Num) FROM ({STAGING_JOB_SQL})
"""
