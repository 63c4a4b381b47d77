"""Reference SQL (DuckDB dialect) for the property jobs.

Each constant states, over the raw ``housing`` table registered as a view, what the job
of the same (lower-case) name returns. The address fill is written as the original
self-join preview reduced to the smallest donor, where the job uses a per-parcel
aggregate.
"""

from __future__ import annotations

SALE_DATE = r"""coalesce(
  CASE WHEN regexp_full_match(sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,7})?)?)?')
    THEN try_cast(left(sale_date, 10) AS DATE) END,
  CASE WHEN regexp_full_match(sale_date, '[A-Za-z]+ [0-9]{1,2}, [0-9]{4}')
    THEN try_strptime(sale_date, '%B %d, %Y')::DATE END)"""

FILLED = """SELECT h.*, coalesce(h.property_address, (
    SELECT min(b.property_address) FROM housing b
    WHERE b.parcel_id = h.parcel_id AND b.unique_id <> h.unique_id)) AS filled
FROM housing h"""

DEDUPED = f"""SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY parcel_id, filled, sale_price, sale_date, legal_reference ORDER BY unique_id) AS rn
  FROM ({FILLED})) WHERE rn = 1"""

PROPERTY_SALE_DATE = f"SELECT unique_id, {SALE_DATE} AS saledateconverted FROM housing"
PROPERTY_FILL_CANDIDATES = """SELECT a.unique_id AS a_unique_id, a.parcel_id AS a_parcel_id, a.property_address AS a_property_address,
  b.unique_id AS b_unique_id, b.parcel_id AS b_parcel_id, b.property_address AS b_property_address,
  coalesce(a.property_address, b.property_address) AS fill_value
FROM housing a JOIN housing b ON a.parcel_id = b.parcel_id AND a.unique_id <> b.unique_id
WHERE a.property_address IS NULL"""
PROPERTY_FILL_ADDRESS = f"SELECT unique_id, filled AS propertyaddress FROM ({FILLED})"


def _split_address(trimmed: bool) -> str:
    street = "CASE WHEN strpos(filled, ',') > 0 THEN substr(filled, 1, strpos(filled, ',') - 1) ELSE filled END"
    city = "CASE WHEN strpos(filled, ',') > 0 THEN substr(filled, strpos(filled, ',') + 1) END"
    if trimmed:
        street, city = f"trim({street})", f"trim({city})"
    return f"SELECT unique_id, {street} AS propertysplitaddress, {city} AS propertysplitcity FROM ({FILLED})"


PROPERTY_SPLIT_ADDRESS = _split_address(False)
PROPERTY_SPLIT_ADDRESS_FIXED = _split_address(True)

_DOTTED = "string_split(replace(owner_address, ',', '.'), '.')"


def _dotted_part(k: int) -> str:
    return f"CASE WHEN len({_DOTTED}) BETWEEN {k} AND 4 THEN {_DOTTED}[len({_DOTTED}) - {k - 1}] END"


PROPERTY_SPLIT_OWNER = f"""SELECT unique_id, {_dotted_part(3)} AS ownersplitaddress, {_dotted_part(2)} AS ownersplitcity,
  {_dotted_part(1)} AS ownersplitstate FROM housing"""
_PARTS = "string_split(owner_address, ',')"
PROPERTY_SPLIT_OWNER_FIXED = f"""SELECT unique_id,
  CASE WHEN len({_PARTS}) >= 3 THEN trim(array_to_string({_PARTS}[1:len({_PARTS}) - 2], ',')) END AS ownersplitaddress,
  CASE WHEN len({_PARTS}) >= 2 THEN trim({_PARTS}[len({_PARTS}) - 1]) END AS ownersplitcity,
  trim({_PARTS}[len({_PARTS})]) AS ownersplitstate
FROM housing"""
PROPERTY_VACANT_COUNTS = "SELECT sold_as_vacant AS value, count(sold_as_vacant)::BIGINT AS count FROM housing GROUP BY 1"
_RECODE = """CASE WHEN lower(rtrim(sold_as_vacant)) = 'y' THEN 'Yes' WHEN lower(rtrim(sold_as_vacant)) = 'n' THEN 'No'
  ELSE sold_as_vacant END"""
PROPERTY_RECODE_VACANT = f"SELECT unique_id, {_RECODE} AS soldasvacant FROM housing"
PROPERTY_DEDUPE = f"""SELECT unique_id, parcel_id, land_use, filled AS property_address, sale_date, sale_price, legal_reference,
  sold_as_vacant, owner_name, owner_address, acreage, tax_district, land_value, building_value, total_value, year_built,
  bedrooms, full_bath, half_bath FROM ({DEDUPED})"""
PROPERTY_CLEAN = f"""SELECT unique_id, parcel_id, land_use, sale_price, legal_reference, {_RECODE} AS sold_as_vacant, owner_name,
  acreage, land_value, building_value, total_value, year_built, bedrooms, full_bath, half_bath,
  {SALE_DATE} AS saledateconverted,
  trim(CASE WHEN strpos(filled, ',') > 0 THEN substr(filled, 1, strpos(filled, ',') - 1) ELSE filled END) AS propertysplitaddress,
  trim(CASE WHEN strpos(filled, ',') > 0 THEN substr(filled, strpos(filled, ',') + 1) END) AS propertysplitcity,
  CASE WHEN len({_PARTS}) >= 3 THEN trim(array_to_string({_PARTS}[1:len({_PARTS}) - 2], ',')) END AS ownersplitaddress,
  CASE WHEN len({_PARTS}) >= 2 THEN trim({_PARTS}[len({_PARTS}) - 1]) END AS ownersplitcity,
  trim({_PARTS}[len({_PARTS})]) AS ownersplitstate
FROM ({DEDUPED})"""
PROPERTY_SALES_BY_CITY = f"""SELECT propertysplitcity AS city, year(saledateconverted) AS sale_year, count(*)::BIGINT AS sales,
  sum(sale_price) AS total_sale_price, avg(sale_price) AS avg_sale_price,
  avg(CASE WHEN acreage > 0 THEN sale_price / acreage END) AS avg_price_per_acre
FROM ({PROPERTY_CLEAN}) GROUP BY 1, 2"""
