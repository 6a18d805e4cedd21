"""Independent SQL (DuckDB dialect) for the farm target coding."""

from solvency.sources.schemas import FARM_RATIOS

_RATIOS = ", ".join(FARM_RATIOS)

FARM_BINARY_TARGET_SQL = f"""SELECT
  CAST(CASE WHEN diff IS NULL THEN NULL WHEN diff = 'sound' THEN 0 ELSE 1 END AS INTEGER) AS target,
  farm_id, county, status, farm_type, own_land, harvest, hectares, farmer_age, {_RATIOS}
FROM farms"""
