"""DuckDB reference query for the zone dimension."""

ZONE_DIMENSION = """
SELECT locationid, borough, zone_name, service_zone, count(*) OVER (PARTITION BY locationid) AS listed_times
FROM zone_lookup
WHERE locationid IS NOT NULL
QUALIFY line_no = max(line_no) OVER (PARTITION BY locationid)
"""
