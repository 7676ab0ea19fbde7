"""DuckDB SQL equivalents of the exact-count reports in :mod:`hireloom.reports.sourcing`."""

from hireloom.reports.recruiting_sql import ENRICHED_APPLICATIONS
from hireloom.sql_parts import APPLICATIONS, normalize_text, tally, truncate_to_utc_date

MONTHLY_SITES = f"""
    SELECT source, {truncate_to_utc_date("month", "created")} AS month_start,
           {normalize_text("referring_site")} AS site, count(*) AS applications,
           {tally("is_rejected")} AS rejected,
           {tally("NOT is_rejected AND stage_type = 'hired'")} AS hired
    FROM {ENRICHED_APPLICATIONS} WHERE created IS NOT NULL GROUP BY ALL"""

FREQUENT_SITES = f"""
    SELECT site, applications
    FROM (SELECT {normalize_text("referring_site")} AS site, count(*) AS applications
          FROM {APPLICATIONS} WHERE site IS NOT NULL GROUP BY ALL)
    QUALIFY 100 * applications >= sum(applications) OVER ()"""
