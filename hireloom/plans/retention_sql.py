"""DuckDB SQL equivalent of the job result in :mod:`hireloom.plans.retention`."""

from hireloom.sql_parts import parse_timestamp, tally

ERASED_CANDIDATES = f"""
    SELECT source, id,
           greatest(max({parse_timestamp("created_at")}), max({parse_timestamp("updated_at")})) AS last_contact,
           {tally("kind = 'candidate'")} AS candidate_rows,
           {tally("kind = 'activity'")} AS activity_rows,
           {tally("kind = 'application'")} AS application_rows
    FROM (SELECT 'candidate' AS kind, source, id, created_at, updated_at FROM wh_candidates
          UNION ALL SELECT 'activity', source, candidate_id, created_at, NULL FROM wh_activities
          UNION ALL
          SELECT 'application', source, candidate_id, created_at, updated_at FROM wh_applications)
    GROUP BY ALL
    HAVING candidate_rows > 0 AND last_contact < TIMESTAMPTZ '2022-11-12 00:00:00+00'"""
