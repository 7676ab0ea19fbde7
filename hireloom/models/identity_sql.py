"""DuckDB SQL equivalent of :mod:`hireloom.models.identity`."""

from hireloom.sql_parts import CANDIDATES, normalize_text

IDENTITY_CLUSTERS = f"""
    WITH RECURSIVE people AS MATERIALIZED (
        SELECT source, id, row_number() OVER (ORDER BY source, id) AS person,
               ['email:' || nullif({normalize_text("email")}, ''),
                'phone:' || nullif(regexp_replace(phone, '[^0-9]', '', 'g'), '')] AS contacts
        FROM {CANDIDATES}),
    spokes AS (
        SELECT person, min(person) OVER (PARTITION BY contact) AS hub
        FROM (SELECT person, unnest(contacts) AS contact FROM people) WHERE contact IS NOT NULL),
    edges AS MATERIALIZED (
        SELECT person AS a, hub AS b FROM spokes UNION SELECT hub, person FROM spokes),
    reached (person, origin) AS (
        SELECT person, person FROM people ANTI JOIN (FROM spokes WHERE hub < person) USING (person)
        UNION
        SELECT b, origin FROM reached JOIN edges ON a = person WHERE origin < b),
    clusters AS (SELECT person, min(origin) AS origin FROM reached GROUP BY ALL)
    SELECT p.source, p.id, o.source AS cluster_source, o.id AS cluster_id,
           count(*) OVER (PARTITION BY origin) AS cluster_size
    FROM people p JOIN clusters USING (person) JOIN people o ON o.person = origin"""
