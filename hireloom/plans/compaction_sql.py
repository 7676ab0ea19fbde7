"""DuckDB SQL equivalent of the key audit returned by :mod:`hireloom.plans.compaction`."""

from hireloom.sql_parts import CHILD_TARGETS, FACT_TARGETS, tally

_STORED_ROWS = " UNION ALL ".join(
    [
        "SELECT entity, source, id, to_json(t) AS content FROM wh_dimensions t",
        *(
            f"SELECT '{entity}', source, id, to_json(t) FROM {table} t"
            for entity, table in (FACT_TARGETS | CHILD_TARGETS).items()
        ),
    ]
)

KEY_AUDIT = f"""
    SELECT entity, source, sum(copies)::BIGINT AS stored_rows, count(*) AS keys,
           {tally("copies > 1")} AS repeated_keys, {tally("versions > 1")} AS conflicting_keys,
           max(copies) AS most_rows
    FROM (SELECT entity, source, id, count(*) AS copies, count(DISTINCT content) AS versions
          FROM ({_STORED_ROWS}) GROUP BY ALL)
    GROUP BY ALL"""
