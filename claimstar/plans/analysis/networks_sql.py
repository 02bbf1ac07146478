"""DuckDB reference queries for the policy graph jobs."""

from claimstar.functions.rules_sql import select_non_null, known

_POLICY_IDENTIFIERS = " UNION ".join(
    select_non_null(
        f"{known('police')} AS police, '{name}' AS kind, {known(name)} AS shared",
        "claim_openings",
    )
    for name in ("tele", "cin", "immatriculation_assure")
)

_LINKS = f"""
carried AS ({_POLICY_IDENTIFIERS}),
links AS MATERIALIZED (
    SELECT DISTINCT x.police AS a, y.police AS b FROM carried AS x JOIN carried AS y USING (kind, shared)
)
"""

POLICY_LINK_CLUSTERS_SQL = f"""
WITH RECURSIVE {_LINKS}, reach(police, other) AS (
    SELECT police, police FROM claim_openings WHERE {known("police")} IS NOT NULL
    UNION
    SELECT police, b FROM reach JOIN links ON a = other
)
SELECT police, min(other) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY police
"""

FRAUD_LINK_DISTANCE_SQL = f"""
WITH RECURSIVE {_LINKS}, reached(police, hops, nearest_source) USING KEY (police) AS (
    SELECT DISTINCT police, 0, police FROM claim_openings
    WHERE {known("police")} IS NOT NULL AND decision_final_investigation = 'FRAUDE'
    UNION ALL
    SELECT b, hops + 1, min(nearest_source) FROM reached JOIN links ON a = police
    WHERE b NOT IN (SELECT police FROM recurring.reached) GROUP BY b, hops
)
SELECT * FROM reached
"""
