"""DuckDB reference query for the database load."""

from claimstar.functions.rules_sql import ALL_EXTRACTS, natural_fact

STAR_LOAD_DATABASE_SQL = f"SELECT DISTINCT {natural_fact()} FROM {ALL_EXTRACTS}"
