"""DuckDB reference queries for the final results of the leaderboard and NEO CSV ingestion streams."""

from tablelens.plans.basketball.sql import SCORE
from tablelens.plans.deliveries.sql import ingest_sql
from tablelens.sources.datasets import NEO_APPROACHES

LEADERBOARD_REFRESH_STREAM = f"""
    SELECT player_name, n_rows, weighted_score, CASE WHEN place <= 15 THEN place::INTEGER END AS rank
    FROM (
        SELECT *, row_number() OVER (ORDER BY weighted_score DESC NULLS LAST, player_name NULLS LAST) AS place
        FROM (SELECT player_name, count(*) AS n_rows, {SCORE} AS weighted_score FROM player_seasons GROUP BY 1)
    )"""

NEO_CSV_INGEST_STREAM = ingest_sql("neo", NEO_APPROACHES)
