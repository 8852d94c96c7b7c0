"""DuckDB reference queries for the basketball reports."""

from tablelens.plans.sql import finite_or_null, round_half_even_sql, round_half_up_sql

_DRAFTS = "sum(CASE WHEN regexp_full_match(trim(draft_number, ' '), '[0-9]{1,9}') THEN draft_number::BIGINT END)"
SCORE = round_half_up_sql(f"""
    0.4 * avg({finite_or_null("pts")}) + 0.2 * (avg({finite_or_null("ts_pct")}) + avg({finite_or_null("ast_pct")})
    + coalesce(avg({finite_or_null("pts")}) / nullif({_DRAFTS}, 0), 0))""")

PLAYER_LEADERBOARD = f"""
    SELECT (row_number() OVER (ORDER BY weighted_score DESC NULLS LAST, player_name NULLS LAST))::INTEGER AS rank, *
    FROM (SELECT player_name, {SCORE} AS weighted_score FROM player_seasons GROUP BY player_name)
    QUALIFY rank <= 15"""

_LEADER_ROWS = f"player_seasons JOIN ({PLAYER_LEADERBOARD}) USING (player_name)"

LEADER_PROFILES = f"""
    SELECT rank, player_name, weighted_score, college, origin,
           {round_half_up_sql("h")} AS height, {round_half_up_sql("avg(h) OVER ()")} AS avg_height,
           {round_half_up_sql("h - avg(h) OVER ()")} AS height_diff,
           {round_half_up_sql("w")} AS weight, {round_half_up_sql("avg(w) OVER ()")} AS avg_weight,
           {round_half_up_sql("w - avg(w) OVER ()")} AS weight_diff,
           seasons_played, nb_of_teams, teams, {round_half_up_sql("points")} AS avg_points
    FROM (
        SELECT rank, player_name, weighted_score, max(college) AS college, max(country) AS origin,
               avg({finite_or_null("player_height")}) AS h, avg({finite_or_null("player_weight")}) AS w,
               avg({finite_or_null("pts")}) AS points, count(DISTINCT season) AS seasons_played,
               count(DISTINCT team_abbreviation) AS nb_of_teams,
               string_agg(DISTINCT team_abbreviation, ', ' ORDER BY team_abbreviation) AS teams
        FROM {_LEADER_ROWS} GROUP BY rank, player_name, weighted_score
    )"""

LEADER_PEAK_SEASONS = f"""
    WITH periods AS (
        SELECT rank, player_name, season AS best_season, {finite_or_null("age")} AS best_age, {SCORE} AS best_score
        FROM {_LEADER_ROWS} GROUP BY 1, 2, 3, 4
    ), peaks AS (
        SELECT *, lag(best_score) OVER career AS score_before, lead(best_score) OVER career AS score_after
        FROM periods WINDOW career AS (PARTITION BY rank ORDER BY best_season, best_age)
        QUALIFY row_number() OVER (PARTITION BY rank ORDER BY best_score DESC NULLS LAST, best_season, best_age) = 1
    )
    SELECT *, ({round_half_even_sql("avg(best_age) OVER ()", 0)})::INTEGER AS average_best_age,
           CASE WHEN best_age > avg(best_age) OVER () THEN 'above' ELSE 'below' END AS age_vs_average
    FROM peaks"""

LEADERS_BY_COLLEGE = f"""
    SELECT college, count(DISTINCT player_name) AS nb_of_players
    FROM {_LEADER_ROWS} WHERE college <> 'None' GROUP BY ALL"""

LEADERS_BY_TEAM = f"""
    SELECT team_abbreviation AS team, count(DISTINCT player_name) AS nb_of_top_players
    FROM {_LEADER_ROWS} GROUP BY ALL"""

LEADERS_BY_COUNTRY = f"""
    SELECT country, count(DISTINCT player_name) AS nb_of_players, min(rank) AS best_rank
    FROM {_LEADER_ROWS} WHERE country IS NOT NULL GROUP BY ALL"""

LEADER_REPORT_JOB = f"""
    SELECT 'player_leaderboard' AS report, player_name AS item, weighted_score AS value FROM ({PLAYER_LEADERBOARD})
    UNION ALL SELECT 'leader_profiles', player_name, avg_points FROM ({LEADER_PROFILES})
    UNION ALL SELECT 'leader_peak_seasons', player_name, best_score FROM ({LEADER_PEAK_SEASONS})
    UNION ALL SELECT 'leaders_by_college', college, nb_of_players FROM ({LEADERS_BY_COLLEGE})
    UNION ALL SELECT 'leaders_by_team', team, nb_of_top_players FROM ({LEADERS_BY_TEAM})"""

PLAYER_SEASON_SCORES_SQL = f"""
    SELECT player_name, (row_number() OVER career)::INTEGER AS period_no, season, age, weighted_score,
           lag(weighted_score) OVER career AS score_before, lead(weighted_score) OVER career AS score_after,
           (row_number() OVER best_first)::INTEGER AS score_rank
    FROM (
        SELECT player_name, season, {finite_or_null("age")} AS age, {SCORE} AS weighted_score
        FROM player_seasons GROUP BY 1, 2, 3
    )
    WINDOW career AS (PARTITION BY player_name ORDER BY season, age),
           best_first AS (PARTITION BY player_name ORDER BY weighted_score DESC, season, age)"""

LEADER_PEAK_SEASONS_SQL = LEADER_PEAK_SEASONS
