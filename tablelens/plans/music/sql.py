"""DuckDB SQL queries for the deterministic results of the hit-song analysis."""

from tablelens.plans.deliveries.sql import ingest_sql
from tablelens.plans.music.reports import EUROPEAN_COUNTRIES, SONG_MEASURES
from tablelens.plans.sql import (
    bin_index_sql,
    box_stats_sql,
    correlations_sql,
    parse_decimal_sql,
    describe_sql,
    finite_or_null,
    round_half_even_sql,
    histogram_sql,
    quote_literals,
)
from tablelens.sources.datasets import AUDIO_FEATURES, CHART_TRACKS, LYRIC_THEMES

TRACKS_CLEAN = f"""
    SELECT row_id, country, title, artist, album_single, album, genre_new AS genre, released AS release_date,
           CASE WHEN month(released) IN (3, 4, 5) THEN 'Spring' WHEN month(released) IN (6, 7, 8) THEN 'Summer'
                WHEN month(released) IN (9, 10, 11) THEN 'Autumn' ELSE 'Winter' END AS release_season,
           {finite_or_null("popularity")} AS popularity, top10_dummy, {parse_decimal_sql("artist_followers")} AS artist_followers,
           {parse_decimal_sql("duration_ms")} / 60000 AS duration_min,
           {", ".join(f"{parse_decimal_sql(feature)} AS {feature}" for feature in AUDIO_FEATURES)},
           {", ".join(f"{finite_or_null(theme)} AS {theme}" for theme in LYRIC_THEMES)}
    FROM (SELECT *, CASE WHEN regexp_full_match(release_date, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
                              AND release_date[:4] BETWEEN '1678' AND '2261'
                         THEN try_cast(release_date AS DATE) END AS released
          FROM chart_tracks)"""

_COHORTS = f"""
    WITH tracks AS MATERIALIZED (
        SELECT *, (SELECT quantile_cont({finite_or_null("popularity")}, 0.75) FROM chart_tracks WHERE top10_dummy = 1)
                  AS threshold
        FROM ({TRACKS_CLEAN})
    ), hits AS (FROM tracks WHERE top10_dummy = 1 AND popularity >= threshold),
    non_hits AS (FROM tracks ANTI JOIN hits ON tracks.title IS NOT DISTINCT FROM hits.title),
    genres AS (
        SELECT genre, (row_number() OVER (ORDER BY count(*) DESC, genre))::INTEGER AS rank, count(*) AS hit_rows,
               avg(popularity) AS genre_popularity
        FROM hits WHERE genre IS NOT NULL GROUP BY genre
    ), top_genre_hits AS (FROM hits WHERE genre IN (SELECT genre FROM genres WHERE rank <= 5)),
    artists AS (
        SELECT artist, count(*) AS appearances, count(DISTINCT title) AS unique_hits,
               first(artist_followers ORDER BY row_id) FILTER (artist_followers IS NOT NULL) AS followers
        FROM hits WHERE artist IS NOT NULL GROUP BY artist
    ), stars AS (
        SELECT artist, row_number() OVER (ORDER BY unique_hits DESC, appearances DESC, artist) AS star
        FROM artists QUALIFY star <= 2
    ), songs AS (
        SELECT artist, title, album_single, album, release_season, genre,
               {", ".join(f"avg({measure}) AS {measure}" for measure in SONG_MEASURES)}
        FROM hits JOIN stars USING (artist) WHERE title || album_single || album || genre IS NOT NULL GROUP BY ALL
    )"""

_COLUMN_COUNTS = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, {position} AS position, '{data_type}' AS data_type, count(*) AS total_rows,
               count({name}) FILTER ({f"NOT isnan({name})" if data_type == "double" else "true"}) AS present_rows
        FROM chart_tracks"""
    for position, (name, data_type) in enumerate(CHART_TRACKS.columns.items(), start=1)
)
TRACKS_COLUMN_PROFILE = f"""
    SELECT column_name, position, data_type, CASE data_type WHEN 'string' THEN 'text' ELSE 'numeric' END AS kind,
           total_rows, present_rows, total_rows - present_rows AS missing_rows,
           100 * missing_rows / nullif(total_rows, 0) AS missing_pct,
           (row_number() OVER (ORDER BY present_rows, position))::INTEGER AS missing_rank
    FROM ({_COLUMN_COUNTS})"""

GENRE_DOMAIN_SIZES = """
    SELECT 'genre' AS column_name, count(DISTINCT [genre]) AS distinct_values FROM chart_tracks
    UNION ALL SELECT 'genre_new', count(DISTINCT [genre_new]) FROM chart_tracks"""

FOLLOWERS_POPULARITY_SCALED = f"""
    SELECT row_id, followers, CASE WHEN followers > -1 THEN ln(1 + followers) END AS log_followers,
           (followers - avg(followers) OVER ()) / coalesce(nullif(stddev_pop(followers) OVER (), 0), 1)
               AS followers_scaled,
           (popularity - avg(popularity) OVER ()) / coalesce(nullif(stddev_pop(popularity) OVER (), 0), 1)
               AS popularity_scaled
    FROM (SELECT row_id, artist_followers AS followers, popularity FROM ({TRACKS_CLEAN}))"""

FOLLOWERS_POPULARITY_DENSITY = f"""
    SELECT 'log_followers' AS feature_x, 'popularity' AS feature_y, bin_x, bin_y, count(*) AS n_rows
    FROM (SELECT {bin_index_sql("ln(1 + artist_followers)")} AS bin_x, {bin_index_sql("popularity")} AS bin_y
          FROM ({TRACKS_CLEAN}) WHERE artist_followers > -1 AND popularity IS NOT NULL)
    GROUP BY ALL"""

ARTIST_POPULARITY_BOXES = box_stats_sql(
    "(SELECT artist, popularity AS value FROM chart_tracks WHERE artist IS NOT NULL AND isfinite(popularity))",
    "artist",
)

TOP_TEN_POPULARITY = describe_sql(
    f"({TRACKS_CLEAN}) WHERE top10_dummy = 1", ["popularity"]
)

HIT_RELEASE_DATES = f"""{_COHORTS}
    SELECT release_date, (row_number() OVER (ORDER BY release_date))::INTEGER AS position, count(*) AS hit_rows
    FROM hits WHERE release_date IS NOT NULL GROUP BY release_date"""

HIT_RELEASE_SEASONS = f"""{_COHORTS}
    SELECT position, release_season, nullif(count(row_id), 0) AS hit_rows
    FROM (VALUES (1, 'Winter'), (2, 'Spring'), (3, 'Summer'), (4, 'Autumn')) AS seasons(position, release_season)
    LEFT JOIN hits USING (release_season) GROUP BY ALL"""

HIT_GENRE_RANKING = f"""{_COHORTS}
    SELECT *, 100 * mean_popularity / nullif(sum(mean_popularity) OVER (), 0) AS popularity_pct
    FROM (SELECT genre, rank, hit_rows, CASE WHEN rank <= 5 THEN genre_popularity END AS mean_popularity
          FROM genres)"""

HIT_GENRES_BY_COUNTRY = f"""{_COHORTS}
    SELECT country, genre, count(*) AS hit_rows FROM top_genre_hits WHERE country IS NOT NULL GROUP BY ALL"""

GENRE_SEASON_SHARES = f"""{_COHORTS}
    SELECT genre, release_season, count(row_id) AS hit_rows, count(row_id) / genre_hits AS share
    FROM (SELECT genre, hit_rows AS genre_hits,
                 unnest((SELECT list(DISTINCT release_season) FROM top_genre_hits)) AS release_season
          FROM genres WHERE rank <= 5)
    LEFT JOIN top_genre_hits USING (genre, release_season) GROUP BY genre, release_season, genre_hits"""

HIT_MARKET_COHORTS = _COHORTS + " UNION ALL ".join(
    f"""SELECT '{feature}' AS feature, avg({feature}) FILTER (country = 'USA') AS hits_usa,
               avg({feature}) FILTER (country IN ({quote_literals(EUROPEAN_COUNTRIES)})) AS hits_europe,
               avg({feature}) FILTER (country IS NULL OR country NOT IN ({quote_literals(EUROPEAN_COUNTRIES)})) AS hits_other,
               avg({feature}) FILTER (country = 'Global') AS hits_global
        FROM hits"""
    for feature in AUDIO_FEATURES
)

HIT_FORMAT_SHARES = f"""{_COHORTS}
    SELECT avg(CASE WHEN album_single LIKE '%single%' THEN 100 ELSE 0 END) AS single_pct,
           avg(CASE WHEN album_single LIKE '%album%' THEN 100 ELSE 0 END) AS album_pct,
           avg(CASE WHEN artist LIKE '% - %' THEN 100 ELSE 0 END) AS hit_collab_pct,
           (SELECT avg(CASE WHEN artist LIKE '% - %' THEN 100 ELSE 0 END) FROM tracks) AS all_collab_pct
    FROM hits"""

THEME_CORRELATIONS = _COHORTS + " UNION ALL ".join(
    f"SELECT '{cohort}' AS cohort, * FROM ({correlations_sql(f'{cohort}s', ('popularity', *LYRIC_THEMES))})"
    for cohort in ("hit", "non_hit")
)

DURATION_POPULARITY_DENSITY = _COHORTS + " UNION ALL ".join(
    f"""SELECT '{cohort}' AS cohort, popularity_bin, duration_bin, count(*) AS n_rows,
               avg(duration_min) AS mean_duration_min
        FROM (SELECT duration_min, {bin_index_sql("popularity")} AS popularity_bin, {bin_index_sql("duration_min")} AS duration_bin
              FROM {cohort}s WHERE popularity IS NOT NULL AND duration_min IS NOT NULL)
        GROUP BY popularity_bin, duration_bin""" for cohort in ("hit", "non_hit")
)

TOP_HIT_ARTISTS = _COHORTS + " UNION ALL ".join(
    f"""SELECT '{ranking}' AS ranking, (row_number() OVER (ORDER BY {order_by}, artist))::INTEGER AS position, *
        FROM artists QUALIFY position <= {limit}"""
    for ranking, limit, order_by in (
        ("appearances", 20, "appearances DESC"),
        ("unique_hits", 20, "unique_hits DESC"),
        (
            "hits_first",
            10,
            "unique_hits DESC, appearances DESC, followers DESC NULLS LAST",
        ),
        (
            "followers_first",
            10,
            "followers DESC NULLS LAST, appearances DESC, unique_hits DESC",
        ),
    )
)

ARTIST_TOP_TITLES = f"""{_COHORTS}
    SELECT artist, (row_number() OVER (PARTITION BY artist ORDER BY count(*) DESC, title))::INTEGER AS position,
           title, count(*) AS hit_rows
    FROM hits WHERE artist IS NOT NULL AND title IS NOT NULL GROUP BY artist, title QUALIFY position <= 10"""

STAR_SONG_PROFILES = f"{_COHORTS} FROM songs"

STAR_HEAD_TO_HEAD = f"""{_COHORTS},
    placed AS (
        SELECT *, (row_number() OVER (PARTITION BY star ORDER BY popularity DESC))::INTEGER AS position
        FROM songs JOIN stars USING (artist)
    )
    SELECT position, a.artist AS artist_a, b.artist AS artist_b,
           ({round_half_even_sql("a.popularity", 0, 6)})::BIGINT AS popularity_a,
           ({round_half_even_sql("b.popularity", 0, 6)})::BIGINT AS popularity_b,
           ({round_half_even_sql("a.popularity - b.popularity", 0, 6)})::BIGINT AS difference
    FROM placed AS a JOIN placed AS b USING (position) WHERE a.star = 1 AND b.star = 2 AND position <= 3"""

STAR_SONG_SUMMARY = f"{_COHORTS} {describe_sql('songs', SONG_MEASURES)}"

STAR_SONG_CORRELATIONS = f"{_COHORTS} FROM ({correlations_sql('songs', SONG_MEASURES)})"

STAR_POPULARITY_BOXES = _COHORTS + box_stats_sql(
    "(SELECT artist, popularity AS value FROM songs)", "artist"
)

STAR_DURATION_HISTOGRAM = f"{_COHORTS} {histogram_sql('songs', 'duration_min', 30)}"

STAR_DURATION_POPULARITY = f"""{_COHORTS}
    SELECT artist, popularity_bin, duration_bin, count(*) AS n_songs,
           avg(popularity) AS mean_popularity, avg(duration_min) AS mean_duration_min
    FROM (SELECT *, {bin_index_sql("popularity", 1e-9)} AS popularity_bin, {bin_index_sql("duration_min", 1e-9)} AS duration_bin
          FROM songs WHERE popularity IS NOT NULL AND duration_min IS NOT NULL)
    GROUP BY artist, popularity_bin, duration_bin"""

STAR_GENRE_POPULARITY = f"""{_COHORTS}
    SELECT genre, count(*) AS n_songs, avg(popularity) AS mean_popularity FROM songs GROUP BY genre"""

HIT_ANALYSIS_JOB = f"""{_COHORTS}
    SELECT row_id, title, popularity, threshold,
           CASE WHEN row_id IN (SELECT row_id FROM hits) THEN 'hit'
                WHEN row_id IN (SELECT row_id FROM non_hits) THEN 'non_hit' ELSE 'hit_title' END AS cohort,
           release_season
    FROM tracks"""

TRACKS_SPARSE_ENCODING = f"""
    WITH records AS (
        SELECT 'chart_tracks' AS source, row_id AS record_no, [country, genre, artist, album] AS cells FROM chart_tracks
        UNION ALL
        SELECT file_name, line_no, [country, genre, artist, album]
        FROM ({ingest_sql("tracks", CHART_TRACKS)}) WHERE status = 'ok'
    ), cells AS (
        SELECT source, record_no, generate_subscripts(cells, 1) AS block, unnest(cells) AS value FROM records
    ), entries AS (
        SELECT *, (row_number() OVER (ORDER BY block, value) - 1)::INTEGER AS number
        FROM (SELECT DISTINCT block, value FROM cells WHERE source = 'chart_tracks' AND value IS NOT NULL)
    )
    SELECT source, record_no, (SELECT count(*)::INTEGER FROM entries) AS n_features,
           coalesce(list(number ORDER BY number) FILTER (number IS NOT NULL), []) AS indices
    FROM cells LEFT JOIN entries USING (block, value) GROUP BY source, record_no"""
