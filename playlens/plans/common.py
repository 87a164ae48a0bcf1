"""SQL fragments shared by the reference queries of the jobs."""

from __future__ import annotations

# DuckDB fragments of the reference queries.
# The play count as a number: 1-18 ASCII digits after stripping spaces and tabs.
COUNT_SQL = (
    "CASE WHEN regexp_full_match(trim(play_count, ' ' || chr(9)), '[0-9]{1,18}') "
    "THEN CAST(trim(play_count, ' ' || chr(9)) AS BIGINT) END"
)
# Song and track IDs cut from a check line (characters 9-26 and 28-45).
SONG_CUT_SQL = "trim(substring(value, 9, 18), ' ')"
TRACK_CUT_SQL = "trim(substring(value, 28, 18), ' ')"
# Bare track ID of a feature row.
BARE_TRACK_SQL = "trim(replace(raw_track_id, chr(39), ''), ' ')"
# Moments rows joined to top-genre labels, with the Electronic flag.
LABELLED_SQL = f"""
SELECT m.track_id, m.sd1, m.sd2, m.sd3, m.sd4, m.sd5, m.a1, m.a2, m.a3, m.a4, m.a5, g.genre,
       CAST(CASE WHEN g.genre = 'Electronic' THEN 1 ELSE 0 END AS INTEGER) AS label
FROM (SELECT {BARE_TRACK_SQL} AS track_id, * EXCLUDE (raw_track_id) FROM moments_features) m
JOIN genre_labels g ON m.track_id = g.track_id
"""


def unit_hash_sql(seed: str, key_sql: str) -> str:
    """u(seed, key) in DuckDB: first 8 hex digits of md5(seed:key) / 2^32."""
    return f"(CAST(('0x' || substr(md5('{seed}:' || ({key_sql})), 1, 8)) AS BIGINT) / 4294967296.0)"
