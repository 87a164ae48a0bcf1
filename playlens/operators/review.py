"""Which failed song/track checks to look at first: those that cost the most plays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlens.functions.text import strip_spaces
from playlens.operators.cleaning import check_pairs, effective_mismatch_pairs, valid_plays
from playlens.operators.ordering import preceding_sums

# The names of a check line start after the IDs and stand on both sides of this sign.
NAMES_FROM = 48
NAMES_SIGN = "!="


def checked_names(line: str = "value") -> tuple[Column, Column]:
    """The song's and the track's name in a check line.

    Without the sign between them, all text counts as the song's name and the track's name
    is null.  A line that ends before its names gives an empty song name.
    """
    text = F.substring(F.col(line), F.lit(NAMES_FROM), F.char_length(line))
    sign = F.instr(text, NAMES_SIGN)
    song = F.when(sign > 0, F.substring(text, F.lit(1), sign - 1)).otherwise(text)
    track = F.when(sign > 0, F.substring(text, sign + len(NAMES_SIGN), F.char_length(text)))
    return strip_spaces(song), strip_spaces(track)


def review_queue(triplets: DataFrame, mismatch_lines: DataFrame, accepted_lines: DataFrame) -> DataFrame:
    """Every mismatched pair that was not accepted by hand, numbered by the plays it costs.

    The plays of a song count for each of its pairs.  Only plays of listed songs are
    shuffled, after they were summed inside each task.  Of several lines for one pair, the
    first in byte order gives the names.  Lines that end before their song ID are left out.
    """
    song_name, track_name = checked_names("line")
    lines = check_pairs(mismatch_lines).groupBy("song_id", "track_id").agg(F.min("value").alias("line"))
    pairs = effective_mismatch_pairs(mismatch_lines, accepted_lines).where("song_id <> ''").join(
        lines, ["song_id", "track_id"]
    ).select(
        "song_id", "track_id", song_name.alias("song_name"), track_name.alias("track_name")
    )
    by_user = valid_plays(triplets).join(pairs.select("song_id"), "song_id", "left_semi").groupBy("song_id", "user_id").agg(
        F.sum("play_count").alias("plays")
    )
    cost = by_user.groupBy("song_id").agg(F.sum("plays").alias("plays"), F.count("user_id").alias("listeners"))
    queue = pairs.join(cost, "song_id", "left").fillna(0, ["plays", "listeners"]).select(
        "*", (-F.col("plays")).alias("fewest"), F.lit(1).cast("long").alias("one")
    )
    return preceding_sums(queue, ["fewest", "song_id", "track_id"], ["one"]).select(
        (F.col("before_one") + 1).alias("position"), "song_id", "track_id", "song_name", "track_name", "plays", "listeners"
    )
