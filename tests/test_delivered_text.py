"""Play counts cleaned from delivered text files."""

from playlens.plans.cleaning import EXPORT_SCHEMA, clean_delivered_triplets, export_plays
from playlens.schemas import schema
from playlens.sources.text import read_delimited, write_delimited


def test_odd_text_survives_and_bad_rows_go(spark, workdir):
    odd = [None, "", " a ", "a\tb", "a\nb", "a\r\nb", "a\rb", 'say "hi"', "back\\slash", 'end\\"', "\\", "é中", '"', "#x"]
    rows = [(user, f"S{k}", " 3 ", None) for k, user in enumerate(odd)]
    bad = [("u", "SOAAAAAAAAAAAAAAAA", "2", None), ("u", "S1", "x", None), ("u", None, "0", None)]
    reports = spark.createDataFrame(rows + bad, schema("user_id string, song_id string, play_count string, logged_at timestamp"))
    write_delimited(reports, f"{workdir}/reports", sep="\t")
    lines = spark.createDataFrame([("ERROR: <SOAAAAAAAAAAAAAAAA TRAAAAAAAAAAAAAAAA>",)], "value string")
    lines.write.text(f"{workdir}/lines")
    found = clean_delivered_triplets(spark, f"{workdir}/reports", f"{workdir}/lines").collect()
    assert {r["song_id"]: r["user_id"] for r in found} == {f"S{k}": user for k, user in enumerate(odd)}
    assert len(found) == len(odd) and {r["play_count"] for r in found} == {3}


def test_exported_plays_keep_line_breaks(spark, workdir):
    ids = ["a\nb", 'say "x"\r\n', "", None, "plain"]
    plays = spark.createDataFrame([(user, "S", 3) for user in ids], EXPORT_SCHEMA)
    export_plays(plays, f"{workdir}/plays")
    found = read_delimited(spark, f"{workdir}/plays", EXPORT_SCHEMA, line_breaks=True).collect()
    assert sorted(r.user_id or "-" for r in found) == sorted(user or "-" for user in ids)
