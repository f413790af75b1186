"""The file-level commands end to end, on a roster TSV and an XML dump written here."""

import bz2
from dataclasses import replace
from xml.sax.saxutils import escape

import pytest
from pyspark.sql import functions as F

from tests.builders import ADA, BO, FIXTURE_ROSTER
from wikiroster.functions.query_syntax import QuerySyntaxError
from wikiroster.operators import index as I
from wikiroster.operators import search as S
from wikiroster.plans import commands, people_search
from wikiroster.sources.tsv import read_tsv


def dump_xml(pages):
    out = ["<mediawiki>", "  <siteinfo><sitename>T</sitename></siteinfo>"]
    for i, (title, ns, text) in enumerate(pages, 1):
        out.append(
            f"  <page><title>{escape(title)}</title><ns>{ns}</ns><id>{i}</id><revision><id>{i * 10}</id>"
            f"<timestamp>2024-01-0{i % 9 + 1}T00:00:00Z</timestamp>"
            f'<text bytes="{len(text)}" xml:space="preserve">{escape(text)}</text></revision></page>'
        )
    out.append("</mediawiki>")
    return "\n".join(out) + "\n"


def test_merge_index_search(spark, tmp_path):
    roster_tsv = tmp_path / "roster.tsv"
    header = "Name\tBorn\tOccupation\tBirthplace\tDescription\n"
    rows = []
    for r in FIXTURE_ROSTER:
        rows.append("\t".join("" if v is None else v for v in (r[1], r[2], r[6], r[7], r[8])))
    roster_tsv.write_text(header + "\n".join(rows) + "\n", encoding="utf-8")
    dump = tmp_path / "dump.xml"
    dump.write_text(dump_xml([("Ada Quill", 0, ADA), ("Bo Marsh", 0, BO), ("Talk:Ada Quill", 1, ADA)]), encoding="utf-8")

    report = commands.merge(spark, str(roster_tsv), str(dump), str(tmp_path / "out"), single_file=True).first()
    assert (report["roster_rows"], report["matched_facts"], report["total_conflicts"]) == (4, 2, 2)
    merged = {r["Name"]: r for r in read_tsv(spark, str(tmp_path / "out")).collect()}
    assert merged["Ada Quill"]["Born"] == "1901-03-04"
    assert merged["Ada Quill"]["Description"] == "Ada Quill was a Norwegian poet."
    assert merged["Bo Marsh"]["Occupation"] == "Drummer"

    docs = commands.index(spark, str(tmp_path / "out"), str(tmp_path / "idx")).first()["documents"]
    assert docs == 4
    hits = commands.search(spark, str(tmp_path / "idx"), "poet OR drummer", cols=("name", "description")).collect()
    assert {h["name"] for h in hits} == {"Ada Quill", "Bo Marsh"}
    assert {h["total"] for h in hits} == {len(hits)}
    with pytest.raises(QuerySyntaxError):
        commands.search(spark, str(tmp_path / "idx"), '"unclosed')


def test_a_failed_write_keeps_the_earlier_index(spark, tmp_path):
    def built(occupation):
        return I.build_index(spark.createDataFrame([(1, occupation)], "doc_id bigint, occupation string"), "doc_id")

    def stored():
        found = I.load_index(spark, str(tmp_path / "idx"))
        return found.docs.first()["occupation"], found.postings.first()["term"]

    I.save_index(built("poet"), str(tmp_path / "idx"))
    fails = F.when(F.col("tf") > 0, F.raise_error(F.lit("made up for the test")).cast("int")).otherwise(F.col("tf"))
    painter = built("painter")
    with pytest.raises(Exception, match="made up for the test"):
        I.save_index(replace(painter, postings=painter.postings.withColumn("tf", fails)), str(tmp_path / "idx"))
    assert stored() == ("poet", "poet")
    I.save_index(painter, str(tmp_path / "idx"))
    assert stored() == ("painter", "painter")


def test_searches_are_answered_together_whatever_fails(spark, sf001):
    rows = commands.search_command(spark, sf001).collect()
    found = {q: sorted((r for r in rows if r["query_text"] == q), key=lambda r: r["rank"]) for q in {r["query_text"] for r in rows}}
    people = people_search.search_people(spark, sf001).collect()
    shown = ("rank", "doc_id", "name", "description", "score")
    assert [[r[c] for c in shown] for r in found["jazz singer"]] == [[r[c] for c in shown] for r in people]
    index = people_search.enriched_people_index(spark, sf001)
    phrase = S.across_fields(S.match_phrase(index, ["jazz", "singer"])).orderBy(F.desc("score"), "doc_id").collect()
    assert [r["doc_id"] for r in found['"jazz singer"'] if r["rank"]] == [r["doc_id"] for r in phrase[:10]]
    assert {r["total"] for r in found['"jazz singer"']} == {len(phrase)}
    (none,), (failed,) = found["zzyzx"], found['"unclosed singer']
    assert (none["rank"], none["total"], none["doc_id"], none["name"], none["error"]) == (0, 0, None, None, None)
    assert (failed["rank"], failed["total"], failed["score"]) == (0, None, None) and failed["error"]


@pytest.mark.parametrize("packed", [False, True])
def test_malformed_pages_are_set_aside_alone(spark, tmp_path, packed):
    """The dump is damaged on purpose: a page is cut off, one has a misspelt end, and the last one stops early."""
    good = [dump_xml([(title, 0, ADA)]).split("</siteinfo>")[1].split("</mediawiki>")[0] for title in ("Ada Quill", "Bo Marsh", "Cy Oslo")]
    cut = "<page><title>Cut Off</title><ns>0</ns><id>7</id><revision><id>70</id><text>{{Infobox"
    misspelt = good[2].replace("</page>", "</pgae>")
    dump = "<mediawiki>\n<siteinfo><sitename>T</sitename></siteinfo>" + good[0] + cut + good[1] + misspelt + good[2] + cut + "\n</mediawiki>\n"
    name = "dump.xml.bz2" if packed else "dump.xml"
    (tmp_path / name).write_bytes(bz2.compress(dump.encode()) if packed else dump.encode())
    (tmp_path / "roster.tsv").write_text("name\toccupation\nAda Quill\t\nBo Marsh\t\nCy Oslo\t\nCut Off\t\n")
    paths = [str(tmp_path / p) for p in ("roster.tsv", name, "out")]
    report = commands.merge(spark, *paths, single_file=True, quarantine_path=str(tmp_path / "bad")).first()
    assert (report["pages"], report["malformed_pages"], report["matched_facts"], report["roster_rows"]) == (3, 3, 3, 4)
    bad = spark.read.parquet(str(tmp_path / "bad")).collect()
    assert {r["source_file"] for r in bad} == {name} and sum("Cut Off" in r["record"] for r in bad) == 2
    merged = {r["name"]: r["occupation"] for r in read_tsv(spark, paths[2]).collect()}
    assert merged == {"Ada Quill": "Poet", "Bo Marsh": "Poet", "Cy Oslo": "Poet", "Cut Off": None}
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        commands.merge(spark, paths[0], str(tmp_path / "missing.xml"), paths[2])
    assert read_tsv(spark, paths[2]).count() == 4
