import pytest
from pyspark.sql import functions as F

from tests.builders import FIXTURE_PAGES, pages_df
from wikiroster.functions import text as TX
from wikiroster.functions import wikitext as W
from wikiroster.operators import extract as X
from wikiroster.operators import revisions as R


def one(spark, col):
    return spark.range(1).select(col.alias("v")).first()["v"]


@pytest.mark.parametrize(
    "title,key",
    [
        ("Ada Quill (poet)", "Ada Quill"),
        ("A (b) c", "A (b) c"),
        ("()", "()"),
        ("X (a) (b)", "X (a)"),
        (" Ada ", "Ada"),
    ],
)
def test_strip_qualifier(spark, title, key):
    assert one(spark, W.strip_qualifier(F.lit(title))) == key


def test_lead_section_rules(spark):
    assert one(spark, W.lead_section(F.lit("a\n===Early===\nb"))) == "a\n="
    assert one(spark, W.lead_section(F.lit("mid==x"))) == "mid"
    assert one(spark, W.lead_section(F.lit("no heading\n"))) == "no heading"
    assert one(spark, W.lead_section(F.lit("a==\nb"))) == "a"


def test_infobox_block(spark):
    assert one(spark, W.extract_infobox(F.lit("{{Infobox x | a = b }}\ntext"))) == ""
    assert one(spark, W.extract_infobox(F.lit("x {{INFOBOX p\n|a=1\n}}\n}}"))) == "{{INFOBOX p\n|a=1\n}}"


def test_templates(spark):
    assert one(spark, W.strip_templates(F.lit("{{a|{{b}}}}"))) == "{{a|}}"
    assert one(spark, W.strip_templates(F.lit("{{a|{{b}}}}"), passes=2)) == ""
    assert one(spark, W.count_template_openings(F.lit("{{{a"))) == 1


@pytest.mark.parametrize(
    "raw,iso",
    [
        ("{{birth date|df=y|1950|1|2}}", "1950-01-02"),
        ("1901-3-4", "1901-03-04"),
        ("2001-02-30", ""),
        ("4 March 1901", ""),
        ("1901", ""),
        ("c. 1850", ""),
        ("1938/6/23<ref>Parish book</ref>", "1938-06-23"),
        ("", ""),
    ],
)
def test_normalize_date(spark, raw, iso):
    assert one(spark, W.normalize_date(F.lit(raw))) == iso


@pytest.mark.parametrize(
    "raw,clean",
    [
        ("[[Oslo]], Norway", "Oslo, Norway"),
        ("[[Lima|the capital]]", "Lima"),
        ("Poet<br/>", "Poet"),
        ("{{hlist|A|b}}", ""),
        ("  Painter <small>(x)</small> ", "Painter (x)"),
    ],
)
def test_clean_field(spark, raw, clean):
    assert one(spark, W.clean_field(F.lit(raw))) == clean


def test_infobox_value_pattern(spark):
    box = "{{Infobox p\n| other_occupation = X\n| occupation =\n| birth_place = [[Lima|the capital]] \n}}"
    assert one(spark, W.infobox_field(F.lit(box), W.OCCUPATION_KEY)) == ""
    assert one(spark, W.infobox_field(F.lit(box), W.BIRTHPLACE_KEY)) == "[[Lima|the capital]] "
    box2 = "{{infobox p\n|Birth Date={{birth date|1950|1|2}}|x=1\n}}"
    assert one(spark, W.infobox_field(F.lit(box2), W.BORN_KEY)) == "{{birth date|1950|1|2}}"


def test_first_sentence_keeps_abbreviation_cut(spark):
    assert one(spark, W.describe_page(F.lit("Dr. X was here."))) == "Dr."
    assert one(spark, W.first_sentence(F.lit("  no end  "))) == ""


def test_tokens_golden(spark):
    toks = one(spark, TX.tokens(F.lit("O'Neil paid 3.14 in the U.S. for a_b e-mail, 1901-03-04 Éire")))
    assert toks == "o'neil paid 3.14 in the u.s for a_b e mail 1901 03 04 éire".split()


def test_blank_rule(spark):
    vals = [None, "", "   ", "\t", " a "]
    got = [one(spark, TX.is_blank(F.lit(v).cast("string"))) for v in vals]
    assert got == [True, True, True, False, False]


def test_fact_goldens(spark):
    arts = R.article_pages(pages_df(spark, FIXTURE_PAGES))
    facts = {r["name"]: r.asDict() for r in X.extract_facts(arts).collect()}
    assert set(facts) == {"Ada Quill", "Bo Marsh", "Gus Other"}
    assert facts["Ada Quill"] == {
        "name": "Ada Quill",
        "description": "Ada Quill was a Norwegian poet.",
        "born": "1901-03-04",
        "occupation": "Poet",
        "birthplace": "Oslo, Norway",
    }
    assert facts["Bo Marsh"] == {
        "name": "Bo Marsh",
        "description": "Bo Marsh plays jazz!",
        "born": "1950-01-02",
        "occupation": "",
        "birthplace": "Lima",
    }


def test_drop_reasons(spark):
    arts = R.article_pages(pages_df(spark, FIXTURE_PAGES))
    reasons = {r["title"]: r["reason"] for r in X.drop_reasons(arts).collect()}
    assert "Talk:Ada Quill" not in reasons
    assert reasons == {
        "Ada Quill": None,
        "Bo Marsh": None,
        "Gus Other": None,
        "Ed Void": "no_text",
        "Fay Plain": "no_marker",
        "Cy Oslo (painter)": "qualified",
        "Di Marsh": "no_infobox",
        "Hal Bare": "no_fact",
    }


def test_long_words_and_values_do_not_exhaust_the_stack(spark):
    from wikiroster.functions.text import tokens
    from wikiroster.functions.wikitext import OCCUPATION_KEY, infobox_field

    word, links = "a1" * 50_000, "[[x]] " * 10_000
    row = spark.createDataFrame([(word, "{{Infobox\n| occupation = " + links + "\n}}")], "w string, box string")
    found = row.select(tokens("w").alias("t"), infobox_field(F.col("box"), OCCUPATION_KEY).alias("v")).first()
    assert found["t"] == [word] and found["v"].count("[[x]]") == 10_000
