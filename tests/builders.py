"""Small input tables built in tests, with the shapes of the real inputs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from wikiroster.plans.inputs import ROSTER_COLUMNS
from wikiroster.plans.requests import parse_texts

PAGES_DDL = (
    "page_id bigint, title string, ns int, redirect struct<_title: string>, "
    "revision struct<id: bigint, parentid: bigint, timestamp: timestamp, "
    "contributor: struct<username: string, id: bigint, ip: string>, comment: string, "
    "text: struct<_VALUE: string, _bytes: bigint>>, dump_file string"
)


def page_row(page_id, title, text, ns=0, rev_id=None, ts=None, dump_file="d1", redirect=None):
    rev_id = rev_id if rev_id is not None else page_id * 10
    ts = ts if ts is not None else dt.datetime(2024, 1, 1)
    text_struct = None if text is ... else (text, None if text is None else len(text.encode()))
    return (
        page_id,
        title,
        ns,
        None if redirect is None else (redirect,),
        (rev_id, None, ts, ("ed", 1, None), "", text_struct),
        dump_file,
    )


def pages_df(spark, rows):
    return spark.createDataFrame(rows, PAGES_DDL)


def roster_df(spark, rows):
    """Rows of (entry_id, name, born, died, gender, nationality, occupation, birthplace, description)."""
    ddl = ", ".join(["entry_id bigint"] + [f"{c} string" for c in ROSTER_COLUMNS[1:]])
    return spark.createDataFrame(rows, ddl)


def parse_query(text):
    """The error and nodes of one query text."""
    texts = SparkSession.getActiveSession().createDataFrame([(text,)], "query_text string")
    return parse_texts(texts).first()["parsed"].asDict(recursive=True)


ADA = """{{Infobox person
| birth_date = 1901-3-4
| birth_place = [[Oslo]], Norway
| occupation = Poet<br/>
}}
Ada Quill was a [[Norway|Norwegian]] poet.[1] More text.
==Life==
"""

BO = """{{infobox musician
| birth_date = {{birth date|df=y|1950|1|2}}
| birth_place = [[Lima|the capital]]
| occupation =
}}
Bo Marsh{{efn|note}} plays [https://example.org jazz]!
"""

GUS = """{{Infobox person
| occupation = Baker
}}
Gus Other bakes.
"""

FIXTURE_PAGES = [
    page_row(1, "Ada Quill", ADA),
    page_row(2, "Bo Marsh", BO),
    page_row(3, "Talk:Ada Quill", ADA, ns=1),
    page_row(4, "Ed Void", None),
    page_row(5, "Fay Plain", "{{INFOBOX person\n| occupation = Cook\n}}\nFay Plain cooks."),
    page_row(6, "Cy Oslo (painter)", "{{Infobox person\n| occupation = Painter\n}}\nCy Oslo paints."),
    page_row(7, "Di Marsh", "{{Infobox person | occupation = Drummer }}\nDi Marsh drums."),
    page_row(8, "Hal Bare", "{{Infobox person\n| spouse = Nobody\n}}\nno sentence here"),
    page_row(9, "Gus Other", GUS),
]

FIXTURE_ROSTER = [
    (1, "Ada Quill", "1901-03-05", None, None, None, None, "Bergen", None),
    (2, "Bo Marsh", None, None, None, None, "Drummer", "Lima", "Own text."),
    (3, "Cy Oslo", "1920-01-01", None, None, None, "Painter", None, None),
    (4, "Di Marsh", None, None, None, None, " ", "Oslo", None),
]

SEARCH_RECORDS = [
    (0, "Ada Quill", "Poet", None, "Ada Quill was a poet."),
    (1, "Bo Marsh", "Jazz poet", "Oslo", "Bo Marsh wrote jazz songs in Oslo."),
    (2, "Cy Oslo", "Painter", "Lima", None),
    (3, "Di Marsh", "Jazz singer", "Oslo", "A singer and a painter."),
]


def search_records_df(spark):
    return spark.createDataFrame(
        SEARCH_RECORDS, "doc_id bigint, Name string, Occupation string, Birthplace string, Description string"
    )
