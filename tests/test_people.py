"""Links, duplicates, histories and suggestions against brute force over small and stored tables."""

import datetime as dt
import re
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.builders import ADA, page_row, pages_df, roster_df
from wikiroster.operators import history, linking, spelling
from wikiroster.operators import revisions as R
from wikiroster.plans import enrichment, inputs, pages, people

FACTS = ["description", "born", "occupation", "birthplace"]
VALUES = ["born", "occupation", "birthplace"]
blank = lambda value: value is None or value.strip(" ") == ""
fold = lambda value: None if value is None else " ".join(value.lower().split())


def storing(path):
    """Writes rows below ``path`` and reads them back."""

    def store(df, count=iter(range(1000))):
        target = f"{path}/{next(count)}"
        df.write.parquet(target)
        return df.sparkSession.read.schema(df.schema).parquet(target)

    return store


def best_article(person, facts):
    mine = [f for f in facts if person["name"] is not None and fold(re.sub(r"\s*\([^)]+\)$", "", f["title"]).strip(" ")) == fold(person["name"])]
    agree = lambda f: sum(not blank(person[v]) and not blank(f[v]) and fold(person[v]) == fold(f[v]) for v in VALUES)
    if not mine:
        return None, None, 0
    best = min(mine, key=lambda f: (-agree(f), f["title"].endswith(")"), f["title"]))
    return best["title"], agree(best), len(mine)


def test_articles_are_linked_by_name_and_facts(spark, sf001):
    roster = inputs.roster(spark, sf001)
    facts = linking.person_facts(R.article_pages(inputs.wiki_pages(spark, sf001))).collect()
    found = {r["entry_id"]: (r["title"], r["agreements"], r["candidates"]) for r in people.link_people_to_articles(spark, sf001).collect()}
    assert found == {r["entry_id"]: best_article(r, facts) for r in roster.collect()}


def test_namesakes_are_told_apart(spark):
    person = lambda k, name, born, occupation, place: (k, name, born, None, None, None, occupation, place, None)
    roster = roster_df(spark, [
        person(1, "ada  QUILL", "1901-03-04", "poet", None), person(2, "Ada Quill", None, "Cook", "Oslo"), person(3, "Ada Quill", " ", "", None),
        person(4, None, "1901-03-04", None, None), person(5, "Bo", None, None, None),
    ])
    rows = [("Ada Quill", "1900-01-01", "Baker", "Oslo"), ("Ada Quill (poet)", "1901-03-04", "Poet", ""), ("Ada Quill (cook)", "", "cook", "OSLO")]
    facts = spark.createDataFrame([(t, "", *values) for t, *values in rows], "title string, description string, born string, occupation string, birthplace string")
    found = {r["entry_id"]: tuple(r)[2:] for r in linking.link_articles(roster, facts).collect()}
    none = (None, None, 0)
    assert found == {1: ("Ada Quill (poet)", 2, 3), 2: ("Ada Quill (cook)", 2, 3), 3: ("Ada Quill", 0, 3), 4: none, 5: none}


def test_duplicates_become_one_person(spark, sf001):
    merged = enrichment.enrich_roster(spark, sf001).collect()
    groups = defaultdict(list)
    for r in sorted(merged, key=lambda r: r["entry_id"]):
        year = re.search(r"(?<![0-9])[0-9]{4}(?![0-9])", r["born"] or "")
        groups[(fold(r["name"]), year[0]) if fold(r["name"]) and year else r["entry_id"]].append(r)
    columns = [c for c in inputs.ROSTER_COLUMNS if c != "entry_id"]
    first = lambda rows, c: next((r[c] for r in rows if not blank(r[c])), None)
    want = {(g[0]["entry_id"], tuple(r["entry_id"] for r in g), *(first(g, c) for c in columns)) for g in groups.values()}
    found = people.merge_duplicate_people(spark, sf001)
    assert {(r[0], tuple(r[1]), *r[2:]) for r in found.collect()} == want and len(want) < len(merged)


@pytest.mark.parametrize("size", [50, 500_000])
def test_fact_history_follows_time(spark, sf001, monkeypatch, size):
    monkeypatch.setattr(history, "RANGE", size)
    by_page = defaultdict(list)
    for r in pages.revision_facts(spark, sf001).collect():
        by_page[r["page_id"]].append(r)
    want = set()
    for rows in by_page.values():
        rows.sort(key=lambda r: (r["rev_timestamp"] is not None, r["rev_timestamp"], r["rev_id"]))
        for old, new in zip(rows, rows[1:]):
            want |= {(new["page_id"], new["rev_id"], f, new["title"], new["rev_timestamp"], old["rev_id"], old[f], new[f]) for f in FACTS if old[f] != new[f]}
    found = [tuple(r) for r in people.fact_history_by_time(spark, sf001).collect()]
    assert len(found) == len(set(found)) and set(found) == want and want


def test_the_row_before_is_found_across_ranges(spark, monkeypatch, tmp_path):
    """One key fills several ranges; times may be null or equal."""
    monkeypatch.setattr(history, "RANGE", 7)
    rows = [(k // 50, None if k % 50 == 3 else (k * 7) % 20, k) for k in range(120)]
    found = history.with_previous(spark.createDataFrame(rows, "key int, time int, id int"), "key", ["time", "id"], storing(tmp_path)).collect()
    order = sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2]))
    before = {new[2]: old[2] if old and old[0] == new[0] else None for old, new in zip([None, *order], order)}
    assert {r["id"]: r["previous"] and r["previous"]["id"] for r in found} == before and len(found) == len(rows)


def test_the_feed_lists_what_each_dump_file_changed(spark, tmp_path):
    """Made-up files with a late row, a repeated one, a value that changes back, and an article that loses its facts."""
    day = lambda n: dt.datetime(2024, 1, n)
    poet, cook = ADA, ADA.replace("Poet<br/>", "Cook")
    history_rows = [
        page_row(1, "Ada Quill", poet, rev_id=1, ts=day(1), dump_file="a"), page_row(1, "Ada Quill", cook, rev_id=2, ts=day(3), dump_file="b"),
        page_row(1, "Ada Quill", poet.replace("Oslo", "Lima"), rev_id=9, ts=day(2), dump_file="c"),
        page_row(1, "Ada Quill", cook, rev_id=2, ts=day(3), dump_file="c"), page_row(1, "Ada Quill", poet, rev_id=3, ts=day(4), dump_file="d"),
        page_row(1, "Ada Quill", "no facts", rev_id=4, ts=day(5), dump_file="e"), page_row(2, "Bo Marsh", poet, rev_id=5, ts=None, dump_file="b"),
        page_row(2, "Bo Marsh", cook, rev_id=6, ts=day(1), dump_file="d"), page_row(3, "Not Listed", poet, rev_id=7, dump_file="a"),
    ]
    table = pages_df(spark, history_rows)
    person = lambda k, name, *rest: (k, name, *rest) + (None,) * (7 - len(rest))
    roster = roster_df(spark, [person(1, "Ada Quill"), person(2, "Ada Quill", "1901-03-05"), person(3, "Bo Marsh"), person(4, None), person(5, "Nobody")])
    state = lambda files: {
        r["entry_id"]: r for r in enrichment.merge_roster(roster, enrichment.roster_articles(roster, table.where(F.col("dump_file").isin(files)))).collect()
    }
    want, files, before = set(), [], state([])
    for name in "abcde":
        files.append(name)
        now = state(files)
        want |= {(name, k, f, before[k][f], now[k][f]) for k in now for f in FACTS if before[k][f] != now[k][f]}
        before = now
    states = history.title_states(table, storing(tmp_path))
    found = [tuple(r) for r in history.change_feed(roster, states).collect()]
    assert len(found) == len(set(found)) and set(found) == want and {r[0] for r in want} == {"a", "b", "d", "e"}


def test_the_feed_leads_to_the_enriched_roster(spark, sf001):
    values = {(r["entry_id"], f): r[f] for r in enrichment.enrich_roster(spark, sf001).collect() for f in FACTS}
    state = {(r["entry_id"], f): r[f] for r in inputs.roster(spark, sf001).collect() for f in FACTS}
    state = {key: None if blank(value) else value for key, value in state.items()}
    for r in sorted(people.roster_change_feed(spark, sf001).collect(), key=lambda r: r["dump_file"]):
        assert state[r["entry_id"], r["field"]] == r["old_value"]
        state[r["entry_id"], r["field"]] = r["new_value"]
    assert state == values


def test_values_are_traced_to_their_revisions(spark, sf001):
    table = inputs.wiki_pages(spark, sf001)
    taken = enrichment.field_changes(spark, sf001).collect()
    names = {r["entry_id"]: r["name"] for r in inputs.roster(spark, sf001).collect()}
    by_title = defaultdict(list)
    for r in history.edited_facts(table).collect():
        by_title[r["title"]].append(r)
    oldest_first = lambda r: tuple((x is not None, x) for x in r["age"])
    want = set()
    for change in taken:
        if blank(change["new_value"]):
            continue
        source = None
        for r in sorted(by_title[names[change["entry_id"]]], key=oldest_first, reverse=True):
            if r[change["field"]] != change["new_value"]:
                break
            source = r
        want.add((change["entry_id"], change["field"], change["new_value"], source["age"]["id"], source["age"]["timestamp"], source["editor"]))
    found = [tuple(r) for r in people.value_sources(spark, sf001).collect()]
    assert len(found) == len(set(found)) and set(found) == want and want


def test_a_restored_value_comes_from_the_restoring_revision(spark, tmp_path):
    """Made-up edits: a value is replaced, then restored; a page without facts and repeated deliveries change nothing."""
    day = lambda n: dt.datetime(2024, 1, n)
    cook = ADA.replace("Poet<br/>", "Cook")
    edits_ = [(1, None, ADA, "a"), (2, day(2), cook, "a"), (3, day(3), ADA, "b"), (4, day(4), "blanked", "b"), (5, day(5), ADA, "c"), (3, day(3), ADA, "d")]
    rows = [list(page_row(1, "Ada Quill", text, rev_id=k, dump_file=name)) for k, _, text, name in edits_]
    for row, (k, time, text, _) in zip(rows, edits_):
        row[4] = (k, None, time, (None, None, f"ip{k}") if k == 3 else (f"editor{k}", k, None), "", (text, len(text)))
    table = pages_df(spark, [tuple(row) for row in rows])
    roster = roster_df(spark, [(7, "Ada Quill") + (None,) * 7, (8, "Ada Quill", "1901-03-04") + (None,) * 6, (9, None) + (None,) * 7])
    facts = storing(tmp_path / "facts")(enrichment.X.extract_facts(enrichment.roster_articles(roster, table)))
    sources = history.fact_sources(facts, history.edited_facts(table), storing(tmp_path / "sources"))
    found = {(r["entry_id"], r["field"]): (r["rev_id"], r["rev_timestamp"], r["editor"]) for r in history.value_sources(roster, facts, sources).collect()}
    first, third = (1, None, "editor1"), (3, day(3), "ip3")
    assert found == {(k, f): third if f == "occupation" else first for k in (7, 8) for f in FACTS if (k, f) != (8, "born")}


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, above = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[j - 1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def typing_errors(word, term):
    """Least number of swaps of neighbours, each letter moved once at most, and single edits."""
    best = edits(word, term)
    for n in (1, 2):
        for places in combinations(range(len(word) - 1), n):
            if all(b - a > 1 for a, b in zip(places, places[1:])):
                letters = list(word)
                for p in places:
                    letters[p : p + 2] = letters[p : p + 2][::-1]
                best = min(best, n + edits("".join(letters), term))
    return best


def test_suggestions_are_the_closest_terms(spark):
    terms = {"poet": 3, "poets": 9, "painter": 2, "singer": 4, "a": 50, "ab": 1, "o": 1, "für": 1, "oslo": 5, "solo": 5, "quite-a-long-word-with-an-end": 1}
    words = ["poett", "pote", "paintre", "xyz", "b", "ba", "fur", "olso", "osol", "quite-a-long-word-with-an-edn", "ginsre", "p" * 400, "pet"]
    vocabulary = spark.createDataFrame(list(terms.items()), "term string, df long")
    found = spelling.suggest(spark.createDataFrame([(w,) for w in words], "word string"), vocabulary).collect()
    for r in found:
        near = [(typing_errors(r["word"], t), -df, t) for t, df in terms.items()] if len(r["word"]) < 100 else []
        near = [x for x in near if x[0] <= 2 and x[0] < min(len(x[2]), len(r["word"]))]
        want = min(near, default=None)
        assert (r["suggestion"], r["distance"], r["df"]) == ((want[2], want[0], -want[1]) if want else (None, None, None)), r
    assert len(found) == len(words)


def test_only_unknown_words_get_suggestions(spark):
    requests = spark.createDataFrame([(1, "Poett poett"), (2, "POETT poet"), (3, "poet")], "request_id long, query_text string")
    found = spelling.unknown_words(requests, spark.createDataFrame([("poet",)], "term string")).collect()
    assert [(r["word"], r["requests"]) for r in found] == [("poett", 2)]


def test_missing_people_are_those_not_listed(spark, sf001):
    listed = {fold(r["name"]) for r in inputs.roster(spark, sf001).collect()}
    facts = linking.person_facts(R.article_pages(inputs.wiki_pages(spark, sf001))).collect()
    plain = lambda title: re.sub(r"\s*\([^)]+\)$", "", title).strip(" ")
    want = {(f["title"], plain(f["title"]), *(f[c] for c in FACTS)) for f in facts if (f["born"] or f["occupation"]) and fold(plain(f["title"])) not in listed}
    assert {tuple(r) for r in people.missing_people(spark, sf001).collect()} == want and want


def test_birthplaces_lead_to_countries(spark):
    box = "{{Infobox town\n| country = [[%s]]\n}}\nA town."
    articles = [("Oslo", box % "Norway"), ("OSLO", box % "Nowhere"), ("Lima", "{{Infobox town\n| mayor = x\n}}"), ("New  Town", box % "Peru"), ("Gone", None)]
    places = linking.place_countries(spark.createDataFrame(articles, "title string, text string"))
    born = {1: "Oslo, Norway", 2: " oslo ", 3: "Lima", 4: "new town,x", 5: None, 6: " ", 7: "OSLO", 8: ","}
    people_ = spark.createDataFrame(list(born.items()), "entry_id long, birthplace string")
    found = {r["entry_id"]: (r["place_title"], r["country"]) for r in linking.birth_countries(people_, places).collect()}
    none = (None, None)
    assert found == {1: ("Oslo", "Norway"), 2: ("OSLO", "Nowhere"), 3: none, 4: ("New  Town", "Peru"), 5: none, 6: none, 7: ("OSLO", "Nowhere"), 8: none}
