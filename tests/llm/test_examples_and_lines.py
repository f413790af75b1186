"""Fill-in-middle examples, repeated lines and hard negatives against brute force, on small odd tables."""

import re
from collections import defaultdict

import numpy as np
import pytest

from wikiroster.llm import fill_in_middle, line_repeats, negatives

LONG = "The same long line of a licence, found in many places"
#: Invented texts: nulls, blanks, repeated rows, markers inside a text, lines that differ in case and outer space only.
TEXTS = (
    [(k, f"  {LONG.upper()}\t\nown line {k} that is long enough to be compared\n{LONG}") for k in range(7)]
    + [(7, None), (8, ""), (9, " \n\t\n"), (10, "short\nshort"), (11, "holds <P> itself"), (12, "é" * 39), (12, f"{LONG}\nx"), (None, LONG)]
    + [(3, f"  {LONG.upper()}\t\nown line 3 that is long enough to be compared\n{LONG}"), (13, "\n".join(f"line {k}" for k in range(50_000)))]
)
SCHEMA = "doc_id long, text string, id int, row int, keep int, fim_form string, others int"


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame([(*row, 1, 2, 3, "a", 4) for row in TEXTS], SCHEMA).repartition(4)


def key(line):
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\r\v\f"))


@pytest.mark.parametrize("chunk", [100, 4_000_000])
def test_lines_stay_only_in_the_last_document(spark, documents, monkeypatch, chunk):
    monkeypatch.setattr(line_repeats.slices, "__defaults__", (chunk,))
    held = defaultdict(set)
    for doc, text in TEXTS:
        for line in (text or "").split("\n"):
            held[key(line)].add(-1 if doc is None else doc)
    gone = lambda doc, line: len(key(line)) >= 40 and len(held[key(line)]) >= 5 and max(held[key(line)]) != (-1 if doc is None else doc)
    want = [(doc, text and "\n".join(line for line in text.split("\n") if not gone(doc, line))) for doc, text in TEXTS]
    cleaned = line_repeats.drop_repeated_lines(documents)
    order = lambda rows: sorted(rows, key=repr)
    assert cleaned.columns == documents.columns
    assert order((r["doc_id"], r["text"]) for r in cleaned.collect()) == order(want)
    assert line_repeats.drop_repeated_lines(documents.limit(0)).count() == 0


def test_a_line_that_spans_many_batches_is_counted_once(spark):
    rows = [(7, 7, doc, doc, line, 1) for doc in range(60) for line in (0, 4)]
    lines = spark.createDataFrame(rows, line_repeats.SCHEMA)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        found = {(r["id"], r["line"]) for r in line_repeats.repeated_rows(lines, 5).collect()}
        few = line_repeats.repeated_rows(lines.where("id < 4"), 5).count()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert found == {(doc, line) for doc in range(59) for line in (0, 4)} and few == 0


def test_examples_are_cut_at_tokens_and_restored(documents):
    made = fill_in_middle.fill_in_middle(documents, rate=100).collect()
    assert len(made) == len(TEXTS) and {r["fim_form"] for r in made} == {"plain", "psm", "spm"}
    texts = defaultdict(list)
    for doc, text in TEXTS:
        texts[doc].append(text or "")
    for r in made:
        back = fill_in_middle.restore(r["text"].encode(), r["fim_form"]).decode()
        assert back in texts[r["doc_id"]]
        tokens = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", back)
        assert r["fim_tokens"] == len(tokens) and (r["fim_form"] == "plain") == (back == "" or "<P>" in back)
        if r["fim_form"] != "plain":
            first, second = r["fim_prefix_chars"], r["fim_prefix_chars"] + r["fim_middle_chars"]
            ends = set(np.cumsum([0, *map(len, tokens)]).tolist())
            assert {first, second} <= ends
            parts = {"<P>": back[:first], "<S>": back[second:], "<M>": back[first:second]}
            order = ("<P>", "<S>", "<M>") if r["fim_form"] == "psm" else ("<S>", "<P>", "<M>")
            assert r["text"] == "".join(mark + parts[mark] for mark in order)
    assert fill_in_middle.fill_in_middle(documents.limit(0)).count() == 0


def hardest(rows, positives=5, negatives_=3):
    """Brute force over (id, label, vector) with ids divisible by 5 as anchors."""
    found = set()
    score = lambda a, b: sum(x * y for x, y in zip(a[2], b[2]))
    for anchor in (r for r in rows if r[0] % 5 == 0):
        best = sorted((r for r in rows if r[0] != anchor[0]), key=lambda r: (-score(anchor, r), r[0]))
        for good in [r for r in best if r[1] == anchor[1]][:positives]:
            top = score(anchor, good)
            bad = [r for r in best if r[1] != anchor[1] and 50 * top <= 100 * score(anchor, r) <= 95 * top]
            found |= {(anchor[0], good[0], k + 1, r[0], top, score(anchor, r)) for k, r in enumerate(bad[:negatives_])}
    return found


@pytest.mark.parametrize("shard", [20, 8192])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, shard):
    """Clusters, a third of equal vectors, zero vectors and vectors of unequal length."""
    monkeypatch.setattr(negatives, "SHARD", shard)
    monkeypatch.setattr(negatives, "LEAF", 4)
    rng = np.random.default_rng(5)
    centres = rng.integers(-40, 40, (4, 6))
    rows = [(k, int(rng.integers(3)), (centres[k % 4] + rng.integers(-9, 9, 6)).tolist()) for k in range(120)]
    rows += [(k, k % 3, [30, 5, 0, 0, 1, 2]) for k in range(120, 180)] + [(180, 0, [0] * 6), (181, 1, []), (185, 1, [50, 2])]
    table = spark.createDataFrame([(k, label, [float(x) for x in v]) for k, label, v in rows], "id long, label long, vector array<double>")
    found = negatives.mine_negatives(table, negatives.F.col("id") % 5 == 0)
    assert {tuple(r) for r in found.collect()} == hardest(rows)
    assert negatives.mine_negatives(table.limit(0), negatives.F.col("id") % 5 == 0).count() == 0
