"""The classic search-box query syntax, parsed into a flat list of clause nodes.

Supported forms: bare words, "phrases" with an optional ~slop, field:value and
field:(group), AND / OR / NOT / && / || / ! / + / -, parentheses, word^boost,
prefix* and wild?card patterns (a leading wildcard is allowed), word~ and
word~N fuzzy terms, [lo TO hi] and {lo TO hi} ranges with '*' for an open end,
/regular expressions/ and *:* for every document.

``query_items`` cuts query texts into clauses, brackets and operators, and reads each of
them, with Column expressions.  Only the nesting of brackets, and the check of regular
expressions, run in Python, once per text.  ``query_nodes`` puts both together.

Node fields: node, parent, depth, occur (must, should, must_not), kind (bool,
term, phrase, wildcard, regex, fuzzy, range, all), field (NULL = the default
field), boost, terms (analyzed words), pattern, slop, edits, lo, hi, inc_lo, inc_hi,
like (a wildcard pattern for LIKE) and pieces (the literal text before, between and
after its wildcards).
"""

from __future__ import annotations

import json
import re as _re
import sys
from dataclasses import dataclass, field as dc_field

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from wikiroster.functions.text import tokens

# Signs with a meaning in some regular expressions.
_REGEX_SIGNS = set("\\.[]{}()*+-?^$|&~#<>=!\"@%/`")

MUST, SHOULD, MUST_NOT = "must", "should", "must_not"

MAX_SLOP = 2**31 - 1

_GAP = r"[ \t\n\r\u3000]*+"
_STOPS = r' \t\n\r\u3000!():^\[\]"{}~\\/'
_LETTER = rf"(?:\\.|[^{_STOPS}])"
_OPERATOR = rf"(?:&&|\|\||[!+-]|(?:AND|OR|NOT)(?!{_LETTER}))"
_FIELD = rf"(?:((?:\\.|[^*?{_STOPS}])++|\*(?=:)){_GAP}:{_GAP})?"
_WORD = rf"(?!{_OPERATOR}|\*:){_LETTER}++"
_QUOTED = r'"(?:\\.|[^"\\])*+"'
_REGEX = r"/(?:\\.|[^/\\])*+/"
_RANGE = r"[\[{][^\]}]*+[\]}]"
_BOOST = rf"{_GAP}\^\d++(?:\.\d++)?+"
_TILDE = rf"{_GAP}~(?:\d++(?:\.\d++)?+)?+"
# A bracket or a clause with its field, its body and what follows it.
_CLAUSE = (
    rf"(?:(\))((?:{_BOOST})?+)|{_FIELD}(?:(\()|({_WORD}|{_QUOTED})((?:{_BOOST}|{_TILDE}){{0,2}}+)|({_REGEX}|{_RANGE})((?:{_BOOST})?+)))"
)
# Any other character is an item of its own, and an error.
_ITEM = rf"(?s){_OPERATOR}|{_CLAUSE}|[^ \t\n\r\u3000]"
_OPERATORS = {"&&": "and", "AND": "and", "||": "or", "OR": "or", "!": MUST_NOT, "-": MUST_NOT, "NOT": MUST_NOT, "+": MUST}


class QuerySyntaxError(ValueError):
    pass


def _unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _inner(text: Column) -> Column:
    return F.substring(text, F.lit(2), F.length(text) - 2)


def wildcard_like(pattern: Column) -> Column:
    """A wildcard pattern for LIKE: ``*`` is any run, ``?`` one character, and a backslash makes the next one literal."""
    signs = F.regexp_extract_all(pattern, F.lit(r"(?s)\\.|."), F.lit(0))
    literal = lambda c: F.when(c.isin("%", "_", "\\"), F.concat(F.lit("\\"), c)).otherwise(c)
    return F.array_join(F.transform(signs, lambda s: F.when(s == "*", "%").when(s == "?", "_").otherwise(literal(F.right(s, F.lit(1))))), "")


def wildcard_pieces(pattern: Column) -> Column:
    """The literal text before, between and after the wildcards of a pattern."""
    runs = F.regexp_extract_all(pattern, F.lit(r"(?s)((?:\\.|[^*?])*+)(?:[*?]|$)"), F.lit(1))
    # The end of the text matches once more unless a wildcard came last.
    ends = F.regexp_like(pattern, F.lit(r"(?s)^(?:(?:\\.|[^*?])*+[*?])*+$"))
    return F.transform(F.when(ends, runs).otherwise(F.slice(runs, F.lit(1), F.size(runs) - 1)), _unescaped)


def _range_end(text: Column) -> Column:
    quoted = text.startswith('"') & text.endswith('"') & (F.length(text) > 1)
    return F.when(text != "*", F.lower(F.when(quoted, _unescaped(_inner(text))).otherwise(text)))


def _parts(item: Column) -> Column:
    """What an item is made of; an operator or a stray character has no body."""
    group = lambda n: F.regexp_extract(item, f"(?s)^{_CLAUSE}$", n)
    name, after = group(3), F.concat(group(2), group(6), group(8))
    number = lambda sign: F.regexp_extract(after, rf"(?s).*\{sign}([\d.]*)", 1).try_cast("double")
    return F.struct(
        item.alias("item"),
        F.when(name != "", _unescaped(name)).alias("field"),
        F.concat(group(1), group(4), group(5), group(7)).alias("body"),
        F.coalesce(number("^"), F.lit(1.0)).alias("boost"),
        after.contains("~").alias("tilde"),
        number("~").alias("number"),
    )


def _with_words(x: Column) -> Column:
    """Adds the kind of body and the words, range ends or pattern in it."""
    body, first = x["body"], F.left(x["body"], F.lit(1))
    wild = F.regexp_like(body, F.lit(r"(?s)^(?:\\.|[^*?])*+[*?]"))
    form = (
        F.when(body.isin("", "(", ")"), body).when(first == '"', "quoted").when(first == "/", "regex").when(first.isin("[", "{"), "range")
        .when(wild, "wildcard").when(x["tilde"], "fuzzy").otherwise("word")
    )
    text = F.when(first == '"', _unescaped(_inner(body))).otherwise(_unescaped(body))
    ends = F.regexp_extract_all(_inner(body), F.lit(r'(?s)"(?:\\.|[^"\\])*+"|\S+'), F.lit(0))
    return F.struct(
        x.alias("part"), form.alias("form"), F.lower(text).alias("text"),
        F.when(form.isin("quoted", "word"), tokens(text)).otherwise(F.array().cast("array<string>")).alias("terms"),
        F.when(form == "range", ends).alias("ends"),
    )


def _read(x: Column) -> Column:
    """An item with its sign (an operator, a bracket, a kind of clause, nothing or an error) and the fields of its node."""
    part, form, words, ends = x["part"], x["form"], F.size(x["terms"]), x["ends"]
    number, body = part["number"], part["body"]
    operators = F.create_map(*[F.lit(s) for pair in _OPERATORS.items() for s in pair])
    a_range = (F.size(ends) == 3) & (F.try_element_at(ends, F.lit(2)) == "TO")
    sign = (
        F.when(form == "", F.coalesce(F.try_element_at(operators, part["item"]), F.lit("error")))
        .when(form == "range", F.when(a_range, "range").otherwise("error"))
        .when(form.isin("quoted", "word") & (words == 0), "nothing")
        .when(form == "word", "term")
        .when(form == "quoted", F.when(words == 1, "term").otherwise("phrase"))
        .otherwise(form)
    )
    # A number below 1 is a share of the word that must agree.
    edits = F.when(number >= 1, number).otherwise((1 - number) * F.length(x["text"]))
    wildcard = F.when(form == "wildcard", F.lower(body))
    return F.struct(
        sign.alias("sign"), F.when(form == "regex", _inner(body)).otherwise(part["item"]).alias("item"), part["field"].alias("field"),
        part["boost"].alias("boost"), x["terms"].alias("terms"),
        F.when(form == "fuzzy", x["text"]).otherwise(wildcard).alias("pattern"),
        F.when(sign == "phrase", F.least(F.coalesce(number, F.lit(0.0)), F.lit(float(MAX_SLOP)))).otherwise(0.0).cast("int").alias("slop"),
        F.when(form == "fuzzy", F.least(F.coalesce(edits, F.lit(2.0)), F.lit(2.0))).otherwise(0.0).cast("int").alias("edits"),
        _range_end(F.try_element_at(ends, F.lit(1))).alias("lo"), _range_end(F.try_element_at(ends, F.lit(3))).alias("hi"),
        (~body.startswith("{")).alias("inc_lo"), ((form != "range") | body.endswith("]")).alias("inc_hi"),
        wildcard_like(wildcard).alias("like"), wildcard_pieces(wildcard).alias("pieces"),
    )


def query_items(text: Column) -> Column:
    """The clauses, brackets and operators of a query text in order, each read on its own."""
    items = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_ITEM), F.lit(0))
    return F.transform(F.transform(F.transform(items, _parts), _with_words), _read)


@dataclass
class Node:
    """A clause (``item`` is its place among the items) or a group of clauses."""

    item: int = -1
    field: str | None = None
    boost: float = 1.0
    pattern: str | None = None
    occur: str = SHOULD
    children: list[Node] = dc_field(default_factory=list)


@dataclass
class _Group:
    """An open bracket, or the whole query: its default field and how it joins the clauses before it."""

    field: str | None = None
    conj: str | None = None
    mark: str | None = None
    begun: bool = False
    clauses: list[Node] = dc_field(default_factory=list)

    def add(self, conj: str | None, mark: str | None, node: Node | None) -> None:
        # An AND makes the clause before it required too, unless that is prohibited.
        if self.clauses and conj == "and" and self.clauses[-1].occur != MUST_NOT:
            self.clauses[-1].occur = MUST
        if node is not None:
            node.occur = mark or (MUST if conj == "and" else SHOULD)
            self.clauses.append(node)

    def node(self) -> Node | None:
        """A node of all clauses.  Groups that mean the same without their brackets are dissolved."""
        kids = []
        for node in self.clauses:
            inner = node.children
            alone = len(inner) == 1 and inner[0].occur != MUST_NOT
            if alone or inner and node.occur != MUST_NOT and all(kid.occur == node.occur for kid in inner):
                for kid in inner:
                    kid.occur = node.occur
                    kid.boost *= node.boost
                kids += inner
            else:
                kids.append(node)
        return Node(children=kids) if kids else None


def nest(signs: list[str], items: list[str], fields: list[str | None], boosts: list[float]) -> Node:
    """The items of one query as a tree.  Open groups wait in a list, so brackets may nest to any depth."""
    groups, conj, mark = [_Group()], None, None
    for i, sign in enumerate(signs):
        group = groups[-1]
        if sign == "error":
            raise QuerySyntaxError("a range must be [lo TO hi]" if len(items[i]) > 1 else f"unexpected or unclosed {items[i]}")
        if mark and sign in (*_OPERATORS.values(), ")") or conj and sign in ("and", "or", ")"):
            raise QuerySyntaxError("operator without a clause")
        if sign in ("and", "or", ")") and not group.begun:
            raise QuerySyntaxError("nothing before an operator or the end of a group")
        if sign in ("and", "or"):
            conj = sign
        elif sign in (MUST, MUST_NOT):
            mark = sign
        elif sign == ")":
            if len(groups) == 1:
                raise QuerySyntaxError("group closed but not opened")
            node = groups.pop().node()
            if node is not None:
                node.boost *= boosts[i]
            groups[-1].add(group.conj, group.mark, node)
        else:
            group.begun, field = True, group.field if fields[i] is None else fields[i]
            if sign == "(":
                groups.append(_Group(field, conj, mark))
            else:
                pattern = portable_regex(items[i]) if sign == "regex" else None
                group.add(conj, mark, None if sign == "nothing" else Node(i, field, float(boosts[i]), pattern))
            conj = mark = None
    if conj or mark or len(groups) > 1 or not groups[0].begun:
        raise QuerySyntaxError("unclosed group" if len(groups) > 1 else "operator without a clause" if conj or mark else "empty query")
    return groups[0].node() or Node()


def _literal(char: str) -> str:
    return "\\" + char if char in _REGEX_SIGNS else char


def portable_regex(pattern: str) -> str:
    """A lower-cased regular expression that Java and Python read alike; raises if it is not valid.

    Known are ``.``, ``|``, groups, quantifiers, classes in brackets and \\d, \\s and \\w.
    Any other escaped character, and signs such as ``$`` or ``&``, stand for themselves.
    """
    if _re.search(r"(?<!\\)(?:\\\\)*\(\?", pattern):
        raise QuerySyntaxError("unsupported group in a regular expression")
    out, opened = [], False
    for part in _re.findall(r"\\.|\{\d+(?:,\d*)?\}|.", pattern, _re.S):
        if part[0] == "\\":
            if len(part) == 1:
                raise QuerySyntaxError("regular expression ends in an escape")
            out.append(part if part[1] in "dDsSwW" else _literal(part[1].lower()))
        elif opened:
            first = out[-1] == "["
            if part == "]":
                if first or out[-2:] == ["[", "^"]:
                    raise QuerySyntaxError("empty class in a regular expression")
                opened = False
            sign = part in "]-" or part == "^" and first
            out.append(part if sign else "".join(map(_literal, part.lower())))
        elif len(part) > 1:
            if max(map(int, _re.findall(r"\d+", part))) > MAX_SLOP:
                raise QuerySyntaxError("repetition too large in a regular expression")
            out.append(part)
        elif part in "{}":
            raise QuerySyntaxError("bad repetition in a regular expression")
        else:
            opened = part == "["
            out.append(part if part in ".|()*+?^[" else _literal(part.lower()))
    found = "".join(out)
    try:
        _re.compile(found)
    except (_re.error, OverflowError, RecursionError) as exc:
        raise QuerySyntaxError(f"bad regular expression: {exc}") from None
    return found


def _tree(*query: list) -> str:
    """The nodes of a query from the root down as JSON, or its error."""
    try:
        waiting, nodes = [(nest(*query), -1, 0)], []
    except QuerySyntaxError as exc:
        return json.dumps({"error": str(exc), "tree": []})
    while waiting:
        node, parent, depth = waiting.pop()
        row = {"parent": parent, "depth": depth, "occur": node.occur, "item": node.item, "field": node.field, "boost": node.boost, "regex": node.pattern}
        waiting += [(kid, len(nodes), depth + 1) for kid in reversed(node.children)]
        nodes.append(row)
    return json.dumps({"error": None, "tree": nodes})


def _trees(signs: pd.Series, items: pd.Series, fields: pd.Series, boosts: pd.Series) -> pd.Series:
    return pd.Series([_tree(*query) for query in zip(signs, items, fields, boosts)], dtype=object)


def query_tree(items: Column) -> Column:
    """How the items of a query nest: its error, or the place of every node.

    This module is sent to the Python workers by value, so they need only pandas.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    node = "parent: int, depth: int, occur: string, item: int, field: string, boost: double, regex: string"
    tree = F.pandas_udf(_trees, "string")(items["sign"], items["item"], items["field"], items["boost"])
    return F.from_json(tree, f"error string, tree array<struct<{node}>>")


def query_nodes(tree: Column, items: Column) -> Column:
    """The nodes of a query: every place in its tree with what the item there says."""

    def node(place: Column, i: Column) -> Column:
        item = F.get(items, place["item"])
        every = (place["field"] == "*") & (item["sign"] == "wildcard") & (item["pattern"] == "*")
        kind = F.when(place["item"] < 0, "bool").when(every, "all").otherwise(item["sign"])
        return F.struct(
            i.alias("node"), place["parent"].alias("parent"), place["depth"].alias("depth"), place["occur"].alias("occur"),
            kind.alias("kind"), F.when(kind != "all", place["field"]).alias("field"), place["boost"].alias("boost"),
            F.coalesce(place["regex"], item["pattern"]).alias("pattern"),
            *[item[c].alias(c) for c in ("terms", "slop", "edits", "lo", "hi", "inc_lo", "inc_hi", "like", "pieces")],
        )

    return F.transform(tree, node)
