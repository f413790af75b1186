"""Wikitext cleaning and fact extraction as Spark Column expressions.

Every function takes and returns a ``Column`` and is built only from Spark's
regular-expression and string functions, so it runs inside whole-stage codegen
on the executors; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns (Java regex dialect) that define page parsing.  They must keep
# these exact forms: the extracted facts depend on every character.
QUALIFIER = r"\s*\([^)]+\)$"  # trailing "(occupation)" qualifier of a title
LEAD = r"(?s)(.*?)(==[^=]|$)"  # text before the first "==x" heading mark
INFOBOX = r"(?is)\{\{infobox\s+.*?\n\}\}"  # infobox block ending at a line "}}"
TEMPLATE = r"\{\{[^{}]*\}\}"  # innermost template, no braces inside
EXTLINK = r"\[https?://[^\s\]]+\s*([^\]]*)\]"  # [http://url label], group 1 label
WIKILINK = r"\[\[([^\]|]+)(?:\|[^\]]+)?\]\]"  # [[target|label]], group 1 target
CITATION = r"\[\d+\]"  # numeric citation marker such as [12]
TAG = r"<.*?>"  # shortest single-line tag
SPACE = r"\s+"  # white-space run
SENTENCE = r"([^.!?]*[.!?])"  # text through the first sentence end

# Patterns of our own.
LABEL = r"\[\[(?:[^\]|]+\|)?([^\]]+)\]\]"  # [[target|label]], group 1 label or target
DATE = r"(\d{4})\D+(\d{1,2})\D+(\d{1,2})"  # year, month and day in that order
# Infobox parameter value: key after a '|', the value stepping over links and
# flat templates and stopping at a line break or a bare '|'.
VALUE = r"(?i)\|\s*{key}[ \t]*=[ \t]*((?:\[\[[^\]\n]*\]\]|\{{\{{[^{{}}]*\}}\}}|[^\n|\[{{]++|[\[{{])*+)"

# Infobox keys of the three facts read from infoboxes.
BORN_KEY = r"birth[_ ]?date"
OCCUPATION_KEY = r"occupation"
BIRTHPLACE_KEY = r"birth_?place"

# Case-sensitive markers a page must contain to be considered at all.
INFOBOX_MARKERS = ("{{Infobox", "{{infobox")


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def value_pattern(key: str) -> str:
    """VALUE pattern for one infobox key (itself a regular expression)."""
    return VALUE.format(key=key)


def strip_qualifier(title: Column | str) -> Column:
    """Join key of a title: one trailing parenthetical removed, then trimmed."""
    return F.trim(F.regexp_replace(_c(title), QUALIFIER, ""))


def lead_section(text: Column | str) -> Column:
    """Text before the first heading mark, or the whole text."""
    return F.regexp_extract(_c(text), LEAD, 1)


def extract_infobox(lead: Column | str) -> Column:
    """First infobox block of a lead section, or ''."""
    return F.regexp_extract(_c(lead), INFOBOX, 0)


def remove_infobox(text: Column | str) -> Column:
    """Deletes every infobox block."""
    return F.regexp_replace(_c(text), INFOBOX, "")


def strip_templates(text: Column | str, passes: int = 1) -> Column:
    """Deletes brace-free templates, once per pass; nested ones need more passes."""
    out = _c(text)
    for _ in range(passes):
        out = F.regexp_replace(out, TEMPLATE, "")
    return out


def count_template_openings(text: Column | str) -> Column:
    """Non-overlapping '{{' left to right."""
    return F.size(F.regexp_extract_all(_c(text), F.lit(r"\{\{"), 0)).cast("int")


def unwrap_external_links(text: Column | str) -> Column:
    """[http://url label] becomes label."""
    return F.regexp_replace(_c(text), EXTLINK, "$1")


def unwrap_wiki_links(text: Column | str, keep: str = "label") -> Column:
    """[[target|label]] becomes its label (keep='label') or its target (keep='target')."""
    if keep == "label":
        return F.regexp_replace(_c(text), LABEL, "$1")
    if keep == "target":
        return F.regexp_replace(_c(text), WIKILINK, "$1")
    raise ValueError(f"keep must be 'label' or 'target', not {keep!r}")


def strip_citations(text: Column | str) -> Column:
    return F.regexp_replace(_c(text), CITATION, "")


def strip_tags(text: Column | str) -> Column:
    return F.regexp_replace(_c(text), TAG, "")


def normalize_whitespace(text: Column | str) -> Column:
    """Each white-space run becomes one space; nothing is trimmed."""
    return F.regexp_replace(_c(text), SPACE, " ")


def first_sentence(text: Column | str) -> Column:
    """Text through the first '.', '!' or '?', trimmed of spaces; '' when none."""
    return F.trim(F.regexp_extract(_c(text), SENTENCE, 1))


def clean_field(value: Column | str) -> Column:
    """Plain text of an infobox value: tags, links (to target) and templates removed."""
    out = strip_tags(value)
    out = unwrap_wiki_links(out, keep="target")
    out = strip_templates(out)
    return F.trim(out)


def infobox_field(infobox: Column | str, key: str) -> Column:
    """Raw value of the first parameter KEY (a regex, case-insensitive), or ''."""
    return F.regexp_extract(_c(infobox), value_pattern(key), 1)


def normalize_date(raw: Column | str) -> Column:
    """First year-month-day triple as zero-padded YYYY-MM-DD if a valid date, else ''."""
    raw = _c(raw)
    year = F.regexp_extract(raw, DATE, 1)
    month = F.lpad(F.regexp_extract(raw, DATE, 2), 2, "0")
    day = F.lpad(F.regexp_extract(raw, DATE, 3), 2, "0")
    candidate = F.concat_ws("-", year, month, day)
    valid = F.try_to_date(candidate, "yyyy-MM-dd").isNotNull()
    return F.when((year != "") & valid, candidate).otherwise(F.lit(""))


def clean_lead(text: Column | str) -> Column:
    """Plain text of the lead before sentence cutting (infoboxes removed from the whole text)."""
    out = lead_section(remove_infobox(text))
    out = strip_templates(out)
    out = unwrap_external_links(out)
    out = unwrap_wiki_links(out, keep="label")
    out = strip_citations(out)
    out = strip_tags(out)
    return normalize_whitespace(out)


def describe_page(text: Column | str) -> Column:
    """One-sentence plain-text description of a page."""
    return first_sentence(clean_lead(text))


def has_infobox_marker(text: Column | str) -> Column:
    text = _c(text)
    cond = None
    for marker in INFOBOX_MARKERS:
        c = text.contains(marker)
        cond = c if cond is None else (cond | c)
    return cond
