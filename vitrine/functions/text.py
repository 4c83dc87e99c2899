"""Text column helpers: markup stripping, slugs, name casing and ordered rules.

Everything here is a JVM-side Column expression (regexp_replace, rlike,
translate), so the work stays inside whole-stage code generation.  Regular
expressions use ``(?iU)``: case-insensitive with Unicode case folding and
Unicode word boundaries, so ``SÊNIOR`` matches ``sênior``.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

CI = "(?iU)"

# Latin letters with diacritics and their base letters, for accent folding.
ACCENTED = "áàâãäåāçćčéèêëēěíìîïīñńóòôõöøōúùûüūýÿžšśłđÁÀÂÃÄÅĀÇĆČÉÈÊËĒĚÍÌÎÏĪÑŃÓÒÔÕÖØŌÚÙÛÜŪÝŸŽŠŚŁĐ"
UNACCENTED = "aaaaaaaccceeeeeeiiiiinnoooooooouuuuuyyzssldAAAAAAACCCEEEEEEIIIIINNOOOOOOOUUUUUYYZSSLD"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def collapse_ws(c: Column | str) -> Column:
    """Runs of any white space become one space; ends trimmed."""
    return F.trim(F.regexp_replace(col_of(c), r"(?U)\s+", " "))


# HTML entities decoded when cleaning posting text, in the order they are replaced.
POSTING_ENTITIES = [("&nbsp;", " "), ("&amp;", "&"), ("&lt;", "<"), ("&gt;", ">"),
                    ("&quot;", '"'), ("&#39;", "'")]


def strip_markup(c: Column | str) -> Column:
    """Tags and a few entities become spaces or their characters; white space collapsed."""
    out = F.regexp_replace(col_of(c), r"<[^>]*>", " ")
    for entity, repl in POSTING_ENTITIES:
        out = F.replace(out, F.lit(entity), F.lit(repl))
    return collapse_ws(out)


def fold_accents(c: Column | str) -> Column:
    """Replace common Latin accented letters by their base letter."""
    return F.translate(col_of(c), ACCENTED, UNACCENTED)


def strip_accents(c: Column | str) -> Column:
    """Remove diacritics by canonical decomposition, on the JVM.

    Calls the Java library Spark ships with (``StringUtils.stripAccents``),
    which decomposes every character and drops combining marks, so any
    accented letter is covered, not only a fixed table.
    """
    return F.call_function("reflect", F.lit("org.apache.commons.lang3.StringUtils"),
                           F.lit("stripAccents"), col_of(c))


def slug(c: Column | str) -> Column:
    """Accent-free lower-case slug: non-alphanumeric runs become '-', ends trimmed of '-'."""
    low = F.lower(strip_accents(col_of(c)))
    dashed = F.regexp_replace(low, r"[^a-z0-9]+", "-")
    return F.regexp_replace(dashed, r"^-+|-+$", "")


# Particles kept lower-case inside Portuguese personal names.
NAME_PARTICLES = ["de", "do", "da", "dos", "das"]


def title_case(c: Column | str) -> Column:
    """Upper-case every letter that follows a non-letter, lower-case the rest."""
    chars = F.split(col_of(c), "")
    cased = F.transform(chars, lambda ch, i: F.when(
        (i == 0) | ~F.element_at(chars, F.greatest(i, F.lit(1))).rlike(r"^\p{L}$"), F.upper(ch))
        .otherwise(F.lower(ch)))
    return F.array_join(cased, "")


def title_case_name(c: Column | str) -> Column:
    """Trim, collapse inner spaces, title-case, keep name particles lower-case."""
    words = F.split(title_case(collapse_ws(c)), " ")
    kept = F.transform(words, lambda w: F.when(F.lower(w).isin(*NAME_PARTICLES), F.lower(w)).otherwise(w))
    return F.array_join(kept, " ")


def ci_pattern(text: Column, pattern: str, lowered: bool = False) -> tuple[Column, str]:
    """Text and pattern for a case-insensitive search.

    A pattern with no upper-case character (so no ``\\S``, ``\\W`` or ``[A-Z]``)
    is run case-sensitively on the lower-cased text: Java then keeps its
    fast literal search, which the case-insensitive flag turns off.  Any
    other pattern runs with ``(?iU)``.  Pass ``lowered=True`` when ``text`` is
    already lower-cased (a column computed once), so it is not lowered again
    for every pattern.
    """
    if pattern == pattern.lower():
        return (text if lowered else F.lower(text)), "(?U)" + pattern
    return text, CI + pattern


# A pattern that is one literal phrase, optionally between word boundaries.
_LITERAL_WORD = re.compile(r"(\\b)?([a-z0-9 ]+)(\\b)?")


def ci_rlike(text: Column, pattern: str, lowered: bool = False) -> Column:
    """Case-insensitive regular-expression search (Unicode aware).

    A lower-case pattern that is a literal phrase between optional word
    boundaries (``\\bpython\\b``) is first tested with a plain substring
    search, and the regular expression runs only on texts that contain the
    phrase; the answer is the same, and most texts skip the regex.
    """
    t, p = ci_pattern(text, pattern, lowered)
    m = _LITERAL_WORD.fullmatch(pattern)
    if m and pattern == pattern.lower():
        return t.contains(m.group(2)) & t.rlike(p)
    return t.rlike(p)


def ci_extract(text: Column, pattern: str, group: int, lowered: bool = False) -> Column:
    """Case-insensitive ``regexp_extract``; extracted text comes from the lower-cased form when that is used."""
    t, p = ci_pattern(text, pattern, lowered)
    return F.regexp_extract(t, p, group)


def first_matching_label(text: Column, rules: Sequence[tuple[str, str]], default: str | None,
                         lowered: bool = False) -> Column:
    """Ordered rules ``(label, regex)``: the label of the first regex found in ``text``."""
    out = F.lit(default) if default is not None else F.lit(None).cast("string")
    for label, pattern in reversed(list(rules)):
        out = F.when(ci_rlike(text, pattern, lowered), F.lit(label)).otherwise(out)
    return out


def contains_any(text: Column, words: Sequence[str]) -> Column:
    """True when ``text`` contains any of ``words`` as a substring."""
    cond = F.lit(False)
    for w in words:
        cond = cond | text.contains(w)
    return cond
