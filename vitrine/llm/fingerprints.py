"""Document fingerprints: a Merkle tree over sections, paragraphs and sentences.

Sections are separated by blank lines, paragraphs are lines, and a leaf is a
sentence or part of one.  Characters decide where a sentence is cut, not
counts, so an inserted word changes the leaf it falls in and no other.  Every
inner node hashes its children, so equal roots mean equal texts and the
branches that differ show where two versions were edited.

The fingerprint is text: the root, then the leaf digests with ``;`` between
sections and ``,`` between paragraphs.  Inner nodes are not stored because
they follow from the leaves.  Its length is about a sixth of the document's.

Defined results for odd input: a null text counts as empty and all empty texts
share one fingerprint; repeated rows have equal fingerprints; an empty table
gives an empty result.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

# A leaf ends with its sentence, or after a word whose last character has a code point that leaves 3 when divided by 4.
# Thai, Chinese and Japanese write no spaces; there such a character ends a leaf wherever it stands.
WORD_ENDS = "".join(map(chr, range(3, 0x10000, 4)))
UNSPACED = "".join(map(chr, [*range(0xE07, 0xE80, 8), *range(0x2E87, 0xA000, 8)]))
LEAF_END = re.compile(rf"[.!?]+\s*|[{UNSPACED}]\s*|[{WORD_ENDS}]\s+")
LEAF_DIGITS = 6
ROOT_DIGITS = 32


def digest(data: str) -> str:
    return hashlib.blake2b(data.encode("utf-8", "replace"), digest_size=ROOT_DIGITS // 2).hexdigest()


def cut_leaves(line: str) -> list[str]:
    """The leaves of one paragraph; joined they give the paragraph again."""
    ends = [m.end() for m in LEAF_END.finditer(line)]
    return [line[a:b] for a, b in zip([0, *ends], [*ends, len(line)], strict=True) if a < b]


def fingerprint(text: str | None) -> str:
    """Root and leaves of the tree over ``text``."""
    sections, roots = [], []
    for section in (text or "").split("\n\n"):
        paragraphs = [[digest(leaf) for leaf in cut_leaves(line)] for line in section.split("\n")]
        roots.append(digest(",".join(digest("".join(p)) for p in paragraphs)))
        sections.append(",".join("".join(leaf[:LEAF_DIGITS] for leaf in p) for p in paragraphs))
    return f"{digest(';'.join(roots))}:{';'.join(sections)}"


def leaves(branch: str) -> list[str]:
    """Leaf digests of a fingerprint, or of a part of one, in order."""
    flat = branch.rpartition(":")[2].replace(";", "").replace(",", "")
    return [flat[i:i + LEAF_DIGITS] for i in range(0, len(flat), LEAF_DIGITS)]


def likeness(a: str, b: str) -> float:
    """Share of leaves that two fingerprints have in common: 1 for equal roots, 0 for nothing shared."""
    if a[:ROOT_DIGITS] == b[:ROOT_DIGITS]:
        return 1.0
    left, right = Counter(leaves(a)), Counter(leaves(b))
    size = left.total() + right.total()
    # Texts that differ are never fully alike, even if only the order of their leaves changed.
    return min(2 * (left & right).total() / size, 1 - 1 / (size + 1)) if size else 0.0


def changed_paragraphs(a: str, b: str) -> list[tuple[int, int]]:
    """``(section, paragraph)`` positions whose branches differ; equal sections are not opened."""
    if a[:ROOT_DIGITS] == b[:ROOT_DIGITS]:
        return []
    left, right = (x.partition(":")[2].split(";") for x in (a, b))
    found = []
    for i in range(max(len(left), len(right))):
        s, t = (x[i].split(",") if i < len(x) else [] for x in (left, right))
        if s != t:
            found += [(i, j) for j in range(max(len(s), len(t))) if s[j:j + 1] != t[j:j + 1]]
    return found


def compare_versions(versions: DataFrame) -> DataFrame:
    """Fingerprint ``text``, ``edited`` and ``other`` of each row and compare the first with both.

    Keeps ``doc_id`` and adds ``fingerprint, edited_fingerprint, near_edited, near_other``.
    """
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = {c: [fingerprint(t) for t in batch[c]] for c in ("text", "edited", "other")}
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "fingerprint": prints["text"], "edited_fingerprint": prints["edited"],
                "near_edited": [likeness(a, b) for a, b in zip(prints["text"], prints["edited"], strict=True)],
                "near_other": [likeness(a, b) for a, b in zip(prints["text"], prints["other"], strict=True)],
                "n_chars": [len(t or "") for t in batch["text"]],
                "edited_sha256": [hashlib.sha256((t or "").encode("utf-8", "replace")).hexdigest()
                                  for t in batch["edited"]]})

    return versions.select("doc_id", "text", "edited", "other").mapInPandas(
        compare, "doc_id long, fingerprint string, edited_fingerprint string, near_edited double, near_other double, "
                 "n_chars long, edited_sha256 string")
