"""Licence notices in texts: phrases and identifier tags, with and/or/with expressions evaluated.

One Aho-Corasick pass over a text's words finds every notice phrase and identifier tag. The expression
after a tag is put into postfix order (shunting-yard) and evaluated.
"""

from __future__ import annotations

import re

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from allplay.llm.hashing import text_slices
from allplay.llm.storage import read_table

#: Notice phrases as lower-case words, and the label of each. The first three are the base phrases.
BASE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
MORE_PHRASES = {
    "lesser general public license": "lgpl", "affero general public license": "agpl",
    "mozilla public license": "mpl", "bsd license": "bsd", "isc license": "isc",
    "creative commons": "cc", "cc by": "cc-by", "cc by sa": "cc-by-sa", "cc by nc": "cc-by-nc", "cc by nd": "cc-by-nd",
    "cc0": "cc0", "public domain": "public-domain", "all rights reserved": "reserved",
}
TAG = "spdx license identifier"
#: How freely text under a licence may be reused, from 0 (not at all) to 1 (freely).
FREEDOM = {
    "mit": 1.0, "apache": 1.0, "bsd": 1.0, "isc": 1.0, "cc0": 1.0, "public-domain": 1.0, "cc-by": 0.9,
    "mpl": 0.7, "cc-by-sa": 0.6, "lgpl": 0.6, "gpl": 0.4, "agpl": 0.3, "cc": 0.5, "cc-by-nd": 0.2, "cc-by-nc": 0.2, "reserved": 0.0,
}
UNKNOWN = 0.5
BINDS = {"or": 1, "and": 2, "with": 3}
_TAGGED = re.compile(r"spdx-license-identifier:[ \t]*([^\r\n]*)", re.I)
_TOKENS = re.compile(r"[()]|[a-z0-9][a-z0-9.+-]*", re.I)
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def licence_label(identifier: str) -> str:
    """The label of a licence identifier: the longest known label that it starts with, else itself."""
    name = identifier.lower()
    return max((x for x in FREEDOM if re.match(re.escape(x) + r"(?![a-z])", name)), key=len, default=name)


def postfix(expression: str) -> list[str] | None:
    """The tokens of a licence expression in postfix order; None if it is malformed."""
    out, waiting, operand_next = [], [], True
    for token in _TOKENS.findall(expression):
        word = token.lower()
        if word in BINDS:
            if operand_next:
                return None
            while waiting and waiting[-1] != "(" and BINDS[waiting[-1]] >= BINDS[word]:
                out.append(waiting.pop())
            waiting.append(word)
            operand_next = True
        elif token == "(":
            if not operand_next:
                return None
            waiting.append(token)
        elif token == ")":
            while waiting and waiting[-1] != "(":
                out.append(waiting.pop())
            if not waiting or operand_next:
                return None
            waiting.pop()
        elif operand_next:
            out.append(token)
            operand_next = False
        else:
            break  # text after the expression
    if operand_next or "(" in waiting:
        return None
    return out + waiting[::-1]


def evaluate(expression: str) -> tuple[set[str], float] | None:
    """Labels named by an expression and its freedom: the stricter side of "and", the freer side of "or"."""
    order = postfix(expression)
    if order is None:
        return None
    stack: list[tuple[set[str], float]] = []
    for token in order:
        if token in BINDS:
            right, left = stack.pop(), stack.pop()
            if token == "with":  # an exception adds permissions and names no licence
                stack.append(left)
            else:
                stack.append((left[0] | right[0], (min if token == "and" else max)(left[1], right[1])))
        else:
            label = licence_label(token)
            stack.append(({label}, FREEDOM.get(label, UNKNOWN)))
    return stack[0]


def tagged_expression(line: str) -> str:
    """The part of a tagged line before a parenthesis that cannot belong to its expression: one that closes
    nothing, or one that opens where no operand is due."""
    depth, operand_next = 0, True
    for m in _TOKENS.finditer(line):
        if m[0] == "(" and not operand_next or m[0] == ")" and not depth:
            return line[: m.start()]
        if m[0] in "()":
            depth += 1 if m[0] == "(" else -1
        else:
            operand_next = m[0].lower() in BINDS
    return line


def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase, label in (BASE_PHRASES | MORE_PHRASES | {TAG: ""}).items():
        found.add_word(f" {phrase} ", (len(phrase) + 1, label, phrase in BASE_PHRASES))
    found.make_automaton()
    return found


def scan_text(text: bytes, automaton: ahocorasick.Automaton) -> tuple:
    """One row of :func:`scan_licences` without its doc_id."""
    words = text.translate(_WORD_BYTES).split()
    line = f" {b' '.join(words).decode('latin-1')} "
    base, labels, places, freedom, tagged, at, passed = set(), set(), [], [], False, 0, 0
    for end, (length, label, is_base) in automaton.iter(line):
        start = end - length
        if not label:
            tagged = True
            continue
        labels.add(label)
        if is_base:
            passed += line.count(" ", at, start) if start >= at else -line.count(" ", start, at)
            at = start
            places.append(passed)
            base.add(label)
    freedom = [FREEDOM[x] for x in labels]
    if tagged:
        for expression in _TAGGED.findall(text.decode("utf-8", "replace")):
            if value := evaluate(tagged_expression(expression)):
                labels |= value[0]
                freedom.append(value[1])
    return (len(words), len(places), min(places, default=None), max(places, default=None),
            ",".join(sorted(base)), ",".join(sorted(labels)), min(freedom, default=UNKNOWN))


def scan_licences(docs: DataFrame) -> DataFrame:
    """Licence notices of every whole text, one row per input row.

    Words are runs of ASCII letters and digits and of all non-ASCII characters; A-Z count as a-z. Returns
    doc_id, n_words, n_base (places of base phrases), first_word and last_word (their smallest and largest
    start, null if none), base_labels, labels (comma-joined, sorted) and score (0: no reuse, 1: free reuse,
    0.5: nothing known). Null and empty texts have no words and no labels; malformed expressions are ignored.
    """
    names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]

    def scan(batches):
        automaton = _automaton()
        for rows, texts in text_slices(batches, "text"):
            found = list(zip(*(scan_text(t, automaton) for t in texts), strict=True))
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), *(pa.array(x, k) for x, k in zip(found, kinds, strict=True))], ["doc_id", *names])

    return docs.select("doc_id", "text").mapInArrow(
        scan, "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double")


def document_licences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence notices of all documents."""
    return scan_licences(read_table(spark, base_dir, "documents"))
