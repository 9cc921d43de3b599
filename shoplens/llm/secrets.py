"""Find secrets in texts, source code and configuration.

Three patterns find what looks like a secret wherever it stands: a telling name
followed by a long value, an access key, a long hexadecimal run. Beyond them, the
text is read as source or configuration syntax: each assignment gives a name and
literals, directly or through constants assigned before, and a literal that ends
up under a sensitive name is a secret too if it looks like one. In quotes under the
most telling names, such as ``password``, it is one whatever it looks like, but for
stand-ins.

Spans count characters (code points), the end excluded. A null or empty text has
none.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from functools import partial
from itertools import accumulate, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

from shoplens.llm.batches import id_and_text, slices, texts


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


#: Kinds in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "literal")

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")

#: How telling a word of a variable's name is.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "pwd": 1.0, "passphrase": 1.0, "secret": 1.0, "credential": 0.9,
    "credentials": 0.9, "apikey": 1.0, "token": 0.9, "private": 0.6, "auth": 0.6, "bearer": 0.9, "key": 0.5,
    "salt": 0.5, "signature": 0.5,
}
THRESHOLD = 0.45

STRING = r""""(?:[^"\\\n]|\\.)*"|'(?:[^'\\\n]|\\.)*'"""
#: ``name = ...`` or ``"name": ...``, the operator included; the value follows.
TARGET = re.compile(r"""(?<![\w.$-])["']?([A-Za-z_$][\w.$-]*+)["']?[ \t]*+(?::=|=>|=(?!=)|:(?![:/]))[ \t]*+""")
OPERAND = re.compile(rf"""({STRING})|([A-Za-z_$][\w.$]*+)(?![\w(\["'])|([^\s"',;#{{}}()\[\]]++)(?![(\[])""")
PLUS = re.compile(r"[ \t]*\+[ \t]*")
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
PLACEHOLDER = re.compile(r"(?i)\$\{|\{\{|<[^>]+>|^(?:x+|\*+|changeme|change_me|example|none|null|true|false|todo)$")


def name_score(name: str) -> float:
    """The most telling word of a name such as ``dbPassword`` or ``api-key``."""
    words = [word.lower() for word in NAME_PART.findall(name)]
    return max((SENSITIVE.get(word, 0.0) for word in [*words, *map("".join, zip(words, words[1:]))]), default=0.0)


def literal_score(value: str, quoted: bool) -> float:
    """How much a value looks like a secret and not like prose, a number or a stand-in.

    Short values and those with spaces count in quotes only, and just enough for the most telling names.
    """
    if not value.strip() or PLACEHOLDER.search(value):
        return 0.0
    if len(value) < 6 or " " in value:
        return 0.48 if quoted else 0.0
    kinds = sum(bool(re.search(kind, value)) for kind in ("[a-z]", "[A-Z]", "[0-9]", "[^A-Za-z0-9]"))
    return min(1.0, 0.25 + 0.25 * kinds + 0.02 * min(len(value), 20) - 0.15)


def assigned_literals(text: str) -> Iterator[tuple[str, list[tuple[int, int]]]]:
    """Each assigned name with the literals in its value, those of earlier constants included.

    A name that is appended to (``s = s + "x"``) comes with the new literals only. A bare word that no earlier assignment names is itself the literal, as in configuration files.
    """
    constants: dict[str, dict[tuple[int, int], None]] = {}
    for target in TARGET.finditer(text):
        literals: dict[tuple[int, int], None] = {}
        known = 0
        at = target.end()
        while operand := OPERAND.match(text, at):
            string, name, _ = operand.groups()
            if string:
                literals[operand.start() + 1, operand.end() - 1] = None
            elif name == target[1] and name in constants and not literals:
                literals = constants[name]
                known = len(literals)
            elif name and name in constants:
                literals |= constants[name]
            else:
                literals[operand.span()] = None
            plus = PLUS.match(text, operand.end())
            if not plus:
                break
            at = plus.end()
        constants[target[1]] = literals
        yield target[1], list(islice(reversed(literals), len(literals) - known))[::-1]


def find_secrets(text: str) -> list[Span]:
    """All spans by start, then by kind. Literals inside a pattern's span are not listed again."""
    found = [Span("assign", *match.span(), 1.0) for match in ASSIGN.finditer(text) if len(match[2]) >= 12]
    found += [Span("access", *match.span(), 1.0) for match in ACCESS.finditer(text) if len(match[0]) >= 18]
    found += [Span("hex", *match.span(), 1.0) for match in HEX.finditer(text)]
    literals: dict[tuple[int, int], float] = {}
    for name, spans in assigned_literals(text):
        telling = name_score(name)
        for start, end in spans if telling else ():
            quoted = text[start - 1 : start] in {'"', "'"} and text[start - 1] == text[end : end + 1]
            score = telling * literal_score(text[start:end], quoted)
            if score >= THRESHOLD:
                literals[start, end] = max(score, literals.get((start, end), 0.0))
    found.sort(key=lambda span: span.start)
    starts = [span.start for span in found]
    # The furthest end of all spans up to each one tells whether any of them holds a literal.
    reach = [-1, *accumulate((span.end for span in found), max)]
    found += [
        Span("literal", start, end, score)
        for (start, end), score in literals.items()
        if reach[bisect_right(starts, start)] < end
    ]
    return sorted(found, key=lambda span: (span.start, KINDS.index(span.kind), span.end))


def redacted(text: str, mark: str = "[secret]") -> str:
    """The text with each stretch of secrets replaced by ``mark``."""
    out, at = [], 0
    for _, start, end, _ in find_secrets(text):
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join([*out, text[at:]])


SPANS = ArrayType(
    StructType(
        [
            StructField("kind", StringType()),
            StructField("start", LongType()),
            StructField("end", LongType()),
            StructField("score", DoubleType()),
        ]
    )
)


def secrets_of(docs: DataFrame) -> DataFrame:
    """``doc_id, spans`` for each row of ``docs``: kind, start, end and score of each secret, in order."""
    schema = StructType([docs.schema["doc_id"], StructField("spans", SPANS)])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = to_arrow_schema(schema)
        for batch in slices(batches):
            spans = [[span._asdict() for span in find_secrets(text)] for text in texts(batch)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, arrow.field(1).type)], schema=arrow)

    return id_and_text(docs).mapInArrow(scan, schema)


def without_secrets(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with all rows and columns; secrets in ``text`` are replaced by ``mark``. A null text stays null."""
    at = docs.columns.index("text")
    return docs.mapInArrow(partial(_redact, at=at, mark=mark), docs.schema)


def _redact(batches: Iterator[pa.RecordBatch], at: int, mark: str) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        values = [text and redacted(text, mark) for text in batch.column(at).to_pylist()]
        yield batch.set_column(at, batch.schema.field(at), pa.array(values, batch.schema.field(at).type))
