"""Find secrets in source code, configuration and prose.

Three plain patterns find assigned secrets, access keys and long hex strings.
Beyond them, an assignment-aware reader turns a text into pairs of a name and a
literal, as source code and configuration files write them:

    db_pass = "..."      "client-secret": "..."      export AUTH_KEY=...
    key: str = b"..."    <db_pass>...</db_pass>      key = "..." + "..."

Strings may have a prefix, three quotes and escapes, and joined strings count as one.  A
literal is scored by what its name says and by how random it looks.  A constant passes its
literal on: with `key = "x7..."` anywhere, the line `api_secret = key` marks the literal of `key`.

The plain pattern for assigned secrets stops at the first character that it does not
know.  The whole literal is then listed beside its span.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import log2

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.llm.frames import map_batches, read_documents

# The plain patterns, in the order in which spans at one place are listed.
ASSIGN = re.compile(
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "literal")

# What names of secrets are made of, and how much each part says.
NAME_PARTS = {
    "password": 3, "passwd": 3, "pwd": 3, "passphrase": 3, "pass": 2, "secret": 3, "token": 2, "apikey": 3,
    "credential": 3, "credentials": 3, "private": 2, "auth": 2, "access": 1, "api": 1, "key": 1, "signing": 1,
    "encryption": 1, "bearer": 2,
}
# Literals that stand for a value still to be filled in, or for none.
PLACEHOLDERS = {"changeme", "example", "placeholder", "undefined", "redacted", "required", "optional", "password"}
LEAST_SCORE = 5
LEAST_LENGTH = 8

# A quoted string of source code: a prefix as in b"..." and three quotes are allowed, and escapes.
_BODY = {quote: rf"[^{quote}\\\n]*+(?:\\.[^{quote}\\\n]*+)*+" for quote in "\"'"}
_STRING = (
    r"""(?:[rbuf]{1,2}(?=["']))?+(?:"{3}(?P<long>(?:(?!"{3})[^\\]|\\.)*+)"{3}|'{3}(?P<tall>(?:(?!'{3})[^\\]|\\.)*+)'{3}"""
    rf"""|"(?P<double>{_BODY['"']})"|'(?P<single>{_BODY["'"]})')"""
)
# name = literal, "name": literal, name := literal, name: type = literal
_PAIR = re.compile(
    r"""(?<![\w.$-])["']?(?P<name>[A-Za-z_][\w.-]*+)["']?[ \t]*+"""
    r"""(?::[ \t]*+[A-Za-z_][\w.]*+(?:[<\[][\w.,| ]*+[>\]])?+\??[ \t]*+=(?![=>])|:=|=>|[=:])[ \t]*+"""
    rf"""(?:(?i:{_STRING})|(?P<bare>[^\s"',;()<>{{}}\[\]]++))""",
    re.ASCII | re.DOTALL,
)
# A further part of a joined string, as in "..." + "...".
_JOINED = re.compile(rf"[ \t]*+(?:\+\s*+)?+(?i:{_STRING})", re.ASCII | re.DOTALL)
_ELEMENT = re.compile(r"<(?P<name>[A-Za-z_][\w.:-]*+)>\s*+(?P<bare>[^<>\s]++)\s*+</(?P=name)>", re.ASCII)
# The rest of a literal, by the quote that opens it.
_REST = {
    '"': re.compile(r'(?:[^"\\\n]|\\.)*+(?=")'), "'": re.compile(r"(?:[^'\\\n]|\\.)*+(?=')"),
    "": re.compile(r"""[^\s"',;()<>{}\[\]]*+"""),
}
_NAME_PART = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_IDENTIFIER = re.compile(r"[A-Za-z_]\w*")


def name_score(name: str) -> int:
    """How strongly the name of a variable or setting suggests a secret."""
    return sum(NAME_PARTS.get(part.lower(), 0) for part in set(_NAME_PART.findall(name)))


def literal_score(literal: str) -> int:
    """How much a literal looks like a secret: 0 for words and placeholders, up to 4."""
    if len(literal) < LEAST_LENGTH or len(literal.split()) > 1 or literal.lower() in PLACEHOLDERS or "${" in literal:
        return 0
    kinds = sum(bool(re.search(kind, literal)) for kind in ("[a-z]", "[A-Z]", "[0-9]", "[^A-Za-z0-9]"))
    if kinds < 2 or "://" in literal:
        return 0
    counts = Counter(literal)
    entropy = -sum(n / len(literal) * log2(n / len(literal)) for n in counts.values())
    return 1 + (entropy > 2.5) + (entropy > 3.3) + bool(re.search("[0-9]", literal))


def _named_literals(text: str) -> Iterator[tuple[str, tuple[int, int], str, bool]]:
    """Each name with the span and value of its literal, and whether that may be another name."""
    if "=" in text or ":" in text:
        for match in _PAIR.finditer(text):
            start, end = match.span(match.lastgroup)
            value = text[start:end]
            if match.lastgroup != "bare":
                after = match.end()
                while more := _JOINED.match(text, after):
                    value, end, after = value + more[more.lastgroup], more.end(more.lastgroup), more.end()
            yield match["name"], (start, end), value, match.lastgroup == "bare"
    if "</" in text:
        for match in _ELEMENT.finditer(text):
            yield match["name"], match.span("bare"), match["bare"], False


def literal_spans(text: str) -> list[tuple[int, int]]:
    """Spans of literals whose names, or the names they are passed on to, suggest a secret.

    A name stands for the literal that it got last before, or else for one that it gets later.
    """
    constants: dict[str, tuple[tuple[int, int], str]] = {}
    waiting, found = [], set()

    def judge(name: str, span: tuple[int, int], value: str) -> None:
        named = name_score(name)
        scored = named and literal_score(value)
        if scored and named + scored >= LEAST_SCORE:
            found.add(span)

    for name, span, value, bare in _named_literals(text):
        if bare and _IDENTIFIER.fullmatch(value):
            if value in constants:
                span, value = constants[value]
            else:
                waiting.append((name, value))
        constants[name] = span, value
        judge(name, span, value)
    # From the end, so that a name passed on several times has its literal by then.
    for name, other in reversed(waiting):
        if other in constants:
            constants[name] = constants[other]
            judge(name, *constants[other])
    return sorted(found)


def assigned_literal(text: str, start: int) -> tuple[int, int]:
    """The span of the whole literal that starts here, up to its closing quote if it has one."""
    quote = text[start - 1] if text[start - 1] in "\"'" else ""
    return start, (_REST[quote].match(text, start) or _REST[""].match(text, start)).end()


def secret_spans(text: str | None) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """Spans of the plain patterns, and all spans: (start, place in KINDS, end), sorted."""
    text = text or ""
    assigned = [m for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    plain = [(m.start(), 0, m.end()) for m in assigned]
    plain += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    plain += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    plain.sort()
    literals = {*literal_spans(text), *(assigned_literal(text, m.start(1)) for m in assigned)}
    added = [
        (start, 3, end) for start, end in literals
        if not any(first <= start and end <= last for first, _, last in plain)
    ]
    return plain, sorted(plain + added)


def listed(spans: list[tuple[int, int, int]]) -> str:
    """Spans as kind:start:end, comma-joined."""
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def find_secrets(documents: DataFrame) -> DataFrame:
    """The secrets in whole texts.

    Needs the columns doc_id and text; others are ignored.  Returns doc_id, n_assign,
    n_access and n_hex (spans of the plain patterns), plain_spans and spans, both as
    kind:start:end in characters with an exclusive end, comma-joined.  A null text
    counts as empty.  An empty table gives an empty result.
    """

    def scan(doc_ids: list, texts: list) -> tuple:
        rows = []
        for doc_id, text in zip(doc_ids, texts):
            plain, found = secret_spans(text)
            counts = Counter(kind for _, kind, _ in plain)
            rows.append((doc_id, counts[0], counts[1], counts[2], listed(plain), listed(found)))
        return tuple(zip(*rows))

    return map_batches(
        documents.select(F.col("doc_id").cast("long"), "text"), scan,
        "doc_id long, n_assign long, n_access long, n_hex long, plain_spans string, spans string",
    )


def mask_secrets(text: str | None, mask: str = "[secret]") -> str | None:
    """The text with every span replaced by the mask; overlapping spans get one."""
    if text is None:
        return None
    out, done = [], 0
    for start, _, end in secret_spans(text)[1]:
        if start >= done:
            out += [text[done:start], mask]
        done = max(done, end)
    return "".join([*out, text[done:]])


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and spans of the secrets in every document."""
    return find_secrets(read_documents(spark, data_dir)).select(
        "doc_id", "n_assign", "n_access", "n_hex", F.sha2("plain_spans", 256).alias("base_sha256"), "spans"
    )
