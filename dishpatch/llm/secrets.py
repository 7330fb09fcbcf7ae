"""Secrets in texts: known formats, and strings that compress badly in a sensitive context.

Keys and passwords are random, so they stay long when everything around them is
already known. Each candidate is compressed after its surrounding text, with a
dictionary of common identifiers; the bytes that it adds are its novelty.
"""

from __future__ import annotations

import re
from collections import deque
from functools import lru_cache

import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dishpatch.llm.texts import map_texts

KINDS = ("assign", "access", "hex", "novel")
ASSIGN = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
SENSITIVE = re.compile(r"(?ai)auth|bearer|credential|key|login|pass|private|pwd|secret|signature|token")
PRIVATE_KEY = re.compile(r"PRIVATE KEY-----\s*+([^-]*+)-----END")
BETWEEN = re.compile(r"[^A-Za-z0-9]{0,16}")
CONTEXT, SENSITIVE_WITHIN = 200, 48
NOVEL_BYTES_PER_CHARACTER = 0.6

#: Identifiers and words that are common in code and settings; they prime the compressor.
IDENTIFIERS = b"""
abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789 application authentication
authorization bearer boolean certificate client_id client_secret configuration connection_string
container content-type credentials database default description development directory document
encryption endpoint environment example exception expires function handler identifier implementation
import index information initialize instance interface internal javascript localhost location manager
message metadata namespace notification number object organization package parameter password path
placeholder port private production property protocol provider public reference repository request
resource response return server service session signature source string subscription template test
timestamp token transaction undefined update username validation value variable version warning
access_key_id aws_secret_access_key api_key api-token github gitlab slack stripe https:// http:// .com
"""


@lru_cache(1)
def compressor() -> zstandard.ZstdCompressor:
    primed = zstandard.ZstdCompressionDict(IDENTIFIERS, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(level=3, dict_data=primed, write_content_size=False)


def novelty(text: str, start: int, end: int) -> float:
    """Compressed bytes that text[start:end] adds to its surroundings, per character.

    Other copies of it, also without the name before an equals sign, are blanked out there.
    """
    value = max(text[start:end].split("="), key=len)
    reach, blank = CONTEXT + len(value), " " * len(value)
    clear = lambda part: part.replace(value, blank) if value else part
    around = (clear(text[max(0, start - reach):start])[-CONTEXT:] + clear(text[end:end + reach])[:CONTEXT]).encode()
    compress = compressor().compress
    return (len(compress(around + text[start:end].encode())) - len(compress(around))) / (end - start)


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of each secret by start, then by kind; ends are exclusive.

    A candidate that directly follows one in a sensitive context is in it too, so all lines
    of a wrapped key count. The body of a private key block is one secret.
    """
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    blocks = [(m.start(1), m.start(1) + len(m[1].rstrip())) for m in PRIVATE_KEY.finditer(text)]
    found += [("novel", a, b) for a, b in blocks if b - a >= 16 and novelty(text, a, b) >= NOVEL_BYTES_PER_CHARACTER]
    known = deque(sorted(span[1:] for span in found))
    sensitive_end, reached = None, 0
    for m in CANDIDATE.finditer(text):
        start, end = m.span()
        while known and known[0][0] < end:
            reached = max(reached, known.popleft()[1])
        taken = start < reached
        if not (taken or SENSITIVE.search(text, max(0, start - SENSITIVE_WITHIN), start)
                or sensitive_end is not None and BETWEEN.fullmatch(text, sensitive_end, start)):
            continue
        sensitive_end = end
        mixed = re.search("[0-9]", m[0]) and re.search("[A-Za-z]", m[0])
        if mixed and not taken and novelty(text, start, end) >= NOVEL_BYTES_PER_CHARACTER:
            found.append(("novel", start, end))
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))


def redact(text: str, spans: list[tuple[str, int, int]], mark: str = "[secret]") -> str:
    """The text with each run of overlapping spans replaced by a mark."""
    parts, at = [], 0
    for _, start, end in spans:
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def scan_secrets(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Per document: the columns to keep, spans array<kind, start, end>, redacted string.

    Positions count code points. A null text has no spans and stays null. Rows are
    independent: repeated rows repeat and an empty table stays empty.
    """
    def make():
        def apply(texts):
            spans = [find_secrets(text or "") for text in texts]
            shown = [[{"kind": k, "start": a, "end": b} for k, a, b in s] for s in spans]
            return shown, [t and redact(t, s) for t, s in zip(texts, spans)]

        return apply

    return map_texts(docs, "spans array<struct<kind string, start int, end int>>, redacted string",
                     make, keep)


def spans_text(spans: Column) -> Column:
    """kind:start:end of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
