"""Secret scan through nested encodings."""

from __future__ import annotations

import base64
import binascii
import codecs
import hashlib
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from riskframe.llm.common import by_document, documents, texts

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
ESCAPED = re.compile(r"(?:%[0-9A-Fa-f]{2})+|\\u[0-9A-Fa-f]{4}")
BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
NEXT_LINE = re.compile(r"[ \t]*\r?\n[ \t]*([A-Za-z0-9+/_-]+={0,2})")
#: Characters that stand in no secret, escape or base64 run, so that a text can be cut after them.
APART = ",;()<>[]{}!?|*&#$@~^`\0"

Span = tuple[int, int, str]


def secret_spans(text: str) -> list[Span]:
    """(start, end, kind) of every secret that stands in the text as it is."""
    found = [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text)]
    return found + [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]


def _unescaped(text: str, start: np.ndarray, end: np.ndarray) -> Iterator[tuple]:
    """The text with its URL and Unicode escapes resolved, each character with the range it came from."""
    parts, starts, ends, at = [], [], [], 0
    for m in ESCAPED.finditer(text):
        if m[0][0] == "%":
            raw = bytes.fromhex(m[0].replace("%", ""))
            plain = raw.decode("utf-8", "replace")
            width = 3 if len(plain) == len(raw) else 0
        else:
            plain, width = chr(int(m[0][2:], 16)), 6
        first = m.start() + width * np.arange(len(plain))
        last = first + width - 1 if width else np.full(len(plain), m.end() - 1)
        parts += [text[at : m.start()], plain]
        starts += [start[at : m.start()], start[first]]
        ends += [end[at : m.start()], end[last]]
        at = m.end()
    if parts:
        yield "".join([*parts, text[at:]]), np.concatenate([*starts, start[at:]]), np.concatenate([*ends, end[at:]])


def _runs(text: str) -> Iterator[list[tuple[int, int]]]:
    """Ranges of base64: every run by itself, and those on consecutive lines of full width, with the last line, as one."""
    inside = 0
    for m in BASE64.finditer(text):
        yield [m.span()]
        if m.start() < inside:
            continue
        lines, width = [m.span()], 0
        while text[lines[-1][1] - 1] != "=" and (after := NEXT_LINE.match(text, lines[-1][1])):
            size = after.end(1) - after.start(1)
            width = width or max(size, m.end() - m.start())
            if size > width:
                break
            lines.append(after.span(1))
            if size < width:
                break
        if len(lines) > 1:
            yield lines
            if m.end() - m.start() == width:
                inside = lines[-1][1]


def _inflated(data: bytes, size: int) -> Iterator[str]:
    """The whole text of a compressed stream, in parts of about ``size`` bytes.

    A part ends only where no secret or encoded run can reach across, and grows until there is such a place.  What comes
    before damaged data still counts.
    """
    decoder = codecs.getincrementaldecoder("utf-8")("replace")
    held: list[str] = []
    try:
        while data[:2] == b"\x1f\x8b" or data[:1] == b"\x78":
            stream = zlib.decompressobj(47)
            while not stream.eof and (part := stream.decompress(data, size)):
                data = stream.unconsumed_tail
                plain = decoder.decode(part)
                cut = 1 + max(map(plain.rfind, APART)) if len(part) == size else 0
                if cut:
                    yield "".join([*held, plain[:cut]])
                    held = []
                held.append(plain[cut:])
            data = stream.unused_data
    except zlib.error:
        if not held:
            raise
    yield "".join(held)


def _readable(data: bytes) -> str | None:
    """Bytes as text: UTF-8, in which up to one character in 20 may be damaged, or UTF-16."""
    try:
        if data.count(0) * 3 <= len(data):
            return data.decode()
        return data.decode("utf-16-be" if data[0] in (0x00, 0xFE) else "utf-16-le")
    except UnicodeDecodeError:
        plain = data.decode("utf-8", "replace")
        return plain if 20 * plain.count("\ufffd") <= len(plain) else None


def _unpacked(text: str, start: np.ndarray, end: np.ndarray, size: int) -> Iterator[tuple]:
    """Readable texts inside base64 runs, compressed or not."""
    for lines in _runs(text):
        body = "".join(text[a:b] for a, b in lines).rstrip("=").replace("-", "+").replace("_", "/")
        if len(body) % 4 == 1:
            continue
        try:
            data = base64.b64decode(body + "=" * (-len(body) % 4))
        except binascii.Error:
            continue
        first, last = start[lines[0][0]], end[lines[-1][1] - 1]
        if data[:2] == b"\x1f\x8b" or data[0] == 0x78:
            try:
                for plain in _inflated(data, size):
                    yield plain, np.broadcast_to(first, len(plain)), np.broadcast_to(last, len(plain))
                continue
            except zlib.error:
                pass
        plain = _readable(data)
        if plain is None:
            continue
        if len(plain) != len(data):
            yield plain, np.full(len(plain), first), np.full(len(plain), last)
        else:
            at = np.arange(len(plain))
            place = np.concatenate([np.arange(a, b) for a, b in lines])
            yield plain, start[place[4 * at // 3]], end[place[np.minimum(-(-4 * (at + 1) // 3), len(place)) - 1]]


def _place(text: str, start: np.ndarray, end: np.ndarray) -> bytes:
    """Short key of a text together with the ranges it came from."""
    key = hashlib.blake2b(text.encode("utf-8", "surrogatepass"), digest_size=16)
    for place in (start, end):
        key.update(np.ascontiguousarray(place if place.strides[0] else place[:1]))
    return key.digest()


def hidden_spans(text: str, size: int = 1 << 22) -> set[Span]:
    """Secrets found in decoded layers, as ranges of the text that they came from.

    Every layer is unwrapped until nothing new appears, the innermost first.  A text that was seen before at the same
    place is not unwrapped again, which also ends cycles; equal texts at other places are.  Compressed runs are read to
    their end in parts of about ``size`` bytes, which bounds memory.
    """
    found: set[Span] = set()
    if not (ESCAPED.search(text) or BASE64.search(text)):
        return found

    def inner(*layer) -> Iterator[tuple]:
        yield from _unescaped(*layer)
        yield from _unpacked(*layer, size)

    place = np.arange(len(text) + 1)
    work = [inner(text, place[:-1], place[1:])]
    seen = {_place(text, place[:-1], place[1:])}
    while work:
        plain, start, end = next(work[-1], (None, None, None))
        if plain is None:
            work.pop()
        elif plain and (key := _place(plain, start, end)) not in seen:
            seen.add(key)
            found |= {(int(start[a]), int(end[b - 1]), kind) for a, b, kind in secret_spans(plain)}
            work.append(inner(plain, start, end))
    return found


def _listed(spans: list[Span]) -> str:
    ordered = sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in ordered)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Spans of secrets in each text, in code points, end exclusive.

    ``n_*`` and ``base_sha256`` cover secrets written plainly; ``spans`` also has those inside URL, Unicode, base64 and
    compressed layers.  Missing and empty texts have none; every row gives one row, whatever its id.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                base = secret_spans(text)
                counts = [sum(s[2] == kind for s in base) for kind in KINDS]
                digest = hashlib.sha256(_listed(base).encode()).hexdigest()
                rows.append((doc_id, *counts, digest, _listed(list({*base, *hidden_spans(text)}))))
            yield pd.DataFrame(rows, columns=["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return by_document(texts(docs), run, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, plain and encoded."""
    return scan_secrets(documents(spark, folder))
