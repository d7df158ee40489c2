"""Find credentials in texts, also below nested layers of encoding.

A worklist starts with the text itself. Each layer is scanned, and whatever in it can be
decoded (percent escapes, Unicode escapes, base64, compressed bytes) becomes a further
layer, until nothing new appears. A layer is skipped only if the same content came from the
same place before, so data that decodes to itself ends, and every copy of an encoded
credential is found. What is found in a layer is reported where its encoded form stands in
the text.
"""

from __future__ import annotations

import base64
import bz2
import codecs
import gzip
import io
import lzma
import re
import string
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from cinesift.llm.spans import masked

KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
PERCENT = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
UNICODE = re.compile(r"(?:\\u[0-9A-Fa-f]{4})+")
#: Base64, also where it is wrapped: long lines of it and what continues them.
BASE64 = re.compile(r"(?:(?<![A-Za-z0-9+/_-])(?:[A-Za-z0-9+/_-]{40,}+\r?\n[ \t]*+)+[A-Za-z0-9+/_-]++|[A-Za-z0-9+/_-]{16,}+)={0,2}")
#: How base64 of gzip, bzip2, xz and zlib data begins, which may stand right behind other letters.
PACKED = re.compile("H4sI|Qlpo|/Td6WFo|eJ[w-z]|eN[o-r]|eF[4-7]|eA[E-H]")
#: What decoded bytes hold if a credential or a further encoded layer is in them.
READABLE = re.compile(rb"(?:[ -~]\0?){12}")
#: Kinds in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex")
#: Characters of a decoded layer that are held at a time; where one word fills more, it is scanned in parts, which repeat a little.
PIECE, LONGEST_WORD, OVERLAP = 1 << 22, 1 << 26, 1 << 16
BASE64_CHARS = string.ascii_letters + string.digits + "+/_-"
#: What a credential or its encoded form consists of, besides blanks.
WORD = BASE64_CHARS + "=.:%\\\"'"
BLANKS = re.compile(" {2,}")
UTF16 = re.compile(r"(?:[^\0]\0){4,}")
DAMAGED = (zlib.error, OSError, lzma.LZMAError, EOFError)
SPANS = T.ArrayType(
    T.StructType().add("kind", T.StringType()).add("start", T.IntegerType()).add("end", T.IntegerType()).add("depth", T.IntegerType())
)
Place = Callable[[int, int], tuple[int, int]]
#: Opens the bytes of a layer from their start.
Source = Callable[[], io.RawIOBase]


def scan(text: str) -> Iterator[tuple[str, int, int]]:
    """Credentials that stand in one layer in the clear: kind, start, end."""
    low = text.lower()
    if any(k in low for k in KEYWORDS):
        yield from (("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[1]) >= 6)
    if "AKIA" in text:
        yield from (("access", *m.span()) for m in ACCESS.finditer(text))
    yield from (("hex", *m.span()) for m in HEX.finditer(text))


def _unescape(text: str, pattern: re.Pattern, decode: Callable[[str], str]) -> tuple[str, Place]:
    """The text with all escapes decoded, and where its characters come from."""
    parts, starts, origins, done, size = [], [], [], 0, 0

    def add(part: str, start: int, end: int) -> None:
        nonlocal size
        if part:
            parts.append(part)
            starts.append(size)
            origins.append((start, end, (end - start) / len(part)))
            size += len(part)

    for m in pattern.finditer(text):
        add(text[done : m.start()], done, m.start())
        add(decode(m[0]), *m.span())
        done = m.end()
    add(text[done:], done, len(text))

    def place(a: int, b: int) -> tuple[int, int]:
        i, j = bisect_right(starts, a) - 1, bisect_right(starts, b - 1) - 1
        (s, _, x), (t, e, y) = origins[i], origins[j]
        # escapes of one width map letter by letter, others as a whole
        return int(s + (a - starts[i]) * x) if x % 1 == 0 else s, int(t + (b - starts[j]) * y) if y % 1 == 0 else e

    return "".join(parts), place


class _Word(io.RawIOBase):
    """A file of the bytes in a base64 word that starts at character ``start`` of a long layer."""

    def __init__(self, source: Source, start: int) -> None:
        self.text = io.TextIOWrapper(_unpacked(source()), "utf-8", "replace", newline="")
        while start > 0 and (skipped := len(self.text.read(min(start, PIECE)))):
            start -= skipped

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        read = self.text.read(len(buffer) // 3 * 4)
        word = read[: len(read) - len(read.lstrip(BASE64_CHARS))]
        if len(word) < len(read):  # the word ends here
            self.text = io.StringIO()
        data = _decode(word)
        buffer[: len(data)] = data
        return len(data)


class _Zlib(io.RawIOBase):
    """A file of what a zlib stream unpacks to."""

    def __init__(self, source: io.BufferedIOBase) -> None:
        self.source, self.unpacker = source, zlib.decompressobj()

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = b"-"
        while data and not self.unpacker.eof:
            data = self.unpacker.unconsumed_tail or self.source.read1(8_192)
            if out := self.unpacker.decompress(data, len(buffer)):
                buffer[: len(out)] = out
                return len(out)
        return 0


def _decode(word: str) -> bytes:
    """The bytes of a base64 word without its padding; a single letter at the end is left out."""
    word = word[: len(word) - (len(word) % 4 == 1)]
    return base64.b64decode(word + "=" * (-len(word) % 4), b"-_" if "-" in word or "_" in word else None)


def _starts_packed(word: str, at: int) -> bool:
    """Whether a place that looks like the start of packed data is one; short signs may be chance."""
    try:
        zlib.decompressobj(47).decompress(_decode(word[at : at + 128]), 1)
    except zlib.error:
        return word.startswith(("Qlpo", "/Td6WFo"), at)
    return True


def _unpacked(raw: io.RawIOBase) -> io.BufferedIOBase:
    """A file of the bytes, unpacked through all joined streams and as often as they were packed."""
    file, heads = io.BufferedReader(raw), set()
    while (head := file.peek(8_192)) not in heads:
        heads.add(head)  # data that unpacks to itself ends
        try:  # a start that looks packed may be chance
            if head[:2] == b"\x1f\x8b":
                zlib.decompressobj(31).decompress(head, 1)
                inner = gzip.GzipFile(fileobj=file)
            elif head[:1] == b"\x78" and len(head) > 2 and int.from_bytes(head[:2]) % 31 == 0:
                zlib.decompressobj().decompress(head, 1)
                inner = io.BufferedReader(_Zlib(file))
            elif head[:3] == b"BZh":
                bz2.BZ2Decompressor().decompress(head, 1)
                inner = bz2.BZ2File(file)
            elif head[:6] == b"\xfd7zXZ\x00":
                lzma.LZMADecompressor().decompress(head, 1)
                inner = lzma.LZMAFile(file)
            else:
                break
            inner.peek(1)
            file = inner
        except DAMAGED:
            break
    return file


def _texts(source: Source) -> Iterator[str | Source]:
    """The text of decoded bytes, in pieces that break between words and repeat the last few.

    Bytes that are not UTF-8 are replaced, and letters between zero bytes (UTF-16) are joined.
    A single word of more than LONGEST_WORD characters is broken too. As it may be base64, what it
    decodes to follows as a source of its own, so no word has to be held whole.
    """
    file, text, fresh, enough, total, within = _unpacked(source()), "", False, PIECE, 0, False
    decoder = codecs.getincrementaldecoder("utf-8")("replace")
    while True:
        try:
            read = file.read1(PIECE // 4)
        except DAMAGED:  # what came before the damage counts
            read = b""
        more = decoder.decode(read, final=not read)
        text += more
        total += len(more)
        fresh = fresh or bool(more)
        if not read:
            break
        if len(text) < enough:
            continue
        text = BLANKS.sub(" ", text)
        end = len(text.rstrip(WORD))
        if len(text) < PIECE or (end < PIECE // 2 and len(text) < LONGEST_WORD):
            enough = min(max(PIECE, 2 * len(text)), LONGEST_WORD)
            continue
        if end < PIECE // 2:  # one word without end
            word, end = len(text.rstrip(BASE64_CHARS)), len(text)
            if not within or word:
                yield partial(_Word, source, total - (len(text) - word))
            within, start = True, end - OVERLAP
        else:  # a name, its sign and its value are up to three words
            start, within = end, False
            for _ in range(3):
                start = len(text[max(0, start - OVERLAP) : start].rstrip(WORD)) + max(0, start - OVERLAP) - 1
                start = max(start, 0)
        yield UTF16.sub(lambda m: m[0][::2], text[:end])
        text, fresh, enough = text[start:], end < len(text), PIECE
    if fresh:
        yield UTF16.sub(lambda m: m[0][::2], text)


def _base64_layers(text: str) -> Iterator[bytes]:
    """What a base64 text may stand for. It can follow other letters, so all four ways to group it are tried."""
    body = "".join(text.split()).rstrip("=")
    packed = {m.start() for m in PACKED.finditer(body) if _starts_packed(body, m.start())}
    for start in sorted({0, 1, 2, 3} | packed):
        data = _decode(body[start:])
        if not start or start in packed or READABLE.search(data):
            yield data


def _inner(text: str) -> Iterator[tuple[str | bytes, Place]]:
    """The layers right below a text; those too long to be held at once as bytes for ``_texts``."""
    if "%" in text and PERCENT.search(text):
        yield _unescape(text, PERCENT, lambda x: bytes.fromhex(x.replace("%", "")).decode("utf-8", "replace"))
    if "\\u" in text and UNICODE.search(text):
        yield _unescape(text, UNICODE, lambda x: bytes.fromhex(x.replace("\\u", "")).decode("utf-16-be", "replace"))
    for m in BASE64.finditer(text):
        for data in _base64_layers(m[0]):
            texts = _texts(partial(io.BytesIO, data))
            inner = next(texts, "")
            yield data if callable(inner) or next(texts, None) is not None else inner, lambda a, b, span=m.span(): span


class _Cover:
    """Spans of one kind, kept by start without those inside others."""

    def __init__(self) -> None:
        self.starts, self.ends = [], []

    def holds(self, start: int, end: int) -> bool:
        i = bisect_right(self.starts, start)
        return i > 0 and self.ends[i - 1] >= end

    def add(self, start: int, end: int) -> None:
        if not self.holds(start, end):
            i = j = bisect_left(self.starts, start)
            while j < len(self.ends) and self.ends[j] <= end:
                j += 1
            self.starts[i:j], self.ends[i:j] = [start], [end]


def find_secrets(text: str) -> list[tuple[str, int, int, int]]:
    """All credentials of a text: kind, start, end and depth (0: in the clear).

    Sorted by start, then kind. A decoded one is left out where a span of its kind that
    was found before covers it.
    """
    found: list[tuple[str, int, int, int]] = []
    cover = {kind: _Cover() for kind in KINDS}
    # long layers are read piece by piece, the innermost first
    streams = [(b"", iter([text]), [lambda a, b: (a, b)], 0)]
    while streams:
        _, pieces, places, depth = streams[-1]
        if (piece := next(pieces, None)) is None:
            streams.pop()
            continue
        open_now = {data for data, *_ in streams}
        if callable(piece):  # a word that is too long to be held
            if (head := io.BufferedReader(piece()).peek(8_192)[:8_192]) not in open_now:
                streams.append((head, _texts(piece), places, depth + 1))
            continue
        todo, seen = {piece: places}, {(piece, *place(0, len(piece))) for place in places}
        while todo:
            below: dict[str | bytes, list[Place]] = {}
            for layer, places in todo.items():
                for kind, a, b in scan(layer):
                    for start, end in (place(a, b) for place in places):
                        if not depth or not cover[kind].holds(start, end):
                            found.append((kind, start, end, depth))
                            cover[kind].add(start, end)
                for inner, within in _inner(layer):
                    for outer in places if inner else ():
                        key = (inner, *outer(*within(0, len(inner))))
                        if key not in seen:
                            seen.add(key)
                            below.setdefault(inner, []).append(lambda a, b, outer=outer, within=within: outer(*within(a, b)))
            depth += 1
            streams += [(x, _texts(partial(io.BytesIO, x)), at, depth) for x, at in below.items() if isinstance(x, bytes) and x not in open_now]
            todo = {x: at for x, at in below.items() if isinstance(x, str)}
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0]), x[2]))


@F.arrow_udf(SPANS)
def _secrets(texts: pa.Array) -> pa.Array:
    names = ("kind", "start", "end", "depth")
    rows = [[dict(zip(names, x)) for x in find_secrets(t.as_py() or "")] for t in texts]
    return pa.array(rows, to_arrow_type(SPANS))


def secrets(text: Column) -> Column:
    """The credentials of a text column as an array of (kind, start, end, depth).

    Places count code points, the end is exclusive, and depth is the number of layers that
    were decoded to get there. Null and empty texts have none.
    """
    return _secrets(text)


@F.arrow_udf(T.StringType())
def _mask(texts: pa.Array) -> pa.Array:
    out = []
    for t in texts:
        text = t.as_py()
        found = find_secrets(text) if text else []
        out.append(masked(text, [(a, b, "[SECRET]") for _, a, b, _ in found]) if found else text)
    return pa.array(out, pa.string())


def mask_secrets(text: Column) -> Column:
    """The text with every credential replaced by [SECRET]; null stays null."""
    return _mask(text)
