"""Secrets in text: known forms, and strings that zstandard finds new.

Known forms are assignments to names such as ``password``, access keys and long
hexadecimal strings.  Other strings near a sensitive word are judged by novelty:
how many bytes the string adds to the compressed surrounding text, when the
compressor already knows common identifiers, beside what random strings add
there.  Names, paths and repeated words add less; random keys add as much.  A key that is wrapped
over several lines is followed from its first line to its last.
"""

from __future__ import annotations

import math
import random
import re
from bisect import bisect_left
from collections.abc import Sequence
from functools import lru_cache
from statistics import median
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.words import map_texts

RESULT = "secrets array<struct<kind: string, start: bigint, end: bigint, novelty: double>>"

#: Kinds in the order in which they are listed; ``novel`` comes from compression.
KINDS = ("assign", "access", "hex", "novel")

_NAMES = ("passw", "secret", "token", "api")
_ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")

_STRING = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")
_SENSITIVE = re.compile(
    r"password|passwd|passphrase|secret|token|api.?key|access.?key|private.?key|credential|bearer|authorization"
    r"|signature|login",
    re.A | re.I,
)

#: The line that opens a private key, with the header fields after it.
_OPENING = re.compile(
    r"-----BEGIN\x20[A-Z0-9\x20]{0,40}PRIVATE\x20KEY(?:\x20BLOCK)?-----"
    r"(?:(?:\s|\\[nr])*[A-Z][A-Za-z-]*:\x20[^\r\n\\]*)*"
)
#: What may stand between two lines of a key (breaks, quotes, escapes), and a string that fills the next line.
_NEXT_LINE = re.compile(
    r"""((?:[\s"'`]|\\[nrt]?|\+(?=\s))++)(=?[A-Za-z0-9+/_-]++={0,2})(?=[\x20\t]*(?:[\r\n"'`\\,;]|\Z))"""
)
_CLOSING = re.compile(r"""(?:[\s"'`+]|\\[nrt]?)*+-----END""")
#: A short line that is no end of a key: words and numbers, or a rule.
_WORDS = re.compile(r"(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}+|[0-9]++|[_/+-]++)+|=+")
#: A line of so many characters is taken for one of a wrapped key; shorter ones are if the next is equally long.
_WRAP = 48

#: A string that may itself be a line of a key.
_LONG = re.compile(r"[A-Za-z0-9+/_=-]{48,}+")

#: Characters that keys are made of, fewest first.
_ALPHABETS = (
    digits,
    digits + "abcdef",
    digits + "ABCDEF",
    ascii_lowercase,
    ascii_uppercase,
    digits + ascii_lowercase,
    digits + ascii_uppercase,
    ascii_letters,
    digits + ascii_letters,
    digits + ascii_letters + "+/",
    digits + ascii_letters + "-_",
    digits + ascii_letters + "+/-_=",
)

#: Identifiers that code uses again and again, so that the compressor knows them.
IDENTIFIERS = """
abstract application argument array assert async attribute authentication authorization await boolean browser
buffer button callback certificate channel character client collection column command component config
configuration connection constructor container content context controller count create credential current
database datetime default delete description destination development dictionary directory document domain
element encoding endpoint environment error example exception execute export extends factory field filename
function getElementById github google handler header height hostname identifier implements import index initialize
input instance integer interface internal iterator javascript language length library listener localhost location
manager message metadata method middleware module namespace network notification number object operation option
package parameter parent password path pattern payload permission platform pointer position prefix private process
production property protected protocol provider public python query queue readonly reference registry remote
repository request resource response result return router schema script secret security selector sequence serialize
server service session setting signature source standard static status storage stream string structure submit
template temporary terminal testing thread timeout timestamp token transaction transform undefined update upload
username validate value variable version version_info warning webhook window workflow wrapper www.example.com
https://api. /usr/local/bin /var/log/ _test_ ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz01234567890123456789
""".encode()


@lru_cache(maxsize=4)
def _compressor(identifiers: bytes) -> zstandard.ZstdCompressor:
    known = zstandard.ZstdCompressionDict(identifiers, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    # Matches of three bytes tell words, which share their syllables with others, from random characters.
    finest = zstandard.ZstdCompressionParameters.from_level(
        9, strategy=zstandard.STRATEGY_BTOPT, min_match=3, write_checksum=False, write_content_size=False
    )
    return zstandard.ZstdCompressor(compression_params=finest, dict_data=known)


@lru_cache(maxsize=4096)
def _random_strings(letters: str, length: int) -> list[bytes]:
    """Five random strings, the same ones at every call."""
    draw = random.Random(f"{letters} {length}")
    return ["".join(draw.choices(letters, k=length)).encode() for _ in range(5)]


def novelty(candidate: str, before: str, after: str, identifiers: bytes = IDENTIFIERS, least: float = 0.0) -> float:
    """Bytes that ``candidate`` adds to its compressed surroundings, for each that a random string adds there.

    Random strings have its length and the smallest usual alphabet of keys that has
    its characters, so one limit serves all lengths and alphabets.  Below ``least``
    the value may be an upper bound: fewer bytes than ``least`` of what such an alphabet carries are never compared."""
    compress = _compressor(identifiers).compress
    # Beside random characters, words would look random, too.
    around = _LONG.sub("", f"{after}\n{before}").encode("utf-8", "replace")
    size = len(compress(around))
    added = lambda own: max(0, len(compress(around + own)) - size)
    new = added(candidate.encode("utf-8", "replace"))
    characters = set(candidate.rstrip("="))
    letters = next((a for a in _ALPHABETS if characters <= set(a)), _ALPHABETS[-1])
    carried = len(candidate) * math.log2(len(letters)) / 8
    if new < least * carried:
        return new / carried
    return new / max(1.0, median(map(added, _random_strings(letters, len(candidate)))))


def known_secrets(text: str) -> list[tuple[str, int, int]]:
    """Assignments with a value of 8 or more characters, access keys of 16 or
    more and lower-case hexadecimal strings of 32 or more, by kind and place."""
    found = []
    low = text.lower()
    if any(name in low for name in _NAMES):
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 8]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    return found


def novel_secrets(
    text: str, known: Sequence[tuple[str, int, int]], reach: int, context: int, least: float, identifiers: bytes
) -> list[tuple[str, int, int, float]]:
    """Incompressible strings at most ``reach`` characters after a sensitive word."""
    found = []
    if not _SENSITIVE.search(text):
        return found
    taken = sorted(known, key=lambda s: s[1])
    at = 0
    for match in _STRING.finditer(text):
        start, end = match.span()
        while at < len(taken) and taken[at][2] <= start:
            at += 1
        if at < len(taken) and taken[at][1] < end:
            continue
        if not _SENSITIVE.search(text, max(0, start - reach), start):
            continue
        new = novelty(match[0], text[max(0, start - context) : start], text[end : end + context], identifiers, least)
        if new >= least:
            found.append(("novel", start, end, new))
    return found


def continued_secrets(
    text: str, reported: Sequence[tuple], context: int, least: float, identifiers: bytes
) -> list[tuple[str, int, int, float]]:
    """Further lines of keys whose first line is ``reported`` or follows the opening of a private key.

    Lines count if they are novel.  Once the key is known to be wrapped, it is enough
    for a line too short to measure not to consist of words, or for the key to be closed after it."""
    found = []
    spans = sorted((s[1], s[2]) for s in reported)
    starts = [start for start, _ in spans]
    heads = {m.end(): m.end() for m in _OPENING.finditer(text)} if "PRIVATE KEY" in text else {}
    for end, start in (heads | {end: start for start, end in spans}).items():
        width = len(re.split(r"""[\s"':=]""", text[start:end].rstrip("="))[-1])
        wrapped = width >= _WRAP
        while line := _NEXT_LINE.match(text, end):
            begin, stop = line.span(2)
            at = bisect_left(starts, end)
            if not line[1].strip("\x20\t") or at < len(starts) and starts[at] < stop:
                break
            size = stop - begin
            wrapped = wrapped or size == width >= 16
            new = novelty(line[2], text[max(0, begin - context) : begin], text[stop : stop + context], identifiers, least)
            ends_key = size < _WRAP and not _WORDS.fullmatch(line[2]) or _CLOSING.match(text, stop)
            if not (size >= 16 and new >= least or wrapped and ends_key):
                break
            found.append(("novel", begin, stop, new))
            wrapped, width, end = wrapped or size >= _WRAP, size, stop
    return found


def scan_secrets(
    docs: DataFrame,
    keep: Sequence[str],
    reach: int = 40,
    context: int = 2000,
    least_novelty: float = 0.8,
    identifiers: bytes = IDENTIFIERS,
    text: str = "text",
) -> DataFrame:
    """``keep`` columns of every row and its ``secrets``, sorted by start and kind.

    Known forms are always reported, with novelty null.  Other strings of 16 or
    more characters are reported as ``novel`` if they follow a sensitive word
    within ``reach`` characters, overlap no known form, and add to up to ``context``
    compressed characters on either side at least ``least_novelty`` of the bytes that
    random strings of their length and alphabet add.  Lines that continue a reported string, with only
    breaks, quotes or escapes between, are reported as ``novel`` too.  Places are
    code points, end exclusive.  A null or empty text has no secrets.
    """

    def measure(texts: pa.Array):
        found = []
        for value in texts.to_pylist():
            if not value:
                found.append([])
                continue
            known = known_secrets(value)
            spans = [(*s, None) for s in known]
            spans += novel_secrets(value, known, reach, context, least_novelty, identifiers)
            spans += continued_secrets(value, spans, context, least_novelty, identifiers)
            spans.sort(key=lambda s: (s[1], KINDS.index(s[0])))
            found.append([{"kind": k, "start": a, "end": b, "novelty": n} for k, a, b, n in spans])
        return (found,)

    return map_texts(docs, measure, RESULT, keep, text)


def secret_report(found: DataFrame, key: str = "doc_id") -> DataFrame:
    """Per document of ``scan_secrets``: counts by known form, a digest of the
    known places, and all places as text (``kind:start:end``, comma-joined)."""
    listed = lambda spans: F.array_join(  # a place as text
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )
    of = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    known = F.filter("secrets", lambda s: s["kind"] != "novel")
    return found.select(
        key,
        *(of(kind).alias(f"n_{kind}") for kind in KINDS[:3]),
        F.sha2(listed(known), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
        of("novel").alias("n_novel"),
    )


def mask_secrets(found: DataFrame, text: str = "text") -> DataFrame:
    """Rows of ``scan_secrets`` (with ``text`` kept) whose secrets are replaced by ``<secret>``.

    Overlapping places are replaced once; everything else in the text stays."""
    value = F.col(text)
    start = F.struct(F.lit("").alias("out"), F.lit(0).cast("long").alias("at"))
    step = lambda done, s: F.when(
        s["start"] >= done["at"],
        F.struct(
            F.concat(
                done["out"],
                F.substr(value, (done["at"] + 1).cast("int"), (s["start"] - done["at"]).cast("int")),
                F.lit("<secret>"),
            ).alias("out"),
            s["end"].alias("at"),
        ),
    ).otherwise(F.struct(done["out"].alias("out"), F.greatest(done["at"], s["end"]).alias("at")))
    finish = lambda done: F.concat(done["out"], F.substr(value, (done["at"] + 1).cast("int")))
    masked = F.when(F.size("secrets") > 0, F.aggregate("secrets", start, step, finish)).otherwise(value)
    return found.withColumn(text, masked).drop("secrets")
