"""Finds secrets in texts: by pattern first, then by what encoded candidates turn out to hold.

Patterns catch assignments, access keys and long hexadecimal values. Keys and signed tokens look like any other
encoded text, so a candidate is decoded and its structure followed before it is reported: every
nested length of a key has to fit, and a token has to name its algorithm and carry a signature that
is as long as that algorithm makes it.
"""

from __future__ import annotations

import binascii
import json
import re
from base64 import b64decode, urlsafe_b64decode

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewdelta.llm.common import read_table, texts_of, with_columns_from

#: What is found by its pattern alone, with the part that has to be long enough and its length.
PATTERNS = {
    "assign": (re.compile(rb"(?i:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"), 2, 8),
    "access": (re.compile(rb"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(rb"[0-9a-f]{32,}"), 0, 32),
}
#: An assignment holds one of these, in any case.
ASSIGNED = (b"passw", b"secret", b"token", b"api")
#: What is found by its structure.
DECODED = ("key", "token")
KINDS = [*PATTERNS, *DECODED]

#: Line breaks inside an encoded key, as such or written out as in JSON.
BREAK = rb"(?:\r?\n[\x20\t]*+|\\r|\\n)"
#: Where base64 or hexadecimal text of a DER sequence or of an OpenSSH key may begin.
BASE64_KEY = re.compile(rb"(?:(?<![A-Za-z0-9+/])|(?<=\\n))(?:M[A-P]|b3BlbnNzaC1r)(?:[A-Za-z0-9+/]++" + BREAK + rb"*+)++")
HEX_KEY = re.compile(rb"(?<![0-9A-Fa-f])(?:30|6f70656e737368)[0-9A-Fa-f]{60,}+")
SIGNED_TOKEN = re.compile(rb"(?<![A-Za-z0-9_-])(eyJ[A-Za-z0-9_-]++)\.([A-Za-z0-9_-]++)\.([A-Za-z0-9_-]++)")
#: Bytes of a signature by algorithm; those of RSA are as long as the key, 128 at least.
SIGNATURES = {"HS256": 32, "HS384": 48, "HS512": 64, "ES256": 64, "ES384": 96, "ES512": 132, "ES256K": 64, "EdDSA": 64}
OPENSSH = b"openssh-key-v1\0"
INTEGER, OCTETS, NAME, SEQUENCE = 0x02, 0x04, 0x06, 0x30

SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()),
                                  T.StructField("stop", T.LongType())]))


def der_header(data: bytes, at: int) -> tuple[int, int, int] | None:
    """Tag, start and stop of the value whose DER header stands at ``at``; None if it isn't one."""
    if at + 2 > len(data):
        return None
    size, start = data[at + 1], at + 2
    if size >= 0x80:
        digits = size & 0x7F
        if not 1 <= digits <= 4 or start + digits > len(data):
            return None
        size, start = int.from_bytes(data[start:start + digits]), start + digits
    return data[at], start, start + size


def der_items(data: bytes, at: int, stop: int) -> list[tuple[int, int, int]] | None:
    """The values that fill ``data`` from ``at`` to ``stop`` exactly; None if they don't."""
    items = []
    while at < stop:
        item = der_header(data, at)
        if item is None or item[2] > stop:
            return None
        items.append(item)
        at = item[2]
    return items


def is_der_key(data: bytes) -> bool:
    """Whether a whole DER sequence is a private key: RSA, DSA or elliptic curve, plain or PKCS #8."""
    outer = der_header(data, 0)
    items = outer and outer[0] == SEQUENCE and outer[2] == len(data) and der_items(data, outer[1], outer[2])
    if not items:
        return False
    tags = [tag for tag, *_ in items]
    if tags[0] == INTEGER and (tags in ([INTEGER] * 9, [INTEGER] * 6) or tags[:2] == [INTEGER, OCTETS]):
        return items[0][2] - items[0][1] == 1 and data[items[0][1]] <= 1
    algorithm = 1 if tags[0] == INTEGER else 0  # an encrypted key has no version
    if tags[algorithm:algorithm + 2] != [SEQUENCE, OCTETS]:
        return False
    named = der_items(data, *items[algorithm][1:])
    if not named or named[0][0] != NAME:
        return False
    if not algorithm:
        return True
    inner = der_items(data, *items[2][1:])  # the key itself, in the form its algorithm has
    return inner is not None and len(inner) == 1 and (inner[0][0] != SEQUENCE or bool(der_items(data, *inner[0][1:])))


def openssh_length(data: bytes) -> int | None:
    """Length of the OpenSSH key at the start of ``data``, following its fields; None if it isn't one."""
    if not data.startswith(OPENSSH):
        return None
    at = len(OPENSSH)
    for field in ("cipher", "kdf", "options", "count", "public", "private"):
        if at + 4 > len(data):
            return None
        value = int.from_bytes(data[at:at + 4])
        at += 4
        if field == "count":
            if value != 1:
                return None
        else:
            at += value
    return at if at <= len(data) else None


def _key_bytes(head: bytes, whole) -> int:
    """Bytes of the private key that a candidate begins with, 0 for none. ``head`` is its first
    bytes; ``whole(n)`` decodes ``n``, or all for None."""
    if head.startswith(OPENSSH[:8]):
        return openssh_length(whole(None)) or 0
    outer = der_header(head, 0)
    if outer is None or outer[0] != SEQUENCE:
        return 0
    data = whole(outer[2])
    return outer[2] if len(data) == outer[2] and is_der_key(data) else 0


def encoded_keys(text: bytes) -> list[tuple[int, int]]:
    """Where private keys stand in base64 or hexadecimal form, in one line or in many."""
    found = []
    for match in BASE64_KEY.finditer(text):
        body = match[0]
        gaps = [g.span() for g in re.finditer(BREAK, body)]
        plain = re.sub(BREAK, b"", body) if gaps else body

        def decode(n, plain=plain):
            chars = len(plain) if n is None else min(len(plain), -(-n * 4 // 3))
            chars -= chars % 4 == 1
            data = b64decode(plain[:chars] + b"=" * (-chars % 4))
            return data if n is None else data[:n]

        n = _key_bytes(decode(12), decode) if len(plain) >= 40 else 0
        if n:
            stop = -(-n * 4 // 3)
            for start, end in gaps:  # what was taken out before the key's last character
                stop += (end - start) * (start < stop)
            stop += match.start()
            found.append((match.start(), stop + len(re.match(rb"={0,2}", text[stop:stop + 2])[0])))
    for match in HEX_KEY.finditer(text):
        n = _key_bytes(binascii.unhexlify(match[0][:24]),
                       lambda n, body=match[0]: binascii.unhexlify(body[:2 * (len(body) // 2 if n is None else n)]
                                                                   [:len(body) // 2 * 2]))
        if n:
            found.append((match.start(), match.start() + 2 * n))
    return found


def _url_decoded(part: bytes) -> bytes:
    return b"" if len(part) % 4 == 1 else urlsafe_b64decode(part + b"=" * (-len(part) % 4))


def signed_tokens(text: bytes) -> list[tuple[int, int]]:
    """Where signed web tokens stand whose header and signature agree."""
    found = []
    for match in SIGNED_TOKEN.finditer(text):
        try:
            header = json.loads(_url_decoded(match[1]))
        except (ValueError, RecursionError):
            continue
        algorithm = header.get("alg") if isinstance(header, dict) else None
        size = len(_url_decoded(match[3]))
        if isinstance(algorithm, str) and (
                size == SIGNATURES.get(algorithm) or algorithm[:2] in ("RS", "PS") and size >= 128):
            found.append(match.span())
    return found


def find_spans(text: bytes) -> list[tuple[str, int, int]]:
    """``kind, start, stop`` of every secret in byte positions, by start and then by kind."""
    low, found = text.lower(), []
    for kind, (pattern, part, least) in PATTERNS.items():
        if kind != "assign" or any(word in low for word in ASSIGNED):
            found += [(kind, *m.span()) for m in pattern.finditer(text) if len(m[part]) >= least]
    found += [("key", *span) for span in encoded_keys(text)]
    if b"eyJ" in text:
        found += [("token", *span) for span in signed_tokens(text)]
    return sorted(found, key=lambda f: (f[1], KINDS.index(f[0]), f[2]))


def in_characters(text: bytes, spans: list[tuple[str, int, int]]) -> list[dict]:
    """Spans of UTF-8 bytes as spans of characters."""
    if not text.isascii():
        before = np.concatenate([[0], np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)])
        spans = [(kind, int(before[start]), int(before[stop])) for kind, start, stop in spans]
    return [{"kind": kind, "start": start, "stop": stop} for kind, start, stop in spans]


def masked(text: bytes, spans: list[tuple[str, int, int]]) -> str:
    """The text with the kind of each secret in its place; secrets that overlap go as one."""
    kept, at = [], 0
    for kind, start, stop in spans:
        if start >= at:
            kept += [text[at:start], b"[", kind.encode(), b"]"]
        at = max(at, stop)
    return b"".join([*kept, text[at:]]).decode()


def find_secrets(docs: DataFrame, text: str = "text", clean: bool = False) -> DataFrame:
    """``docs`` with ``secrets``, an array of ``kind, start, stop`` in characters, by start.

    Kinds are those of ``PATTERNS`` and, by structure, ``key`` (private keys) and ``token`` (signed web
    tokens). With ``clean``, the text has each secret replaced by its kind. A null text has none and
    stays null; texts of any length are read whole; repeated rows get equal results. An own column
    called ``secrets`` is replaced, others stay.
    """
    added = T.StructType([T.StructField("secrets", SPANS), *([docs.schema[text]] if clean else [])])

    def run(batches):
        for batch in batches:
            texts = texts_of(batch, text)
            spans = [find_spans(t) for t in texts]
            columns = [[in_characters(t, s) if s else [] for t, s in zip(texts, spans)]]
            if clean:
                old = batch.column(batch.schema.get_field_index(text))
                columns.append(pa.array([masked(t, s) if s else o for t, s, o in zip(texts, spans, old.to_pylist())], old.type))
            yield columns

    return with_columns_from(docs, added, run)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its number of secrets by pattern, a digest of those, and all places."""
    found = find_secrets(read_table(spark, folder, "documents").select("doc_id", "text")).drop("text")
    place = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["stop"].cast("string"))
    places = lambda spans: F.array_join(F.transform(spans, place), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    by_pattern = F.filter("secrets", lambda s: s["kind"].isin(*PATTERNS))
    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in PATTERNS],
        F.sha2(places(by_pattern), 256).alias("base_sha256"), places(F.col("secrets")).alias("spans"))
