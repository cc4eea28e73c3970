"""Personal data: format-preserving pseudonyms from a keyed Feistel permutation.

A value found in a text is checked first (card checksum, calendar date, address
ranges), then permuted among the values of its own format. The permutation
depends on the key, the kind of value and its length alone, so equal values keep
equal pseudonyms in every document, and different values never meet.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from datetime import date, timedelta
from functools import lru_cache
from hashlib import blake2b
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from tarmac.llm.common import compute_columns, keeping_columns, table

ROUNDS = 10
DIGITS = "0123456789"
LOWER = "abcdefghijklmnopqrstuvwxyz"
HEX = re.compile("[0-9a-f]+")
FIRST_DAY, DAYS = date(1900, 1, 1), 73_049  # 1900-01-01 to 2099-12-31

PATTERN = re.compile(
    r"(?P<email>[A-Za-z0-9][A-Za-z0-9._%+-]*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,})"
    r"|(?P<secret>(?i:\b(?:password|passwd|pwd|secret|token|api[_-]?key|access[_-]?key)\b[\"']?\s*[:=]\s*[\"']?)[A-Za-z0-9+/_=-]{8,}"
    r"|\bAKIA[A-Z0-9]{16}\b)"
    r"|(?P<ip>(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?![\d]|\.\d))"
    r"|(?P<date>(?<![\d/.-])(?:\d{4}-\d{2}-\d{2}|\d{1,2}[/.]\d{1,2}[/.]\d{4})(?![\d/-]|\.\d))"
    r"|(?P<iban>\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b)"
    r"|(?P<social>(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-]))"
    r"|(?P<card>(?<![\d-])\d(?:[ -]?\d){12,18}(?![\d-]))"
    r"|(?P<phone>(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\d{2,4})[ .-]\d{3,4}[ .-]?\d{3,4}(?![\d-])|\+\d{8,14}\b)"
)
GROUP = re.compile("[A-Z0-9]+")
# Every value above holds one of these, on its line or the next.
ANCHOR = re.compile("[0-9@=:]|AKIA")


class Permuter:
    """Keyed permutations of whole numbers and of strings within their alphabets."""

    def __init__(self, key: bytes):
        self.key = blake2b(key, digest_size=32).digest()
        self.number = lru_cache(20_000)(self._number)

    def _number(self, value: int, size: int, kind: str) -> int:
        """A permutation of ``range(size)``.

        A balanced Feistel network over the next even number of bits; results out of
        range go through it again until one falls inside.
        """
        half = max(1, ((size - 1).bit_length() + 1) // 2)
        mask = (1 << half) - 1
        tag = f"{kind}:{size}:".encode()
        while True:
            left, right = value >> half, value & mask
            for i in range(ROUNDS):
                message = tag + bytes([i]) + right.to_bytes((half + 7) // 8, "big")
                mixed = int.from_bytes(blake2b(message, key=self.key, digest_size=32).digest(), "big")
                left, right = right, left ^ (mixed & mask)
            value = left << half | right
            if value < size:
                return value

    def until(self, value: int, size: int, kind: str, valid: Callable[[int], bool]) -> int:
        """Permute until a valid value comes up: a permutation of the valid values."""
        value = self.number(value, size, kind)
        while not valid(value):
            value = self.number(value, size, kind)
        return value

    def text(self, value: str, kind: str) -> str:
        """Permute digits, lower and upper case letters; everything else keeps its place.

        Strings are taken in pieces of up to 24 characters, each tied to the ones before it.
        Lower-case hexadecimal strings stay hexadecimal.
        """
        if kind == "secret" and 16 <= len(value) <= 128 and HEX.fullmatch(value):
            return f"{self.number(int(value, 16), 16 ** len(value), kind):0{len(value)}x}"
        out, before = [], ""
        for start in range(0, len(value), 24):
            piece = value[start : start + 24]
            sizes = [10 if c in DIGITS else 26 if c.isascii() and c.isalpha() else 1 for c in piece]
            number, size = 0, 1
            for c, n in zip(piece, sizes, strict=True):
                digit = DIGITS.find(c) if n == 10 else LOWER.find(c.lower()) if n == 26 else 0
                number, size = number * n + digit, size * n
            if size > 1:
                shape = "".join("d" if n == 10 else "a" if n == 26 else "-" for n in sizes)
                number = self.number(number, size, f"{kind}:{shape}:{before}")
            chars = []
            for c, n in zip(reversed(piece), reversed(sizes), strict=True):
                number, digit = divmod(number, n)
                new = c if n == 1 else DIGITS[digit] if n == 10 else LOWER[digit]
                chars.append(new.upper() if c.isupper() else new)
            out.append("".join(reversed(chars)))
            before += piece
        return "".join(out)


def put_digits(template: str, digits: str) -> str:
    """``template`` with its digits replaced in order."""
    new = iter(digits)
    return "".join(next(new) if c in DIGITS else c for c in template)


def checksum_digit(body: str) -> str:
    """The digit that makes ``body`` plus itself pass the card checksum."""
    total = sum(sum(divmod(int(c) * (2 - i % 2), 10)) for i, c in enumerate(reversed(body)))
    return str(-total % 10)


def iban_remainder(value: str) -> int:
    return int("".join(str(int(c, 36)) for c in value[4:] + value[:4])) % 97


def pseudonym(kind: str, found: str, p: Permuter) -> str | None:
    """The pseudonym of a match, or ``None`` if it fails its check and is no personal data."""
    digits = "".join(c for c in found if c in DIGITS)
    if kind == "email":
        name, _, host = found.rpartition("@")
        labels, _, top = host.rpartition(".")
        return f"{p.text(name, 'name')}@{p.text(labels, 'host')}.{top}"
    if kind == "secret":
        start = 4 if found.startswith("AKIA") else re.match(r".*?[:=]\s*[\"']?", found, re.DOTALL).end()
        return found[:start] + p.text(found[start:], "secret")
    if kind == "ip":
        parts = [int(x) for x in found.split(".")]
        if max(parts) > 255 or parts[0] == 0 or any(len(x) > 1 and x[0] == "0" for x in found.split(".")):
            return None
        number = int.from_bytes(bytes(parts), "big")
        new = p.until(number, 1 << 32, "ip", lambda n: 0 < n >> 24 < 224 and n >> 24 != 127 or n >> 24 == parts[0] > 223)
        return ".".join(map(str, new.to_bytes(4, "big")))
    if kind == "date":
        iso = found[4] == "-"
        fields = [int(x) for x in re.split(r"[-/.]", found)]
        year, month, day = fields if iso else (fields[2], fields[1], fields[0])
        swapped = not iso and month > 12
        if swapped:
            month, day = day, month
        try:
            since = (date(year, month, day) - FIRST_DAY).days
        except ValueError:
            return None
        if not 0 <= since < DAYS:
            return None
        new = FIRST_DAY + timedelta(p.number(since, DAYS, "date"))
        if iso:
            return new.isoformat()
        first, second = (new.month, new.day) if swapped else (new.day, new.month)
        return f"{first:02d}{found[-5]}{second:02d}{found[-5]}{new.year}"
    if kind == "iban":
        plain = found.replace(" ", "")
        if not 15 <= len(plain) <= 34 or iban_remainder(plain) != 1:
            return None
        body = p.text(plain[4:], "iban")
        check = 98 - iban_remainder(plain[:2] + "00" + body)
        new = iter(f"{plain[:2]}{check:02d}{body}")
        return "".join(c if c == " " else next(new) for c in found)
    if kind == "social":
        if digits[:3] in ("000", "666") or digits[0] == "9" or digits[3:5] == "00" or digits[5:] == "0000":
            return None
        def valid(n: int) -> bool:
            return 0 < n // 10**6 < 900 and n // 10**6 != 666 and n // 10**4 % 100 > 0 and n % 10**4 > 0
        return put_digits(found, f"{p.until(int(digits), 10**9, 'social', valid):09d}")
    if kind == "card":
        if checksum_digit(digits[:-1]) != digits[-1] or len(set(digits)) == 1:
            return None
        size = 10 ** (len(digits) - 2)
        body = digits[0] + str(p.number(int(digits[1:-1]), size, "card")).zfill(len(digits) - 2)
        return put_digits(found, body + checksum_digit(body))
    if not 7 <= len(digits) <= 15:
        return None
    country = re.match(r"\+\d{1,3}(?=[ .(-])", found)
    kept = len(country[0]) - 1 if country else 0
    local = digits[kept:]
    new = p.until(int(local), 10 ** len(local), "phone", lambda n: n >= 2 * 10 ** (len(local) - 1) or local[0] in "01")
    return put_digits(found, digits[:kept] + str(new).zfill(len(local)))


def shorter_spans(kind: str, text: str, start: int, end: int) -> tuple[list[tuple[int, int]], int]:
    """Where else a card or IBAN may stand in a match that failed its check, likeliest first.

    A match takes in short groups next to the value, such as a security code, an expiry
    date or a currency. Spans run from group to group and may end behind the match if
    what stands before the value filled it up. Also returns where to go on if none holds:
    before the last group, unless the match is too short without it.
    """
    groups = [m.span() for m in GROUP.finditer(text, start, end)]
    inside, least, most = len(groups), *((13, 19) if kind == "card" else (15, 34))
    follows = re.compile("[ -]?([0-9]+)(?![A-Za-z0-9])" if kind == "card" else " ([A-Z0-9]{1,4})(?![A-Za-z0-9])")
    while len(groups) < 2 * inside and (more := follows.match(text, groups[-1][1])):
        groups.append(more.span(1))
    spans = []
    for i in range(inside):
        if kind == "iban" and not re.match("[A-Z]{2}[0-9]{2}", text[slice(*groups[i])]):
            continue
        sizes = []
        for a, b in groups[i:]:
            sizes.append(b - a)
            if sum(sizes) > most:
                break
            # Rows of small numbers are no cards.
            if sum(sizes) >= least and (kind == "iban" or min(sizes) >= 3) and (groups[i][0], b) != (start, end):
                usual = kind == "iban" or len(sizes) == 1 or set(sizes) == {4} or sizes in ([4, 6, 5], [4, 6, 4])
                spans.append((not usual, -sum(sizes), groups[i][0], b))
    rest = sum(b - a for a, b in groups[: inside - 1])
    return [(a, b) for *_, a, b in sorted(spans)], groups[inside - 2][1] if rest >= least else end


def replace_personal_data(text: str, p: Permuter) -> tuple[str, list[str]]:
    """The text with pseudonyms in place, and the kinds of values replaced, in order."""
    if not ANCHOR.search(text):
        return text, []
    kinds: list[str] = []

    def changed(block: str) -> str:
        out, done, at = [], 0, 0
        while match := PATTERN.search(block, at):
            kind, (start, at) = match.lastgroup, match.span()
            new = pseudonym(kind, match[0], p)
            if new is None and kind in ("card", "iban"):
                spans, after = shorter_spans(kind, block, start, at)
                for start, at in spans:
                    if (new := pseudonym(kind, block[start:at], p)) is not None:
                        break
                else:
                    at = after
            if new is not None:
                kinds.append(kind)
                out += [block[done:start], new]
                done = at
        return "".join(out) + block[done:]

    lines = text.split("\n")
    anchored = [bool(ANCHOR.search(line)) for line in lines]
    near = [any(anchored[max(0, i - 1) : i + 2]) for i in range(len(lines))]
    blocks = ["\n".join(lines[i] for i, _ in rows) for _, rows in groupby(enumerate(near), itemgetter(1))]
    return "\n".join(changed(b) if ANCHOR.search(b) else b for b in blocks), kinds


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced, plus ``n_replaced`` and ``kinds``.

    Kinds: email, secret, ip, date, iban, social, card, phone. ``kinds`` lists those
    found, sorted, without repeats. A null text stays null with nothing replaced.
    Input columns named like the new ones are replaced.
    """
    fields = StructType(
        [
            StructField("text", StringType()),
            StructField("n_replaced", IntegerType()),
            StructField("kinds", ArrayType(StringType())),
        ]
    )

    def build():
        permuter = Permuter(key.encode())

        def compute(texts):
            done = [(None, []) if t is None else replace_personal_data(t, permuter) for t in texts]
            return [[t for t, _ in done], [len(k) for _, k in done], [sorted(set(k)) for _, k in done]]

        return compute

    return compute_columns(docs, "text", fields, build)


def session_key(spark: SparkSession) -> str:
    """The secret key of the pseudonyms, from the setting ``spark.tarmac.pseudonym.key``.

    Without the setting, pseudonyms are repeatable but not secret.
    """
    return spark.conf.get("spark.tarmac.pseudonym.key", "unset")


def pseudonymized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text with its personal data replaced."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return pseudonymize(docs, session_key(spark)).select("doc_id", "text", "n_replaced", F.array_join("kinds", ",").alias("kinds"))


def with_pseudonyms(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents with personal data replaced; ``n_chars`` follows the new text."""
    done = keeping_columns(docs, ["n_replaced", "kinds"], lambda d: pseudonymize(d, session_key(spark)))
    if "n_chars" in docs.columns:
        done = done.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return done
