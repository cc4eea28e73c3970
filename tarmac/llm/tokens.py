"""Token ids of whole texts, encoding each distinct word only when it is new.

Tokenizers spend most of their time on words they have just seen. Where a
tokenizer's settings make its words independent of each other, a text is cut
between them and only unknown words go through the library. Any other tokenizer
gets whole texts.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable

import numpy as np

SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
# A run of white space and the word after it. Both kinds of tokenizer below end a
# token before white space that follows a word.
SPACED_WORD = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
PLAIN = re.compile(r"( ?)([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]*)")
# Lower-casing such text first changes nothing for a tokenizer that does so itself.
BEYOND_LATIN = re.compile(r"[^\x00-\u012f]")
SPLIT_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the rest count up from U+0100.
    """
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in own]
    return {b: chr(b) for b in own} | {b: chr(256 + i) for i, b in enumerate(others)}


def independent_words(settings: dict) -> str | None:
    """``spaced`` or ``lowered`` if the tokenizer treats words alone in that way, else ``None``."""
    model, pre, norm = settings["model"], settings["pre_tokenizer"] or {}, settings["normalizer"]
    plain = model["type"] == "BPE" and not model.get("dropout") and not model.get("ignore_merges")
    whole = any(t["lstrip"] or t["rstrip"] or t["single_word"] or re.search(r"\s", t["content"]) for t in settings["added_tokens"])
    if not plain or whole or settings.get("truncation") or settings.get("padding"):
        return None
    if norm is None and pre.get("type") == "ByteLevel" and pre["use_regex"] and not pre["add_prefix_space"]:
        return "spaced"
    steps = [n.get("type") for n in (norm or {}).get("normalizers", [])]
    parts = pre.get("pretokenizers", [])
    split = len(parts) == 2 and parts[0].get("pattern") == {"Regex": SPLIT_WORDS} and parts[0].get("invert")
    byte_level = split and parts[1].get("type") == "ByteLevel" and not parts[1]["use_regex"] and not parts[1]["add_prefix_space"]
    return "lowered" if byte_level and steps == ["NFC", "Replace", "Lowercase"] else None


class Encoder:
    """Token ids of texts as the ``tokenizers`` library gives them for the file at ``path``.

    No special tokens are added. ``limit`` bounds the words remembered, with the marks
    after them and without; the words of the last full memory stay at hand, so
    frequent ones are not encoded again.
    """

    def __init__(self, path: str, limit: int = 250_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.kind = independent_words(json.loads(self.tokenizer.to_str()))
        self.model, self.letters, self.limit = self.tokenizer.model, byte_letters(), limit
        self.words: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}

    def library_ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def piece_ids(self, piece: str) -> bytes:
        ids = self.pieces.get(piece)
        if ids is None:
            mapped = piece if piece.isascii() and piece.isalpha() else "".join(map(self.letters.__getitem__, piece.encode()))
            ids = b"".join([t.id.to_bytes(4, "little") for t in self.model.tokenize(mapped)])
            if len(self.pieces) >= self.limit:
                self.pieces.clear()
            self.pieces[piece] = ids
        return ids

    def word_ids(self, word: str) -> bytes:
        """Letters and the marks after them go straight to the merge rules; other words take the full path."""
        plain = PLAIN.fullmatch(word)
        if not plain:
            return self.library_ids(word)
        space, letters, marks = plain.groups()
        first = letters.lower() if self.kind == "lowered" else space + letters
        return self.piece_ids(first) + (self.piece_ids(marks) if marks else b"")

    def cut(self, text: str) -> list[str]:
        if self.kind == "spaced":
            return SPACED_WORD.findall(text)
        # Splits at ASCII separators 1C-1F too, which the tokenizer keeps inside words.
        return text.split()

    def parts(self, text: str) -> list[bytes]:
        """Ids of the text in order, as little-endian 32-bit integers, in one or more parts."""
        if not self.kind or re.search("[\\x1c-\\x1f]", text):
            return [self.library_ids(text)]
        words = self.cut(text.lower() if self.kind == "lowered" and not BEYOND_LATIN.search(text) else text)
        found = list(map(self.words.get, words))
        if None in found:
            for i, ids in enumerate(found):
                if ids is None:
                    word = words[i]
                    ids = self.words.get(word) or self.older.get(word) or self.word_ids(word)
                    found[i] = self.words[word] = ids
            if len(self.words) > self.limit:
                self.older, self.words = self.words, {}
        return found

    def ids(self, text: str) -> bytes:
        return b"".join(self.parts(text))

    def count(self, text: str) -> int:
        return sum(map(len, self.parts(text))) // 4


def token_counter(path: str) -> Callable[[list[str]], list[int]]:
    """Counts tokens of texts with the library the file is made for.

    ``.json`` files go to ``tokenizers``, ``.model`` files to ``sentencepiece``.
    """
    if path.endswith(".model"):
        import sentencepiece

        pieces = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda texts: [len(x) for x in pieces.encode(texts, num_threads=1)]
    encoder = Encoder(path)
    return lambda texts: list(map(encoder.count, texts))


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
