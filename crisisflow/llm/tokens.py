"""Token ids of many texts with the tokenizers library, remembering word pieces.

A byte-pair model works on word pieces that its split pattern cuts from the
text, and never looks across them. A corpus repeats most pieces, so each
process keeps the ids of the pieces it has met and asks the model only for new
ones. The ids equal those of `Tokenizer.encode(text, add_special_tokens=False)`:
the short cut covers printable ASCII and Latin-1 letters, where the pieces can
be cut by a plain pattern, and anything else goes through the whole tokenizer.
So does every text with an added token such as an end mark, which has an id of
its own.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable

import numpy as np

#: Entries kept by one process in each of its two tables, about 200 bytes each.
REMEMBERED = 400_000

_LETTER = "A-Za-zÀ-ÖØ-öø-ÿ"
_BLANK = "\t-\r \x85\xa0  -     　"
_PLAIN = re.compile(f"[\t\n\r -~{_LETTER}]*")
_CHUNK = re.compile(f" ?[^{_BLANK}]+|[{_BLANK}]+(?![^{_BLANK}])|[{_BLANK}]+")
_SUFFIX = "'(?:s|t|re|ve|m|ll|d)"
#: Piece patterns of the two supported kinds, for plain text.
_WITH_BLANKS = re.compile(rf" ?[{_LETTER}]+| ?[0-9]+|{_SUFFIX}| ?[^\s{_LETTER}0-9]+|\s+(?!\S)|\s+")
_WITHOUT_BLANKS = re.compile(rf"[{_LETTER}]+|[0-9]|{_SUFFIX}|[^\s{_LETTER}0-9]+")


def _byte_characters() -> list[str]:
    """The visible character that byte-level vocabularies write for each byte."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return [chr(b) if b in visible else chr(256 + hidden.index(b)) for b in range(256)]


class _Remembered(dict):
    """A table that fills itself with `find(key)`, and starts over when it is full."""

    def __init__(self, find: Callable[[str], bytes]):
        super().__init__()
        self.find = find

    def __missing__(self, key: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        value = self[key] = self.find(key)
        return value


class TextEncoder:
    """Encodes texts to ids, packed as little-endian integers of type `dtype`."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        written = _byte_characters()
        self.written = {c: "".join([written[b] for b in chr(c).encode()]) for c in range(256)}
        config = json.loads(tokenizer_json)
        self.lower, self.pieces = _known_split(config)
        self.added = [t["content"] for t in config.get("added_tokens") or ()]
        self.piece_ids = _Remembered(self._model)
        self.word_ids = _Remembered(lambda word: self._cut(" " + word))

    def _model(self, piece: str) -> bytes:
        return array(self.dtype.char, [t.id for t in self.tokenizer.model.tokenize(piece.translate(self.written))]).tobytes()

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype).tobytes()

    def _cut(self, text: str) -> bytes:
        return b"".join(map(self.piece_ids.__getitem__, self.pieces.findall(text)))

    def _plain(self, text: str) -> bytes:
        if self.lower:
            text = text.lower()
        if "  " in text:  # a run of blanks is cut as a whole
            return self._cut(text)
        first, *words = text.split(" ")
        return self._cut(first) + b"".join(map(self.word_ids.__getitem__, words))

    def encode(self, text: str | None) -> bytes:
        """The text's ids, packed as `self.dtype`; a null text has none."""
        if not text:
            return b""
        if self.pieces is None or any(token in text for token in self.added):
            return self._whole(text)
        if _PLAIN.fullmatch(text):
            return self._plain(text)
        return b"".join([self._plain(c) if _PLAIN.fullmatch(c) else self._whole(c) for c in _CHUNK.findall(text)])


def _known_split(config: dict) -> tuple[bool, re.Pattern | None]:
    """(lower-cases, piece pattern) if the tokenizer cuts text in a known way, else (False, None)."""
    steps = lambda part, key: [x["type"] for x in (part or {}).get(key, [part] if part else [])]
    normalizers, splits = steps(config["normalizer"], "normalizers"), steps(config["pre_tokenizer"], "pretokenizers")
    if config["model"]["type"] != "BPE" or any(t["normalized"] for t in config.get("added_tokens") or ()):
        return False, None
    if not normalizers and splits == ["ByteLevel"] and config["pre_tokenizer"]["use_regex"] and not config["pre_tokenizer"]["add_prefix_space"]:
        return False, _WITH_BLANKS
    if normalizers == ["NFC", "Replace", "Lowercase"] and splits == ["Split", "ByteLevel"] and r"|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+" in str(config["pre_tokenizer"]["pretokenizers"][0]["pattern"].get("Regex")):
        return True, _WITHOUT_BLANKS
    return False, None


_encoders: dict[int, TextEncoder] = {}


def encoder(tokenizer_json: str) -> TextEncoder:
    """This process's encoder for a tokenizer, kept between tasks."""
    key = hash(tokenizer_json)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = TextEncoder(tokenizer_json)
    return _encoders[key]


def read_tokenizer(name: str, tokenizer_dir: str | None = None) -> str:
    """The JSON of a tokenizer file; the folder is by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()
