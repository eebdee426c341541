"""Encoding texts with a tokenizer file inside Spark tasks.

A text is cut at white space where the tokenizer would cut it anyway, and each distinct piece is
encoded once per worker process: texts repeat their words far more often than they bring new ones.
Byte-level tokenizers allow shorter parts: words without the marks beside them.
The executors get the tokenizer as text inside the task, so the file needs to exist only where the
job is started.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Callable
from functools import reduce
from operator import add

# Distinct pieces a worker remembers, and their longest length; the memory is emptied when it is full.
# A text without spaces is one piece, which is encoded and forgotten.
PIECES_KEPT, PIECE_LENGTH = 1 << 20, 64

CLEAN_SPACE = re.compile(r"(?<!\s) (?!\s)")
TWO_SPACES = re.compile(r"\s\s")

# Byte-level tokenizers cut texts by this rule, written here for plain characters: Latin and Cyrillic letters,
# digits 0 to 9, marks, and common white space.  A text that holds others is longer than its plain parts.
LETTERS, MARKS, SPACE = "A-Za-zÀ-ÖØ-öø-ɏЀ-ҁ", r"!-/:-@\[-`{-~¡-©«-±´¶-¸»¿×÷‐-‧‰-⁞€", r" \t\n\r"
PLAIN_PART = re.compile(rf"'(?:s|t|re|ve|m|ll|d)| ?[{LETTERS}]+| ?[0-9]+| ?[{MARKS}]+"
                        rf"|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")

_loaded: dict[tuple[str, str], tuple] = {}


def read_tokenizer(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def tokenizer_version(definition: str) -> str:
    return hashlib.sha256(definition.encode()).hexdigest()


def drops_outer_space(definition: str) -> bool:
    """Whether white space around a text makes no difference to a tokenizer."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    return all(tokenizer.encode(text, add_special_tokens=False).ids
               == tokenizer.encode(text.strip(), add_special_tokens=False).ids for text in ("   ", " a ", "  a,  "))


def pieces(text: str) -> list[str]:
    """Cut before every single space between two other characters; the pieces join to the text.

    Pre-tokenizers that let a word take one leading space, and those that drop white space, never
    join characters across such a place.  Runs of white space stay inside one piece.
    """
    if TWO_SPACES.search(text):
        parts = CLEAN_SPACE.split(text)
    else:
        parts = text.split(" ")
    return [parts[0], *[" " + part for part in parts[1:]]]


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in the vocabulary of byte-level tokenizers."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [byte for byte in range(256) if byte not in shown]
    return {byte: chr(byte) for byte in shown} | {byte: chr(256 + at) for at, byte in enumerate(hidden)}


def cuts_plain_parts(definition: dict) -> bool:
    """Whether a tokenizer gives each PLAIN_PART to its model by itself and unchanged."""
    cut = definition.get("pre_tokenizer") or {}
    return (cut.get("type") == "ByteLevel" and cut.get("use_regex", True) and not cut.get("add_prefix_space")
            and not definition.get("normalizer") and definition["model"].get("type") == "BPE")


class PartValues(dict):
    """The values of plain parts, each made by a byte-level tokenizer's model when it is first asked for."""

    def __init__(self, model, convert: Callable):
        super().__init__()
        self.model, self.convert, self.letters = model, convert, byte_letters()

    def __missing__(self, part: str):
        shown = part.encode().decode("latin-1").translate(self.letters)
        value = self.convert([token.id for token in self.model.tokenize(shown)])
        if len(part) <= PIECE_LENGTH:
            if len(self) >= PIECES_KEPT:
                self.clear()
            self[part] = value
        return value


def _load(definition: str, kind: str, convert: Callable) -> tuple:
    """What a worker process keeps: tokenizer, special strings, values of parts (if it cuts plain parts) and pieces."""
    key = (tokenizer_version(definition), kind)
    if key not in _loaded:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        special = [re.escape(token.content) for token in tokenizer.get_added_tokens_decoder().values()]
        parts = PartValues(tokenizer.model, convert) if cuts_plain_parts(json.loads(definition)) else None
        _loaded[key] = (tokenizer, re.compile("|".join(special) or "(?!)"), parts, {})
    return _loaded[key]


def text_encoder(definition: str, kind: str, convert: Callable, join: Callable) -> Callable[[str], object]:
    """A function that gives the value of a whole text, which ``join`` makes of the values of its parts.

    ``convert`` and ``kind`` are those of ``piece_encoder``.  Where the tokenizer allows it, a plain text is
    cut once and each part looked up once; other texts go piece by piece.
    """
    _, special, values, _ = _load(definition, kind, convert)
    learn = piece_encoder(definition, kind, convert)

    def encode(text: str):
        if values is not None and not special.search(text):
            parts = PLAIN_PART.findall(text)
            if "".join(parts) == text:
                return join(map(values.__getitem__, parts))
        parts = pieces(text)
        return join(map(learn(parts), parts))

    return encode


def piece_encoder(definition: str, kind: str, convert: Callable) -> Callable[[list[str]], Callable]:
    """A function that makes a batch's pieces known and returns the look-up of their values.

    ``convert`` turns a list of token ids into the value to keep (a count, or packed ids), such that the
    values of two parts add up to that of the whole; ``kind`` names it among what the worker process
    remembers.  Where the tokenizer allows it, new pieces are put together from their plain parts: the
    model takes a part in a third of the time of a whole call, and once whatever stands beside it.
    """
    tokenizer, special, values, known = _load(definition, kind, convert)

    def put_together(piece: str) -> bool:
        parts = PLAIN_PART.findall(piece)
        if len(piece) > PIECE_LENGTH or not parts or "".join(parts) != piece or special.search(piece):
            return False
        known[piece] = reduce(add, [values[part] for part in parts])
        return True

    def learn(batch: list[str]) -> Callable:
        new = list({piece for piece in batch if piece not in known})
        if len(known) + len(new) > PIECES_KEPT:
            known.clear()
            new = list(set(batch))
        if values is not None:
            new = [piece for piece in new if not put_together(piece)]
        long = {}
        for at in range(0, len(new), 1000):
            part = new[at:at + 1000]
            known.update(zip(part, (convert(e.ids) for e in tokenizer.encode_batch(part, add_special_tokens=False))))
        for piece in new:
            if len(piece) > PIECE_LENGTH:
                long[piece] = known.pop(piece)
        return (lambda piece: long[piece] if piece in long else known[piece]) if long else known.__getitem__

    return learn
