"""Byte-pair encoding by an automaton over tokens instead of repeated merging.

The merge rules of a tokenizer file are compiled, one after another, into a
deterministic automaton that accepts exactly those token sequences which the
rules would produce.  It starts with one state that accepts any bytes.  A rule
(u, v) adds a gadget: after u, v is no longer allowed, and the new token uv is
allowed wherever u was and leads to where v led.  A state is thus known by the
last token alone, and holds the gadgets met on the way.  Transitions are worked
out on first use and kept in a table.

Encoding a piece of text walks along its bytes and the arcs of the automaton; no
text is merged step by step.
"""

from __future__ import annotations

import functools
import json
import re
from array import array
from collections.abc import Iterator

import numpy as np
import regex

from rentscope.llm.recent import Recent

#: How a byte-level tokenizer cuts text into pieces that are encoded on their own.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Contractions of three characters: their first two stand apart while the third is missing.
SPLIT_WHEN_CUT = {"'re", "'ve", "'ll"}
TWO_SPACES = re.compile(r"\s\s")
LONE_SPACE = re.compile(r"(?<=\S) (?=\S)")
ALWAYS = float("inf")
#: Transitions that one Python worker keeps, and the bytes after which pieces that begin alike part.
TABLE_CELLS, HEAD = 300_000, 7


def byte_of_letter() -> dict[str, int]:
    """Tokenizer files write each byte as one printable letter: printable bytes as themselves, the others from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = sorted(set(range(256)) - set(plain))
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(other)}


class MergeAutomaton:
    """Tells which token may follow which, from merge rules in order of priority."""

    def __init__(self, merges: list[tuple[bytes, bytes]]):
        self.rule: dict[tuple[bytes, bytes], float] = {}
        self.made: dict[bytes, tuple[bytes, float]] = {}
        self.state = {bytes([b]): ((bytes([b]), ALWAYS),) for b in range(256)}
        self.table: dict[tuple[bytes, bytes], bool] = {}
        for at, (u, v) in enumerate(merges):
            if u + v in self.state:
                raise ValueError(f"two rules make {u + v!r}")
            if u in self.state and v in self.state and self._allowed(u, v):
                self.rule[u, v] = at
                self.made[u + v] = u, at
                self.state[u + v] = ((u + v, ALWAYS), *((x, min(until, at)) for x, until in self.state[v]))
        self.heads = Recent(lambda head: self.advance(head, [b""], []), 50_000)
        self.begins = {token[:n] for token in self.state for n in range(1, len(token) + 1)}

    def _allowed(self, last: bytes, token: bytes) -> bool:
        until = ALWAYS
        while True:
            for x, end in self.state[last]:
                at = self.rule.get((x, token))
                if at is not None and at < end and at <= until:
                    return False
            if len(token) == 1:
                return True
            token, until = self.made[token]

    def follows(self, last: bytes, token: bytes) -> bool:
        """The transition after ``last`` on ``token``: worked out and put into the table."""
        if len(self.table) > TABLE_CELLS:
            self.table.clear()
        allowed = self.table[last, token] = self._allowed(last, token)
        return allowed

    def walk(self, piece: bytes) -> list[bytes]:
        """The tokens of ``piece``: at each place the longest arc that the automaton allows and that doesn't end in a dead end.

        Every prefix has one accepted sequence, so a place that was left once never leads on."""
        out, places, dead, at = [], [], set(), 0
        state, begins, table = self.state, self.begins, self.table
        while at < len(piece):
            end, arcs = at + 1, []
            while (token := piece[at:end]) in begins and end <= len(piece):
                if token in state:
                    arcs.append((end, token))
                end += 1
            for end, token in reversed(arcs):
                if end in dead:
                    continue
                if out:
                    allowed = table.get((out[-1], token))
                    if not (self.follows(out[-1], token) if allowed is None else allowed):
                        continue
                out.append(token)
                places.append(at)
                at = end
                break
            else:
                dead.add(at)
                at = places.pop()
                out.pop()
        return out

    def last_tokens(self, piece: bytes) -> list[bytes]:
        """For every prefix of ``piece``, from the empty one on, the last token of its encoding.

        Pieces that begin alike share the work on their first bytes."""
        return self.advance(piece, *self.heads[piece[:HEAD]])[0] if len(piece) > HEAD else self.advance(piece, [b""], [])[0]

    def advance(self, piece: bytes, last: list[bytes], starts: list[int]) -> tuple[list[bytes], list[int]]:
        """Goes on to the end of ``piece`` from the last tokens of its first prefixes, and from
        the places where a token may have begun that is not over yet."""
        last, state, begins, table = [*last], self.state, self.begins, self.table
        for end in range(len(last), len(piece) + 1):
            starts = [start for start in starts if piece[start:end] in begins]
            starts.append(end - 1)
            for start in starts:
                token = piece[start:end]
                if token in state:
                    if start:
                        allowed = table.get((last[start], token))
                        if allowed is None:
                            allowed = self.follows(last[start], token)
                        if not allowed:
                            continue
                    last.append(token)
                    break
        return last, starts


class ByteLevelTokenizer:
    """A byte-level tokenizer file, applied with :class:`MergeAutomaton`.

    Special tokens that occur in a text become their own ids; nothing is cut or padded."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        of = byte_of_letter()
        as_bytes = lambda word: bytes(of[c] for c in word)
        self.special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        self.ids = {as_bytes(w): i for w, i in spec["model"]["vocab"].items() if w not in self.special}
        pairs = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        self.automaton = MergeAutomaton([(as_bytes(a), as_bytes(b)) for a, b in pairs])
        self.labels = {i: w for w, i in self.ids.items()} | {i: w.encode() for w, i in self.special.items()}
        self.specials = re.compile("|".join(f"({re.escape(w)})" for w in self.special) or r"(?!)")
        self.recent_pieces = Recent(self.piece_ids)
        self.recent_words = Recent(self.later_word_ids)

    def parts(self, text: str) -> Iterator[tuple[str, bool]]:
        """The pieces of a text in order, each with a mark if it is a special token."""
        at = 0
        for m in self.specials.finditer(text):
            yield from ((p, False) for p in PIECES.findall(text[at : m.start()]))
            yield m[0], True
            at = m.end()
        yield from ((p, False) for p in PIECES.findall(text[at:] if at else text))

    def piece_ids(self, piece: str) -> bytes:
        return array("i", map(self.ids.__getitem__, self.automaton.walk(piece.encode()))).tobytes()

    def word_ids(self, word: str) -> bytes:
        """The ids of a stretch of text as 32-bit integers."""
        out = []
        for piece, special in self.parts(word):
            if special:
                out.append(array("i", [self.special[piece]]).tobytes())
            else:
                out.append(self.recent_pieces[piece])
        return b"".join(out)

    def later_word_ids(self, word: str) -> bytes:
        """The ids of a word and the space before it; letters alone are a single piece."""
        return self.recent_pieces[" " + word] if word.isalpha() else self.word_ids(" " + word)

    def encode(self, text: str) -> np.ndarray:
        first, *words = words_of(text)
        return np.frombuffer(self.word_ids(first) + b"".join(map(self.recent_words.__getitem__, words)), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text whose tokens ``ids`` are: the arcs' labels in order."""
        return b"".join(map(self.labels.__getitem__, ids.tolist())).decode("utf-8", "replace")


def words_of(text: str) -> list[str]:
    """Cuts a text at each space between two other characters and leaves those spaces out.

    Pieces never reach across such a place, so that each word, with its space
    before it, can be encoded on its own."""
    return LONE_SPACE.split(text) if TWO_SPACES.search(text) else text.split(" ")


@functools.lru_cache(maxsize=2)
def tokenizer(path: str) -> ByteLevelTokenizer:
    """One tokenizer for each Python worker and file."""
    return ByteLevelTokenizer(path)
