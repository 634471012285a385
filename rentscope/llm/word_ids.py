"""Token ids from the tokenizers library, word by word, for tokenizers that ignore case and white space."""

from __future__ import annotations

import functools
import os
from array import array
from collections.abc import Iterator

from rentscope.llm.merge_automaton import byte_of_letter

#: Distinct words kept with their ids in one Python worker, and the longest of them.
CACHED_WORDS, CACHED_LENGTH = 150_000, 64
#: Characters encoded at once; longer texts are taken in stretches that end at a space.
STRETCH = 1 << 20
#: Marks that often end a word and are a piece of their own there, and the end of the Latin letters.
MARKS, LATIN = ".,;:!?*#$%&|", "\u0250"


class WordEncoder:
    """Encodes texts with a byte-level tokenizer that lower-cases them, drops white space
    and takes each run of letters, and each run of marks, as a piece.

    Each distinct word goes through the library once and is then looked up.  Plain
    Latin words are a single piece and go straight to the library's merges."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        self.known: dict[str, bytes] = {"": b""}
        self.marks = functools.lru_cache(10_000)(lambda marks: self.whole([marks])[0])
        self.letters = {b: letter for letter, b in byte_of_letter().items()}

    def whole(self, words: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self.library.encode_batch_fast(words, add_special_tokens=False)]

    def encode_new(self, words: list[str]) -> dict[str, bytes]:
        found, others = {}, []
        for word in words:
            core = word.rstrip(MARKS)
            low = core.lower()
            if low.isalpha() and max(low) < LATIN:
                piece = low if low.isascii() else "".join(map(self.letters.__getitem__, low.encode()))
                ids = array("I", [t.id for t in self.library.model.tokenize(piece)]).tobytes()
                found[word] = ids + self.marks(word[len(core) :]) if core != word else ids
            else:
                others.append(word)
        return found | dict(zip(others, self.whole(others)))

    def stretch(self, text: str) -> bytes:
        words, known = text.replace("\n", " ").split(" "), self.known
        try:
            return b"".join(map(known.__getitem__, words))
        except KeyError:
            pass
        new = [w for w in dict.fromkeys(words) if w not in known]
        found = self.encode_new(new)
        out = b"".join([known[w] if w in known else found[w] for w in words])
        if len(known) > CACHED_WORDS:
            self.known = {"": b""}
        self.known.update((w, ids) for w, ids in found.items() if len(w) <= CACHED_LENGTH)
        return out

    def encode(self, text: str) -> Iterator[bytes]:
        """The ids of a text as little-endian 32-bit integers, in stretches."""
        at = 0
        while len(text) - at > STRETCH and (end := text.find(" ", at + STRETCH)) >= 0:
            yield self.stretch(text[at:end])
            at = end
        yield self.stretch(text[at:] if at else text)


@functools.lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """One encoder for each Python worker and file."""
    return WordEncoder(path)
