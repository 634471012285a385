"""What a function gives for the words that a text uses again and again."""

from __future__ import annotations

from collections.abc import Callable

#: Distinct words after which those not used since are forgotten, and the longest word kept.
KEPT_WORDS, KEPT_LENGTH = 250_000, 64


class Recent(dict):
    """``recent[word]`` is ``find(word)``, worked out once as long as the word stays in use.

    When the dictionary is full it becomes the older one, from which words that are used
    again come back, so that common words are never lost at once."""

    def __init__(self, find: Callable, size: int = KEPT_WORDS):
        super().__init__()
        self.find, self.size, self.older = find, size, {}

    def __missing__(self, word: str):
        found = self.older.get(word)
        if found is None:
            found = self.find(word)
            if len(word) > KEPT_LENGTH:
                return found
        if len(self) >= self.size:
            self.older = dict(self)
            self.clear()
        self[word] = found
        return found
