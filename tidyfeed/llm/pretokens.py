"""Token ids of white-space-delimited pre-tokens, looked up instead of encoded again.

Encoding is the slow part of tokenizing, and most words of a corpus recur. A tokenizer that
drops white space and splits letters from punctuation gives the same ids for a text as for its
pre-tokens one after the other, so every worker encodes a pre-token once and keeps its ids.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

from tokenizers import Tokenizer

from tidyfeed.llm.tasks import keep_for_step

#: A lower-case letter (ASCII or Latin-1) followed by ASCII punctuation other than an apostrophe.
_TAIL = re.compile(rb"(.*(?:[a-z]|\xc3[\xa0-\xb6\xb8-\xbf]))([!-&(-/:-@\[-`{-~]+)", re.S)
_MARKS = frozenset(b"!#$%&()*+,-./:;<=>?@[\\]^_`{|}~\"")
_LETTERS = re.compile(rb"(?:[a-z]|\xc3[\xa0-\xb6\xb8-\xbf])+")
_PROBE = "Ab cd.  EF,\ngh! Été;"
_PROBE_PARTS = ["ab", "cd", ".", "ef", ",", "gh", "!", "été", ";"]


class Pretokens:
    """Ids of pre-tokens as little-endian unsigned 32-bit bytes, kept up to ``limit`` entries.

    A full table starts again from empty; the ids stay right at any limit.
    """

    def __init__(self, path: str, limit: int = 500_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task per core
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.limit = limit
        self.known: dict[bytes, bytes] = {}
        self.special = [t.content.encode().lower() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.separable = self._encode([_PROBE])[0] == b"".join(self._encode(_PROBE_PARTS))
        ends = {i for piece, i in self.tokenizer.get_vocab().items() if piece.endswith("</w>")}
        self.word_end = [i in ends for i in range(self.tokenizer.get_vocab_size())] if ends else None

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", e.ids).tobytes() for e in found]

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        """Ids of words made of letters only: one call for all, cut where a word's last piece is."""
        if self.word_end is None or len(words) < 2:
            return self._encode([w.decode() for w in words])
        ids = self.tokenizer.encode_batch_fast([b" ".join(words).decode()], add_special_tokens=False)[0].ids
        found, start, ends = [], 0, self.word_end
        data = array("I", ids).tobytes()
        for k, i in enumerate(ids, 1):
            if ends[i]:
                found.append(data[4 * start: 4 * k])
                start = k
        return found if len(found) == len(words) else self._encode([w.decode() for w in words])

    def learn(self, pretokens: set[bytes]) -> dict[bytes, bytes]:
        """The table, after encoding those of ``pretokens`` (white-space-free UTF-8) it lacks."""
        new = pretokens.difference(self.known)
        if not new:
            return self.known
        if len(self.known) > self.limit:
            self.known.clear()
            new = pretokens
        tokens = list(new)
        joined = b" ".join(tokens).lower()
        if any(s in joined for s in self.special):  # texts that spell out a special token
            whole = [t for t in tokens if any(s in t.lower() for s in self.special)]
            self.known.update(zip(whole, self._encode([t.decode() for t in whole])))
            tokens = list(new.difference(whole))
            joined = b" ".join(tokens).lower()
        # "Word," is "word" and ",": most punctuated and capitalized forms need no encoding.
        words, split = set(), []
        for token, low in zip(tokens, joined.split()):
            tail = _TAIL.fullmatch(low) if low[-1] in _MARKS else None
            if tail:
                stem, rest = tail.groups()
                words.add(stem)
                words.add(rest)
                split.append((token, stem, rest))
            else:
                words.add(low)
                if token != low:
                    split.append((token, low, b""))
        words = words.difference(self.known)
        letters = [w for w in words if w.isalpha() or _LETTERS.fullmatch(w)]
        other = list(words.difference(letters))
        self.known.update(zip(letters, self._encode_words(letters)))
        self.known.update(zip(other, self._encode([w.decode() for w in other])))
        self.known[b""] = b""
        known = self.known
        for token, stem, rest in split:
            known[token] = known[stem] + known[rest]
        return known

    def split(self, texts: Iterable[bytes], size: int = 1 << 20) -> Iterator[tuple[bytes, list[bytes]]]:
        """Each text with its pre-tokens, all of them in the table; learned for many texts at once."""
        group, held = [], 0
        for text in texts:
            group.append((text, text.split()))
            held += len(text)
            if held > size:
                self.learn({w for _, words in group for w in words})
                yield from group
                group, held = [], 0
        self.learn({w for _, words in group for w in words})
        yield from group

    def ids(self, texts: Iterable[bytes]) -> Iterator[bytes]:
        """All ids of each text, in order."""
        if self.separable:
            for _, words in self.split(texts):
                yield b"".join(map(self.known.__getitem__, words))
        else:
            for text in texts:
                yield self._encode([text.decode()])[0]


@lru_cache(maxsize=1)
def pretokens(path: str) -> Pretokens:
    """The table of this worker, shared by all tasks that it runs for one step."""
    keep_for_step(pretokens.cache_clear)
    return Pretokens(path)
