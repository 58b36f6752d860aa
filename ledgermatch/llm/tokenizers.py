"""Public tokenizers on executors: files are shipped as bytes, words are encoded once per process.

White space always separates pieces in these vocabularies, so a text's ids are those of its
words, and a word that a process has met before costs one dictionary lookup.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable
from functools import lru_cache
from struct import pack

# A process forgets its words beyond this many, so that its memory doesn't grow with the input.
MAX_CACHED_WORDS = 600_000


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Content of a tokenizer file of ``folder`` (by default the one TOKENIZER_DIR names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


class WordIds:
    """Ids of a ``tokenizers`` file that lower-cases and drops white space, without special tokens added.

    Results equal ``Tokenizer.encode(text, add_special_tokens=False)``. Words of plain
    Latin letters, digits and punctuation go straight to the file's own model, piece by
    piece; any other word, and any text that holds a special token, goes through the
    whole tokenizer.
    """

    def __init__(self, content: bytes):
        import regex
        from tokenizers import Tokenizer

        spec = json.loads(content)
        self.tokenizer = Tokenizer.from_str(content.decode())
        self.model = self.tokenizer.model
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.plain = regex.compile("[!-~À-ÖØ-öø-ÿ]+")
        self.pieces = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        # Byte-level vocabularies write each byte as one visible character; bytes that have none
        # of their own (controls, spaces, soft hyphen) continue after U+00FF in order.
        visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        hidden = [b for b in range(256) if b not in visible]
        self.byte_names = {b: 256 + i for i, b in enumerate(hidden)}
        self.words: dict[str, bytes] = {"": b""}
        self.parts: dict[str, bytes] = {}

    def _learn(self, words: Iterable[str]) -> None:
        """Encode words that no text held before. Most are plain letters, maybe with a comma or full stop."""
        known, parts, tokenize = self.words, self.parts, self.model.tokenize
        for word in words:
            if word.isascii() and word.isalpha():
                pieces = (word.lower(),)
            elif word[-1] in ".," and word.isascii() and word[:-1].isalpha():
                pieces = (word[:-1].lower(), word[-1])
            elif self.plain.fullmatch(word):
                pieces = self.pieces.findall(word.lower())
            else:
                known[word] = self._whole(word)
                continue
            for piece in pieces:
                if piece not in parts:
                    named = piece if piece.isascii() else piece.encode().decode("latin-1").translate(self.byte_names)
                    ids = [t.id for t in tokenize(named)]
                    parts[piece] = pack(f"<{len(ids)}I", *ids)
            known[word] = parts[pieces[0]] if len(pieces) == 1 else b"".join([parts[p] for p in pieces])

    def _whole(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> bytes:
        """Ids of ``text`` as little-endian unsigned 32-bit integers."""
        if any(s in text for s in self.special):
            return self._whole(text)
        if len(self.words) > MAX_CACHED_WORDS:
            self.words, self.parts = {"": b""}, {}
        words = text.replace("\n", " ").split(" ")
        self._learn(set(words).difference(self.words))
        return b"".join([self.words[w] for w in words])


@lru_cache(maxsize=1)
def word_ids(content: bytes) -> WordIds:
    """The encoder of this process: what one task has learned serves the next one too."""
    return WordIds(content)


class PieceCounts:
    """Number of ``sentencepiece`` pieces of texts, counted once per distinct pre-token.

    A pre-token is a word with the spaces before it, less the one space that the library
    adds itself in front of any text. No piece of such a vocabulary holds a space after
    another character, so pieces never cross from one pre-token into the next; a model
    that has such a piece, or that rewrites spaces, is given whole texts instead.
    """

    def __init__(self, content: bytes):
        import re

        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_proto=content)
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        crossing = any("▁" in p.lstrip("▁") for p in pieces)
        self.by_word = not crossing and self.model.normalize("a  b ") == "▁a▁▁b▁"
        self.boundary = re.compile(" (?<=[^ ▁] )")
        self.counts: dict[str, int] = {}

    def _learn(self, pretokens: Iterable[str]) -> None:
        new = list(pretokens)
        self.counts.update(zip(new, map(len, self.model.encode(new, num_threads=1)), strict=True))

    def count(self, texts: list[str]) -> list[int]:
        """Pieces of each text: its pre-tokens' frequencies times their piece counts."""
        if not self.by_word:
            return [len(x) for x in self.model.encode(texts, num_threads=1)]
        if len(self.counts) > MAX_CACHED_WORDS:
            self.counts = {}
        split = [self.boundary.split(t) if t else [] for t in texts]
        self._learn(set().union(*split).difference(self.counts))
        # What follows a text's last space is empty; that space is then a piece of its own.
        self.counts[""] = len(self.model.encode(" a")) - len(self.model.encode("a"))
        of = self.counts.__getitem__
        return [sum(map(of, words)) for words in split]
