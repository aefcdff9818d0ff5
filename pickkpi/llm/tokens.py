"""Token ids of whole texts, with the work per distinct piece of text done once."""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

#: Byte-level BPE starts a new token at every space that a visible character follows.
CUT = re.compile(r" (?=\S)")
#: It also ends one between a letter and a punctuation mark or line feed, which parts a word from its ending.
WORD = re.compile(r"[A-Za-zÀ-ÖØ-öø-ÿ]+(?=[.,;:!?\n]|\Z)")
#: A word of one token, put before an ending so that the ending is encoded as it would be after any other word.
ANY_WORD = " a"
#: How the vocabulary writes bytes: printable ones of Latin-1 as they are, the others from U+0100 on.
PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
AS_WRITTEN = dict(zip([chr(b) for b in range(256) if b not in PRINTABLE], map(chr, range(0x100, 0x200))))

#: Characters cut, and pieces encoded, at a time: both take far more memory than the ids they give.
CHARACTERS, PIECES = 1 << 20, 128


class TextEncoder:
    """Encodes texts with a byte-level BPE file of the tokenizers library.

    A text is cut where the tokenizer itself always cuts, and each distinct
    piece is encoded once and remembered; the ids equal those of the whole
    text. The names of special tokens in a text are ordinary text. Once the
    pieces held have ``remembered`` characters, those not met again are
    forgotten, which changes the speed and never the ids.
    """

    def __init__(self, path: str, remembered: int = 2_500_000):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        # A byte-level token is written with one character for each byte that it stands for.
        vocabulary = self.tokenizer.get_vocab()
        self.n_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.n_bytes[list(vocabulary.values())] = [len(token) for token in vocabulary]
        self.remembered = remembered
        # By their text after the space they begin with.
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.held = 0

    def encode(self, texts: list[str], end_id: int | None = None) -> list[np.ndarray]:
        """The ids of every text as unsigned 32-bit integers, followed by ``end_id`` if given."""
        out: list[np.ndarray] = []
        end = b"" if end_id is None else np.array([end_id], dtype="<u4").tobytes()
        at = 0
        while at < len(texts):
            upto, size = at, 0
            while upto < len(texts) and (upto == at or size + len(texts[upto]) <= CHARACTERS):
                size += len(texts[upto])
                upto += 1
            cut = [CUT.split(text) for text in texts[at:upto]]
            firsts = self.tokenizer.encode_batch_fast([pieces.pop(0) for pieces in cut], add_special_tokens=False)
            self._learn(set().union(*cut))
            ids_of = self.known.__getitem__
            for first, pieces in zip(firsts, cut, strict=True):
                out.append(np.frombuffer(np.array(first.ids, dtype="<u4").tobytes() + b"".join(map(ids_of, pieces)) + end, dtype="<u4"))
            at = upto
        return out

    def _learn(self, pieces: set[str]) -> None:
        if self.held > self.remembered:
            self.known, self.older, self.held = {}, self.known, 0
        known = self.known
        new = pieces.difference(known)
        self.held += sum(map(len, new))
        new.difference_update(self._recall(new))
        parted: dict[str, tuple[str, str]] = {}
        for piece in new:
            if word := WORD.match(piece):
                parted[piece] = word[0], piece[word.end() :]
        known.update(self._ids(list(new.difference(parted)), " "))
        words = {word for word, _ in parted.values()}.difference(known)
        self._spell(words.difference(self._recall(words)))
        endings = self._ids(list({ending for _, ending in parted.values() if ending}), ANY_WORD)
        known.update([(piece, known[word] + endings[ending]) for piece, (word, ending) in parted.items() if ending])

    def _recall(self, pieces: set[str]) -> list[str]:
        """Take over what was known before; returns the pieces found there."""
        older = self.older
        seen = [p for p in pieces if p in older] if older else []
        self.known.update((p, older[p]) for p in seen)
        return seen

    def _spell(self, words: set[str]) -> None:
        """Learn words of letters alone: each is one token of the first stage, so only its merges are left to find."""
        words, merged = list(words), self.tokenizer.model.tokenize
        written = "\n".join([f" {word}" for word in words]).encode().decode("latin-1")
        for byte, sign in AS_WRITTEN.items():
            written = written.replace(byte, sign)
        ids = [array("I", [token.id for token in merged(word)]).tobytes() for word in written.split(AS_WRITTEN["\n"])]
        self.known.update(zip(words, ids))

    def _ids(self, pieces: list[str], before: str) -> dict[str, bytes]:
        """The ids of every piece as it is encoded after ``before``, of which only a space counts as part of it."""
        found: dict[str, bytes] = {}
        skipped = 0 if before == " " else 4
        for at in range(0, len(pieces), PIECES):
            some = pieces[at : at + PIECES]
            # Encoded as one text, and cut again where the bytes of each piece end.
            ids = self.tokenizer.encode_batch_fast([before + before.join(some)], add_special_tokens=False)[0].ids
            ids = np.array(ids, dtype="<u4")
            ends = np.cumsum([len(p.encode()) + len(before) for p in some])
            cuts = 4 * (np.searchsorted(np.cumsum(self.n_bytes[ids]), ends) + 1)
            raw, cuts = ids.tobytes(), cuts.tolist()
            found.update(zip(some, [raw[a + skipped : b] for a, b in zip([0, *cuts[:-1]], cuts, strict=True)], strict=True))
        return found


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """One encoder for each file and Python worker."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
    return TextEncoder(path)
