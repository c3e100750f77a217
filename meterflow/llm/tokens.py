"""Token ids of whole texts, kept as packed bytes."""

from __future__ import annotations

import os
import struct
from itertools import islice

import numpy as np

#: Words whose ids a task remembers before it starts anew, and those that stay for the worker's next task.
REMEMBERED_WORDS, KEPT_WORDS = 1_200_000, 100_000

#: Marks that end a word and are encoded apart from its letters; the apostrophe is not one.
MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"

_encoders: dict[str, "WordEncoder"] = {}


class WordEncoder(dict):
    """Maps a white-space-free word to its ids, each four little-endian bytes.

    For vocabularies that drop white space, the ids of a text are those of its
    words in order.  Most words repeat, so each is encoded once per worker.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        super().__init__({"": b""})
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def __missing__(self, word: str) -> bytes:
        lower = word.lower()
        if word.isascii() and word != lower and not any(token in lower for token in self.special):
            ids = self[lower]
        elif word[-1] in MARKS and (letters := word.rstrip(MARKS)).isalpha():
            ids = self[letters] + self[word[len(letters) :]]
        else:
            found = self.tokenizer.encode(word, add_special_tokens=False).ids
            ids = struct.pack(f"<{len(found)}I", *found)
        self[word] = ids
        return ids

    def learn(self, words: set[str]) -> None:
        """Encode the letters of new words in one call and split the ids at word ends."""
        letters = {w.lower() if w.isascii() else w for word in words if (w := word.rstrip(MARKS)).lower().isalpha()}
        order = [word for word in letters if word not in self]
        if not order:
            return
        ids = np.array(self.tokenizer.encode_batch_fast([" ".join(order)], add_special_tokens=False)[0].ids, "<u4")
        ends = (4 * (np.flatnonzero(self.ends_word[ids]) + 1)).tolist()
        packed = ids.tobytes()
        if len(ends) == len(order):  # else the vocabulary's letters differ from Python's, and words are encoded one by one
            self.update(zip(order, (packed[a:b] for a, b in zip([0, *ends], ends))))

    def forget(self) -> None:
        """Free the memory of all words but the first, which are the most frequent; for the end of a task."""
        if len(self) > KEPT_WORDS:
            kept = dict(islice(self.items(), KEPT_WORDS))
            self.clear()
            self.update(kept)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text; texts that come together share one call for new words."""
        if len(self) > REMEMBERED_WORDS:
            self.clear()
            self[""] = b""
        split = [text.replace("\n", " ").split(" ") for text in texts]
        self.learn({word for word in set().union(*split) if word not in self})
        return [b"".join(map(self.__getitem__, words)) for words in split]


def word_encoder(path: str) -> WordEncoder:
    """The encoder of a vocabulary file, loaded once per worker process."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]
