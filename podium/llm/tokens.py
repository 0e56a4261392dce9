"""Token ids of whole texts, encoding each different word of a task only once.

The tokenizers used here ignore case and split a text at white space, and letters
from punctuation, before they look for tokens. So the ids of a text are those of
its words in turn. Words repeat far
more often than texts do: a bounded table of words already seen makes encoding
several times faster than passing whole texts to the tokenizer. Arrow splits many
texts at a time, so that Python sees each different word of them once.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, normalizers, pre_tokenizers

MOST_WORDS = 250_000
LONGEST_WORD = 64
CHARS_AT_ONCE = 1_000_000
WORDS_IN_LINE = 256
LETTERS_THEN_MARKS = r"(\p{L})([.,;:!?#$%&*]+)( |$)"

# Spark runs a task per core; threads of the tokenizer would only compete with them.
os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")


def by_size(texts: Sequence[str | None], most: int = CHARS_AT_ONCE) -> Iterator[Sequence[str | None]]:
    """The texts in runs that end once they have more than ``most`` characters, to bound what is held at once."""
    start = size = 0
    for end, text in enumerate(texts, 1):
        size += len(text or "")
        if size > most or end == len(texts):
            yield texts[start:end]
            start, size = end, 0


class WordEncoder:
    """Encodes texts with a ``tokenizers`` file that ignores case and splits at white space and punctuation.

    Words are remembered in two tables. When the newer one is full it replaces
    the older, so words that keep occurring stay and memory is bounded.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        # The same vocabulary without the steps that leave lower-case ASCII letters as they are.
        self._lower_ascii = Tokenizer.from_file(path)
        self._lower_ascii.normalizer = normalizers.Sequence([])
        self._lower_ascii.pre_tokenizer = pre_tokenizers.Split(" ", "removed")
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self._new: dict[str, bytes] = {"": b""}
        self._old: dict[str, bytes] = {}

    def encode(self, text: str | None) -> bytes:
        """The text's ids as little-endian unsigned 32-bit numbers; none for null."""
        return b"".join(self._ids((text or "").replace("\n", " ").split(" ")))

    def encode_all(self, texts: Sequence[str | None]) -> Iterator[bytes]:
        """The ids of each text. Each different word of many texts is looked up only once."""
        for some in by_size(texts):
            yield from self._encoded(some)

    def _encoded(self, texts: Sequence[str | None]) -> Iterator[bytes]:
        column = pc.replace_substring(pc.fill_null(pa.array(texts, pa.large_string()), ""), "\n", " ")
        # Letters and the marks after them are tokens of their own, and case is dropped: fewer different words remain.
        words = pc.split_pattern(pc.replace_substring_regex(column, LETTERS_THEN_MARKS, r"\1 \2\3"), " ")
        coded = words.values.dictionary_encode()
        forms = coded.dictionary
        lowered = pc.if_else(pc.ascii_is_alpha(forms), pc.ascii_lower(forms), forms).dictionary_encode()
        ids = pa.array(self._ids(lowered.dictionary.to_pylist()), pa.large_binary())
        _, ends, data = ids.take(lowered.indices.take(coded.indices)).buffers()
        bounds = np.frombuffer(ends, np.int64)[words.offsets.to_numpy()].tolist()
        data = data.to_pybytes() if data else b""
        return map(data.__getitem__, map(slice, bounds, bounds[1:]))

    def _ids(self, words: list[str]) -> list[bytes]:
        """Ids of each word, from the tables or the tokenizer."""
        ids = list(map(self._new.get, words))
        if None in ids:
            old = self._old
            unseen = {w for w, known in zip(words, ids) if known is None}
            fresh = {w: old[w] for w in unseen if w in old}
            fresh.update(self._tokenized([w for w in unseen if w not in old]))
            if len(self._new) > MOST_WORDS:
                self._old, self._new = self._new, {"": b""}
            self._new.update((w, known) for w, known in fresh.items() if len(w) <= LONGEST_WORD)
            ids = [fresh[w] if known is None else known for w, known in zip(words, ids)]
        return ids

    def _tokenized(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        """(word, ids) by the tokenizer itself. Most of its time goes into beginning a text, so words of letters
        are put to it in lines. Each of them ends with a token that can only end a word, which tells them apart."""
        single = []
        kinds = {self._lower_ascii: [], self._tokenizer: []}
        for w in words:
            if w.isalpha():
                kinds[self._lower_ascii if w.isascii() and w.islower() else self._tokenizer].append(w)
            else:
                single.append(w)
        for tokenizer, plain in kinds.items():
            lines = [plain[i : i + WORDS_IN_LINE] for i in range(0, len(plain), WORDS_IN_LINE)]
            for line, encoding in zip(lines, tokenizer.encode_batch_fast(list(map(" ".join, lines)), add_special_tokens=False)):
                ids = np.array(encoding.ids, "<u4")
                ends = (4 * np.flatnonzero(self._ends_word[ids]) + 4).tolist()
                if len(ends) == len(line):
                    yield from zip(line, map(ids.tobytes().__getitem__, map(slice, [0, *ends], ends)))
                else:  # some character became several, not all of them letters
                    single += line
        for word, encoding in zip(single, self._tokenizer.encode_batch_fast(single, add_special_tokens=False)):
            yield word, np.array(encoding.ids, "<u4").tobytes()


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of this Python process, kept from task to task."""
    return WordEncoder(path)
