"""Token ids of whole texts from a tokenizer file, where possible one distinct word at a time."""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from string import ascii_lowercase, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

VOCABULARY = "word_bpe_49k.json"
CACHE_WORDS = 400_000
_MARKS = punctuation.encode()
_LETTERS = ascii_lowercase + "".join(chr(c) for c in range(0xC0, 0x100) if chr(c).isalpha())
SLICE_BYTES = 4 << 20  # text whose words are looked up together


def _by_words(path: str) -> bool:
    """Whether a tokenizer file lower-cases its text and then splits it into runs of letters, of other marks, and single digits."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    kinds = lambda part, key: [x["type"] for x in (spec.get(part) or {}).get(key, [])]
    split = (spec.get("pre_tokenizer") or {}).get("pretokenizers", [{}])[0]
    return (kinds("normalizer", "normalizers") == ["NFC", "Replace", "Lowercase"] and kinds("pre_tokenizer", "pretokenizers") == ["Split", "ByteLevel"]
            and split.get("invert") is True and split["pattern"].get("Regex", "").endswith(r"|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"))


def _each(words: pa.Array) -> list[bytes]:
    """Words without line breaks as bytes."""
    return pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), "\n")[0].as_py().encode().split(b"\n") if len(words) else []


class WordTokenizer:
    """Encode texts with any tokenizer file; one that lower-cases and never joins words is looked up word by word.

    Words are kept in bounded caches. Missing words of letters go straight to the
    merge model; anything else goes through the whole tokenizer.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self._all = Tokenizer.from_file(path)
        self._words = _by_words(path)
        self._merge = self._all.model.tokenize
        self._known: dict[bytes, bytes] = {}
        self._cores: dict[bytes, bytes] = {}  # lower-case letters only, shared by a word's spellings
        self.size = self._all.get_vocab_size()
        self.dtype = np.dtype("<u2") if self.size <= 1 << 16 else np.dtype("<u4")
        self._pack = [i.to_bytes(self.dtype.itemsize, "little") for i in range(self.size)]
        # byte-level models write printable bytes as they are and the others as characters from 256 on
        shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
        hidden = [b for b in range(256) if b not in shown]
        self._letters = "".join([chr(b if b in shown or b == 10 else 256 + hidden.index(b)) for b in range(256)])  # words are split by line breaks

    def _bytes(self, ids: list[int]) -> bytes:
        return b"".join([self._pack[i] for i in ids])

    def _stem(self, letters: bytes) -> bytes:
        """Ids of lower-case letters in UTF-8."""
        ids = self._cores.get(letters)
        if ids is None:
            shown = letters.decode() if letters.isascii() else letters.decode("latin-1").translate(self._letters)
            if len(self._cores) >= CACHE_WORDS:
                self._cores.clear()
            pack = self._pack
            ids = self._cores[letters] = b"".join([pack[t.id] for t in self._merge(shown)])
        return ids

    def _word(self, word: bytes) -> bytes:
        """Ids of a word that the cache lacks. Punctuation after letters is split off as one run."""
        stem = word.rstrip(_MARKS)
        if stem.isalpha():  # ASCII letters, lower-cased before
            ids = self._cores.get(stem) or self._stem(stem)
            if len(stem) < len(word):
                tail = word[len(stem) :]
                ids += self._known.get(tail) or self._word(tail)
            return self._keep(word, ids)
        text = word.decode()
        core = text.rstrip(punctuation)
        plain = core.isascii()
        low = core.lower() if plain else "".join([c.lower() for c in core])
        if low.isalpha() and (plain or unicodedata.is_normalized("NFC", core)):
            ids = self._stem(low.encode())
            if len(core) < len(text):
                tail = word[len(core) - len(text) :]
                ids += self._known.get(tail) or self._word(tail)
        else:
            ids = self._bytes(self._all.encode(text, add_special_tokens=False).ids)
        return self._keep(word, ids)

    def _keep(self, word: bytes, ids: bytes) -> bytes:
        if len(self._known) >= CACHE_WORDS:
            self._known.clear()
        self._known[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """The ids of a text as little-endian integers of type `dtype`."""
        if not self._words:
            return self._bytes(self._all.encode(text or "", add_special_tokens=False).ids)
        known, word = self._known.get, self._word
        return b"".join([known(w) or word(w) for w in (text or "").encode().lower().split()])

    def _distinct(self, words: pa.Array) -> pa.Array:
        """Ids of different words whose ASCII letters are lower-case. Letters and the punctuation after them are looked up apart."""
        stems, tails = pc.utf8_rtrim(words, punctuation), pc.utf8_ltrim(words, _LETTERS)
        plain = pc.equal(pc.add(pc.binary_length(stems), pc.binary_length(tails)), pc.binary_length(words))
        stems = pc.if_else(plain, pc.utf8_lower(stems), "").dictionary_encode()
        rest = pc.if_else(plain, tails, words).dictionary_encode()
        known, word = self._known.get, self._word
        parts = [self._stems(_each(stems.dictionary)), [known(w) or word(w) for w in _each(rest.dictionary)]]
        return pc.binary_join_element_wise(*(pa.array(p, pa.binary()).take(c.indices) for p, c in zip(parts, (stems, rest))), b"")

    def _stems(self, letters: list[bytes]) -> list[bytes]:
        """What `_stem` gives for each of many different words."""
        new = [w for w in letters if w not in self._cores]
        if len(self._cores) + len(new) > CACHE_WORDS:
            self._cores.clear()
            new = letters
        merge, pack = self._merge, self._pack
        shown = b"\n".join(new).decode("latin-1").translate(self._letters).split("\n")
        self._cores.update(zip(new, [b"".join([pack[t.id] for t in merge(w)]) for w in shown]))
        return [self._cores[w] for w in letters]

    def encode_all(self, texts: pa.Array) -> Iterator[pa.Array]:
        """The ids of all texts, as `encode` gives them, in slices of about `SLICE_BYTES`; null counts as empty.

        Each different word of a slice is looked up once. The ids of all its words then lie
        one after the other in one buffer, where a text's ids are a range.
        """
        texts = pc.fill_null(texts, "")
        part = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)) // SLICE_BYTES
        cuts = np.flatnonzero(np.diff(part, prepend=-1))
        for a, b in zip(cuts.tolist(), [*cuts.tolist()[1:], len(texts)]):
            if not self._words:
                yield pa.array([self.encode(t) for t in texts.slice(a, b - a).to_pylist()], pa.binary())
                continue
            words = pc.ascii_split_whitespace(pc.ascii_lower(texts.slice(a, b - a)))
            coded = words.flatten().dictionary_encode()
            ids = self._distinct(coded.dictionary).take(coded.indices)
            ends = np.frombuffer(ids.buffers()[1], np.int32, len(ids) + 1) if len(ids) else np.zeros(1, np.int32)
            places = words.offsets.to_numpy() - words.offsets[0].as_py()
            yield pa.Array.from_buffers(pa.binary(), b - a, [None, pa.py_buffer(ends[places].tobytes()), ids.buffers()[2] or pa.py_buffer(b"")])

    def rest(self) -> None:
        """Give the memory of the word caches back; a worker process outlives its task, and the next texts fill them again."""
        self._known.clear()
        self._cores.clear()
        pa.default_memory_pool().release_unused()


@lru_cache(maxsize=1)
def load(path: str | None = None) -> WordTokenizer:
    """The tokenizer at `path`, by default `VOCABULARY` in the folder that TOKENIZER_DIR names; kept by each Python process."""
    return WordTokenizer(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
