"""Token ids of whole texts from a tokenizer file, with a small word cache per worker."""

from __future__ import annotations

import os
import re
import string
import struct
import unicodedata
from codecs import charmap_decode
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from estate_analytics.llm.texts import LOWER, buffers

CACHED_WORDS = 150_000
CACHED_BYTES = 64
MARK, TOGETHER = "|", 1000

# Small Latin, Greek and Cyrillic letters beyond a-z that no normalisation changes.
LETTERS = "".join(c for c in map(chr, range(0xDF, 0x460)) if c.isalpha() and c.islower() and unicodedata.is_normalized("NFC", c))
LETTER_RUN = re.compile(f"[a-z{LETTERS}]+")
# A byte-level vocabulary writes a byte as its Latin-1 character if that is visible, and the others from U+0100 on.
_HIDDEN = [*range(33), *range(127, 161), 173]
BYTES = "".join(chr(256 + _HIDDEN.index(b) if b in _HIDDEN else b) for b in range(256))


def read_tokenizer(path: str | None = None) -> str:
    """The JSON of a tokenizer file; by default ``word_bpe_49k.json`` in the folder TOKENIZER_DIR names.

    The text travels to the executors with the task, so only the driver needs the file.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as f:
        return f.read()


def _cuts() -> np.ndarray:
    """For two neighbouring bytes of lower-cased text, whether a piece always ends between them.

    Pieces are runs of letters, single digits, runs of other signs and white
    space.  An apostrophe may belong to the letters after it, and bytes beyond
    ASCII to any kind, so these are left to the tokenizer.
    """
    kind = np.full(256, 3)
    kind[[32, *range(9, 14)]], kind[65:91], kind[97:123], kind[48:58], kind[128:] = 0, 1, 1, 2, 4
    cut = (kind[:, None] != kind) | (kind[:, None] == 2)
    cut[ord("'"), kind == 1] = False
    cut[128:, kind != 0] = cut[kind != 0, 128:] = False
    return cut.ravel()


CUTS = _cuts()
SIGNS = string.punctuation.replace("'", "")
# Texts, and the pieces that a tokenizer must cut them into to be used piece by piece.
SAMPLES = [("One,.\n tWO. x12b Don't", "one ,. two . x 1 2 b don 't"), ("a".join(SIGNS), " a ".join(SIGNS)), (f"a{LETTERS}", f"a{LETTERS}")]


class Encoder:
    """Turns texts into little-endian 32-bit token ids.

    A tokenizer that drops white space, ignores case and separates letters,
    digits and other signs gives the same ids word by word; then each word,
    without the signs around it, is encoded once and kept while it keeps coming
    up.  Any other tokenizer gets whole texts.

    New words never stop coming, so the cache holds two generations of about
    ``CACHED_WORDS`` words of at most ``CACHED_BYTES``: once the younger is full,
    the words of the older that weren't used meanwhile go.
    """

    def __init__(self, definition: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._model = self._tokenizer.model
        self._known: dict[bytes, bytes] = {}
        self._older: dict[bytes, bytes] = {}
        self._mark = np.frombuffer(self._ids([MARK])[0], "<u4")
        added = self._tokenizer.get_added_tokens_decoder().values()
        self._by_word = (
            len(self._mark) == 1
            and all(t.content.startswith("<|") for t in added)
            and all(b"".join(map(self._letter_ids, apart.encode().split())) == self._ids([text])[0] for text, apart in SAMPLES)
        )

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _letter_ids(self, piece: bytes) -> bytes:
        """The ids of a run of letters, straight from the model, which takes a fraction of the whole tokenizer's time."""
        ids = [t.id for t in self._model.tokenize(charmap_decode(piece, "strict", BYTES)[0])]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _word_ids(self, words: list[str]) -> list[bytes]:
        """The ids of each word; one text with a mark after every word takes less time than a text each."""
        ids = self._ids([f" {MARK} ".join([*words, ""])])[0]
        ends = (4 * np.flatnonzero(np.frombuffer(ids, "<u4") == self._mark)).tolist()
        if len(ends) != len(words):  # a word holds the mark itself
            return self._ids(words)
        return [ids[a:b] for a, b in zip([0, *(e + 4 for e in ends)], ends)]

    def _ids_of_each(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of each of some different pieces."""
        if len(self._known) > CACHED_WORDS:
            self._known, self._older = {}, self._known
        known, older, others = self._known, self._older, []
        ids = list(map(known.get, pieces))
        for k, found in enumerate(ids):
            if found is None:
                p = pieces[k]
                found = older.get(p)
                if found is None:
                    if not (p.isalpha() or LETTER_RUN.fullmatch(p.decode())):
                        others.append(k)
                        continue
                    found = self._letter_ids(p)
                ids[k] = found
                if len(p) <= CACHED_BYTES:
                    known[p] = found
        for start in range(0, len(others), TOGETHER):
            some = others[start : start + TOGETHER]
            for k, found in zip(some, self._word_ids([pieces[k].decode() for k in some])):
                ids[k] = found
                if len(pieces[k]) <= CACHED_BYTES:
                    known[pieces[k]] = found
        return ids

    def encode(self, texts: pa.Array) -> list[bytes]:
        if not self._by_word:
            return self._ids(texts.to_pylist())
        # Special tokens are written <|name|>; texts that may hold one are encoded as they are.
        special = pc.match_substring(texts, "<|")
        raw, offsets = buffers(pc.if_else(special, "", texts))
        data = LOWER[raw]
        # A capital may join with an accent after it (bytes from 0xCC on) in another way than the small letter does.
        accents = raw >= 0xCC
        accents[offsets[offsets < len(raw)]] = False
        capitals = np.flatnonzero(accents[1:])
        data[capitals] = raw[capitals]
        cut = np.ones(len(data) + 1, bool)
        cut[1:-1] = CUTS[data[:-1].astype(np.uint16) << 8 | data[1:]]
        cut[offsets] = True
        starts = np.flatnonzero(cut).astype(np.int32)
        pieces = pa.Array.from_buffers(pa.binary(), len(starts) - 1, [None, pa.py_buffer(starts), pa.py_buffer(data)]).dictionary_encode()
        ids = self._ids_of_each(pieces.dictionary.to_numpy(zero_copy_only=False).tolist())
        # Each piece of the texts takes its ids from those of the different pieces, laid end to end.
        sizes, number = np.fromiter(map(len, ids), np.int64, len(ids)) // 4, pieces.indices.to_numpy()
        lengths = sizes[number]
        ends = np.cumsum(np.concatenate(([0], lengths)))
        taken = np.repeat((np.cumsum(sizes) - sizes)[number] - ends[:-1], lengths) + np.arange(ends[-1])
        joined = np.frombuffer(b"".join(ids), "<u4")[taken]
        bounds = ends[np.searchsorted(starts, offsets)]
        out = [joined[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
        for k in np.flatnonzero(special.to_numpy(zero_copy_only=False)):
            out[k] = self._ids([texts[k].as_py()])[0]
        return out


@lru_cache(maxsize=2)
def encoder(definition: str) -> Encoder:
    """One encoder, and its word cache, for all tasks of a Python worker."""
    return Encoder(definition)
