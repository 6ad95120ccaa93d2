"""Token ids of whole texts, one vocabulary lookup per distinct word.

For tokenizer files whose splitter drops white space, so that every word
between spaces is encoded on its own.  Most words of a corpus repeat: each is
encoded by the tokenizers library once per process, and texts are assembled from
the stored ids with array operations.  The ids equal those of
``Tokenizer.encode(text, add_special_tokens=False)``.
"""

from __future__ import annotations

import os
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are encoded in runs of about this many bytes, which bounds a task's memory.
RUN_BYTES = 1 << 20
#: Words remembered per process, some 200 bytes each; further words are encoded again when they recur.
REMEMBERED_WORDS = 1 << 17

_MARKS = "!\"#$%&'()*+,-./:;=?@[\\]^_`{}~"
_SPACE = re.compile(r"[ \t\n\r\f\v]")


def default_tokenizer() -> str:
    """The word-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _byte_characters() -> dict[int, str]:
    """The printable stand-in of every byte in byte-level vocabularies: a
    visible Latin-1 character is itself, the others follow from U+0100 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}


def shared_encoder(tokenizer_file: str) -> WordEncoder:
    """The encoder of this process: tasks that run one after the other load the file and learn its words once."""
    return _encoder(tokenizer_file, os.stat(tokenizer_file).st_mtime_ns)


@lru_cache(maxsize=1)
def _encoder(tokenizer_file: str, changed: int) -> WordEncoder:
    return WordEncoder(tokenizer_file)


class WordEncoder:
    """Encodes batches of texts."""

    def __init__(self, tokenizer_file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._full = Tokenizer.from_file(tokenizer_file)
        self._model = self._full.model
        self._stand_ins = _byte_characters()
        self._known: dict[str, bytes] = {"": b""}

    def _remember(self, word: str, ids: bytes) -> bytes:
        if len(self._known) < REMEMBERED_WORDS:
            self._known[word] = ids
        return ids

    def _piece(self, piece: str) -> bytes:
        """Ids of one run of lower-case letters or of punctuation marks."""
        ids = self._known.get(piece)
        if ids is None:
            text = piece if piece.isascii() else piece.encode().decode("latin-1").translate(self._stand_ins)
            ids = self._remember(piece, np.array([t.id for t in self._model.tokenize(text)], "<u4").tobytes())
        return ids

    def _word(self, word: str) -> bytes:
        letters = word.rstrip(_MARKS)
        lower = letters.lower()
        if (not letters or (letters.isalpha() and lower.isalpha())) and (
            letters.isascii() or ("Σ" not in letters and unicodedata.is_normalized("NFC", letters))
        ):
            ids = self._piece(lower) + self._piece(word[len(letters):])
        else:  # digits, inner marks, special tokens: the full rules
            ids = np.array(self._full.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        return ids if word == lower else self._remember(word, ids)

    def _segments(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Texts over RUN_BYTES cut at white space, and the text of each segment."""
        sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False)
        if not len(sizes) or sizes.max() <= RUN_BYTES:
            return texts, np.arange(len(sizes))
        parts, owner = [], []
        for i, size in enumerate(sizes):
            text = texts[i].as_py()
            start = 0
            while size > RUN_BYTES and len(text) - start > RUN_BYTES:
                cut = _SPACE.search(text, start + RUN_BYTES)
                if not cut:
                    break
                parts.append(text[start:cut.start()])
                owner.append(i)
                start = cut.end()
            parts.append(text[start:])
            owner.append(i)
        return pa.array(parts, pa.string()), np.array(owner)

    def _run(self, texts: pa.Array, want_ids: bool) -> tuple[np.ndarray, np.ndarray]:
        words = pc.ascii_split_whitespace(texts)
        per_text = pc.list_value_length(words).to_numpy(zero_copy_only=False)
        coded = words.flatten().dictionary_encode()
        known = self._known
        found = []
        for word in coded.dictionary.to_pylist():
            ids = known.get(word)
            found.append(self._word(word) if ids is None else ids)
        lengths = np.fromiter(map(len, found), np.int64, len(found)) // 4
        index = coded.indices.to_numpy(zero_copy_only=False)
        taken = lengths[index]
        ends = np.concatenate([[0], np.cumsum(taken)])
        counts = np.diff(ends[np.concatenate([[0], np.cumsum(per_text)])])
        if not want_ids:
            return np.empty(0, np.uint32), counts
        pool = np.frombuffer(b"".join(found), "<u4")
        first = np.cumsum(lengths) - lengths
        where = np.repeat(first[index] - ends[:-1], taken)
        where += np.arange(len(where))
        return pool[where], counts

    def encode(self, texts: pa.Array, want_ids: bool = True) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Runs of texts as (first text, past the last, flat ids, ids per text).

        Null counts as the empty text.  Without ``want_ids`` the flat ids stay
        empty and only the counts are made.
        """
        texts = pc.fill_null(texts.cast(pa.string()), "")
        at = 0
        sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
        while at < len(texts):
            before = sizes[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(sizes, before + RUN_BYTES, "right")))
            parts, owner = self._segments(texts.slice(at, to - at))
            if len(parts) == to - at:
                ids, counts = self._run(parts, want_ids)
            else:  # a very long text: its segments one after the other
                runs = [self._run(parts.slice(i, 1), want_ids) for i in range(len(parts))]
                ids = np.concatenate([r[0] for r in runs])
                counts = np.bincount(owner, [r[1][0] for r in runs], to - at).astype(np.int64)
            yield at, to, ids, counts
            at = to
