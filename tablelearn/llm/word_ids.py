"""Token ids of whole texts with a word-level vocabulary.

Some vocabularies drop white space and never join letters or digits with
punctuation, so a word has the same ids wherever it stands.  Tasks then encode each
distinct word about once, which takes a small part of the time of encoding
every text.  With any other vocabulary, texts are encoded whole.
"""

from __future__ import annotations

import os
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tablelearn.llm.arrow_text import flat_bytes

#: Words that a worker process remembers, about 100 MB.
REMEMBERED = 600_000
ALNUM = np.array([chr(c).isalnum() and c < 128 for c in range(256)])
#: ASCII punctuation; the apostrophe may belong to a word ("it's").
SIGNS = np.array([33 <= c < 127 and not chr(c).isalnum() and c != 39 for c in range(256)])


def spaced_words(texts: pa.Array) -> pa.ListArray:
    """Words of each text with A-Z lower-cased, cut at white space and between letters or digits and ASCII punctuation."""
    data, starts = flat_bytes(pc.ascii_lower(texts))
    before, after = data[:-1], data[1:]
    cuts = np.flatnonzero(ALNUM[before] & SIGNS[after] | SIGNS[before] & ALNUM[after]) + 1
    spaced = np.insert(data, cuts, 32)
    starts = starts + np.searchsorted(cuts, starts)  # a space put where a text starts stays with the text before
    again = pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(starts), pa.py_buffer(spaced)])
    return pc.ascii_split_whitespace(again)


class TextEncoder:
    """Encodes Arrow arrays of texts; remembers the words it met."""

    def __init__(self, tokenizer: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.known: dict[str, bytes] = {"": b""}
        probe = ["It's (3.14),\nB-side é!", "it's ( 3 . 14 ), b - side é!"]
        self.by_word = len({self._encode([text])[0] for text in probe}) == 1
        #: Tokens that count as such where their exact text occurs, also within a word.
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [array("I", x.ids).tobytes() for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and where each text starts (n + 1 offsets); nulls have none."""
        texts = pc.fill_null(texts, "")
        if not self.by_word:
            return self._joined(self._encode(texts.to_pylist()), np.arange(len(texts)), np.arange(len(texts) + 1))
        whole = np.zeros(len(texts), bool)
        for token in self.added:
            whole |= pc.match_substring(texts, token).to_numpy(zero_copy_only=False)
        words = spaced_words(pc.if_else(pa.array(~whole), texts, ""))
        coded = words.flatten().dictionary_encode()
        ids, starts = self._joined(self._look_up(coded.dictionary.to_pylist()), coded.indices.to_numpy(), words.offsets.to_numpy())
        if whole.any():
            rows = np.flatnonzero(whole)
            more, ends = self._joined(self._encode(texts.filter(pa.array(whole)).to_pylist()), np.arange(len(rows)), np.arange(len(rows) + 1))
            ids = np.insert(ids, np.repeat(starts[rows], np.diff(ends)), more)
            starts = starts + ends[np.searchsorted(rows, np.arange(len(starts)))]
        return ids, starts

    @staticmethod
    def _joined(ids: list[bytes], codes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the words ``codes`` end to end, and where the texts that start at these words start there."""
        sizes = np.array([len(x) // 4 for x in ids], np.int64)
        first = np.cumsum(sizes) - sizes
        own = sizes[codes]
        ends = np.concatenate([[0], np.cumsum(own)])
        places = np.arange(ends[-1]) + np.repeat(first[codes] - ends[:-1], own)
        return np.frombuffer(b"".join(ids), "<u4")[places], ends[starts]

    def _look_up(self, names: list[str]) -> list[bytes]:
        new = [name for name in names if name not in self.known]
        if len(self.known) + len(new) > REMEMBERED:
            self.known = {"": b""}
            new = names
        self.known.update(zip(new, self._encode(new)))
        return [self.known[name] for name in names]


@lru_cache(maxsize=1)
def text_encoder(tokenizer: str) -> TextEncoder:
    """The worker's encoder for this tokenizer, given as JSON."""
    return TextEncoder(tokenizer)
