"""Token ids of whole texts, with each known word looked up.

The byte-pair encoders used here never merge across the places where their
split pattern cuts a text.  A text can therefore be cut at some of those
places, each piece encoded by the tokenizers library, and the ids put
together: the result equals that of the whole text.  Words repeat, so most
pieces are looked up instead of encoded; a worker process keeps the pieces it
knows from one task to the next.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable
from functools import cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Runs of white space, and white space that only some libraries count as such.
ODD_SPACE = r"[\s\v]{2}|\pZ[\s\v\pZ]|[\s\v]\pZ|[\x{1c}-\x{1f}\x{85}]"
BEFORE_WORD = re.compile(r"(?<=\S)(?= \S)")
#: A word of Latin letters, alone or with the punctuation that follows it.
WORD = re.compile(r"( ?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+)([!-/:-@\[-`{-~]*)")


def _byte_characters() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the characters from U+0100 on, in order.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


BYTE_CHARACTERS = dict(enumerate(_byte_characters()))


def _unused(texts: pa.Array) -> str:
    """A character that no text has."""
    return next(c for c in map(chr, (0, 1, 2, *range(0xE000, 0xF900))) if not pc.any(pc.match_substring(texts, c)).as_py())


def byte_level_pieces(texts: pa.Array) -> pa.ListArray:
    """Pieces for byte-level encoders, whose tokens take the space before a word and keep all white space."""
    cut = _unused(texts)
    plain = pc.replace_substring(pc.replace_substring(texts, " ", f"{cut} "), "\n", f"{cut}\n{cut}")
    odd = pc.match_substring_regex(texts, ODD_SPACE)
    if pc.any(odd).as_py():
        plain = pc.replace_with_mask(plain, odd, pa.array([cut.join(BEFORE_WORD.split(t)) for t in texts.filter(odd).to_pylist()], pa.string()))
    return pc.split_pattern(plain, cut)


def spaceless_pieces(texts: pa.Array) -> pa.ListArray:
    """Pieces for encoders that drop white space."""
    return pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")


class TextEncoder(dict):
    """Encodes texts to ids; remembers up to ``limit`` pieces.

    ``pieces`` cuts texts and ``lower_case`` says whether the encoder does.
    A plain word goes straight to the tokenizer's model, anything else through
    the whole tokenizer.  A text with the string of an added token, such as an
    end mark, is encoded in one piece, since such a string is one token.
    """

    def __init__(self, tokenizer_file: str, pieces: Callable[[pa.Array], pa.ListArray], lower_case: bool = False, limit: int = 600_000):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.model = self.tokenizer.model
        self.code = "H" if self.tokenizer.get_vocab_size() <= 1 << 16 else "I"
        self.kind = np.dtype(self.code)
        self.pieces, self.lower_case, self.limit = pieces, lower_case, limit

    def __missing__(self, piece: str) -> bytes:
        word = WORD.fullmatch(piece)
        if word and word[2]:
            ids = self[word[1]] + self[word[2]]
        elif word:
            plain = piece.lower() if self.lower_case else piece
            tokens = self.model.tokenize(plain.encode().decode("latin-1").translate(BYTE_CHARACTERS))
            ids = array(self.code, [t.id for t in tokens]).tobytes()
        else:
            ids = array(self.code, self.tokenizer.encode(piece, add_special_tokens=False).ids).tobytes()
        if len(piece) < 100:
            self[piece] = ids
        return ids

    def _encode_marked(self, texts: pa.Array, marked: list[bool], end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """As ``encode``, text by text."""
        parts = []
        for i, whole in enumerate(marked):
            ids = [*self.tokenizer.encode(texts[i].as_py(), add_special_tokens=False).ids, end_id] if whole else self.encode(texts.slice(i, 1), end_id)[0]
            parts.append(np.asarray(ids, self.kind))
        return np.concatenate(parts), np.fromiter(map(len, parts), np.int64, len(parts))

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` (null: empty), each text followed by ``end_id``, and the length of each."""
        if len(self) > self.limit:
            self.clear()
        texts = pc.fill_null(texts, "")
        marked = reduce(pc.or_, [pc.match_substring(texts, t, ignore_case=True) for t in self.added], pa.array([False] * len(texts)))
        if pc.any(marked).as_py():
            return self._encode_marked(texts, marked.to_pylist(), end_id)
        lists = self.pieces(texts)
        pieces = lists.flatten().dictionary_encode()
        known = [self[x] for x in pieces.dictionary.to_pylist()]
        ids = np.frombuffer(b"".join(known), self.kind)
        sizes = np.fromiter(map(len, known), np.int64, len(known)) // self.kind.itemsize
        used = pieces.indices.to_numpy()
        counts = sizes[used]
        ends = np.insert(np.cumsum(counts), 0, 0)
        first = (np.cumsum(sizes) - sizes)[used] - ends[:-1]
        ids = ids[np.repeat(first, counts) + np.arange(ends[-1])]
        ends = ends[lists.offsets.to_numpy() - lists.offsets[0].as_py()]
        return np.insert(ids, ends[1:], self.kind.type(end_id)), np.diff(ends) + 1


@cache
def byte_level_encoder(folder: str) -> TextEncoder:
    """Byte-level BPE with 50,257 ids; case and white space are kept."""
    return TextEncoder(f"{folder}/byte_bpe_50k.json", byte_level_pieces)


@cache
def word_encoder(folder: str) -> TextEncoder:
    """BPE with word ends and 49,408 ids; lower case, without white space."""
    return TextEncoder(f"{folder}/word_bpe_49k.json", spaceless_pieces, lower_case=True)
