"""Token ids of whole texts by a public tokenizer file, encoding each distinct word once.

For a tokenizer that drops white space, a text's ids are those of its words in order.
Most words repeat, and a bounded memo in each worker saves most of the encoding.
"""

from __future__ import annotations

import os
from array import array
from unicodedata import is_normalized

MEMO_WORDS = 1_000_000
MARKS = b".,;:!?*$%&#|"


def without_marks(word: bytes) -> bytes:
    """``word`` without the punctuation at its end, if the tokenizer parts the two.

    It parts letters and digits from other characters, but keeps a run of others together.  What counts is the
    lower-case form: that of a capital dotted I ends in a combining dot, which goes with the punctuation.
    """
    core = word.rstrip(MARKS)
    if core and len(core) < len(word) and (core[-1:].isalnum() or core[-1] > 127 and core.decode("utf-8", "replace").lower()[-1].isalpha()):
        return core
    return word


def byte_characters() -> dict[int, str]:
    """The character that stands for each byte in a byte-level vocabulary: printable Latin-1
    characters for themselves, the others in order for U+0100 and up."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return {b: chr(b) if b in shown else chr(next(hidden)) for b in range(256)}


class WordIds(dict):
    """Ids of words in lower case as far as A-Z go; a word is encoded when it is first looked up.

    At most ``MEMO_WORDS`` words are kept.  Most words take a single lookup, which costs far less than encoding.
    """

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer
        self.merge = tokenizer.model.tokenize
        self.characters = byte_characters()

    def __missing__(self, word: bytes) -> bytes:
        ids = self.encoded(word)
        if len(self) >= MEMO_WORDS:
            self.clear()
        self[word] = ids
        return ids

    def encoded(self, word: bytes) -> bytes:
        """Ids of one word; words of letters need merging alone."""
        core = word if word.isalpha() else without_marks(word)
        if len(core) < len(word):
            return self[core] + self[word[len(core):]]
        text = word.decode("utf-8", "replace")
        letters = self.letters(text)
        ids = [token.id for token in self.merge(letters)] if letters else self.tokenizer.encode(text, add_special_tokens=False).ids
        return array("I", ids).tobytes()

    def letters(self, word: str) -> str | None:
        """What merging works on if ``word`` is letters only: nothing but case and byte characters precede it."""
        if word.isascii():
            return word if word.isalpha() else None
        lower = word.lower()
        if lower.isalpha() and word.isalpha() and is_normalized("NFC", word) and "\u03a3" not in word:
            return lower.encode().decode("latin-1").translate(self.characters)
        return None


class WordTokenizer:
    """``encode`` gives ids as little-endian unsigned 32-bit integers in one byte string per text.

    Case doesn't matter to the tokenizer, so A-Z are looked up in lower case.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # each task has one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.memo = WordIds(self.tokenizer)

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Ids of UTF-8 texts; bytes.split parts words at ASCII white space only."""
        ids = self.memo.__getitem__
        return [b"".join(map(ids, text.lower().split())) for text in texts]

    def ids_starting_with(self, marks: str) -> list[int]:
        """Ids of word-final tokens whose text starts with one of ``marks``."""
        return [i for token, i in self.tokenizer.get_vocab().items() if token[0] in marks and token.endswith("</w>")]
