"""Token ids and token counts of whole texts.

Both kinds of tokenizer never join characters across the start of a word that follows one space,
so very long texts can be cut there without a change to the result.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np

#: Distinct words remembered per worker; when full, the memory starts afresh.
REMEMBERED = 300_000
#: Characters taken at a time from a very long text.
PART = 1 << 21


def text_parts(text: str) -> Iterator[str]:
    """Cut a very long text before single spaces between words; other texts stay whole."""
    start = 0
    while len(text) - start > PART:
        cut = text.find(" ", start + PART)
        while 0 <= cut < len(text) - 1 and (text[cut - 1].isspace() or text[cut + 1].isspace()):
            cut = text.find(" ", cut + 1)
        if cut < 0 or cut == len(text) - 1:
            break
        yield text[start:cut]
        start = cut
    yield text[start:]


def _plain(word: str) -> bool:
    """Whether a piece is one word, or a line break and a word."""
    body = word.removeprefix("\n")
    return body != "" and not any(map(str.isspace, body))


#: How byte-level BPE splits a text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_characters() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary: itself where printable, else one from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


def fast_encoding(path: str):
    """The same vocabulary for the faster library tiktoken, or None if the file doesn't number merges in their order."""
    import tiktoken

    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    byte = {c: b for b, c in enumerate(byte_characters())}
    vocab = {t: i for t, i in model["vocab"].items() if all(c in byte for c in t)}
    merged = [vocab.get("".join(m.split(" ") if isinstance(m, str) else m)) for m in model["merges"]]
    if merged != list(range(256, 256 + len(merged))):
        return None
    ranks = {bytes(byte[c] for c in token): i for token, i in vocab.items() if i < 256 + len(merged)}
    return tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


class ByteTokenizer:
    """Ids of a byte-level BPE file of the library tokenizers, special tokens handled as it does."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.fast = fast_encoding(path)

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text."""
        if self.fast is None or any(s in text for s in self.special):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
        parts = [self.fast.encode_to_numpy(part, disallowed_special=()) for part in text_parts(text)]
        return parts[0] if len(parts) == 1 else np.concatenate(parts)


class PieceCounter:
    """Token counts by a sentencepiece model, without begin or end tokens.

    Each distinct word is counted once and looked up afterwards.  Texts with other white space
    than single spaces and line breaks between words are encoded as a whole, as are those that hold
    the model's own sign for a space.
    """

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.separable = not any("\n" in p or "▁" in p.lstrip("▁") for p in pieces)
        self.counts: dict[str, int | None] = {}

    def count(self, text: str) -> int:
        """The number of pieces of a text."""
        if not text:
            return 0
        if not self.separable or "▁" in text:
            return len(self.model.encode(text))
        if len(self.counts) > REMEMBERED:
            self.counts = {}
        total = 0
        for i, part in enumerate(text_parts(text)):
            body = part if i == 0 else part[1:]  # the model itself puts a space before a text
            words = body.replace("\n", " \n").split(" ")
            try:
                total += sum(map(self.counts.__getitem__, words))
            except (KeyError, TypeError):
                self._learn(words)
                found = list(map(self.counts.get, words))
                if None in found:
                    return len(self.model.encode(text))
                total += sum(found)
        return total

    def _learn(self, words: list[str]) -> None:
        new = [w for w in dict.fromkeys(words) if w not in self.counts]
        for word, pieces in zip(new, self.model.encode(new, num_threads=1)):
            # after a line break no space is put before the word
            self.counts[word] = len(pieces) - (word[:1] == "\n") if _plain(word) else None


_loaded: dict[tuple[type, str], object] = {}


def loaded(kind: type, path: str):
    """One tokenizer per Python worker and file, kept between its tasks."""
    if (kind, path) not in _loaded:
        _loaded[kind, path] = kind(path)
    return _loaded[kind, path]
