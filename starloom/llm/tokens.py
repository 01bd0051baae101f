"""Tokenizers inside tasks: pieces of text that encode on their own, and worker caches for them."""

from __future__ import annotations

import math
import os
import re
from collections.abc import Callable
from itertools import islice
from typing import Any

from pyspark import Broadcast
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

# Characters with the Unicode property White_Space.
SPACE = "\t-\r \x85\xa0" + "".join(map(chr, [0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))
# A word with the white space before it, or white space at the end of a text. Tokenizers that
# split before white space never build a token across two of these pieces.
PIECE = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
# Pieces that one worker remembers, at some 200 bytes each. Frequent pieces turn up early, so the later half makes room.
REMEMBERED = 1_000_000
# Keeps the first ranks of a vocabulary from taking most of the probability.
FLAT = 30.0


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def shared_tokenizer(spark: SparkSession, path: str) -> Broadcast[str]:
    """The tokenizer file's text for all tasks; executors need not hold the file."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


class PieceMemory(dict[str | bytes, Any]):
    """What ``value`` gives for the ids of each piece; pieces new to a batch are encoded together.

    Pieces and texts are strings or their UTF-8 bytes.
    """

    def __init__(self, definition: str, value: Callable[[list[int]], Any]):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.value = value
        names = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = {str: names, bytes: [name.encode() for name in names]}

    def learn(self, pieces: set[str] | set[bytes]) -> None:
        new = [piece for piece in pieces if piece not in self]
        texts = [piece if isinstance(piece, str) else piece.decode() for piece in new]
        for piece, encoding in zip(new, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False), strict=True):
            self[piece] = self.value(encoding.ids)

    def whole(self, text: str) -> Any:
        """The value of a text that names special tokens, which can join neighbouring pieces."""
        return self.value(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def names_special(self, text: str | bytes) -> bool:
        return any(name in text for name in self.special[type(text)])

    def trim(self) -> None:
        if len(self) > REMEMBERED:
            early = dict(islice(self.items(), REMEMBERED // 2))
            self.clear()
            self.update(early)


_memories: dict[tuple[int, str], PieceMemory] = {}


def piece_memory(tokenizer: Broadcast[str], use: str, value: Callable[[list[int]], Any]) -> PieceMemory:
    """This worker's memory for one tokenizer and use; it lasts from task to task."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    key = (hash(tokenizer.value), use)
    if key not in _memories:
        _memories[key] = PieceMemory(tokenizer.value, value)
    return _memories[key]


def scored_pieces(path: str) -> dict[bytes, float]:
    """Natural log-probability of each piece of a SentencePiece vocabulary, A-Z in lower case, a blank marking a word's start.

    The vocabulary scores its pieces by rank; a piece of rank r gets a share in
    proportion to 1 / (r + ``FLAT``), as word frequencies have it. Pieces that differ in case share
    one entry. Control tokens are left out. Single bytes that are no pieces rank last.
    """
    vocabulary = SentencePieceProcessor(model_file=path)
    size = vocabulary.get_piece_size()
    shares = {bytes([i]): 1 / (size + FLAT) for i in range(256)}
    for i in range(size):
        piece = vocabulary.id_to_piece(i).replace("\u2581", " ").encode().lower()
        if not (vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_byte(i) or b" " in piece[1:]):
            shares[piece] = shares.get(piece, 0.0) + 1 / (FLAT - vocabulary.get_score(i))
    total = math.log(sum(shares.values()))
    return {piece: math.log(share) - total for piece, share in shares.items()}


def plain_words(text: bytes) -> list[bytes]:
    """The words of a UTF-8 text for a tokenizer that drops white space and case.

    A-Z are put in lower case, so that fewer different words have to be encoded.
    Before a combining mark (U+0300 to U+036F) case can decide how letters join
    up; texts that may hold one stay as they are.
    """
    return text.split() if b"\xcc" in text or b"\xcd" in text else text.lower().split()
