"""Byte-level BPE as a streaming transducer, and its inverse.

A vocabulary file in the JSON format of the ``tokenizers`` library gives the
merge list. Text comes in as chunks and tokens leave as soon as no later text
can change them, so memory does not grow with the text.
"""

from __future__ import annotations

import codecs
import json
import os
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VOCABULARY_FILE = "byte_bpe_50k.json"
CHUNK_CHARS = 1 << 16
MEMO_PIECES = 400_000
NO_MERGE = 1 << 62

# The split pattern that belongs to the vocabulary's merge list.
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# No piece runs from a visible character into white space. So a text may be cut
# there first, into words that come again and again. `re` also takes SEPARATORS
# for white space, which the pattern above does not.
WORDS = re.compile(r"\s*\S+|\s+")
SEPARATORS = "\x1c\x1d\x1e\x1f"
# How many characters after a piece's end can still move that end: a
# contraction such as 're is recognised from its third character.
PIECE_LOOKAHEAD = 2


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in the vocabulary file."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Vocabulary:
    """Merges, tokens and special tokens of a vocabulary file's content."""

    def __init__(self, content: str):
        tables = json.loads(content)
        letters = _byte_letters()
        ids = {bytes(letters[c] for c in token): i for token, i in tables["model"]["vocab"].items() if set(token) <= letters.keys()}
        self.special = {t["content"]: t["id"] for t in tables["added_tokens"]}
        self.token_bytes = {i: token for token, i in ids.items()} | {i: t.encode() for t, i in self.special.items()}
        self.ids = {token: i for token, i in ids.items() if i not in self.special.values()}
        self.byte_ids = [self.ids[bytes([b])] for b in range(256)]
        # For each pair that merges: its rank in the upper bits, the joined token in the lower 32.
        self.merges = {}
        for rank, merge in enumerate(tables["model"]["merges"]):
            left, right = (bytes(letters[c] for c in part) for part in (merge.split(" ") if isinstance(merge, str) else merge))
            self.merges.setdefault((ids[left], ids[right]), rank << 32 | ids[left + right])
        # A new token reaches back over one token's length at most. So the last
        # `lookahead` positions are all that can begin the next token.
        self.lookahead = max(map(len, self.ids))

    def merge(self, piece: bytes) -> list[int]:
        """Tokens of a short piece: apply the earliest merge of the list until none applies."""
        parts = [self.byte_ids[b] for b in piece]
        find = self.merges.get
        merges = [find(pair, NO_MERGE) for pair in zip(parts, parts[1:])]
        while merges and (best := min(merges)) < NO_MERGE:
            at = merges.index(best)
            del merges[at], parts[at]
            parts[at] = best & 0xFFFF_FFFF
            if at:
                merges[at - 1] = find((parts[at - 1], parts[at]), NO_MERGE)
            if at < len(merges):
                merges[at] = find((parts[at], parts[at + 1]), NO_MERGE)
        return parts


class LongPiece:
    """Tokens of one piece of any length, whose bytes arrive bit by bit.

    For each position it keeps the last token of the text up to there: the one
    token that ends there and follows the last token before it unchanged when
    the two are merged together. Every continuation of the text goes through
    one of the last ``lookahead`` positions. Tokens that all of these have in
    common are stable and leave.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.data = b""
        self.last: list[int] = [-1]
        self.follows: dict[tuple[int, int], bool] = {}

    def _fits(self, before: int, token: int) -> bool:
        if before < 0:
            return True
        if (before, token) not in self.follows:
            if len(self.follows) >= MEMO_PIECES:
                self.follows.clear()
            both = self.vocabulary.token_bytes[before] + self.vocabulary.token_bytes[token]
            self.follows[before, token] = self.vocabulary.merge(both) == [before, token]
        return self.follows[before, token]

    def feed(self, data: bytes) -> list[int]:
        out: list[int] = []
        for byte in data:
            self.data += bytes([byte])
            end = len(self.data)
            for start in range(max(0, end - self.vocabulary.lookahead), end):
                token = self.vocabulary.ids.get(self.data[start:])
                if token is not None and self.last[start] is not None and self._fits(self.last[start], token):
                    self.last.append(token)
                    break
            if end >= 4 * self.vocabulary.lookahead:
                out += self._stable()
        return out

    def _path(self, end: int) -> list[int]:
        """Positions at which the tokens before ``end`` begin, the latest first."""
        at, places = end, [end]
        while at > 0:
            at -= len(self.vocabulary.token_bytes[self.last[at]])
            places.append(at)
        return places

    def _stable(self) -> list[int]:
        end = len(self.data)
        common = set(self._path(end))
        for other in range(end - self.vocabulary.lookahead + 1, end):
            common &= set(self._path(other))
        return self._leave(max(common))

    def _leave(self, end: int) -> list[int]:
        places = self._path(end)[:-1]
        tokens = [self.last[at] for at in reversed(places)] if end else []
        if end:
            self.data = self.data[end:]
            self.last = self.last[end:]
        return tokens

    def finish(self) -> list[int]:
        return self._leave(len(self.data))


class Memo(dict):
    """Remembers what ``find`` returns for strings of up to ``longest`` characters; starts anew when full."""

    def __init__(self, find: Callable[[str], bytes], longest: int):
        self.find, self.longest = find, longest

    def __missing__(self, key: str) -> bytes:
        if len(self) >= MEMO_PIECES:
            self.clear()
        found = self.find(key)
        if len(key) <= self.longest:
            self[key] = found
        return found


class Encoder:
    """Turns texts into tokens, exactly as the merge list defines them."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.special = regex.compile("|".join(map(regex.escape, vocabulary.special)) or r"(?!)")
        self.held_back = max(map(len, vocabulary.special), default=1) - 1
        self.pieces = Memo(self._encode_piece, self.vocabulary.lookahead)
        self.words = Memo(self._encode_word, self.vocabulary.lookahead)

    def _encode_piece(self, piece: str) -> bytes:
        data = piece.encode("utf-8", "replace")
        if len(data) <= self.vocabulary.lookahead:
            tokens = self.vocabulary.merge(data)
        else:
            long = LongPiece(self.vocabulary)
            tokens = long.feed(data) + long.finish()
        return np.array(tokens, np.int32).tobytes()

    def _encode_word(self, word: str) -> bytes:
        return b"".join(map(self.pieces.__getitem__, PIECES.findall(word)))

    def _segment(self, text: str, more: bool) -> tuple[bytes, str]:
        """Tokens of the text's settled pieces, and the text that must wait for what follows."""
        words = [text] if any(mark in text for mark in SEPARATORS) else WORDS.findall(text)
        last, held = PIECES.findall(words.pop()) if more and words else [], 0
        while last and held < PIECE_LOOKAHEAD:
            held += len(last.pop())
        tokens = b"".join(map(self.words.__getitem__, words)) + b"".join(map(self.pieces.__getitem__, last))
        return tokens, text[len(text) - held :] if held else ""

    def stream(self, chunks: Iterable[str]) -> Iterator[np.ndarray]:
        """Token ids of the chunks' joined text, given out as soon as they are settled."""
        waiting = ""
        for chunk in chunks:
            waiting += chunk
            at = 0
            for match in self.special.finditer(waiting):
                tokens, _ = self._segment(waiting[at : match.start()], more=False)
                yield np.frombuffer(tokens, np.int32)
                yield np.array([self.vocabulary.special[match[0]]], np.int32)
                at = match.end()
            # The start of a special token may stand at the end of what has come.
            safe = max(at, len(waiting) - self.held_back)
            tokens, rest = self._segment(waiting[at:safe], more=True)
            yield np.frombuffer(tokens, np.int32)
            waiting = rest + waiting[safe:]
        tokens, _ = self._segment(waiting, more=False)
        yield np.frombuffer(tokens, np.int32)

    def encode(self, text: str) -> np.ndarray:
        chunks = (text[at : at + CHUNK_CHARS] for at in range(0, len(text), CHUNK_CHARS))
        return np.concatenate(list(self.stream(chunks)))


class Decoder:
    """Turns tokens back into text; bytes of an unfinished character wait for the next tokens."""

    def __init__(self, vocabulary: Vocabulary):
        self.bytes_of = defaultdict(bytes, vocabulary.token_bytes)

    def stream(self, chunks: Iterable[np.ndarray]) -> Iterator[str]:
        state = codecs.getincrementaldecoder("utf-8")("replace")
        for ids in chunks:
            yield state.decode(b"".join(map(self.bytes_of.__getitem__, ids.tolist())))
        yield state.decode(b"", final=True)

    def decode(self, ids: np.ndarray) -> str:
        return "".join(self.stream(ids[at : at + CHUNK_CHARS] for at in range(0, len(ids), CHUNK_CHARS)))


def read_vocabulary(tokenizer_dir: str | None = None, file: str = VOCABULARY_FILE) -> str:
    """Content of a vocabulary file; the folder defaults to ``TOKENIZER_DIR``.

    The content travels with the tasks, so executors need not have the file.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], file), encoding="utf-8") as source:
        return source.read()


def encode_texts(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every text: ``id_col`` and ``token_ids``.

    A special token's own string in a text becomes that token. A null or empty
    text has no tokens. Repeated rows are encoded each.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(Vocabulary(vocabulary))
        for batch in batches:
            for first in range(0, len(batch), 256):
                part = batch.slice(first, 256)
                found = [encoder.encode(text.as_py() or "") for text in part.column(1)]
                ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
                ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found)))
                yield pa.RecordBatch.from_arrays([part.column(0), ids], [id_col, "token_ids"])

    chosen = docs.select(id_col, text_col)
    return chosen.mapInArrow(run, f"`{id_col}` {chosen.schema[0].dataType.simpleString()}, token_ids array<int>")


def decode_tokens(tokens: DataFrame, vocabulary: str, id_col: str = "doc_id", ids_col: str = "token_ids") -> DataFrame:
    """Adds ``text`` to the token ids of every row; unknown ids stand for nothing, bad bytes for U+FFFD."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(Vocabulary(vocabulary))
        for batch in batches:
            for first in range(0, len(batch), 256):
                part = batch.slice(first, 256)
                lists = [row.values.to_numpy(zero_copy_only=False) if row.is_valid else np.zeros(0, np.int32) for row in part.column(1)]
                texts = pa.array([decoder.decode(ids) for ids in lists], pa.string())
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), texts], [id_col, ids_col, "text"])

    chosen = tokens.select(id_col, ids_col)
    id_type = chosen.schema[0].dataType.simpleString()
    return chosen.mapInArrow(run, f"`{id_col}` {id_type}, `{ids_col}` array<int>, text string")


def token_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: number of tokens, and digests of the ids and of the text decoded from them."""
    vocabulary = read_vocabulary()
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return decode_tokens(encode_texts(docs, vocabulary), vocabulary).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )
