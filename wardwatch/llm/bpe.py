"""Byte-pair encoding of whole texts, and decoding back.

The merge rules and the vocabulary come from a tokenizer file with word ends
(lower-cased text, white space dropped). The words that occur most often in the
corpus are encoded once and compiled into a lexicon that every worker maps into
memory; any other word is merged by the rules when it is met. The ids are those
that the ``tokenizers`` library gives for the same file.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from array import array
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardwatch.llm.arrow import limit_batches
from wardwatch.llm.lexicon import Lexicon, compile_lexicon
from wardwatch.session import scratch_root

#: The lexicon holds the words that make up more than one in so many; so it can't hold more.
LEXICON_WORDS = 500_000
LONGEST_LEXICON_WORD = 48
#: A worker remembers up to twice as many words.
REMEMBERED_WORDS = 300_000
#: Symbols from which a piece is merged with a heap.
LONG_PIECE = 64
NO_RANK = 1 << 30
SPACE = r"\x09-\x0D\x20\x85\xA0  -     　"
CHUNK = regex.compile(f"[^{SPACE}]+")
PIECE = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{SPACE}\p{{L}}\p{{N}}]+")
#: Python's ``str.split`` also splits at these, which are no white space for the tokenizer.
SEPARATORS = "\x1c\x1d\x1e\x1f"


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte: itself where printable, else one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class Encoder:
    """Encodes and decodes texts with the rules of one tokenizer file."""

    def __init__(self, rules: str, lexicon: bytes | None = None):
        data = json.loads(rules)
        model = data["model"]
        self.ids: dict[str, int] = dict(model["vocab"])
        self.special = {token["content"]: token["id"] for token in data["added_tokens"]}
        self.tokens = {i: token for token, i in (self.ids | self.special).items()}
        self._end = model["end_of_word_suffix"]
        pairs = (tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"])
        self._ranks: dict[int, int] = {}
        self._merged: list[int] = []
        for rank, (left, right) in enumerate(pairs):
            self._ranks[self.ids[left] << 32 | self.ids[right]] = rank
            self._merged.append(self.ids[left + right])
        letters = byte_letters()
        self._letters = [self.ids[letter] for letter in letters]
        self._last_letters = [self.ids[letter + self._end] for letter in letters]
        self._special = regex.compile("|".join(regex.escape(s) for s in sorted(self.special, key=len, reverse=True)) or r"(?!)")
        self._lexicon = Lexicon(lexicon) if lexicon else None
        self._known: dict[str, bytes] = {}
        self._known_before: dict[str, bytes] = {}

    def merge(self, piece: str) -> list[int]:
        """Ids of one piece by the merge rules: always the pair of lowest rank, leftmost first."""
        data = piece.encode()
        letters = self._letters
        symbols = [letters[b] for b in data]
        symbols[-1] = self._last_letters[data[-1]]
        if len(symbols) > LONG_PIECE:
            return self._merge_long(symbols)
        rank = self._ranks.get
        ranks = [rank(left << 32 | right, NO_RANK) for left, right in zip(symbols, symbols[1:])]
        while ranks and (lowest := min(ranks)) < NO_RANK:
            i = ranks.index(lowest)
            symbols[i] = merged = self._merged[lowest]
            del ranks[i], symbols[i + 1]
            if i < len(ranks):
                ranks[i] = rank(merged << 32 | symbols[i + 1], NO_RANK)
            if i:
                ranks[i - 1] = rank(symbols[i - 1] << 32 | merged, NO_RANK)
        return symbols

    def _merge_long(self, symbols: list[int]) -> list[int]:
        """The same for a long piece, in little more than linear time: open pairs wait in a heap, symbols form a linked list."""
        n = len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        ranks = self._ranks
        heap = [(rank, i, pair) for i, pair in enumerate(zip(symbols, symbols[1:])) if (rank := ranks.get(pair[0] << 32 | pair[1])) is not None]
        heapq.heapify(heap)
        while heap:
            lowest, i, (left, right) = heapq.heappop(heap)
            j = after[i]
            if symbols[i] != left or j >= n or symbols[j] != right:
                continue
            symbols[i], symbols[j] = self._merged[lowest], -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (rank := ranks.get(symbols[i] << 32 | symbols[k])) is not None:
                    heapq.heappush(heap, (rank, i, (symbols[i], symbols[k])))
            h = before[i]
            if h >= 0 and (rank := ranks.get(symbols[h] << 32 | symbols[i])) is not None:
                heapq.heappush(heap, (rank, h, (symbols[h], symbols[i])))
        return [s for s in symbols if s >= 0]

    def normalise(self, chunk: str) -> str:
        if chunk.isascii():
            return chunk.lower()
        # Letter by letter: the lower case of a letter doesn't depend on its place here.
        return "".join(map(str.lower, unicodedata.normalize("NFC", chunk)))

    def pieces(self, chunk: str) -> list[str]:
        """The parts of a chunk that are merged on their own, normalised."""
        normal = self.normalise(chunk)
        return [normal] if normal.isalpha() else PIECE.findall(normal)

    def _remember(self, word: str, ids: bytes) -> bytes:
        """Keep the ids of a word. A full memory is set aside, and what is still used moves on into the next one."""
        if len(self._known) >= REMEMBERED_WORDS:
            self._known_before, self._known = self._known, {}
        if len(word) <= LONGEST_LEXICON_WORD:
            self._known[word] = ids
        return ids

    def _encode_piece(self, piece: str) -> bytes:
        ids = self._known.get(piece) or self._known_before.get(piece)
        if not ids:
            found = self._lexicon.get(piece.encode()) if self._lexicon else None
            ids = array("I", self.merge(piece) if found is None else found).tobytes()
        return self._remember(piece, ids)

    def _encode_chunk(self, chunk: str) -> bytes:
        """A chunk of one piece has that piece's ids, so both share one memory."""
        ids = self._known.get(chunk) or self._known_before.get(chunk)
        if not ids:
            pieces = self.pieces(chunk)
            if pieces == [chunk]:
                return self._encode_piece(chunk)
            ids = b"".join([self._known.get(piece) or self._encode_piece(piece) for piece in pieces])
        return self._remember(chunk, ids)

    def decode(self, ids) -> str:
        """The tokens of ``ids`` with a space between them, as the file names no decoder."""
        return " ".join([self.tokens[i] for i in ids])

    def encode(self, text: str) -> tuple[bytes, str]:
        """Ids as little-endian unsigned 32-bit integers, and the text they decode to."""
        parts: list[bytes] = []
        if "<" in text:
            at = 0
            for m in self._special.finditer(text):
                parts += self._encode_plain(text[at : m.start()])
                parts.append(self.special[m.group()].to_bytes(4, "little"))
                at = m.end()
            text = text[at:]
        parts += self._encode_plain(text)
        ids = b"".join(parts)
        return ids, self.decode(array("I", ids))

    def _encode_plain(self, text: str) -> list[bytes]:
        chunks = CHUNK.findall(text) if any(s in text for s in SEPARATORS) else text.split()
        known, encode = self._known.get, self._encode_chunk
        return [known(chunk) or encode(chunk) for chunk in chunks]


def _count_words(batches):
    for batch in batches:
        words = pc.list_flatten(pc.utf8_split_whitespace(pc.utf8_lower(batch.column(0))))
        counts = pc.value_counts(words.filter(pc.less_equal(pc.binary_length(words), LONGEST_LEXICON_WORD)))
        yield pa.RecordBatch.from_arrays([counts.field("values").cast(pa.string()), counts.field("counts")], names=["word", "n"])


def frequent_words(docs: DataFrame, text: str = "text", most: int = LEXICON_WORDS) -> list[str]:
    """The words that make up more than one in ``most`` of all words, so fewer than ``most``.

    Words are counted per batch of rows before the counts are added up. Longer
    words than the lexicon takes are left out.
    """
    spark = docs.sparkSession
    folder = scratch_root(spark, "words")
    counts = docs.select(text).mapInArrow(_count_words, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    counts.where("word <> ''").write.parquet(folder)
    counts = spark.read.parquet(folder)
    total = counts.agg(F.sum("n")).first()[0] or 0
    return [row.word for row in counts.where(F.col("n") > total / most).select("word").collect()]


@lru_cache(maxsize=1)
def _encoder(model: Broadcast) -> Encoder:
    """One encoder per worker process, with the words it has met so far."""
    return Encoder(*model.value)


def encode(docs: DataFrame, rules: str, text: str = "text", lexicon_words: int = LEXICON_WORDS) -> DataFrame:
    """``docs`` packed in the struct ``row``, with ``ids`` and ``decoded``.

    ``rules`` is the content of the tokenizer file. ``ids`` holds the token ids
    as little-endian unsigned 32-bit integers; ``decoded`` is the text that they
    decode to. A null text is encoded like an empty one: no ids, empty text.
    """
    limit_batches(docs.sparkSession)
    plain = Encoder(rules)
    frequent = {piece for word in frequent_words(docs, text, lexicon_words) for piece in plain.pieces(word)}
    outputs = {piece.encode(): plain.merge(piece) for piece in frequent}
    model = docs.sparkSession.sparkContext.broadcast((rules, compile_lexicon(outputs)))

    @F.arrow_udf("ids binary, decoded string")
    def encoded(texts: pa.Array) -> pa.Array:
        encoder = _encoder(model)
        ids, decoded = [], []
        for value in texts:
            one = encoder.encode(value.as_py() or "")
            ids.append(one[0])
            decoded.append(one[1])
        return pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(decoded, pa.string())], names=["ids", "decoded"])

    return docs.select(F.struct("*").alias("row"), encoded(F.col(text)).alias("encoded")).select("row", "encoded.*")
