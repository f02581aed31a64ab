"""Byte-level BPE: encoding by a transducer compiled from the merges, and streaming decoding.

A text is split into pieces, and each piece is encoded by itself.  A sequence
of tokens is the encoding of its bytes exactly when every two neighbours are
the encoding of theirs, so an encoding can be built from left to right.  The
transducer reads one byte at a time.  Its state holds the last token that is
certain and the bytes after it, which longer tokens could still join; a token
is emitted once all ways to go on agree on it, at the latest after as many
bytes as the longest token has.  States and their transitions are worked out
when they are first needed, and kept from the second time on, since most states
of rare words are never met again.
"""

from __future__ import annotations

import base64
import codecs
import gc
import hashlib
import os
from array import array
from collections.abc import Iterable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.memory import give_back
from crashlens.llm.tables import read

#: How texts are split for the .tiktoken rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_50k.tiktoken"
#: States kept; those met after them are worked out each time.  Fewer take less memory (about 0.5 KB each) and more time.
MOST_STATES = 600_000
#: Encodings of short pieces kept; all are dropped beyond that (about 0.2 KB each).
MOST_PIECES = 600_000

#: Texts whose ids go back to Spark together.
TEXTS = 500
#: Ids decoded at a time to check an encoding.
GROUP = 4096

_NONE = -1  # before the first token
_NEVER = 1 << 60
_LAST_BYTES = 4
_MARKS = 1 << 22  # for states met once, found by a hash; two that share a mark are kept earlier, nothing else


class BytePairs:
    """Encoder and decoder for one vocabulary: tokens by their bytes, lower ranks merging first.

    A state is a number.  `_keys` has its last certain token and its pending
    bytes.  `_cuts` has, for each prefix of those bytes, the places where the
    tokens of the prefix end, as bits.  `_steps` has the next state by state
    and byte, with the tokens emitted on the way if there are any.  A state that
    is not kept has no number and is the list of its key and cuts.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN, states: int = MOST_STATES, pieces: int = MOST_PIECES):
        self._most, self._most_pieces = states, pieces
        self.ranks = ranks
        self.token_bytes = {rank: token for token, rank in ranks.items()}
        self._longer = {token[:k] for token in ranks for k in range(1, len(token))}
        self._split = regex.compile(pattern).findall
        self._pairs: dict[int, bool] = {}
        self._halves: dict[int, tuple[int, int] | None] = {}
        self._pieces: dict[str, tuple[int, ...]] = {}
        self._numbers: dict[bytes, int] = {}
        self._keys: list[bytes] = []
        self._cuts: list[tuple[int, ...]] = []
        self._steps: dict[int, int | tuple[tuple[int, ...], int]] = {}
        self._met = bytearray(_MARKS)
        for _ in range(2):
            self._state(_NONE, b"", ())  # number 0

    @classmethod
    def from_ranks(cls, data: bytes, pattern: str = PATTERN, states: int = MOST_STATES, pieces: int = MOST_PIECES) -> BytePairs:
        """From the contents of a rank file: a token in base64 and its rank on each line."""
        lines = (line.split() for line in data.splitlines() if line.strip())
        return cls({base64.b64decode(token): int(rank) for token, rank in lines}, pattern, states, pieces)

    def _state(self, last: int, pending: bytes, cuts: tuple[int, ...]) -> int | list:
        key = (last + 1).to_bytes(_LAST_BYTES) + pending
        number = self._numbers.get(key)
        if number is None:
            mark = hash(key) % _MARKS
            if not self._met[mark] or len(self._keys) >= self._most:
                self._met[mark] = 1
                return [key, cuts]
            number = self._numbers[key] = len(self._keys)
            self._keys.append(key)
            self._cuts.append(cuts)
        return number

    def merge(self, data: bytes, until: int = 1) -> list[bytes]:
        """Merge the neighbours of lowest rank, again and again, down to `until` parts at most."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > until:
            rank, i = min((self.ranks.get(a + b, _NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
            if rank == _NEVER:
                break
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _split_token(self, token: int) -> tuple[int, int] | None:
        """The two tokens that merge into this one last; none for a byte, or for a token that no merges lead to."""
        if token not in self._halves:
            parts = self.merge(self.token_bytes[token], until=2)
            self._halves[token] = (self.ranks[parts[0]], self.ranks[parts[1]]) if len(parts) == 2 else None
        return self._halves[token]

    def _fits(self, last: int, token: int) -> bool:
        """Whether `token` can follow the token `last` in an encoding, or begin one if that is _NONE.

        It can't if parts of both, next to each other, would have merged
        before merges on their own sides used them up.
        """
        if last == _NONE:
            return True
        pair = last << 32 | token
        known = self._pairs.get(pair)
        if known is not None:
            return known
        fits, left, left_used = True, last, _NEVER
        while fits:
            right, right_used = token, _NEVER
            while True:
                rank = self.ranks.get(self.token_bytes[left] + self.token_bytes[right])
                if rank is not None:
                    when = max(rank, left, right)
                    if when < left_used and when <= right_used:  # of equal merges the one further left comes first
                        fits = False
                        break
                halves = self._split_token(right)
                if halves is None:
                    break
                right, right_used = halves[0], right
            halves = self._split_token(left)
            if halves is None:
                break
            left, left_used = halves[1], left
        self._pairs[pair] = fits
        return fits

    def _tokens(self, pending: bytes, cuts: int) -> tuple[int, ...]:
        """The tokens between the places that are set in `cuts`."""
        out, at = [], 0
        for end in range(1, cuts.bit_length()):
            if cuts >> end & 1:
                out.append(self.ranks[pending[at:end]])
                at = end
        return tuple(out)

    def _grow(self, state: int | list, byte: int) -> int | list | tuple[tuple[int, ...], int | list]:
        numbered = state.__class__ is int
        key, cuts = (self._keys[state], self._cuts[state]) if numbered else state
        last, pending = int.from_bytes(key[:_LAST_BYTES]) - 1, key[_LAST_BYTES:] + bytes((byte,))
        size, ranks, longer = len(pending), self.ranks, self._longer
        for start in range(size):  # the longest token that can end here
            end = ranks.get(pending[start:])
            if end is None or (size - start > 1 and not self._split_token(end)):
                continue
            before = last
            if start:
                ends = cuts[start - 1] & ~(1 << start)
                before = ranks[pending[max(ends.bit_length() - 1, 0) : start]]
            if self._fits(before, end):
                break
        own = (cuts[start - 1] if start else 0) | 1 << size
        certain = own  # the next token can start right here, or where a longer one could go on
        for i in range(size):
            if pending[i:] in longer:
                certain &= cuts[i - 1] if i else 0
                if not certain:
                    break
        cuts = (*cuts, own)
        if certain:
            cut = certain.bit_length() - 1
            emitted = self._tokens(pending, cuts[cut - 1])
            after = self._state(emitted[-1], pending[cut:], tuple(x >> cut & ~1 for x in cuts[cut:]))
            step = emitted, after
        else:
            step = after = self._state(last, pending, cuts)
        if numbered and after.__class__ is int:
            self._steps[state << 8 | byte] = step
        return step

    def encode_piece(self, piece: bytes) -> tuple[int, ...]:
        state, out, steps = 0, [], self._steps
        for byte in piece:
            step = steps.get(state << 8 | byte) if state.__class__ is int else None
            if step is None:
                step = self._grow(state, byte)
            if step.__class__ is tuple:
                out += step[0]
                state = step[1]
            else:
                state = step
        key, cuts = (self._keys[state], self._cuts[state]) if state.__class__ is int else state
        if cuts:
            out += self._tokens(key[_LAST_BYTES:], cuts[-1])
        return tuple(out)

    def encode(self, text: str) -> list[int]:
        """Token ids of a text; strings of special tokens are ordinary text."""
        if len(self._pieces) > self._most_pieces:
            self._pieces.clear()
        if len(self._pairs) > self._most:
            self._pairs.clear()
        known, out = self._pieces, []
        for piece in self._split(text):
            ids = known.get(piece)
            if ids is None:
                ids = self.encode_piece(piece.encode())
                if len(piece) < 64:
                    known[piece] = ids
            out += ids
        return out

    def encode_all(self, texts: pa.Array) -> pa.Array:
        """Token ids of each text; none for a null."""
        flat, ends = array("i"), array("i", [0])
        for x in texts:
            flat.extend(self.encode(x.as_py() or ""))
            ends.append(len(flat))
        values = pa.Array.from_buffers(pa.int32(), len(flat), [None, pa.py_buffer(flat)])
        return pa.ListArray.from_arrays(pa.Array.from_buffers(pa.int32(), len(ends), [None, pa.py_buffer(ends)]), values)

    def decode_bytes(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.token_bytes.__getitem__, ids))


def decode_stream(coder: BytePairs, ids: Iterable[Iterable[int]]) -> Iterator[str]:
    """Text for each group of ids as it arrives; a character cut between groups comes with the later one.

    The UTF-8 decoder's state, the bytes of a character so far, goes on from group to group.
    Bytes that are not UTF-8 become U+FFFD.
    """
    state = codecs.getincrementaldecoder("utf-8")("replace")
    for group in ids:
        yield state.decode(coder.decode_bytes(group))
    rest = state.decode(b"", final=True)
    if rest:
        yield rest


_coders: dict[tuple[bytes, str], BytePairs] = {}


def _new_coder(ranks: bytes, pattern: str, states: int = MOST_STATES, pieces: int = MOST_PIECES) -> BytePairs:
    coder = BytePairs.from_ranks(ranks, pattern, states, pieces)
    gc.freeze()  # the tables stay; looking through them for garbage again and again takes a third of the time
    gc.set_threshold(200_000, 50, 50)
    return coder


def _coder(ranks: bytes, pattern: str) -> BytePairs:
    """One coder for each vocabulary and Python process, so that its states serve all tasks."""
    key = hashlib.sha256(ranks).digest(), pattern
    if key not in _coders:
        _coders[key] = _new_coder(ranks, pattern)
    return _coders[key]


def ranks_path(path: str | None = None) -> str:
    """The rank file: `path`, or RANKS_FILE in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


def _shared_ranks(spark: SparkSession, path: str | None):
    with open(ranks_path(path), "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def token_ids(
    spark: SparkSession, text: Column, path: str | None = None, pattern: str = PATTERN, states: int = MOST_STATES, pieces: int = MOST_PIECES
) -> Column:
    """The token ids of a text as an array; none for a null or empty text.  The driver reads the rank file at `path`.

    Each task has its own coder, which goes with it: Spark keeps idle Python
    processes, and their tables would take the memory of the jobs that follow.
    """
    ranks = _shared_ranks(spark, path)

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = _new_coder(ranks.value, pattern, states, pieces)
        for batch in batches:
            for i in range(0, len(batch), TEXTS):  # holds the ids of few texts at a time
                yield coder.encode_all(batch.slice(i, TEXTS))
        del coder
        gc.unfreeze()
        give_back()

    return encode(text)


def token_digests(spark: SparkSession, text: Column, path: str | None = None, pattern: str = PATTERN) -> Column:
    """A struct that proves an encoding without storing it: n_tokens, ids_sha256 (ids in decimal, joined by
    spaces) and decoded_sha256 (bytes decoded from the ids)."""
    ranks = _shared_ranks(spark, path)

    @F.arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest(texts: pa.Array) -> pa.Array:
        coder = _coder(ranks.value, pattern)
        counts, ids_hex, text_hex = [], [], []
        for text_ in texts:
            ids = coder.encode(text_.as_py() or "")
            counts.append(len(ids))
            ids_hex.append(hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest())
            decoded = hashlib.sha256()
            for part in decode_stream(coder, (ids[i : i + GROUP] for i in range(0, len(ids), GROUP))):
                decoded.update(part.encode())
            text_hex.append(decoded.hexdigest())
        columns = pa.array(counts, pa.int64()), pa.array(ids_hex, pa.string()), pa.array(text_hex, pa.string())
        return pa.StructArray.from_arrays(columns, ["n_tokens", "ids_sha256", "decoded_sha256"])

    return digest(text)


def document_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, decode it again, and return the count of tokens and digests of ids and bytes."""
    docs = read(spark, folder, "documents")
    return docs.select("doc_id", token_digests(spark, F.col("text")).alias("t")).select("doc_id", "t.*")
