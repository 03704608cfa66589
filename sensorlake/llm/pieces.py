"""Encoding and decoding with SentencePiece vocabularies by unigram Viterbi.

The pieces lie in a double-array trie over UTF-8 bytes, in which a space stands for
the whitespace marker. Since no piece goes on after a marker that follows other
text, a document splits into units (spaces and what follows up to the next ones)
that are encoded on their own. A slice of documents has many units in common: each
distinct one is matched and solved once, many of them together in numpy.

Characters without a piece become byte pieces. So does the marker character itself
where a text contains it, which makes decoding exact for every text.
"""

from __future__ import annotations

import functools
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.texts import Texts, map_texts, texts_of

MARKER = "▁"
#: Units are solved in blocks of about so many bytes, since each byte begins several pieces
#: and every one of them takes some hundred bytes of memory.
BLOCK_BYTES = 1 << 17


class Trie:
    """Double array: the child of state s by byte b is base[s] + b if check there is s."""

    def __init__(self, keys: dict[bytes, int]):
        size = 1 << 12
        self.base, self.check, self.value = (np.full(size, fill, np.int32) for fill in (0, -1, -1))
        self.check[0] = -2
        # Only children fill the gaps from ``gap`` on; families are placed from ``roomy`` on.
        level, gap, roomy = [(0, sorted(keys), 0)], 1, 1
        while level:
            following = []
            for state, names, depth in level:
                if len(names[0]) == depth:
                    self.value[state] = keys[names[0]]
                    names = names[1:]
                groups: dict[int, list[bytes]] = {}
                for name in names:
                    groups.setdefault(name[depth], []).append(name)
                if not groups:
                    continue
                steps = list(groups)
                if len(steps) == 1:
                    while self.check[gap] != -1 or gap <= steps[0]:
                        gap = self._after(gap)
                    base = gap - steps[0]
                else:
                    base = roomy
                    while (self.check[base:base + 256][steps] != -1).any():
                        base = self._after(base)
                    roomy = max(roomy, base - 64)
                self.base[state] = base
                for step in steps:
                    self.check[base + step] = state
                following += [(base + step, group, depth + 1) for step, group in groups.items()]
            level = following

    def _after(self, place: int) -> int:
        if place + 513 > len(self.check):
            self._grow()
        return place + 1

    def _grow(self) -> None:
        self.base, self.check, self.value = (
            np.concatenate([a, np.full(len(a), fill, np.int32)])
            for a, fill in ((self.base, 0), (self.check, -1), (self.value, -1)))


class Pieces:
    """A vocabulary with log scores, read from a SentencePiece model.

    Models of the BPE type hold merge ranks in place of log scores; a rank r then
    counts as Zipf's law has it, with a probability in proportion to 1 / (r + 1).
    """

    def __init__(self, model: bytes):
        p = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = p.get_piece_size()
        scores = np.array([p.get_score(i) for i in range(size)])
        self.bytes_of, self.byte_ids, keys = [b""] * size, np.zeros(256, np.int32), {}
        for i in range(size):
            piece = p.id_to_piece(i)
            if p.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                self.bytes_of[i] = bytes([int(piece[3:5], 16)])
            elif not (p.is_control(i) or p.is_unknown(i) or p.is_unused(i)):
                if MARKER in piece.lstrip(MARKER):
                    raise ValueError(f"piece {piece!r} spans a word border")
                self.bytes_of[i] = piece.replace(MARKER, " ").encode()
                keys[self.bytes_of[i]] = i
        own = scores[list(keys.values())]
        if (own == np.round(own)).all():
            scores = -np.log1p(-np.minimum(scores, 0)) - np.log(np.log(size) + 0.577)
        self.scores = scores
        self.unknown = scores[list(keys.values())].min() - 10  # of each byte without a piece
        self.trie, self.longest = Trie(keys), max(map(len, keys))
        self.sizes = np.array([len(b) for b in self.bytes_of], np.int64)
        self.spelled = pa.array(self.bytes_of, pa.large_binary())

    def _edges(self, data: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, ...]:
        """Start, length, piece and score of each piece found in the units;
        ``left`` is how many bytes of its unit follow from each position."""
        trie, at, lacking = self.trie, np.arange(len(data)), np.ones(len(data), bool)
        state, found = np.zeros(len(data), np.int64), []
        for step in range(self.longest):
            to = trie.base[state] + data[at + step].astype(np.int64)
            hit = trie.check[to] == state
            at, state = at[hit], to[hit]
            piece = trie.value[state]
            full = piece >= 0
            found.append((at[full], np.full(full.sum(), step + 1), piece[full], self.scores[piece[full]]))
            if step == 0:
                lacking[at[full]] = False
            go_on = left[at] > step + 1
            at, state = at[go_on], state[go_on]
            if not len(at):
                break
        at = np.flatnonzero(lacking)
        found.append((at, np.ones(len(at), np.int64), self.byte_ids[data[at]], np.full(len(at), self.unknown)))
        return tuple(map(np.concatenate, zip(*found)))

    def best_pieces(self, data: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pieces with the highest total score for each unit (``data`` holds the units one
        after the other): all ids, and how many belong to each unit."""
        unit = np.repeat(np.arange(len(sizes)), sizes)
        first = np.cumsum(sizes) - sizes
        offset = np.arange(len(data)) - first[unit]
        at, length, piece, score = self._edges(data, sizes[unit] - offset)
        # Steps of equal offset and length end at different places, so each group is one
        # vector operation; by growing offset, all ways to a place are known when it is left.
        group = offset[at] * (self.longest + 1) + length
        if len(group) and group.max() < 1 << 16:
            group = group.astype(np.uint16)  # sorted by radix
        order = np.argsort(group, kind="stable")
        source, length, piece, score = at[order] + unit[at[order]], length[order], piece[order], score[order]
        best = np.full(len(data) + len(sizes), -np.inf)  # one place more than bytes in each unit
        start = first + np.arange(len(sizes))
        best[start] = 0
        back = np.zeros(len(best), np.int64)
        borders = np.flatnonzero(np.diff(group[order].astype(np.int64), prepend=-1, append=-1))
        for a, b in zip(borders[:-1].tolist(), borders[1:].tolist()):
            to = source[a:b] + length[a]
            total = best[source[a:b]] + score[a:b]
            better = total > best[to]
            best[to[better]] = total[better]
            back[to[better]] = np.arange(a, b)[better]
        live, place, taken = np.arange(len(sizes)), start + sizes, []
        while len(live):
            edge = back[place]
            taken.append((live, piece[edge]))
            place = source[edge]
            more = place > start[live]
            live, place = live[more], place[more]
        owner, ids = map(np.concatenate, zip(*taken[::-1])) if taken else (np.zeros(0, np.int64),) * 2
        order = np.argsort(owner, kind="stable")
        return ids[order].astype(np.int32), np.bincount(owner, minlength=len(sizes))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Piece ids of each text, as if it had a space in front; an empty text has none."""
        t = Texts(texts)
        space = t.data == 0x20
        start = space.copy()
        start[1:] &= ~space[:-1]
        head = t.offsets[:-1][np.diff(t.offsets) > 0]
        start[head] = True
        starts = np.flatnonzero(start)
        ends = np.append(starts[1:], len(t.data))[:len(starts)]
        leads = np.isin(starts, head)
        keys = t.hash_spans(starts, ends) + leads.astype(np.uint64) * np.uint64(0xA24BAED4963EE407)
        _, which, same = np.unique(keys, return_index=True, return_inverse=True)
        size = (ends - starts)[which]
        sizes = size + leads[which]
        block = (np.cumsum(sizes) - sizes) // BLOCK_BYTES
        solved = [(np.zeros(0, np.int32), np.zeros(0, np.int64))]
        for units in np.split(np.arange(len(which)), np.flatnonzero(np.diff(block)) + 1):
            # Lay out the distinct units, those that begin a text with one more space.
            data = np.full(sizes[units].sum(), 0x20, np.uint8)
            to, within = np.cumsum(sizes[units]) - size[units], _within(size[units])
            data[np.repeat(to, size[units]) + within] = t.data[np.repeat(starts[which[units]], size[units]) + within]
            solved.append(self.best_pieces(data, sizes[units]))
        ids, count = map(np.concatenate, zip(*solved))
        of_unit = count[same]
        ids = ids[np.repeat((np.cumsum(count) - count)[same], of_unit) + _within(of_unit)]
        total = np.concatenate([[0], np.cumsum(of_unit)])
        return pa.ListArray.from_arrays(pa.array(total[np.searchsorted(starts, t.offsets)], pa.int32()), pa.array(ids))

    def decode(self, lists: pa.ListArray) -> pa.LargeStringArray:
        """Texts of lists of piece ids, without the space in front."""
        ids = lists.flatten().to_numpy(zero_copy_only=False)
        size = self.sizes[ids]
        data = np.frombuffer(self.spelled.take(pa.array(ids)).buffers()[2] or b"", np.uint8)[:size.sum()]
        count = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))])
        border = np.concatenate([[0], np.cumsum(size)])[count]
        keep = np.ones(len(data), bool)
        keep[border[:-1][np.diff(border) > 0]] = False
        border = border - np.concatenate([[0], np.cumsum(np.diff(border) > 0)])
        return pa.LargeStringArray.from_buffers(len(lists), pa.py_buffer(border.astype(np.int64)),
                                                pa.py_buffer(data[keep]))


def _within(sizes: np.ndarray) -> np.ndarray:
    """0, 1, ... up to each size, one after the other."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


@functools.lru_cache(maxsize=2)
def read_pieces(model_file: str) -> Pieces:
    """The vocabulary of a model file; the last two are kept, as building a trie takes seconds."""
    with open(model_file, "rb") as f:
        return Pieces(f.read())


def encode_documents(docs: DataFrame, pieces: Pieces) -> DataFrame:
    """doc_id, the ids of its pieces, their number, and whether decoding gives the text back.

    A null text counts as empty and has no pieces.
    """
    shared = docs.sparkSession.sparkContext.broadcast(pieces)

    def kernel(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch.column("text").cast(pa.large_string())
        ids = shared.value.encode(texts)
        exact = pc.equal(shared.value.decode(ids).cast(pa.large_binary()), texts.cast(pa.large_binary()))
        return pa.record_batch([batch.column("doc_id"), ids, ids.value_lengths().cast(pa.int64()), exact],
                               ["doc_id", "pieces", "n_pieces", "restored"])

    return map_texts(texts_of(docs), kernel, "doc_id long, pieces array<int>, n_pieces long, restored boolean")


def decode_documents(encoded: DataFrame, pieces: Pieces) -> DataFrame:
    """doc_id and the text of ``pieces``; a null list counts as empty."""
    shared = encoded.sparkSession.sparkContext.broadcast(pieces)

    def run(batches):
        for batch in batches:
            texts = shared.value.decode(batch.column("pieces"))
            yield pa.record_batch([batch.column("doc_id"), texts.cast(pa.string())], ["doc_id", "text"])

    lists = F.coalesce("pieces", F.array().cast("array<int>")).alias("pieces")
    return encoded.select("doc_id", lists).mapInArrow(run, "doc_id long, text string")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as piece ids, ready for training, each checked by decoding it."""
    return encode_documents(spark.read.parquet(f"{folder}/documents.parquet"),
                            read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))
