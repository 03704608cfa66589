"""Spelling variants: words of a corpus grouped under the spelling that prevails.

Two words are near if they differ by one inserted, deleted or replaced letter. The near
pairs are what the composition of three automata accepts: the acceptor of the vocabulary,
a transducer that makes exactly one edit, and the acceptor again.

No task needs the whole acceptor. Near words share their first half or their last half,
so the composition is split by the state that this half leads to: each is an initial
state, and what follows is a small acceptor of remainders. Those for a shared last half
read backwards. A task takes many initial states at once and minimises their acceptors
together: remainders that occur under many halves are one path. Where both sides of a
pair reach the same state, all that follows matches at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.texts import Texts, map_texts, mix, saved, texts_of

#: Remainders that are minimised together. More only if one initial state has more.
SLICE_ROWS = 100_000
#: Code points are below this power of two.
CHAR_BITS = 21
_LETTERS = np.zeros(256, np.uint8)
_LETTERS[[*b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"]] = 1
#: In UTF-8, the letters from U+00C0 to U+00FF are this byte and one that follows it.
LATIN = 0xC3


def split_letters(t: Texts) -> None:
    """Set the words of ``t`` to its runs of the letters A-Z, a-z and U+00C0 to U+00FF."""
    latin = t.data == LATIN
    latin[1:] |= latin[:-1]
    t.split_marked(_LETTERS[t.data] | latin)


def count_words(docs: DataFrame, least_letters: int = 7, least_count: int = 2) -> DataFrame:
    """word and n, its occurrences in all whole texts, for words of that many letters
    that occur so often. Only A-Z are lower-cased. Null texts have no words."""

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        t = Texts(batch.column("text"), lower=True)
        split_letters(t)
        wide = np.concatenate([[0], np.cumsum(t.data == LATIN)])
        long = t.ends - t.starts - (wide[t.ends] - wide[t.starts]) >= least_letters
        starts, ends = t.starts[long], t.ends[long]
        _, once, n = np.unique(t.hash_spans(starts, ends), return_index=True, return_counts=True)
        return pa.record_batch([t.cut(starts[once], ends[once]), pa.array(n.astype(np.int64))], ["word", "n"])

    return (map_texts(texts_of(docs).select("text"), count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count))


def _remainders(words: DataFrame) -> DataFrame:
    """Each word under the initial states that it and a near word can share: ``state``,
    the remainder ``rest``, ``size`` (letters of the shorter word of a pair) and ``letters``.

    The shorter word of a pair is cut in two halves. A word stands under its own halves and
    under those that it has as the longer word of a pair. ``head`` tells pairs that share
    both halves, which the first one gives already.
    """
    letters, size, half = F.length("word"), F.col("size"), F.floor(F.col("size") / 2).cast("int")
    sized = words.select("word", "n", letters.alias("letters"), F.explode(F.array(letters, letters - 1)).alias("size"))
    cut = letters - size + half
    first, last = F.substring("word", F.lit(1), half), F.substring("word", cut + 1, letters)
    forward = F.struct(F.xxhash64(F.lit(0), "size", first).alias("state"), F.substring("word", half + 1, letters).alias("rest"),
                       F.xxhash64("word").alias("head"), (letters == size).alias("counts"))
    backward = F.struct(F.xxhash64(F.lit(1), "size", last).alias("state"), F.reverse(F.substring("word", F.lit(1), cut)).alias("rest"),
                        F.xxhash64(first).alias("head"), F.lit(False).alias("counts"))
    return sized.select("word", "n", "letters", "size", F.explode(F.array(forward, backward)).alias("part")).select(
        "word", "n", "letters", "size", "part.*")


class Acceptor:
    """A minimised acceptor of sorted, distinct texts, with one initial state per value of ``state``.

    ``first`` is the first text of each prefix. Prefixes (``node``) that the same endings
    follow have the same state (``same``); a state's arcs are those of one of its prefixes.
    """

    def __init__(self, state: np.ndarray, texts: pa.Array):
        size = np.asarray(pc.utf8_length(texts), np.int64)
        chars = np.frombuffer("".join(texts.to_pylist()).encode("utf-32-le"), np.uint32).astype(np.int64)
        at = np.concatenate([[0], np.cumsum(size)])
        shared = np.where(np.diff(state, prepend=~state[:1]) == 0, 0, -1)  # letters shared with the text before
        live = np.flatnonzero(shared == 0)
        while len(live):
            depth = shared[live]
            live = live[np.minimum(size[live], size[live - 1]) > depth]
            depth = shared[live]
            live = live[chars[at[live] + depth] == chars[at[live - 1] + depth]]
            shared[live] += 1
        own = size - shared  # each text adds the prefixes that no earlier one has
        begin = np.concatenate([[0], np.cumsum(own)])
        self.first = np.repeat(np.arange(len(size)), own)
        depth = np.arange(begin[-1]) - begin[self.first] + shared[self.first] + 1
        self.char = np.where(depth > 0, chars[np.minimum(at[self.first] + depth - 1, len(chars) - 1)] if len(chars) else 0, 0)
        self.parent = np.arange(begin[-1]) - 1
        self.parent[begin[:-1]] = self._branches(shared, begin)
        self.ends = depth == size[self.first]
        self._minimise(depth)

    @staticmethod
    def _branches(shared: np.ndarray, begin: np.ndarray) -> list[int]:
        """The prefix that each text's first own prefix extends; -1 for initial states."""
        path, parents, starts = [], [], begin.tolist()
        for row, depth in enumerate(shared.tolist()):
            while path and path[-1][0] >= depth:
                path.pop()
            parents.append(path[-1][1] + depth - path[-1][0] - 1 if depth >= 0 else -1)
            path.append((depth, starts[row]))
        return parents

    def _minimise(self, depth: np.ndarray) -> None:
        follows = self.ends.astype(np.uint64)  # a hash of all endings
        texts = self.ends.astype(np.int64)
        order = np.argsort(-depth, kind="stable")
        for level in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1):
            follows[level] = mix(follows[level] + np.uint64(0x9E3779B97F4A7C15))
            level = level[self.parent[level] >= 0]
            np.add.at(follows, self.parent[level], mix(follows[level] + self.char[level].astype(np.uint64) * np.uint64(0x9FB21C651E98DF25)))
            np.add.at(texts, self.parent[level], texts[level])
        _, one, self.same = np.unique(follows, return_index=True, return_inverse=True)
        self.accepts, self.texts = self.ends[one], texts[one]
        arcs = np.flatnonzero(self.parent >= 0)
        arcs = arcs[one[self.same[self.parent[arcs]]] == self.parent[arcs]]
        key = (self.same[self.parent[arcs]] << CHAR_BITS) + self.char[arcs]
        order = np.argsort(key)
        self.arc, arcs = key[order], arcs[order]
        self.to, self.skipped = self.same[arcs], self.first[arcs] - self.first[self.parent[arcs]]
        self.arcs_from = np.searchsorted(self.arc, np.arange(len(one) + 1) << CHAR_BITS)

    def one_edit(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of texts under the same initial state that differ by one edit, each once.

        Up to the edit both read the same prefix. The edit stands where they first differ:
        either each reads another letter there, or the longer one reads one letter more.
        """
        inner = np.flatnonzero(self.parent >= 0)
        key = (self.parent[inner] << CHAR_BITS) + self.char[inner]
        order = np.argsort(key)
        key, child = key[order], inner[order]
        # The longer text ends one letter after the shorter one.
        last = inner[self.ends[inner] & self.ends[self.parent[inner]]]
        yield self.first[self.parent[last]], self.first[last]
        # The longer text reads a letter and then the one that the shorter one reads.
        later = inner[(self.parent[self.parent[inner]] >= 0) & (self.char[inner] != self.char[self.parent[inner]])]
        wanted = (self.parent[self.parent[later]] << CHAR_BITS) + self.char[later]
        place = np.minimum(np.searchsorted(key, wanted), len(key) - 1)
        found = key[place] == wanted if len(key) else np.zeros(0, bool)
        yield from self._match(child[place[found]], later[found])
        for apart in range(1, len(child)):
            pairs = np.flatnonzero(self.parent[child[apart:]] == self.parent[child[:-apart]])
            if not len(pairs):
                break
            yield from self._match(child[pairs], child[pairs + apart])

    def _match(self, left: np.ndarray, right: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of texts that go on alike after two prefixes."""
        a, b, x, y = self.same[left], self.same[right], self.first[left], self.first[right]
        while len(a):
            merged = a == b
            if merged.any():
                n = self.texts[a[merged]]
                step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                yield np.repeat(x[merged], n) + step, np.repeat(y[merged], n) + step
            a, b, x, y = (v[~merged] for v in (a, b, x, y))
            both = self.accepts[a] & self.accepts[b]
            yield x[both], y[both]
            n = self.arcs_from[a + 1] - self.arcs_from[a]
            pair = np.repeat(np.arange(len(a)), n)
            arc = np.arange(len(pair)) - np.repeat(np.cumsum(n) - n, n) + self.arcs_from[a[pair]]
            wanted = (b[pair] << CHAR_BITS) + self.arc[arc] % (1 << CHAR_BITS)
            other = np.minimum(np.searchsorted(self.arc, wanted), len(self.arc) - 1)
            found = self.arc[other] == wanted
            pair, arc, other = pair[found], arc[found], other[found]
            a, b, x, y = self.to[arc], self.to[other], x[pair] + self.skipped[arc], y[pair] + self.skipped[other]


def _compare(rows: pa.Table) -> pa.Table:
    """Near words of each row's word that its initial state gives: how many, and the commonest."""
    letters, size, head, n = (rows[c].to_numpy() for c in ("letters", "size", "head", "n"))
    by_rank = np.asarray(pc.sort_indices(rows, [("n", "descending"), ("word", "ascending")]))
    rank = np.empty(len(n), np.int64)
    rank[by_rank] = np.arange(len(n))
    near, best = np.zeros(len(n), np.int64), np.full(len(n), len(n))
    for x, y in Acceptor(rows["state"].to_numpy(), rows["rest"].combine_chunks()).one_edit():
        new = (head[x] != head[y]) & (np.minimum(letters[x], letters[y]) == size[x])
        x, y = x[new], y[new]
        for one, other in ((x, y), (y, x)):
            near += np.bincount(one, minlength=len(n))
            np.minimum.at(best, one, rank[other])
    out = np.flatnonzero((near > 0) | rows["counts"].to_numpy())
    form = pa.array(by_rank[np.minimum(best[out], len(n) - 1)], mask=near[out] == 0)
    return pa.table([rows["word"].take(out), pa.array(n[out]), pa.array(near[out]), rows["word"].take(form), rows["n"].take(form)],
                    ["word", "n", "n_near", "form", "form_n"])


def near_words(words: DataFrame) -> DataFrame:
    """word, n, n_near (its near words), and ``form`` and ``form_n``: the near word with the
    largest n, the first in code-point order if tied, null if there is none.

    ``words`` has distinct words and their counts n.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if batch.num_rows:
                held.append(batch)
            if sum(b.num_rows for b in held) >= SLICE_ROWS:
                rows = pa.Table.from_batches(held)
                state = rows["state"].to_numpy()
                whole = int(np.searchsorted(state, state[-1]))  # the last initial state may go on
                if whole:
                    yield from _compare(rows.slice(0, whole)).to_batches()
                held = rows.slice(whole).to_batches()
        if held:
            yield from _compare(pa.Table.from_batches(held)).to_batches()

    parts = _remainders(words.select("word", "n")).repartition("state").sortWithinPartitions("state", "rest")
    found = parts.mapInArrow(compare, "word string, n long, n_near long, form string, form_n long")
    best = F.min(F.when(F.col("form").isNotNull(), F.struct((-F.col("form_n")).alias("n"), F.col("form").alias("word"))))
    return (found.groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), best.alias("best"))
            .select("word", "n", "n_near", F.col("best.word").alias("form"), (-F.col("best.n")).alias("form_n")))


def group_variants(words: DataFrame, times: int = 10) -> DataFrame:
    """Each word's form (its commonest near word, if that is ``times`` as common at least,
    where ``times`` is over 1) and root (where following the forms ends; the word itself if
    it has none).

    Returns word, form, root, n, n_near, form_n. Each step along the forms multiplies n by
    ``times``, so few steps reach the root, and every round of joins doubles the steps taken.
    Null words are left out; of repeated ones the counts are added up.
    """
    words = words.where(F.col("word").isNotNull()).groupBy("word").agg(F.sum("n").alias("n"))
    common = F.col("form_n") >= times * F.col("n")
    found = saved(near_words(words).select("word", "n", "n_near", *(F.when(common, F.col(c)).alias(c) for c in ("form", "form_n"))))
    steps = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        further = saved(steps.join(steps.select(F.col("word").alias("root"), F.col("root").alias("next")), "root", "left")
                        .select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        steps = further.select("word", "root")
        if further.where("moved").isEmpty():
            break
    return found.join(steps, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
