"""The prefix trie against a plain one. All turns are made up."""

import hashlib
import random
from collections import Counter, defaultdict

from sensorlake.llm.conversation_trie import build_trie

random.seed(12)
SCHEMA = "conv_id long, turns array<struct<role:string,text:string>>, path string, shard int"


def plain_trie(conversations: list[tuple]) -> set[tuple]:
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns, *_ in conversations:
        turns = tuple((r or "", t or "") for r, t in turns or [])
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
        ends[turns].append(conv)
    children = Counter(p[:-1] for p in members if p)
    leaves, saved = Counter(), Counter()
    for path, convs in members.items():
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += not children[path]
            saved[path[:depth]] += (len(convs) - 1) * len(path[-1][1].encode()) if path else 0
    return {(min(convs), len(p), min(members[p[:-1]]) if p else None, len(convs), children[p], leaves[p], saved[p],
             hashlib.sha256(",".join(map(str, sorted(ends[p]))).encode()).hexdigest()) for p, convs in members.items()}


def test_nodes_match_a_plain_trie(spark):
    """A third of all conversations are equal, so that cuts go through them; one is very long."""
    common = [("user", "hé"), ("assistant", "yes"), ("user", None)]
    rows = [(k, common if k % 3 == 0 else common[:k % 4] + [(random.choice(["user", None]), random.choice("abc"))
                                                            for _ in range(random.randint(0, 4))], "x", k) for k in range(3000)]
    rows += [(-5, None, None, None), (4000, [], None, None), (4001, common * 400, None, None)]
    random.shuffle(rows)
    found = [tuple(r) for r in build_trie(spark.createDataFrame([*rows, (None, common, None, None)], SCHEMA).repartition(7)).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_trie(rows)


def test_no_conversations(spark):
    assert build_trie(spark.createDataFrame([], SCHEMA)).isEmpty()
