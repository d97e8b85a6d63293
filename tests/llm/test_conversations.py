import hashlib
import random
from collections import defaultdict

from flowsentry.llm import conversations
from flowsentry.llm.conversations import PrefixTrie, conversation_tree, two_fattest


def brute_force(talks):
    members, children, leaves, saved = defaultdict(list), defaultdict(int), defaultdict(int), defaultdict(int)
    for key, turns in talks.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(key)
    for path in members:
        if path:
            children[path[:-1]] += 1
    for path, ids in members.items():
        for d in range(len(path) + 1):
            leaves[path[:d]] += not children[path]
            saved[path[:d]] += (len(ids) - 1) * len(path[-1][1]) if path else 0

    def ends(path):
        ids = sorted(i for i in members[path] if len(talks[i]) == len(path))
        return hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()

    return {(min(ids), len(p)): (min(members[p[:-1]]) if p else None, len(ids), children[p], leaves[p], saved[p], ends(p)) for p, ids in members.items()}


def rows(df):
    return {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, r.ends_sha256) for r in df.collect()}


def test_tree_matches_all_beginnings(spark, monkeypatch):
    monkeypatch.setattr(conversations, "MOST_TURNS", 300)
    rng = random.Random(1)
    # Made-up chat turns.
    replies = [(role, text) for role in ("user", "assistant", "") for text in ("hi", "yes é", "", "ok:1")]
    talks = {i: [] for i in (5, 77)}
    for i in range(400):
        start = rng.choice(list(talks.values()))
        talks[1000 - i] = start[: rng.randint(0, len(start))] + rng.choices(replies, k=rng.choice([0, 1, 2, 9]))
    talks |= {2000 + i: [("user", "hi")] * 70 for i in range(30)}
    turns = [(i, place or None, role or None, text or None) for i, talk in talks.items() for place, (role, text) in enumerate(talk)]
    rng.shuffle(turns)
    df = spark.createDataFrame([*turns, (None, 1, "user", "hi")], "talk long, node long, depth string, parent string").repartition(7)
    everyone = spark.createDataFrame([(i,) for i in [*talks, 5]], "talk long")
    assert rows(conversation_tree(df, "talk", "node", "depth", "parent", everyone)) == brute_force(talks)


def test_repeated_rows_are_repeated_turns(spark):
    df = spark.createDataFrame([(1, 0, "user", "hi")] * 2 + [(2, 0, "user", "hi")], "id long, turn long, role string, text string")
    assert rows(conversation_tree(df, "id", "turn", "role", "text")) == brute_force({1: [("user", "hi")] * 2, 2: [("user", "hi")]})
    assert conversation_tree(df.limit(0), "id", "turn", "role", "text").count() == 0


def test_two_fattest():
    for high in range(1, 40):
        for low in range(high):
            assert two_fattest(low, high) == max(range(low + 1, high + 1), key=lambda x: x & -x)


def test_trie_counts_every_beginning():
    rng = random.Random(4)
    trie, want = PrefixTrie(1), defaultdict(int)
    for key in range(500):
        path = [b""]
        for _ in range(rng.randint(0, 12)):
            path.append(hashlib.md5(path[-1] + rng.choice([b"a", b"b"])).digest())
        trie.insert(b"".join(path), [1] * (len(path) - 1), [1], key)
        for p in path:
            want[p] += 1
    assert {n[0]: n[4] for n in trie.nodes()} == want
