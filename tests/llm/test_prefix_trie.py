"""Test the prefix trie against a dict-based reference implementation, using synthetic turns."""

import random
from collections import defaultdict

import pytest

from tests.llm.corpus import frame, write_tables
from tests.support import assert_same_rows, to_records
from waymark.llm import jobs, prefix_trie, turn_matrices
from waymark.llm.prefix_trie import build_trie


def turn(conv_id, turn_number, text, role="user") -> dict:
    return {"conv_id": conv_id, "turn": turn_number, "role": role, "text": text}


EDGE_CASE_TURNS = [
    *(turn(1000, None, "first"), turn(1000, -5, None), turn(1000, 3, "", role=None)),
    *(turn(1001, 0, "first"), turn(1001, 1, ""), turn(1001, 2, None, role="")),
    *(turn(1002, 7, text) for text in ("z", "é", "first", "first")),
    *(turn(1003, n, text) for n, text in enumerate(("first", "first", "z", "é"))),
    *(turn(1004, 0, "bc", role="a"), turn(1005, 0, "c", role="ab")),
    *(turn(conv_id, 0, "word\t\x0b " * 50_000 + "x y") for conv_id in (1006, 1007)),
    *(
        turn(conv_id, n, "again")
        for conv_id in (1008, 1009)
        for n in range(conv_id - 400)
    ),
    *(
        turn(-(2**63), 0, "first"),
        turn(2**63 - 1, 0, "alone"),
        turn(None, 0, "nobody's"),
    ),
]


def random_turns(n_conversations: int) -> list[dict]:
    rng, rows = random.Random(n_conversations), []
    for conv_id in range(n_conversations):
        texts = rng.choices(["hi", "two words", "a b c"], k=rng.randint(1, 7))
        texts = ["hi", "hi", "a b c"] if conv_id % 3 == 0 else texts
        rows += (turn(conv_id, n, text) for n, text in enumerate(texts))
    rng.shuffle(rows)
    return rows


def group_conversations(rows: list[dict]) -> dict[int, tuple]:
    grouped = defaultdict(list)
    for row in rows:
        sort_key = float("-inf") if row["turn"] is None else row["turn"]
        grouped[row["conv_id"]].append((sort_key, row["role"] or "", row["text"] or ""))
    grouped.pop(None, None)
    return {
        conv_id: tuple(t[1:] for t in sorted(turns))
        for conv_id, turns in grouped.items()
    }


def reference_trie(conversations: dict[int, tuple]) -> list[dict]:
    ids_by_prefix = defaultdict(list)
    children_by_prefix = defaultdict(list)
    nodes = []
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[turns[:depth]].append(conv_id)
    for prefix in sorted(ids_by_prefix, key=len, reverse=True):
        ids, children = ids_by_prefix[prefix], children_by_prefix[prefix]
        n_words = len(prefix[-1][1].encode().split()) if prefix else 0
        node = {
            "conv_id": ids[0],
            "depth": len(prefix),
            "parent_conv_id": ids_by_prefix[prefix[:-1]][0] if prefix else None,
            "n_convs": len(ids),
            "n_children": len(children),
            "n_leaves": sum(child["n_leaves"] for child in children) or 1,
            "saved_tokens": (len(ids) - 1) * n_words
            + sum(c["saved_tokens"] for c in children),
            "n_words": n_words,
            "ended": [
                conv_id for conv_id in ids if len(conversations[conv_id]) == len(prefix)
            ],
        }
        children_by_prefix[prefix[:-1]].append(node)
        nodes.append(node)
    return nodes


def assert_matches_reference_trie(trie, conversations: dict[int, tuple]) -> None:
    ended_ids = defaultdict(list)
    for row in sorted(to_records(trie.endings), key=lambda row: row["ended"]):
        ended_ids[row["conv_id"], row["depth"]] += row["ended"]
    nodes = [
        n | {"ended": ended_ids[n["conv_id"], n["depth"]]}
        for n in to_records(trie.nodes)
    ]
    assert_same_rows(nodes, reference_trie(conversations))


def test_small_trie_matches_expected_nodes(spark, tmp_path):
    chats = {
        5: ["hello there", "yes"],
        7: ["hello there", "no", "why"],
        3: ["hello there"],
    }
    rows = [
        turn(c, n, text) for c, texts in chats.items() for n, text in enumerate(texts)
    ]
    nodes = jobs.build_conversation_trie(
        spark, write_tables(tmp_path, conversations=rows)
    )
    assert_same_rows(
        nodes,
        [
            (3, 0, None, 3, 1, 2, 4, 0),
            (3, 1, 3, 3, 2, 2, 4, 2),
            (5, 2, 3, 1, 0, 1, 0, 1),
            (7, 2, 3, 1, 1, 1, 0, 1),
            (7, 3, 7, 1, 0, 1, 0, 1),
        ],
    )


@pytest.mark.parametrize(("turns_per_shard", "band_width"), [(10**6, 256), (60, 2)])
def test_trie_is_independent_of_shard_size_and_band_width(
    cluster_like, tmp_path, monkeypatch, turns_per_shard, band_width
):
    monkeypatch.setattr(turn_matrices, "MAX_BAND_WIDTH", band_width)
    rows = random_turns(300) + EDGE_CASE_TURNS
    conv_ids_df = cluster_like.range(290, 330).toDF("conv_id")
    trie = build_trie(
        frame(cluster_like, tmp_path, conversations=rows), conv_ids_df, turns_per_shard
    )
    assert_matches_reference_trie(
        trie, dict.fromkeys(range(290, 330), ()) | group_conversations(rows)
    )


def test_splitting_conversations_into_sections_preserves_trie(cluster_like, tmp_path):
    # These conversations have the same sections in a different order, so they share only the root.
    swapped = {2000: "abcde", 2001: "cdabe"}
    rows = [
        turn(c, n, text) for c, texts in swapped.items() for n, text in enumerate(texts)
    ]
    rows += random_turns(300) + EDGE_CASE_TURNS
    turns_df = frame(cluster_like, tmp_path, conversations=rows)
    conv_ids_df = cluster_like.range(290, 330).toDF("conv_id")
    trie = build_trie(turns_df, conv_ids_df, turns_per_shard=300, turns_per_section=2)
    assert_matches_reference_trie(
        trie, dict.fromkeys(range(290, 330), ()) | group_conversations(rows)
    )


def test_long_conversation_is_distributed_across_shards(spark, monkeypatch):
    def spy_range_shards(*args):
        sharded_dfs.append(original_range_shards(*args))
        return sharded_dfs[-1]

    sharded_dfs = []
    original_range_shards = prefix_trie._range_shards
    monkeypatch.setattr(prefix_trie, "_range_shards", spy_range_shards)
    length, n_shared = 50_000, 30_000
    turns_df = spark.range(2 * length).selectExpr(
        "id % 2 AS conv_id",
        "id DIV 2 AS turn",
        "'user' AS role",
        f"if(id = {2 * n_shared}, 'other words', 'same words') AS text",
    )

    nodes = build_trie(turns_df, turns_per_shard=10_000).nodes

    assert_same_rows(
        nodes,
        [
            (0, 0, None, 2, 1, 2, 2 * n_shared, 0),
            *(
                (0, d, 0, 2, 1, 2, 2 * (n_shared - d + 1), 2)
                for d in range(1, n_shared)
            ),
            (0, n_shared, 0, 2, 2, 2, 2, 2),
            *(
                (c, d, c if d > n_shared + 1 else 0, 1, int(d < length), 1, 0, 2)
                for c in (0, 1)
                for d in range(n_shared + 1, length + 1)
            ),
        ],
    )
    for df in sharded_dfs:
        sizes = (
            df.selectExpr("shard", "size(n_words) AS n")
            .groupBy("shard")
            .sum("n")
            .collect()
        )
        assert max(n_turns for _, n_turns in sizes) < 15_000


def test_duplicate_conversations_are_distributed_across_shards(spark, tmp_path):
    rows = [turn(conv_id, 0, "the same") for conv_id in range(2000)]
    trie = build_trie(frame(spark, tmp_path, conversations=rows), turns_per_shard=250)
    assert_matches_reference_trie(trie, group_conversations(rows))
    assert max(len(row["ended"]) for row in to_records(trie.endings)) < 300


def test_root_requires_at_least_one_conversation(spark, tmp_path):
    empty_df = frame(spark, tmp_path, conversations=[])
    assert_matches_reference_trie(build_trie(empty_df), {})
    assert_matches_reference_trie(
        build_trie(empty_df, spark.range(4, 5).toDF("conv_id")), {4: ()}
    )
