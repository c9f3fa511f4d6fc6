"""Compare the skew-handling operators with simple reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from tests.support import assert_same_rows, at
from waymark.operators import centrality
from waymark.operators.joins import join_lookup
from waymark.operators.numbering import number_rows
from waymark.operators.overlap import find_overlapping_pairs
from waymark.operators.walks import (
    find_cycle_members,
    cycles,
    traverse_links,
    transitive_closure,
)
from waymark.storage.scratch import materialize

LINKS_SCHEMA = "site_id long, id long, next_id long"
TERM_POSTS_SCHEMA = "site_id long, taxonomy string, term_id long, post_id long"


@pytest.fixture
def dice():
    return random.Random(3)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(cluster_like, how):
    skewed_df = cluster_like.range(300).selectExpr(
        "if(id % 3 = 0, 1, nullif(id % 7, 0)) AS k", "id"
    )
    lookup_df = cluster_like.createDataFrame(
        [(1, "a"), (1, "b"), (2, "c"), (None, "d")], "k long, v string"
    )
    assert_same_rows(
        join_lookup(skewed_df, lookup_df, ["k"], ["id"], how),
        skewed_df.join(lookup_df, "k", how),
    )


def test_numbers_rows_across_range_partitions(spark, dice):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [
        (dice.choice([1, 1, 1, 2, 3, 4]), dice.choice([None, *range(50)]))
        for _ in range(2000)
    ]
    group_sizes = Counter(key for key, _ in rows)
    row_numbers = Counter()
    expected = []
    for key, value in sorted(rows, key=lambda row: (row[1] is not None, row[1])):
        row_numbers[key] += 1
        expected.append((key, value, row_numbers[key], group_sizes[key]))
    numbered_df = number_rows(
        session.createDataFrame(rows, "k long, v long"), ["k"], ["v"], "n"
    )
    assert_same_rows(numbered_df, expected)


def reference_batches(changes, delay):
    batches = []
    for site_id, seconds, post_id in sorted(changes):
        if (
            not batches
            or batches[-1][0] != site_id
            or seconds >= batches[-1][1] + delay
        ):
            batches.append((site_id, seconds, []))
        batches[-1][2].append(post_id)
    return [
        (s, at(start), at(start + delay), len(ids), len(set(ids)))
        for s, start, ids in batches
    ]


def reference_traversal(links, start):
    """Follow links from `start` and return the end state, visited nodes and cycle, if any."""
    visited = [start]
    while links[visited[-1]] in links and links[visited[-1]] not in visited:
        visited.append(links[visited[-1]])
    next_id = links[visited[-1]]
    if next_id in visited:
        return "cycle", visited, visited[visited.index(next_id) :]
    return "root" if next_id is None else "orphan", visited, None


def test_traversal_handles_long_chains_orphans_and_cycles(spark, dice):
    def make_chain(length, get_last_target):
        ids = dice.sample(range(1, 10_000), length)
        return dict(zip(ids, [*ids[1:], get_last_target(ids)]))

    graphs = [
        make_chain(250, lambda ids: None),
        make_chain(36, lambda ids: -5),
        make_chain(6, lambda ids: -5),
    ]
    graphs += [
        make_chain(length, lambda ids: ids[0])
        for length in (1, 2, 5, 6, 7, 35, 36, 37, 100)
    ]
    graphs += [make_chain(90, lambda ids: ids[50]), make_chain(90, lambda ids: ids[-1])]
    graphs += [
        {n: dice.choice([None, *range(45)]) for n in range(40)} for _ in range(10)
    ]
    rows = [
        (site_id, *link)
        for site_id, links in enumerate(graphs)
        for link in links.items()
    ]
    expected = {
        (site_id, n): reference_traversal(graphs[site_id], n) for site_id, n, _ in rows
    }

    nodes_df = materialize(spark.createDataFrame(rows, LINKS_SCHEMA), "nodes")
    paths_df = traverse_links(
        nodes_df.selectExpr("*", "array(id) AS met"), {"met": "met || ahead_met"}
    )
    visited_expr = "if(ending = 'cycle', array_distinct(met), met) AS met"
    assert_same_rows(
        paths_df.selectExpr("site_id", "id", "ending", visited_expr),
        [
            (*node, end_state, visited)
            for node, (end_state, visited, _) in expected.items()
        ],
    )
    assert_same_rows(
        cycles(nodes_df),
        [
            (site_id, n, min(cycle), len(cycle) if n == min(cycle) else None)
            for (site_id, n), (_, _, cycle) in expected.items()
            if cycle
        ],
    )
    assert_same_rows(
        find_cycle_members(nodes_df),
        [
            (
                site_id,
                n,
                min(cycle),
                len(cycle),
                len(cycle) - 1 - cycle.index(min(cycle)),
            )
            for (site_id, n), (_, _, cycle) in expected.items()
            if cycle and cycle[0] == n
        ],
    )


def test_transitive_closure_with_multiple_links_per_node(spark, dice):
    links = {(1, n, n + 1) for n in range(40)}
    links |= {
        (dice.randrange(2, 5), dice.randrange(20), dice.randrange(20))
        for _ in range(70)
    }
    pairs = set(links)
    while (
        new_pairs := {
            (s, a, d) for s, a, b in pairs for t, c, d in links if (s, b) == (t, c)
        }
        - pairs
    ):
        pairs |= new_pairs
    assert_same_rows(
        transitive_closure(spark.createDataFrame(list(links), LINKS_SCHEMA)),
        list(pairs),
    )


@pytest.mark.parametrize("iterations", [1, 2, 13])
def test_post_scores_match_pagerank_when_nodes_are_split(
    spark, dice, monkeypatch, iterations
):
    monkeypatch.setattr(centrality, "LINKS_PER_SLICE", 2)
    links = {
        (
            dice.randrange(2),
            dice.choice(["category", "post_tag"]),
            dice.choice([1, 1, 1, 2, 3]),
            n,
        )
        for n in dice.choices(range(30), k=120)
    }
    adjacency = defaultdict(list)
    for site_id, taxonomy, term_id, post_id in links:
        adjacency[site_id, post_id].append((site_id, taxonomy, term_id))
        adjacency[site_id, taxonomy, term_id].append((site_id, post_id))
    scores = dict.fromkeys(adjacency, 1.0)
    for _ in range(iterations):
        scores = {
            node: 0.15
            + 0.85
            * sum(
                scores[neighbour] / len(adjacency[neighbour])
                for neighbour in neighbours
            )
            for node, neighbours in adjacency.items()
        }

    scores_df = centrality.compute_post_scores(
        spark.createDataFrame(list(links), TERM_POSTS_SCHEMA), iterations
    )
    assert {
        (row.site_id, row.post_id): row.score for row in scores_df.collect()
    } == pytest.approx(
        {node: score for node, score in scores.items() if len(node) == 2}
    )


@pytest.mark.parametrize("min_overlap", [0.5, 0.8, 1.0])
def test_finds_all_pairs_meeting_jaccard_threshold(spark, dice, min_overlap):
    listings, posts = {}, set()
    for term_id in range(120):
        sampled_posts = set(
            dice.sample(range(40), dice.choice([2, 3, 4, 5, 9, 10, 20]))
        )
        posts = dice.choice(
            [sampled_posts, posts, posts ^ {dice.randrange(40)}, posts | {0}]
        )
        listings[dice.choice(["category", "post_tag"]), term_id] = posts
    expected = [
        (
            1,
            *a,
            *b,
            len(posts_a & posts_b),
            len(posts_a & posts_b) / len(posts_a | posts_b),
        )
        for (a, posts_a), (b, posts_b) in combinations(sorted(listings.items()), 2)
        if min(len(posts_a), len(posts_b)) >= 3
        and len(posts_a & posts_b) / len(posts_a | posts_b) >= min_overlap
    ]
    rows = [
        (1, *listing, post_id)
        for listing, posts in listings.items()
        for post_id in posts
    ]
    rows += [(2, "category", 1, post_id) for post_id in max(listings.values(), key=len)]
    assert_same_rows(
        find_overlapping_pairs(
            spark.createDataFrame(rows, TERM_POSTS_SCHEMA), min_overlap, 3
        ),
        expected,
    )
