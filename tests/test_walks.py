"""Link traversal cost scales with the number of unfinished paths."""

from tests.support import assert_same_rows
from waymark.operators import walks


def test_long_chain_is_not_joined_to_every_node(cluster_like, monkeypatch):
    def record_lookup_size(active_paths_df, lookup_df):
        lookup_sizes.append(lookup_df.count())
        return original_busy_nodes(active_paths_df, lookup_df)

    original_busy_nodes = walks._busy_nodes
    lookup_sizes = []
    monkeypatch.setattr(walks, "_busy_nodes", record_lookup_size)
    nodes_df = cluster_like.range(1000).selectExpr(
        "1L AS site_id", "id", "if(id < 10, id + 1, NULL) AS next_id", "1 AS n_met"
    )

    paths_df = walks.traverse_links(nodes_df, {"n_met": "n_met + ahead_n_met"})

    assert lookup_sizes == [10, 5]
    expected = [(n, max(11 - n, 1), "root") for n in range(1000)]
    assert_same_rows(paths_df.select("id", "n_met", "ending"), expected)
