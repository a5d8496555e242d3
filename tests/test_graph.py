import random
from itertools import pairwise

from tests.builders import METRES, box, make_dataframe
from tests.comparison import assert_same_rows
from tractweave.functions.polygons import POLYGON_TYPE, geometry_hash
from tractweave.operators import graph
from tractweave.operators.contiguity import getis_ord, morans_i, shared_vertex_links

EDGE_SCHEMA = "src long, dst long"


def with_reverse_edges(edges: list[tuple]) -> list[tuple]:
    return edges + [(b, a) for a, b in edges]


def test_connected_components_merge_across_partitions(spark, many_partitions):
    ids = random.Random(1).sample(range(-(2**61), 2**61), 700)
    chain = ids[:300]
    star = ids[300:698]
    pair = ids[698:]
    edges = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star),
        tuple(pair),
        tuple(pair),
    ]
    nodes_by_component = {}
    for node, component in graph.connected_components(
        make_dataframe(spark, edges, EDGE_SCHEMA)
    ).collect():
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, [chain, star, pair])
    )
    assert all(component in nodes for component, nodes in nodes_by_component.items())


def test_empty_graph_has_no_components(spark):
    assert graph.connected_components(make_dataframe(spark, [], EDGE_SCHEMA)).isEmpty()


def test_values_propagate_one_hop_per_iteration(spark, monkeypatch):
    monkeypatch.setattr(graph, "_MAX_OPEN_LAYERS", 3)
    initial_values = {0: 2.0, 10: 8.0}
    nodes_df = make_dataframe(
        spark,
        [(node, initial_values.get(node)) for node in range(14)],
        "node long, value double",
    )
    edges_df = make_dataframe(
        spark, with_reverse_edges([*pairwise(range(11)), (11, 12)]), EDGE_SCHEMA
    )
    expected = [(node, 2.0, node) for node in range(5)] + [
        (node, 8.0, 10 - node) for node in range(6, 11)
    ]
    expected += [(5, 5.0, 5), (11, None, None), (12, None, None), (13, None, None)]
    assert_same_rows(
        graph.propagate_values(nodes_df, edges_df, "node", "value"), expected
    )


def test_spatial_statistics_are_null_when_undefined(spark):
    edges_df = make_dataframe(
        spark,
        with_reverse_edges([(0, 1), (1, 2), (2, 3), (3, 0)])
        + [(n, n) for n in range(4)],
        EDGE_SCHEMA,
    )
    schema = "outline long, flat double, board double, gone double"
    values_df = make_dataframe(
        spark, [(n, 0.1, float(n % 2), None) for n in range(4)], schema
    )
    expected = [("flat", 4, 8, None), ("board", 4, 8, -1.0), ("gone", 0, 0, None)]
    assert_same_rows(morans_i(values_df, edges_df, ["flat", "board", "gone"]), expected)
    assert_same_rows(
        getis_ord(values_df.select("outline", "flat"), edges_df, "flat"),
        [(n, 0.1, 2, None) for n in range(4)],
    )


def test_duplicate_polygons_are_not_joined_pairwise(spark):
    polygons_df = make_dataframe(
        spark,
        [(METRES, [[box(0, 0, 1, 1)]]), (METRES, [[box(1, 0, 2, 1)]])],
        f"crs string, geom {POLYGON_TYPE}",
    )
    duplicates_df = polygons_df.selectExpr(
        "*", "explode(sequence(1, 50000)) AS copy"
    ).withColumn("outline", geometry_hash("geom", "crs"))
    edges_df = shared_vertex_links(duplicates_df, "outline")
    assert sorted(edge.shared_vertices for edge in edges_df.collect()) == [2, 2, 4, 4]
    assert getis_ord(duplicates_df, edges_df, "copy").select(
        "n_neighbours"
    ).distinct().collect() == [(99_999,)]
