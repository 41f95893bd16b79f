"""Connected components by iterative graph contraction."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groveline.llm.staging import materialise


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component``, given edges ``(a, b)`` with no self-loops.

    Each iteration labels every node with the lowest-ranked among itself and its neighbours, then
    contracts nodes that share a label. Iterations alternate between ranking by id, which collapses
    a star centred on its lowest id in one pass, and by a reseeded hash, which shrinks any path by
    a roughly constant fraction. Each component is identified by one of its node ids.
    """
    label_mappings = []
    for iteration in count():
        rank_template = f"xxhash64({iteration}, {{}})" if iteration % 2 else "{}"
        symmetric_edges_df = edges_df.selectExpr(
            "inline(array((a, b), (b AS a, a AS b)))"
        )
        min_neighbours_df = symmetric_edges_df.groupBy("a").agg(
            F.expr(f"min_by(b, {rank_template.format('b')}) AS b")
        )
        label_expr = f"if({rank_template.format('b')} < {rank_template.format('a')}, b, a) AS name"
        labels_df = materialise(min_neighbours_df.selectExpr("a AS node", label_expr))
        label_mappings.append(labels_df)
        relabelled_df = edges_df.join(labels_df.toDF("a", "x"), "a").join(
            labels_df.toDF("b", "y"), "b"
        )
        edges_df = relabelled_df.filter("x != y").selectExpr(
            "least(x, y) AS a", "greatest(x, y) AS b"
        )
        edges_df = materialise(edges_df.distinct())
        if edges_df.isEmpty():
            break

    components_df = label_mappings.pop().toDF("node", "component")
    while label_mappings:
        joined_df = label_mappings.pop().join(
            components_df.toDF("name", "component"), "name", "left"
        )
        components_df = joined_df.selectExpr(
            "node", "coalesce(component, name) AS component"
        )
    return components_df
