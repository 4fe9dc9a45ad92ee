"""The tree of conversation beginnings, and what storing each shared beginning once would save.

A node stands for the conversations that begin with the same turns. An Euler tour enters every node
before its subtree and leaves it afterwards. Its arcs form a linked list; summed along that list,
the values between a node's two arcs are those of its subtree. Neither a conversation nor the
children of a node are ever gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnledger.llm.list_ranking import TASK_ELEMENTS, sums_to_end
from learnledger.operators.ranking import running_sums
from learnledger.session import shared_dir

ROOT = 0
NAME = "decimal(38,0)"
WORD = r"[^\x20\x09-\x0D]+"


def _named_beginnings(turns: DataFrame) -> DataFrame:
    """One row per turn: its ``depth`` and a 128-bit name for the turns up to it, and up to the one before.

    A name is the sum of hashes of each turn with its depth, so it can be summed up in parts.
    """
    said = [F.coalesce(c, F.lit("")) for c in ("role", "text")]
    hashed = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.regexp_count(said[1], F.lit(WORD)).cast("long").alias("words"),
        *[F.xxhash64(F.lit(lane), *said).alias(f"said_{lane}") for lane in (1, 2)])
    placed = running_sums(hashed, ["conv_id"], ["turn", "said_1", "said_2"], {"depth": F.lit(1)})
    own = {f"own_{lane}": F.xxhash64(f"said_{lane}", "depth").cast("decimal(20,0)") for lane in (1, 2)}
    placed = placed.select("conv_id", "depth", "words", *[value.alias(name) for name, value in own.items()])
    names = running_sums(placed, ["conv_id"], ["depth"], {"name_1": F.col("own_1"), "name_2": F.col("own_2")})
    return names.select("conv_id", "depth", "words", *[F.col(f"name_{lane}").cast(NAME).alias(f"name_{lane}") for lane in (1, 2)],
                        *[(F.col(f"name_{lane}") - F.col(f"own_{lane}")).cast(NAME).alias(f"before_{lane}") for lane in (1, 2)])


def _numbered_nodes(beginnings: DataFrame, root_conv_id: int | None) -> DataFrame:
    """Every node below the root with its number and its parent."""
    nodes = beginnings.groupBy("depth", "name_1", "name_2").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.max("words").alias("words"),
        F.max("before_1").alias("before_1"), F.max("before_2").alias("before_2")) \
        .withColumn("node", F.monotonically_increasing_id() + ROOT + 1).checkpoint()
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("name_1").alias("before_1"),
                           F.col("name_2").alias("before_2"), F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.where("depth > 1").join(parents, ["depth", "before_1", "before_2"]).unionByName(nodes.where("depth = 1").select(
        "*", F.lit(ROOT).cast("long").alias("parent"), F.lit(root_conv_id).cast("long").alias("parent_conv_id")))


def _tour(nodes: DataFrame) -> DataFrame:
    """The arcs of the Euler tour: 2 n enters node n and 2 n + 1 leaves it.

    After entering a node comes its first child, after leaving it its next sibling; where there is
    none, the node or its parent is left.
    """
    def arc(number: Column, place: Column, of: Column, otherwise: Column, entering: bool) -> Column:
        saved = (F.col("n_convs") - 1) * F.col("words") if entering else F.lit(0)
        return F.struct(number.alias("item"), of.alias("parent"), place.alias("place"), otherwise.alias("otherwise"),
                        F.lit(entering).alias("entering"), saved.cast("long").alias("saved"))

    node, parent = F.col("node"), F.col("parent")
    arcs = nodes.select(F.inline(F.array(
        arc(node * 2, F.lit(1).cast("long"), node, node * 2 + 1, True),
        arc(node * 2 + 1, F.col("place") + 1, parent, parent * 2 + 1, False))))
    children = nodes.where("parent is not null").select("parent", "place", F.col("node").alias("child"))
    found = F.col("child").isNotNull()
    return arcs.join(children, ["parent", "place"], "left").select(
        "item", F.coalesce(F.col("child") * 2, "otherwise").alias("next"), "saved",
        (F.col("entering") & ~found).cast("long").alias("leaves"))


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None,
                      task_elements: int = TASK_ELEMENTS) -> tuple[DataFrame, DataFrame]:
    """The nodes of the tree, and the node at which each conversation ends.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations`` may name further
    ``conv_id`` that have no turns. A node is known by its ``depth`` and ``conv_id``, the smallest
    conversation that begins with its turns. Further columns of the nodes: ``parent_conv_id`` (null
    for the root, whose depth is 0), ``n_convs``, ``n_children``, ``n_leaves`` and ``saved_tokens``. The
    latter sums, over the subtree, the words of each node's last turn that need not be stored again.
    The second result has ``conv_id``, ``depth`` and ``node_conv_id``.

    Turns are ordered by number, null first; those that repeat a number follow in a fixed order.
    A null role or text counts as empty. Turns without a conversation are ignored, and so are
    further columns. Without any conversation both results are empty.
    """
    shared_dir(turns.sparkSession)
    beginnings = _named_beginnings(turns).checkpoint()
    last = beginnings.groupBy("conv_id").agg(F.max("depth").alias("depth"))
    ids = beginnings.select("conv_id") if conversations is None else beginnings.select("conv_id").unionByName(
        conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")))
    everyone = ids.distinct().join(last, "conv_id", "left").select("conv_id", F.coalesce("depth", F.lit(0)).alias("depth")).checkpoint()
    first, count = everyone.agg(F.min("conv_id"), F.count(F.lit(1))).first()
    root = turns.sparkSession.createDataFrame(
        [(ROOT, first, 0, count, 0)] if count else [], "node long, conv_id long, depth long, n_convs long, words long")
    columns = ["node", "parent", "parent_conv_id", "conv_id", "depth", "n_convs", "words", "name_1", "name_2"]
    placed = running_sums(_numbered_nodes(beginnings, first).select(*columns), ["parent"], ["conv_id"], {
        "place": F.lit(1).cast("long")}).unionByName(root, allowMissingColumns=True).checkpoint()

    sums = sums_to_end(_tour(placed), ["saved", "leaves"], task_elements)
    inside = [F.sum(F.when(F.col("item") % 2 == 0, F.col(c)).otherwise(-F.col(c))).alias(c) for c in ("saved", "leaves")]
    subtrees = sums.groupBy(F.shiftright("item", 1).alias("node")).agg(*inside)
    children = placed.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = placed.join(subtrees, "node").join(children, "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"))

    named = placed.select("depth", "name_1", "name_2", F.col("conv_id").alias("node_conv_id"))
    ends = everyone.join(beginnings.select("conv_id", "depth", "name_1", "name_2"), ["conv_id", "depth"]) \
        .join(named, ["depth", "name_1", "name_2"]).select("conv_id", "depth", "node_conv_id")
    turnless = everyone.where("depth = 0").select("conv_id", "depth", F.lit(first).cast("long").alias("node_conv_id"))
    return nodes, ends.unionByName(turnless)
