"""Reply trees as training conversations.

A tree of messages holds one conversation per leaf: the path from the root down to it.
Paths are enumerated by self-joins that double their reach: each message first points to
its parent, then to the message two up, four up and so on. Branches are ranked by the
mean score of their messages, and each chosen path becomes one text with turn marks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterwatch.llm.storage import stored

START, END = "<|im_start|>", "<|im_end|>"


def escape(text: Column) -> Column:
    """The text without control strings: '<|' gets a backslash inside, '<\\|' one more, and so on."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Takes back what `escape` did."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _escape_role(role: Column) -> Column:
    """A role in one line and without control strings."""
    for plain, coded in (("%", "%25"), ("\n", "%0A"), ("<", "%3C")):
        role = F.replace(role, F.lit(plain), F.lit(coded))
    return role


def _unescape_role(role: Column) -> Column:
    for plain, coded in (("<", "%3C"), ("\n", "%0A"), ("%", "%25")):
        role = F.replace(role, F.lit(coded), F.lit(plain))
    return role


def branches(messages: DataFrame, best: int = 1) -> DataFrame:
    """The messages on the `best` highest-ranked root-to-leaf paths of each tree.

    `messages` has tree, id, parent and score; ids are unique within a tree. Gives tree,
    leaf, id and `up` (steps from the leaf). A message whose parent is null or missing is
    a root. Messages that lead into a loop of parents belong to no path. A missing score
    counts as 0; of equal branches the smaller leaf ranks first.
    """
    nodes = messages.select("tree", "id", "parent", F.coalesce("score", F.lit(0.0)).alias("score"))
    known = nodes.select("tree", F.col("id").alias("parent"))
    linked = nodes.join(known.withColumn("found", F.lit(True)), ["tree", "parent"], "left")
    # far: the message 2^k steps up, null above the root; total and steps: over the messages passed so far.
    reach = stored(linked.select(
        "tree", "id", F.when(F.col("found"), F.col("parent")).alias("far"),
        F.col("score").alias("total"), F.lit(1).cast("long").alias("steps"),
    ), "reach")
    leaves = nodes.join(nodes.select("tree", F.col("parent").alias("id")).where("id is not null").distinct(), ["tree", "id"], "left_anti")
    levels, open_before = [reach], None
    while True:
        still_open = reach.where("far is not null").count()
        # No path ended within the last step, so none that is still open ever will.
        if still_open in (0, open_before):
            break
        open_before = still_open
        next_up = reach.select(
            "tree", F.col("id").alias("far"), F.col("far").alias("farther"),
            F.col("total").alias("more"), F.col("steps").alias("more_steps"),
        )
        reach = stored(reach.join(next_up, ["tree", "far"], "left").select(
            "tree", "id", F.col("farther").alias("far"),
            (F.col("total") + F.coalesce("more", F.lit(0.0))).alias("total"),
            (F.col("steps") + F.coalesce("more_steps", F.lit(0))).alias("steps"),
        ), "reach")
        levels.append(reach)
    ranked = Window.partitionBy("tree").orderBy(F.desc(F.col("total") / F.col("steps")), "id")
    chosen = (
        reach.where("far is null").join(leaves.select("tree", "id"), ["tree", "id"], "left_semi")
        .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= best)
    )
    paths = stored(chosen.select("tree", F.col("id").alias("leaf"), "id", F.lit(0).cast("long").alias("up")), "paths")
    for k in reversed(range(len(levels) - 1)):
        jump = levels[k].where("far is not null").select("tree", "id", "far")
        further = paths.join(jump, ["tree", "id"]).select("tree", "leaf", F.col("far").alias("id"), F.col("up") + F.lit(1 << k))
        # Written each time: the plan would otherwise double with every step.
        paths = stored(paths.union(further), "paths")
    return paths


def format_paths(paths: DataFrame, messages: DataFrame) -> DataFrame:
    """One row per path: tree, leaf and `pieces`, whose texts in order are the formatted conversation.

    A piece has `loss` set where it is an assistant's text, so the loss mask follows the
    pieces. `messages` has tree, id, role and text; missing roles and texts are empty.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    piece = lambda words, loss: F.struct(words.alias("text"), loss.alias("loss"))
    turn = F.array(
        piece(F.concat(F.lit(START), _escape_role(role), F.lit("\n")), F.lit(False)),
        piece(escape(text), role == "assistant"),
        piece(F.lit(END + "\n"), F.lit(False)),
    )
    return (
        paths.join(messages.select("tree", "id", turn.alias("turn")), ["tree", "id"])
        .groupBy("tree", "leaf").agg(F.sort_array(F.collect_list(F.struct((-F.col("up")).alias("nth"), "turn"))).alias("turns"))
        .select("tree", "leaf", F.flatten(F.col("turns.turn")).alias("pieces"))
    )


def formatted(pieces: Column) -> Column:
    """The conversation as one text."""
    return F.array_join(pieces["text"], "")


def read_turns(conversation: Column) -> Column:
    """The turns of a formatted conversation, as an array of role and text."""
    parts = F.filter(F.split(conversation, r"<\|im_start\|>"), lambda part: part != "")
    cut = lambda part: F.instr(part, "\n")
    return F.transform(parts, lambda part: F.struct(
        _unescape_role(F.substring_index(part, "\n", 1)).alias("role"),
        unescape(part.substr(cut(part) + 1, F.length(part) - cut(part) - len(END) - 1)).alias("text"),
    ))


def chains(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn") -> DataFrame:
    """Plain conversations as trees of one branch each: every row replies to the one before.

    Rows are ordered by turn, a missing turn first; rows of one turn by role and text.
    Repeated rows are turns of their own.
    """
    ordered = Window.partitionBy("tree").orderBy("turn", "role", "text")
    return (
        turns.select(F.col(f"`{conversation}`").alias("tree"), F.col(f"`{turn}`").alias("turn"), "role", "text")
        .withColumn("id", F.row_number().over(ordered))
        .select("tree", "id", F.when(F.col("id") > 1, F.col("id") - 1).alias("parent"), F.lit(0.0).alias("score"), "role", "text")
    )
