"""Chat records from every speaker's point of view.

A dialogue between several parties trains a model once for each of them: the
speaker in question becomes the assistant, all others are users known by name, and
only what the speaker says is marked for training.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as sf

from reelscope.llm.tables import MOST_HOT, saved


def _escaped(text: Column) -> Column:
    """Text in which '<|' cannot be taken for a marker: one backslash is added
    between '<' and '|', also where there are some, so it can be undone."""
    return sf.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def _rendered(message: Column) -> Column:
    """Header and body of a message; the body ends with the end marker."""
    name = sf.when(message["name"].isNull(), "").otherwise(sf.concat(sf.lit(" "), _escaped(message["name"])))
    head = sf.concat(sf.lit("<|"), message["role"], sf.lit("|>"), name, sf.lit("\n"))
    return sf.struct(head.alias("head"), sf.concat(_escaped(message["content"]), sf.lit("<|end|>\n")).alias("body"), message["train"].alias("train"))


def _pieces(said: DataFrame, most: int) -> DataFrame:
    """``said`` (conversation, part, said) with each part cut into pieces of ``most``
    messages in order, gathered in arrays.

    Parts of very many messages are first sorted into slices over all tasks, and
    only the slices' sizes are added up along the part."""

    def gathered(numbered: DataFrame) -> DataFrame:
        piece = sf.floor((sf.col("number") - 1) / most).cast("long").alias("piece")
        return (
            numbered.select("conversation", "part", piece, "said")
            .groupBy("conversation", "part", "piece")
            .agg(sf.array_sort(sf.collect_list("said")).alias("said"))
        )

    counted = saved(said.groupBy("conversation", "part").agg(sf.count("*").alias("rows")))
    total = counted.agg(sf.sum("rows")).first()[0] or 0
    large = counted.where(sf.col("rows") > max(16 * most, total / MOST_HOT)).select(
        sf.col("conversation").alias("named"), sf.col("part").alias("large")
    )
    same = sf.col("conversation").eqNullSafe(sf.col("named")) & (sf.col("part") == sf.col("large"))
    within = Window.partitionBy("conversation", "part").orderBy("said")
    small = gathered(said.join(sf.broadcast(large), same, "left_anti").withColumn("number", sf.row_number().over(within)))
    if large.isEmpty():
        return small

    # the row's id spreads equal messages over slices too
    sliced = saved(
        said.join(sf.broadcast(large), same, "left_semi")
        .withColumn("id", sf.monotonically_increasing_id())
        .repartitionByRange("conversation", "part", "said", "id")
        .withColumn("slice", sf.spark_partition_id())
    )
    along = Window.partitionBy("conversation", "part").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = (
        sliced.groupBy("conversation", "part", "slice")
        .agg(sf.count("*").alias("rows"))
        .select(
            sf.col("conversation").alias("named"),
            sf.col("part").alias("large"),
            sf.col("slice").alias("of"),
            sf.coalesce(sf.sum("rows").over(along), sf.lit(0)).alias("before"),
        )
    )
    inside = Window.partitionBy("conversation", "part", "slice").orderBy("said", "id")
    numbered = (
        sliced.withColumn("inside", sf.row_number().over(inside))
        .join(sf.broadcast(slices), same & (sf.col("slice") == sf.col("of")))
        .withColumn("number", sf.col("before") + sf.col("inside"))
    )
    return small.unionByName(gathered(numbered))


def perspectives(
    turns: DataFrame,
    conversation_col: str = "conv_id",
    turn_col: str = "turn",
    speaker_col: str = "role",
    text_col: str = "text",
    system: str = "system",
    turns_in_part: int | None = 256,
) -> DataFrame:
    """One record for each conversation, part of it and speaker in that part: ``conversation_col``,
    ``speaker``, ``part``, ``piece``, ``messages`` (role, name, content, train), ``text`` (the
    rendered dialogue) and ``spans`` (start and length of the characters in
    ``text`` to train on: the speaker's words and the marker that ends them).

    Messages are in the order of their turns; repeated turns follow each other by
    speaker and text.  ``system`` messages stay what they are and take no part in
    the rotation.  A message without a speaker comes from an unnamed user, one
    without text is empty, and rows without a conversation form one.

    A conversation may be of any length: it is cut into parts at every
    ``turns_in_part``-th turn number, and a part with more messages than that, as
    turns may repeat or be null, into pieces of so many.  A speaker has no record of
    a piece without a message of theirs, from which there is nothing to learn, so
    the output grows with the messages and not with speakers times messages.  No
    more than a piece is gathered.  With ``turns_in_part`` None each record holds
    the whole dialogue, which must then fit in a task's memory.
    """
    in_part = sf.floor(sf.coalesce(sf.col(turn_col), sf.lit(0)) / turns_in_part) if turns_in_part else sf.lit(0)
    said = turns.select(
        sf.col(conversation_col).alias("conversation"),
        in_part.cast("long").alias("part"),
        sf.struct(
            sf.col(turn_col).alias("turn"), sf.col(speaker_col).alias("speaker"), sf.coalesce(text_col, sf.lit("")).alias("content")
        ).alias("said"),
    )
    if turns_in_part:
        parts = _pieces(said, turns_in_part)
    else:
        whole = said.groupBy("conversation", "part").agg(sf.array_sort(sf.collect_list("said")).alias("said"))
        parts = whole.withColumn("piece", sf.lit(0).cast("long"))
    speakers = sf.array_distinct(sf.filter(sf.col("said")["speaker"], lambda speaker: speaker != system))

    def seen(message: Column) -> Column:
        speaker = message["speaker"]
        own = speaker.eqNullSafe(sf.col("speaker"))
        role = sf.when(own, "assistant").when(speaker == system, system).otherwise("user")
        return sf.struct(
            role.alias("role"),
            sf.when(~own & ~speaker.eqNullSafe(sf.lit(system)), speaker).alias("name"),
            message["content"].alias("content"),
            own.alias("train"),
        )

    def add_span(done: Column, piece: Column) -> Column:
        start = done["length"] + sf.length(piece["head"])
        span = sf.struct(start.alias("start"), sf.length(piece["body"]).alias("length"))
        return sf.struct(
            (start + sf.length(piece["body"])).alias("length"),
            sf.when(piece["train"], sf.concat(done["spans"], sf.array(span))).otherwise(done["spans"]).alias("spans"),
        )

    nothing = sf.struct(sf.lit(0).alias("length"), sf.expr("cast(array() as array<struct<start: int, length: int>>)").alias("spans"))
    return (
        parts.withColumn("speaker", sf.explode(speakers))
        .select("conversation", "speaker", "part", "piece", sf.transform("said", seen).alias("messages"))
        .withColumn("pieces", sf.transform("messages", _rendered))
        .select(
            sf.col("conversation").alias(conversation_col),
            "speaker",
            "part",
            "piece",
            "messages",
            sf.array_join(sf.transform("pieces", lambda p: sf.concat(p["head"], p["body"])), "").alias("text"),
            sf.aggregate("pieces", nothing, add_span)["spans"].alias("spans"),
        )
    )
