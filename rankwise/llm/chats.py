"""Format conversations as training texts of limited length, with a mask for the answers.

A conversation is cut into windows at turns.  Sums of the tokens of all earlier turns say where each turn lies, so
that windows can be dealt without walking through a conversation.  A window has

* the system turn that opens the conversation, in every window;
* history: as many whole turns before the window as fit into a limit;
* its own turns, new in this window.

Only the assistant's new turns are to be learned: each stands under the mask in one window.

A turn is written as ``<turn ROLE>``, its text and ``</turn>`` on lines of their own.  Where a text itself holds
``<turn`` or ``</turn``, a backslash goes before it and is taken away on reading.  Roles are URL-encoded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUDGET = 2048
HISTORY = 256
MARKUP_TOKENS = 6
BYTES_PER_TOKEN = 4
TURNS_PER_PART = 1024
_CONTROLS = ("<turn", "</turn")
_END = "\n</turn>\n"


def escaped(text: Column) -> Column:
    """The text with a backslash before every control string."""
    for control in _CONTROLS:
        text = F.replace(text, F.lit(control), F.lit("\\" + control))
    return text


def unescaped(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    for control in _CONTROLS:
        text = F.replace(text, F.lit("\\" + control), F.lit(control))
    return text


def _placed(turns: DataFrame, tokens: Column) -> DataFrame:
    """Each turn with the tokens ``before`` it, of the ``system`` turn and of the ``whole`` conversation.

    Long conversations are summed in parts, so that one of any length is spread over many tasks.
    """
    part = F.coalesce(F.expr(f"turn div {TURNS_PER_PART}"), F.lit(-2**63))
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"), (tokens + MARKUP_TOKENS).cast("long").alias("size")).withColumn("part", part)
    by_part = Window.partitionBy("c").orderBy("p")
    parts = rows.groupBy(F.col("conv_id").alias("c"), F.col("part").alias("p")).agg(
        F.sum("size").alias("total"), F.min(F.struct("turn", "role", "size")).alias("first"))
    opening = F.first("first").over(by_part)
    parts = parts.select("c", "p", (F.sum("total").over(by_part) - F.col("total")).alias("earlier"),
                         F.when(opening["role"] == "system", opening["size"]).otherwise(0).alias("system"),
                         F.sum("total").over(Window.partitionBy("c")).alias("whole"))
    within = Window.partitionBy("conv_id", "part").orderBy("turn", "role", "size", "text").rowsBetween(Window.unboundedPreceding, 0)
    placed = rows.withColumn("before", F.sum("size").over(within) - F.col("size"))
    same = F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("part") == F.col("p"))
    return placed.join(parts, same).withColumn("before", F.col("before") + F.col("earlier")).drop("c", "p", "part", "earlier")


def _dealt(placed: DataFrame, budget: int, history: int) -> DataFrame:
    """Each turn once for every window that holds it; ``fresh`` where it is new.

    New turns that start within the same half of the room go together; a turn longer than this half has a window of its own.
    """
    half = F.greatest(F.expr(f"({budget} - {history} - system) div 2"), F.lit(max(1, budget // 8)))
    rows = placed.withColumn("half", half).withColumn("opens", (F.col("before") == 0) & (F.col("system") > 0))
    rows = rows.withColumn("at", F.when(F.col("opens"), 0).otherwise(F.col("before") - F.col("system")))
    own = F.when(F.col("opens"), 0).otherwise(F.expr("at div half * 2") + (F.col("size") > F.col("half")).cast("int"))
    reach = F.when(F.col("opens"), F.col("whole")).otherwise(F.col("at") + history)
    rows = rows.withColumn("own", own).withColumn("reach", reach)
    starts = rows.groupBy(F.col("conv_id").alias("c"), F.col("own").alias("w")).agg(F.min("at").alias("start"))
    copies = rows.withColumn("window", F.explode(F.sequence("own", F.expr("reach div half * 2 + 1"))))
    fresh = F.col("window") == F.col("own")
    return (copies.join(starts, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("window") == F.col("w")))
            .where(fresh | F.col("opens") | (F.col("start") - F.col("at") <= history)).withColumn("fresh", fresh))


def format_conversations(turns: DataFrame, budget: int = BUDGET, history: int = HISTORY, tokens: Column | None = None) -> DataFrame:
    """Return ``conv_id, window, text, n_tokens, n_repeated, loss`` of ``conv_id, turn, role, text``.

    ``loss`` lists ``start, length`` of the characters to learn.  The first ``n_repeated`` turns of a window also
    stand in an earlier one.  ``window`` rises along the conversation but may skip numbers.

    ``tokens`` counts the tokens of a row's text (default: one for every four bytes); turns have six more for their markup.
    A window has more than ``budget`` tokens only if a single turn leaves too little room.  Null roles and texts count as empty.
    Turns go by number, null first; those with equal numbers by role, size and text; repeated rows are repeated turns.
    """
    if not 0 <= history < budget:
        raise ValueError(f"history must be at least 0 and below the budget of {budget}, got {history}")
    count = F.ceil(F.octet_length(F.coalesce("text", F.lit(""))) / BYTES_PER_TOKEN) if tokens is None else tokens
    head = F.concat(F.lit("<turn "), F.url_encode("role"), F.lit(">\n"))
    body = escaped(F.col("text"))
    rows = _dealt(_placed(turns, count), budget, history).select(
        "conv_id", "window", "before", "size", "fresh", (F.col("fresh") & (F.col("role") == "assistant")).alias("learned"),
        F.char_length(head).alias("head"), F.char_length(body).alias("length"), F.concat(head, body, F.lit(_END)).alias("piece"))
    so_far = Window.partitionBy("conv_id", "window").orderBy("before").rowsBetween(Window.unboundedPreceding, 0)
    start = F.sum(F.char_length("piece")).over(so_far) - F.col("length") - len(_END)
    windows = rows.withColumn("start", start).groupBy("conv_id", "window").agg(
        F.sort_array(F.collect_list(F.struct("before", "piece"))).alias("pieces"), F.sum("size").alias("n_tokens"),
        F.count_if(~F.col("fresh")).alias("n_repeated"),
        F.sort_array(F.collect_list(F.when(F.col("learned"), F.struct("start", F.col("length").cast("long").alias("length"))))).alias("loss"))
    return windows.select("conv_id", "window", F.array_join("pieces.piece", "").alias("text"), "n_tokens", "n_repeated", "loss")


def read_windows(windows: DataFrame) -> DataFrame:
    """Add to each window its new ``turns`` (array of ``role, text``) and the ``learned`` text, both read from its text."""
    def parsed(piece: Column) -> Column:
        head = F.substring_index(piece, ">\n", 1)
        return F.struct(F.url_decode(F.substr(head, F.lit(len("<turn ") + 1))).alias("role"),
                        unescaped(F.substr(piece, F.char_length(head) + len(">\n") + 1)).alias("text"))

    pieces = F.split("text", _END)  # the last one is what follows the last turn: nothing
    fresh = F.slice(pieces, F.col("n_repeated").cast("int") + 1, (F.size(pieces) - 1 - F.col("n_repeated")).cast("int"))
    learned = F.transform("loss", lambda span: unescaped(F.substr("text", (span["start"] + 1).cast("int"), span["length"].cast("int"))))
    return windows.withColumns({"turns": F.transform(fresh, parsed), "learned": F.array_join(learned, "")})


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back, and return checksums of the turns and of the learned text of each.

    A checksum needs the whole of its conversation in one place; the windows themselves do not.
    """
    spelled = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    read = read_windows(format_conversations(turns)).select(
        "conv_id", F.size("turns").alias("n"), F.char_length("text").alias("chars"), F.struct("window", spelled.alias("turns"), "learned").alias("part"))
    whole = read.groupBy("conv_id").agg(F.sum("n").alias("n_turns"), F.sum("chars").alias("formatted_chars"),
                                        F.sort_array(F.collect_list("part")).alias("parts"))
    learned = F.array_join("parts.learned", "")
    return whole.select("conv_id", "n_turns", F.sha2(F.array_join("parts.turns", ""), 256).alias("turns_sha256"),
                        F.char_length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"), "formatted_chars")
