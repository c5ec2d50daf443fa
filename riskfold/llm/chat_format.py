"""Conversations as training text, with a mask of what the model should learn to say.

A template is a plain dictionary. It names the control strings around each turn, the roles whose text
counts towards the loss, and which role may follow which: a finite-state machine whose state is the
last role. Everything is expressed in Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Control strings are built from ``<|`` and ``|>``. ``next_roles`` gives the roles that may follow each
#: state; "" is the state before the first turn. A conversation may end after the roles in ``last_roles``.
TEMPLATE = {
    "turn_end": "end",
    "loss_roles": ["assistant"],
    "next_roles": {
        "": ["system", "user"],
        "system": ["user"],
        "user": ["assistant"],
        "assistant": ["user", "tool"],
        "tool": ["assistant"],
    },
    "last_roles": ["assistant"],
}


def escape(text: Column) -> Column:
    """Make ``<|`` and ``|>`` in a text harmless: one backslash more between the two characters."""
    opened = F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")
    return F.regexp_replace(opened, r"\|(\\*)>", r"|$1\\>")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    closed = F.regexp_replace(text, r"\|(\\*)\\>", r"|$1>")
    return F.regexp_replace(closed, r"<(\\*)\\\|", r"<$1|")


def _followers(template: dict) -> Column:
    pairs = [x for role, after in template["next_roles"].items() for x in (F.lit(role), F.array(*map(F.lit, after)))]
    return F.create_map(*pairs)


def format_conversations(turns: DataFrame, template: dict = TEMPLATE) -> DataFrame:
    """One row per conv_id from rows of (conv_id, turn, role, text): conv_id, formatted, segments, turn_order_valid.

    ``segments`` are pieces of text with a loss flag, in order; ``formatted`` is all of them joined. NULL
    texts and roles count as empty. Turns are ordered by turn (NULL first), then role and text, so the
    result does not depend on the order of rows; repeated rows are repeated turns. A conversation whose
    roles break the template's order is formatted all the same and marked as not valid. Rows with a NULL
    conv_id form one conversation.
    """
    talks = turns.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")))).alias("turns")
    )
    followers = _followers(template)
    # The machine's state is the last role, or NULL once a turn was out of order.
    end_state = F.aggregate(
        "turns",
        F.lit(""),
        lambda state, turn: F.when(F.array_contains(F.try_element_at(followers, state), turn["role"]), turn["role"]),
    )
    piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    no = F.lit(False)
    pieces = F.flatten(
        F.transform(
            "turns",
            lambda turn: F.array(
                piece(F.concat(F.lit("<|"), escape(turn["role"]), F.lit("|>")), no),
                piece(escape(turn["text"]), turn["role"].isin(template["loss_roles"])),
                piece(F.lit(f"<|{template['turn_end']}|>"), no),
            ),
        )
    )
    return talks.select("conv_id", pieces.alias("segments"), F.coalesce(end_state.isin(template["last_roles"]), no).alias("turn_order_valid")).select(
        "conv_id", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"), "segments", "turn_order_valid"
    )


def parse_formatted(formatted: Column, template: dict = TEMPLATE) -> Column:
    """The turns of a formatted conversation: an array of (role, text)."""
    end = f"<|{template['turn_end']}|>"
    whole = F.filter(F.split(formatted, end.replace("|", r"\|"), -1), lambda turn: turn != "")

    def turn(text: Column) -> Column:
        # From the first character of the role, which may itself begin with ">".
        middle = F.locate("|>", text, 3)
        return F.struct(
            unescape(F.substring(text, F.lit(3), middle - 3)).alias("role"),
            unescape(F.substring(text, middle + 2, F.length(text))).alias("text"),
        )

    return F.transform(whole, turn)


def conversation_digests(formatted: DataFrame, template: dict = TEMPLATE) -> DataFrame:
    """Read formatted conversations back and fingerprint them, to compare a data set with its source.

    Returns conv_id, n_turns, turns_sha256 (over role, line break, text, line break of each turn),
    loss_chars and loss_sha256 (over all text under the loss mask, unescaped), formatted_chars and
    turn_order_valid.
    """
    joined = lambda parts: F.array_join(parts, "")
    learned = joined(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])))
    read = formatted.select(
        "conv_id", "turn_order_valid", F.length("formatted").cast("long").alias("formatted_chars"), parse_formatted(F.col("formatted"), template).alias("turns"), learned.alias("learned")
    )
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(joined(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
        "turn_order_valid",
    )
