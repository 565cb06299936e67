"""Conversations of any known layout as training text with a loss mask.

The nested field names of a table are hashed, and the hash selects how its
fields become turns of a role and a text.  The text marks each turn; marks
inside a text are escaped, so the turns can be read back exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

LEARNED_ROLE = "assistant"
END = "\n</turn>\n"
#: A mark inside a text, with the backslashes before it.
MARK = r"\\*+(?:<turn |</turn>)"


def field_paths(kind: DataType, at: str = "") -> list[str]:
    """Names of all innermost fields, such as messages[].role."""
    if isinstance(kind, StructType):
        return [p for f in kind.fields for p in field_paths(f.dataType, f"{at}.{f.name}" if at else f.name)]
    if isinstance(kind, ArrayType):
        return field_paths(kind.elementType, f"{at}[]")
    return [at]


def fingerprint(paths: list[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


def _turn(role: Column | str, text: Column | str) -> Column:
    role = F.lit(role) if isinstance(role, str) else role.cast("string")
    text = F.col(text) if isinstance(text, str) else text
    return F.struct(F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text.cast("string"), F.lit("")).alias("text"))


def _fixed(*turns: tuple[str, str]) -> Callable[[DataFrame], DataFrame]:
    """One column for each turn."""
    return lambda rows: rows.select("conv_id", F.array(*[_turn(r, t) for r, t in turns]).alias("turns"))


def _listed(items: str, role: str, text: str, roles: dict[str, str] | None = None) -> Callable[[DataFrame], DataFrame]:
    """A list of messages; roles has the usual names of roles that the layout calls otherwise."""
    def usual(said: Column) -> Column:
        return F.coalesce(*[F.when(said == own, F.lit(name)) for own, name in (roles or {}).items()], said)

    turns = lambda: F.transform(items, lambda m: _turn(usual(m[role]), m[text]))
    return lambda rows: rows.select("conv_id", F.coalesce(turns(), F.array().cast("array<struct<role:string,text:string>>")).alias("turns"))


def _by_row(rows: DataFrame) -> DataFrame:
    """A row for each turn; equal turn numbers are ordered by role and text, null ones come first."""
    ordered = F.sort_array(F.collect_list(F.struct("turn", _turn(F.col("role"), "text").alias("said"))))
    return rows.groupBy("conv_id").agg(F.transform(ordered, lambda t: t["said"]).alias("turns"))


def _instruction(rows: DataFrame) -> DataFrame:
    """An instruction with input that may be missing, and its answer."""
    asked = F.concat_ws("\n\n", "instruction", F.when(F.col("input") != "", F.col("input")))
    return rows.select("conv_id", F.array(_turn("user", asked), _turn("assistant", "output")).alias("turns"))


#: Field names of each known layout, besides conv_id, and how they become turns.
LAYOUTS: list[tuple[list[str], Callable[[DataFrame], DataFrame]]] = [
    (["turn", "role", "text"], _by_row),
    (["messages[].role", "messages[].content"], _listed("messages", "role", "content")),
    (["conversations[].from", "conversations[].value"], _listed("conversations", "from", "value", {"human": "user", "gpt": "assistant"})),
    (["prompt", "response"], _fixed(("user", "prompt"), ("assistant", "response"))),
    (["system", "prompt", "response"], _fixed(("system", "system"), ("user", "prompt"), ("assistant", "response"))),
    (["instruction", "input", "output"], _instruction),
    (["instruction", "output"], _fixed(("user", "instruction"), ("assistant", "output"))),
]
MAPPINGS = {fingerprint(paths): mapping for paths, mapping in LAYOUTS}


def canonical_turns(records: DataFrame) -> DataFrame:
    """conv_id and turns (an array of role and text) from a table of any known layout.

    A layout fits if the table has all of its fields.  Of several, the one with
    the most fields is taken, and the first of LAYOUTS if they have equally
    many; all other fields are ignored.  Null roles and texts count as empty.
    An unknown layout raises a ValueError that names the table's fields.
    """
    present = field_paths(records.schema)
    fitting = [paths for paths, _ in LAYOUTS if set(paths) <= set(present)]
    if not fitting:
        raise ValueError(f"no known conversation layout has its fields among {sorted(present)}")
    return MAPPINGS[fingerprint(max(fitting, key=len))](records)


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"(?<!\\)({MARK})", r"\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"(?<!\\)\\({MARK})", "$1")


def format_conversations(turns: DataFrame, learned_role: str = LEARNED_ROLE) -> DataFrame:
    """conv_id, formatted, and loss_spans: start and length, in characters, of what the model learns to say.

    A turn reads `<turn ROLE>`, its text and `</turn>`, on lines of their own;
    the role is URL-encoded.
    """
    parts = turns.select("conv_id", F.transform("turns", lambda t: F.struct(
        F.concat(F.lit("<turn "), F.url_encode(t["role"]), F.lit(">\n")).alias("head"), escape(t["text"]).alias("body"),
        (t["role"] == learned_role).alias("learned"))).alias("parts"))
    none = F.array().cast("array<struct<start:int,length:int>>")

    def add(state: Column, part: Column) -> Column:
        start, n = state["at"] + F.length(part["head"]), F.length(part["body"])
        span = F.array(F.struct(start.alias("start"), n.alias("length")))
        return F.struct((start + n + len(END)).alias("at"),
                        F.when(part["learned"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    return parts.select(
        "conv_id", F.array_join(F.transform("parts", lambda p: F.concat(p["head"], p["body"], F.lit(END))), "").alias("formatted"),
        F.aggregate("parts", F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda s: s["spans"]).alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation."""
    pieces = F.split(formatted, END)
    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), lambda p: F.struct(
        F.url_decode(F.regexp_extract(p, r"^<turn ([^>]*)>\n", 1)).alias("role"),
        unescape(F.substring(p, F.instr(p, ">\n") + 2, F.length(p))).alias("text")))


def read_learned(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, in order."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["length"]))), "")


def conversation_digest(formatted: DataFrame) -> DataFrame:
    """What a formatted table holds, read back from it: turn counts, lengths and SHA-256 digests."""
    back = formatted.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
                            read_learned(F.col("formatted"), F.col("loss_spans")).alias("learned"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                       F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
