"""Chat formatting: records of many layouts become canonical turns, and turns one training text with a loss mask.

Everything is column expressions.

* ``canonical_turns`` fingerprints the layout of each record: the nested paths
  of the fields it fills, hashed. The fingerprint selects a declarative
  mapping from those fields to ``(role, text)`` turns.
* ``format_turns`` writes turns in a template and marks what a model learns.
* ``parse_turns`` reads them back.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

TURN = "array<struct<role:string,text:string>>"


@dataclass(frozen=True)
class Layout:
    """How one record layout maps to turns.

    ``turns`` lists ``(role, path)`` in order, or names one array of messages
    as ``(path of the role, path of the text)`` with ``[]`` after the array.
    Fields in ``optional`` may be missing.
    """

    name: str
    turns: tuple[tuple[str, str], ...]
    optional: tuple[str, ...] = ()

    @property
    def paths(self) -> tuple[str, ...]:
        return tuple(path for role, text in self.turns for path in ((role, text) if "[]" in role else (text,)))


LAYOUTS = (
    Layout("messages", (("messages[].role", "messages[].content"),)),
    Layout("message texts", (("messages[].role", "messages[].text"),)),
    Layout("conversations", (("conversations[].from", "conversations[].value"),)),
    Layout("instruction", (("system", "system"), ("user", "instruction"), ("user", "input"), ("assistant", "output")), ("system", "input")),
    Layout("prompt and response", (("system", "system_prompt"), ("user", "prompt"), ("assistant", "response")), ("system_prompt",)),
    Layout("prompt and completion", (("user", "prompt"), ("assistant", "completion"))),
    Layout("question and answer", (("user", "question"), ("assistant", "answer"))),
)
# Names that layouts use for the three roles.
ROLE_NAMES = {"human": "user", "prompter": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def field_paths(kind: DataType, prefix: str = "") -> list[str]:
    """Nested paths of all leaf fields; elements of an array are marked ``[]``."""
    if isinstance(kind, ArrayType):
        return field_paths(kind.elementType, f"{prefix}[]")
    if isinstance(kind, StructType):
        return [p for f in kind.fields for p in field_paths(f.dataType, f"{prefix}.{f.name}" if prefix else f.name)]
    return [prefix]


def _quoted(path: str) -> Column:
    return F.col(".".join(f"`{name}`" for name in path.split(".")))


def _filled(path: str) -> Column:
    """Whether the record has this field: not NULL, or for messages an array that is not NULL."""
    return _quoted(path.split("[]")[0]).isNotNull()


def _fingerprint(paths: list[str]) -> Column:
    return F.xxhash64(F.concat_ws("\n", *[F.lit(p) for p in sorted(paths)]))


def _messages(role_path: str, text_path: str) -> Column:
    array, role = role_path.split("[].")
    text = text_path.split("[].")[1]
    names = F.create_map(*[F.lit(x) for pair in ROLE_NAMES.items() for x in pair])
    return F.transform(
        _quoted(array),
        lambda m: F.struct(F.coalesce(names[m[role]], m[role]).alias("role"), m[text].alias("text")),
    )


def canonical_turns(records: DataFrame) -> DataFrame:
    """Adds ``layout`` and ``turns`` (array of role and text) to records of known layouts.

    A table may hold one layout or a mixture, with the fields of the others
    NULL. Fields that no layout knows are ignored. A record whose filled
    fields match no layout gets NULL in both columns, so it can be counted and
    its layout added; an empty array of messages gives no turns. Existing
    columns of these two names are replaced.
    """
    there = set(field_paths(records.schema))
    known = sorted({p for layout in LAYOUTS for p in layout.paths} & there)
    present = F.xxhash64(F.concat_ws("\n", *[F.when(_filled(p), F.lit(p)) for p in known])) if known else F.lit(None).cast("long")
    choices = []
    for layout in LAYOUTS:
        for missing in (m for n in range(len(layout.optional) + 1) for m in combinations(layout.optional, n)):
            paths = [p for p in layout.paths if p not in missing]
            if there.issuperset(paths):
                (role, text), *more = layout.turns
                if "[]" in role:
                    turns = _messages(role, text)
                else:
                    turns = F.array(*[F.struct(F.lit(r).alias("role"), _quoted(p).cast("string").alias("text")) for r, p in layout.turns if p not in missing])
                choices.append((_fingerprint(paths), layout.name, turns.cast(TURN)))
    layout, turns = F.lit(None).cast("string"), F.lit(None).cast(TURN)
    for fingerprint, name, mapped in reversed(choices):
        chosen = present == fingerprint
        layout, turns = F.when(chosen, F.lit(name)).otherwise(layout), F.when(chosen, mapped).otherwise(turns)
    return records.withColumns({"layout": layout, "turns": turns})


# The template: a turn is START role line-break text END. Strings that chat models read as control tokens:
START, END = "<|im_start|>", "<|im_end|>"
_CONTROL = r"(?:(?<=<)(?=⁠*(?:\|im_start\|>|\|im_end\|>|\|endoftext\|>|/?s>|</?SYS>>))|(?<=\[)(?=⁠*/?INST\]))"
_ESCAPED = _CONTROL + r"⁠"


def escape(text: Column) -> Column:
    """Break control strings inside a text with a word joiner (U+2060) after their first character.

    A string that is broken already gets one more, so ``unescape`` restores
    every text exactly.
    """
    return F.regexp_replace(text, _CONTROL, "⁠")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, _ESCAPED, "")


def _role_line(role: Column) -> Column:
    """Roles stand on one line; a NULL role is an empty one."""
    return escape(F.replace(F.replace(F.coalesce(role, F.lit("")), F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _role_of(line: Column) -> Column:
    return F.replace(F.replace(unescape(line), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def format_turns(turns: Column) -> Column:
    """Template text of the turns in ``segments``: an array of ``text`` and ``loss``, in order.

    The segments joined are the training text; a model learns from those with
    ``loss``, the assistant texts. NULL texts count as empty.
    """

    def segments(turn: Column) -> Column:
        def segment(text: Column, loss: Column) -> Column:
            return F.struct(text.alias("text"), loss.alias("loss"))

        return F.array(
            segment(F.concat(F.lit(START), _role_line(turn["role"]), F.lit("\n")), F.lit(False)),
            segment(escape(F.coalesce(turn["text"], F.lit(""))), F.coalesce(turn["role"] == "assistant", F.lit(False))),
            segment(F.lit(f"{END}\n"), F.lit(False)),
        )

    return F.flatten(F.transform(turns, segments))


def training_text(segments: Column) -> Column:
    """The formatted text: all segments joined."""
    return F.array_join(segments["text"], "")


def parse_turns(text: Column) -> Column:
    """Turns read back from a formatted text."""
    pieces = F.filter(F.split(text, r"(?:^|(?<=\n))<\|im_start\|>"), lambda p: p != "")

    def turn(piece: Column) -> Column:
        body = F.regexp_extract(piece, r"(?s)^[^\n]*\n(.*)<\|im_end\|>\n\z", 1)
        return F.struct(_role_of(F.substring_index(piece, "\n", 1)).alias("role"), unescape(body).alias("text"))

    return F.transform(pieces, turn)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Formats ``(conv_id, turn, role, text)`` rows by conversation and digests what reads back.

    Returns ``conv_id, n_turns, turns_sha256`` (role, line break, text, line
    break per turn), ``loss_chars, loss_sha256`` (all text under the loss
    mask) and ``formatted_chars``. Turns are ordered by number, those without
    one first; rows that share a number, by role and text. Rows without
    conv_id form one conversation.
    """
    empty = F.lit("")
    rows = F.collect_list(F.struct("turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text")))
    messages = F.transform(F.sort_array(rows), lambda m: F.struct(m["role"].alias("role"), m["text"].alias("text")))
    records = conversations.groupBy("conv_id").agg(messages.alias("messages"))
    formatted = canonical_turns(records).select("conv_id", format_turns(F.col("turns")).alias("segments"))
    read = formatted.select("conv_id", "segments", training_text(F.col("segments")).alias("formatted"))
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
    read = read.select("conv_id", parse_turns(F.col("formatted")).alias("turns"), learned.alias("loss"), F.length("formatted").alias("formatted_chars"))
    joined = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(joined, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long").alias("formatted_chars"),
    )
