"""Chat records of many layouts, turned into canonical turns and formatted text for training.

A record's layout is known by its fingerprint, a hash of its nested field paths
without their values' types. Each fingerprint has a declarative mapping from paths to turns, so a new
layout needs a line in ``LAYOUTS`` and no code.

A formatted turn is marked by control strings. Where a text itself holds one, a
backslash goes after its first character, and one more where there already are some.
Texts can therefore be read back exactly, and never end a turn early.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm.common import read_table

START, END = "<|im_start|>", "<|im_end|>\n"
# What follows < or [ in a control string of common chat templates.
CONTROL = r"(\|im_start\|>|\|im_end\|>|/?s>|/?INST\])"
LEARNED = "assistant"
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant", "prompter": "user"}


@dataclass(frozen=True)
class Layout:
    """shape: the nested fields in alphabetical order. turns: (role, path of the text); a role that starts with $ is a path.

    With ``each``, the turns are taken from every element of that array.
    """

    shape: str
    turns: tuple[tuple[str, str], ...]
    each: str | None = None

    def read(self, item: Column) -> Column:
        """The turns of a record, or of one element of its array."""
        text = lambda path: F.coalesce(F.variant_get(item, path, "string"), F.lit(""))
        return F.array(*(F.struct((text(role) if role.startswith("$") else F.lit(role)).alias("role"), text(path).alias("text")) for role, path in self.turns))


LAYOUTS = (
    Layout("{role, text}", (("$.role", "$.text"),)),
    Layout("{content, role}", (("$.role", "$.content"),)),
    Layout("{messages: [{content, role}]}", (("$.role", "$.content"),), "$.messages"),
    Layout("{conversations: [{from, value}]}", (("$.from", "$.value"),), "$.conversations"),
    Layout("{completion, prompt}", (("user", "$.prompt"), ("assistant", "$.completion"))),
    Layout("{prompt, response}", (("user", "$.prompt"), ("assistant", "$.response"))),
    Layout("{instruction, output}", (("user", "$.instruction"), ("assistant", "$.output"))),
    Layout("{input, instruction, output}", (("system", "$.instruction"), ("user", "$.input"), ("assistant", "$.output"))),
    Layout("{answer, question}", (("user", "$.question"), ("assistant", "$.answer"))),
)


def fingerprint(record: Column) -> Column:
    """A hash of the nested field paths of a variant value."""
    shape = F.schema_of_variant(record)
    shape = F.regexp_replace(shape, r"(: )?\b(STRING|VOID|BOOLEAN|BIGINT|DOUBLE|FLOAT|DATE|BINARY|DECIMAL\(\d+,\d+\))(?=[,>]|$)", "")
    for found, mark in ((r"OBJECT<", "{"), (r"ARRAY<\{", "[{"), (r">>", "}]"), (r">", "}")):
        shape = F.regexp_replace(shape, found, mark)
    return F.xxhash64(shape)


def canonical_turns(records: DataFrame, record: str = "record", layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """A row per turn with the other columns of ``records``, then place (from 0), role and text.

    Null roles and texts become empty. Records of an unknown layout have no turns; ``unknown_layouts`` lists them.
    """
    value = F.col(record)
    turns = F.lit(None).cast("array<struct<role:string,text:string>>")
    for layout in layouts:
        found = F.flatten(F.transform(F.variant_get(value, layout.each, "array<variant>"), layout.read)) if layout.each else layout.read(value)
        turns = F.when(F.col("_layout") == F.xxhash64(F.lit(layout.shape)), found).otherwise(turns)
    other = [c for c in records.columns if c != record]
    rows = records.withColumn("_layout", fingerprint(value)).select(*other, F.posexplode(turns).alias("place", "_turn"))
    role = F.coalesce(F.create_map(*(F.lit(x) for pair in ROLES.items() for x in pair))[F.col("_turn.role")], "_turn.role")
    return rows.select(*other, "place", role.alias("role"), F.col("_turn.text").alias("text"))


def unknown_layouts(records: DataFrame, record: str = "record", layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """(layout, example, n): the fingerprints without a mapping, each with one record's fields and the number of records."""
    known = F.array(*(F.xxhash64(F.lit(x.shape)) for x in layouts))
    rows = records.select(fingerprint(F.col(record)).alias("layout"), F.schema_of_variant(record).alias("fields"))
    return rows.where(~F.array_contains(known, F.col("layout"))).groupBy("layout").agg(F.min("fields").alias("example"), F.count("*").alias("n"))


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL, "$1$2$3")


def format_turns(turns: DataFrame) -> DataFrame:
    """Add formatted, and learn_from and learn_to: the code points of it that the loss covers, equal where it covers none."""
    role = F.replace(F.replace(escape(F.col("role")), F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))
    head = F.concat(F.lit(START), role, F.lit("\n"))
    start = F.char_length(head)
    text = escape(F.col("text"))
    learned = F.when(F.col("role") == LEARNED, F.char_length(text)).otherwise(0)
    return turns.withColumns({"formatted": F.concat(head, text, F.lit(END)), "learn_from": start, "learn_to": start + learned})


def read_turns(formatted: DataFrame) -> DataFrame:
    """Replace role and text by what the column formatted says, and add learned: the text under the loss mask."""
    body = F.col("formatted")
    line = F.locate("\n", body)
    role = F.substring(body, F.lit(len(START) + 1), line - len(START) - 1)
    role = unescape(F.replace(F.replace(role, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%")))
    text = unescape(F.substring(body, line + 1, F.char_length(body) - line - len(END)))
    learned = unescape(F.substring(body, F.col("learn_from") + 1, F.col("learn_to") - F.col("learn_from")))
    return formatted.withColumns({"role": role, "text": text, "learned": learned})


def conversation_digests(turns: DataFrame, conversation: str, order: list[Column]) -> DataFrame:
    """Per conversation n_turns, turns_sha256, loss_chars, loss_sha256 and formatted_chars, from the rows of ``read_turns``.

    Turns stream through their task in order, so a conversation of any length needs little memory.
    """

    def run(batches):
        now, state, done = None, None, []
        result = lambda: (now[0], state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4])
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        pack = lambda: pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*done) if done else [[]] * 6, kinds)], names=names)
        for batch in batches:
            for id_, role, text, learned, size in zip(*(c.to_pylist() for c in batch.columns)):
                if now != (id_,):
                    if now:
                        done.append(result())
                    now, state = (id_,), [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                state[0] += 1
                state[1].update(f"{role}\n{text}\n".encode())
                state[2] += len(learned)
                state[3].update(learned.encode())
                state[4] += size
            yield pack()
            done.clear()
        if now:
            done.append(result())
            yield pack()

    names = ["id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    rows = turns.repartition(conversation).sortWithinPartitions(conversation, *order)
    rows = rows.select(F.col(conversation).cast("long").alias("id"), "role", "text", "learned", F.char_length("formatted").alias("size"))
    return rows.mapInArrow(run, "id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long").withColumnRenamed("id", conversation)


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Format the rows (conv_id, turn, role, text) and return what reading the result back gives for each conversation.

    Turns go by turn number, those without one last.
    """
    records = conversations.select("conv_id", "turn", F.to_variant_object(F.struct("role", "text")).alias("record"))
    turns = read_turns(format_turns(canonical_turns(records)))
    return conversation_digests(turns, "conv_id", [F.asc_nulls_last("turn"), F.col("place"), F.col("role"), F.col("text")])


def format_conversation_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return format_conversations(read_table(spark, data_dir, "conversations"))
