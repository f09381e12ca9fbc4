"""Chat formatting: conversations of any known layout become turns in one template.

Records come as JSON texts. The sorted paths of a record's nested fields are
hashed; this fingerprint selects a declarative mapping that says where its
turns, roles and texts are. New layouts need a new `Layout`, no code.

The template marks turns with control strings and escapes whatever looks like
one inside a text, so the turns can be read back exactly. Spans mark the
assistant's texts, on which a model is trained.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.llm.texts import map_rows


@dataclass(frozen=True)
class Layout:
    """Where a record keeps its turns.

    Either ``turns`` is the path of a list whose entries have a role and a
    text field, or ``fields`` names single text fields with the role of each,
    in order. Other field paths are ``ignored``.
    """

    turns: str = ""
    role: str = ""
    text: str = ""
    fields: tuple[tuple[str, str], ...] = ()
    ignored: tuple[str, ...] = ()

    def paths(self) -> set[str]:
        own = {f"{self.turns}[].{self.role}", f"{self.turns}[].{self.text}"} if self.turns else {p for p, _ in self.fields}
        return own | set(self.ignored)


LAYOUTS = (
    Layout(turns="messages", role="role", text="content"),
    Layout(turns="conversations", role="from", text="value"),
    Layout(turns="turns", role="role", text="text"),
    Layout(turns="dialog.turns", role="speaker", text="utterance"),
    Layout(fields=(("prompt", "user"), ("completion", "assistant"))),
    Layout(fields=(("prompt", "user"), ("response", "assistant"))),
    Layout(fields=(("instruction", "user"), ("output", "assistant"))),
    Layout(fields=(("instruction", "user"), ("input", "user"), ("output", "assistant"))),
    Layout(fields=(("system", "system"), ("question", "user"), ("response", "assistant"))),
)

#: What other layouts call the roles.
ROLES = {"human": "user", "prompter": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def field_paths(value, at: str = "") -> set[str]:
    """The paths of all fields that hold no further fields; entries of a list share ``[]``."""
    if isinstance(value, dict):
        return set().union(*(field_paths(v, f"{at}.{k}" if at else k) for k, v in value.items()))
    if isinstance(value, list):
        return set().union(*(field_paths(v, f"{at}[]") for v in value)) or {f"{at}[]"}
    return {at}


def schema_fingerprint(paths: set[str]) -> str:
    return sha256("\n".join(sorted(paths)).encode()).hexdigest()[:16]


MAPPINGS = {schema_fingerprint(layout.paths()): layout for layout in LAYOUTS} | {
    schema_fingerprint({f"{layout.turns}[]"}): layout for layout in LAYOUTS if layout.turns}  # no turn at all


def _inside(record: dict, path: str):
    for name in path.split("."):
        record = record[name]
    return record


def canonical_turns(record: dict) -> list[tuple[str, str]] | None:
    """The (role, text) turns of a record, or None if its layout is unknown; a null text is empty.

    Nor is a layout known if an entry lacks its role or text, or has one that is no text.
    """
    layout = MAPPINGS.get(schema_fingerprint(field_paths(record)))
    if layout is None:
        return None
    turns = _inside(record, layout.turns) if layout.turns else []
    if not all(isinstance(t, dict) and {layout.role, layout.text} <= t.keys() for t in turns):
        return None
    pairs = ([(t[layout.role], t[layout.text]) for t in turns] if layout.turns
             else [(role, _inside(record, path)) for path, role in layout.fields])
    if not all(value is None or isinstance(value, str) for pair in pairs for value in pair):
        return None
    return [(ROLES.get(role, role or ""), text or "") for role, text in pairs]


#: A control string without its bracket, after any number of backslashes. Others' control strings are escaped too.
CONTROL = re.compile(r"([<\[])(\\*)(?=/?s>|/?ROLE\]|/?INST\])")
ESCAPED = re.compile(r"([<\[]\\*)\\(?=/?s>|/?ROLE\]|/?INST\])")
TURN = re.compile(r"<s>\[ROLE\](.*?)\[/ROLE\](.*?)</s>", re.DOTALL)


def escaped(text: str) -> str:
    """Break control strings with a backslash behind the bracket; where some stand there, add one."""
    return CONTROL.sub(r"\1\2\\", text)


def unescaped(text: str) -> str:
    return ESCAPED.sub(r"\1", text)


def formatted(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The turns in the template, and the spans (code points) of the assistant's texts."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        opening, body = f"<s>[ROLE]{escaped(role)}[/ROLE]", escaped(text)
        if role == "assistant":
            spans.append((at + len(opening), at + len(opening) + len(body)))
        parts += [opening, body, "</s>"]
        at += len(opening) + len(body) + 4
    return "".join(parts), spans


def read_turns(text: str) -> list[tuple[str, str]]:
    """The turns of a formatted text."""
    return [(unescaped(role), unescaped(body)) for role, body in TURN.findall(text)]


def format_records(records: DataFrame) -> DataFrame:
    """Format records (id, record as JSON text) of any known layout.

    Returns id, formatted and loss_spans. Both are null for a record that is
    null, no JSON object, or of an unknown layout.
    """
    def row(key: int, record: bytes | None):
        try:
            value = json.loads(record or b"null")
            turns = canonical_turns(value) if isinstance(value, dict) else None
        except ValueError:
            turns = None
        yield key, *(formatted(turns) if turns is not None else (None, None))

    return map_rows(records.select("id", "record"), row,
                    "id long, formatted string, loss_spans array<struct<start: int, end: int>>")


def conversation_records(rows: DataFrame) -> DataFrame:
    """One JSON record for each conversation from rows of conv_id, turn, role and text, in the order of turns.

    Rows of the same turn follow each other by role and text.
    """
    turns = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    messages = F.transform(turns, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("content")))
    return rows.groupBy(F.col("conv_id").alias("id")).agg(
        F.to_json(F.struct(messages.alias("messages")), {"ignoreNullFields": "false"}).alias("record"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations and describe, from the formatted text alone, what reading it back gives."""
    def row(key: int, text: bytes, spans: list[dict]):
        whole, every, learned = text.decode(), sha256(), sha256()
        turns, chars = read_turns(whole), 0
        for role, body in turns:
            every.update(f"{role}\n{body}\n".encode())
        for span in spans:
            body = unescaped(whole[span["start"]:span["end"]])
            chars += len(body)
            learned.update(body.encode())
        yield key, len(turns), every.hexdigest(), chars, learned.hexdigest(), len(whole)

    return map_rows(format_records(conversation_records(conversations)), row,
                    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                    "formatted_chars long")
