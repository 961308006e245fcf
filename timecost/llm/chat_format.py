"""Conversations as training text, with a mask over what the model should learn to say.

A conversation is written as turns ``<s>role``, a line break, the text and ``</s>``.  Control strings inside
texts get one more backslash after their first character than they had, so they can't end a turn and reading
back is exact.  The text of a batch is assembled column-wise: the lengths of all headers, contents and footers
give offsets and scatter indices, and every byte is copied once into one preallocated Arrow buffer.

A conversation becomes one value, so its turns must fit into one task's memory together.

Edge cases: null texts and roles count as empty; turns without a number come first, and turns with equal
numbers are ordered by role and text; repeated rows are repeated turns; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timecost.llm.words import Texts, runs, whole_groups

CONTROL = r"/?(?:s>|INST\])"
ASSISTANT = "assistant"
_TURN = regex.compile(r"<s>(.*?)\n(.*?)</s>\n", regex.DOTALL)
_ESCAPED = regex.compile(r"([<\[]\\*)\\(" + CONTROL + ")")


def escape(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts, r"([<\[]\\*)(" + CONTROL + ")", r"\1\\\2")


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def _escape_role(role: str) -> str:
    return escape(pa.array([role.replace("\\", "\\\\").replace("\n", "\\n")]))[0].as_py()


def _unescape_role(role: str) -> str:
    return regex.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def assemble(roles: pa.Array, texts: pa.Array) -> tuple[np.ndarray, pa.Buffer, np.ndarray, np.ndarray]:
    """End of each turn and the bytes of all turns; character offset and length of each turn's text."""
    named = pc.fill_null(roles, "").dictionary_encode()
    headers = Texts.of(pa.array([f"<s>{_escape_role(r)}\n" for r in named.dictionary.to_pylist()], pa.string()))
    contents = Texts.of(escape(pc.fill_null(texts, "")))
    footer = np.frombuffer(b"</s>\n", np.uint8)
    source = np.concatenate([headers.data, contents.data, footer])

    code = named.indices.to_numpy(zero_copy_only=False)
    n = len(code)
    starts, lengths = np.empty((n, 3), np.int64), np.empty((n, 3), np.int64)
    starts[:, 0], lengths[:, 0] = headers.offsets[code], np.diff(headers.offsets)[code]
    starts[:, 1], lengths[:, 1] = len(headers.data) + contents.offsets[:-1], np.diff(contents.offsets)
    starts[:, 2], lengths[:, 2] = len(source) - len(footer), len(footer)
    ends = np.cumsum(lengths.ravel())
    buffer = pa.allocate_buffer(int(ends[-1]) if n else 0)
    out = np.frombuffer(buffer, np.uint8)
    np.take(source, np.repeat(starts.ravel(), lengths.ravel()) + runs(lengths.ravel()), out=out)

    chars = np.concatenate([[0], np.cumsum((out & 0xC0) != 0x80)])
    first = chars[ends[0::3]]
    return ends[2::3], buffer, first, chars[ends[1::3]] - first


def format_conversations(conversations: DataFrame) -> DataFrame:
    """One row per conversation: ``formatted`` and ``loss``, the (start, length) of each assistant text in characters."""
    def run(batches):
        for whole in whole_groups(batches, "conv_id"):
            conv = whole.column("conv_id").to_numpy(zero_copy_only=False)
            opens = np.flatnonzero(np.concatenate([[True], conv[1:] != conv[:-1]]))
            turn_ends, data, first, length = assemble(whole.column("role"), whole.column("text"))
            bounds = np.concatenate([[0], turn_ends[np.append(opens[1:], len(conv)) - 1]])
            formatted = pa.StringArray.from_buffers(len(opens), pa.py_buffer(bounds.astype(np.int32)), data)
            length_before = np.concatenate([[0], np.cumsum(pc.utf8_length(formatted).to_numpy(zero_copy_only=False))])
            learn = np.flatnonzero(pc.fill_null(pc.equal(whole.column("role"), ASSISTANT), False).to_numpy(zero_copy_only=False))
            of = np.searchsorted(opens, learn, side="right") - 1
            spans = pa.StructArray.from_arrays([pa.array((first[learn] - length_before[of]).astype(np.int32)), pa.array(length[learn].astype(np.int32))], ["start", "length"])
            loss = pa.ListArray.from_arrays(pa.array(np.searchsorted(of, np.arange(len(opens) + 1)).astype(np.int32)), spans)
            yield pa.RecordBatch.from_arrays([whole.column("conv_id").take(pa.array(opens)), formatted, loss], ["conv_id", "formatted", "loss"])

    kind = conversations.schema["conv_id"].dataType.simpleString()
    ordered = (conversations.select("conv_id", "turn", "role", "text").repartition("conv_id")
               .sortWithinPartitions("conv_id", "turn", "role", "text").select("conv_id", "role", "text"))
    return ordered.mapInArrow(run, f"conv_id {kind}, formatted string, loss array<struct<start: int, length: int>>")


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted conversation."""
    return [(_unescape_role(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def summarize(formatted: DataFrame) -> DataFrame:
    """Counts and digests of the turns and of the text under the loss mask, read back from the formatted text."""
    def run(batches):
        for batch in batches:
            rows = []
            for text, loss in zip(batch.column("formatted").to_pylist(), batch.column("loss").to_pylist()):
                turns = read_turns(text)
                learned = "".join(unescape(text[s["start"]:s["start"] + s["length"]]) for s in loss)
                said = "".join(f"{role}\n{content}\n" for role, content in turns)
                rows.append((len(turns), hashlib.sha256(said.encode()).hexdigest(), len(learned), hashlib.sha256(learned.encode()).hexdigest(), len(text)))
            names = ["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            columns = [pa.array([r[k] for r in rows], pa.string() if "sha" in name else pa.int64()) for k, name in enumerate(names)]
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *columns], ["conv_id", *names])

    kind = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.mapInArrow(run, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
