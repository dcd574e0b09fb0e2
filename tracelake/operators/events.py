"""Typed view of deduplicated records, and one row per message content block.

Every report reads these two tables. Field rules:

* strings: the JSON string at the path, else '' (missing, null, other type);
* integers: a JSON integer or a string of ASCII digits, else 0;
* ts: ISO-8601 text in UTC or epoch milliseconds, cut to milliseconds, else NULL;
* project: the directory after the last '/projects/' of the path;
* content_text: string content as is, array content as compact JSON with sorted keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelake.functions.jsontext import (
    at,
    json_array,
    json_int,
    json_string,
    json_text_of_array,
    json_timestamp,
    kind,
)
from tracelake.functions.measures import prefix
from tracelake.functions.paths import project_of

STRING_FIELDS = {
    "type": "$.type",
    "subtype": "$.subtype",
    "session_id": "$.sessionId",
    "uuid": "$.uuid",
    "parent_uuid": "$.parentUuid",
    "git_branch": "$.gitBranch",
    "version": "$.version",
    "model": "$.message.model",
    "summary": "$.summary",
    "pr_repository": "$.prRepository",
    "pr_url": "$.prUrl",
    "display": "$.display",
    "history_project": "$.project",
}

INTEGER_FIELDS = {
    "input_tokens": "$.message.usage.input_tokens",
    "output_tokens": "$.message.usage.output_tokens",
    "cache_read": "$.message.usage.cache_read_input_tokens",
    "cache_creation": "$.message.usage.cache_creation_input_tokens",
    "duration_ms": "$.durationMs",
    "pr_number": "$.prNumber",
}

EVENT_COLUMNS = [
    "path", "line_no", "project", "type", "subtype", "session_id", "uuid", "parent_uuid", "ts",
    "git_branch", "version", "model", "input_tokens", "output_tokens", "cache_read", "cache_creation",
    "content_text", "duration_ms", "pr_repository", "pr_number", "pr_url", "summary",
    "history_project", "display",
]

BLOCK_STRING_FIELDS = {
    "block_type": "$.type",
    "tool_name": "$.name",
    "command": "$.input.command",
    "description": "$.input.description",
    "file_path": "$.input.file_path",
    "pattern": "$.input.pattern",
    "subagent_type": "$.input.subagent_type",
    "prompt": "$.input.prompt",
}

# What links a tool call with its result.
BLOCK_LINK_FIELDS = {"call_id": "$.id", "answers_id": "$.tool_use_id"}

BLOCK_COLUMNS = [
    "path", "line_no", "pos", "session_id", "ts", "project", "type", *BLOCK_STRING_FIELDS,
]

CHAT_TYPES = ("user", "assistant")
SYNTHETIC_MODEL = "<synthetic>"


def event_fields() -> dict[str, Column]:
    """Every typed field, read from a record's `doc` (the parsed object), `path`, `line_no` and `written_at`."""
    doc = F.col("doc")
    return {
        "path": F.col("path"),
        "line_no": F.col("line_no"),
        "project": project_of(F.col("path")),
        **{name: json_string(doc, p) for name, p in STRING_FIELDS.items()},
        "ts": json_timestamp(doc, "$.timestamp"),
        **{name: json_int(doc, p) for name, p in INTEGER_FIELDS.items()},
        "content_text": json_text_of_array(doc, "$.message.content"),
        "tool_uses": tool_use_count(),
        "message_id": json_string(doc, "$.message.id"),
        "written_at": F.col("written_at"),
    }


def typed_records(records: DataFrame) -> DataFrame:
    """Type records that carry `doc` (the parsed object), `path`, `line_no` and `written_at`.

    The result keeps `doc`, `written_at`, `text` (a message's plain text) and other fields for
    operators that need more than the public columns; `public_events` drops them.
    """
    return records.select(*[c.alias(name) for name, c in event_fields().items()], text_of_content().alias("text"), "doc")


def public_events(events: DataFrame) -> DataFrame:
    return events.select(*EVENT_COLUMNS)


def _block_field(block: Column, name: str) -> Column:
    """A named field of a content block; `is_error` is true only for a JSON true."""
    if name == "is_error":
        return F.coalesce((kind(at(block, "$.is_error")) == "BOOLEAN") & F.try_variant_get(block, "$.is_error", "boolean"), F.lit(False))
    return json_string(block, (BLOCK_STRING_FIELDS | BLOCK_LINK_FIELDS)[name])


def block_structs(names: list[str], cut: dict[str, int] | None = None) -> Column:
    """The elements of `doc`'s message.content as structs of the named fields; NULL when it is no array.

    `cut` says how many characters of a field are needed.
    """
    def field(block: Column, name: str) -> Column:
        value = _block_field(block, name)
        return (prefix(value, cut[name]) if cut and name in cut else value).alias(name)

    return F.transform(json_array(F.col("doc"), "$.message.content"), lambda b: F.struct(*[field(b, name) for name in names]))


def content_blocks(events: DataFrame) -> DataFrame:
    """One row per element of each record's message.content array (inner: no array, no rows)."""
    exploded = events.select(
        "path", "line_no", "session_id", "ts", "project", "type",
        F.posexplode(block_structs(list(BLOCK_STRING_FIELDS))).alias("pos", "block"),
    )
    return exploded.select(
        "path", "line_no", F.col("pos").cast("bigint").alias("pos"), "session_id", "ts", "project", "type", "block.*"
    )


def _block_is(block: Column, block_type: str) -> Column:
    return json_string(block, "$.type") == block_type


def tool_use_count(doc_col: str = "doc") -> Column:
    """Number of tool_use blocks in a record's content array, without exploding it."""
    blocks = json_array(F.col(doc_col), "$.message.content")
    return F.coalesce(F.size(F.filter(blocks, lambda b: _block_is(b, "tool_use"))), F.lit(0)).cast("bigint")


def text_of_content(doc_col: str = "doc") -> Column:
    """Plain text of message.content: the string, or the 'text' fields of its text blocks joined by newlines."""
    doc = F.col(doc_col)
    content = F.try_variant_get(doc, "$.message.content", "variant")
    blocks = json_array(doc, "$.message.content")
    texts = F.transform(F.filter(blocks, lambda b: _block_is(b, "text")), lambda b: json_string(b, "$.text"))
    return (
        F.when(F.schema_of_variant(content) == "STRING", F.try_variant_get(content, "$", "string"))
        .when(blocks.isNotNull() & (F.size(texts) > 0), F.array_join(texts, "\n"))
        .otherwise(F.lit(""))
    )
