"""Find secrets in every version of every text, scanning no content twice.

A text is known by the SHA-256 of its content (a blob). The ledger has a row for
each scan of a blob: the rules it was scanned with and what they found. A run
hashes all versions, takes the blobs that lack some current rule version, scans
each once with just the missing rules, appends to the ledger, and joins findings
back to every path that holds the blob. Copies, renames and unchanged files cost
one hash each; a changed rule rescans only with that rule.

Spans count code points, end exclusive. A null text is an empty one. Repeated
paths keep their own rows. An empty table gives an empty result.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelake.sources import snapshots


class Rule(NamedTuple):
    """A pattern with a version; a match counts if its `group` has `least` characters. Failing matches still use up their text."""

    kind: str
    version: int
    pattern: str
    group: int
    least: int


# A key in PEM form: all up to its END line or, if that is missing, the lines of base64 after the header. Lines may be
# indented, quoted or joined by escaped line breaks. Possessive repeats keep long keys off the stack.
_GAP = r"""(?:[\s"'>#*+,]|\\+[nrt])*+"""
_PEM = "".join([
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----",
    r"(?:[^-]*+(?:-(?!----)[^-]*+)*+-----END [A-Z ]*PRIVATE KEY-----",
    rf"|(?:{_GAP}(?:Proc-Type|DEK-Info):[^\r\n\\]*+)*+",
    rf"(?:(?:{_GAP}[A-Za-z0-9+/=]{{20,}}+)++",
    rf"""(?:{_GAP}[A-Za-z0-9+/]++=*+(?=\s*+$|[ \t]*+[\r\n\\"']))?+)?+)""",  # a last line is shorter, but stands alone
])

# A pattern asks for its length itself where shorter matches can't hide a longer one: nearly every word has a match of [0-9a-f]+.
RULES = [
    Rule("assign", 1, r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", 1, r"AKIA[A-Z0-9]{12,}", 0, 16),
    Rule("hex", 1, r"[0-9a-f]{32,}", 0, 32),
    Rule("private_key", 2, _PEM, 0, 27),
    Rule("signed_token", 1, r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}", 0, 30),
]
LEDGER = "blob string, rules array<string>, found array<struct<start:bigint,rank:int,kind:string,end:bigint>>"


def _label(rule: Rule) -> str:
    return f"{rule.kind}@{rule.version}"


def read_ledger(spark: SparkSession, root: str) -> DataFrame:
    paths = [f"{root.rstrip('/')}/version={v:06d}" for v in snapshots.versions(spark, root)]
    return spark.read.schema(LEDGER).parquet(*paths) if paths else spark.createDataFrame([], LEDGER)


def _scan(blobs: DataFrame, rules: list[Rule]) -> DataFrame:
    """Scan (blob, text, todo) with the rules in `todo`; a row for each blob."""
    hits = {r: f"hits{i}" for i, r in enumerate(rules)}
    search = {c: F.when(F.array_contains("todo", _label(r)), F.regexp_extract_all("text", F.lit(r.pattern), F.lit(0))) for r, c in hits.items()}

    def hits_of(rank: int, r: Rule, c: str) -> Column:
        # Text between matches gives their positions; few texts have any, so only those are split.
        gaps = F.slice(F.when(F.size(c) > 0, F.split("text", r.pattern, -1)), F.lit(1), F.size(c))
        told = F.col(c) if r.group == 0 else F.when(F.size(c) > 0, F.regexp_extract_all("text", F.lit(r.pattern), F.lit(r.group)))
        return F.transform(
            F.arrays_zip(F.col(c).alias("hit"), gaps.alias("gap"), told.alias("told")),
            lambda x, i: F.struct(
                F.lit(rank).alias("rank"), i.alias("nth"), F.length(x["gap"]).cast("bigint").alias("gap"),
                F.length(x["hit"]).cast("bigint").alias("size"), (F.length(x["told"]) >= r.least).alias("counts"),
            ),
        )

    found = F.flatten(F.array_compact(F.array(*[hits_of(rank, r, c) for rank, (r, c) in enumerate(hits.items())])))
    each = blobs.select("blob", "todo", "text", *[x.alias(c) for c, x in search.items()]).select("blob", "todo", F.explode_outer(found).alias("x")).select("blob", "todo", "x.*")
    kinds = F.array(*[F.lit(r.kind) for r in rules])
    ended = each.withColumn("end", F.expr("sum(gap + size) over (partition by blob, rank order by nth rows unbounded preceding)"))
    span = F.when(F.col("counts"), F.struct((F.col("end") - F.col("size")).alias("start"), "rank", kinds[F.col("rank")].alias("kind"), "end"))
    return ended.groupBy("blob").agg(F.any_value("todo").alias("rules"), F.sort_array(F.collect_list(span)).alias("found"))


def scan_new(versions: DataFrame, ledger: str, rules: list[Rule] = RULES) -> DataFrame:
    """Bring the ledger at `ledger` up to date with (blob, text) rows and return it."""
    spark = versions.sparkSession
    current = F.array(*[F.lit(_label(r)) for r in rules])
    known = read_ledger(spark, ledger).groupBy("blob").agg(F.array_distinct(F.flatten(F.collect_list("rules"))).alias("done"))
    blobs = versions.groupBy("blob").agg(F.any_value("text").alias("text"))
    todo = F.array_except(current, F.coalesce("done", F.array().cast("array<string>")))
    new = (blobs.join(known, "blob", "left") if snapshots.versions(spark, ledger) else blobs.withColumn("done", F.lit(None).cast("array<string>"))).withColumn("todo", todo)
    snapshots.write_version(_scan(new.where(F.size("todo") > 0), rules), ledger)
    return read_ledger(spark, ledger)


def find_secrets(versions: DataFrame, ledger: str, text: str = "text", rules: list[Rule] = RULES) -> DataFrame:
    """`versions` with `secrets`: start, rank and kind of the rule, end; sorted by start, then rank.

    One row for each input row: a path at a commit, or a document. `ledger` is a folder that
    all executors share and that later runs reuse. An input column `secrets` is replaced.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    blob = F.sha2(content, 256)
    ledger_rows = scan_new(versions.select(blob.alias("blob"), content.alias("text")), ledger, rules)
    live = F.array(*[F.lit(_label(r)) for r in rules])
    ranks = F.create_map(*[F.lit(x) for i, r in enumerate(rules) for x in (r.kind, i)])
    hit = ledger_rows.where(F.size("found") > 0).select("blob", "rules", F.explode("found").alias("x")).select("blob", "rules", "x.*")
    # Findings of a rule version that is no longer current don't count.
    valid = F.exists(F.array_intersect("rules", live), lambda x: F.substring_index(x, "@", 1) == F.col("kind"))
    spans = hit.where(valid).groupBy("blob").agg(F.sort_array(F.collect_set(F.struct("start", ranks[F.col("kind")].alias("rank"), "kind", "end"))).alias("secrets"))
    nothing = F.array().cast("array<struct<start:bigint,rank:int,kind:string,end:bigint>>")
    kept = F.struct(*[F.col(f"`{c}`") for c in versions.columns if c != "secrets"])
    joined = versions.select(kept.alias("version"), blob.alias("blob")).join(spans, "blob", "left")
    return joined.select("version.*", F.coalesce("secrets", nothing).alias("secrets"))


def span_text(spans: Column) -> Column:
    """kind:start:end of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with each run of overlapping spans replaced by `mark`."""
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit("").alias("out"))

    def add(state: Column, x: Column) -> Column:
        between = F.concat(F.substring(text, state["at"].cast("int") + 1, (x["start"] - state["at"]).cast("int")), F.lit(mark))
        return F.struct(F.greatest(state["at"], x["end"]).alias("at"), F.concat(state["out"], F.when((x["start"] >= state["at"]), between).otherwise(F.lit(""))).alias("out"))

    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(spans, start, add, lambda s: F.concat(s["out"], F.substring(text, s["at"].cast("int") + 1, F.length(text)))))
