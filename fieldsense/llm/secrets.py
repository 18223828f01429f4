"""Find and mask secrets in texts with a trigram index in front of the regular expressions.

Each rule's expression is turned into a Boolean query over trigrams that
every match must contain. The index keeps, for each trigram that any query
names, a posting bit per document; the bits live in a column beside the
text, so intersecting postings is a bitwise AND and no text is moved. Only
documents that satisfy a rule's query are searched with its expression.
Rules without mandatory trigrams search every document. Everything runs in
built-in functions.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldsense.llm.common import documents, text_or_empty


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its expression, and the least length of one of its groups (0: the whole match)."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}"),
)
#: A private key through its END line. Without one it ends with its last line of base64, of which only the last may be
#: short. Lines can be quoted, indented or joined by spaces or escapes. Possessive repetitions keep long texts off the stack.
_KEY_GAP = r"""(?:[\s>#*|"',;]|\\[nrt])*+"""
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:(?:[^-]|-(?!----(?:BEGIN|END)\x20))*+-----END [A-Z ]*PRIVATE KEY-----"
    rf"|(?:{_KEY_GAP}(?:Proc-Type|DEK-Info):\x20*+[A-Za-z0-9,-]++)*+(?:{_KEY_GAP}[A-Za-z0-9+/]{{32,}}+={{0,2}}+)*+"
    rf"""(?:{_KEY_GAP}(?:[A-Za-z0-9+/]++={{1,2}}+|[A-Za-z]*+[0-9+/][A-Za-z0-9+/]*+|[A-Za-z]++(?=[\x20\t\r]*+(?:[\n"'\\]|\Z))))?+)""")
#: Formats of well-known credentials.
MORE_RULES = (
    Rule("private_key", PRIVATE_KEY),
    Rule("repository_token", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("map_key", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)
RULES = BASE_RULES + MORE_RULES

#: Alternatives beyond this number make a query useless; the rule then searches every document.
MAX_LITERALS = 64


def literal_runs(pattern: str) -> list[list[str]]:
    """For every way through ``pattern``, the lower-case literal runs that a match contains.

    Groups, alternatives and optional characters are spelled out; character
    classes and repetitions end a run. Too many ways give one way without
    runs, which any text satisfies.
    """
    import re._constants as op
    import re._parser as parser

    breaks = "\0"

    def ways(items) -> list[str]:
        out = [""]
        for kind, arg in items:
            if kind is op.LITERAL:
                step = [chr(arg).lower()]
            elif kind is op.SUBPATTERN:
                step = ways(arg[3])
            elif kind is op.BRANCH:
                step = [w for branch in arg[1] for w in ways(branch)]
            elif kind is op.MAX_REPEAT and arg[:2] == (0, 1) and len(arg[2]) == 1 and arg[2][0][0] is op.LITERAL:
                step = ["", *ways(arg[2])]
            elif kind is op.MAX_REPEAT and arg[0] == arg[1] and all(k is op.LITERAL for k, _ in arg[2]):
                step = [w * arg[0] for w in ways(arg[2])]
            else:
                step = [breaks]
            out = [a + b for a in out for b in dict.fromkeys(step)]
            if len(out) > MAX_LITERALS:
                return [breaks]
        return out

    return [[run for run in way.split(breaks) if run] for way in dict.fromkeys(ways(parser.parse(pattern)))]


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Alternatives of trigrams that all occur in the lower-cased text of a match; empty if there is no such bound."""
    query = [frozenset(run[i:i + 3] for run in runs for i in range(len(run) - 2)) for runs in literal_runs(pattern)]
    query = [q for q in query if not any(other < q for other in query)]
    return list(dict.fromkeys(query)) if all(query) else []


class TrigramIndex:
    """Posting bits of the trigrams that a set of rules asks for."""

    def __init__(self, rules=RULES):
        self.rules = tuple(rules)
        self.queries = {r.kind: trigram_query(r.pattern) for r in self.rules}
        self.trigrams = sorted({t for q in self.queries.values() for ts in q for t in ts})

    def postings(self, text: Column) -> Column:
        """Array of 63-bit words; bit k tells whether the text has trigram k in either case."""
        lower = F.lower(text)
        words = []
        for at in range(0, max(len(self.trigrams), 1), 63):
            bits = [F.when(F.contains(lower, F.lit(t)), F.lit(1 << i)).otherwise(F.lit(0)).cast("long")
                    for i, t in enumerate(self.trigrams[at:at + 63])]
            words.append(reduce(lambda a, b: a.bitwiseOR(b), bits, F.lit(0).cast("long")))
        return F.array(*words)

    def candidate(self, postings: Column, kind: str) -> Column:
        """Whether the postings satisfy the rule's query."""
        def has_all(trigrams: frozenset[str]) -> Column:
            masks: dict[int, int] = {}
            for t in trigrams:
                word, bit = divmod(self.trigrams.index(t), 63)
                masks[word] = masks.get(word, 0) | 1 << bit
            return reduce(lambda a, b: a & b, [postings[w].bitwiseAND(F.lit(m)) == F.lit(m) for w, m in masks.items()])

        query = self.queries[kind]
        return reduce(lambda a, b: a | b, map(has_all, query)) if query else F.lit(True)


def matches(text: Column, rule: Rule) -> Column:
    """Spans (start, kind, end) of the leftmost non-overlapping matches, in code points.

    The pieces between the matches give their places. Matches whose group is
    shorter than the rule asks are dropped afterwards.
    """
    found = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    judged = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)) if rule.group else found
    lengths = F.transform(F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"), found.alias("hit"), judged.alias("part")),
                          lambda x: F.struct(F.length(x["gap"]).alias("gap"), F.coalesce(F.length(x["hit"]), F.lit(0)).alias("hit"),
                                             F.coalesce(F.length(x["part"]), F.lit(0)).alias("part")))
    no_spans = F.array().cast("array<struct<start:int,kind:string,end:int>>")
    start = F.struct(F.lit(0).alias("at"), no_spans.alias("spans"))

    def step(state: Column, x: Column) -> Column:
        begin = state["at"] + x["gap"]
        span = F.struct(begin.alias("start"), F.lit(rule.kind).alias("kind"), (begin + x["hit"]).alias("end"))
        keep = (x["hit"] > 0) & (x["part"] >= F.lit(rule.least))
        return F.struct((begin + x["hit"]).alias("at"),
                        F.when(keep, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    return F.when(text.rlike(rule.pattern), F.aggregate(lengths, start, step, lambda s: s["spans"])).otherwise(no_spans)


def find_secrets(docs: DataFrame, rules=RULES, text: str = "text", name: str = "secrets") -> DataFrame:
    """``docs`` with an array of (start, kind, end) in column ``name``, ordered by start, then by rule.

    Null and empty texts have no spans. Spans of different kinds may overlap.
    A column called ``name`` or ``trigram_postings`` is replaced.
    """
    index = TrigramIndex(rules)
    body = text_or_empty(text)
    kinds = F.array(*[F.lit(r.kind) for r in index.rules])
    none = F.array().cast("array<struct<start:int,kind:string,end:int>>")
    indexed = docs.withColumn("trigram_postings", index.postings(body))
    spans = [F.when(index.candidate(F.col("trigram_postings"), r.kind), matches(body, r)).otherwise(none) for r in index.rules]
    ranked = F.transform(F.concat(*spans), lambda s: F.struct(
        s["start"].alias("start"), F.array_position(kinds, s["kind"]).alias("rule"), s["kind"].alias("kind"), s["end"].alias("end")))
    return (indexed.withColumn(name, F.transform(F.array_sort(ranked), lambda s: F.struct(s["start"], s["kind"], s["end"])))
            .drop("trigram_postings"))


def mask_secrets(docs: DataFrame, rules=RULES, text: str = "text") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by its kind in brackets; other texts stay as they are."""
    found = find_secrets(docs, rules, text, "__secrets")
    body = F.col(text)

    def step(state: Column, s: Column) -> Column:
        before = F.concat(state["out"], F.substring(body, state["at"] + 1, s["start"] - state["at"]), F.lit("["), s["kind"], F.lit("]"))
        fresh = s["start"] >= state["at"]
        return F.struct(F.when(fresh, before).otherwise(state["out"]).alias("out"), F.greatest(state["at"], s["end"]).alias("at"))

    masked = F.aggregate("__secrets", F.struct(F.lit("").alias("out"), F.lit(0).alias("at")), step,
                         lambda s: F.concat(s["out"], F.substring(body, s["at"] + 1, F.length(body))))
    return found.withColumn(text, F.when(F.size("__secrets") > 0, masked).otherwise(body)).drop("__secrets")


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the secrets in every document, with a digest of those of the base rules."""
    base = F.array(*[F.lit(r.kind) for r in BASE_RULES])

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    found = find_secrets(documents(spark, folder).select("doc_id", "text"))
    return found.select("doc_id", *[count(r.kind) for r in BASE_RULES],
                        F.sha2(span_list(F.filter("secrets", lambda s: F.array_contains(base, s["kind"]))), 256).alias("base_sha256"),
                        span_list(F.col("secrets")).alias("spans"))
