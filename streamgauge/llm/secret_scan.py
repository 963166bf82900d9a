"""Secrets in texts: passwords, access keys and tokens, found by regular expressions.

Running every expression over every text is slow when most texts have no secret. So each expression
is turned into a Boolean query on trigrams, which any text with a match must satisfy, and an inverted
index lists the texts that hold each of these trigrams. Intersecting the lists leaves few texts on
which the expression itself has to run. Expressions without a mandatory trigram run on all texts.
Everything on texts is built of SQL functions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from re import _constants as ops
from re import _parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamgauge.operators.settle import settle
from streamgauge.sources.files import write_table


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern``, leftmost first and without overlap, whose ``group`` has at least
    ``shortest`` characters. The pattern must mean the same in Python and Java."""

    kind: str
    pattern: str
    group: int = 0
    shortest: int = 0


#: Assigned values, access keys of a cloud provider and hexadecimal keys.
BASE_RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", r"[0-9a-f]{16,}"),
)
#: Formats that name themselves.
TOKEN_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abps]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("stripe", r"[rs]k_live_[A-Za-z0-9]{20,}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]*"),
)

#: Character classes with more members, and more alternatives than these, end a known stretch of text.
MOST_CHARACTERS, MOST_ALTERNATIVES = 8, 200


def trigram_query(pattern: str) -> set[frozenset[str]]:
    """Sets of lower-case trigrams: a text with a match of ``pattern`` holds, lower-cased, all
    trigrams of at least one set. An empty set among them means that any text may match."""
    found = {grams for grams, _ in _extend({(frozenset(), "")}, _parser.parse(pattern))}
    return {grams for grams in found if not any(other < grams for other in found)}


def _extend(known: set[tuple[frozenset[str], str]], part) -> set[tuple[frozenset[str], str]]:
    """What is known of a match after ``part`` of the pattern: alternatives of the trigrams so far and
    the last two characters, fewer where they are not known."""
    for op, value in part:
        if op in (ops.LITERAL, ops.IN):
            known = _append(known, _characters([(op, value)] if op is ops.LITERAL else value))
        elif op is ops.BRANCH:
            known = set().union(*(_extend(known, branch) for branch in value[1]))
        elif op is ops.SUBPATTERN:
            known = _extend(known, value[3])
        elif op in (ops.MAX_REPEAT, ops.MIN_REPEAT):
            least, most, repeated = value
            for _ in range(min(least, 3)):
                known = _extend(known, repeated)
            if (least, most) == (0, 1):
                known = known | _extend(known, repeated)
            elif most > min(least, 3):
                known = _append(known, None)
        elif op not in (ops.AT, ops.ASSERT, ops.ASSERT_NOT):
            known = _append(known, None)
        if len(known) > MOST_ALTERNATIVES:
            known = {(frozenset.intersection(*(grams for grams, _ in known)), "")}
    return known


def _characters(members) -> set[str] | None:
    """The lower-case ASCII characters of a small class, else None."""
    found: set[str] = set()
    for op, value in members:
        first, last = (value, value) if op is ops.LITERAL else value if op is ops.RANGE else (0, 1 << 20)
        if last - first >= MOST_CHARACTERS or last > 127:
            return None
        found |= {chr(c).lower() for c in range(first, last + 1)}
    return found if len(found) <= MOST_CHARACTERS else None


def _append(known: set[tuple[frozenset[str], str]], characters: set[str] | None) -> set[tuple[frozenset[str], str]]:
    if characters is None:
        return {(grams, "") for grams, _ in known}
    return {(grams | {end + c} if len(end) == 2 else grams, (end + c)[-2:]) for grams, end in known for c in characters}


def trigram_index(texts: DataFrame, trigrams: list[str]) -> DataFrame:
    """Postings ``(trigram, row_key)``: which rows of ``(row_key, text)`` hold which of ``trigrams``,
    upper and lower case being the same."""
    lower = settle(texts.select("row_key", F.lower("text").alias("text")))
    held = F.filter(F.array(*map(F.lit, trigrams)), lambda g: F.contains("text", g))
    return lower.select("row_key", F.explode(held).alias("trigram"))


def candidates(index: DataFrame, queries: dict[str, set[frozenset[str]]]) -> DataFrame:
    """``(row_key, kinds)``: rows whose postings satisfy the query of at least one kind. The
    queries come from the rules alone, so their table is small whatever the texts are."""
    parts = [(g, kind, n, len(grams)) for kind, query in queries.items() for n, grams in enumerate(map(sorted, query)) for g in grams]
    wanted = index.sparkSession.createDataFrame(parts, "trigram string, kind string, part int, size int")
    # Keys are hashes: rows that share one add up, so each trigram counts once.
    met = (index.join(F.broadcast(wanted), "trigram").groupBy("row_key", "kind", "part", "size")
           .agg(F.count_distinct("trigram").alias("n")).where("n = size"))
    return met.groupBy("row_key").agg(F.collect_set("kind").alias("kinds"))


def _spans(rule: Rule) -> Column:
    """``array<struct<start, end>>`` of a rule's matches in ``text``, in code points. The text between
    matches and the matches themselves add up to the places."""
    pattern = F.lit(rule.pattern)
    matches = F.arrays_zip(F.transform(F.split("text", pattern, -1), lambda s: F.length(s)).alias("gap"),
                           F.transform(F.regexp_extract_all("text", pattern, F.lit(0)), lambda s: F.length(s)).alias("size"),
                           F.transform(F.regexp_extract_all("text", pattern, F.lit(rule.group)), lambda s: F.length(s)).alias("group"))
    none = F.array().cast("array<struct<start:int,end:int>>")

    def add(done: Column, match: Column) -> Column:
        start = done["at"] + match["gap"]
        span = F.struct(start.alias("start"), (start + match["size"]).alias("end"))
        # Behind the last match there is a gap only.
        spans = F.when(match["group"] >= rule.shortest, F.concat(done["spans"], F.array(span))).otherwise(done["spans"])
        return F.struct((start + F.coalesce(match["size"], F.lit(0))).alias("at"), spans.alias("spans"))

    found = F.aggregate(matches, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda done: done["spans"])
    return F.when(F.col("text").rlike(rule.pattern), found).otherwise(none)


def _ranked(rank: int, kind: str) -> Callable[[Column], Column]:
    return lambda span: F.struct(span["start"].alias("start"), F.lit(rank).alias("rank"), span["end"].alias("end"), F.lit(kind).alias("kind"))


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + TOKEN_RULES, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``(doc_id, spans)`` of every row; ``spans`` is an array of ``(start, rank, end, kind)`` ordered by start,
    then by the rule's place in ``rules`` (``rank``). Places count code points, ``end`` is excluded.

    Null texts count as empty. Repeated rows and rows with a null id stay as they are, extra columns
    are ignored. Spans of different rules may overlap.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    # Rows that share a key are searched for the same kinds, which adds work but no match.
    texts = texts.select(F.xxhash64("doc_id", "text").alias("row_key"), "doc_id", "text")
    queries = {r.kind: trigram_query(r.pattern) for r in rules}
    queries = {kind: query for kind, query in queries.items() if frozenset() not in query}
    if queries:
        index = trigram_index(texts, sorted(set().union(*(grams for query in queries.values() for grams in query))))
        # Read back, the list has a known size: Spark broadcasts a short one, and splits hot keys of a long one.
        texts = texts.join(write_table(candidates(index, queries), name="secret-candidates"), "row_key", "left")
    else:
        texts = texts.withColumn("kinds", F.array().cast("array<string>"))
    found = [F.transform(F.when(F.array_contains("kinds", r.kind), _spans(r)) if r.kind in queries else _spans(r), _ranked(rank, r.kind))
             for rank, r in enumerate(rules)]
    empty = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")
    return texts.select("doc_id", F.array_sort(F.concat(*(F.coalesce(f, empty) for f in found))).alias("spans"))


def describe(spans: Column) -> Column:
    """Spans as text: ``kind:start:end`` joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
