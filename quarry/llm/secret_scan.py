"""Secret scans: passwords, keys and tokens in texts, found by regular expressions.

Most texts hold none, so expressions are not run over all of them. From each expression a
Boolean query over trigrams is derived: which three-letter sequences a match can't do without.
An inverted index lists the texts of each such trigram; intersecting the lists gives candidates,
and the expressions run over these alone. A rule without mandatory trigrams scans every text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.columns import let
from quarry.llm.text import stored

#: Alternatives of a literal beyond this number are not told apart in a trigram query.
MAX_ALTERNATIVES = 8
#: A key runs to its END line. If that is missing, it is the header fields and base64 lines that follow, of which
#: the last may be short. Possessive repeats keep Java from recursing once per character.
PRIVATE_KEY = (
    "-----BEGIN [A-Z ]*PRIVATE KEY-----"
    "(?:(?:(?!-----)[\\s\\S])*+-----END [A-Z ]*PRIVATE KEY-----"
    "|(?:\\s*[A-Z][A-Za-z-]+:[^\\n]*\\n)*+(?:[\\s\\\\]*[A-Za-z0-9+/=]{16,})++"
    "(?:[\\s\\\\]*[\\n\\\\][\\x20\\t]*[A-Za-z0-9+/]{1,15}={0,2}(?![^\\r\\n]))?)?"
)
SPANS = "array<struct<start:int,rank:int,kind:string,end:int>>"


@dataclass(frozen=True)
class SecretRule:
    """``pattern`` must read alike in Java and Python. Matches whose ``value_group`` is shorter are dropped."""

    kind: str
    pattern: str
    value_group: int = 0
    min_value: int = 1


SECRET_RULES = (
    SecretRule(
        "assign",
        "((?i:password|passwd|secret|token|api_?key))[\"']?\\x20*[:=]\\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
        value_group=2,
        min_value=6,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", "[0-9a-f]{24,}"),
    SecretRule("github", "ghp_[A-Za-z0-9]{36,}"),
    SecretRule("slack", "xox[bp]-[A-Za-z0-9-]{20,}"),
    SecretRule("private_key", PRIVATE_KEY),
)


def trigram_query(pattern: str) -> list[list[frozenset[str]]]:
    """What every match holds, lower-cased: for each item, all trigrams of one of its alternatives."""
    needs: list[list[frozenset[str]]] = []

    def close(texts: set[str]) -> None:
        if all(len(t) >= 3 for t in texts):
            needs.append([frozenset(t[i : i + 3] for i in range(len(t) - 2)) for t in sorted(texts)])

    def spell(op: object, arg: object) -> set[str] | None:
        """The strings that an element of the expression can match, if they are few."""
        name = str(op)
        if name == "LITERAL":
            return {chr(arg).lower()}
        if name == "IN" and all(str(o) == "LITERAL" for o, _ in arg):
            return {chr(a).lower() for _, a in arg}
        if name == "SUBPATTERN":
            return whole(arg[-1])
        if name == "BRANCH":
            parts = [whole(x) for x in arg[1]]
            return None if None in parts else set().union(*parts)
        if name == "MAX_REPEAT" and arg[1] == 1 and (inner := whole(arg[2])) is not None:
            return inner | ({""} if arg[0] == 0 else set())
        return None

    def whole(items: object) -> set[str] | None:
        texts = {""}
        for op, arg in items:
            if (more := spell(op, arg)) is None or len(texts) * len(more) > MAX_ALTERNATIVES:
                return None
            texts = {a + b for a in texts for b in more}
        return texts

    texts = {""}
    for op, arg in re._parser.parse(pattern):
        more = spell(op, arg)
        if more is None or len(texts) * len(more) > MAX_ALTERNATIVES:
            close(texts)
            texts = more if more is not None and len(more) <= MAX_ALTERNATIVES else {""}
        else:
            texts = {a + b for a in texts for b in more}
    close(texts)
    return needs


def candidates(texts: DataFrame, rules: tuple[SecretRule, ...]) -> DataFrame:
    """``(text_code, kinds)``: for texts that may hold a match, the rules to run.

    ``texts`` has ``text_code`` and ``text``. The index has a row per text and trigram that
    some rule needs, so it stays narrow; equal texts share their rows.
    """
    queries = {r.kind: q for r in rules if (q := trigram_query(r.pattern))}
    grams = sorted({g for q in queries.values() for item in q for one in item for g in one})
    if not grams:
        return texts.select("text_code", F.array().cast("array<string>").alias("kinds")).limit(0)
    held = let(
        F.lower("text"),
        lambda t: F.filter(F.array(*[F.lit(g) for g in grams]), lambda g: F.contains(t, g)),
    )
    postings = texts.select("text_code", F.explode(held).alias("trigram"))
    # Meeting in one group intersects the lists; a group holds at most the rules' trigrams.
    merged = postings.groupBy("text_code").agg(F.collect_set("trigram").alias("held"))

    def fits(query: list[list[frozenset[str]]]) -> Column:
        answer = F.lit(True)
        for item in query:
            one = F.lit(False)
            for need in item:
                wanted = F.array(*[F.lit(g) for g in sorted(need)])
                one = one | (F.size(F.array_except(wanted, F.col("held"))) == 0)
            answer = answer & one
        return answer

    kinds = F.array_compact(F.array(*[F.when(fits(q), F.lit(kind)) for kind, q in queries.items()]))
    return merged.select("text_code", kinds.alias("kinds")).filter(F.size("kinds") > 0)


def _matches(text: Column, rule: SecretRule, order: int) -> Column:
    """Leftmost matches that don't overlap, as ``(start, rank, kind, end)`` in code points."""
    pattern = F.lit(rule.pattern)
    found = F.arrays_zip(
        F.split(text, rule.pattern, -1).alias("gap"),
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("all"),
        F.regexp_extract_all(text, pattern, F.lit(rule.value_group)).alias("value"),
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))

    def step(acc: Column, m: Column) -> Column:
        begin = acc["at"] + F.length(m["gap"])
        end = begin + F.coalesce(F.length(m["all"]), F.lit(0))
        one = F.struct(begin.alias("start"), F.lit(order).alias("rank"), F.lit(rule.kind).alias("kind"), end.alias("end"))
        keep = F.coalesce(F.length(m["value"]) >= rule.min_value, F.lit(False))
        return F.struct(
            end.alias("at"), F.when(keep, F.concat(acc["spans"], F.array(one))).otherwise(acc["spans"]).alias("spans")
        )

    spans = F.aggregate(found, start, step, lambda a: a["spans"])
    return F.when(F.regexp_like(text, pattern), spans).otherwise(F.array().cast(SPANS))


def scan_secrets(docs: DataFrame, text: str = "text", rules: tuple[SecretRule, ...] = SECRET_RULES) -> DataFrame:
    """Every row of ``docs`` with one more column ``secrets``: spans by start, then by order of ``rules``.

    A span is ``(start, rank, kind, end)`` in code points, the end exclusive. Null and empty texts
    have none. Repeated rows each get their own result; further columns pass through.
    """
    full = F.coalesce(F.col(text), F.lit(""))
    listed = stored(candidates(docs.select(F.xxhash64(full).alias("text_code"), full.alias("text")), rules), "secrets")
    listed = listed.select(F.struct("text_code", "kinds").alias("_candidate"))
    joined = docs.join(listed, F.xxhash64(full) == F.col("_candidate.text_code"), "left")

    def spans(rule: SecretRule, order: int) -> Column:
        found = let(full, lambda t: _matches(t, rule, order))
        if not trigram_query(rule.pattern):
            return found
        run = F.coalesce(F.array_contains("_candidate.kinds", rule.kind), F.lit(False))
        return F.when(run, found).otherwise(F.array().cast(SPANS))

    parts = [spans(rule, i) for i, rule in enumerate(rules)]
    return joined.withColumn("secrets", F.sort_array(F.concat(*parts))).drop("_candidate")


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """``text`` with ``mark`` in place of its secrets; spans that overlap become one mark."""
    state = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(acc: Column, s: Column) -> Column:
        gap = F.substring(text, acc["at"] + 1, s["start"] - acc["at"])
        fresh = (s["start"] >= acc["at"]) & (s["end"] > acc["at"])
        out = F.when(fresh, F.concat(acc["out"], gap, F.lit(mark))).otherwise(acc["out"])
        return F.struct(F.greatest(acc["at"], s["end"]).alias("at"), out.alias("out"))

    rest = F.aggregate(
        spans, state, step, lambda a: F.concat(a["out"], F.substring(text, a["at"] + 1, F.length(text)))
    )
    return F.when(F.size(spans) > 0, rest).otherwise(text)
