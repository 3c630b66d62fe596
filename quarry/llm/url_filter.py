"""URL filters: lists of sites and folders, looked up without a join.

A list is encoded as a cascade of Bloom filters. Level 0 holds the listed keys; level 1 the keys
of the corpus that level 0 takes for listed though they aren't; level 2 the listed keys that
level 1 takes for those; and so on until a level errs on nothing. As every key the corpus can ask
for took part in the build, answers are exact. The filters are constants of the query plan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.text import lower_ascii, stored

HASHES = 4
BITS_PER_KEY = 10
#: A level travels inside the query plan; 32 MB hold about 25 million keys.
MAX_LEVEL_BYTES = 32 << 20


def _bit(key: Column, level: int, j: int, n_bytes: int) -> Column:
    return F.pmod(F.xxhash64(key, F.lit(level * HASHES + j)), F.lit(n_bytes * 8))


def _mask(bit: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1), (bit % 8).cast("int"))


def _encode(keys: DataFrame, level: int, count: int) -> bytes:
    """A Bloom filter over ``keys``: its bytes are OR-ed on the executors, so only they come back."""
    n_bytes = max(8, count * BITS_PER_KEY // 8)
    if n_bytes > MAX_LEVEL_BYTES:
        raise ValueError(f"{count} listed keys need {n_bytes} bytes; split the list and judge with each part")
    bits = keys.select(F.explode(F.array(*[_bit(F.col("key"), level, j, n_bytes) for j in range(HASHES)])).alias("bit"))
    filled = bits.groupBy((F.col("bit") / 8).cast("int").alias("at")).agg(
        F.bit_or(_mask(F.col("bit"))).alias("value")
    )
    out = bytearray(n_bytes)
    for row in filled.toLocalIterator():
        out[row["at"]] = row["value"]
    return bytes(out)


def _passes(key: Column, level: int, data: bytes) -> Column:
    found = F.lit(True)
    for j in range(HASHES):
        bit = _bit(key, level, j, len(data))
        byte = F.conv(F.hex(F.substring(F.lit(data), (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
        found = found & (byte.bitwiseAND(_mask(bit)) != 0)
    return found


@dataclass(frozen=True)
class Cascade:
    levels: tuple[bytes, ...]

    def contains(self, key: Column) -> Column:
        """Whether ``key`` is listed; exact for every key of the universe of the build."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for i in reversed(range(len(self.levels))):
            answer = F.when(~_passes(key, i, self.levels[i]), F.lit(i % 2 == 1)).otherwise(answer)
        return answer


def build_cascade(listed: DataFrame, universe: DataFrame) -> Cascade:
    """The cascade for the column ``key`` of ``listed``, exact over the column ``key`` of ``universe``."""
    inside = stored(listed.select("key").filter("key is not null").distinct(), "url-keys")
    count = inside.count()
    if not count:
        return Cascade(())
    levels = [_encode(inside, 0, count)]
    errors = universe.select("key").filter(_passes(F.col("key"), 0, levels[0])).distinct()
    wrong, right = stored(errors.join(inside, "key", "left_anti"), "url-keys"), inside
    while count := wrong.count():
        i = len(levels)
        levels.append(_encode(wrong, i, count))
        wrong, right = stored(right.filter(_passes(F.col("key"), i, levels[i])), "url-keys"), wrong
    return Cascade(tuple(levels))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty if it is null or holds no ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))
    rest = F.regexp_replace(F.coalesce(rest, F.lit("")), "(?s)[?#].*", "")
    host = F.substring_index(rest, "/", 1)
    return lower_ascii(host), F.substring(rest, F.length(host) + 1, F.length(rest))


def _keys(host: Column, path: Column, lengths: list[int]) -> Column:
    """Every rule key that would fit: each domain suffix with each start of the path of a rule's length."""
    parts = F.split(host, "\\.")
    suffixes = F.transform(parts, lambda _, i: F.array_join(F.slice(parts, i + 1, F.size(parts)), "."))
    starts = F.transform(
        F.filter(F.array(*[F.lit(n) for n in lengths]), lambda n: n <= F.length(path)), lambda n: F.substring(path, 1, n)
    )
    pairs = F.flatten(F.transform(suffixes, lambda s: F.transform(starts, lambda p: F.concat(s, p))))
    return F.when(host != "", pairs).otherwise(F.array().cast("array<string>"))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Every row of ``pages`` with one more column, the struct ``url_verdict``: ``host, path, rule, verdict``.

    ``rules`` has ``host`` (without capitals), ``path`` (from its first ``/``) and ``verdict``
    (``allow`` or ``block``). A rule fits its host and all subdomains when the URL's path starts
    with the rule's; the longest wins, and ``block`` wins if one rule is listed as both. URLs
    that no rule fits, null and malformed ones among them, get ``default`` and a null rule. An
    empty table of rules leaves all to ``default``.
    """
    lengths = [r[0] for r in rules.filter("path is not null").select(F.length("path")).distinct().collect()]
    host, path = host_and_path(F.col(url))
    rows = pages.withColumn("url_verdict", F.struct(host.alias("host"), path.alias("path")))
    if not lengths:
        return rows.withColumn(
            "url_verdict",
            F.col("url_verdict")
            .withField("rule", F.lit(None).cast("string"))
            .withField("verdict", F.lit(default)),
        )
    v = F.col("url_verdict")
    keys = _keys(v["host"], v["path"], lengths)
    universe = rows.select(F.explode(keys).alias("key"))
    keyed = rules.select(F.concat("host", "path").alias("key"), "verdict")
    blocked = build_cascade(keyed.filter("verdict = 'block'"), universe)
    allowed = build_cascade(keyed.filter("verdict = 'allow'"), universe)
    fits = F.filter(keys, lambda k: blocked.contains(k) | allowed.contains(k))
    longest = F.array_max(F.transform(fits, lambda k: F.struct(F.length(k).alias("n"), k.alias("key"))))["key"]
    named = rows.withColumn("url_verdict", v.withField("rule", longest))
    rule = F.col("url_verdict.rule")
    verdict = F.when(rule.isNull(), F.lit(default)).when(blocked.contains(rule), "block").otherwise("allow")
    return named.withColumn("url_verdict", F.col("url_verdict").withField("verdict", verdict))
