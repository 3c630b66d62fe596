"""Web archives (WARC): pages written as records, and records read back in parallel.

A record has no marker that its payload couldn't hold too, so a reader that starts in the middle
of a file can't tell where records begin. Here tasks take every ``WARC/1.1`` line for a possible
record and compute, from its ``Content-Length``, where the next would start. Only the chain that
starts at the file's first byte is real. Each part of a file is first reduced to where a chain
that enters it leaves it; pointer jumping over these hops, doubled in each step, finds the real
entry of every part. Archives are read with Spark's text source, so any file system will do.
"""

from __future__ import annotations

from base64 import b32encode
from hashlib import sha1

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.text import stored

MAGIC = "WARC/1.1\r\n"
#: Spark's conv() writes digits 0-9 and A-V; RFC 4648 base32 uses these letters for the same values.
CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def sha1_base32(data: Column) -> Column:
    """SHA-1 as upper-case base32: 40 bits, ten hexadecimal digits, make eight letters."""
    hexed = F.sha1(data)
    parts = [F.lpad(F.conv(F.substring(hexed, i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), CONV_DIGITS, BASE32_DIGITS)


def write_archives(pages: DataFrame, path: str, key: str, url: str, html: str, date: str, min_bytes: int = 0) -> None:
    """One record per row, ``html`` in UTF-8 as its payload (null: empty), into a new folder ``path``.

    Among equal payloads of at least ``min_bytes``, the row with the largest key is the response;
    the others become ``revisit`` records that name it and its digest instead of repeating the
    bytes. Rows that share key and payload are all responses. A row without a key is a response
    unless one with a key has its payload. Line breaks in a URL are escaped.
    """
    body = F.coalesce(F.col(html), F.lit(""))
    rows = pages.select(
        F.col(key).cast("long").alias("id"),
        F.regexp_replace(F.regexp_replace(F.coalesce(F.col(url), F.lit("")), "\r", "%0D"), "\n", "%0A").alias("url"),
        body.alias("body"),
        sha1_base32(body).alias("digest"),
        F.octet_length(body).cast("long").alias("bytes"),
    )
    # Only payloads that occur twice or more: the table is small unless copies abound, and Spark
    # broadcasts it or shuffles by its true size.
    firsts = stored(
        rows.filter(F.col("bytes") >= min_bytes)
        .groupBy(F.col("digest").alias("same"))
        .agg(F.max("id").alias("first"), F.count("*").alias("n"))
        .filter("n > 1 and first is not null")
        .drop("n"),
        "equal-payloads",
    )
    joined = rows.join(firsts, (F.col("digest") == F.col("same")) & (F.col("bytes") >= min_bytes), "left")
    again = F.col("first").isNotNull() & ~F.col("id").eqNullSafe(F.col("first"))

    def name(column: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(column).cast("string"), F.lit("")), F.lit(">"))

    record = F.concat(
        F.lit(MAGIC + "WARC-Type: "),
        F.when(again, F.lit("revisit")).otherwise(F.lit("response")),
        F.lit("\r\nWARC-Record-ID: "),
        name("id"),
        F.lit(f"\r\nWARC-Date: {date}\r\nWARC-Target-URI: "),
        F.col("url"),
        F.lit("\r\nWARC-Payload-Digest: sha1:"),
        F.col("digest"),
        F.lit("\r\nX-Payload-Length: "),
        F.col("bytes").cast("string"),
        F.when(again, F.concat(F.lit("\r\nWARC-Refers-To: "), name("first"))).otherwise(F.lit("")),
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "),
        F.when(again, F.lit("0")).otherwise(F.col("bytes").cast("string")),
        F.lit("\r\n\r\n"),
        F.when(again, F.lit("")).otherwise(F.col("body")),
        F.lit("\r\n"),
    )
    joined.select(record.alias("value")).write.option("lineSep", "\r\n").text(path)


def _chains(fragments: DataFrame) -> DataFrame:
    """The real records among ``(file, part, at, next)``, a row per possible record with its successor."""

    def leave(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        """Where a chain that enters this part at ``at`` leaves it."""
        rows = rows.sort_values("at")
        at, out = rows["at"].to_numpy(), rows["next"].to_numpy().copy()
        to = np.searchsorted(at, out)
        for i in range(len(at) - 1, -1, -1):
            if to[i] < len(at) and at[to[i]] == out[i]:
                out[i] = out[to[i]]
        return pd.DataFrame({"file": key[0], "at": at, "next": out})

    hops = stored(fragments.groupBy("file", "part").applyInPandas(leave, "file string, at long, next long"), "warc-hops")
    jumps = hops.select("file", F.col("at").alias("from"), F.col("next").alias("to"))
    entries = hops.filter("at = 0").select("file", "at")
    known, found = 0, entries.count()
    while found > known:
        far = entries.withColumnRenamed("at", "from").join(jumps, ["file", "from"]).select("file", F.col("to").alias("at"))
        entries = stored(entries.union(far.join(hops.select("file", "at"), ["file", "at"])).distinct(), "warc-entries")
        after = jumps.select("file", F.col("from").alias("to"), F.col("to").alias("end"))
        jumps = stored(jumps.join(after, ["file", "to"]).select("file", "from", F.col("end").alias("to")), "warc-jumps")
        known, found = found, entries.count()

    def follow(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        steps = dict(zip(rows["at"], rows["next"], strict=True))
        real = []
        for at in rows["at"][rows["entry"]]:
            while at in steps:
                real.append(at)
                at = steps.pop(at)
        return pd.DataFrame({"file": key[0], "at": real}, columns=["file", "at"])

    marked = fragments.join(entries.withColumn("entry", F.lit(True)), ["file", "at"], "left").fillna(False, ["entry"])
    return marked.groupBy("file", "part").applyInPandas(follow, "file string, at long")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """``(file, at, record_type, record_id, refers_to, url, payload_bytes, payload_digest)`` per record.

    Digests of responses are computed from the bytes read; a revisit has those of the payload it
    stands for. Records that no chain from the start of a file reaches don't exist: a file cut at
    its start or in a header gives those before the break. An empty folder gives no rows.
    """
    head = F.substring_index(F.col("value"), "\r\n\r\n", 1)
    whole = F.instr(F.col("value"), "\r\n\r\n") > 0

    def field(name: str) -> Column:
        found = F.regexp_extract(head, f"(?im)^{name}: *([^\\r\\n]*)", 1)
        return F.when(whole & (found != ""), found)

    lines = spark.read.option("lineSep", MAGIC).text(path)
    code = F.xxhash64("value").alias("code")
    size = F.octet_length("value").cast("long").alias("bytes")
    raw = (
        lines.select("value", "_metadata.file_path", "_metadata.file_block_start", F.monotonically_increasing_id().alias("n"))
        .select(
            F.col("file_path").alias("file"),
            F.col("file_block_start").alias("part"),
            "n",
            code,
            size,
            F.octet_length(head).cast("long").alias("head"),
            field("Content-Length").alias("size"),
            F.struct(
                field("WARC-Type").alias("record_type"),
                field("WARC-Record-ID").alias("record_id"),
                field("WARC-Refers-To").alias("refers_to"),
                field("WARC-Target-URI").alias("url"),
                field("X-Payload-Length").alias("payload_length"),
                F.substring_index(field("WARC-Payload-Digest"), ":", -1).alias("payload_digest"),
            ).alias("fields"),
            F.col("value").cast("binary").alias("value"),
        )
        .withColumn("size", F.expr("try_cast(size as long)"))
    )
    # A record without the magic in its payload is one fragment, and its digest is taken here.
    alone = F.coalesce(F.col("bytes") - F.col("head") - 8 == F.col("size"), F.lit(False))
    body = F.expr("substring(value, cast(head + 5 as int), cast(size as int))")
    rows = stored(raw.withColumn("digest", F.when(alone, sha1_base32(body))).drop("value"), "warc-fragments")
    by_file = Window.partitionBy("file").orderBy("part", "n")
    through = F.sum(F.col("bytes") + len(MAGIC)).over(by_file.rowsBetween(Window.unboundedPreceding, 0))
    end = F.sum(F.col("bytes") + len(MAGIC)).over(Window.partitionBy("file")) - len(MAGIC)
    # A fragment's place is that of the magic before it; the first one of a file has none.
    places = stored(
        rows.select(
            "file", "part", "n", "code", "bytes", "head", "size",
            end.alias("end"), (through - F.col("bytes") - 2 * len(MAGIC)).alias("at"),
        ),
        "warc-places",
    )
    possible = (
        places.withColumn("next", F.col("at") + len(MAGIC) + F.col("head") + F.col("size") + 8)
        .filter("at >= 0 and next <= end")
        .select("file", "part", "at", "next")
    )
    real = _chains(possible).withColumn("real", F.lit(True))
    last_real = F.last(F.when(F.col("real"), F.col("n")), True).over(Window.partitionBy("file").orderBy("at"))
    owned = stored(places.join(real, ["file", "at"], "left").withColumn("owner", last_real), "warc-owned")
    split = owned.filter("real is null and owner is not null").select("owner").distinct()

    def digest(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
        """Of a payload that holds the magic: its fragments, joined again."""
        parts = parts.sort_values("at")
        start = int(parts["head"].iloc[0]) + 4
        whole = MAGIC.encode().join(parts["value"])[start : start + int(parts["size"].iloc[0])]
        return pd.DataFrame({"n": [key[0]], "joined": [b32encode(sha1(whole).digest()).decode()]})

    # Few payloads hold the magic; only their fragments are read again, found by their content.
    parts = stored(owned.join(split, "owner").select("owner", "code", "bytes", "at", "head", "size"), "warc-split-payloads")
    values = (
        lines.select(code, size, F.col("value").cast("binary").alias("value"))
        .join(parts.select("code", "bytes"), ["code", "bytes"], "left_semi")
        .dropDuplicates(["code", "bytes"])
    )
    mended = parts.join(values, ["code", "bytes"]).groupBy("owner").applyInPandas(digest, "n long, joined string")
    f = F.col("fields")
    again = F.lower(f["record_type"]) == "revisit"
    return (
        owned.filter("real")
        .select("n", "at")
        .join(rows.select("n", "file", "size", "digest", "fields"), "n")
        .join(mended, "n", "left")
        .select(
            "file",
            "at",
            f["record_type"].alias("record_type"),
            f["record_id"].alias("record_id"),
            f["refers_to"].alias("refers_to"),
            f["url"].alias("url"),
            F.when(again, F.expr("try_cast(fields.payload_length as long)")).otherwise(F.col("size")).alias("payload_bytes"),
            F.when(again, f["payload_digest"]).otherwise(F.coalesce("joined", "digest")).alias("payload_digest"),
        )
    )
