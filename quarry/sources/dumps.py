"""Wiki page dumps: parsing, unnesting and quarantine.

A dump is one file holding one JSON object ``{"mediawiki": {"page": [...], ...}}`` or one
XML document ``<mediawiki><page>...</page>...</mediawiki>``. Dumps arrive as a table of files
``(file_id, path, body)``: either such a table directly, or files on disk read whole with
``read_dump_folder``. A multi-line file cannot be split, so each file is parsed by one task,
inside that task, with a declared schema; pages are unnested and spread afterwards.

Malformed files never stop a job and are never dropped silently: every file gets a reason,
null for a good file, and the bad ones go to a quarantine table.

JSON reasons, first match wins:

* ``not_json``        the body is not one JSON object
* ``page_not_array``  ``mediawiki`` is not an object, or ``mediawiki.page`` is present, not
                      null and not an array of objects
* ``bad_page``        some page id is present, not null and not an integer

Good files are parsed once, with the full schema, as the only item of a list, so that text after the
object shows. Only a file whose full parse fails is parsed again, with looser schemas, to find its
reason; ``CASE WHEN`` evaluates these lazily, so the extra parses cost nothing for good files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.columns import let

CURRENT = "content"  # current layout: text in revision.text.content
LEGACY = "__text"  # old layout: text in revision.text.__text
CORRUPT = "_corrupt_record"
PAGES_SCHEMA = "file_id bigint, pos int, id bigint, title string, content string"
QUARANTINE_SCHEMA = "source string, file_id bigint, path string, reason string"


def _with_corrupt(fields: list[T.StructField]) -> T.StructType:
    return T.StructType(fields + [T.StructField(CORRUPT, T.StringType())])


def page_type() -> T.StructType:
    """A page of either layout: the text struct carries both ``content`` and ``__text``."""
    text = T.StructType([T.StructField(CURRENT, T.StringType()), T.StructField(LEGACY, T.StringType())])
    return T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("title", T.StringType()),
            T.StructField("revision", T.StructType([T.StructField("text", text)])),
        ]
    )


def dump_schema() -> T.StructType:
    """The declared schema of a JSON dump of either layout.

    One parse serves both layouts; the reader then picks the text field of its layout.
    """
    return T.StructType([T.StructField("mediawiki", T.StructType([T.StructField("page", T.ArrayType(page_type()))]))])


def _mw(page_type_: T.DataType) -> T.StructType:
    return _with_corrupt([T.StructField("mediawiki", T.StructType([T.StructField("page", page_type_)]))])


# Looser schemas, each accepting everything the next reason rejects.
_ANY_OBJECT = _with_corrupt([T.StructField("mediawiki", T.StringType())])
_MW_OBJECT = _mw(T.StringType())
_PAGE_ARRAY = _mw(T.ArrayType(T.StringType()))
_PAGE_OBJECTS = _mw(T.ArrayType(T.MapType(T.StringType(), T.StringType())))
_PAGE_IDS = _mw(T.ArrayType(T.StructType([T.StructField("id", T.LongType())])))
# Tolerant page schema for good files whose full parse failed on some other field.
_LOOSE = _mw(
    T.ArrayType(
        T.StructType(
            [
                T.StructField("id", T.LongType()),
                T.StructField("title", T.StringType()),
                T.StructField("revision", T.StringType()),
            ]
        )
    )
)
_OPTS = {
    "columnNameOfCorruptRecord": CORRUPT,
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}
_LISTED = _with_corrupt([T.StructField("d", T.ArrayType(T.StringType()))])
_WRAPPED = _with_corrupt([T.StructField("d", T.StringType())])


def _fails(body: Column, schema: T.StructType) -> Column:
    return F.from_json(body, schema, _OPTS)[CORRUPT].isNotNull()


_JSON_SPACE = " \t\n\r"


def _one_object(body: Column) -> Column:
    # Spark's reader stops after the first complete value. Inside a list, more values or other
    # text after it show; a surplus bracket that would end the list early can't end an object.
    def alone(listed: Column) -> Column:
        return listed[CORRUPT].isNull() & (F.size(listed["d"]) == 1)

    listed = F.from_json(F.concat(F.lit('{"d":['), body, F.lit("]}")), _LISTED, _OPTS)
    wrapped = F.concat(F.lit('{"d":'), body, F.lit("}"))
    return F.ltrim(body, F.lit(_JSON_SPACE)).startswith("{") & let(listed, alone) & ~_fails(wrapped, _WRAPPED)


def _null_page(body: Column) -> Column:
    pages = F.from_json(body, _PAGE_ARRAY, _OPTS)["mediawiki"]["page"]
    return F.coalesce(F.exists(pages, lambda p: p.isNull()), F.lit(False))


def json_reason(body: Column) -> Column:
    """Why a body is not a readable JSON dump, or null. Evaluate only for failed full parses."""
    return (
        F.when(_fails(body, _ANY_OBJECT) | ~_one_object(body), F.lit("not_json"))
        .when(
            _fails(body, _MW_OBJECT) | _fails(body, _PAGE_ARRAY) | _fails(body, _PAGE_OBJECTS) | _null_page(body),
            F.lit("page_not_array"),
        )
        .when(_fails(body, _PAGE_IDS), F.lit("bad_page"))
    )


def _loose_pages(body: Column) -> Column:
    loose = F.from_json(body, _LOOSE, _OPTS)["mediawiki"]["page"]
    text_t = page_type()["revision"].dataType

    def fix(p: Column) -> Column:
        rev = F.from_json(p["revision"], text_t)
        return F.struct(p["id"].alias("id"), p["title"].alias("title"), rev.alias("revision"))

    return F.transform(loose, fix)


def parse_json_dumps(files: DataFrame) -> DataFrame:
    """``(file_id, path, reason, pages)``: one row per file; ``pages`` is null for bad files."""
    # Spark's reader stops after the first complete value, so a surplus bracket hides the field at the end.
    listed = _with_corrupt([T.StructField("d", T.ArrayType(dump_schema())), T.StructField("end", T.IntegerType())])
    whole = F.concat(F.lit('{"d":['), F.col("body"), F.lit('],"end":1}'))
    parsed = files.select("file_id", "path", "body", F.from_json(whole, listed, _OPTS).alias("_j"))
    found = F.get("_j.d", F.lit(0))["mediawiki"]["page"]
    whole_pages = ~F.coalesce(F.exists(found, lambda p: p.isNull()), F.lit(False))
    alone = F.coalesce((F.size("_j.d") == 1) & (F.col("_j.end") == 1), F.lit(False))
    object_ = F.ltrim("body", F.lit(_JSON_SPACE)).startswith("{")
    ok = F.col(f"_j.{CORRUPT}").isNull() & alone & object_ & whole_pages
    reason = F.when(ok, F.lit(None).cast("string")).otherwise(json_reason(F.col("body")))
    with_reason = parsed.select("file_id", "path", "body", "_j", reason.alias("reason"))
    pages = (
        F.when(ok, found)
        .when(F.col("reason").isNull(), _loose_pages(F.col("body")))
    )
    return with_reason.select("file_id", "path", "reason", pages.alias("pages"))


def _unnest(parsed: DataFrame, text_path: str) -> DataFrame:
    good = parsed.where(F.col("reason").isNull())
    exploded = good.select("file_id", F.posexplode("pages").alias("pos", "p"))
    return exploded.select(
        F.col("file_id").cast("long"),
        F.col("pos").cast("int"),
        F.col("p.id").try_cast("long").alias("id"),
        F.col("p.title").alias("title"),
        F.col(f"p.{text_path}").alias("content"),
    )


def in_folder(files: DataFrame, folder: str | None) -> DataFrame:
    """Files whose path starts with ``folder/``; all files when ``folder`` is None."""
    if folder is None:
        return files
    return files.where(F.col("path").startswith(f"{folder}/"))


def folder_of(path: Column) -> Column:
    """The part of a path before the first '/'."""
    return F.substring_index(path, "/", 1)


def json_pages(files: DataFrame, folder: str | None = None, text_field: str = CURRENT) -> DataFrame:
    """One row per page entry of the good files: ``(file_id, pos, id, title, content)``."""
    parsed = parse_json_dumps(in_folder(files, folder))
    return unnest_json(parsed, text_field)


def unnest_json(parsed: DataFrame, text_field: str = CURRENT) -> DataFrame:
    """Page rows of the good files of a parsed dump table, text from the layout's field."""
    return _unnest(parsed, f"revision.text.{text_field}")


def json_quarantine(files: DataFrame) -> DataFrame:
    """``(source, file_id, path, reason)`` for every JSON dump that cannot be read."""
    parsed = parse_json_dumps(files.select("file_id", "path", "body"))
    return parsed.where(F.col("reason").isNotNull()).select(
        F.lit("json").alias("source"), F.col("file_id").cast("long"), "path", "reason"
    )


# --- XML ------------------------------------------------------------------------------------

XML_SCHEMA = _with_corrupt(
    [
        T.StructField(
            "page",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("id", T.StringType()),
                        T.StructField("title", T.StringType()),
                        T.StructField("revision", T.StructType([T.StructField("text", T.StringType())])),
                    ]
                )
            ),
        )
    ]
)
# Keep white space around the text: it changes token counts.
_XML_OPTS = {"columnNameOfCorruptRecord": CORRUPT, "mode": "PERMISSIVE", "ignoreSurroundingSpaces": "false"}


def _one_root(body: Column) -> Column:
    """Whether nothing but white space, comments and instructions follows the root element.

    The root's name may recur inside it, so its tags are counted: they must balance at the last one only.
    """
    plain = F.regexp_replace(body, r"(?s)<!\[CDATA\[.*?\]\]>|<!--.*?-->|<\?.*?\?>", "")

    def closed(text: Column) -> Column:
        name = F.concat(F.lit(r"\Q"), F.regexp_extract(text, r"<([^!?/\s>]+)", 1), F.lit(r"\E"))
        tags = F.regexp_extract_all(text, F.concat(F.lit("</?"), name, F.lit(r"""(?=[\s/>])(?:[^>"']|"[^"]*"|'[^']*')*>""")), F.lit(0))
        steps = F.transform(tags, lambda t: F.when(t.startswith("</"), -1).when(t.endswith("/>"), 0).otherwise(1))
        start = F.struct(F.lit(0).alias("depth"), F.lit(0).alias("roots"))

        def step(state: Column, change: Column) -> Column:
            depth = state["depth"] + change
            return F.struct(depth.alias("depth"), (state["roots"] + F.when(depth == 0, 1).otherwise(0)).alias("roots"))

        end = F.aggregate(steps, start, step)
        last = F.regexp_like(F.substring_index(text, "<", -1), F.concat(F.lit("^/"), name, F.lit(r"\s*>\s*$")))
        empty = F.regexp_like(text, F.lit(r"^\s*(<![^>]*>\s*)?<[^>]*/>\s*$"))
        return empty | (last & (end["depth"] == 0) & (end["roots"] == 1))

    return F.coalesce(let(plain, closed), F.lit(False))


def parse_xml_dumps(files: DataFrame) -> DataFrame:
    """``(file_id, path, reason, pages)``; reason ``not_xml`` for bodies that are not well-formed."""
    parsed = files.select(
        "file_id", "path", F.from_xml("body", XML_SCHEMA, _XML_OPTS).alias("_x"), _one_root(F.col("body")).alias("_one_root")
    )
    bad = F.col(f"_x.{CORRUPT}").isNotNull() | ~F.col("_one_root")
    return parsed.select(
        "file_id",
        "path",
        F.when(bad, F.lit("not_xml")).alias("reason"),
        F.when(~bad, F.col("_x.page")).alias("pages"),
    )


def xml_pages(files: DataFrame) -> DataFrame:
    """One row per page element of a well-formed file: ``(file_id, pos, id, title, content)``.

    Entities and CDATA are decoded and CR LF reads as LF; an empty text element gives null.
    """
    return xml_pages_of(parse_xml_dumps(files))


def xml_pages_of(parsed: DataFrame) -> DataFrame:
    """Page rows of a parsed XML dump table."""
    rows = _unnest(parsed, "revision.text")
    return rows.withColumn("content", F.when(F.col("content") != "", F.col("content")))


def xml_quarantine(files: DataFrame) -> DataFrame:
    parsed = parse_xml_dumps(files)
    return parsed.where(F.col("reason").isNotNull()).select(
        F.lit("xml").alias("source"), F.col("file_id").cast("long"), "path", "reason"
    )


def quarantine(json_files: DataFrame, xml_files: DataFrame | None = None) -> DataFrame:
    """Every bad dump file of either kind."""
    q = json_quarantine(json_files)
    return q.unionByName(xml_quarantine(xml_files)) if xml_files is not None else q


# --- files on disk --------------------------------------------------------------------------

def read_dump_folder(spark: SparkSession, path: str) -> DataFrame:
    """Files under ``path`` as ``(file_id, path, body)``, each file whole in one row.

    ``file_id`` is a stable hash of the file's full path, so reruns give the same ids.
    """
    raw = spark.read.option("recursiveFileLookup", "true").text(path, wholetext=True)
    full = F.col("_metadata.file_path")
    return raw.select(F.xxhash64(full).alias("file_id"), full.alias("path"), F.col("value").alias("body"))


def pages_as_documents(pages: DataFrame) -> DataFrame:
    """``(id, title, content)`` of page rows."""
    return pages.select("id", "title", "content")
