"""Personal data: fixed formats, and identifiers learned from their contexts.

Emails, IP addresses, payment cards and phone numbers have formats that regular
expressions and check digits settle.  Other identifiers (customer numbers,
account names, ...) are found by bootstrapping:

1.  Tokens that hold a digit or ``@`` are instances, and those that overlap an
    entity of fixed format are the seeds.
2.  The two words before an instance are its pattern; where a line holds only one
    word before it, the start of the line is the other.  A pattern is as sure as
    the share of its distinct instances that are known.
3.  Where a pattern has enough known instances and is sure enough, its other
    instances are accepted, whatever their form; but mere numbers only if a known
    instance of the pattern has the same shape.  What is accepted counts as known,
    so patterns are scored anew until nothing is added.

Everything runs as column expressions, joins and grouped sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermolake.llm.graph import Workspace

#: Formats, in the order in which spans that start together are listed.  Possessive
#: quantifiers and anchors at the start of a run keep long runs linear; \G lets a match
#: begin right where the last one ended.
FORMATS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A text without a match of this has no match of the format either.
_HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][\x20-]?[0-9]", "phone": r"\+[0-9]"}
#: A whole token with a digit or @ in it.
TOKEN = r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D0-9@]*+[0-9@][^\x20\x09-\x0D]*+"

#: Distinct known instances that a pattern needs; share of them that makes it sure.
SUPPORT, SURE = 5, 0.8
#: Shorter tokens are no identifiers.
SHORTEST = 5
#: Characters before a token that are searched for its context first; longer words are looked up in the whole text.
_NEAR = 200


def _let(value: Column, body) -> Column:
    """``body(value)``, with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def matches(text: Column, pattern: str) -> Column:
    """array<struct<start, end, text>> of a pattern's matches, in characters.

    What stands between the matches gives their places.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    start = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start:int,end:int,text:string>>)").alias("spans"))

    def add(state: Column, pair: Column) -> Column:
        begin = state["at"] + F.length(pair["gap"])
        end = begin + F.length(pair["text"])
        span = F.struct(begin.alias("start"), end.alias("end"), pair["text"].alias("text"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    pairs = _let(gaps, lambda g: F.zip_with(F.slice(g, 1, F.size(g) - 1), found, lambda gap, t: F.struct(gap.alias("gap"), t.alias("text"))))
    return F.aggregate(pairs, start, add)["spans"]


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether digits pass the check sum of payment cards."""
    def value(digit: Column, i: Column) -> Column:
        double = digit.cast("int") * 2
        return F.when(i % 2 == 1, F.when(double > 9, double - 9).otherwise(double)).otherwise(digit.cast("int"))
    each = F.transform(F.split(F.reverse(digits), ""), value)
    return F.aggregate(each, F.lit(0), lambda total, x: total + F.coalesce(x, F.lit(0))) % 10 == 0


def _holds(kind: str, text: Column) -> Column:
    """Whether a match of a format is valid."""
    if kind == "ip":
        part = lambda x: F.ltrim(x, F.lit("0"))
        return F.forall(F.split(text, r"\."), lambda x: (F.length(part(x)) < 3) | (F.length(part(x)) == 3) & (part(x) <= "255"))
    size = F.length(_digits(text))
    if kind == "card":
        return size.between(12, 19) & _luhn(_digits(text))
    return size.between(9, 15) if kind == "phone" else F.lit(True)


def fixed_spans(text: Column) -> Column:
    """array<struct<start, kind, end>> of entities of fixed format; ``kind`` counts from 0 in FORMATS."""
    none = F.expr("cast(array() as array<struct<start:int,kind:int,end:int>>)")

    def of(k: int, kind: str) -> Column:
        valid = F.filter(matches(text, FORMATS[kind]), lambda m: _holds(kind, m["text"]))
        spans = F.transform(valid, lambda m: F.struct(m["start"].alias("start"), F.lit(k).alias("kind"), m["end"].alias("end")))
        return F.when(text.rlike(_HINTS[kind]), spans).otherwise(none)

    return F.sort_array(F.concat(*(of(k, kind) for k, kind in enumerate(FORMATS))))


def _instances(text: Column) -> Column:
    """Tokens with a digit or @: where they stand, the words before them, and their shape.

    Two words on the same line count, or a line break (also for the start of the text) and one word.
    """
    # Read backwards, so that the search starts at the token.
    words = r"^[\x20\x09]+([^\x20\x09-\x0D]+(?:[\x20\x09]+[^\x20\x09-\x0D]+|[\x20\x09]*[\x0A-\x0D]))"

    def before(m: Column, size: Column) -> Column:
        start = F.when(size >= m["start"], "\n").otherwise("")
        return F.regexp_extract(F.reverse(F.concat(start, F.substring(text, m["start"] - F.least(size, m["start"]) + 1, F.least(size, m["start"])))), words, 1)

    def context(m: Column) -> Column:
        near = before(m, F.lit(_NEAR))
        # A word that is cut off or doesn't fit leaves no context, or one that fills what was searched.
        far = (m["start"] > _NEAR) & ((near == "") & ~F.substring(text, m["start"] - 1, 2).rlike("[\\x0A-\\x0D]") | (F.length(near) > _NEAR - 20))
        left = F.lower(F.reverse(F.when(far, before(m, m["start"])).otherwise(near)))
        left = F.regexp_replace(left, r"^[\x0A-\x0D][\x20\x09]*", "\n")
        core = F.regexp_replace(m["text"], r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$", "")
        shape = F.regexp_replace(F.regexp_replace(core, r"\p{L}+", "a"), r"\p{N}+", "0")
        from_ = m["start"] + F.length(F.regexp_extract(m["text"], r"^[^\p{L}\p{N}]*", 0))
        return F.struct(from_.alias("start"), (from_ + F.length(core)).alias("end"), F.lower(core).alias("name"), left.alias("left"),
                        shape.alias("shape"))
    return F.filter(F.transform(matches(text, TOKEN), context), lambda x: (x["left"] != "") & (F.length(x["name"]) >= SHORTEST))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row a document: ``doc_id``, ``base`` and ``learned``.

    ``base`` holds the entities of fixed format, array<struct<start, kind, end>>
    in characters, the end exclusive; ``learned`` the other identifiers found by
    their context, array<struct<start, end>>, none of which overlaps a base one; they
    have five characters or more, a digit or ``@`` among them.
    Null texts count as empty.  Repeated rows come back as often as given.  Rows
    without doc_id have no learned identifiers.
    """
    spotted, learned = _found(docs)
    return spotted.select("doc_id", "text_id", "base").join(learned, ["doc_id", "text_id"], "left").select(
        "doc_id", "base", F.coalesce("learned", F.expr("cast(array() as array<struct<start:int,end:int>>)")).alias("learned"))


def _sure_patterns(edges: DataFrame) -> DataFrame:
    """Patterns with enough known instances, both in number and as a share of all."""
    return (edges.groupBy("left").agg(F.count_if("known").alias("n"), F.count("*").alias("all"))
            .where((F.col("n") >= SUPPORT) & (F.col("n") >= SURE * F.col("all"))).select("left"))


def _found(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Entities of fixed format in each row, and learned identifiers by doc_id and hash of the text, both stored."""
    work = Workspace(docs.sparkSession, "personal_data")
    text = F.coalesce("text", F.lit(""))
    plain = F.expr("cast(array() as array<struct<start:int,end:int,name:string,left:string,shape:string>>)")
    spotted = work.store(docs.select("doc_id", F.xxhash64("text").alias("text_id"), fixed_spans(text).alias("base"),
                                     F.when(text.rlike("[0-9@]"), _instances(text)).otherwise(plain).alias("instances")), "spotted")
    one = spotted.where("doc_id is not null and size(instances) > 0").select("doc_id", "text_id", "base", F.explode("instances").alias("i"))
    inside = F.exists("base", lambda b: (b["start"] < F.col("i.end")) & (b["end"] > F.col("i.start")))
    seen = work.store(one.select("doc_id", "text_id", "i.*", inside.alias("inside")), "seen")

    # An edge joins a pattern and an instance, however often they meet.
    edges = work.store(seen.groupBy("left", "shape", "name").agg(F.max("inside").alias("known")), "edges0")
    known, turn = edges.where("known").count(), 0
    while True:
        sure = _sure_patterns(edges)
        shapes = edges.where("known").select("left", "shape").distinct().withColumn("usual", F.lit(True))
        accepted = (edges.join(sure, "left", "left_semi").join(shapes, ["left", "shape"], "left")
                    .where(F.col("usual") | F.col("shape").contains("a")).select("name").distinct().withColumn("found", F.lit(True)))
        turn += 1
        edges = work.store(edges.join(accepted, "name", "left").select("left", "shape", "name", (F.col("known") | F.col("found").isNotNull()).alias("known")),
                           f"edges{turn}")
        work.drop(f"edges{turn - 1}")
        before, known = known, edges.where("known").count()
        if known == before:
            break
    # Names are accepted for their patterns, not for being seeds elsewhere.
    names = (edges.join(_sure_patterns(edges), "left", "left_semi").where("known").select("name").distinct())
    learned = work.store(seen.where("not inside").join(names, "name", "left_semi").groupBy("doc_id", "text_id")
                         .agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("learned")), "learned")
    work.drop("seen", f"edges{turn}")
    return spotted, learned


def listed(base: Column, learned: Column | None = None) -> Column:
    """Spans as text, ``kind:start:end`` joined by commas, in order of start and kind."""
    names = F.array(*map(F.lit, [*FORMATS, "id"]))
    if learned is not None:
        base = F.sort_array(F.concat(base, F.transform(learned, lambda x: F.struct(
            x["start"].alias("start"), F.lit(len(FORMATS)).alias("kind"), x["end"].alias("end")))))
    return F.array_join(F.transform(base, lambda x: F.concat_ws(
        ":", F.element_at(names, x["kind"] + 1), x["start"].cast("string"), x["end"].cast("string"))), ",")


def redact(docs: DataFrame, mark: str = "[private]") -> DataFrame:
    """``docs`` with each personal detail in ``text`` replaced by ``mark``; all rows and columns stay.

    Texts without any, nulls and rows without doc_id among them, stay as they are,
    except that fixed formats are replaced there too.
    """
    found = _found(docs)[1].select(F.col("doc_id").alias("found_id"), "text_id", F.col("learned").alias("found_spans"))
    own = docs.select(F.struct(*docs.columns).alias("row"))
    joined = own.join(found, (F.col("row.doc_id") == F.col("found_id")) & (F.xxhash64("row.text") == F.col("text_id")), "left")
    text = F.col("row.text")
    more = F.coalesce(F.transform("found_spans", lambda x: F.struct(x["start"].alias("start"), F.lit(9).alias("kind"), x["end"].alias("end"))),
                      F.expr("cast(array() as array<struct<start:int,kind:int,end:int>>)"))
    spans = F.sort_array(F.concat(fixed_spans(text), more))

    def cut(state: Column, x: Column) -> Column:
        gap = F.when(x["start"] >= state["at"], F.concat(F.substring(text, state["at"] + 1, x["start"] - state["at"]), F.lit(mark))).otherwise("")
        return F.struct(F.greatest(state["at"], x["end"]).alias("at"), F.concat(state["out"], gap).alias("out"))

    clean = _let(F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), cut),
                 lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text) - s["at"])))
    changed = F.when(text.rlike("[0-9@]"), clean).otherwise(text)
    return joined.select(*(changed.alias("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))
