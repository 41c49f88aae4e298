"""Removal of personal data and of the terms that give it away.

E-mail addresses, IP addresses, card numbers and phone numbers are found by pattern and checked. Each of
them is a protected entity, and so is the group it belongs to: the mail domain, the network, the card's
issuer or the phone numbers that differ in the last four digits only. Most single values are too rare to
learn from, their groups less so.

Terms that occur in the same documents as an entity may reveal it even where it is blanked out. How much
they reveal is estimated from the corpus: the pointwise mutual information of term and entity, as a share
of the information in the entity itself. It is 1 if the term occurs only in documents that hold the
entity. Terms above the threshold are generalised to a mark in all documents with that entity, if they
meet it in more documents than chance explains.

Only DataFrame functions are used. Null texts are empty and have no spans. Equal texts count once, so
copies of a document do not make its words telling; they are recognised by their digests, which also stand
for the texts wherever tables are joined. Rows are treated one by one, an empty table gives an empty
result, and texts count whole, however long.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from locuslake.llm.storage import written

# A run of name characters can hold only one address, so it is entered at its start or where the last
# match ended. Possessive quantifiers keep long runs from being tried again and again or from filling the stack.
NAME = "A-Za-z0-9._%+-"
OCTET = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
PATTERNS = {
    "email": rf"(?:\G|(?<![{NAME}]))[{NAME}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9]){12,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
SIGNS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
SPANS = "array<struct<kind: string, start: int, end: int, value: string>>"
WORD = r"[\p{L}\p{N}]+"
MIN_TEXTS = 3
MIN_DISCLOSURE = 0.9
# Least surprise, in nats, that all common documents of a term and an entity are chance: one in three million.
MIN_EVIDENCE = 15.0
# Terms in more than this share of the texts with entities are counted before they are paired with entities.
FREQUENT = 1e-4
# Tables of up to this many short rows are sent to every task; longer ones are joined by a shuffle.
MAX_BROADCAST = 200_000


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$")
    if kind == "card":
        return F.char_length(digits).between(13, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.char_length(digits).between(9, 15)
    return F.lit(True)


def _placed(text: Column, pattern: Column, kind: str) -> Column:
    """All matches of a pattern with their places, which follow from the lengths of what lies between."""
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    between = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found))
    pieces = F.zip_with(between, found, lambda gap, value: F.struct(F.char_length(gap).alias("gap"), value.alias("value")))

    none = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))

    def add(state: Column, piece: Column) -> Column:
        start = state["at"] + piece["gap"]
        end = start + F.char_length(piece["value"])
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), piece["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    def join(state: Column, part: Column) -> Column:
        moved = F.transform(part["spans"], lambda s: F.struct(
            s["kind"].alias("kind"), (s["start"] + state["at"]).alias("start"), (s["end"] + state["at"]).alias("end"), s["value"].alias("value")))
        return F.struct((state["at"] + part["at"]).alias("at"), F.concat(state["spans"], moved).alias("spans"))

    def placed(all_: Column) -> Column:
        # A growing array is copied for each new entry: short parts first, then one copy for each part.
        length = F.greatest(F.lit(64), F.ceil(F.sqrt(F.size(all_))).cast("int"))
        starts = F.sequence(F.lit(0), F.greatest(F.size(all_) - 1, F.lit(0)), length)
        parts = F.transform(starts, lambda start: F.aggregate(F.slice(all_, start + 1, length), none, add))
        return F.aggregate(parts, none, join, lambda state: state["spans"])

    # The list of one element gives the pieces a name, so that they are found once.
    return F.transform(F.array(pieces), placed)[0]


def base_spans(text: Column) -> Column:
    """Valid matches of all kinds, in the order of the kinds and then of their starts."""
    none = F.array().cast(SPANS)
    return F.concat(*[
        F.when(F.contains(text, F.lit(SIGNS[kind])), F.filter(_placed(text, F.lit(pattern), kind), lambda s: _valid(kind, s["value"])))
        .otherwise(none) for kind, pattern in PATTERNS.items()])


def _entities(spans: Column) -> Column:
    """Hashes of the values in the spans and of the groups they belong to."""
    def group(span: Column) -> Column:
        value, digits = F.lower(span["value"]), F.regexp_replace(span["value"], "[^0-9]", "")
        return (F.when(span["kind"] == "email", F.substring_index(value, "@", -1))
                .when(span["kind"] == "ip", F.substring_index(value, ".", 3))
                .when(span["kind"] == "card", F.substring(digits, 1, 6))
                .otherwise(F.regexp_replace(digits, "[0-9]{4}$", "")))

    return F.array_distinct(F.concat(F.transform(spans, lambda s: F.xxhash64(s["kind"], F.lower(s["value"]))),
                                     F.transform(spans, lambda s: F.xxhash64(F.lit("group"), s["kind"], group(s)))))


def _digest(text: Column) -> Column:
    return F.unhex(F.md5(text))


def _sent(table: DataFrame) -> DataFrame:
    """A stored table of short rows, sent to every task if it is small enough."""
    return F.broadcast(table) if table.count() <= MAX_BROADCAST else table


def disclosing_terms(texts: DataFrame, min_texts: int = MIN_TEXTS, min_disclosure: float = MIN_DISCLOSURE) -> DataFrame:
    """(digest, terms): for each text with telling terms a pattern of them; from rows of (text)."""
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0)))
    terms = F.filter(words, lambda word: F.char_length(word) > 2)
    spans = texts.select("text", _digest(F.col("text")).alias("digest"), base_spans(F.col("text")).alias("spans"))
    found = written(spans.select(F.monotonically_increasing_id().alias("row"), "digest", _entities(F.col("spans")).alias("entities"),
                                 F.when(F.size("spans") > 0, terms).alias("terms")), "text-entities")
    total = found.agg(F.count_distinct("digest").alias("total")).first()["total"]
    # Of equal texts only the first counts; texts without copies need no comparison.
    holders = found.where(F.size("entities") > 0)
    copied = holders.groupBy("digest").agg(F.min("row").alias("first"), F.count("*").alias("copies")).where("copies > 1")
    different = holders.join(copied.select("digest", "first"), "digest", "left").where("first IS NULL OR row = first")
    # Rarer entities cannot reach the support, so their terms need not be counted.
    entities = (different.select("digest", F.explode("entities").alias("entity")))
    counted = written(entities.groupBy("entity").agg(F.count("*").alias("with_entity")).where(F.col("with_entity") >= min_texts), "entities")
    listed = written(entities.join(counted, "entity").groupBy("digest").agg(
        F.collect_list(F.struct("entity", "with_entity")).alias("entities")), "listed-entities")
    pairs = different.select("digest", "terms").join(listed, "digest").select("entities", F.explode("terms").alias("term"))
    least = FREQUENT * listed.count()
    frequent = written(pairs.groupBy("term").agg(F.count("*").alias("seen")).where(F.col("seen") > least), "frequent-terms")

    def information(texts_: Column) -> Column:
        return F.log(F.lit(float(total)) / texts_)

    # The most that a term can disclose, if it occurs wherever it can with the entity and nowhere else.
    possible = F.filter("entities", lambda e: F.col("seen").isNull() | (
        information(F.greatest(F.col("seen"), e["with_entity"])) >= min_disclosure * information(e["with_entity"])))
    together = (pairs.join(frequent, "term", "left").select("term", F.explode(possible).alias("e"))
                .groupBy("term", "e.entity", "e.with_entity").agg(F.count("*").alias("together")))
    candidates = written(together.where((F.col("together") >= min_texts) & (
        F.col("together") * information(F.col("with_entity")) >= MIN_EVIDENCE)), "telling-candidates")
    wanted = _sent(written(candidates.select("term").distinct(), "candidate-terms"))
    # All copies of a text count as one together, so that sums can be formed before the shuffle.
    copies = _sent(written(found.groupBy("digest").agg(F.count("*").alias("copies")).where("copies > 1"), "copied-texts"))
    listed_words = (texts.select(_digest(F.col("text")).alias("digest"), words.alias("words")).join(copies, "digest", "left")
                    .select((1 / F.coalesce("copies", F.lit(1))).alias("part"), F.explode("words").alias("term")))
    with_term = listed_words.join(wanted, "term").groupBy("term").agg(F.round(F.sum("part")).alias("with_term"))
    mutual = F.log(F.lit(float(total)) * F.col("together") / (F.col("with_term") * F.col("with_entity")))
    telling = written(candidates.join(with_term, "term").where(mutual >= min_disclosure * information(F.col("with_entity")))
                      .select("entity", "term"), "telling-terms")
    pattern = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])(?:"), F.array_join(F.sort_array(F.collect_set("term")), "|"), F.lit(r")(?![\p{L}\p{N}])"))
    return written(holders.select("digest", F.explode("entities").alias("entity")).join(telling, "entity")
                   .groupBy("digest").agg(pattern.alias("terms")), "telling-texts")


def with_spans(documents: DataFrame, text: str = "text", min_texts: int = MIN_TEXTS,
               min_disclosure: float = MIN_DISCLOSURE) -> DataFrame:
    """(document, text, spans, terms): checked matches and, as a pattern, the terms to generalise.

    ``document`` holds all columns of the row.
    """
    telling = disclosing_terms(documents.select(F.coalesce(text, F.lit("")).alias("text")), min_texts, min_disclosure)
    packed = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("document"))
    own = F.coalesce(F.col("document")[text], F.lit(""))
    return packed.join(_sent(telling), _digest(own) == F.col("digest"), "left").select("document", own.alias("text"), base_spans(own).alias("spans"), "terms")


def personal_spans(documents: DataFrame, key: str = "doc_id", text: str = "text", **limits) -> DataFrame:
    """Per document: ``base``, the spans of personal data, and ``added``, those of telling terms."""
    found = with_spans(documents.select(key, text), text, **limits)
    added = F.when(F.col("terms").isNotNull(), F.filter(
        _placed(F.col("text"), F.col("terms"), "term"),
        lambda term: ~F.exists("spans", lambda span: (span["start"] < term["end"]) & (term["start"] < span["end"]))))
    return found.select(F.col("document")[key].alias(key), F.col("spans").alias("base"),
                        F.coalesce(added, F.array().cast(SPANS)).alias("added"))


# Marks stand for removed entities until all kinds are done. They are characters that no text may use.
MARKS = {"phone": "﷐", "card": "﷑", "email": "﷒", "ip": "﷓", "term": "﷔"}
MARK_CLASS = "﷐-﷓"


def sanitise(documents: DataFrame, text: str = "text", **limits) -> DataFrame:
    """The documents, with all their columns, with marks such as [EMAIL] in place of personal data.

    Phone and card numbers go first and may then be part of an address, which goes as a whole.
    """
    found = with_spans(documents, text, **limits)
    clean = F.col("text")
    for kind in ("phone", "card", "email", "ip"):
        pattern = PATTERNS[kind]
        if kind == "email":
            pattern = pattern.replace("%+-]", f"%+{MARK_CLASS}-]").replace("[A-Za-z0-9-]", f"[A-Za-z0-9{MARK_CLASS}-]")
        pieces = F.zip_with(F.split(clean, F.lit(pattern), -1), F.regexp_extract_all(clean, F.lit(pattern), F.lit(0)), lambda gap, value: F.concat(
            gap, F.when(value.isNull(), "").when(_valid(kind, value), MARKS[kind]).otherwise(value)))
        found = found.withColumn("text", F.when(F.size("spans") > 0, F.array_join(pieces, "")).otherwise(clean))
    found = found.withColumn("text", F.when(F.col("terms").isNotNull(), F.regexp_replace("text", F.col("terms"), F.lit(MARKS["term"]))).otherwise(F.col("text")))
    spelled = reduce(lambda column, kind: F.replace(column, F.lit(MARKS[kind]), F.lit(f"[{kind.upper()}]")), MARKS, F.col("text"))
    changed = F.when((F.size("spans") > 0) | F.col("terms").isNotNull(), spelled).otherwise(F.col("document")[text])
    return found.select(*[changed.alias(c) if c == text else F.col("document")[c].alias(c) for c in documents.columns])
