"""Personal identifiers in texts: fixed patterns, and others learned from their contexts.

Everything runs as column expressions.  E-mail and IP addresses, card and phone
numbers are found by pattern.  They are the seeds: the words before them make
context patterns, Spark scores each pattern by how many of its instances are
known identifiers, and instances of reliable patterns become known in turn.
A word in a reliable context is then an identifier too if its form allows it: a
user name or an address without a domain after words that e-mail addresses follow.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .columns import let
from .storage import stored

KINDS = ("email", "ip", "card", "phone")
#: Each pattern begins only where its first run of characters does, or where the
#: last match ended, so long runs cost no repeated attempts.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What a text must hold for its pattern to be tried.
HINTS = {"email": "@[A-Za-z0-9-]", "ip": r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]", "card": r"[0-9](?:[\x20-]?[0-9]){11}",
         "phone": r"\+[0-9]"}
#: Words that may be identifiers of some other form: with a digit, @ or _, a dot inside, [at], or two colons.
CANDIDATE = (r"(?<!\S)(?=[^\s0-9@_]*+[0-9@_]|[^\s.]++\.[^\s.]|[^\s\[(]++[\[(][Aa][Tt][\])]|[0-9A-Fa-f]*+:[0-9A-Fa-f]*+:)\S++")
CANDIDATE_HINT = r"[0-9@_]|[^\s.]\.[^\s.]|[\[(][Aa][Tt][\])]|:[0-9A-Fa-f]*+:"
#: What such a word must look like to be of a kind; four digits or more do for each.
MANY_DIGITS = "^(?:[^0-9]*+[0-9]){4}"
FORMS = {"email": r"^(?=\P{L}*+\p{L})(?:[^0-9@_]*+[0-9@_]|[^.]++\.[^.]|[^\[(]++[\[(][Aa][Tt][\])])",
         "ip": r"^\[?[0-9A-Fa-f]*+:[0-9A-Fa-f]*+:|^[0-9]++\.[0-9]++\.[0-9]", "card": MANY_DIGITS,
         "phone": "^(?:[^0-9]*+[0-9]){3}"}
SPANS = "array<struct<start:int,kind:int,end:int>>"
#: Pieces of a text, of some 2000 characters each, that can be searched one by one.
#: No fixed pattern reaches across a cut before white space, if a character that
#: none of them can have before a space stands there, if it is no plain space, or
#: if a plus sign follows.  Single words are parted by any white space.
PIECES = r"(?s).{2000}.*?(?:(?<![0-9\x20().+-])(?=\s)|(?=[^\S\x20])|(?=\x20\+))|.+"
WORD_PIECES = r"(?s).{2000}\S*+|.+"
#: Characters before an identifier that can hold its context.
NEAR = 60


def in_pieces(text: Column, pieces: str, body: Callable[[Column, Column, Column], Column]) -> Column:
    """The arrays that ``body`` gives for each piece of ``text``, one after the other.

    ``body`` takes the piece, its place in the text and the characters before it.
    Places within a piece are cheap to reach, so the time grows with the text and
    not with its square.
    """
    def each(cut: Column) -> Column:
        ends = F.aggregate(cut, F.array().cast("array<int>"), lambda a, x: F.concat(
            a, F.array(F.coalesce(F.get(a, F.size(a) - 1), F.lit(0)) + F.length(x))))
        return let(ends, lambda e: F.flatten(F.transform(cut, lambda x, i: body(
            x, F.coalesce(F.get(e, i - 1), F.lit(0)), F.coalesce(F.substring(F.get(cut, i - 1), F.lit(-NEAR), F.lit(NEAR)), F.lit(""))))))

    return let(F.regexp_extract_all(text, F.lit(pieces), F.lit(0)), each)


def _moved(spans: Column, by: Column) -> Column:
    return F.transform(spans, lambda s: F.struct((s["start"] + by).alias("start"), s["kind"].alias("kind"), (s["end"] + by).alias("end")))


def _places(text: Column, pattern: str, kind: int, valid=lambda match: F.lit(True)) -> Column:
    """Start, kind and end of the matches in ``text`` that are ``valid``, in code points."""
    cut = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))
    state = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))

    def step(a: Column, x: Column) -> Column:
        start = a["at"] + F.length(x["gap"])
        end = start + F.coalesce(F.length(x["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"))
        good = x["match"].isNotNull() & valid(x["match"])
        return F.struct(end.alias("at"), F.when(good, F.concat(a["spans"], F.array(span))).otherwise(a["spans"]).alias("spans"))

    return F.aggregate(cut, state, step, lambda a: a["spans"])


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the digits pass the Luhn check."""
    doubled = F.transform(F.sequence(F.lit(1), F.length(digits)), lambda i: (
        F.substring(F.reverse(digits), i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)))
    return F.aggregate(doubled, F.lit(0), lambda a, x: a + F.when(x > 9, x - 9).otherwise(x)) % 10 == 0


VALID = {
    "email": lambda m: F.lit(True),
    "ip": lambda m: F.forall(F.split(m, r"\."), lambda x: F.regexp_replace(x, "^0+(?=[0-9])", "").rlike(
        "^(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$")),
    "card": lambda m: F.when(F.length(_digits(m)).between(12, 19), _luhn(_digits(m))).otherwise(F.lit(False)),
    "phone": lambda m: F.length(_digits(m)).between(9, 15),
}


def base_spans(text: Column) -> Column:
    """The identifiers that the fixed patterns find, by start and kind; a null text has none."""
    return F.coalesce(in_pieces(text, PIECES, lambda piece, at, _: _moved(_piece_spans(piece), at)), F.array().cast(SPANS))


def _piece_spans(text: Column) -> Column:
    none = F.array().cast(SPANS)
    return F.array_sort(F.concat(*[
        F.when(text.rlike(HINTS[kind]), _places(text, PATTERNS[kind], k, VALID[kind])).otherwise(none)
        for k, kind in enumerate(KINDS)]))


def _before(text: Column, start: Column) -> Column:
    """The last two words in the characters near before a place, in lower case; null if there are fewer."""
    near = F.substring(text, F.greatest(start - NEAR + 1, F.lit(1)), F.least(start, F.lit(NEAR)))
    words = F.regexp_extract(F.lower(near), r"(\S+\s+\S+)\s*$", 1)
    return F.when(words != "", F.regexp_replace(words, r"\s+", " "))


def _forms(word: Column) -> Column:
    """The kinds that a word may be of by its form, a bit for each."""
    return let(word, lambda w: F.when(w.rlike(MANY_DIGITS), 2**len(KINDS) - 1).otherwise(
        sum((F.when(w.rlike(FORMS[kind]), 2**k).otherwise(0) for k, kind in enumerate(KINDS)), F.lit(0))))


def _seen(piece: Column, at: Column, before: Column, spans: Column) -> Column:
    """What is learned from: each span in a piece with its context, value and possible kinds."""
    return F.transform(spans, lambda s: let(
        F.substring(piece, s["start"] + 1, s["end"] - s["start"]), lambda word: F.struct(
            _before(F.concat(before, piece), s["start"] + F.length(before)).alias("context"), F.xxhash64(word).alias("value"),
            F.when(s["kind"] < 0, _forms(word)).otherwise(0).alias("forms"),
            F.struct((s["start"] + at).alias("start"), s["kind"].alias("kind"), (s["end"] + at).alias("end")).alias("span"))))


def _other_words(piece: Column, at: Column, before: Column) -> Column:
    """Candidates in a piece that no span in column base overlaps."""
    def apart(near: Column) -> Column:
        free = F.filter(_places(piece, CANDIDATE, -1), lambda c: ~F.exists(
            near, lambda b: (b["span"]["start"] < c["end"] + at) & (c["start"] + at < b["span"]["end"])))
        return _seen(piece, at, before, free)

    near = F.filter("known", lambda b: (b["span"]["start"] < at + F.length(piece)) & (at < b["span"]["end"]))
    return let(near, apart)


def _instances(found: DataFrame) -> DataFrame:
    """One row for each identifier or candidate with its context: key columns, context, value, span."""
    return found.select("doc_id", "text_key", F.explode("seen").alias("seen")).select("doc_id", "text_key", "seen.*")


def reliable_contexts(pairs: DataFrame, rounds: int, reliability: float, least_known: int) -> DataFrame:
    """Contexts whose instances are mostly known identifiers: (context, kind).

    ``pairs``: distinct (context, value, kind, forms), with a null kind for values
    not known yet and the kinds that their form allows.  In each round, a
    context's kind is the most frequent one, its score the share of known values
    among those that are known or may be of this kind, and such values in a
    context that scores at least ``reliability`` with ``least_known`` known
    values become known.
    """
    of_kind = F.array(*[F.count_if(F.col("kind").isNotNull() | (F.getbit("forms", F.lit(k)) == 1)) for k in range(len(KINDS))])
    for number in range(rounds):
        scored = pairs.groupBy("context").agg(
            F.count("kind").alias("known"), of_kind.alias("of_kind"), F.mode("kind", True).alias("learned"))
        scored = scored.withColumn("values", F.get("of_kind", F.col("learned")))
        reliable = stored(scored.where((F.col("known") >= least_known) & (F.col("known") >= reliability * F.col("values")))
                          .select("context", "learned"), "contexts")
        if number < rounds - 1:
            gained = pairs.join(reliable, "context").where(F.getbit("forms", F.col("learned")) == 1).groupBy("value").agg(F.min("learned").alias("gained"))
            pairs = stored(pairs.join(gained, "value", "left").select(
                "context", "value", F.coalesce("kind", "gained").alias("kind"), "forms"), "pairs")
    return reliable.select("context", F.col("learned").alias("kind"))


def find_identifiers(docs: DataFrame, rounds: int = 3, reliability: float = 0.6, least_known: int = 3) -> DataFrame:
    """Identifiers in each row of ``docs`` (doc_id, text): doc_id, text_key, base and spans.

    Both are arrays of (start, kind, end) in code points, the end excluded, by
    start and kind; kinds are numbered as in KINDS.  ``base`` comes from the
    fixed patterns; ``spans`` adds words that stand in a context learned from
    all texts and have a form that its kind allows; a name of letters alone is
    not told from other words.  text_key is a hash of the text.  Null
    and empty texts have none.  Other columns are not read.
    """
    text = F.col("text")
    seen = "array<struct<context:string,value:bigint,forms:int,span:struct<start:int,kind:int,end:int>>>"
    known = in_pieces(text, PIECES, lambda piece, at, before: _seen(piece, at, before, _piece_spans(piece)))
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text", F.coalesce(known, F.array().cast(seen)).alias("known"))
    other = F.when(text.rlike(CANDIDATE_HINT), in_pieces(text, WORD_PIECES, _other_words))
    rows = rows.withColumn("seen", F.concat("known", F.coalesce(other, F.array().cast(seen))))
    found = stored(rows.select("doc_id", "text_key", F.transform("known", lambda x: x["span"]).alias("base"),
                               F.filter("seen", lambda x: x["context"].isNotNull()).alias("seen")), "identifiers")
    known = F.when(F.col("span.kind") >= 0, F.col("span.kind"))
    pairs = _instances(found).groupBy("context", "value").agg(F.max(known).alias("kind"), F.max("forms").alias("forms"))
    contexts = reliable_contexts(stored(pairs, "pairs"), rounds, reliability, least_known)
    gained = (_instances(found).where("span.kind < 0").join(contexts, "context").where(F.getbit("forms", F.col("kind")) == 1)
              .groupBy("doc_id", "text_key").agg(F.collect_set(F.struct("span.start", "kind", "span.end")).alias("gained"))
              .withColumnsRenamed({"doc_id": "_doc", "text_key": "_text"}))
    on = F.col("doc_id").eqNullSafe(F.col("_doc")) & F.col("text_key").eqNullSafe(F.col("_text"))
    spans = F.array_sort(F.concat("base", F.coalesce("gained", F.array().cast(SPANS))))
    return found.join(gained, on, "left").select("doc_id", "text_key", "base", spans.alias("spans"))


def describe(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def redact(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind, such as [EMAIL]; of overlapping spans by that of the first."""
    def in_piece(piece: Column, at: Column, _: Column) -> Column:
        inside = F.filter(spans, lambda s: (s["start"] >= at) & (s["start"] < at + F.length(piece)))
        return F.array(_redact_piece(piece, _moved(inside, -at)))

    return F.when(F.size(spans) > 0, F.array_join(in_pieces(text, PIECES, in_piece), "")).otherwise(text)


def _redact_piece(text: Column, spans: Column) -> Column:
    names = F.array(*[F.lit(f"[{k.upper()}]") for k in KINDS])
    state = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(a: Column, s: Column) -> Column:
        gap = F.substring(text, a["at"] + 1, s["start"] - a["at"])
        return F.struct(F.greatest(a["at"], s["end"]).alias("at"), F.when(s["start"] < a["at"], a["parts"]).otherwise(
            F.concat(a["parts"], F.array(gap, F.get(names, s["kind"])))).alias("parts"))

    return F.aggregate(spans, state, step, lambda a: F.concat(
        F.array_join(a["parts"], ""), F.substring(text, a["at"] + 1, F.length(text))))


def redact_identifiers(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with the identifiers in column text replaced by their kinds; all rows and columns stay.

    Digits can belong to another number only once their neighbours are gone, so
    the fixed patterns are tried again on texts that changed.
    """
    found = (find_identifiers(docs, **options).where(F.size("spans") > 0).dropDuplicates(["doc_id", "text_key"])
             .select(F.col("doc_id").alias("_doc"), F.col("text_key").alias("_text"), "spans"))
    on = docs["doc_id"].eqNullSafe(found["_doc"]) & (F.xxhash64(docs["text"]) == found["_text"])
    text = F.when(found["spans"].isNotNull(), let(
        redact(docs["text"], found["spans"]), lambda t: redact(t, base_spans(t)))).otherwise(docs["text"])
    return docs.join(found, on, "left").select(*[text.alias(c) if c.lower() == "text" else docs[c] for c in docs.columns])
