"""Personal data in texts: fixed formats, and identifiers that the contexts of known ones reveal.

Entities of fixed formats (e-mail and IP addresses, card and phone numbers, long access tokens) are the seeds.
Words with a digit are candidate identifiers, and the two words before them, with digits masked, are their lexical
pattern. On the graph of patterns and identifiers, scores spread in turns: a pattern is as good as the share of its
identifiers that are known, an identifier as good as its best pattern. Candidates in the context of a good pattern
are found as well. Everything runs on column expressions.

Positions count characters and ends are exclusive. Null and empty texts hold nothing; rows that repeat an id and a
text get the same entities.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paisaline.llm.quality_rules import let
from paisaline.llm.tables import written
from paisaline.operators.joins import bounded_broadcast

#: Kinds in the order in which entities with the same start are listed.
KINDS = ("email", "ip", "card", "phone", "secret", "context")
FIXED_KINDS = KINDS[:4]
#: A pattern needs this many different known identifiers, and this score, to find others.
MIN_SUPPORT = 5
MIN_SCORE = 0.8

# A match can only begin where its run of characters begins, or where the last match ended. Saying so keeps the
# search linear on long runs.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
SECRET = r"(?<![A-Za-z0-9])[0-9a-f]{32,}+(?![A-Za-z0-9])"
#: Matches whose places are summed up together.
BLOCK = 128
#: Stands for a single separator between two digits while card numbers are searched.
JOINT = "￿"
CANDIDATE = r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D0-9]*+[0-9][^\x20\x09-\x0D]*+"
TWO_WORDS = r"(?<![^\x20\x09-\x0D])(?:[^\x20\x09-\x0D]++[\x20\x09-\x0D]++){2}$"


def find_all(text: Column, pattern: str) -> Column:
    """Start, end and value of all matches: what lies between them gives their positions.

    Positions are summed up within blocks of matches and then over the blocks, since a running sum over all matches
    would copy its growing list at each of them.
    """
    def sums(lengths: Column) -> Column:
        """The running sum before each item, and the total at the end."""
        return F.aggregate(lengths, F.array(F.lit(0)), lambda found, length: F.concat(
            found, F.array(F.element_at(found, -1) + length)))

    def placed(values: Column, gaps: Column) -> Column:
        parts = F.zip_with(values, F.slice(gaps, 1, F.size(values)), lambda value, gap: F.struct(
            value.alias("value"), F.length(gap).alias("gap"), (F.length(gap) + F.length(value)).alias("length")))
        firsts = F.filter(F.sequence(F.lit(0), F.size(values), F.lit(BLOCK)), lambda at: at < F.size(values))
        blocks = lambda parts: F.transform(firsts, lambda at: let(F.slice(parts, at + 1, F.lit(BLOCK)), lambda block: F.struct(
            block.alias("parts"), sums(F.transform(block, lambda part: part["length"])).alias("sums"))))
        spans = lambda blocks, before: F.flatten(F.transform(blocks, lambda block, number: F.transform(
            block["parts"], lambda part, at: let(
                F.get(before, number) + F.get(block["sums"], at) + part["gap"], lambda start: F.struct(
                    start.alias("start"), (start + F.length(part["value"])).alias("end"), part["value"].alias("value"))))))
        return let(parts, lambda parts: let(blocks(parts), lambda blocks: let(
            sums(F.transform(blocks, lambda block: F.element_at(block["sums"], -1))),
            lambda before: spans(blocks, before))))

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
               lambda values: placed(values, F.split(text, pattern, -1)))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """The check sum of card numbers: from the right, every second digit is doubled."""
    def total(backwards: Column) -> Column:
        return F.aggregate(F.sequence(F.lit(1), F.length(backwards)), F.lit(0), lambda s, at: s + let(
            F.substring(backwards, at, F.lit(1)).cast("int") * F.when(at % 2 == 0, 2).otherwise(1),
            lambda digit: F.when(digit > 9, digit - 9).otherwise(digit)))
    return let(F.reverse(digits), total) % 10 == 0


def _of_kind(text: Column, kind: str, possible: Column, pattern: str, valid) -> Column:
    """Entities of one kind; texts where none is ``possible`` are not searched."""
    found = F.transform(F.filter(find_all(text, pattern), lambda m: valid(m["value"])), lambda m: F.struct(
        m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), m["end"].alias("end")))
    return F.when(possible, found).otherwise(F.array().cast("array<struct<start:int,kind:int,end:int>>"))


def fixed_entities(text: Column) -> Column:
    """Entities of fixed formats as (start, kind number, end), sorted."""
    def search(value: Column) -> Column:
        joined = F.regexp_replace(F.translate(value, JOINT, "x"), "(?<=[0-9])[ -](?=[0-9])", JOINT)
        parts_fit = lambda ip: F.forall(F.split(ip, r"\."), lambda part: F.length(
            F.regexp_replace(part, "^0+", "")).between(0, 3) & (F.coalesce(F.regexp_replace(
                part, "^0+(?=[0-9])", "").try_cast("int"), F.lit(999)) <= 255))
        card = lambda run: let(_digits(run), lambda d: F.length(d).between(12, 19) & passes_luhn(d))
        return F.array_sort(F.concat(
            _of_kind(value, "email", F.contains(value, F.lit("@")), EMAIL, lambda _: F.lit(True)),
            _of_kind(value, "ip", value.rlike(r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]"), IP, parts_fit),
            _of_kind(joined, "card", value.rlike("[0-9](?:[ -]?[0-9]){11}"), f"[0-9{JOINT}]{{2,}}+", card),
            _of_kind(value, "phone", value.rlike(r"\+[0-9]"), PHONE,
                     lambda phone: F.length(_digits(phone)).between(9, 15)),
            _of_kind(value, "secret", value.rlike("[0-9a-f]{32}"), SECRET, lambda _: F.lit(True))))
    return let(F.coalesce(text, F.lit("")), search)


def candidates(text: Column, entities: Column) -> Column:
    """Words with a digit: the pattern before them, their place and value, and whether a known entity is in them."""
    edge = r"^[^A-Za-z0-9]+|[^A-Za-z0-9]+$"

    def described(words: Column, gaps: Column, word: Column, at: Column) -> Column:
        # The two candidates before a word, and what lies between, hold the two words before it.
        earlier = lambda back: F.coalesce(F.get(words, at - back)["value"], F.lit(""))
        before = F.concat(earlier(2), F.coalesce(F.get(gaps, at - 1), F.lit("")), earlier(1), F.get(gaps, at))
        context = F.regexp_extract(before, TWO_WORDS, 0)
        lead = F.length(word["value"]) - F.length(F.regexp_replace(word["value"], "^[^A-Za-z0-9]+", ""))
        value = F.regexp_replace(word["value"], edge, "")
        return F.struct(
            F.regexp_replace(F.lower(F.trim(context)), "[0-9]", "0").alias("pattern"),
            (word["start"] + lead).alias("start"), (word["start"] + lead + F.length(value)).alias("end"),
            F.lower(value).alias("value"), F.exists(entities, lambda known: (known["start"] < word["end"]) & (
                known["end"] > word["start"])).alias("known"))

    found = let(find_all(text, CANDIDATE), lambda words: let(F.split(text, CANDIDATE, -1), lambda gaps: F.transform(
        words, lambda word, at: described(words, gaps, word, at))))
    return F.when(text.rlike("[0-9]"), F.filter(found, lambda word: word["pattern"] != ""))


def scan(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(id, text_key, entities, candidates)`` for each row; texts themselves are left behind."""
    named = docs.select(F.col(doc_id).alias("id"), F.xxhash64(text).alias("text_key"), F.col(text).alias("text"))
    known = named.withColumn("entities", fixed_entities(F.col("text")))
    return known.select("id", "text_key", "entities",
                        let(F.col("entities"), lambda found: candidates(F.col("text"), found)).alias("candidates"))


def learn_patterns(scanned: DataFrame, min_support: int = MIN_SUPPORT, min_score: float = MIN_SCORE) -> DataFrame:
    """``(pattern, score)`` of the patterns whose candidates are identifiers.

    Scores only rise from turn to turn. The last turn adds no pattern and raises no score by a thousandth, as a higher
    score can still bring in a further pattern.
    """
    edges = scanned.select(F.explode("candidates").alias("word")).groupBy("word.pattern", "word.value") \
        .agg(F.max("word.known").cast("double").alias("seed"))
    # Patterns that precede few different values can't reach the support.
    frequent = edges.groupBy("pattern").count().where(F.col("count") >= min_support).select("pattern")
    edges = written(edges.join(frequent, "pattern", "left_semi"), "pattern-graph")
    scores = edges.select("value", F.col("seed").alias("score")).groupBy("value").agg(F.max("score").alias("score"))
    before = (0, 0)
    while True:
        patterns = edges.join(scores, "value").groupBy("pattern").agg(
            F.avg("score").alias("score"), F.sum("score").alias("support")) \
            .where((F.col("support") >= min_support) & (F.col("score") >= min_score)).select("pattern", "score")
        patterns = written(patterns, "patterns")
        state = tuple(patterns.agg(F.count("*"), F.coalesce(F.sum(F.floor(F.col("score") * 1000)), F.lit(0))).first())
        if state <= before:
            return patterns
        before = state
        reached = edges.join(patterns, "pattern", "left").groupBy("value").agg(
            F.greatest(F.max("seed"), F.coalesce(F.max("score"), F.lit(0.0))).alias("score"))
        scores = reached


def discovered(scanned: DataFrame, patterns: DataFrame) -> DataFrame:
    """``(id, text_key, found)``: unknown candidates in the context of a good pattern, where there are any."""
    words = scanned.select("id", "text_key", F.explode("candidates").alias("word")).where("not word.known")
    return words.join(bounded_broadcast(patterns), F.col("word.pattern") == F.col("pattern")) \
        .groupBy("id", "text_key").agg(F.collect_set(F.struct(
            F.col("word.start").alias("start"), F.lit(KINDS.index("context")).alias("kind"),
            F.col("word.end").alias("end"))).alias("found"))


def find_entities(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(id, text_key, entities)``: all entities of each row as (start, kind number, end), sorted."""
    scanned = written(scan(docs, doc_id, text), "scanned-texts")
    more = discovered(scanned, learn_patterns(scanned)).select(
        F.col("id").alias("_match_id"), F.col("text_key").alias("_match_key"), "found")
    same = F.col("id").eqNullSafe(F.col("_match_id")) & F.col("text_key").eqNullSafe(F.col("_match_key"))
    return scanned.join(more, same, "left").select("id", "text_key", F.when(F.col("found").isNull(), F.col("entities"))
                                                   .otherwise(F.array_sort(F.concat("entities", "found")))
                                                   .alias("entities"))


def masked(text: Column, entities: Column) -> Column:
    """The text with ``<KIND>`` in place of each entity; overlapping ones are one range, named by the first."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    names = F.array(*[F.lit(f"<{kind.upper()}>") for kind in KINDS])
    step = lambda state, span: F.when(span["start"] < state["at"], F.struct(
        F.greatest(state["at"], span["end"]).alias("at"), state["parts"].alias("parts"))).otherwise(F.struct(
        span["end"].alias("at"), F.concat(state["parts"], F.array(
            F.substring(text, state["at"] + 1, span["start"] - state["at"]),
            F.get(names, span["kind"]))).alias("parts")))
    return F.aggregate(entities, start, step, lambda state: F.concat(
        F.concat_ws("", state["parts"]), F.substring(text, state["at"] + 1, F.length(text))))


def mask_entities(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with every entity in ``text`` masked; all rows and columns stay."""
    found = find_entities(docs, doc_id, text).where(F.size("entities") > 0).select(
        F.col("id").alias("_match_id"), F.col("text_key").alias("_match_key"), F.col("entities").alias("_entities")) \
        .dropDuplicates(["_match_id", "_match_key"])
    same = F.col(doc_id).eqNullSafe(F.col("_match_id")) & (F.xxhash64(text) == F.col("_match_key"))
    joined = docs.join(bounded_broadcast(written(found, "entities")), same, "left")
    return joined.withColumn(text, F.when(F.col("_entities").isNull(), F.col(text))
                             .otherwise(masked(F.col(text), F.col("_entities")))).select(*docs.columns)
