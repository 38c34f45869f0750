"""Personal data in texts: known forms, and what stands where they usually stand.

Regular expressions find e-mail and IP addresses, payment cards and phone
numbers.  These are the seeds.  The words before them are patterns; a pattern
is good for a kind when most identifiers that follow it are of that kind, and a
form of identifier is when it mostly follows good patterns.  The two scores
feed each other for a few rounds.  Identifiers of a good form after a good
pattern are then added, though no expression knew them.  All of it is built-in
expressions, joins and aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaseline.llm.common import save, whole_text

KINDS = ("email", "ip", "card", "phone")
#: Look-behinds and possessive repeats keep time linear and the stack flat in long tokens; they find the same matches.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
IDENTIFIER = r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+"
OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
#: Arrays grow by copying, so a text with many matches is taken in runs of so many parts (an even number: text and match take turns).
RUN = 128
MARK, OTHER = "\x01", "\x02"


def _with(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def matches(text: Column, pattern: str) -> Column:
    """All matches, leftmost first: ``start`` and ``end`` in characters, ``value``, and ``before``, the word in front."""
    parts = F.split(F.regexp_replace(F.translate(text, MARK, OTHER), pattern, f"{MARK}$0{MARK}"), MARK)
    none = F.array().cast("array<struct<start:int,end:int,value:string,before:string>>")

    def add(state: Column, part: Column) -> Column:
        end = state["at"] + F.char_length(part)
        before = F.substring_index(F.rtrim(F.translate(state["last"], "\n\t\r", "   ")), " ", -1)
        span = F.struct(state["at"].alias("start"), end.alias("end"), part.alias("value"), F.lower(before).alias("before"))
        return F.struct(end.alias("at"), (~state["inside"]).alias("inside"), part.alias("last"), F.when(state["inside"], F.concat(state["found"], F.array(span))).otherwise(state["found"]).alias("found"))

    def in_run(run: Column, at: Column) -> Column:
        return F.aggregate(run, F.struct(at.alias("at"), F.lit(False).alias("inside"), F.lit("").alias("last"), none.alias("found")), add)["found"]

    def starts(runs: Column) -> Column:
        first = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("all"))
        return F.aggregate(runs, first, lambda s, run: F.struct((s["at"] + F.char_length(F.array_join(run, ""))).alias("at"), F.concat(s["all"], F.array(s["at"])).alias("all")))["all"]

    def located(p: Column) -> Column:
        runs = F.transform(F.sequence(F.lit(1), F.size(p), F.lit(RUN)), lambda i: F.slice(p, i, RUN))
        return _with(runs, lambda r: F.flatten(F.zip_with(r, starts(r), in_run)))

    found = _with(parts, lambda p: F.when(F.size(p) > 1, located(p)).otherwise(none))
    return F.when(text.rlike("[0-9@]"), found).otherwise(none)


def _luhn(digits: Column) -> Column:
    """Whether the last digit checks the others: every second one from the right counts twice, by its digit sum."""
    total = F.aggregate(
        F.sequence(F.lit(1), F.length(digits)),
        F.lit(0),
        lambda s, i: s + _with(F.substring(digits, -i, F.lit(1)).cast("int") * (F.lit(2) - i % 2), lambda d: F.when(d > 9, d - 9).otherwise(d)),
    )
    return total % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(12, 19), _luhn(digits)).otherwise(False)
    return F.length(digits).between(9, 15) if kind == "phone" else F.lit(True)


def known_spans(text: Column, kind: str) -> Column:
    """``start``, ``rank`` (the kind's place in ``KINDS``) and ``end`` of all valid matches of one kind."""
    valid = F.filter(matches(text, PATTERNS[kind]), lambda m: _valid(kind, m["value"]))
    return F.transform(valid, lambda m: F.struct(m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("rank"), m["end"].alias("end")))


def _identifiers(text: Column, known: Column) -> Column:
    """Words with a digit or ``@``: span, word before, hash of the general form, and the kind's rank where a known span has it."""

    # One step after the other, so that no expression on the value runs again for every known span.
    def opened(m: Column) -> Column:
        return F.struct(F.regexp_replace(m["value"], "^[^A-Za-z0-9+]+", "").alias("core"), m["end"].alias("end"), m["before"].alias("pattern"))

    def closed(m: Column) -> Column:
        core = F.regexp_replace(m["core"], r"(?<![^A-Za-z0-9])[^A-Za-z0-9]++\z", "")
        return F.struct((m["end"] - F.char_length(m["core"])).alias("start"), core.alias("core"), m["pattern"].alias("pattern"))

    def placed(m: Column) -> Column:
        return F.struct(m["start"].alias("start"), (m["start"] + F.char_length(m["core"])).alias("end"), m["core"].alias("core"), m["pattern"].alias("pattern"))

    def described(m: Column) -> Column:
        form = F.regexp_replace(F.regexp_replace(F.regexp_replace(m["core"], "[a-z]+", "a"), "[A-Z]+", "A"), "[0-9]", "9")
        over = F.filter(known, lambda s: (s["start"] < m["end"]) & (s["end"] > m["start"]))
        seed = F.element_at(F.concat(F.transform(over, lambda s: s["rank"]), F.array(F.lit(-1))), 1)
        return F.struct(m["start"].alias("start"), m["end"].alias("end"), m["pattern"].alias("pattern"), F.xxhash64(form).alias("form"), seed.alias("seed"))

    found = matches(text, IDENTIFIER)
    for step in (opened, closed, placed, described):
        found = F.transform(found, step)
    return F.filter(found, lambda m: m["end"] > m["start"])


def learn_forms(found: DataFrame, rounds: int = 3) -> DataFrame:
    """Scores of the pattern-form graph.

    ``found`` has a row for each identifier: ``pattern``, ``form`` and ``seed``
    (a rank, or -1).  Returns ``pattern``, ``form``, ``rank``, and the scores
    ``pattern_score`` and ``form_score`` between 0 and 1.
    """
    edges = save(found.groupBy("pattern", "form").agg(F.count("*").alias("n"), *[F.sum((F.col("seed") == k).cast("long")).alias(f"s{k}") for k in range(len(KINDS))]), "patterns")
    by_kind = F.explode(F.array(*[F.struct(F.lit(k).alias("rank"), F.col(f"s{k}").alias("seeds")) for k in range(len(KINDS))])).alias("k")
    edges = edges.select("pattern", "form", "n", by_kind).select("pattern", "form", "n", "k.*")
    forms = edges.groupBy("form", "rank").agg((F.sum("seeds") / F.sum("n")).alias("form_score")).where("form_score > 0")
    first = forms.withColumnRenamed("form_score", "first")
    for _ in range(rounds):
        # One more identifier of no kind keeps patterns seen once or twice from scoring high.
        patterns = edges.join(forms, ["form", "rank"], "left").groupBy("pattern", "rank").agg((F.sum(F.col("n") * F.coalesce("form_score", F.lit(0.0))) / (F.sum("n") + 1)).alias("pattern_score"))
        patterns = patterns.where("pattern_score > 0")
        spread = edges.join(patterns, ["pattern", "rank"]).groupBy("form", "rank").agg((F.sum(F.col("n") * F.col("pattern_score")) / F.sum("n")).alias("spread"))
        forms = save(spread.join(first, ["form", "rank"], "left").select("form", "rank", F.greatest("spread", F.coalesce("first", F.lit(0.0))).alias("form_score")), "forms")
    return edges.select("pattern", "form", "rank").join(patterns, ["pattern", "rank"]).join(forms, ["form", "rank"])


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, by start and kind, joined by commas."""
    name = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", F.element_at(name, s["rank"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text: str = "text", least_pattern: float = 0.5, least_form: float = 0.3) -> DataFrame:
    """The id of every row of ``docs`` with ``known`` and ``learned``, arrays of spans.

    A span has ``start`` and ``end`` in characters (end exclusive) and ``rank``, its
    kind's place in ``KINDS``.  ``known`` are the regular expressions' valid
    matches, leftmost and without overlap within a kind.  ``learned`` ones never
    overlap them.  Null text counts as empty and has neither; repeated rows are
    reported each.
    """
    rows = docs.select(F.col(id_col).alias("id"), whole_text(text).alias("text"))
    rows = rows.select("id", "text", F.concat(*[known_spans(F.col("text"), kind) for kind in KINDS]).alias("known"))
    rows = save(rows.select("id", "known", _identifiers(F.col("text"), F.col("known")).alias("identifiers"), F.monotonically_increasing_id().alias("row")), "identifiers")
    each = rows.select("row", F.explode("identifiers").alias("i")).select("row", "i.*")
    good = learn_forms(each).where((F.col("pattern_score") >= least_pattern) & (F.col("form_score") >= least_form))
    good = good.groupBy("pattern", "form").agg(F.max_by("rank", F.struct(F.col("pattern_score") * F.col("form_score"), -F.col("rank"))).alias("rank"))
    new = each.where("seed = -1").join(good, ["pattern", "form"]).groupBy("row").agg(F.collect_list(F.struct("start", "rank", "end")).alias("learned"))
    none = F.array().cast("array<struct<start:int,rank:int,end:int>>")
    return rows.join(new, "row", "left").select(F.col("id").alias(id_col), "known", F.coalesce("learned", none).alias("learned"))
