"""Find personal data in texts: by form, and by the words that stand around it.

Four kinds have a form of their own: e-mail addresses, IP addresses, card numbers and phone
numbers. Such numbers are also written in ways that no form covers, such as a phone
number without its country code. These are found by bootstrapping:

1. Numbers found by form are the seeds. The words next to a number are its patterns.
2. A pattern is trusted for a kind when nearly all different numbers next to it are known to be
   of that kind.
3. A number is taken for a kind when trusted patterns speak for it, and then counts as known.
   Steps 2 and 3 are repeated over the graph of patterns and numbers.

Everything is made of SQL functions. Texts are read once; what is shuffled are matches, never texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furrow.llm.components import materialize

KINDS = ("email", "ip", "card", "phone")
#: Different numbers that a pattern must stand next to, and the share of them that must be known
#: to be of one kind.
MIN_NUMBERS, MIN_TRUST = 5, 0.8
#: Combined trust from which a number is taken for a kind.
MIN_SCORE = 0.8
#: Rounds of scoring patterns and numbers.
ROUNDS = 3
#: Characters on either side of a number in which its neighbouring words are looked for.
CONTEXT = 40

# Forms of the four kinds. Runs are entered at their start only and never given back, which finds
# the same matches as the plain form in linear time.
_LOCAL = r"A-Za-z0-9._%+-"
FORMS = {
    "email": rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# Any number of 7 to 19 digits, in groups or not.
_NUMBER = r"(?<![A-Za-z0-9])[+(]?[0-9](?:[ ().-]{0,2}[0-9]){6,18}(?![A-Za-z0-9])"


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    """Whether digits end in their check digit: every second one from the right counts double."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda d, place: (
        F.when(place % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d >= "5", 9).otherwise(0))))
    return F.aggregate(values, F.lit(0), lambda total, value: total + value) % 10 == 0


def _holds(kind: Column, match: Column) -> Column:
    """Whether a match of a kind's form is one of the kind; other numbers always hold."""
    digits = _digits(match)
    size = F.length(digits)
    octets = F.forall(F.split(match, r"\."), lambda x: F.length(F.ltrim(x, F.lit("0"))).between(0, 3)
                      & (F.coalesce(x.try_cast("decimal(38,0)"), F.lit(0)) <= 255))
    # Cases are tried in turn, so that a rule only sees matches of its own kind.
    return (
        F.when(kind == "ip", octets)
        .when(kind == "card", F.when(size.between(16, 19), _passes_luhn(digits)).otherwise(False))
        .when(kind == "phone", size.between(8, 15))
        .otherwise(True)
    )


def _matches(text: Column, kind: str, form: str, needs: Column) -> Column:
    """Matches of a form with the text before each; the last entry is the text behind them all.

    Only the ends of these texts are kept, with their lengths.
    """
    between = F.transform(F.split(text, form, -1), lambda gap: F.struct(
        F.length(gap).alias("length"), F.left(gap, F.lit(CONTEXT)).alias("head"), F.right(gap, F.lit(CONTEXT)).alias("tail")))
    found = F.when(needs, F.regexp_extract_all(text, F.lit(form), F.lit(0)))
    return F.when(F.size(found) > 0, F.struct(F.lit(kind).alias("kind"), found.alias("found"), between.alias("between")))


def _scan(documents: DataFrame) -> DataFrame:
    """Numbered documents with the matches of all forms, stored so that texts are read once."""
    text = F.coalesce(F.col("text"), F.lit(""))
    digit = text.rlike("[0-9]")
    needs = {"email": F.contains(text, F.lit("@")), "phone": F.contains(text, F.lit("+"))}
    forms = [_matches(text, kind, form, needs.get(kind, digit)) for kind, form in {**FORMS, "number": _NUMBER}.items()]
    return materialize(documents.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
        F.filter(F.array(*forms), lambda x: x.isNotNull()).alias("forms"),
    ))


def _spans(scanned: DataFrame) -> DataFrame:
    """``row, kind, start, end, match, before, behind`` of every match that holds, in code points."""
    form = scanned.select("row", F.explode("forms").alias("form")).select("row", "form.*")
    following = F.slice("between", F.lit(2), F.size("between"))
    # Each match leaves with its own neighbours only; the text behind the last one has no match.
    cut = form.select("row", "kind", F.posexplode(F.arrays_zip("found", "between", following.alias("following")))).select(
        "row", "kind", F.col("pos").alias("place"), F.col("col.found").alias("match"), F.col("col.between").alias("before"),
        F.col("col.following.head").alias("behind")).where(F.col("match").isNotNull())
    so_far = Window.partitionBy("row", "kind").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("before.length") + F.length("match")).over(so_far)
    return cut.withColumn("end", end).where(_holds(F.col("kind"), F.col("match"))).select(
        "row", "kind", (F.col("end") - F.length("match")).alias("start"), "end", "match",
        F.col("before.tail").alias("before"), "behind")


def _free_numbers(spans: DataFrame) -> DataFrame:
    """Add ``free`` to numbers: whether no span found by form overlaps them."""
    formed = F.col("kind") != "number"
    order = Window.partitionBy("row").orderBy("start", (~formed).cast("int"), "end")
    covered = F.max(F.when(formed, F.col("end"))).over(order.rowsBetween(Window.unboundedPreceding, -1))
    following = F.min(F.when(formed, F.col("start"))).over(order.rowsBetween(1, Window.unboundedFollowing))
    free = (F.coalesce(covered, F.lit(0)) <= F.col("start")) & (F.coalesce(following, F.col("end")) >= F.col("end"))
    return spans.withColumn("free", free).where(~formed)


def _patterns() -> Column:
    """Patterns of a number: the word before it, the two words before it, and the words on both sides."""
    before = F.filter(F.split(F.lower("before"), r"[^\p{L}]+"), lambda w: w != "")
    behind = F.filter(F.split(F.lower("behind"), r"[^\p{L}]+"), lambda w: w != "")
    last, second, following = F.try_element_at(before, F.lit(-1)), F.try_element_at(before, F.lit(-2)), F.get(behind, F.lit(0))
    return F.array_compact(F.array(F.concat(last, F.lit(" #")), F.concat(second, F.lit(" "), last, F.lit(" #")),
                                   F.concat(last, F.lit(" # "), following)))


def learn_numbers(edges: DataFrame, known: DataFrame) -> DataFrame:
    """``number, kind`` of all numbers known or learnt.

    ``edges`` are the distinct pairs ``pattern, number``, ``known`` the seeds ``number, kind``. A
    pattern next to very many numbers sends one partial count per task. Each round's result is
    stored, so that plans don't grow with the rounds.
    """
    sizes = edges.groupBy("pattern").agg(F.count(F.lit(1)).alias("numbers")).where(F.col("numbers") >= MIN_NUMBERS)
    for _ in range(ROUNDS):
        trusted = (
            edges.join(known, "number")
            .groupBy("pattern", "kind")
            .agg(F.count(F.lit(1)).alias("hits"))
            .join(sizes, "pattern")
            .select("pattern", "kind", (F.col("hits") / F.col("numbers")).alias("trust"))
            .where(F.col("trust") >= MIN_TRUST)
        )
        doubt = F.exp(F.sum(F.ln(1.001 - F.col("trust"))))  # never the logarithm of zero
        scored = edges.join(trusted, "pattern").groupBy("number", "kind").agg((1 - doubt).alias("score"))
        best = scored.where(F.col("score") >= MIN_SCORE).groupBy("number") \
            .agg(F.max(F.struct("score", "kind"))["kind"].alias("kind"))
        known = materialize(known.unionByName(best.join(known, "number", "left_anti")))
    return known


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Spans of personal data in every document.

    ``documents`` needs ``doc_id`` (long) and ``text`` (null: empty); other columns are ignored.
    Returns one row per input row, repeated ones included: ``doc_id``, the number of spans found by
    form for each kind (``n_email``, ``n_ip``, ``n_card``, ``n_phone``), ``formed`` with these spans
    and ``spans`` with those learnt from context as well. Spans are arrays of ``kind_no, start,
    end``, in that order; positions count code points and ends are exclusive.
    """
    scanned = _scan(documents)
    spans = _spans(scanned)
    numbers = materialize(_free_numbers(spans).select("row", "start", "end", "free", _digits(F.col("match")).alias("number"),
                                                      _patterns().alias("patterns")))
    formed = spans.where("kind != 'number'")
    # A number seen in two forms is taken for the kind that is listed first.
    seeds = formed.select(_digits(F.col("match")).alias("number"), F.array_position(F.lit(list(KINDS)), F.col("kind")).alias("no")) \
        .where("number != ''").groupBy("number").agg(F.get(F.lit(list(KINDS)), F.min("no").cast("int") - 1).alias("kind"))
    edges = materialize(numbers.select(F.explode("patterns").alias("pattern"), "number").distinct())
    known = learn_numbers(edges, seeds.join(edges, "number", "left_semi"))
    learnt = numbers.where("free").join(known, "number").select("row", "kind", "start", "end", F.lit(True).alias("learnt"))
    both = formed.select("row", "kind", "start", "end", F.lit(False).alias("learnt")).unionByName(learnt)

    span = F.struct((F.array_position(F.lit(list(KINDS)), F.col("kind")) - 1).cast("int").alias("kind_no"),
                    F.col("start").cast("long").alias("start"), F.col("end").cast("long").alias("end"))
    per_row = both.groupBy("row").agg(
        *[F.count_if((F.col("kind") == kind) & ~F.col("learnt")).alias(f"n_{kind}") for kind in KINDS],
        F.array_sort(F.collect_list(F.when(~F.col("learnt"), span))).alias("formed"),
        F.array_sort(F.collect_list(span)).alias("spans"),
    )
    none = F.array().cast("array<struct<kind_no: int, start: bigint, end: bigint>>")
    return scanned.select("row", "doc_id").join(per_row, "row", "left").select(
        "doc_id", *[F.coalesce(f"n_{kind}", F.lit(0)).cast("long").alias(f"n_{kind}") for kind in KINDS],
        F.coalesce("formed", none).alias("formed"), F.coalesce("spans", none).alias("spans"))


def span_text(spans: str) -> Column:
    """Spans as text, ``kind:start:end`` joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(F.lit(list(KINDS)), s["kind_no"]), s["start"].cast("string"), s["end"].cast("string"))))
